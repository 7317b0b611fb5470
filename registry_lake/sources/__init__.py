"""Data sources and sinks: buckets, the curated table, SQL and snapshots."""
