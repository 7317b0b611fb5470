"""Default reference timestamps for age and freshness checks."""

from datetime import datetime, timezone

# Export time of the snapshot's table and bucket, and end time of its logs.
SNAPSHOT_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)
LOGS_END = datetime(2025, 4, 1, tzinfo=timezone.utc)
