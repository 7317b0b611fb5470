"""Batch lookups for the logged requests, and request volume metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registry_lake import scratch
from registry_lake.operators import membership, probes, sketches
from registry_lake.schema import RECORD_ID
from registry_lake.sources.snapshot import Snapshot
from registry_lake.sources.tables import Table


def metadata_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested id exists in the table."""
    snapshot = Snapshot(spark, data_dir)
    ids = probes.requested_ids(snapshot.table("lookup_requests"))
    return probes.with_has_metadata(ids, snapshot.records())


def document_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested id has a current PDF."""
    snapshot = Snapshot(spark, data_dir)
    ids = probes.requested_ids(snapshot.table("lookup_requests"))
    return probes.with_has_document(ids, snapshot.listing())


def record_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each requested id has metadata, a PDF, and both."""
    snapshot = Snapshot(spark, data_dir)
    ids = probes.demand(snapshot.table("lookup_requests")).select("partida", "requests")
    return probes.with_completeness(ids, snapshot.records(), snapshot.listing())


def object_last_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object's existence, last-modified time and freshness for each key request."""
    snapshot = Snapshot(spark, data_dir)
    return probes.probe_keys(snapshot.table("key_requests"), snapshot.listing())


def recent_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, for each lookup, whether the record has an OCR output within its TTL."""
    snapshot = Snapshot(spark, data_dir)
    return probes.probe_outputs(snapshot.table("lookup_requests"), snapshot.listing())


def scrape_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested records that are still incomplete after all logged saves and uploads."""
    snapshot = Snapshot(spark, data_dir)
    return probes.still_incomplete(
        snapshot.table("lookup_requests"),
        snapshot.records(),
        snapshot.listing(),
        snapshot.table("record_saves"),
        snapshot.table("document_uploads"),
    )


def approx_distinct_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct records requested per day and per trailing week."""
    return sketches.estimate_distinct_ids_by_day(
        Snapshot(spark, data_dir).table("lookup_requests")
    )


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the records that account for at least 0.1% of all requests."""
    return sketches.find_most_requested(
        Snapshot(spark, data_dir).table("lookup_requests")
    )


def approx_id_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a Bloom filter of stored ids; return each requested id's result and actual status."""
    snapshot = Snapshot(spark, data_dir)
    records = snapshot.records()
    bloom_table = Table(
        spark,
        scratch.new_scratch_path(spark, "id-summary"),
        membership.BLOOM_FILTER_SCHEMA,
    )
    bloom_table.publish(
        membership.build_bloom_filter(
            records.select(records[RECORD_ID].alias("partida"))
        )
    )
    ids = probes.requested_ids(snapshot.table("lookup_requests"))
    actual_df = probes.with_has_metadata(ids, records).withColumnRenamed(
        "has_metadata", "is_stored"
    )
    membership_df = membership.with_maybe_stored(actual_df, bloom_table.read())
    return membership_df.select("partida", "maybe_stored", "is_stored")
