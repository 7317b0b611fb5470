"""Freshness queries: OCR outputs to regenerate and records to rescrape."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.jobs.ocr import load_texts
from registry_lake.lake import Lake
from registry_lake.operators import ocr, probes, records
from registry_lake.plans.clock import SNAPSHOT_TIME
from registry_lake.sources import locations
from registry_lake.sources.snapshot import Snapshot


def ocr_backlog(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Write the OCR backlog: outputs that are missing, expired or older than their PDF."""
    snapshot = Snapshot(spark, data_dir)
    backlog_df = ocr.find_backlog(snapshot.records(), snapshot.listing(), as_of)
    return locations.save_parquet(
        backlog_df, scratch.new_scratch_path(spark, "ocr-backlog")
    )


def ocr_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the OCR outputs whose TTL expires on each day."""
    return ocr.build_expiry_calendar(Snapshot(spark, data_dir).listing())


def ocr_cache_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily cache hits: requests with a fresh OCR output available at request time."""
    snapshot = Snapshot(spark, data_dir)
    requests = snapshot.table("lookup_requests")
    uploads = snapshot.table("ocr_uploads")
    return ocr.count_cache_hits(requests, uploads, snapshot.listing())


def load_ocr_texts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Load OCR outputs into a table; return each text, or why a fresh output was quarantined."""
    lake = Lake.view_of(Snapshot(spark, data_dir))
    load_result = load_texts(
        lake, scratch.new_scratch_path(spark, "ocr-texts"), as_of=as_of
    )
    outputs = load_result.texts.read().unionByName(
        load_result.quarantine.read(), allowMissingColumns=True
    )
    outcome = F.coalesce("reason", F.lit("loaded")).alias("outcome")
    has_record = F.col("has_metadata").alias("has_record")
    return probes.with_has_metadata(outputs, lake.table.read()).select(
        "output_prefix", "partida", outcome, "ocr_text", has_record, "is_fresh"
    )


def coverage_by_office(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the records per office that have a PDF, a linked OCR output and a fresh one."""
    snapshot = Snapshot(spark, data_dir)
    return ocr.compute_office_coverage(snapshot.records(), snapshot.listing(), as_of)


def rescrape_due(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find records whose last scrape is over a year old or has no parseable timestamp."""
    return records.find_stale_records(Snapshot(spark, data_dir).records(), as_of)
