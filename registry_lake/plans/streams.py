"""Queries that run the streaming jobs to completion over a snapshot's logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.operators.payloads import section_sizes
from registry_lake.plans.clock import LOGS_END
from registry_lake.schema import RECORD_ID
from registry_lake.sources.snapshot import Snapshot
from registry_lake.streaming.gaps import OcrFreshnessJob, RetryBurstJob
from registry_lake.streaming.ingest import LegacyIngestJob, RecordUpsertJob
from registry_lake.streaming.monitors import RequestMissMonitor, SaveQualityMonitor
from registry_lake.streaming.pairing import RecordCompletionJob, SaveUploadMatchJob
from registry_lake.streaming.replay import replay


def _folder(spark: SparkSession) -> str:
    return scratch.new_scratch_path(spark, "stream")


def stream_upsert_records(
    spark: SparkSession, data_dir: str, *, batches: int = 3
) -> DataFrame:
    """Replay the saves in micro-batches, upsert them into the table and return its final rows."""
    snapshot = Snapshot(spark, data_dir)
    with replay(
        snapshot.table("record_saves"), batches, "logged_at", "save_seq"
    ) as saves_stream:
        records_df = RecordUpsertJob(snapshot.scratch_table(), _folder(spark)).catch_up(
            saves_stream
        )
    scalar_columns = ("busqueda_id", "oficina_registral", "total_pages", "scraped_at")
    return records_df.select(RECORD_ID, *scalar_columns, *section_sizes("asientos"))


def stream_ingest_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest legacy files as they arrive and report whether each was stored or quarantined."""
    job = LegacyIngestJob(spark, _folder(spark))
    stored_df = job.catch_up(Snapshot(spark, data_dir).stream("bucket_objects")).select(
        F.col(RECORD_ID).alias("partida"),
        F.lit("table").alias("destination"),
        "oficina_registral",
        "total_pages",
        *section_sizes("asientos"),
    )
    quarantined_df = job.quarantine().select(
        "partida", F.lit("quarantine").alias("destination")
    )
    return stored_df.unionByName(quarantined_df, allowMissingColumns=True)


def stream_save_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted, rejected (by reason) and late saves per hour."""
    saves_stream = Snapshot(spark, data_dir).stream("record_saves")
    return SaveQualityMonitor(spark, _folder(spark)).catch_up(saves_stream)


def stream_record_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each record had both its metadata and its PDF."""
    snapshot = Snapshot(spark, data_dir)
    saves_stream = snapshot.stream("record_saves")
    job = RecordCompletionJob(spark, _folder(spark))
    return job.catch_up(saves_stream, snapshot.stream("document_uploads"))


def stream_save_upload_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each save to the PDF upload that followed it within an hour, if any."""
    snapshot = Snapshot(spark, data_dir)
    job = SaveUploadMatchJob(spark, _folder(spark))
    return job.catch_up(
        snapshot.stream("record_saves"), snapshot.stream("document_uploads")
    )


def stream_ocr_freshness(
    spark: SparkSession, data_dir: str, *, as_of: datetime = LOGS_END
) -> DataFrame:
    """Report which uploaded OCR outputs are under a week old and how often each has expired."""
    job = OcrFreshnessJob(spark, _folder(spark))
    job.start(Snapshot(spark, data_dir).stream("ocr_uploads")).awaitTermination()
    return job.result(as_of)


def stream_request_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookups missing metadata, the PDF or both, over sliding one-day windows."""
    snapshot = Snapshot(spark, data_dir)
    job = RequestMissMonitor(snapshot.records(), snapshot.listing(), _folder(spark))
    return job.catch_up(snapshot.stream("lookup_requests"))


def stream_retry_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more saves of one record, with gaps of at most 30 minutes."""
    saves_stream = Snapshot(spark, data_dir).stream("record_saves")
    return RetryBurstJob(spark, _folder(spark)).catch_up(saves_stream)
