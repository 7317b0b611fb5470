"""Streaming jobs that ingest live save events and newly arrived legacy files into tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.jobs.curate import merge, settle
from registry_lake.operators import layout, payloads
from registry_lake.operators.records import get_latest_per_key
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID
from registry_lake.sources.tables import WriterTransaction, Table
from registry_lake.streaming.job import MicroBatch, StreamJob


class RecordUpsertJob(StreamJob):
    """Upserts a stream of save events into a curated table.

    The job tracks the last applied ``save_seq`` per id, so a late or duplicate event never
    overwrites a newer save. Every batch with changes creates a new table version, so use a trigger
    interval of minutes or hours.
    """

    OUTPUT = f"{RECORD_ID} string, applied_seq bigint"

    def __init__(self, table: Table, folder: str) -> None:
        super().__init__(table.spark, folder)
        self.table = table
        self._applied = self._memory("applied", self.OUTPUT)
        self._quarantine = self._log(
            "quarantine",
            "save_seq bigint, partida string, reason string, detail string",
        )

    def result(self) -> DataFrame:
        """Return the current contents of the curated table."""
        return self.table.read()

    def quarantine(self) -> DataFrame:
        """Return the distinct rejected saves with their rejection reasons."""
        return self._quarantine.read().distinct()

    def _declare(self, saves: DataFrame) -> DataFrame:
        return saves.select("save_seq", "partida", "payload")

    def _process(self, batch: MicroBatch) -> DataFrame:
        latest, rejected = settle(
            payloads.validate_payloads(batch.rows, "payload"), "save_seq", batch.work
        )
        self._quarantine.append(rejected, batch.id)
        updates = self._not_yet_outdone(latest, batch) if batch.id else latest
        applied = updates.select(RECORD_ID, F.col("save_seq").alias("applied_seq"))
        txn = WriterTransaction(
            hashlib.sha256(self.folder.encode()).hexdigest()[:12], batch.id
        )
        if not applied.isEmpty():
            if not self.table.has_published(txn):
                merge(self.table, updates, txn)
            # Update the state last: after a crash in between, the retry still sees these saves as new.
            merge(self._applied, applied)
        return applied

    def _not_yet_outdone(self, latest: DataFrame, batch: MicroBatch) -> DataFrame:
        state = self._applied.read_around(latest.select(RECORD_ID))
        applied = state.join(latest.select(RECORD_ID, "save_seq"), RECORD_ID)
        stale_ids = batch.work.stage(
            applied.filter("applied_seq >= save_seq").select(RECORD_ID)
        )
        return latest.join(stale_ids, RECORD_ID, "left_anti")


class LegacyIngestJob(StreamJob):
    """Appends each incoming legacy JSON file exactly once to the records table or the quarantine.

    The input stream has ``object_key`` and ``content`` columns. For a stream of keys only, such as
    bucket notifications, pass ``bucket.read(keys)``. Objects that are not legacy records are
    ignored. An unreadable file is not marked as seen, so it is retried on its next notification.
    """

    OUTPUT = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in RECORD_SCHEMA
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._quarantine = self._log(
            "quarantine", "partida string, reason string, detail string"
        )

    def result(self) -> DataFrame:
        """Return the ingested records."""
        return self._output.read()

    def quarantine(self) -> DataFrame:
        """Return the rejected files with their reasons, excluding any that were later ingested."""
        is_validation_error = ~F.col("reason").isin(
            payloads.READ_ERROR, payloads.MISSING
        )
        rejected = get_latest_per_key(
            self._quarantine.read(), "partida", is_validation_error
        )
        ingested_ids = self.result().select(F.col(RECORD_ID).alias("partida"))
        return rejected.join(ingested_ids, "partida", "left_anti")

    def _declare(self, objects: DataFrame) -> DataFrame:
        files = layout.filter_metadata_files(objects).withColumn(
            "was_read", F.col("content").isNotNull()
        )
        return files.dropDuplicates(["partida", "was_read"])

    def _process(self, batch: MicroBatch) -> DataFrame:
        validated = batch.work.stage(
            layout.validate_legacy_files(batch.rows).drop("misfits", "payload")
        )
        self._quarantine.append(
            payloads.select_rejected(validated, "partida"), batch.id
        )
        return payloads.select_valid(validated)
