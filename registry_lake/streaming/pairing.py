"""Streaming jobs that match saves with PDF uploads, which may arrive in any order and far apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake.functions import times
from registry_lake.operators import payloads
from registry_lake.operators.as_of import as_of_join
from registry_lake.schema import RECORD_ID
from registry_lake.streaming.job import AggregatingJob, MicroBatch, StreamJob


def _drop_incomplete_uploads(uploads: DataFrame) -> DataFrame:
    return uploads.dropna(subset=["partida", "pdf_bytes"])


class RecordCompletionJob(AggregatingJob):
    """Emits a record once both a valid save and a PDF upload have arrived.

    The streams are unioned and aggregated rather than joined. The state is two timestamps per
    record, and a late event with an earlier timestamp updates the emitted row.
    """

    OUTPUT = (
        "partida string, metadata_at timestamp, document_at timestamp, batch_id bigint"
    )

    def result(self) -> DataFrame:
        """Return one row per complete record."""
        completed_at = F.greatest("metadata_at", "document_at")
        return self._groups("partida").withColumn("completed_at", completed_at)

    def _declare(self, saves: DataFrame, uploads: DataFrame) -> DataFrame:
        save_events = payloads.parse_valid_saves(saves).select(
            F.col(RECORD_ID).alias("partida"), "saved_at"
        )
        upload_events = _drop_incomplete_uploads(uploads).select(
            "partida", "uploaded_at"
        )
        return (
            save_events.unionByName(upload_events, allowMissingColumns=True)
            .groupBy("partida")
            .agg(
                F.min("saved_at").alias("metadata_at"),
                F.min("uploaded_at").alias("document_at"),
            )
            .dropna()
        )


class SaveUploadMatchJob(StreamJob):
    """Matches each save with the next upload for the same record within a time limit.

    A stream-stream join would pair every save of a record with every nearby upload, and needs a
    watermark to emit unmatched rows. Instead, events are stored in time buckets (``cell``) as wide
    as the limit, and each batch recomputes matches only for the buckets it can affect.
    """

    OUTPUT = "save_seq bigint, partida string, at timestamp, upload struct<at:timestamp,seq:bigint>"

    def __init__(
        self, spark: SparkSession, folder: str, limit_seconds: int = times.HOUR
    ) -> None:
        """``limit_seconds`` must stay the same across restarts."""
        super().__init__(spark, folder)
        self._limit_seconds = limit_seconds
        self._calls = self._memory(
            "calls",
            "is_save boolean, seq bigint, partida string, at timestamp, cell bigint",
        )

    def result(self) -> DataFrame:
        """Return one row per save with its upload and wait time, or nulls if still unmatched."""
        # New uploads can only make a match earlier, so the minimum logged match is the correct one.
        grouped = self._output.read().groupBy("save_seq", "partida", "at")
        return grouped.agg(F.min("upload").alias("upload")).select(
            "save_seq",
            "partida",
            F.col("upload.seq").alias("upload_seq"),
            times.periods_between("at", "upload.at", 1).alias("wait_seconds"),
        )

    def _declare(self, saves: DataFrame, uploads: DataFrame) -> DataFrame:
        saves_with_id = saves.dropna(subset="partida")
        save_events = saves_with_id.select(
            F.lit(True), "save_seq", "partida", "saved_at"
        )
        upload_events = _drop_incomplete_uploads(uploads).select(
            F.lit(False), "upload_seq", "partida", "uploaded_at"
        )
        events = save_events.union(upload_events).toDF(
            "is_save", "seq", "partida", "at"
        )
        return events.withColumn(
            "cell", F.floor(F.unix_seconds("at") / self._limit_seconds)
        )

    def _process(self, batch: MicroBatch) -> DataFrame:
        new_events = batch.work.stage(batch.rows.distinct())
        buckets = new_events.select("cell").distinct()
        self._calls.rewrite(
            buckets, lambda existing: existing.unionByName(new_events).distinct()
        )
        candidates = batch.work.stage(self._calls_near(new_events))
        saves = candidates.filter("is_save").select(
            F.col("seq").alias("save_seq"), "partida", "at"
        )
        uploads = candidates.filter(~F.col("is_save")).withColumn(
            "upload", F.struct("at", "seq")
        )
        matched = as_of_join(saves, uploads, ["partida"], "at", "upload", forward=True)
        is_within_limit = times.within_ttl("at", "upload.at", self._limit_seconds)
        return matched.withColumn("upload", F.when(is_within_limit, F.col("upload")))

    def _calls_near(self, new_events: DataFrame) -> DataFrame:
        """Return stored saves that new events may affect, and uploads that may change a match."""

        def build_bucket_keys(
            save_offsets: list[int], upload_offsets: list[int]
        ) -> Column:
            offsets = [(True, offset) for offset in save_offsets] + [
                (False, offset) for offset in upload_offsets
            ]
            return F.array(
                *(
                    F.struct(
                        F.lit(is_save).alias("is_save"),
                        (F.col("cell") + offset).alias("cell"),
                    )
                    for is_save, offset in offsets
                )
            )

        keys_for_save = build_bucket_keys(save_offsets=[0], upload_offsets=[0, 1])
        keys_for_upload = build_bucket_keys(save_offsets=[-1, 0], upload_offsets=[0])
        bucket_keys = F.when(F.col("is_save"), keys_for_save).otherwise(keys_for_upload)
        join_keys = new_events.select("partida", F.inline(bucket_keys)).distinct()
        # The range filter is pushed down to the scan, which skips files outside these buckets.
        min_bucket, max_bucket = new_events.agg(
            F.min("cell") - 1, F.max("cell") + 1
        ).first()
        events_in_range = self._calls.read().filter(
            F.col("cell").between(min_bucket, max_bucket)
        )
        return events_in_range.join(join_keys, join_keys.columns, "left_semi")
