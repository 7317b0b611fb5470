"""Streaming monitors that compute windowed counts of save quality and lookup misses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions import times
from registry_lake.functions.columns import sum_or_zero
from registry_lake.operators import payloads, probes
from registry_lake.streaming.job import AggregatingJob, MicroBatch, StreamJob


class SaveQualityMonitor(AggregatingJob):
    """Counts saves per UTC hour by validation status, plus those logged over an hour late."""

    OUTPUT = (
        "window_start timestamp, saves bigint, no_id bigint, unreadable bigint, misfit bigint,"
        " accepted bigint, late bigint, batch_id bigint"
    )

    def result(self) -> DataFrame:
        """Return one row per hour that has at least one save."""
        return self._groups("window_start")

    def _declare(self, saves: DataFrame) -> DataFrame:
        status = F.col("verdict")
        is_readable = status.isin(payloads.NO_ID, payloads.SCHEMA_MISMATCH, payloads.OK)
        return (
            payloads.validate_payloads(saves, "payload")
            .select("save_seq", "saved_at", "logged_at", status)
            .dropDuplicates(["save_seq"])
            .groupBy(
                times.floor_to_period("saved_at", times.HOUR).alias("window_start")
            )
            .agg(
                F.count("*").alias("saves"),
                F.count_if(status == payloads.NO_ID).alias("no_id"),
                F.count_if(~is_readable).alias("unreadable"),
                F.count_if(status == payloads.SCHEMA_MISMATCH).alias("misfit"),
                F.count_if(status == payloads.OK).alias("accepted"),
                F.count_if(
                    ~times.within_ttl("saved_at", "logged_at", times.HOUR)
                ).alias("late"),
            )
        )


class RequestMissMonitor(StreamJob):
    """Counts lookup misses against a table and a listing, in 1-day windows sliding by 6 hours.

    Each batch is pre-aggregated by id and 6-hour step before the join, to limit skew from hot keys.
    The steps are rolled up into sliding windows only when the result is read.
    """

    OUTPUT = (
        "step_start timestamp, requests bigint, no_metadata bigint, no_document bigint,"
        " complete bigint"
    )
    STEP_SECONDS = 6 * times.HOUR
    WINDOW_SECONDS = times.DAY

    def __init__(self, records: DataFrame, listing: DataFrame, folder: str) -> None:
        super().__init__(records.sparkSession, folder)
        self._records, self._listing = records, listing

    def result(self) -> DataFrame:
        """Return one row per window that has at least one request."""
        step_counts = self._output.read()
        window = F.window(
            "step_start",
            f"{self.WINDOW_SECONDS} seconds",
            f"{self.STEP_SECONDS} seconds",
        )
        sums = (F.sum(name).alias(name) for name in step_counts.columns[1:])
        return step_counts.groupBy(window["start"].alias("window_start")).agg(*sums)

    def _declare(self, requests: DataFrame) -> DataFrame:
        step_start = times.floor_to_period("requested_at", self.STEP_SECONDS).alias(
            "step_start"
        )
        valid_requests = requests.dropna(subset="partida").select(
            "request_id", "partida", step_start
        )
        return valid_requests.dropDuplicates(["request_id"])

    def _process(self, batch: MicroBatch) -> DataFrame:
        request_counts = batch.work.stage(
            batch.rows.groupBy("partida", "step_start").count()
        )
        has_metadata = F.col("has_metadata")
        has_document = F.col("has_document")
        conditions = {
            "requests": F.lit(True),
            "no_metadata": ~has_metadata,
            "no_document": has_metadata & ~has_document,
            "complete": has_metadata & has_document,
        }
        return (
            probes.with_completeness(request_counts, self._records, self._listing)
            .groupBy("step_start")
            .agg(
                *(
                    sum_or_zero(F.when(cond, F.col("count"))).alias(name)
                    for name, cond in conditions.items()
                )
            )
        )
