"""Gap-based sessionization of event streams, to detect retry bursts and expired OCR outputs.

Events are pre-aggregated into tumbling windows (the ``cell`` column) as long as the gap threshold.
No gap within a window can exceed the threshold, so each window needs only its event count and its
first and last timestamps, which can be merged in any order and before the shuffle. Gaps are then
detected between windows. A key has at most one row per window, however many events it has.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.functions import times
from registry_lake.streaming.job import AggregatingJob

_CELL_SCHEMA = (
    "cell timestamp, events bigint, first_at timestamp, last_at timestamp, last_seq bigint,"
    " batch_id bigint"
)


def _cells(
    events_df: DataFrame,
    key_cols: list[str],
    seq_col: str,
    time_col: str,
    gap_seconds: int,
) -> DataFrame:
    return (
        events_df.select(seq_col, time_col, *key_cols)
        .dropDuplicates([seq_col])
        .groupBy(*key_cols, times.floor_to_period(time_col, gap_seconds).alias("cell"))
        .agg(
            F.count("*").alias("events"),
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.max(seq_col).alias("last_seq"),
        )
    )


def _is_session_start(key_cols: list[str], gap_seconds: int) -> Column:
    """Return whether a time window is its key's first, or follows a gap over ``gap_seconds``."""
    prev_last_at = F.lag("last_at").over(Window.partitionBy(*key_cols).orderBy("cell"))
    return ~times.within_ttl(prev_last_at, "first_at", gap_seconds)


class RetryBurstJob(AggregatingJob):
    """Detects retry bursts in a stream of saves, where a scraper repeatedly saves one record."""

    OUTPUT = f"partida string, {_CELL_SCHEMA}"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_seconds: int = 1800,
        min_saves: int = 3,
    ) -> None:
        """A gap over ``gap_seconds`` ends a burst. The value must not change across restarts."""
        super().__init__(spark, folder)
        self._gap_seconds = gap_seconds
        self._min_saves = min_saves

    def result(self) -> DataFrame:
        """Return one row per burst of at least ``min_saves`` saves, including ongoing bursts."""
        cumulative_window = Window.partitionBy("partida").orderBy("cell")
        return (
            self._groups("partida", "cell")
            .withColumn("opens", _is_session_start(["partida"], self._gap_seconds))
            .withColumn("burst", F.count_if("opens").over(cumulative_window))
            .groupBy("partida", "burst")
            .agg(
                F.min("first_at").alias("started_at"),
                F.max("last_at").alias("ended_at"),
                F.sum("events").alias("saves"),
                F.max("last_seq").alias("last_seq"),
            )
            .filter(F.col("saves") >= self._min_saves)
            .drop("burst")
        )

    def _declare(self, saves_df: DataFrame) -> DataFrame:
        valid_df = saves_df.dropna(subset="partida")
        return _cells(valid_df, ["partida"], "save_seq", "saved_at", self._gap_seconds)


class OcrFreshnessJob(AggregatingJob):
    """Tracks each OCR output's freshness and how often it expired, from a stream of uploads."""

    OUTPUT = f"output_prefix string, partida string, {_CELL_SCHEMA}"
    _KEYS = ["output_prefix", "partida"]

    def __init__(
        self, spark: SparkSession, folder: str, ttl_seconds: int = times.WEEK
    ) -> None:
        """``ttl_seconds`` must not change across restarts."""
        super().__init__(spark, folder)
        self._ttl_seconds = ttl_seconds

    def result(self, as_of: datetime | None = None) -> DataFrame:
        """Return one row per output, with its freshness at ``as_of`` (default: now)."""
        as_of_ts = times.timestamp_literal(as_of or datetime.now(timezone.utc))
        expires_at = times.add_seconds(F.max("last_at"), self._ttl_seconds)
        return (
            self._groups(*self._KEYS, "cell")
            .withColumn("opens", _is_session_start(self._KEYS, self._ttl_seconds))
            .groupBy(*self._KEYS)
            .agg(
                F.sum("events").alias("uploads"),
                F.max("last_at").alias("last_uploaded"),
                expires_at.alias("expires_at"),
                (expires_at >= as_of_ts).alias("is_fresh"),
                (F.count_if("opens") - 1).alias("lapses"),
            )
        )

    def _declare(self, uploads_df: DataFrame) -> DataFrame:
        valid_df = uploads_df.dropna(subset=[*self._KEYS, "body"])
        return _cells(
            valid_df, self._KEYS, "upload_seq", "uploaded_at", self._ttl_seconds
        )
