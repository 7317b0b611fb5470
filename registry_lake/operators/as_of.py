"""As-of join: match each probe row to the max earlier or min later event value for its key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.operators.skew import SkewAwareWindow

# Rows with the same key and timestamp (events, then probes) hash into this many subpartitions.
_NUM_SUBPARTITIONS = 256


def min_timestamp() -> Column:
    """Return a sentinel timestamp for events that precede every probe, such as an initial state."""
    return F.timestamp_micros(F.lit(-(2**62)))


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    forward: bool = False,
    guide: DataFrame | None = None,
) -> DataFrame:
    """Add to each probe the maximum ``value_col`` of its key's events at or before ``time_col``.

    With ``forward``, use the minimum value at or after that time instead. The result is null if no
    event matches; null keys and timestamps never match.

    Probes and events are unioned into one sorted sequence per key, so the work is linear in the
    number of rows per key. If provided, ``guide`` must have the key and time columns. It replaces
    both inputs for hot key detection, which avoids computing them twice.
    """

    def with_position(df: DataFrame) -> DataFrame:
        micros = F.unix_micros(time_col)
        return df.withColumn("_position", -micros if forward else micros)

    valid_events = events.select(*keys, time_col, value_col).dropna(
        subset=[*keys, time_col]
    )
    combined = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        valid_events.withColumn("_is_probe", F.lit(False)), allowMissingColumns=True
    )
    subpartition = F.pmod(F.xxhash64(*combined.columns), F.lit(_NUM_SUBPARTITIONS))
    timeline = with_position(combined).withColumn("_lane", subpartition)
    guide = timeline if guide is None else with_position(guide)
    window = SkewAwareWindow(guide, keys, ["_position", "_is_probe", "_lane"])
    running_agg = window.running_min if forward else window.running_max
    result = running_agg(timeline, "_best", F.col(value_col))
    return result.filter("_is_probe").select(
        *probes.columns, F.col("_best").alias(value_col)
    )
