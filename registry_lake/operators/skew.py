"""Joins and window functions that stay parallel under data skew.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle, which a deduplicated lookup side does not, and it never splits a window. Hot keys are
therefore detected up front with a single count of key hashes, and only those keys get special
handling. Results never depend on which keys are detected. Without hot keys, the operators fall
back to a regular join or window.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_lake.session import get_parallelism

# Minimum row count for a key to be considered hot. Override it with this Spark option.
HOT_KEY_ROWS_OPTION = "spark.registry_lake.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Only the most frequent keys are split. Any key beyond this limit has under 0.1% of the rows.
MAX_HOT_KEYS = 1000

# Number of splits per task for each hot key. Using several helps balance the load.
SPLITS_PER_TASK = 4
MAX_SPLITS = 4096

_SALT_COLUMN = "_salt"
_BLOCK_COLUMN = "_block"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_OPTION, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of keys too frequent for one task. Runs one job over the key columns."""
    counts = df.groupBy(F.xxhash64(*keys).alias("key")).count()
    hot_keys_df = counts.filter(
        F.col("count") >= get_hot_key_threshold(df.sparkSession)
    )
    return [
        row.key
        for row in hot_keys_df.orderBy(F.desc("count"), "key").take(MAX_HOT_KEYS)
    ]


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Only hot keys are salted, and only their lookup rows are replicated for each salt. If ``df``
    is expensive to compute twice, pass ``hot`` key hashes from a cheaper table with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the repeated lookup rows")
    keys = list(keys)
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, keys, how)
    num_salts = F.when(F.xxhash64(*keys).isin(*hot), _pieces(df)).otherwise(1)
    # Salting by input partition also spreads exact duplicates and is deterministic on retry.
    salted_df = df.withColumn(_SALT_COLUMN, F.spark_partition_id() % num_salts)
    replicated_df = lookup_df.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


class SkewAwareWindow:
    """Ordered running aggregates per key that spread each hot key across multiple tasks.

    A hot key's rows are split into consecutive blocks at quantiles of the first order column,
    which must be numeric and non-null. A value frequent enough to be a block boundary is split
    further by the other order columns. Each block is its own window partition, and its results
    are combined with the aggregate of the preceding blocks. Rows that tie on all order columns
    are processed in arbitrary order.
    """

    def __init__(
        self, guide: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        """Compute hot keys and block boundaries from ``guide``.

        ``guide`` is the input itself or a cheaper DataFrame with a similar distribution.
        """
        self._keys = list(keys)
        self._order = list(order_by)
        self.hot = find_hot_keys(guide, keys)
        self._cuts: list[float] = []
        if self.hot:
            num_splits = _pieces(guide)
            probabilities = [i / num_splits for i in range(1, num_splits)]
            quantiles = guide.filter(self._is_hot()).approxQuantile(
                order_by[0], probabilities, 0.25 / num_splits
            )
            self._cuts = sorted(set(quantiles))

    def running_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` up to and including each row."""
        return self._running(
            df, output_col, value, F.max, F.greatest, Window.currentRow
        )

    def running_min(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the minimum ``value`` up to and including each row."""
        return self._running(df, output_col, value, F.min, F.least, Window.currentRow)

    def running_count(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add the count of rows matching ``condition`` up to and including each row."""

        def add_offset(block_count: Column, offset: Column) -> Column:
            return block_count + F.coalesce(offset, F.lit(0))

        indicator = F.when(condition, 1).otherwise(0)
        return self._running(
            df, output_col, indicator, F.sum, add_offset, Window.currentRow
        )

    def preceding_max(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the maximum ``value`` strictly before each row."""
        return self._running(df, output_col, value, F.max, F.greatest, -1)

    def previous(self, df: DataFrame, output_col: str, *columns: str) -> DataFrame:
        """Add a struct of the preceding row's order columns and ``columns``, like ``lag``."""
        return self.preceding_max(df, output_col, F.struct(*self._order, *columns))

    def _running(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
        frame_end: int,
    ) -> DataFrame:
        def aggregate_over(*partition_cols: str) -> Column:
            window = Window.partitionBy(*partition_cols).orderBy(*self._order)
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        if not self._cuts:
            return df.withColumn(output_col, aggregate_over(*self._keys))
        # The hash is redundant as a key, but is much faster to sort by than the block struct.
        blocks_df = df.withColumn(_BLOCK_COLUMN, self._block()).withColumn(
            "_hash", F.xxhash64(_BLOCK_COLUMN)
        )
        block_keys = ["_hash", _BLOCK_COLUMN]
        preceding_window = Window.partitionBy(f"{_BLOCK_COLUMN}.key").orderBy(
            f"{_BLOCK_COLUMN}.place"
        )
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        prefix_aggregates = (
            blocks_df.filter(self._is_hot())
            .groupBy(*block_keys)
            .agg(aggregate(value).alias("_total"))
            .select(
                *block_keys,
                aggregate("_total").over(preceding_window).alias("_carried"),
            )
        )
        return (
            blocks_df.withColumn(output_col, aggregate_over(*block_keys))
            .join(prefix_aggregates, block_keys, "left")
            .withColumn(output_col, combine(F.col(output_col), F.col("_carried")))
            .drop(*block_keys, "_carried")
        )

    def _is_hot(self) -> Column:
        return F.xxhash64(*self._keys).isin(*self.hot)

    def _block(self) -> Column:
        """Return a row's block id: its ``key`` and, if hot, the block's sort key (``place``)."""
        order_value = F.col(self._order[0]).cast("double")
        boundaries = F.from_json(F.lit(json.dumps(self._cuts)), "array<double>")
        strides = [2**bit for bit in reversed(range(len(self._cuts).bit_length()))]

        def advance_search(index: Column, stride: Column) -> Column:
            can_advance = F.get(boundaries, index + stride - 1) <= order_value
            return F.when(can_advance, index + stride).otherwise(index)

        def build_sort_key(index: Column) -> Column:
            on_boundary = F.get(boundaries, index - 1).eqNullSafe(order_value)
            return F.struct(
                index.alias("passed"),
                ~on_boundary,
                F.when(on_boundary, F.struct(*self._order)),
            )

        # Locate the block by binary search over the boundaries.
        block_sort_key = F.aggregate(
            F.lit(strides), F.lit(0), advance_search, build_sort_key
        )
        # Wrapping the keys in a struct makes the join null-safe, matching window partitioning.
        return F.struct(
            F.struct(*self._keys).alias("key"),
            F.when(self._is_hot(), block_sort_key).alias("place"),
        )


def range_partition(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition by ``order_by``, with a salt so that tied rows can span partitions."""
    salted_df = df.withColumn(_SALT_COLUMN, F.spark_partition_id())
    return salted_df.repartitionByRange(
        *filter(None, [num_partitions]), *order_by, _SALT_COLUMN
    ).drop(_SALT_COLUMN)


def _pieces(df: DataFrame) -> int:
    return min(SPLITS_PER_TASK * get_parallelism(df.sparkSession), MAX_SPLITS)
