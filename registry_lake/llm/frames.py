"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registry_lake.functions.columns import ColumnOrName, as_column
from registry_lake.scratch import Workspace

# Maps each column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]

# Vectorised text processing needs about 30 bytes per character, so batches must be small.
BATCH_BYTES_OPTION = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 2**20


def sanitize_text(text: ColumnOrName) -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def collection_literal(value: object, data_type: str) -> Column:
    """Encode a list or dict as a single literal, which plans much faster than one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def quote_column_name(name: str) -> str:
    """Quote a column name so that Spark treats its dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Replace a struct column with its fields."""
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: F.col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def with_arrow_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    inputs: Iterable[Column],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each Arrow batch of ``inputs``.

    The other columns stay in the JVM, regardless of their names and types.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_batch(*columns: pa.Array) -> pa.Array:
        return pa.record_batch(dict(compute(*columns)), arrow_schema).to_struct_array()

    limit_arrow_batch_size(df.sparkSession)
    struct_col = unique_column_name(df, "_computed")
    compute_udf = F.arrow_udf(compute_batch, spark_schema)
    return flatten_struct(df.withColumn(struct_col, compute_udf(*inputs)), struct_col)


def flat_map_batches(
    df: DataFrame, expand: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Flat-map ``expand`` over the non-empty Arrow batches of ``df``, giving rows of ``schema``."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for columns in expand(batch):
                yield pa.record_batch(dict(columns), arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(expand_batches, spark_schema)


def with_row_index(
    df: DataFrame, order_by: Iterable[ColumnOrName], workspace: Workspace
) -> DataFrame:
    """Add a zero-based ``position``, numbered in parallel. ``order_by`` must not have ties."""
    sorted_df = workspace.stage(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats_df = sorted_df.groupBy("_range").agg(
        F.min("position"), F.count("*")
    )
    offsets, cumulative_count = {}, 0
    for partition_id, min_position, row_count in sorted(partition_stats_df.collect()):
        offsets[partition_id] = cumulative_count - min_position
        cumulative_count += row_count
    partition_offsets = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = collection_literal(partition_offsets, "array<bigint>")[F.col("_range")]
    return sorted_df.withColumn("position", F.col("position") + offset).drop("_range")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_OPTION, None) is None:
        spark.conf.set(BATCH_BYTES_OPTION, str(BATCH_BYTES))
