"""Replay a stored log as a stream to backfill a streaming job in micro-batches."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from registry_lake.operators.skew import range_partition
from registry_lake.scratch import Workspace
from registry_lake.session import get_parallelism
from registry_lake.sources import locations


@contextmanager
def replay(log: DataFrame, batches: int, *order: str) -> Iterator[DataFrame]:
    """Yield the rows of ``log``, unchanged, as a stream of about ``batches`` equal-sized batches.

    Files are range-partitioned by the ``order`` columns, but arrive in no particular order.
    They are deleted when the ``with`` block exits.
    """
    spark = log.sparkSession
    files_per_batch = get_parallelism(spark)
    with Workspace(spark, "replay") as workspace:
        locations.parquet_writer(
            range_partition(log, order, batches * files_per_batch)
        ).save(workspace.folder)
        reader = spark.readStream.schema(log.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        yield reader.parquet(locations.literal(workspace.folder))
