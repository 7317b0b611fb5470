"""Base classes for streaming jobs: directory layout, an exactly-once sink and query settings."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from registry_lake.scratch import Workspace
from registry_lake.session import overriding, get_parallelism
from registry_lake.sources import locations
from registry_lake.sources.tables import Table

# State grows with key cardinality, so keep it in RocksDB and upload only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class BatchLog:
    """An append-only table with one folder per micro-batch. Appends are idempotent per batch."""

    spark: SparkSession
    location: str
    columns: str

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed. Lists only that batch's folder."""
        return bool(
            locations.list_committed_folders(self.spark, self._folder(batch_id), "*")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch's rows, unless an earlier attempt already committed them."""
        if not self.has(batch_id):
            attempt_path = locations.join(self._folder(batch_id), uuid.uuid4().hex[:12])
            locations.parquet_writer(df).save(attempt_path)

    def read(self) -> DataFrame:
        """Read all committed batches. Jobs never call this while processing a batch."""
        committed_paths = locations.list_committed_folders(
            self.spark, self.location, "*/*"
        )
        return locations.read_parquet(self.spark, self.columns, *committed_paths)

    def _folder(self, batch_id: int) -> str:
        return locations.join(self.location, f"{batch_id:09d}")


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's rows, which must be read only once, and a workspace scoped to the batch."""

    rows: DataFrame
    id: int
    work: Workspace


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and output under one folder.

    Subclasses define the stream and the ``OUTPUT`` schema of each batch. Writing the output commits
    the batch, so any other writes in :meth:`_process` must be idempotent.
    """

    OUTPUT: str
    _OUTPUT_MODE = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = locations.qualify_path(spark, folder)
        self._output = self._log("output", self.OUTPUT)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep triggering at ``every``, e.g. ``"5 minutes"``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._declare(*streams)
            .writeStream.outputMode(self._OUTPUT_MODE)
            .option("checkpointLocation", locations.join(self.folder, "checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._commit)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        defaults = {**_STATE_STORE_SETTINGS, **shuffle_conf}.items()
        missing_conf = {
            name: value
            for name, value in defaults
            if self.spark.conf.get(name, None) is None
        }
        # A query copies the session config when it starts, so a temporary override is enough.
        with overriding(self.spark, missing_conf):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the current result."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch. Safe to read while the job runs."""

    @abstractmethod
    def _declare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the input streams."""

    def _process(self, batch: MicroBatch) -> DataFrame:
        """Compute the output of one micro-batch."""
        return batch.rows

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._output.has(batch_id):
            # The job stopped between the output write and the checkpoint. Only update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with Workspace(self.spark, "batch") as workspace:
            self._output.append(
                self._process(MicroBatch(batch_df, batch_id, workspace)), batch_id
            )

    def _log(self, name: str, schema: str) -> BatchLog:
        return BatchLog(self.spark, locations.join(self.folder, name), schema)

    def _memory(self, name: str, schema: str) -> Table:
        """Return a state table for cross-batch lookups. Its size is independent of the batch count."""
        return Table(
            self.spark, locations.join(self.folder, name), StructType.fromDDL(schema)
        )


class AggregatingJob(StreamJob):
    """A streaming aggregation. Each batch logs its updated groups, tagged with ``batch_id``."""

    _OUTPUT_MODE = "update"

    def _process(self, batch: MicroBatch) -> DataFrame:
        return batch.rows.withColumn("batch_id", F.lit(batch.id).cast("long"))

    def _groups(self, *keys: str) -> DataFrame:
        """Return the latest logged values for each group."""
        updates = self._output.read()
        value_cols = [
            name for name in updates.columns if name not in (*keys, "batch_id")
        ]
        return updates.groupBy(*keys).agg(
            *(F.max_by(c, "batch_id").alias(c) for c in value_cols)
        )
