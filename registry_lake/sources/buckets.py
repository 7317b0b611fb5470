"""DataFrame API for buckets: list, read, write and copy objects in bulk from Spark tasks.

Listings fetch object keys eagerly; all other operations are lazy. Writes and copies are
idempotent, so task retries are safe. Materialize their results to avoid re-running them on every
action.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from registry_lake import scratch
from registry_lake.functions import keys
from registry_lake.session import is_local, get_parallelism
from registry_lake.sources import locations
from registry_lake.sources.stores import s3, tasks
from registry_lake.sources.stores.base import KeyRange, Store
from registry_lake.sources.stores.folders import INTERNAL_FOLDER, FolderStore
from registry_lake.sources.stores.scratch import ScratchFolderStore, ScratchS3Store

DEFAULT_CONTENT_TYPE = "application/octet-stream"

LISTING_SCHEMA = (
    StructType()
    .add("object_key", StringType())
    .add("size_bytes", LongType())
    .add("last_modified", TimestampType())
)
_KEY_RANGE_SCHEMA = StructType(
    [StructField(name, StringType()) for name in KeyRange._fields]
)
_SCAN_RESULT_SCHEMA = StructType(
    [*LISTING_SCHEMA.fields, StructField("span", _KEY_RANGE_SCHEMA)]
)
_NAME_SCHEMA = StructType().add("name", StringType())


class ReadableBucket(Protocol):
    """The bucket interface required by read-only jobs.

    ``content`` and ``error`` are both null if the object does not exist; an empty object has empty
    content.
    """

    def listing(self, prefix: str = "") -> DataFrame:
        """Return ``(object_key, size_bytes, last_modified)`` for keys with a literal prefix."""

    def folders(self) -> DataFrame:
        """Return each distinct top-level ``folder`` that contains at least one object."""

    def stat(self, requests_df: DataFrame) -> DataFrame:
        """Return listing rows for the given distinct ``object_key`` values, omitting missing ones."""

    def read(self, requests_df: DataFrame, *, suffix: str = "") -> DataFrame:
        """Add ``content`` and ``error`` to rows that are unique by ``object_key``.

        Passing a ``suffix`` shared by all the keys lets scan-based implementations filter out
        other objects before the shuffle.
        """

    def read_where(self, condition: Column) -> DataFrame:
        """Return the listing rows that match ``condition``, with ``content`` and ``error``."""

    def read_per_folder(self, suffix: str) -> DataFrame:
        """Read ``<folder><suffix>`` for each top-level ``folder`` into ``content`` and ``error``."""

    def live(self) -> ReadableBucket:
        """Return a view of the bucket that lists its current contents, bypassing any inventory."""


def get_top_level_folders(listing_df: DataFrame) -> DataFrame:
    """Return the distinct top-level folders of a listing in a ``folder`` column."""
    return (
        listing_df.select(keys.top_level_folder("object_key").alias("folder"))
        .dropna()
        .distinct()
    )


def raise_on_error(results_df: DataFrame, action_label: str) -> None:
    """Execute a bulk operation and raise ``OSError`` if it failed for any object."""
    error_count, sample_error = results_df.agg(F.count("error"), F.min("error")).first()
    if error_count:
        raise OSError(
            f"{error_count} objects could not be {action_label}, such as: {sample_error}"
        )


def _hash_partition(df: DataFrame, *columns: str) -> DataFrame:
    # Set the partition count explicitly: keys are small, so Spark would otherwise coalesce millions
    # of requests into a few tasks. Partition by the hash because Spark would optimize away a
    # shuffle on the keys the rows were just grouped by, discarding the partition count with it.
    return df.repartition(
        get_parallelism(df.sparkSession), F.xxhash64(*columns or ["object_key"])
    )


def _range_partition_and_sort(df: DataFrame, column: str) -> DataFrame:
    # One task processes a small folder's files sequentially, which avoids random disk access.
    # The input is read twice, the first time to sample the range boundaries.
    partitioned_df = df.repartitionByRange(get_parallelism(df.sparkSession), column)
    return partitioned_df.sortWithinPartitions(column)


def _configure_store(spark: SparkSession, store: Store) -> Store:
    if is_local(spark) and store.root.startswith("file:"):
        # Local disk latency is too low to benefit from concurrent I/O threads.
        store.concurrency = 1
    return store


class Bucket:
    """The objects under a root such as ``s3a://name`` or a directory mounted on all executors.

    ``root`` may also be a preconfigured store. If an ``inventory`` (a listing generated earlier by
    the store) is given, it is used instead of list requests.
    """

    def __init__(
        self, spark: SparkSession, root: str | Store, inventory: DataFrame | None = None
    ) -> None:
        if not isinstance(root, Store):
            uri = locations.qualify_path(spark, root)
            root = _configure_store(
                spark, (s3.S3Store if uri.startswith(s3.SCHEMES) else FolderStore)(uri)
            )
        self.spark = spark
        self._store = root
        self._inventory = inventory

    @property
    def root(self) -> str:
        """The URI that keys are relative to."""
        return self._store.root

    def live(self) -> Bucket:
        """Return the same bucket without its inventory."""
        return Bucket(self.spark, self._store)

    def listing(self, prefix: str = "") -> DataFrame:
        """List the keys that start with ``prefix``, including hidden and empty files.

        No content is read. Any error fails the job, so a partial listing is never returned.
        """
        keys_df = self._names(prefix)
        has_size = F.col("size_bytes").isNotNull()
        return keys_df.where(has_size).union(self.stat(keys_df.where(~has_size)))

    def folders(self) -> DataFrame:
        """Return the top-level folders that contain at least one object."""
        return get_top_level_folders(self._names("", "scan_for_folders"))

    def stat(self, requests_df: DataFrame) -> DataFrame:
        """Fetch metadata for the requested keys without listing the bucket."""
        keys_df = _hash_partition(requests_df.select("object_key"))
        return self._expand(
            keys_df, lambda store, key: filter(None, [store.stat(key)]), LISTING_SCHEMA
        )

    def read(self, requests_df: DataFrame, *, suffix: str = "") -> DataFrame:
        """Add ``content`` and ``error`` columns. A missing object is not an error."""
        return self._extend(
            _hash_partition(requests_df),
            "read",
            ["object_key"],
            "content",
            BinaryType(),
        )

    def read_where(self, condition: Column) -> DataFrame:
        """List the bucket and read the objects that match ``condition``."""
        return self.read(self.listing().where(condition))

    def read_per_folder(self, suffix: str) -> DataFrame:
        """Read the object at ``<folder><suffix>`` for every top-level folder."""
        requests_df = self.folders().withColumn(
            "object_key", F.concat("folder", F.lit(suffix))
        )
        return self.read(requests_df).drop("object_key")

    def write(self, objects_df: DataFrame) -> DataFrame:
        """Write ``content`` to each ``object_key``, with ``content_type`` if given.

        Returns the other columns plus ``size_bytes``, ``error`` and ``uri``. A failed write does
        not stop the others. Rows are not repartitioned, because shuffling content is expensive.
        Rows with the same key must have the same content.
        """
        written_df = self._put(objects_df, "write")
        return written_df.withColumn("uri", keys.object_uri(self.root, "object_key"))

    def copy(self, pairs_df: DataFrame) -> DataFrame:
        """Copy each ``source_key`` to its ``target_key``, overwriting any existing object.

        Adds ``status``: ``copied`` or ``missing``, or null when ``error`` is set.
        """
        return self._per_pair(pairs_df, "copy")

    def compare(self, pairs_df: DataFrame) -> DataFrame:
        """Compare the bytes at each ``source_key`` with those at its ``target_key``.

        Adds ``status``: ``same``, ``different`` or ``missing``, or null when ``error`` is set.
        """
        return self._per_pair(pairs_df, "compare")

    def _put(self, objects_df: DataFrame, action: str) -> DataFrame:
        content_type = (
            F.col("content_type")
            if "content_type" in objects_df.columns
            else F.lit(None)
        )
        requests_df = objects_df.withColumn(
            "content_type", F.coalesce(content_type, F.lit(DEFAULT_CONTENT_TYPE))
        )
        arguments = ["object_key", "content", "content_type"]
        return self._extend(requests_df, action, arguments, "size_bytes", LongType())

    def _per_pair(self, pairs_df: DataFrame, action: str) -> DataFrame:
        partitioned_df = _hash_partition(pairs_df, "target_key")
        return self._extend(
            partitioned_df, action, ["source_key", "target_key"], "status", StringType()
        )

    def _names(self, prefix: str, action: str = "scan") -> DataFrame:
        """List keys using the store method named ``action``. Sizes and timestamps may be null.

        Listing runs in rounds. Each scan lists the start of a key range and splits the remainder,
        so parallelism multiplies with every round.
        """
        if self._inventory is not None:
            return self._inventory.where(F.startswith("object_key", F.lit(prefix)))[
                LISTING_SCHEMA.names
            ]

        def scan_range(store: Store, *range_fields: str | None) -> Iterator[tuple]:
            for item in getattr(store, action)(KeyRange(*range_fields)):
                yield (
                    (None, None, None, item)
                    if isinstance(item, KeyRange)
                    else (*item, None)
                )

        initial_ranges = [
            key_range._asdict() for key_range in self._store.spans(prefix)
        ]
        ranges_df = self.spark.createDataFrame(
            pa.Table.from_pylist(initial_ranges, to_arrow_schema(_KEY_RANGE_SCHEMA))
        )
        scan_results = []
        while not scan_results or not ranges_df.isEmpty():
            partitioned_df = (
                _hash_partition(ranges_df, *KeyRange._fields)
                if scan_results
                else ranges_df
            )
            scan_results.append(
                scratch.checkpoint(
                    self._expand(partitioned_df, scan_range, _SCAN_RESULT_SCHEMA)
                )
            )
            ranges_df = scan_results[-1].dropna(subset="span").select("span.*")
        return (
            reduce(DataFrame.union, scan_results)
            .dropna(subset="object_key")
            .drop("span")
        )

    def _expand(
        self, df: DataFrame, expand: Callable[..., Iterable[tuple]], schema: StructType
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)
        task = partial(
            tasks.expand_rows, store=self._store, expand=expand, schema=arrow_schema
        )
        return df.mapInArrow(task, schema)

    def _extend(
        self,
        df: DataFrame,
        action: str,
        arguments: list[str],
        result_column: str,
        result_type: DataType,
    ) -> DataFrame:
        passthrough_fields = [
            field
            for field in df.schema
            if field.name not in ("content", result_column, "error")
        ]
        task = partial(
            tasks.extend_rows,
            store=self._store,
            action=action,
            arguments=arguments,
            keep=[field.name for field in passthrough_fields],
            result=pa.field(result_column, to_arrow_type(result_type)),
        )
        return df.mapInArrow(
            task,
            StructType(passthrough_fields)
            .add(result_column, result_type)
            .add("error", StringType()),
        )


class ScratchBucket(Bucket):
    """A temporary, private bucket under the scratch root, for dry-running jobs on a copy.

    This is the only bucket type that can delete objects. It generates its own root instead of
    accepting one, so it can only delete data from this run. As a context manager it is deleted on
    exit, so persist any results you need first.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._workspace = scratch.Workspace(spark, "bucket")
        is_s3 = self._workspace.folder.startswith(s3.SCHEMES)
        store = (ScratchS3Store if is_s3 else ScratchFolderStore)(self._workspace)
        super().__init__(spark, _configure_store(spark, store))
        locations.make_folder(spark, self.root)

    @classmethod
    def holding(cls, objects_df: DataFrame) -> ScratchBucket:
        """Create a scratch bucket with one object per ``(object_key, content)``, allowing any key."""
        bucket = cls(objects_df.sparkSession)
        sorted_df = _range_partition_and_sort(
            objects_df.select("object_key", "content"), "object_key"
        )
        raise_on_error(bucket._put(sorted_df, "restore"), "restored")
        return bucket

    def private_folder(self, name: str) -> str:
        """Return an internal path that is deleted with the bucket but not addressable by key."""
        return locations.join(self.root, INTERNAL_FOLDER, name)

    def remove(self, keys_df: DataFrame) -> DataFrame:
        """Delete each ``object_key`` and add ``removed`` and ``error`` columns."""
        bucket = self._remover()
        return bucket._extend(
            _hash_partition(keys_df), "remove", ["object_key"], "removed", BooleanType()
        )

    def __enter__(self) -> ScratchBucket:
        return self

    def __exit__(self, *_: object) -> None:
        with self._workspace:
            if isinstance(self._store, ScratchFolderStore):
                self._empty()

    def _remover(self) -> Bucket:
        is_folder_store = isinstance(self._store, ScratchFolderStore)
        return (
            Bucket(self.spark, self._store.for_removing()) if is_folder_store else self
        )

    def _empty(self) -> None:
        """Delete all files in rounds, distributing the files of large folders across tasks."""
        bucket = self._remover()
        names_df = self.spark.range(1, numPartitions=1).select(F.lit("").alias("name"))
        while True:
            deferred_df = bucket._expand(
                names_df, lambda store, name: zip(store.discard(name)), _NAME_SCHEMA
            )
            remaining_df = scratch.checkpoint(deferred_df)
            if remaining_df.isEmpty():
                return
            names_df = _range_partition_and_sort(remaining_df, "name")


class TableBucket:
    """A read-only view of a bucket that was exported to a table, one row per object."""

    def __init__(self, objects_df: DataFrame) -> None:
        self._objects = objects_df.withColumn("error", F.lit(None).cast("string"))

    def live(self) -> TableBucket:
        """Return ``self``, since the exported table is immutable."""
        return self

    def listing(self, prefix: str = "") -> DataFrame:
        """List the keys that start with ``prefix``."""
        return self._objects.where(F.startswith("object_key", F.lit(prefix)))[
            LISTING_SCHEMA.names
        ]

    def folders(self) -> DataFrame:
        """Return the distinct top-level folders."""
        return get_top_level_folders(self._objects)

    def stat(self, requests_df: DataFrame) -> DataFrame:
        """Return the listing rows for the requested keys."""
        return self.listing().join(requests_df, "object_key", "left_semi")

    def read(self, requests_df: DataFrame, *, suffix: str = "") -> DataFrame:
        """Add ``content`` and ``error`` columns. ``error`` is always null."""
        candidates_df = self._objects.where(F.col("object_key").endswith(suffix))
        # The semi-join keeps unrequested content out of the shuffle when there are few requests.
        matched_df = candidates_df.join(requests_df, "object_key", "left_semi")
        # Never broadcast content: it compresses so well that on-disk size understates memory use.
        contents_df = matched_df.select("object_key", "content", "error").hint("merge")
        partitioned_df = requests_df.repartition(
            get_parallelism(requests_df.sparkSession), "object_key"
        )
        return partitioned_df.join(contents_df, "object_key", "left")

    def read_where(self, condition: Column) -> DataFrame:
        """Read the objects that match ``condition`` by filtering the table scan."""
        return self._objects.where(condition).select(
            *LISTING_SCHEMA.names, "content", "error"
        )

    def read_per_folder(self, suffix: str) -> DataFrame:
        """Read ``<folder><suffix>`` per folder. Only keys are shuffled, to find missing objects."""
        key = F.col("object_key")
        folder = keys.top_level_folder("object_key")
        is_match = key.endswith(suffix) & (key == F.concat(folder, F.lit(suffix)))
        matched_df = self.read_where(is_match).select(
            folder.alias("folder"), "content", "error"
        )
        folder_status_df = self._objects.groupBy(folder.alias("folder")).agg(
            F.max(is_match).alias("found")
        )
        missing_df = folder_status_df.where(
            F.col("folder").isNotNull() & ~F.col("found")
        ).select("folder")
        return matched_df.unionByName(missing_df, allowMissingColumns=True)
