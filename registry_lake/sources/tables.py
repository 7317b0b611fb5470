"""Versioned Parquet tables with atomic commits, so readers never see a partial write."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registry_lake.operators.skew import range_partition
from registry_lake.sources import declarations, locations


class MissingTableError(FileNotFoundError):
    """Raised when a required table does not exist."""


class WriterTransaction(NamedTuple):
    """Identifies a write, such as a streaming micro-batch, by writer name and sequence number."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Version:
    """The manifest of one table version.

    Attributes:
        folder: The data folder written by this version.
        kept: The files carried over from earlier versions.
        steps: The last committed transaction number of each writer.
    """

    number: int = 0
    folder: str = ""
    kept: Sequence[str] = ()
    steps: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as numbered versions, of which the highest is current.

    Each write creates a new data folder and commits it by adding a manifest to ``_versions``. A job
    can therefore read the table it is overwriting, and a failed write leaves the previous version
    current. Files are never modified or deleted here. Concurrent writers are not supported.

    Attributes:
        initial: A Parquet file or folder to read until the first version is committed. It is
            never modified.
    """

    spark: SparkSession
    location: str
    schema: StructType
    initial: str | None = None

    def versions(self) -> list[str]:
        """Return the data folder of each version, oldest first."""
        numbers = range(1, self._latest().number + 1)
        return [
            locations.join(self.location, self._version(number).folder)
            for number in numbers
        ]

    def current(self) -> str | None:
        """Return the path or glob of the current version, or ``None`` if there is no table."""
        return self._pattern(self._latest())

    def require(self) -> str:
        """Like :meth:`current`, but raise ``MissingTableError`` if there is no table."""
        current = self.current()
        if current is None:
            raise MissingTableError(f"no table at {self.location}")
        return current

    def read(self, *, required: bool = False) -> DataFrame:
        """Read the current version. A missing table reads as empty unless ``required`` is set."""
        current = self.require() if required else self.current()
        if current is None:
            return locations.read_parquet(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(current)

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Read rows within the min/max range of single-column ``keys_df``, skipping other files."""
        (key_col,) = keys_df.columns
        min_key, max_key = keys_df.agg(F.min(key_col), F.max(key_col)).first()
        return self.read().filter(F.col(key_col).between(min_key, max_key))

    def publish(self, df: DataFrame, *, partition_by: Sequence[str] = ()) -> str:
        """Overwrite the table with ``df`` and return the new data folder, which holds every row.

        A null in a non-nullable column fails the write.
        """
        return self._commit(self._latest(), df, partition_by=partition_by)

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        step: WriterTransaction | None = None,
    ) -> str:
        """Commit a copy-on-write ``transform`` that affects only rows whose key is in ``keys_df``.

        The transform is applied to the files that contain those rows, and its output is
        range-partitioned by key. All other files are carried over unchanged. The table must not be
        partitioned. Pass ``step`` so that a restarted job can call :meth:`has_published` to check
        whether this write was committed.
        """
        latest = self._latest()
        affected_df, retained_files = (
            self._divided(keys_df) if latest.number else (self.read(), [])
        )
        clustered_df = range_partition(
            transform(affected_df), keys_df.columns
        ).sortWithinPartitions(*keys_df.columns)
        return self._commit(latest, clustered_df, kept=retained_files, step=step)

    def has_published(self, step: WriterTransaction) -> bool:
        """Return whether this transaction, or a later one by the same writer, was committed."""
        return self._latest().steps.get(step.writer, -1) >= step.number

    def _divided(self, keys_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the rows of the files to rewrite, and the paths of the unaffected files.

        Only the key column is scanned to find the affected files. If all keys are new, the newest
        file is rewritten, so that small inserts do not create small files.
        """
        key_files_df = self.read_around(keys_df).select(
            *keys_df.columns, "_metadata.file_name"
        )
        matched_files_df = (
            key_files_df.join(keys_df, keys_df.columns, "left_semi")
            .select("file_name")
            .distinct()
        )
        matched_names = {name for (name,) in matched_files_df.collect()}
        files = sorted(
            "/".join(uri.split("/")[-2:]) for uri in self.read().inputFiles()
        )
        affected_files = {
            file for file in files if file.partition("/")[2] in matched_names
        } or set(files[-1:])
        paths = (locations.join(self.location, file) for file in affected_files)
        affected_df = locations.read_parquet(self.spark, self.schema, *paths)
        return affected_df, [file for file in files if file not in affected_files]

    def _commit(
        self,
        latest: _Version,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        kept: Sequence[str] = (),
        step: WriterTransaction | None = None,
    ) -> str:
        number = latest.number + 1
        transactions = latest.steps | dict([step] if step else [])
        version = _Version(
            number, f"v{number:09d}-{uuid.uuid4().hex[:12]}", kept, transactions
        )
        folder = locations.join(self.location, version.folder)
        writer = locations.parquet_writer(self._checked(df))
        writer.save(folder, partitionBy=list(partition_by) or None)
        locations.create_text_file(
            self.spark, self._version_file(number), json.dumps(asdict(version))
        )
        declarations.update_table_locations(
            self.spark, self.location, self._pattern(version)
        )
        return folder

    def _pattern(self, version: _Version) -> str | None:
        if not version.number:
            return self._unversioned()
        by_folder = groupby(
            (file.split("/") for file in version.kept), key=lambda parts: parts[0]
        )
        retained_globs = [
            f"{folder}/{_combine_globs([file for _, file in files])}"
            for folder, files in by_folder
        ]
        return locations.join(
            locations.literal(self.location),
            _combine_globs([*retained_globs, version.folder]),
        )

    def _unversioned(self) -> str | None:
        """Without a manifest, use the last completed folder as the full table, else ``initial``."""
        candidates = locations.list_committed_folders(
            self.spark, self.location, "v[0-9]*-*"
        )
        if (
            not candidates
            and self.initial
            and locations.exists(self.spark, self.initial)
        ):
            candidates = [self.initial]
        return locations.literal(candidates[-1]) if candidates else None

    def _latest(self) -> _Version:
        """Find the latest version by exponential search. Numbers have no gaps, so no listing is needed."""
        number, stride, is_doubling = 0, 1, True
        while stride:
            found = locations.exists(self.spark, self._version_file(number + stride))
            number = number + found * stride
            is_doubling = is_doubling and found
            stride = stride * 2 if is_doubling else stride // 2
        return self._version(number) if number else _Version()

    def _version(self, number: int) -> _Version:
        return _Version(
            **json.loads(locations.read_text(self.spark, self._version_file(number)))
        )

    def _version_file(self, number: int) -> str:
        return locations.join(self.location, "_versions", f"{number:09d}.json")

    def _checked(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"rows do not have the types of the table at {self.location}"
            )
        required_cols = [field.name for field in self.schema if not field.nullable]
        return df.withColumns(
            {
                name: F.coalesce(name, F.raise_error(f"{name} is null"))
                for name in required_cols
            }
        )


def _combine_globs(patterns: Sequence[str]) -> str:
    return patterns[0] if len(patterns) == 1 else "{" + ",".join(patterns) + "}"
