"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Nothing is held on an executor's own disk or memory, so losing one never loses a result.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from registry_lake.session import is_local, overriding
from registry_lake.sources import locations

_WRITE_SETTINGS = {
    # Free executor disk space: upstream shuffle files are not needed once the result is saved.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed joins even at the cost of an extra shuffle, including in caller-built sessions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions may fall back to a temporary one."""
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None) or current_checkpoint_dir
    )
    if not scratch_root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="registry-lake-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        scratch_root = temp_dir.name
    if not current_checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    name = f"{prefix}-{uuid.uuid4().hex}"
    return locations.qualify_path(
        spark, locations.join(get_scratch_root(spark), "registry-lake", name)
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Intended for narrow rows read in full."""
    get_scratch_root(df.sparkSession)
    with overriding(df.sparkSession, _WRITE_SETTINGS):
        return df.checkpoint()


class Workspace:
    """A temporary directory for one job's large intermediate tables, deleted on context exit.

    It generates its own path instead of accepting one, so it can only delete data from this run.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, prefix)

    @property
    def folder(self) -> str:
        """The path of the workspace directory."""
        return self._folder

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. Intended for wide rows that benefit from column pruning."""
        with overriding(df.sparkSession, _WRITE_SETTINGS):
            return locations.save_parquet(
                df, locations.join(self._folder, uuid.uuid4().hex)
            )

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_: object) -> None:
        file_system, path = locations.resolve_hadoop_path(self._spark, self._folder)
        file_system.delete(path, True)
