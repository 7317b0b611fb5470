"""Spark session defaults. The library also works with any caller-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint on every iteration; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "registry-lake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the number of shuffle partitions, and at least one per core.

    Spark's default partition count is too high for a single machine, so local mode ignores it. On
    a cluster it is more reliable than the core count, as executors may still be starting.
    """
    config_key = "spark.sql.shuffle.partitions"
    shuffle_partitions = (
        spark.conf.get(config_key, "1")
        if is_local(spark)
        else spark.conf.get(config_key)
    )
    return max(int(shuffle_partitions), spark.sparkContext.defaultParallelism)
