"""Path and I/O helpers for tables and results, using the same Hadoop file systems as Spark."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# Spark writes this file last, once every task's output is committed.
COMMIT_MARKER = "_SUCCESS"


def join(base: str, *segments: str) -> str:
    """Append path segments to ``base``."""
    return "/".join([str(base).rstrip("/"), *segments])


def literal(location: str) -> str:
    """Escape glob characters in a path so that Spark readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", location)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified ``scheme://authority/path``, without percent-encoding."""
    file_system, path = resolve_hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath()}"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Errors other than "not found" are raised."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and any missing parents."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a small directory, or an empty list if it is missing."""
    file_system, pattern = resolve_hadoop_path(spark, join(literal(directory), "*"))
    return sorted(
        status.getPath().getName() for status in file_system.globStatus(pattern) or []
    )


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted directories under ``parent`` that match a glob and have a commit marker."""
    file_system, marker_pattern = resolve_hadoop_path(
        spark, join(literal(parent), pattern, COMMIT_MARKER)
    )
    markers = file_system.globStatus(marker_pattern) or []
    return sorted(marker.getPath().getParent().toString() for marker in markers)


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    file_system, path = resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as input_stream:
        return bytes(input_stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
    file_system, path = resolve_hadoop_path(spark, location)
    _, temp_path = resolve_hadoop_path(spark, f"{location}.{uuid.uuid4().hex}")
    with closing(file_system.create(temp_path)) as output_stream:
        output_stream.write(text.encode())
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"another writer has created {location}")


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a ZSTD Parquet writer that writes a commit marker and fails if the path exists."""
    return (
        rows.write.format("parquet")
        .mode("errorifexists")
        .option("compression", "zstd")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    )


def read_parquet(
    spark: SparkSession, schema: StructType | str, *paths: str
) -> DataFrame:
    """Read Parquet from the given directories, or return an empty DataFrame if none are given."""
    if not paths:
        return spark.read.schema(schema).parquet().limit(0)
    return spark.read.schema(schema).parquet(*map(literal, paths))


def save_parquet(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` to a new directory as Parquet and read them back."""
    parquet_writer(rows).save(location)
    return read_parquet(rows.sparkSession, rows.schema, location)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
