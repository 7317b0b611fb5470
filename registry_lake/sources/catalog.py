"""SQL access to the curated table: register it, run queries and export results as text."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from registry_lake.functions.conform import as_json_text
from registry_lake.sources import locations
from registry_lake.sources.declarations import (
    declare_external_table,
    quote_identifier,
    quote_literal,
)
from registry_lake.sources.tables import Table

DEFAULT_DATABASE = "registry"
TABLE_NAME = "partidas"

# RFC 4180 quoting, preserving whitespace and line breaks within values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def register_table(
    table: Table,
    database: str = DEFAULT_DATABASE,
    name: str = TABLE_NAME,
    schema: StructType | None = None,
) -> str:
    """Register an external SQL table that tracks writes to ``table`` and return its full name.

    Re-registering is safe: the SQL table is never dropped, so data files and running queries are
    unaffected. A narrower ``schema`` creates a table over the same files that reads only those
    fields, even when a query tests whole array elements and so prevents Spark's schema pruning.
    """
    spark, data_path = table.spark, table.require()
    if not spark.catalog.databaseExists(quote_identifier(database)):
        # Use a separate empty directory so that dropping the database cannot delete table data.
        database_path = locations.join(
            locations.qualify_path(spark, table.location), f"_{database}.db"
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)} LOCATION {quote_literal(database_path)}"
        )
    full_name = f"{quote_identifier(database)}.{quote_identifier(name)}"
    declare_external_table(
        spark, full_name, schema or table.schema, table.location, data_path
    )
    return full_name


def run_sql(
    spark: SparkSession,
    sql: str,
    *,
    database: str = DEFAULT_DATABASE,
    output: str | None = None,
    as_csv: bool = False,
    timeout_seconds: float | None = None,
) -> DataFrame:
    """Run a Spark SQL query, resolving unqualified table names against ``database``.

    If ``output`` is given, the result is written there as Parquet or CSV and read back. If that
    takes longer than ``timeout_seconds``, the query is cancelled and ``TimeoutError`` is raised.
    """
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        result = spark.sql(sql)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)
    if output is None:
        return result
    with _query_timeout(spark, timeout_seconds):
        return (
            save_csv(result, output)
            if as_csv
            else locations.save_parquet(result, output)
        )


def stringify(result: DataFrame) -> DataFrame:
    """Cast columns to strings, nested types as JSON, preserving nulls and duplicate names."""
    renamed_df = result.toDF(
        *(f"c{position}" for position in range(len(result.columns)))
    )
    string_columns = [
        as_json_text(renamed_df[field.name], field.dataType)
        for field in renamed_df.schema
    ]
    return renamed_df.select(*string_columns).toDF(*result.columns)


def save_csv(result: DataFrame, location: str) -> DataFrame:
    """Write ``result`` to a new directory as CSV with a header and read it back.

    Nulls are written as empty fields and empty strings as ``""``, so they remain distinguishable.
    A single-column result is padded with an empty second column, because a null row would
    otherwise be a blank line and be skipped on read.
    """
    string_df = stringify(result)
    if len(result.columns) == 1:
        string_df = string_df.select("*", F.lit(None).cast("string").alias("_"))
    string_df = string_df.toDF(*_deduplicate_names(string_df.columns))
    string_df.write.csv(location, mode="errorifexists", **_CSV_OPTIONS)
    # Spark reads both empty fields and "" as null unless nullValue is set to another string.
    stored_df = result.sparkSession.read.csv(
        locations.literal(location),
        schema=string_df.schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **_CSV_OPTIONS,
    )
    return stored_df.drop(*string_df.columns[len(result.columns) :]).toDF(
        *result.columns
    )


def _deduplicate_names(names: list[str]) -> list[str]:
    unique_names: dict[str, str] = {}
    for name in names:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return list(unique_names.values())


@contextmanager
def _query_timeout(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    sc = spark.sparkContext
    job_tag = f"sql-{uuid.uuid4().hex}"
    finished = threading.Event()
    timed_out = threading.Event()

    def cancel_on_timeout() -> None:
        # A query runs as several jobs and the timeout may fire between them, so keep cancelling.
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            timed_out.set()
            sc.cancelJobsWithTag(job_tag)
            wait_seconds = 0.1

    sc.addJobTag(job_tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    except Exception as error:
        if timed_out.is_set():
            raise TimeoutError(
                f"the query took longer than {seconds} seconds"
            ) from error
        raise
    finally:
        finished.set()
        sc.removeJobTag(job_tag)
