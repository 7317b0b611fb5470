"""Writing, reading and querying the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions import json_values
from registry_lake.functions.columns import sum_or_zero
from registry_lake.jobs import curate
from registry_lake.lake import Lake
from registry_lake.operators import records
from registry_lake.operators.payloads import section_sizes
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID, prune_schema
from registry_lake.sources import catalog
from registry_lake.sources.snapshot import Snapshot
from registry_lake.sources.tables import Table

# Snapshot queries register tables here to avoid colliding with real ones in the default database.
SNAPSHOT_DATABASE = "registry_snapshot"

# A pruned SQL table over the same files, for queries that need only two of an entry's 25 fields.
ACTS_TABLE = "partida_acts"
ACTS_SCHEMA = prune_schema(
    [
        RECORD_ID,
        "oficina_registral",
        "total_pages",
        "asientos.codActo",
        "asientos.numPag",
    ]
)

ENTRIES_BY_OFFICE_AND_ACT = """
    SELECT oficina_registral,
           entry.codActo AS cod_acto,
           count(DISTINCT partida_registral) AS records,
           count(*) AS entries,
           coalesce(sum(entry.numPag), 0) AS pages
    FROM partida_acts LATERAL VIEW explode(asientos) AS entry
    WHERE entry IS NOT NULL
    GROUP BY oficina_registral, entry.codActo
"""

ROWS_BY_AREA = """
    SELECT area_registral, count(*) AS row_count, count(DISTINCT partida_registral) AS records
    FROM partidas
    GROUP BY area_registral
"""

HOLDINGS_BY_OFFICE = """
    SELECT oficina_registral,
           count(*) AS row_count,
           count(DISTINCT partida_registral) AS records,
           coalesce(sum(array_size(array_compact(asientos))), 0) AS entries,
           coalesce(sum(total_pages), 0) AS pages
    FROM partida_acts
    GROUP BY oficina_registral
"""

_SUMMARY_COLUMNS = ("busqueda_id", "oficina_registral", "total_pages", "scraped_at")


def _create_scratch_table(spark: SparkSession) -> Table:
    return Table(spark, scratch.new_scratch_path(spark, "curated"), RECORD_SCHEMA)


def _write_scratch_table(rows: DataFrame) -> Table:
    table = _create_scratch_table(rows.sparkSession)
    table.publish(rows)
    return table


def _declared(table: Table) -> Table:
    catalog.register_table(table, SNAPSHOT_DATABASE)
    catalog.register_table(table, SNAPSHOT_DATABASE, ACTS_TABLE, ACTS_SCHEMA)
    return table


def scan_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table, then read it and a missing table, and return summary statistics for each."""

    def summarize(state: str, df: DataFrame) -> DataFrame:
        page_lists = F.col("asientos.listPag")
        return df.agg(
            F.lit(state).alias("table_state"),
            F.count("*").alias("row_count"),
            F.count_distinct(RECORD_ID).alias("distinct_ids"),
            sum_or_zero(F.array_size(page_lists)).alias("entries"),
            sum_or_zero(F.array_size(F.flatten(F.array_compact(page_lists)))).alias(
                "listed_pages"
            ),
            F.lit(",".join(df.columns)).alias("column_names"),
        )

    present = _write_scratch_table(Snapshot(spark, data_dir).records())
    missing = _create_scratch_table(spark)
    return summarize("present", present.read()).union(
        summarize("missing", missing.read())
    )


def write_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the table range-partitioned by id for fast lookups, and read its rows back."""
    table = _write_scratch_table(
        records.cluster_by_id(Snapshot(spark, data_dir).records())
    )
    return table.read().select(RECORD_ID, *_SUMMARY_COLUMNS, *section_sizes())


def curated_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's distinct ids. Raises an error if the table is missing."""
    return records.get_stored_ids(
        Snapshot(spark, data_dir).scratch_table().read(required=True)
    )


def upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged saves and return the table. The last save replaces the whole record."""
    snapshot = Snapshot(spark, data_dir)
    lake = Lake.view_of(snapshot)
    curate.apply_saves(lake.table, snapshot.table("record_saves"), lake.reports)
    return lake.table.read().select(
        RECORD_ID, *_SUMMARY_COLUMNS, "is_sarp", *section_sizes()
    )


def compact_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the table to one row per id and return each row with its dropped duplicate count."""
    table = Snapshot(spark, data_dir).scratch_table()
    duplicate_counts = (
        table.read().groupBy(RECORD_ID).agg((F.count("*") - 1).alias("rows_dropped"))
    )
    curate.compact(table)
    compacted_df = table.read().select(
        RECORD_ID, *_SUMMARY_COLUMNS, *section_sizes("asientos")
    )
    return compacted_df.join(duplicate_counts, RECORD_ID)


def conform_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a scraper's typed export into a new table; return row outcomes and stored values."""
    table = _create_scratch_table(spark)
    export_df = Snapshot(spark, data_dir).table("typed_scrapes")
    outcomes = curate.load_typed(
        table, export_df, scratch.new_scratch_path(spark, "reports")
    )
    first_entry = F.get("asientos", 0)
    loaded_df = table.read().select(
        RECORD_ID,
        "busqueda_id",
        "total_pages",
        *section_sizes("asientos", "folios"),
        first_entry["codActo"].alias("first_cod_acto"),
        F.get(first_entry["listPag"], 0)["pagina"].alias("first_pagina"),
        "raw_response",
    )
    is_stored = F.col("outcome") == "stored"
    stored_df = outcomes.filter(is_stored).join(loaded_df, RECORD_ID)
    return outcomes.filter(~is_stored).unionByName(stored_df, allowMissingColumns=True)


def lookup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored record for each requested id, with its raw response decoded."""
    snapshot = Snapshot(spark, data_dir)
    # Prune columns before the shuffle. One nested field is enough to count the entries.
    stored_df = snapshot.records(*_SUMMARY_COLUMNS, "raw_response", "asientos.codActo")
    return records.lookup(stored_df, snapshot.table("lookup_requests")).select(
        F.col(RECORD_ID).alias("partida"),
        *_SUMMARY_COLUMNS,
        *section_sizes("asientos"),
        F.col("reply").isNotNull().alias("decoded"),
        json_values.get_string("reply", "$.estado").alias("estado"),
        F.col("reply_text").alias("raw_text"),
    )


def decode_raw_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw response and extract its common fields, keeping invalid JSON as text."""
    return records.profile_responses(Snapshot(spark, data_dir).records())


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the snapshot's table in place as a SQL table; count rows and records per area."""
    catalog.register_table(Snapshot(spark, data_dir).scratch_table(), SNAPSHOT_DATABASE)
    return catalog.run_sql(spark, ROWS_BY_AREA, database=SNAPSHOT_DATABASE)


def sql_query(
    spark: SparkSession, data_dir: str, *, sql: str = ENTRIES_BY_OFFICE_AND_ACT
) -> DataFrame:
    """Write and register the table, then run ``sql`` (by default, entries per office and act)."""
    _declared(_write_scratch_table(Snapshot(spark, data_dir).records()))
    output_path = scratch.new_scratch_path(spark, "results")
    return catalog.run_sql(spark, sql, database=SNAPSHOT_DATABASE, output=output_path)


def sql_after_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the table once and query totals per office before and after applying the saves."""

    def query_office_totals(phase: str) -> DataFrame:
        output_path = scratch.new_scratch_path(spark, "results")
        totals_df = catalog.run_sql(
            spark, HOLDINGS_BY_OFFICE, database=SNAPSHOT_DATABASE, output=output_path
        )
        return totals_df.select(F.lit(phase).alias("phase"), "*")

    snapshot = Snapshot(spark, data_dir)
    table = _declared(_write_scratch_table(records.cluster_by_id(snapshot.records())))
    before_df = query_office_totals("before")
    curate.apply_saves(
        table,
        snapshot.table("record_saves"),
        scratch.new_scratch_path(spark, "reports"),
    )
    return before_df.union(query_office_totals("after"))


def stringify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a query result to CSV as strings, preserving nulls, and read its rows back."""
    columns = (
        RECORD_ID,
        "oficina_registral",
        "total_pages",
        "is_sarp",
        "raw_response",
        "folios",
    )
    result = Snapshot(spark, data_dir).records().select(*columns)
    return catalog.save_csv(result, scratch.new_scratch_path(spark, "results"))
