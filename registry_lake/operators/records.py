"""Upsert, lookup and deduplication logic for the curated table."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions import json_values, times
from registry_lake.functions.columns import with_column_no_pushdown
from registry_lake.operators.skew import range_partition, salted_lookup_join
from registry_lake.schema import RECORD_ID


def get_stored_ids(records: DataFrame) -> DataFrame:
    """Return the table's distinct ids as a single ``partida`` column."""
    return records.select(F.col(RECORD_ID).alias("partida")).distinct()


def get_latest_per_key(
    df: DataFrame, key: str, order_by: str | Column, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key, plus any ``extra_aggs``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name != key]
    latest_df = df.groupBy(key).agg(
        F.max_by(F.struct(*value_cols), order_by).alias("_row"), *extra_aggs
    )
    return latest_df.select(key, "_row.*", *latest_df.columns[2:])


def upsert(records: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` by id, replacing all matching rows without merging fields.

    ``updates`` must have one row per id and is read twice, so stage it first. Only its ids are
    joined to the table, and both sides come directly from a scan, so adaptive query execution
    (AQE) can split a skewed id.
    """
    unchanged_df = records.join(updates.select(RECORD_ID), RECORD_ID, "left_anti")
    return unchanged_df.unionByName(updates.select(*records.columns))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep one row per id: the most recently scraped, then the most complete. Nulls rank lowest."""
    precedence = F.struct(
        "scraped_at",
        F.array_size("asientos"),
        "total_pages",
        "busqueda_id",
        "oficina_registral",
        "raw_response",
    )
    return get_latest_per_key(records, RECORD_ID, precedence)


def cluster_by_id(records: DataFrame) -> DataFrame:
    """Range-partition and sort by id, so that a lookup can skip all but one output file."""
    return range_partition(records, [RECORD_ID]).sortWithinPartitions(RECORD_ID)


def filter_by_ids(records: DataFrame, ids: DataFrame | Sequence[str]) -> DataFrame:
    """Return the stored rows that match the requested ids.

    ``ids`` is either a DataFrame with a ``partida`` column or a short sequence of ids, which is
    pushed down to the scan as a filter.
    """
    if isinstance(ids, DataFrame):
        requested_ids = ids.select(F.col("partida").alias(RECORD_ID)).distinct()
        return salted_lookup_join(records, requested_ids, [RECORD_ID], "left_semi")
    return records.filter(
        F.col(RECORD_ID).isin([ids] if isinstance(ids, str) else list(ids))
    )


def lookup(records: DataFrame, ids: DataFrame | Sequence[str]) -> DataFrame:
    """Return the latest row for each requested id in the table, with its raw response decoded."""
    return with_decoded_response(deduplicate_records(filter_by_ids(records, ids)))


def with_decoded_response(records: DataFrame) -> DataFrame:
    """Parse ``raw_response`` into a ``reply`` variant, keeping invalid JSON in ``reply_text``."""
    decoded = with_column_no_pushdown(
        records, "reply", json_values.parse_strict_json("raw_response")
    )
    return decoded.withColumn(
        "reply_text", F.when(F.col("reply").isNull(), F.col("raw_response"))
    )


def profile_responses(records: DataFrame) -> DataFrame:
    """Classify each row's raw response by type and extract common fields from JSON objects."""
    response_type = (
        F.when(F.col("raw_response").isNull(), "missing")
        .when(F.col("reply").isNull(), "text")
        .when(json_values.starts_with_object("raw_response"), "object")
        .when(json_values.starts_with_array("raw_response"), "array")
        .otherwise("scalar")
    )
    return with_decoded_response(records).select(
        RECORD_ID,
        response_type.alias("raw_kind"),
        F.col("reply_text").alias("kept_text"),
        F.array_size(json_values.object_entries("reply")).alias("n_keys"),
        json_values.get_string("reply", "$.estado").alias("estado"),
        json_values.get_integer("reply", "$.totalPag").alias("total_pag"),
        json_values.get_string("reply", "$.sitio.vía").alias("via"),
        json_values.get_number("reply", "$.sitio.áreaM2").alias("area_m2"),
    )


def find_stale_records(
    records: DataFrame, as_of: datetime, max_age_seconds: int = times.YEAR
) -> DataFrame:
    """Find records whose last scrape is expired at ``as_of`` (``old``) or undated (``unknown``)."""
    now = times.timestamp_literal(as_of)
    last_scraped = F.col("last_scraped")
    return (
        records.groupBy(RECORD_ID)
        .agg(F.max(times.parse_instant("scraped_at")).alias("last_scraped"))
        .filter(~times.within_ttl(last_scraped, now, max_age_seconds))
        .select(
            RECORD_ID,
            F.when(last_scraped.isNull(), "unknown").otherwise("old").alias("reason"),
            last_scraped,
            times.periods_between(last_scraped, now, times.DAY)
            .cast("int")
            .alias("age_days"),
        )
    )
