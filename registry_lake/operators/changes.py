"""Change detection, version history and point-in-time lookups for registry records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions.columns import all_non_empty
from registry_lake.operators import payloads
from registry_lake.operators.as_of import as_of_join, min_timestamp
from registry_lake.operators.entries import explode_entry_fields
from registry_lake.operators.records import get_latest_per_key, get_stored_ids
from registry_lake.operators.skew import (
    SkewAwareWindow,
    find_hot_keys,
    salted_lookup_join,
)
from registry_lake.schema import RECORD_ID

# CONTENT_COLUMNS holds the registry data; MIGRATED_COLUMNS adds scrape metadata. The search id and
# raw response are never compared, because they vary between scrapes of an unchanged record.
CONTENT_COLUMNS = (
    "oficina_registral",
    "area_registral",
    "total_pages",
    "asientos",
    "fichas",
    "folios",
)
MIGRATED_COLUMNS = (*CONTENT_COLUMNS, "scraped_at", "is_sarp", "sarp_source")


def _hash_columns(columns: Sequence[str]) -> list[Column]:
    """Hash each column with SHA-256 so that comparisons do not shuffle nested data."""
    return [
        F.unhex(F.sha2(F.to_json(F.struct(name)), 256)).alias(name) for name in columns
    ]


def _with_changed_columns(
    hashed_df: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``differences``, listing the columns that differ in any stored row with the same id.

    The value is null if the id is not stored. Comparing against the minimum and maximum stored
    hashes is equivalent to comparing against every stored row.
    """
    stored_hashes = (
        records.select(RECORD_ID, *_hash_columns(columns))
        .groupBy(RECORD_ID)
        .agg(
            F.struct(*(F.array(F.min(c), F.max(c)).alias(c) for c in columns)).alias(
                "stored"
            )
        )
    )
    changed_cols = [
        F.when(F.col("stored")[name] != F.array(name, name), name) for name in columns
    ]
    return hashed_df.join(stored_hashes, RECORD_ID, "left").withColumn(
        "differences",
        F.when(F.col("stored").isNotNull(), F.concat_ws(",", *changed_cols)),
    )


def _classify_change(
    missing_label: str, unchanged_label: str, changed_label: str
) -> Column:
    differences = F.col("differences")
    return (
        F.when(differences.isNull(), missing_label)
        .when(differences == "", unchanged_label)
        .otherwise(changed_label)
    )


def build_change_feed(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Classify the latest valid save for each id as ``insert``, ``update`` or ``unchanged``."""
    hashed_df = payloads.parse_valid_saves(saves).select(
        RECORD_ID, "save_seq", *_hash_columns(CONTENT_COLUMNS)
    )
    latest_saves = get_latest_per_key(hashed_df, RECORD_ID, "save_seq")
    return _with_changed_columns(latest_saves, records, CONTENT_COLUMNS).select(
        F.col(RECORD_ID).alias("partida"),
        "save_seq",
        _classify_change("insert", "unchanged", "update").alias("change_type"),
        F.col("differences").alias("changed_columns"),
    )


def compare_legacy_content(records: DataFrame, legacy_records: DataFrame) -> DataFrame:
    """Classify each legacy record against the table as ``absent``, ``same`` or ``different``."""
    hashed_df = legacy_records.select(RECORD_ID, *_hash_columns(MIGRATED_COLUMNS))
    return _with_changed_columns(hashed_df, records, MIGRATED_COLUMNS).select(
        F.col(RECORD_ID).alias("partida"),
        _classify_change("absent", "same", "different").alias("outcome"),
        F.col("differences").alias("differing_columns"),
    )


def find_new_registrations(records: DataFrame, saves: DataFrame) -> DataFrame:
    """Find titles in saves that are missing from an existing record, with each one's first save."""
    registration_key = [RECORD_ID, "aaTitu", "numTitu"]
    occurrence = F.struct("save_seq", "pos", "saved_at", "codActo")
    saved_entries = explode_entry_fields(
        payloads.parse_valid_saves(saves),
        "aaTitu",
        "numTitu",
        "codActo",
        keep=["save_seq", "saved_at"],
    )
    new_titles = (
        saved_entries.filter(all_non_empty("aaTitu", "numTitu"))
        .groupBy(*registration_key)
        .agg(F.min(occurrence).alias("first"))
        .join(
            explode_entry_fields(records, "aaTitu", "numTitu")
            .select(*registration_key)
            .distinct(),
            registration_key,
            "left_anti",
        )
        .withColumnRenamed(RECORD_ID, "partida")
    )
    hot_keys = find_hot_keys(saves, ["partida"])
    return salted_lookup_join(
        new_titles, get_stored_ids(records), ["partida"], "left_semi", hot_keys
    ).select(
        "partida",
        F.col("aaTitu").alias("aa_titu"),
        F.col("numTitu").alias("num_titu"),
        "first.save_seq",
        "first.saved_at",
        F.col("first.codActo").alias("cod_acto"),
    )


def build_version_history(saves: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, versioned on changes to office, page count or entry count."""
    state = F.struct(
        "oficina_registral", "total_pages", *payloads.section_sizes("asientos")
    )
    states = scratch.checkpoint(
        payloads.parse_valid_saves(saves)
        .select(
            F.col(RECORD_ID).alias("partida"),
            "save_seq",
            "saved_at",
            state.alias("state"),
        )
        .distinct()
    )
    window = SkewAwareWindow(states, ["partida"], ["save_seq"])
    lagged_df = window.previous(states, "before", "state")
    is_change = ~F.col("state").eqNullSafe(F.col("before.state"))
    versioned_df = window.running_count(lagged_df, "own_version", is_change)
    # A version's first save is also grouped with the previous version, to set its valid_to.
    own_version = F.col("own_version")
    target_versions = F.when(
        is_change & (own_version > 1), F.array(own_version, own_version - 1)
    ).otherwise(F.array(own_version))
    is_own_version = F.col("version_no") == own_version
    return (
        versioned_df.withColumn("version_no", F.explode(target_versions))
        .groupBy("partida", "version_no")
        .agg(
            F.min(
                F.when(is_own_version, F.struct("save_seq", "saved_at", "state"))
            ).alias("first"),
            F.count_if(is_own_version).alias("saves"),
            F.min(F.when(~is_own_version, F.col("saved_at"))).alias("valid_to"),
        )
        .select(
            "partida",
            F.col("version_no").cast("int"),
            "first.state.*",
            F.col("first.save_seq").alias("first_seq"),
            "saves",
            F.col("first.saved_at").alias("valid_from"),
            "valid_to",
        )
    )


def replay_lookups(
    requests: DataFrame, saves: DataFrame, records: DataFrame
) -> DataFrame:
    """Resolve each request from the latest ``save`` as of its time, else ``table`` or ``none``."""
    answer = F.struct("save_seq", "total_pages").alias("answer")
    save_events = scratch.checkpoint(
        payloads.parse_valid_saves(saves)
        .select(RECORD_ID, F.col("saved_at").alias("at"), answer)
        .distinct()
    )
    # Give stored rows a null save_seq and the minimum timestamp, so real saves take precedence.
    baseline_events = (
        records.groupBy(RECORD_ID)
        .agg(
            F.lit(None).cast("long").alias("save_seq"),
            F.max("total_pages").alias("total_pages"),
        )
        .select(RECORD_ID, min_timestamp().alias("at"), answer)
    )
    lookups = requests.select(
        "request_id",
        F.col("partida").alias(RECORD_ID),
        F.col("requested_at").alias("at"),
    )
    key_distribution = lookups.select(RECORD_ID, "at").union(
        save_events.select(RECORD_ID, "at")
    )
    resolved_df = as_of_join(
        lookups.distinct(),
        save_events.union(baseline_events),
        [RECORD_ID],
        "at",
        "answer",
        guide=key_distribution,
    )
    source = (
        F.when(F.col("answer").isNull(), "none")
        .when(F.col("answer.save_seq").isNull(), "table")
        .otherwise("save")
    )
    return resolved_df.select("request_id", source.alias("answered_from"), "answer.*")
