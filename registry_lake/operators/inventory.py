"""Inventory reports built from bucket listings: record files, orphans, storage usage and diffs."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions import keys, times
from registry_lake.functions.columns import any_of, coalesce_false
from registry_lake.operators.records import get_stored_ids
from registry_lake.sources.buckets import ReadableBucket


def filter_documents(objects: DataFrame) -> DataFrame:
    """Keep objects stored under a document key, adding the parsed record id as ``partida``."""
    candidates = objects.filter(F.col("object_key").startswith(keys.DOCUMENT_PREFIX))
    return candidates.withColumn("partida", keys.document_id("object_key")).dropna(
        subset="partida"
    )


def get_record_files(
    listing: DataFrame, prefixes: Sequence[str] = keys.OUTPUT_PREFIXES
) -> DataFrame:
    """Return one row per id that has a PDF or an OCR output, scanning the listing once.

    The result has ``document_bytes``, ``document_modified`` and ``outputs``, which maps each prefix
    to its output's modification time. Values for missing files are null.
    """
    folder = keys.top_level_folder("object_key")
    is_document = keys.document_id("object_key").isNotNull()

    def max_when(condition: Column, column: str) -> Column:
        return F.max(F.when(condition, F.col(column)))

    output_times = [max_when(folder == prefix, "last_modified") for prefix in prefixes]
    return (
        _get_record_objects(listing, prefixes)
        .dropna(subset="partida")
        .groupBy("partida")
        .agg(
            max_when(is_document, "size_bytes").alias("document_bytes"),
            max_when(is_document, "last_modified").alias("document_modified"),
            F.map_from_arrays(F.lit(list(prefixes)), F.array(*output_times)).alias(
                "outputs"
            ),
        )
    )


def _get_record_objects(listing: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return objects in the document and output folders, with the id parsed from each key, if any."""
    key = F.col("object_key")
    in_documents = key.startswith("documents/")
    in_outputs = any_of(key.startswith(f"{prefix}/") for prefix in prefixes)
    record_id = F.when(in_documents, keys.document_id(key)).otherwise(
        keys.parse_output_id(key)
    )
    return listing.filter(in_documents | in_outputs).withColumn("partida", record_id)


def list_prefixes(bucket: ReadableBucket, prefixes: Sequence[str]) -> DataFrame:
    """List the keys under each literal prefix, using a single listing of their common prefix."""
    unique_prefixes = list(dict.fromkeys(prefixes))
    matching_prefixes = F.filter(
        F.lit(unique_prefixes), lambda prefix: F.startswith("object_key", prefix)
    )
    listing = bucket.listing(os.path.commonprefix(unique_prefixes))
    return listing.select(F.explode(matching_prefixes).alias("key_prefix"), "*")


def find_orphans(
    listing: DataFrame,
    records: DataFrame,
    prefixes: Sequence[str] = keys.OUTPUT_PREFIXES,
) -> DataFrame:
    """Find orphaned PDFs and OCR outputs, labeled ``misnamed``, ``no_record`` or ``no_document``."""
    objects = _get_record_objects(listing, prefixes).select(
        "object_key", "partida", "size_bytes"
    )
    has_valid_id = coalesce_false(keys.is_well_formed_id("partida"))
    # Exclude misnamed objects from the joins to avoid skew on the null join key.
    misnamed_df = objects.filter(~has_valid_id).withColumns(
        {"partida": F.lit(None).cast("string"), "problem": F.lit("misnamed")}
    )
    stored_ids = get_stored_ids(records).withColumn("is_stored", F.lit(True))
    document_ids = filter_documents(listing).select(
        "partida", F.lit(True).alias("has_document")
    )
    problem = F.when(~coalesce_false("is_stored"), "no_record").when(
        ~coalesce_false("has_document"), "no_document"
    )
    unmatched_df = (
        objects.filter(has_valid_id)
        .join(stored_ids, "partida", "left")
        .join(document_ids, "partida", "left")
        .select(*objects.columns, problem.alias("problem"))
        .dropna(subset="problem")
    )
    return unmatched_df.unionByName(misnamed_df).select(
        "object_key", "partida", "problem", "size_bytes"
    )


def summarize_usage(listing: DataFrame) -> DataFrame:
    """Roll up objects and bytes by kind and UTC month, with kind subtotals and a grand total."""
    month = F.substring(
        times.utc_date("last_modified").cast("string"), 1, len("yyyy-MM")
    )
    return (
        listing.withColumns(
            {"kind": keys.classify_key("object_key"), "modified_month": month}
        )
        .rollup("kind", "modified_month")
        .agg(
            F.count("*").alias("objects"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("max_bytes"),
            F.count_if(F.col("size_bytes") == 0).alias("empty_objects"),
        )
    )


def diff_listings(old_listing: DataFrame, new_listing: DataFrame) -> DataFrame:
    """Return the keys ``added``, ``removed`` or ``modified`` between two listings.

    ``remigrate_id`` is the legacy record to migrate again because its JSON or PDF is new or changed.
    """

    def select_metadata(listing: DataFrame, alias: str) -> DataFrame:
        return listing.select(
            "object_key", F.struct("size_bytes", "last_modified").alias(alias)
        )

    key = F.col("object_key")
    old = F.col("old")
    new = F.col("new")
    record_id = keys.legacy_id(key)
    is_migration_source = key.isin(
        keys.metadata_key(record_id), keys.legacy_pdf_key(record_id)
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("modified")
    )
    return (
        select_metadata(old_listing, "old")
        .join(select_metadata(new_listing, "new"), "object_key", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            key,
            change_type.alias("change_type"),
            old["size_bytes"].alias("old_bytes"),
            new["size_bytes"].alias("new_bytes"),
            F.when(new.isNotNull() & is_migration_source, record_id).alias(
                "remigrate_id"
            ),
        )
    )
