"""Plan OCR work: backlog, output expiry, coverage and cache hit rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.functions import json_values, keys, times
from registry_lake.functions.columns import let
from registry_lake.operators import inventory, probes
from registry_lake.operators.as_of import as_of_join, min_timestamp
from registry_lake.operators.records import get_stored_ids
from registry_lake.schema import RECORD_ID


def find_backlog(
    records: DataFrame,
    listing: DataFrame,
    as_of: datetime,
    ttl_seconds: int = times.YEAR,
    prefixes: Sequence[str] = keys.OUTPUT_PREFIXES,
) -> DataFrame:
    """Find the ``missing``, ``expired`` or ``outdated`` outputs of stored records with a PDF.

    An output is ``outdated`` if it is older than the PDF.
    """
    output_modified = F.col("output_modified")
    reason = (
        F.when(output_modified.isNull(), "missing")
        .when(
            ~times.within_ttl(
                output_modified, times.timestamp_literal(as_of), ttl_seconds
            ),
            "expired",
        )
        .when(output_modified < F.col("document_modified"), "outdated")
    )
    return (
        inventory.get_record_files(listing, prefixes)
        .dropna(subset="document_bytes")
        .join(get_stored_ids(records), "partida", "left_semi")
        .select("*", F.explode("outputs").alias("output_prefix", "output_modified"))
        .select(
            F.col("partida").alias(RECORD_ID),
            "output_prefix",
            reason.alias("reason"),
            keys.document_key("partida").alias("document_key"),
            keys.output_key("output_prefix", "partida").alias("output_key"),
            "document_bytes",
        )
        .dropna(subset="reason")
    )


def build_expiry_calendar(
    listing: DataFrame, ttl_seconds: int = times.YEAR
) -> DataFrame:
    """Count the outputs that expire on each UTC day, and those that expire later, per prefix."""
    prefix = keys.top_level_folder("object_key")
    expiry_date = times.utc_date(times.add_seconds("last_modified", ttl_seconds))
    daily_counts = (
        listing.filter(
            (prefix != "") & keys.is_well_formed_id(keys.parse_output_id("object_key"))
        )
        .groupBy(prefix.alias("output_prefix"), expiry_date.alias("expiry_date"))
        .agg(F.count("*").alias("outputs"), F.sum("size_bytes").alias("total_bytes"))
    )
    # The aggregation leaves one row per day, so each window partition stays small.
    latest_first = Window.partitionBy("output_prefix").orderBy(F.desc("expiry_date"))
    return daily_counts.withColumn(
        "still_fresh", F.sum("outputs").over(latest_first) - F.col("outputs")
    )


def compute_readiness(
    listing: DataFrame, as_of: datetime, ttl_seconds: int = times.YEAR
) -> DataFrame:
    """For each id with a file, flag whether it has a PDF, a linked output and a fresh one."""
    output_modified = F.col("outputs")[keys.LINKED]
    return inventory.get_record_files(listing, [keys.LINKED]).select(
        "partida",
        F.col("document_bytes").isNotNull().alias("has_document"),
        output_modified.isNotNull().alias("has_output"),
        times.within_ttl(
            output_modified, times.timestamp_literal(as_of), ttl_seconds
        ).alias("has_fresh_output"),
    )


def compute_office_coverage(
    records: DataFrame,
    listing: DataFrame,
    as_of: datetime,
    ttl_seconds: int = times.YEAR,
) -> DataFrame:
    """Count records per office, and those with a PDF, a linked output, a fresh one or all three."""
    return (
        records.select("oficina_registral", F.col(RECORD_ID).alias("partida"))
        .distinct()
        .join(compute_readiness(listing, as_of, ttl_seconds), "partida", "left")
        .groupBy("oficina_registral")
        .agg(
            F.count("*").alias("records"),
            F.count_if("has_document").alias("with_document"),
            F.count_if("has_output").alias("with_output"),
            F.count_if("has_fresh_output").alias("with_fresh_output"),
            F.count_if(F.col("has_document") & F.col("has_fresh_output")).alias(
                "ready"
            ),
        )
        .withColumn("ready_share", F.col("ready") / F.col("records"))
    )


def count_cache_hits(
    requests: DataFrame, uploads: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count the requests whose output was fresh, expired or missing, per UTC day and prefix.

    Each request is matched against the listed object and any uploads up to the request time.
    """
    request_events = (
        probes.with_output_key(requests.dropna(subset="partida"))
        .select(
            "request_id", "object_key", "output_prefix", "ttl_seconds", "requested_at"
        )
        .withColumnRenamed("requested_at", "at")
    )
    upload_events = uploads.dropna(subset="body").select(
        keys.output_key("output_prefix", "partida").alias("object_key"),
        F.col("uploaded_at").alias("at"),
        F.col("uploaded_at").alias("written_at"),
    )
    listed_outputs = listing.filter(F.col("object_key").contains("_ocr_")).select(
        "object_key",
        min_timestamp().alias("at"),
        F.col("last_modified").alias("written_at"),
    )
    joined = as_of_join(
        request_events.distinct(),
        upload_events.distinct().union(listed_outputs),
        ["object_key"],
        "at",
        "written_at",
        guide=request_events.select("object_key", "at").union(
            upload_events.select("object_key", "at")
        ),
    )
    has_output = F.col("written_at").isNotNull()
    is_fresh = times.within_ttl("written_at", "at", F.col("ttl_seconds"))
    return (
        joined.groupBy(times.utc_date("at").alias("request_date"), "output_prefix")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_fresh).alias("fresh"),
            F.count_if(has_output & ~is_fresh).alias("expired"),
            F.count_if(~has_output).alias("missing"),
        )
        .withColumn("hit_rate", F.col("fresh") / F.col("requests"))
    )


def texts(outputs: DataFrame) -> DataFrame:
    """Extract ``ocr_text`` from each OCR output's content, or the ``reason`` that it has none.

    The reason is ``unreadable`` if the content is not a single strict UTF-8 JSON object, and
    ``no_text`` if its ``texto`` field is missing or not a string.
    """
    body = F.try_validate_utf8(F.col("content").cast("string"))

    def get_failure_reason(parsed: Column) -> Column:
        is_unreadable = parsed.isNull() | ~json_values.starts_with_object(body)
        is_text_missing = json_values.get_string(parsed, "$.texto").isNull()
        return F.when(is_unreadable, "unreadable").when(is_text_missing, "no_text")

    text = json_values.parse_with_schema(body, "texto string")["texto"]
    return outputs.withColumn(
        "reason", let(json_values.parse_json_structure(body), get_failure_reason)
    ).select(
        keys.top_level_folder("object_key").alias("output_prefix"),
        keys.parse_output_id("object_key").alias("partida"),
        "object_key",
        "last_modified",
        F.when(F.col("reason").isNull(), text).alias("ocr_text"),
        "reason",
        F.col("error").alias("detail"),
    )
