"""Record lineage: relationships through shared titles and parent records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions import times
from registry_lake.functions.columns import all_non_empty, coalesce_false
from registry_lake.operators import graph, ocr
from registry_lake.operators.entries import (
    TITLE_FIELDS,
    explode_entry_fields,
    get_titled_entries,
)
from registry_lake.operators.probes import with_has_metadata
from registry_lake.operators.skew import find_hot_keys, salted_lookup_join
from registry_lake.schema import RECORD_ID


def _get_stored_nodes(records: DataFrame) -> DataFrame:
    return records.select(F.col(RECORD_ID).alias("node")).distinct()


def build_parent_edges(records: DataFrame) -> DataFrame:
    """Return the distinct ``(node, parent)`` edges referenced by entries, excluding self-loops."""
    return (
        explode_entry_fields(records, "numPartida")
        .filter(all_non_empty("numPartida") & (F.col("numPartida") != F.col(RECORD_ID)))
        .select(F.col(RECORD_ID).alias("node"), F.col("numPartida").alias("parent"))
        .distinct()
    )


def group_by_shared_titles(records: DataFrame) -> DataFrame:
    """Group records into connected components by shared title, labelled by their minimum id.

    Records that share a title are linked to the smallest id among them rather than pairwise, so
    each title produces fewer edges than it has records.
    """
    title_nodes = scratch.checkpoint(
        get_titled_entries(records)
        .select(*TITLE_FIELDS, F.col(RECORD_ID).alias("node"))
        .distinct()
    )
    shared_titles = (
        title_nodes.groupBy(*TITLE_FIELDS)
        .agg(F.min("node").alias("other"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    members = graph.connected_components(
        salted_lookup_join(title_nodes, shared_titles, TITLE_FIELDS, "inner")
    )
    sizes = members.groupBy("component").agg((F.count("*") + 1).alias("size"))
    labelled = _get_stored_nodes(records).join(members, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    return salted_lookup_join(
        labelled, sizes, ["component"], hot=find_hot_keys(members, ["component"])
    ).select(
        F.col("node").alias(RECORD_ID),
        F.col("component").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )


def find_origins(records: DataFrame) -> DataFrame:
    """Find each record's nearest root, stored or only referenced; null if a cycle reaches none."""
    stored_nodes = _get_stored_nodes(records)
    derived = graph.nearest_roots(build_parent_edges(records)).withColumn(
        "is_derived", F.lit(True)
    )
    is_derived = coalesce_false("is_derived")
    origins = stored_nodes.join(derived, "node", "left").select(
        F.col("node").alias(RECORD_ID),
        F.when(is_derived, F.col("root")).otherwise(F.col("node")).alias("root_id"),
        F.when(is_derived, F.col("depth")).otherwise(0).cast("int").alias("depth"),
    )
    roots = stored_nodes.select(
        F.col("node").alias("root_id"), F.lit(True).alias("root_stored")
    )
    return salted_lookup_join(
        origins, roots, ["root_id"], hot=find_hot_keys(derived, ["root"])
    ).select(
        *origins.columns,
        F.when(F.col("root_id").isNotNull(), coalesce_false("root_stored")).alias(
            "root_stored"
        ),
    )


def compute_ancestor_readiness(
    records: DataFrame,
    listing: DataFrame,
    as_of: datetime,
    ttl_seconds: int = times.YEAR,
) -> DataFrame:
    """Count each record's ancestors and those missing a row, a PDF or a fresh linked OCR output."""
    parent_edges = scratch.checkpoint(build_parent_edges(records))
    node_ids = parent_edges.select(
        F.explode(F.array("node", "parent")).alias("partida")
    ).distinct()
    missing_checks = {
        "no_metadata": "has_metadata",
        "no_document": "has_document",
        "no_fresh_output": "has_fresh_output",
    }
    weights = (
        with_has_metadata(node_ids, records)
        .join(ocr.compute_readiness(listing, as_of, ttl_seconds), "partida", "left")
        .select(
            F.col("partida").alias("node"),
            F.lit(1).cast("long").alias("ancestors"),
            *(
                (~coalesce_false(flag)).cast("long").alias(name)
                for name, flag in missing_checks.items()
            ),
        )
    )
    return (
        _get_stored_nodes(records)
        .join(graph.ancestor_totals(parent_edges, weights), "node", "left")
        .fillna(0)
        .withColumn("is_ready", F.greatest(*missing_checks) == 0)
        .withColumnRenamed("node", RECORD_ID)
    )
