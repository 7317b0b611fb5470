"""Aggregate summaries of the records table by office, area and source, and by search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.columns import sum_or_zero
from registry_lake.functions.times import parse_instant
from registry_lake.operators import inventory
from registry_lake.operators.payloads import section_sizes
from registry_lake.operators.skew import find_hot_keys, salted_lookup_join
from registry_lake.schema import RECORD_ID


def cube(records: DataFrame) -> DataFrame:
    """Count rows, records and pages for every combination of office, area and source flag.

    ``grouping_level`` is a bitmask of rolled-up dimensions: 4 for office, 2 for area, 1 for flag.
    """
    dimensions = ["oficina_registral", "area_registral", "is_sarp"]
    projected_df = records.select(
        *dimensions, RECORD_ID, "total_pages", *section_sizes("fichas", "folios")
    )
    cube_df = projected_df.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_level"),
        F.count("*").alias("row_count"),
        F.count_distinct(RECORD_ID).alias("records"),
        sum_or_zero("total_pages").alias("pages"),
        F.avg("total_pages").alias("avg_pages"),
        F.count_if(F.col("n_fichas") > 0).alias("with_fichas"),
        F.count_if(F.col("n_folios") > 0).alias("with_folios"),
    )
    return cube_df.select("grouping_level", *cube_df.drop("grouping_level").columns)


def summarize_by_search(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Return record, office, page and PDF counts per search, with its start and end times."""
    search_records = records.dropna(subset="busqueda_id")
    scrape_stats = (
        search_records.withColumn("scraped", parse_instant("scraped_at"))
        .groupBy("busqueda_id")
        .agg(
            F.count_distinct("oficina_registral").alias("offices"),
            F.min("scraped").alias("started_at"),
            F.max("scraped").alias("ended_at"),
        )
    )
    pages_per_record = search_records.groupBy(
        "busqueda_id", F.col(RECORD_ID).alias("partida")
    ).agg(F.max("total_pages").alias("pages"))
    documents = inventory.filter_documents(listing).select("partida", "size_bytes")
    search_totals = (
        salted_lookup_join(
            pages_per_record,
            documents,
            ["partida"],
            hot=find_hot_keys(search_records, [RECORD_ID]),
        )
        .groupBy("busqueda_id")
        .agg(
            F.count("*").alias("records"),
            sum_or_zero("pages").alias("pages"),
            F.count("size_bytes").alias("with_document"),
        )
    )
    return search_totals.join(scrape_stats, "busqueda_id").select(
        "busqueda_id",
        "records",
        "offices",
        "pages",
        "with_document",
        "started_at",
        "ended_at",
    )
