"""Analytical queries over the stored records: entries, pages, titles and lineage."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registry_lake import scratch
from registry_lake.jobs import curate
from registry_lake.operators import entries, holdings, lineage, pages
from registry_lake.plans.clock import SNAPSHOT_TIME
from registry_lake.sources.snapshot import Snapshot


def export_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the entries as a flat, typed table partitioned by year, and return its rows."""
    field_paths = (f"asientos.{name}" for name in entries.FLAT_FIELDS)
    records = Snapshot(spark, data_dir).records("oficina_registral", *field_paths)
    return curate.export_entries(
        records, scratch.new_scratch_path(spark, "entries")
    ).read()


def page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every page of every record with its parent entry, card or folio."""
    return pages.index(Snapshot(spark, data_dir).records(*pages.INDEX_PATHS))


def page_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page ranges within a record's declared page count that are missing from its lists."""
    return pages.find_page_gaps(Snapshot(spark, data_dir).records())


def first_nonempty_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's first non-empty page list among its entries and among its cards."""
    return pages.get_first_page_lists(Snapshot(spark, data_dir).records())


def latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest entry for each record and rubric."""
    return entries.get_latest_by_rubric(Snapshot(spark, data_dir).records())


def open_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mortgages and other charges that have not been released."""
    return entries.find_unreleased_charges(Snapshot(spark, data_dir).records())


def monthly_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per office and month, with trailing-year and prior-year month counts."""
    return entries.count_registrations_by_month(Snapshot(spark, data_dir).records())


def most_transferred_records(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the records with the most ownership transfers in each office."""
    return entries.rank_most_transferred(Snapshot(spark, data_dir).records(), top)


def act_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between a record's consecutive acts, with the time between them."""
    return entries.count_act_transitions(Snapshot(spark, data_dir).records())


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filed titles that were registered in more than one record."""
    return entries.find_shared_titles(Snapshot(spark, data_dir).records())


def holdings_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and pages by office, area and source flag, including all subtotals."""
    return holdings.cube(Snapshot(spark, data_dir).records())


def search_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the results of each search and when it ran."""
    snapshot = Snapshot(spark, data_dir)
    return holdings.summarize_by_search(snapshot.records(), snapshot.listing())


def title_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of records linked by shared titles."""
    return lineage.group_by_shared_titles(Snapshot(spark, data_dir).records())


def record_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each record through splits and mergers to its root ancestor."""
    return lineage.find_origins(Snapshot(spark, data_dir).records())


def linked_ocr_closure(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Check whether each record's ancestors are all stored with a PDF and fresh linked output."""
    snapshot = Snapshot(spark, data_dir)
    return lineage.compute_ancestor_readiness(
        snapshot.records(), snapshot.listing(), as_of
    )
