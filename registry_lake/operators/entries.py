"""Queries over registry entries: current status, charges, transfers, titles and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions.columns import all_non_empty
from registry_lake.functions.times import parse_entry_date
from registry_lake.operators.skew import SkewAwareWindow
from registry_lake.schema import RECORD_ID

# Rubric letters (letraRubro).
OWNERSHIP_RUBRIC = "C"
CHARGE_RUBRIC = "D"
RELEASE_RUBRIC = "E"

# The composite key of a filed title: zone, office, year and number.
TITLE_FIELDS = ("regPubId", "oficRegId", "aaTitu", "numTitu")

# The entry fields required by `flatten_entries`.
FLAT_FIELDS = (
    "codActo",
    "letraRubro",
    "aaTitu",
    "numTitu",
    "numPag",
    "fechaInscripcion",
)


def explode_entry_fields(
    records: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode entries into rows with the record id, ``keep`` columns, ``pos`` and ``fields``.

    Zipping the fields instead of exploding whole structs lets the scan prune unused nested columns.
    A null array element produces a row whose entry fields are all null.
    """
    zipped = F.arrays_zip(*(F.col("asientos")[field].alias(field) for field in fields))
    exploded = records.select(
        RECORD_ID, *keep, F.posexplode(zipped).alias("pos", "entry")
    )
    return exploded.select(RECORD_ID, *keep, "pos", "entry.*")


def _explode_dated_entries(
    records: DataFrame, *fields: str, keep: Sequence[str] = ()
) -> DataFrame:
    entries = explode_entry_fields(records, "fechaInscripcion", *fields, keep=keep)
    return entries.withColumn("entry_date", parse_entry_date("fechaInscripcion"))


def flatten_entries(records: DataFrame) -> DataFrame:
    """Return one typed row per non-null entry, with its date and year if the date is valid."""
    entry_date = parse_entry_date("entry.fechaInscripcion")
    return (
        records.select("*", F.posexplode("asientos").alias("pos", "entry"))
        .dropna(subset="entry")
        .select(
            RECORD_ID,
            "oficina_registral",
            "pos",
            F.col("entry.codActo").alias("cod_acto"),
            F.col("entry.letraRubro").alias("letra_rubro"),
            F.col("entry.aaTitu").alias("aa_titu"),
            F.col("entry.numTitu").alias("num_titu"),
            F.col("entry.numPag").alias("num_pag"),
            entry_date.alias("entry_date"),
            F.year(entry_date).alias("entry_year"),
        )
    )


def get_latest_by_rubric(records: DataFrame) -> DataFrame:
    """Return the latest dated entry per record and rubric, breaking ties by the later title."""
    entry = F.struct(
        "entry_date",
        F.col("aaTitu").alias("aa_titu"),
        F.col("numTitu").alias("num_titu"),
        F.col("codActo").alias("cod_acto"),
    )
    return (
        _explode_dated_entries(records, "letraRubro", "aaTitu", "numTitu", "codActo")
        .dropna(subset=["letraRubro", "entry_date"])
        .groupBy(RECORD_ID, F.col("letraRubro").alias("letra_rubro"))
        .agg(F.max(entry).alias("latest"))
        .select(RECORD_ID, "letra_rubro", "latest.*")
    )


def find_unreleased_charges(records: DataFrame) -> DataFrame:
    """Find charges that are not referenced by any release in the same record.

    A charge and its releases share a grouping key, so one aggregation replaces a self-join.
    """
    is_charge = F.col("letraRubro") == CHARGE_RUBRIC
    charge_number = F.when(is_charge, F.col("nsAsiento")).otherwise(F.col("numRef"))
    return (
        _explode_dated_entries(records, "letraRubro", "nsAsiento", "numRef", "codActo")
        .filter(
            F.col("letraRubro").isin(CHARGE_RUBRIC, RELEASE_RUBRIC)
            & all_non_empty(charge_number)
        )
        .groupBy(RECORD_ID, charge_number.alias("ns_asiento"))
        .agg(
            F.every(is_charge).alias("is_open"),
            F.min("codActo").alias("cod_acto"),
            F.min("entry_date").alias("entry_date"),
        )
        .filter("is_open")
        .drop("is_open")
    )


def count_registrations_by_month(records: DataFrame) -> DataFrame:
    """Count entries per office and month, with trailing 12-month and prior-year month counts."""
    monthly_counts = (
        _explode_dated_entries(records, keep=["oficina_registral"])
        .dropna(subset="entry_date")
        .groupBy(
            "oficina_registral", F.trunc("entry_date", "month").alias("month_start")
        )
        .agg(
            F.count("*").alias("entries"), F.count_distinct(RECORD_ID).alias("records")
        )
    )
    # Each window partition has at most one row per month, so its size is bounded.
    month_index = F.year("month_start") * 12 + F.month("month_start")
    month_window = Window.partitionBy("oficina_registral").orderBy(month_index)
    prior_year_count = F.sum("entries").over(month_window.rangeBetween(-12, -12))
    return monthly_counts.withColumns(
        {
            "trailing_year": F.sum("entries").over(month_window.rangeBetween(-11, 0)),
            "year_before": F.coalesce(prior_year_count, F.lit(0)),
        }
    )


def rank_most_transferred(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` records per office, ranked by number of distinct ownership titles."""
    transfer_counts = (
        explode_entry_fields(
            records, "letraRubro", "aaTitu", "numTitu", keep=["oficina_registral"]
        )
        .filter(
            (F.col("letraRubro") == OWNERSHIP_RUBRIC)
            & all_non_empty("aaTitu", "numTitu")
        )
        .groupBy("oficina_registral", RECORD_ID)
        .agg(F.count_distinct("aaTitu", "numTitu").alias("transfers"))
    )
    # Spark applies the rank filter in every task before it shuffles by office.
    rank_window = Window.partitionBy("oficina_registral").orderBy(
        F.desc("transfers"), RECORD_ID
    )
    return (
        transfer_counts.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select("oficina_registral", "rank_no", RECORD_ID, "transfers")
    )


def count_act_transitions(records: DataFrame) -> DataFrame:
    """Count transitions between consecutive acts within a record, with the median gap in days."""
    acts = scratch.checkpoint(
        _explode_dated_entries(records, "codActo")
        .select(RECORD_ID, F.unix_date("entry_date").alias("day"), "codActo")
        .dropna()
        .distinct()
    )
    lagged_df = SkewAwareWindow(acts, [RECORD_ID], ["day", "codActo"]).previous(
        acts, "before"
    )
    # Compute the exact median from a histogram, which has at most one bin per possible gap.
    histogram = (
        lagged_df.dropna(subset="before")
        .groupBy(
            F.col("before.codActo").alias("from_act"),
            F.col("codActo").alias("to_act"),
            (F.col("day") - F.col("before.day")).alias("days"),
        )
        .count()
    )
    transition_stats = histogram.groupBy("from_act", "to_act").agg(
        F.sum("count").alias("transitions"),
        F.percentile("days", 0.5, F.col("count")).alias("median_days"),
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_act")
    )
    return transition_stats.select(
        "from_act", "to_act", "transitions", share.alias("share"), "median_days"
    )


def get_titled_entries(records: DataFrame, *fields: str) -> DataFrame:
    """Return entries with a complete title key, selecting the key and any extra ``fields``."""
    return explode_entry_fields(records, *TITLE_FIELDS, *fields).filter(
        all_non_empty(*TITLE_FIELDS)
    )


def find_shared_titles(records: DataFrame) -> DataFrame:
    """Find titles registered under at least two record ids, with their distinct act codes."""
    aliases = ("reg_pub_id", "ofic_reg_id", "aa_titu", "num_titu")
    return (
        get_titled_entries(records, "codActo")
        .groupBy(
            *(F.col(field).alias(name) for field, name in zip(TITLE_FIELDS, aliases))
        )
        .agg(
            F.count_distinct(RECORD_ID).alias("records"),
            F.min(RECORD_ID).alias("first_partida"),
            F.max(RECORD_ID).alias("last_partida"),
            F.array_join(F.array_sort(F.collect_set("codActo")), ",").alias("acts"),
        )
        .filter(F.col("records") > 1)
    )
