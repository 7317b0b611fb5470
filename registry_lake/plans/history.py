"""Change feeds, version history and point-in-time lookups derived from the logged saves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from registry_lake.operators import changes
from registry_lake.sources.snapshot import Snapshot


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and updates that result from the saves, with the changed columns."""
    snapshot = Snapshot(spark, data_dir)
    return changes.build_change_feed(snapshot.records(), snapshot.table("record_saves"))


def new_entries_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registrations found by rescrapes that are not yet in the table."""
    snapshot = Snapshot(spark, data_dir)
    saves = snapshot.table("record_saves")
    return changes.find_new_registrations(snapshot.records(), saves)


def record_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one version per actual change to a record, with its validity period (SCD Type 2)."""
    return changes.build_version_history(
        Snapshot(spark, data_dir).table("record_saves")
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each lookup against the version of the record that was current at request time."""
    snapshot = Snapshot(spark, data_dir)
    saves = snapshot.table("record_saves")
    return changes.replay_lookups(
        snapshot.table("lookup_requests"), saves, snapshot.records()
    )
