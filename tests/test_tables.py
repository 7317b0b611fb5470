"""Tests for versioned tables, the scratch directory and jobs that write the curated table."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.operators import records
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID
from registry_lake.sources.tables import Table
from tests.support.rows import (
    make_arrow_table,
    columns,
    make_dataframe,
    read_files,
    record,
    save,
    to_sorted_tuples,
)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "new [folder]" / "partidas"), RECORD_SCHEMA)


@pytest.fixture
def reports(tmp_path):
    return str(tmp_path / "reports")


def stored(spark, *rows):
    return make_dataframe(spark, "partidas", *rows)


def test_corrupt_table_raises_instead_of_reading_as_empty(spark, tmp_path):
    # Deliberately not Parquet.
    (tmp_path / "old.parquet").write_bytes(b"broken file")
    table = Table(
        spark, str(tmp_path / "partidas"), RECORD_SCHEMA, str(tmp_path / "old.parquet")
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        table.read().collect()


def test_published_version_is_zstd_parquet_and_supersedes_initial_file(spark, tmp_path):
    initial_path = tmp_path / "partidas.parquet"
    pq.write_table(make_arrow_table("partidas", [record("old")]), initial_path)
    table = Table(spark, str(tmp_path / "partidas"), RECORD_SCHEMA, str(initial_path))
    version_dir = table.publish(
        table.read().union(stored(spark, record("new"))).coalesce(1)
    )
    (part_file,) = Path(version_dir).glob("*.parquet")
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"
    assert to_sorted_tuples(table.read(), RECORD_ID) == [("new",), ("old",)]
    assert pq.read_metadata(initial_path).num_rows == 1


def test_failed_write_keeps_previous_version_current(spark, table):
    first_version = table.publish(stored(spark, record("a")))
    with pytest.raises(Exception, match="partida_registral is null"):
        table.publish(
            table.read().withColumn(RECORD_ID, F.nullif(RECORD_ID, F.lit("a")))
        )
    assert table.versions() == [first_version]
    table.publish(stored(spark, record("b")))
    assert to_sorted_tuples(table.read(), RECORD_ID) == [("b",)]


def test_publish_rejects_mismatched_column_types(spark, table):
    with pytest.raises(TypeError):
        table.publish(stored(spark).withColumn("total_pages", F.lit("3")))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch.new_scratch_path(spark, "test").startswith(
        f"file://{checkpoint_dir}/"
    )


def test_workspace_is_cleaned_up_on_job_failure(spark):
    with pytest.raises(InterruptedError), scratch.Workspace(spark, "test") as workspace:
        assert workspace.stage(spark.range(3)).count() == 3
        assert read_files(workspace.folder)
        raise InterruptedError
    assert not read_files(workspace.folder)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
