"""Tests for bucket list, read, write and copy operations on real files."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.session import get_parallelism
from registry_lake.sources import locations
from registry_lake.sources.buckets import Bucket, ScratchBucket
from tests.support.rows import columns, read_files, to_sorted_tuples, write_files

BUCKET_CONTENTS = {
    "a/1.txt": b"one",
    "a/_empty": b"",
    "a/deep/er/.hidden": b".",
    "ab/año 100%.gz": b"not compressed",
    "root*.txt": b"root",
}


@pytest.fixture
def root(tmp_path):
    bucket_dir = tmp_path / "my bucket"
    write_files(bucket_dir, BUCKET_CONTENTS)
    (bucket_dir / "vacant" / "too").mkdir(parents=True)
    return bucket_dir


@pytest.fixture
def bucket(spark, root):
    return Bucket(spark, str(root))


@pytest.mark.parametrize(
    "prefix", ["", "a", "a/", "a/deep/e", "root*", "*", "none/", "../"]
)
def test_listing_matches_prefix_literally_and_includes_hidden_and_empty_files(
    bucket, prefix
):
    expected = sorted(
        (key, len(data))
        for key, data in BUCKET_CONTENTS.items()
        if key.startswith(prefix)
    )
    assert (
        to_sorted_tuples(bucket.listing(prefix), "object_key", "size_bytes") == expected
    )


def test_folders_excludes_directories_without_files(bucket):
    assert to_sorted_tuples(bucket.folders()) == [("a",), ("ab",)]


def test_listing_error_fails_job(spark, tmp_path):
    with pytest.raises(Exception, match="FileNotFoundError"):
        Bucket(spark, str(tmp_path / "no such bucket")).listing().collect()


def test_listing_uses_inventory_when_provided(spark, bucket, root):
    inventory_df = bucket.listing("ab").checkpoint()
    inventory_bucket = Bucket(spark, str(root), inventory_df)
    assert to_sorted_tuples(inventory_bucket.listing("a"), "object_key") == [
        ("ab/año 100%.gz",)
    ]
    assert to_sorted_tuples(inventory_bucket.folders()) == [("ab",)]


def test_stat_returns_modification_time_of_existing_keys(spark, bucket, root):
    stat_df = bucket.stat(columns(spark, object_key=["a/1.txt", "a", None]))
    mtime_micros = (root / "a/1.txt").stat().st_mtime_ns // 1000
    mtimes_df = stat_df.select("object_key", F.unix_micros("last_modified"))
    assert to_sorted_tuples(mtimes_df) == [("a/1.txt", mtime_micros)]


def test_read_distinguishes_missing_from_empty_and_matches_keys_exactly(spark, bucket):
    missing_keys = [
        "",
        "a",
        "a/",
        "a/*",
        "A/1.txt",
        "a//1.txt",
        "./a/1.txt",
        "ab/../a/1.txt",
        "x" * 999,
    ]
    result = bucket.read(columns(spark, object_key=[*BUCKET_CONTENTS, *missing_keys]))
    assert dict(
        to_sorted_tuples(result, "object_key", "content")
    ) == BUCKET_CONTENTS | dict.fromkeys(missing_keys)
    assert result.filter("error IS NOT NULL").isEmpty()


def test_read_of_deduplicated_keys_uses_full_parallelism(spark, bucket):
    keys_df = (
        spark.range(999)
        .select(F.col("id").cast("string").alias("object_key"))
        .distinct()
    )
    assert bucket.read(keys_df).rdd.getNumPartitions() == get_parallelism(spark)


def test_read_error_is_reported_without_failing_job(spark, bucket, root):
    (root / "loop").symlink_to(root / "loop")
    result = bucket.read(columns(spark, object_key=["loop", "a/1.txt"]))
    status_df = result.select("object_key", "content", F.col("error").isNotNull())
    assert to_sorted_tuples(status_df) == [
        ("a/1.txt", b"one", False),
        ("loop", None, True),
    ]


def test_write_overwrites_objects_and_rejects_keys_outside_root(spark, bucket, root):
    keys = ["a/1.txt", "new/file.gz", "../escaped", "a/deep", "root*.txt/below"]
    result = bucket.write(
        columns(spark, object_key=keys, content=[b"xy"] * 5)
    ).collect()
    assert {
        row.object_key: (row.size_bytes, row.uri) for row in result if not row.error
    } == {key: (2, f"file://{root}/{key}") for key in keys[:2]}
    assert {row.content_type for row in result} == {"application/octet-stream"}
    expected = BUCKET_CONTENTS | dict.fromkeys(keys[:2], b"xy")
    assert read_files(root.parent) == {
        f"{root.name}/{key}": v for key, v in expected.items()
    }


def test_task_retry_leaves_no_partial_or_extra_files(spark):
    def fail_on_first_attempt(batches):
        written_batches = list(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        yield from written_batches

    bucket = ScratchBucket(spark)
    written_df = bucket.write(
        columns(
            spark, object_key=[*BUCKET_CONTENTS], content=[*BUCKET_CONTENTS.values()]
        )
    )
    assert len(
        written_df.mapInArrow(fail_on_first_attempt, written_df.schema).collect()
    ) == len(BUCKET_CONTENTS)
    assert read_files(bucket.root) == BUCKET_CONTENTS


def test_compare_checks_content_and_copy_reports_missing_sources(spark, bucket, root):
    write_files(root, {"same": b"one", "sized": b"two"})
    source_keys = ["a/1.txt"] * 3 + ["gone"]
    target_keys = ["same", "sized", "to/new", "z"]
    pairs_df = columns(spark, target_key=target_keys, source_key=source_keys)

    def collect_statuses(df):
        return [status for _, status in to_sorted_tuples(df, "target_key", "status")]

    assert collect_statuses(bucket.compare(pairs_df)) == [
        "same",
        "different",
        "different",
        "missing",
    ]
    assert collect_statuses(bucket.copy(pairs_df)) == [
        "copied",
        "copied",
        "copied",
        "missing",
    ]
    assert read_files(root) == BUCKET_CONTENTS | dict.fromkeys(target_keys[:3], b"one")


def test_scratch_bucket_raises_on_incomplete_restore(spark):
    with pytest.raises(OSError, match="1 objects could not be restored"):
        ScratchBucket.holding(
            columns(spark, object_key=["a", "b"], content=[b"", None])
        )


def test_only_scratch_bucket_supports_remove(spark, bucket):
    assert not hasattr(bucket, "remove")
    scratch_bucket = ScratchBucket.holding(
        columns(spark, object_key=["a/1", "a/2"], content=[b"", b""])
    )
    removals_df = scratch_bucket.remove(
        columns(spark, object_key=["a/1", "a/gone", "a", "../x"])
    )
    assert to_sorted_tuples(removals_df, "removed", "error") == [(True, None)] * 4
    assert read_files(scratch_bucket.root) == {"a/2": b""}


def test_context_exit_deletes_only_its_own_scratch_bucket(spark):
    objects_df = columns(
        spark, object_key=[*BUCKET_CONTENTS], content=[*BUCKET_CONTENTS.values()]
    )
    other_bucket = ScratchBucket.holding(objects_df)
    with ScratchBucket.holding(objects_df) as scratch_bucket:
        assert read_files(scratch_bucket.root) == BUCKET_CONTENTS
    assert not locations.exists(spark, scratch_bucket.root)
    assert read_files(other_bucket.root) == BUCKET_CONTENTS


def test_tasks_delete_all_scratch_files_before_workspace_cleanup(spark, monkeypatch):
    monkeypatch.setattr(scratch.Workspace, "__exit__", lambda *_: None)
    objects_df = columns(
        spark, object_key=[*BUCKET_CONTENTS], content=[*BUCKET_CONTENTS.values()]
    )
    with ScratchBucket.holding(objects_df) as scratch_bucket:
        assert read_files(scratch_bucket.root) == BUCKET_CONTENTS
    assert (
        locations.exists(spark, scratch_bucket.root)
        and read_files(scratch_bucket.root) == {}
    )
