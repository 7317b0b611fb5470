"""Tests for key range listing, concurrent requests and object keys that are not valid file paths."""

import os
import threading
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from registry_lake.sources.buckets import Bucket, ScratchBucket
from registry_lake.sources.stores import folders, tasks
from registry_lake.sources.stores.base import KeyRange
from registry_lake.sources.stores.folders import FolderStore
from registry_lake.sources.stores.s3 import S3Store
from registry_lake.sources.stores.scratch import ScratchFolderStore
from tests.support.object_store import LAST_MODIFIED, LIST_PAGE_SIZE, FakeClient
from tests.support.rows import columns, read_files, to_sorted_tuples, write_files

EDGE_CASE_KEYS = [
    "x/",
    "a//b",
    "x",
    "x/y",
    "x/y/z",
    "/",
    "../up",
    "é" * 300,
    ".registry-lake/aside/61",
]
LAKE_OBJECTS = dict.fromkeys(
    (
        key
        for n in range(600)
        for key in (f"{n:08d}/metadata.json", f"documents/partida_{n}.pdf")
    ),
    b"x",
)


def make_s3_store(contents, together=1):
    client_factory = partial(
        FakeClient, {f"lake/{key}": data for key, data in contents.items()}, together
    )
    return S3Store("s3://made-up/lake", 2 * LIST_PAGE_SIZE, client_factory)


def make_scratch_store(root):
    store = ScratchFolderStore(SimpleNamespace(folder=f"file://{root}"))
    store.names_per_scan = 5
    return store


def list_keys_by_wave(store, prefix):
    """Return the keys under a prefix, grouped by listing wave and then by scan."""
    key_ranges, waves = store.spans(prefix), []
    with store:
        while key_ranges:
            scans = [list(store.scan(key_range)) for key_range in key_ranges]
            waves.append(
                [
                    [entry.key for entry in scan if type(entry) is not KeyRange]
                    for scan in scans
                ]
            )
            key_ranges = [
                entry for scan in scans for entry in scan if type(entry) is KeyRange
            ]
    return waves


@given(
    st.sets(st.text("019/a😀", min_size=1, max_size=4), min_size=45),
    st.text("0/", max_size=1),
)
def test_range_listing_returns_each_key_once(keys, prefix):
    waves = list_keys_by_wave(make_s3_store(dict.fromkeys(keys, b"")), prefix)
    listed_keys = [key for wave in waves for scan in wave for key in scan]
    assert sorted(listed_keys) == sorted(key for key in keys if key.startswith(prefix))


def test_s3_listing_splits_large_prefixes_into_bounded_scans():
    waves = list_keys_by_wave(make_s3_store(LAKE_OBJECTS), "")
    assert max(len(scan) for wave in waves for scan in wave) == 2 * LIST_PAGE_SIZE
    assert len(waves) <= 6


def test_folder_listing_defers_subfolders_to_later_scans(tmp_path):
    store = FolderStore(
        f"file://{write_files(tmp_path, LAKE_OBJECTS)}", names_per_scan=20
    )
    first_wave, second_wave = list_keys_by_wave(store, "")
    assert first_wave == [[]]
    assert sorted(key for scan in second_wave for key in scan) == sorted(LAKE_OBJECTS)


@pytest.mark.parametrize(
    "request_for",
    [
        lambda store, key: [store.stat(key)],
        lambda store, key: store.scan(KeyRange(key)),
    ],
)
def test_stat_and_scan_requests_run_concurrently(request_for):
    store = make_s3_store(LAKE_OBJECTS, together=S3Store.concurrency)
    keys = list(LAKE_OBJECTS)[: 2 * store.concurrency]
    schema = pa.schema({"key": pa.string(), "size": pa.int64(), "modified": pa.int64()})
    input_batches = [pa.record_batch({"key": keys})]
    (output_batch,) = tasks.expand_rows(
        input_batches, store=store, expand=request_for, schema=schema
    )
    assert output_batch["key"].to_pylist() == keys


def test_large_reads_are_returned_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(tasks, "BATCH_BYTES", 10)
    batches = tasks.extend_rows(
        [pa.record_batch({"object_key": list(LAKE_OBJECTS)[:40], "n": range(40)})],
        store=make_s3_store(LAKE_OBJECTS),
        action="read",
        arguments=["object_key"],
        keep=["n"],
        result=pa.field("content", pa.binary()),
    )
    table = pa.Table.from_batches(batches)
    assert max(map(len, table.to_batches())) <= S3Store.concurrency
    assert table["n"].to_pylist() == list(range(40))


def test_s3_store_writes_copies_and_distinguishes_missing_from_forbidden():
    client = FakeClient({})
    with S3Store("s3://made-up", connect=lambda: client) as store:
        assert store.write("a//b", b"one", "text/plain") == 3
        assert [store.copy(source, "x/") for source in ("gone", "a//b")] == [
            "missing",
            "copied",
        ]
        assert [store.compare("a//b", target) for target in ("x/", "y")] == [
            "same",
            "different",
        ]
        assert [store.read(key) for key in ("x/", "x", "", None)] == [
            b"one",
            None,
            None,
            None,
        ]
        with pytest.raises(OSError, match="403"):
            store.stat("forbidden")
    assert client.types == {"a//b": "text/plain"}


def test_spark_lists_s3_store_by_key_range(spark):
    contents = LAKE_OBJECTS | dict.fromkeys(EDGE_CASE_KEYS, b"odd")
    listing = Bucket(spark, make_s3_store(contents)).listing().toArrow().to_pylist()
    expected = [(key, len(data), LAST_MODIFIED) for key, data in contents.items()]
    assert sorted(tuple(row.values()) for row in listing) == sorted(expected)


def test_scratch_bucket_supports_arbitrary_keys(spark):
    objects_df = columns(
        spark,
        object_key=EDGE_CASE_KEYS,
        content=[key.encode() for key in EDGE_CASE_KEYS],
    )

    def list_keys(prefix):
        return {
            key for (key,) in to_sorted_tuples(bucket.listing(prefix), "object_key")
        }

    with ScratchBucket.holding(objects_df) as bucket:
        assert to_sorted_tuples(
            bucket.read(bucket.listing()), "object_key", "content"
        ) == to_sorted_tuples(objects_df)
        assert list_keys("é" * 100) == {"é" * 300}
        bucket.remove(columns(spark, object_key=["x", "x/y"])).collect()
        assert list_keys("x") == {"x/", "x/y/z"}


def test_discard_limits_files_deleted_per_request(tmp_path):
    keys = [f"{folder}{n}" for folder in ("", "flat/", "one/deep/") for n in range(12)]
    write_files(tmp_path, dict.fromkeys([*keys, "small/a", "small/b/c"], b"x"))
    with make_scratch_store(tmp_path) as store:
        pending = [""]
        while pending:
            name, count_before = pending.pop(), len(read_files(tmp_path))
            deferred = sorted(store.discard(name))
            assert count_before - len(read_files(tmp_path)) <= store.names_per_scan
            assert sorted(store.discard(name)) == deferred
            pending += deferred
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["deep", "flat", "one"]


def test_folder_store_defaults_to_single_thread_only_on_local_disk(
    tmp_path, monkeypatch
):
    def get_concurrency(**overrides):
        store = FolderStore(f"file://{tmp_path}")
        vars(store).update(overrides)
        with store:
            return store.concurrency

    monkeypatch.setattr(folders, "_BLOCK_DEVICES", str(tmp_path))
    assert get_concurrency() == FolderStore.concurrency > 1
    device = tmp_path.stat().st_dev
    (tmp_path / f"{os.major(device)}:{os.minor(device)}").touch()
    assert (get_concurrency(), get_concurrency(concurrency=4)) == (1, 4)


def test_scan_for_folders_returns_one_file_per_folder(tmp_path):
    with FolderStore(f"file://{write_files(tmp_path, LAKE_OBJECTS)}") as store:
        key_ranges = store.scan_for_folders(KeyRange(""))
        listed_keys = [
            entry.key
            for key_range in key_ranges
            for entry in store.scan_for_folders(key_range)
        ]
    assert sorted(map(os.path.dirname, listed_keys)) == sorted(
        set(map(os.path.dirname, LAKE_OBJECTS))
    )


def test_folder_listing_includes_keys_that_are_not_valid_paths(spark):
    objects_df = columns(
        spark, object_key=EDGE_CASE_KEYS, content=[b""] * len(EDGE_CASE_KEYS)
    )
    with ScratchBucket.holding(objects_df) as bucket:
        assert to_sorted_tuples(bucket.folders()) == [
            ("",),
            ("..",),
            (".registry-lake",),
            ("a",),
            ("x",),
        ]


def test_consecutive_writes_create_parent_folder_once(tmp_path):
    contents = dict.fromkeys(["a/1", "a/2", "a/3", "b/1", "b/2"], b"x")
    with FolderStore(f"file://{tmp_path}") as store:
        store._files = mock_fs = Mock(wraps=store._files)
        for key, content in contents.items():
            store.write(key, content, "text/plain")
    created_dirs = [call.args[0] for call in mock_fs.create_dir.call_args_list]
    assert created_dirs[1:] == [f"{tmp_path}/a", f"{tmp_path}/b"]
    assert read_files(tmp_path) == contents


def test_scan_returns_file_sizes_for_small_folders_and_defers_them_for_large_ones(
    tmp_path,
):
    with FolderStore(
        f"file://{write_files(tmp_path, LAKE_OBJECTS)}", names_per_scan=20
    ) as store:
        assert list(store.scan(KeyRange("00000007/"))) == [
            store.stat("00000007/metadata.json")
        ]
        assert [entry.size for entry in store.scan(KeyRange("documents/"))] == [
            1
        ] * 19 + [None] * 581


def require_worker_thread(monkeypatch, action):
    """Patch a ScratchFolderStore method to raise unless it runs on a thread pool worker."""
    original_method = getattr(ScratchFolderStore, action)

    def call_with_thread_check(store, name):
        if not threading.current_thread().name.startswith("ThreadPoolExecutor"):
            raise RuntimeError("one request at a time")
        return original_method(store, name)

    monkeypatch.setattr(ScratchFolderStore, action, call_with_thread_check)


def test_scratch_bucket_cleanup_uses_thread_pool_on_any_disk(spark, monkeypatch):
    require_worker_thread(monkeypatch, "discard")
    objects_df = columns(
        spark, object_key=[*LAKE_OBJECTS], content=[*LAKE_OBJECTS.values()]
    )
    with ScratchBucket.holding(objects_df) as bucket:
        assert read_files(bucket.root) == LAKE_OBJECTS
    assert read_files(bucket.root) == {}


def test_request_chunks_run_concurrently_and_preserve_order(tmp_path):
    store = make_scratch_store(tmp_path).for_removing()
    barrier = threading.Barrier(store.concurrency, timeout=30)

    def echo(_, number):
        barrier.wait()
        return [(number,)]

    input_batch = pa.record_batch(
        {"n": range(store.concurrency * (store.run_length + 2))}
    )
    (output_batch,) = tasks.expand_rows(
        [input_batch], store=store, expand=echo, schema=input_batch.schema
    )
    assert output_batch == input_batch


def test_remove_uses_thread_pool_on_any_disk(spark, monkeypatch):
    require_worker_thread(monkeypatch, "remove")
    objects_df = columns(
        spark, object_key=[*LAKE_OBJECTS], content=[*LAKE_OBJECTS.values()]
    )
    with ScratchBucket.holding(objects_df) as bucket:
        removals_df = bucket.remove(objects_df.filter("object_key LIKE '0%'"))
        assert to_sorted_tuples(removals_df, "removed", "error") == [(True, None)] * 600
        assert set(read_files(bucket.root)) == {
            key for key in LAKE_OBJECTS if key.endswith(".pdf")
        }


def test_stat_and_remove_each_fetch_file_info_once(tmp_path):
    with make_scratch_store(
        write_files(tmp_path, {"a/1": b"one", "a/2": b""})
    ) as store:
        store._files = mock_fs = Mock(wraps=store._files)
        assert (store.stat("a/1").size, store.remove("a/2")) == (3, True)
    assert mock_fs.get_file_info.call_count == 2
    assert read_files(tmp_path) == {"a/1": b"one"}


def test_scratch_bucket_is_restored_without_temp_files(spark, monkeypatch):
    def fail_on_publish(*_):
        raise OSError("went by a draft")

    monkeypatch.setattr(ScratchFolderStore, "_publish", fail_on_publish)
    objects_df = columns(
        spark, object_key=[*LAKE_OBJECTS], content=[*LAKE_OBJECTS.values()]
    )
    with ScratchBucket.holding(objects_df) as bucket:
        assert read_files(bucket.root) == LAKE_OBJECTS


def test_restore_overwrites_truncated_file_and_is_idempotent(tmp_path):
    keys = ["cut/off", *EDGE_CASE_KEYS]
    store = make_scratch_store(write_files(tmp_path, {"cut/off": b"cu"}))
    with store:
        for key in keys * 2:
            store.restore(key, key.encode(), "text/plain")
        assert [store.read(key).decode() for key in keys] == keys
    assert sorted(
        key for wave in list_keys_by_wave(store, "") for scan in wave for key in scan
    ) == sorted(keys)
