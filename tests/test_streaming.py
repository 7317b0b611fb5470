"""Check that streaming jobs match batch results regardless of arrival order, batching and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from registry_lake.plans import sql
from registry_lake.plans.clock import LOGS_END
from registry_lake.plans.streams import stream_retry_bursts
from registry_lake.schema import RECORD_SCHEMA, RECORD_ID
from registry_lake.sources.buckets import Bucket
from registry_lake.sources.snapshot import SCHEMAS, Snapshot
from registry_lake.sources.tables import Table
from registry_lake.streaming.gaps import OcrFreshnessJob, RetryBurstJob
from registry_lake.streaming.ingest import LegacyIngestJob, RecordUpsertJob
from registry_lake.streaming.job import BatchLog
from registry_lake.streaming.monitors import RequestMissMonitor, SaveQualityMonitor
from registry_lake.streaming.pairing import RecordCompletionJob, SaveUploadMatchJob
from tests.support import duck
from tests.support.rows import (
    make_arrow_table,
    at,
    make_dataframe,
    save,
    to_sorted_tuples,
    make_upload_row,
    write_files,
)


class LandingZone:
    """A directory of incoming Parquet files for one event log, read as a streaming source."""

    def __init__(self, spark, tmp_path, name):
        self.name = name
        self.folder = tmp_path / name
        self.files = 0
        self.folder.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[name]).parquet(str(self.folder))

    def receive(self, rows):
        table = make_arrow_table(self.name, rows) if isinstance(rows, list) else rows
        self.files += 1
        pq.write_table(table, self.folder / f"{self.files}.parquet")


def run_until_crash(job, streams, *, after_output):
    """Run a job and inject a failure just before or just after it writes a micro-batch's output."""
    original_append = BatchLog.append

    def failing_append(log, df, batch_id):
        is_output = log.location.endswith("/output")
        if after_output or not is_output:
            original_append(log, df, batch_id)
        if is_output:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "append", failing_append)
        job.catch_up(*streams)


def misses(snapshot, folder):
    return RequestMissMonitor(snapshot.records(), snapshot.listing(), folder)


def make_job_factory(job_class):
    return lambda snapshot, folder: job_class(snapshot.spark, folder)


JOBS = {
    "stream_save_quality": (make_job_factory(SaveQualityMonitor), ["record_saves"]),
    "stream_retry_bursts": (make_job_factory(RetryBurstJob), ["record_saves"]),
    "stream_ocr_freshness": (make_job_factory(OcrFreshnessJob), ["ocr_uploads"]),
    "stream_request_misses": (misses, ["lookup_requests"]),
    "stream_record_completion": (
        make_job_factory(RecordCompletionJob),
        ["record_saves", "document_uploads"],
    ),
    "stream_save_upload_match": (
        make_job_factory(SaveUploadMatchJob),
        ["record_saves", "document_uploads"],
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_result_with_out_of_order_rows_and_restarts(
    spark, awkward_dir, tmp_path, name
):
    job_factory, log_names = JOBS[name]
    sources = [LandingZone(spark, tmp_path, log_name) for log_name in log_names]
    streams = [source.stream for source in sources]
    for batch_index in range(3):
        for source in sources:
            table = pq.read_table(f"{awkward_dir}/{source.name}.parquet")
            source.receive(table.take(list(range(batch_index, table.num_rows, 3))))
        job = job_factory(Snapshot(spark, awkward_dir), str(tmp_path / "job"))
        if batch_index == 1:
            run_until_crash(job, streams, after_output=True)
        job.catch_up(*streams)
    result_df = (
        job.result(LOGS_END) if isinstance(job, OcrFreshnessJob) else job.result()
    )
    duck.assert_same_rows(result_df, duck.run_query(awkward_dir, sql.select(name)))


def test_snapshot_table_can_be_a_parquet_directory(spark, tmp_path):
    saves_df = make_dataframe(
        spark, "record_saves", *(save(seq, "a") for seq in range(4))
    )
    saves_df.repartition(2).write.parquet(str(tmp_path / "record_saves.parquet"))
    assert to_sorted_tuples(
        stream_retry_bursts(spark, str(tmp_path)), "partida", "saves"
    ) == [("a", 4)]


def test_running_job_result_is_readable_between_batches(spark, tmp_path):
    saves = LandingZone(spark, tmp_path, "record_saves")
    saves.receive([save(seq, "a") for seq in range(3)])
    job = RetryBurstJob(spark, str(tmp_path / "job"))
    query = job.start(saves.stream, every="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
        assert to_sorted_tuples(job.result(), "partida", "saves") == [("a", 3)]
    finally:
        query.stop()


def test_upsert_ignores_stale_saves_and_is_idempotent_after_crash(spark, tmp_path):
    saves = LandingZone(spark, tmp_path, "record_saves")
    table = Table(spark, str(tmp_path / "table"), RECORD_SCHEMA)
    job = RecordUpsertJob(table, str(tmp_path / "job"))
    # The truncated payload is synthetic.
    malformed_save = save(9, "a", "{")
    saves.receive(
        [
            save(5, "a", {"total_pages": 5}),
            save(1, "b", {"total_pages": 1}),
            malformed_save,
        ]
    )
    run_until_crash(job, [saves.stream], after_output=False)
    assert to_sorted_tuples(job.catch_up(saves.stream), RECORD_ID, "total_pages") == [
        ("a", 5),
        ("b", 1),
    ]
    assert len(table.versions()) == 1
    saves.receive(
        [
            save(4, "a", {"total_pages": 4}),
            save(2, "b", {"total_pages": 2}),
            malformed_save,
        ]
    )
    with pytest.MonkeyPatch.context() as patch:
        # A micro-batch must not read the logs of earlier batches.
        patch.delattr(BatchLog, "read")
        assert to_sorted_tuples(
            job.catch_up(saves.stream), RECORD_ID, "total_pages"
        ) == [("a", 5), ("b", 2)]
    saves.receive([save(5, "a", {"total_pages": 5})])
    job.catch_up(saves.stream)
    assert len(table.versions()) == 2
    assert to_sorted_tuples(job.quarantine()) == [(9, "a", "bad_json", None)]


def test_notified_files_are_ingested_exactly_once_after_crash(spark, tmp_path):
    contents = {
        "a/metadata.json": b"{}",
        "b/metadata.json": b"",
        "c/metadata.json": b"{}",
    }
    contents["runs/metadata.json"] = b"{}"
    bucket = Bucket(spark, write_files(tmp_path / "bucket", contents))
    notifications = LandingZone(spark, tmp_path, "bucket_objects")
    object_stream = bucket.read(notifications.stream.select("object_key"))
    job = LegacyIngestJob(spark, str(tmp_path / "job"))
    notifications.receive(
        [{"object_key": f"{folder}/metadata.json"} for folder in ("a", "b", "runs")]
    )
    run_until_crash(job, [object_stream], after_output=False)
    notifications.receive([{"object_key": key} for key in contents])
    records_df = job.catch_up(object_stream)
    assert records_df.schema.simpleString() == RECORD_SCHEMA.simpleString()
    assert to_sorted_tuples(records_df, RECORD_ID) == [("a",), ("c",)]
    assert to_sorted_tuples(job.quarantine()) == [("b", "bad_json", None)]


def test_failed_read_is_retried_on_next_notification_and_ingested_once(spark, tmp_path):
    path = tmp_path / "bucket" / "a" / "metadata.json"
    path.parent.mkdir(parents=True)
    path.symlink_to(path)
    notifications = LandingZone(spark, tmp_path, "bucket_objects")
    object_stream = Bucket(spark, str(tmp_path / "bucket")).read(
        notifications.stream.select("object_key")
    )

    def notify_and_ingest():
        notifications.receive([{"object_key": "a/metadata.json"}])
        job = LegacyIngestJob(spark, str(tmp_path / "job"))
        return to_sorted_tuples(
            job.catch_up(object_stream), RECORD_ID
        ), to_sorted_tuples(job.quarantine(), "reason")

    assert notify_and_ingest() == ([], [("read_error",)])
    path.unlink()
    path.write_text("{}")
    assert notify_and_ingest() == notify_and_ingest() == ([("a",)], [])


def test_late_upload_updates_match_from_earlier_batch(spark, tmp_path):
    saves, uploads = (
        LandingZone(spark, tmp_path, log_name)
        for log_name in ("record_saves", "document_uploads")
    )
    job = SaveUploadMatchJob(spark, str(tmp_path / "job"))

    def run_and_collect_matches():
        return to_sorted_tuples(
            job.catch_up(saves.stream, uploads.stream), "upload_seq", "wait_seconds"
        )

    saves.receive([save(1, "a", seconds=3599)])
    uploads.receive([make_upload_row(1, "a", 3598), make_upload_row(2, "a", 7199.5)])
    assert run_and_collect_matches() == [(None, None)]
    uploads.receive([make_upload_row(3, "a", 7199)])
    assert run_and_collect_matches() == [(3, 3600)]
    uploads.receive([make_upload_row(4, "a", 3600.9)])
    assert run_and_collect_matches() == [(4, 1)]


def test_late_upload_closes_freshness_gap_and_session_conf_is_unchanged(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    week_seconds = timedelta(weeks=1).total_seconds()
    uploads = LandingZone(spark, tmp_path, "ocr_uploads")
    job = OcrFreshnessJob(spark, str(tmp_path / "job"))
    uploads.receive(
        [make_upload_row(1, "a", 0), make_upload_row(3, "a", 2 * week_seconds)]
    )
    assert to_sorted_tuples(job.catch_up(uploads.stream), "lapses") == [(1,)]
    uploads.receive([make_upload_row(2, "a", week_seconds)])
    assert to_sorted_tuples(job.catch_up(uploads.stream), "lapses") == [(0,)]
    assert job.result(at(3 * week_seconds)).filter(F.col("is_fresh")).count() == 1
    assert job.result(at(3 * week_seconds, 1)).filter(F.col("is_fresh")).count() == 0
    assert spark.conf.getAll == original_conf
