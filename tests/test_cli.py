"""CLI tests on a small bucket, using synthetic records, PDFs and credentials."""

import json

import pyarrow.parquet as pq
import pytest

from registry_lake.cli import main
from tests.support.rows import (
    make_arrow_table,
    read_files,
    record,
    make_request_row,
    save,
    to_sorted_tuples,
    make_upload_row,
    write_files,
    write_snapshot,
)

LEGACY_OBJECTS = {
    "7/metadata.json": b'{"raw_response": {"estado": "OK"}}',
    "7/partida_7.pdf": b"pdf",
}


@pytest.fixture
def root(tmp_path):
    write_files(tmp_path / "bucket", LEGACY_OBJECTS)
    return tmp_path / "bucket"


@pytest.fixture
def run(spark, root, capsys):
    """Run a command against the bucket and return its exit status and parsed JSON output lines."""

    def run_command(*args):
        status = main([*map(str, args), "--bucket", str(root)], spark)
        lines = capsys.readouterr().out.splitlines()
        return status, [json.loads(line) for line in lines if line.startswith("{")]

    return run_command


def test_migration_from_dry_run_to_delete_plan(run, root, tmp_path):
    status, (preview, totals) = run(
        "migrate", "--dry-run", "--output-dir", tmp_path / "out"
    )
    assert (status, preview["partida_registral"], totals["pdfs_copied"]) == (0, "7", 0)
    assert run("verify") == (1, [])
    run("migrate", "--skip-pdfs")
    status, checks = run("verify")
    assert (status, [check["passed"] for check in checks]) == (1, [True, False])
    assert run("cleanup")[0] == 1
    status, lines = run("changeover")
    assert (status, lines[-1]["deleted"], lines[-1]["remaining"]) == (0, 0, 2)
    assert lines[-1]["outcome"] == "planned only"
    assert lines[-1]["delete_plan"].startswith(f"file://{root}/runs/")
    assert LEGACY_OBJECTS.items() <= read_files(root).items()
    assert run("lookup", "7", "8")[1][0]["reply"] == {"estado": "OK"}


def test_validate_fails_on_schema_mismatch_unless_folder_is_reserved(
    spark, run, root, tmp_path
):
    write_files(root, {"drafts/metadata.json": b'{"folios": 1}'})
    status, (invalid, counts) = run("validate")
    assert (status, invalid["rows"], counts) == (1, 1, {"ok": 1, "misfit": 1})
    status, (invalid, counts) = run("validate", "--reserve", "drafts")
    assert (status, invalid["rows"], counts) == (0, 0, {"ok": 1})
    run("diagnose", "--output", tmp_path / "misfits")
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "misfits")), "json_path"
    ) == [("folios",)]
    run("fields", "--reserve", "7", "--output", tmp_path / "fields")
    fields_df = spark.read.parquet(str(tmp_path / "fields"))
    assert to_sorted_tuples(fields_df) == [("record", "folios", "integer", 1, 1, True)]


def test_ingest_upload_and_query_commands(spark, run, tmp_path, monkeypatch):
    def write_batch(table_name, *rows):
        pq.write_table(
            make_arrow_table(table_name, list(rows)), tmp_path / f"{table_name}.parquet"
        )
        return tmp_path / f"{table_name}.parquet"

    saves_path = write_batch("record_saves", save(1, "a"), save(2, None))
    assert run("upsert", saves_path)[1][0]["quarantined"] == 1
    assert (
        run("load", write_batch("typed_scrapes", record("b", export_seq=1)))[1][0][
            "stored"
        ]
        == 1
    )
    assert run("compact")[1][0]["rows"] == 2
    run("store", "documents", write_batch("document_uploads", make_upload_row(1, "a")))
    run("store", "outputs", write_batch("ocr_uploads", make_upload_row(1, "b")))
    _, rows = run("status", "a", "b", "c")
    status_by_id = {
        row["partida"]: (row["is_complete"], row["is_recent"]) for row in rows
    }
    assert status_by_id == {"a": (True, False), "b": (False, True), "c": (False, False)}

    run(
        "sql",
        "SELECT count(*) n, NULL x FROM partidas",
        "--csv",
        "--output",
        tmp_path / "sql",
    )
    assert [path.read_text() for path in (tmp_path / "sql").glob("*.csv")] == [
        "n,x\n2,\n"
    ]
    run("list", "linked/", "--output", tmp_path / "keys")
    listed_keys = pq.read_table(tmp_path / "keys")["object_key"]
    assert listed_keys.to_pylist() == ["linked/linked_ocr_b.json"]
    monkeypatch.setenv("AWS_ACCESS_KEY_ID", "MADEUPID")
    monkeypatch.setenv("AWS_SECRET_ACCESS_KEY", "made-up-secret")
    run(
        "presign",
        "--name",
        "lake",
        "--region",
        "us-east-1",
        "--output",
        tmp_path / "links",
    )
    assert sorted(pq.read_table(tmp_path / "links")["method"].to_pylist()) == [
        "GET",
        "PUT",
        "PUT",
    ]
    signing_args = ("--name", "lake", "--region", "us-east-1")
    assert run("presign", "b", *signing_args)[1][0]["rows"] == 0
    run(
        "presign",
        "a",
        *signing_args,
        "--download-seconds",
        60,
        "--output",
        tmp_path / "chosen",
    )
    urls = pq.read_table(tmp_path / "chosen").sort_by("method")["url"].to_pylist()
    assert ["X-Amz-Expires=60&" in url for url in urls] == [True, False, False]

    requests_path = write_batch(
        "lookup_requests", make_request_row(1, "a"), make_request_row(2, "a")
    )
    assert run("dispatch", requests_path, *signing_args)[1][0].items() >= {
        ("dispatched", 1),
        ("pending", 1),
    }
    assert [table["rows"] for table in run("load-texts", tmp_path / "texts")[1]] == [
        0,
        1,
    ]


def test_query_computes_age_from_as_of_or_current_time(spark, tmp_path, capsys):
    scraped_record = record("a", scraped_at="2024-06-01T00:00:00")
    snapshot_dir = write_snapshot(tmp_path, {"partidas": [scraped_record]})
    for as_of_args, expected_rows in (
        (["--as-of", "2025-06-01T00:00:00Z"], 0),
        ([], 1),
    ):
        main(["query", "rescrape_due", "--snapshot", snapshot_dir, *as_of_args], spark)
        assert (
            json.loads(capsys.readouterr().out.splitlines()[-1])["rows"]
            == expected_rows
        )


def test_validate_lists_folders_from_inventory(run, tmp_path):
    inventory = make_arrow_table(
        "earlier_listing", [{"object_key": "7/x"}, {"object_key": "gone/x"}]
    )
    pq.write_table(inventory, tmp_path / "inventory.parquet")
    _, totals = run("validate", "--inventory", tmp_path / "inventory.parquet")
    assert totals[-1] == {"ok": 1, "missing": 1}


def test_negative_limit_is_usage_error(run):
    with pytest.raises(SystemExit, match="2"):
        run("migrate", "--limit", -1)


def test_named_query_writes_full_result(spark, sample_dir, tmp_path):
    output = str(tmp_path / "rates")
    args = ["query", "column_fill_rates", "--snapshot", sample_dir, "--output", output]
    assert main(args, spark) == 0
    assert pq.read_table(output).num_rows == 51
