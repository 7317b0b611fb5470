"""Run the lake's jobs and queries. The exit status is 1 if a check fails, and 2 on wrong use."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_lake import scratch
from registry_lake.functions import keys, times
from registry_lake.jobs import cleanup, curate, ocr, uploads
from registry_lake.jobs.migrate import InvalidRecordsError, MigrationOptions, migrate
from registry_lake.lake import Lake, Run
from registry_lake.operators import layout, links, payloads, probes, profiling, records
from registry_lake.plans.index import get_named_queries
from registry_lake.session import build_session
from registry_lake.sources import catalog, locations
from registry_lake.sources.snapshot import Snapshot
from registry_lake.sources.tables import MissingTableError

Arguments = argparse.Namespace

SUCCESS, CHECK_FAILED = 0, 1
PREVIEW_ROWS, PREVIEW_WIDTH = 10, 60


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("registry_lake").setLevel(logging.INFO)
    try:
        return arguments.command(spark or build_session(), arguments) or SUCCESS
    except (MissingTableError, InvalidRecordsError, TimeoutError) as error:
        print(f"error: {error}", file=sys.stderr)
        return CHECK_FAILED


def _migrate(spark: SparkSession, arguments: Arguments) -> None:
    """Move legacy folders' records into the curated table, and copy their PDFs."""
    options = MigrationOptions(
        dry_run=arguments.dry_run,
        output_dir=arguments.output_dir or _new_result_dir(spark, "dry-run"),
        limit=arguments.limit,
        offset=arguments.offset,
        skip_pdfs=arguments.skip_pdfs,
        resume=arguments.resume,
        strict=arguments.strict,
        reserved=_get_reserved_folders(arguments),
    )
    migration = migrate(_open_lake(spark, arguments), options)
    if arguments.dry_run:
        _print_rows(migration.preview())
    _print_totals(
        migration.totals, table=migration.table.current(), reports=migration.reports
    )


def _verify(spark: SparkSession, arguments: Arguments) -> int:
    """Check that every legacy id is in the table and among the documents."""
    verification = cleanup.verify(
        _open_lake(spark, arguments, writes=False), _get_reserved_folders(arguments)
    )
    _print_rows(verification.checks)
    return SUCCESS if verification.passed else CHECK_FAILED


def _cleanup(spark: SparkSession, arguments: Arguments) -> int:
    """Verify, then plan the deletion of all legacy folders; on a snapshot's copy, carry it out."""
    lake = _open_lake(spark, arguments)
    reserved = _get_reserved_folders(arguments)
    remove = _remover(lake, arguments)
    return _report_cleanup_result(
        cleanup.clean_up(lake, remove, reserved, dry_run=arguments.dry_run)
    )


def _changeover(spark: SparkSession, arguments: Arguments) -> int:
    """Migrate, hold back what could not be migrated, and clean up the rest as `cleanup` does."""
    lake = _open_lake(spark, arguments)
    outcome = cleanup.change_over(
        lake, _remover(lake, arguments), _get_reserved_folders(arguments)
    )
    _print_totals(outcome.migration.totals, held=outcome.held.count())
    return _report_cleanup_result(outcome.cleanup)


def _remover(lake: Lake, arguments: Arguments) -> cleanup.Remover | None:
    return lake.bucket.remove if arguments.snapshot else None


def _report_cleanup_result(done: cleanup.Cleanup) -> int:
    _print_rows(done.verification.checks)
    _print_totals(
        done.totals, outcome=done.outcome, delete_plan=done.plan, reports=done.reports
    )
    if done.outcome == cleanup.PLANNED_ONLY:
        print(
            f"Nothing was deleted. The keys to delete are in {done.plan}",
            file=sys.stderr,
        )
    return (
        SUCCESS
        if done.verification.passed and not done.totals["failed"]
        else CHECK_FAILED
    )


def _validate(spark: SparkSession, arguments: Arguments) -> int:
    """Check every legacy record against the schema; fails if any has a value that misfits."""
    judged = scratch.checkpoint(
        payloads.summarize_validation(_inspect_legacy_files(spark, arguments))
    )
    _save_and_preview(judged.filter(~F.col("is_valid")), arguments)
    counts = dict(judged.groupBy("verdict").count().collect())
    _print_totals(counts)
    return CHECK_FAILED if payloads.SCHEMA_MISMATCH in counts else SUCCESS


def _diagnose(spark: SparkSession, arguments: Arguments) -> None:
    """Point to every value that keeps a legacy record from fitting the schema."""
    _save_and_preview(
        payloads.explode_schema_mismatches(_inspect_legacy_files(spark, arguments)),
        arguments,
    )


def _fields(spark: SparkSession, arguments: Arguments) -> None:
    """Count the keys and value types that really occur in the legacy records."""
    _save_and_preview(
        profiling.profile_key_types(_read_legacy_files(spark, arguments), "content"),
        arguments,
    )


def _read_legacy_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    bucket = _open_lake(spark, arguments, writes=False).bucket
    return layout.read_metadata(bucket, reserved=_get_reserved_folders(arguments))


def _inspect_legacy_files(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return layout.validate_legacy_files(_read_legacy_files(spark, arguments))


def _upsert(spark: SparkSession, arguments: Arguments) -> None:
    """Apply a Parquet table of (save_seq, partida, payload) to the curated table."""
    lake = _open_lake(spark, arguments, writes=False)
    quarantine = curate.apply_saves(
        lake.table, spark.read.parquet(arguments.input), lake.reports
    )
    _print_totals({"quarantined": quarantine.count()}, table=lake.table.current())


def _load(spark: SparkSession, arguments: Arguments) -> None:
    """Load a typed Parquet export with an export_seq, matching its fields by name."""
    lake = _open_lake(spark, arguments, writes=False)
    outcomes = curate.load_typed(
        lake.table, spark.read.parquet(arguments.input), lake.reports
    )
    _print_totals(
        dict(outcomes.groupBy("outcome").count().collect()), table=lake.table.current()
    )


def _compact(spark: SparkSession, arguments: Arguments) -> None:
    """Rewrite the curated table with one row per id."""
    table = _open_lake(spark, arguments, writes=False).table
    curate.compact(table)
    _print_totals({"rows": table.read().count()}, table=table.current())


def _store(spark: SparkSession, arguments: Arguments) -> None:
    """Store a Parquet table of uploaded PDFs or OCR outputs at their keys."""
    lake = _open_lake(spark, arguments)
    job = (
        uploads.store_documents
        if arguments.kind == "documents"
        else uploads.store_outputs
    )
    outcome = job(lake.bucket, spark.read.parquet(arguments.input), lake.reports)
    _print_totals(
        {"stored": outcome.stored.count(), "failed": outcome.failures.count()}
    )


def _list(spark: SparkSession, arguments: Arguments) -> None:
    """List the bucket's keys, or those that start with a prefix."""
    _save_and_preview(
        _open_lake(spark, arguments, writes=False).bucket.listing(arguments.prefix),
        arguments,
    )


def _lookup(spark: SparkSession, arguments: Arguments) -> None:
    """Print the stored records of some ids, with their replies decoded."""
    _print_rows(
        records.lookup(
            _open_lake(spark, arguments, writes=False).table.read(), arguments.ids
        )
    )


def _status(spark: SparkSession, arguments: Arguments) -> None:
    """Tell whether some ids have metadata, a PDF and a recent OCR output."""
    lake = _open_lake(spark, arguments, writes=False)
    ids = spark.createDataFrame(
        [(partida,) for partida in arguments.ids], "partida string"
    )
    stored = records.filter_by_ids(lake.table.read(), arguments.ids)
    now = arguments.as_of
    _print_rows(
        probes.status(ids, stored, lake.bucket, now, arguments.prefix, arguments.ttl)
    )


def _presign(spark: SparkSession, arguments: Arguments) -> None:
    """Sign download and upload links, with the keys in the standard AWS_* variables."""
    lake = _open_lake(spark, arguments, writes=False)
    signer = _build_signer(arguments)
    if arguments.ids:
        stored = records.filter_by_ids(lake.table.read(), arguments.ids)
        wanted = records.get_stored_ids(stored).select(
            keys.document_key("partida").alias("object_key")
        )
        documents = lake.bucket.stat(wanted)
    else:
        stored = lake.table.read()
        documents = lake.bucket.listing(keys.DOCUMENT_PREFIX)
    validity = (arguments.download_seconds, arguments.upload_seconds)
    signed = links.build_presigned_urls(
        stored, documents, signer, keys.OUTPUT_PREFIXES, *validity
    )
    _save_and_preview(signed, arguments)


def _dispatch(spark: SparkSession, arguments: Arguments) -> None:
    """Answer a Parquet table of OCR requests, writing signed work orders for those that are due."""
    lake = _open_lake(spark, arguments, writes=False)
    requests = spark.read.parquet(arguments.input)
    served = ocr.dispatch(lake, requests, _build_signer(arguments), arguments.seconds)
    _print_totals(
        dict(served.answers.groupBy("outcome").count().collect()),
        reports=served.reports,
    )


def _build_signer(arguments: Arguments) -> links.Signer:
    try:
        key_id = os.environ["AWS_ACCESS_KEY_ID"]
        secret = os.environ["AWS_SECRET_ACCESS_KEY"]
    except KeyError as missing:
        raise SystemExit(f"error: {missing.args[0]} is not set") from None
    now = datetime.now(timezone.utc)
    token = os.environ.get("AWS_SESSION_TOKEN")
    return links.Signer(arguments.name, arguments.region, key_id, secret, now, token)


def _load_texts(spark: SparkSession, arguments: Arguments) -> None:
    """Gather the texts of all OCR outputs into a table, and quarantine the broken outputs."""
    lake = _open_lake(spark, arguments, writes=False)
    loaded = ocr.load_texts(lake, arguments.location, arguments.ttl, arguments.as_of)
    for table in (loaded.texts, loaded.quarantine):
        _print_totals({"rows": table.read().count()}, output=table.current())


def _sql(spark: SparkSession, arguments: Arguments) -> None:
    """Declare the curated table as `partidas`, and run Spark SQL."""
    catalog.register_table(
        _open_lake(spark, arguments, writes=False).table, arguments.database
    )
    output = arguments.output or _new_result_dir(spark, "sql")
    result = catalog.run_sql(
        spark,
        arguments.text,
        database=arguments.database,
        output=output,
        as_csv=arguments.csv,
        timeout_seconds=arguments.timeout,
    )
    _preview_result(result, output)


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a named query on a snapshot."""
    query = get_named_queries()[arguments.name]
    clock = (
        {"as_of": arguments.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    _save_and_preview(query(spark, arguments.snapshot, **clock), arguments)


def _open_lake(
    spark: SparkSession, arguments: Arguments, *, writes: bool = True
) -> Lake:
    """The lake to work on. A snapshot is copied only for a command that ``writes`` objects."""
    if arguments.snapshot:
        snapshot = Snapshot(spark, arguments.snapshot)
        return Lake.copy_of(snapshot) if writes else Lake.view_of(snapshot)
    inventory = spark.read.parquet(arguments.inventory) if arguments.inventory else None
    return Lake.at(spark, arguments.bucket, inventory)


def _get_reserved_folders(arguments: Arguments) -> tuple[str, ...]:
    return (*keys.RESERVED_FOLDERS, *arguments.reserve)


def _new_result_dir(spark: SparkSession, name: str) -> str:
    """A new folder in the warehouse, which executors share and which outlasts the session."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return Run.start(locations.join(warehouse, "registry-lake-results"), name).folder


def _save_and_preview(rows: DataFrame, arguments: Arguments) -> None:
    output = arguments.output or _new_result_dir(rows.sparkSession, "rows")
    save = catalog.save_csv if arguments.csv else locations.save_parquet
    _preview_result(save(rows, output), output)


def _preview_result(stored: DataFrame, output: str) -> None:
    """Preview a result that is stored whole, and say where it is."""
    stored.show(PREVIEW_ROWS, truncate=PREVIEW_WIDTH)
    _print_totals({"rows": stored.count()}, output=output)


def _print_rows(few_rows: DataFrame) -> None:
    as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    for (line,) in few_rows.select(as_json).collect():
        print(line)


def _print_totals(totals: dict[str, int], **more: object) -> None:
    print(json.dumps({**totals, **more}))


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"not a number from 0 up: {text}")
    return int(text)


def _validity(text: str) -> int:
    if not 1 <= _count(text) <= links.MAX_EXPIRY_SECONDS:
        raise argparse.ArgumentTypeError(
            f"not from 1 to {links.MAX_EXPIRY_SECONDS} seconds: {text}"
        )
    return int(text)


def _instant(text: str) -> datetime:
    return times.as_utc(datetime.fromisoformat(text.replace("Z", "+00:00")))


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    where = lake.add_mutually_exclusive_group(required=True)
    where.add_argument(
        "--bucket", metavar="ROOT", help="the bucket's root, such as s3a://name"
    )
    where.add_argument(
        "--snapshot", metavar="DIR", help="rehearse on a copy of this snapshot"
    )
    lake.add_argument(
        "--inventory", metavar="PATH", help="a Parquet listing of the bucket to use"
    )

    legacy = argparse.ArgumentParser(add_help=False, parents=[lake])
    legacy.add_argument(
        "--reserve", action="append", default=[], help="a folder that is no record"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument("--output", metavar="DIR", help="a new folder for all the rows")
    output.add_argument(
        "--csv", action="store_true", help="store CSV text instead of Parquet"
    )

    clock = argparse.ArgumentParser(add_help=False)
    now = datetime.now(timezone.utc)
    clock.add_argument(
        "--as-of", type=_instant, default=now, help="judge age then; default now"
    )

    freshness = argparse.ArgumentParser(add_help=False, parents=[clock])
    freshness.add_argument("--ttl", type=int, default=times.YEAR, metavar="SECONDS")

    signing = argparse.ArgumentParser(add_help=False)
    signing.add_argument("--name", required=True, help="the S3 bucket's name")
    signing.add_argument("--region", required=True)

    parser = argparse.ArgumentParser(prog="registry-lake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        purpose = command.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=parents
        )
        added.set_defaults(command=command)
        return added

    options = add(_migrate, legacy)
    options.add_argument(
        "--dry-run", action="store_true", help="write only to the output folder"
    )
    options.add_argument("--output-dir", metavar="DIR", help="where a dry run writes")
    options.add_argument(
        "--limit", type=_count, metavar="N", help="take only the first N ids"
    )
    options.add_argument(
        "--offset", type=_count, default=0, metavar="N", help="skip N ids first"
    )
    options.add_argument(
        "--skip-pdfs", action="store_true", help="migrate the records only"
    )
    options.add_argument(
        "--resume", action="store_true", help="skip PDFs that are copied already"
    )
    options.add_argument(
        "--strict", action="store_true", help="stop if any record is invalid"
    )
    add(_verify, legacy)
    add(_cleanup, legacy).add_argument(
        "--dry-run", action="store_true", help="only verify"
    )
    add(_changeover, legacy)
    add(_validate, legacy, output)
    add(_diagnose, legacy, output)
    add(_fields, legacy, output)
    add(_upsert, lake).add_argument("input")
    add(_load, lake).add_argument("input")
    add(_compact, lake)
    options = add(_store, lake)
    options.add_argument("kind", choices=["documents", "outputs"])
    options.add_argument("input")
    add(_list, lake, output).add_argument("prefix", nargs="?", default="")
    add(_lookup, lake).add_argument("ids", nargs="+")
    options = add(_status, lake, freshness)
    options.add_argument("ids", nargs="+")
    options.add_argument("--prefix", default=keys.LINKED, help="the kind of OCR output")
    options = add(_presign, lake, output, signing)
    options.add_argument("ids", nargs="*", help="all stored records by default")
    options.add_argument(
        "--download-seconds", type=_validity, default=links.DOWNLOAD_EXPIRY_SECONDS
    )
    options.add_argument(
        "--upload-seconds", type=_validity, default=links.UPLOAD_EXPIRY_SECONDS
    )
    options = add(_dispatch, lake, signing)
    options.add_argument("input")
    options.add_argument(
        "--seconds", type=_validity, default=links.UPLOAD_EXPIRY_SECONDS
    )
    add(_load_texts, lake, freshness).add_argument("location")
    options = add(_sql, lake, output)
    options.add_argument("text")
    options.add_argument("--database", default=catalog.DEFAULT_DATABASE)
    options.add_argument("--timeout", type=float, metavar="SECONDS")
    options = add(_query, output, clock)
    names = sorted(get_named_queries())
    options.add_argument(
        "name", choices=names, metavar="NAME", help="one of: %(choices)s"
    )
    options.add_argument("--snapshot", required=True, metavar="DIR")
    return parser
