"""Helpers for building small test tables and buckets from Python values."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registry_lake.schema import RECORD_ID
from registry_lake.sources.snapshot import SCHEMAS

NEW_YEAR = datetime(2025, 1, 1, tzinfo=timezone.utc)

ALL_SCHEMAS = {
    **SCHEMAS,
    "typed_scrapes": """
        export_seq bigint, worker_name string, partida_registral string, busqueda_id bigint,
        area_registral string, oficina_registral string, total_pages bigint, scraped_at string,
        asientos array<struct<numTitu: string, glosa: string, codActo: string,
            listPag: array<struct<nroPagRef: string, giro: int, pagina: string>>, numPag: bigint>>,
        fichas array<struct<numPag: int, numFicha: string>>,
        raw_response struct<estado: string, totalPag: bigint, nota: string>
    """,
}


def at(seconds: float = 0, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return NEW_YEAR + timedelta(seconds=seconds, microseconds=micros)


def record(partida: str, **fields: object) -> dict:
    """Build a stored record row; omitted fields are null."""
    return {RECORD_ID: partida, **fields}


def save(
    seq: int, partida: str | None, payload: object = "{}", seconds: float = 0
) -> dict:
    """Build a save log row, serialising the payload to JSON unless it is a string or None."""
    payload_text = (
        payload if payload is None or isinstance(payload, str) else json.dumps(payload)
    )
    timestamps = {"saved_at": at(seconds), "logged_at": at(seconds)}
    return {"save_seq": seq, "partida": partida, "payload": payload_text, **timestamps}


def make_upload_row(
    seq: int, partida: str | None, seconds: float = 0, **fields: object
) -> dict:
    """Build an upload log row for a PDF or an OCR output."""
    timestamps = {"uploaded_at": at(seconds), "logged_at": at(seconds)}
    defaults = {"pdf_bytes": b"%PDF-", "output_prefix": "linked", "body": "{}"}
    return {"upload_seq": seq, "partida": partida, **timestamps, **defaults, **fields}


def make_request_row(
    request_number: int,
    partida: str | None = None,
    seconds: float = 0,
    **fields: object,
) -> dict:
    """Build a request log row for a record lookup."""
    return {
        "request_id": request_number,
        "partida": partida,
        "requested_at": at(seconds),
        **fields,
    }


def make_object_row(key: str, content: bytes = b"x", seconds: float = 0) -> dict:
    """Build a row for one object in a bucket export."""
    metadata = {"size_bytes": len(content), "last_modified": at(seconds)}
    return {"object_key": key, "content": content, **metadata}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of the named snapshot table."""
    schema = ALL_SCHEMAS[table_name]
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, table_name: str, *rows: dict) -> DataFrame:
    """Build a DataFrame with the schema of the named snapshot table."""
    return spark.createDataFrame(make_arrow_table(table_name, list(rows)))


def columns(spark: SparkSession, **values: list) -> DataFrame:
    """Build a DataFrame from equal-length lists, one per column."""
    return spark.createDataFrame(pa.table(values))


def write_snapshot(directory: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write a snapshot and return its directory; omitted tables are written empty."""
    for name in ALL_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def write_files(root: Path, contents: Mapping[str, bytes]) -> str:
    """Write one file per key and return the root directory."""
    root.mkdir(parents=True, exist_ok=True)
    for key, content in contents.items():
        (root / key).parent.mkdir(parents=True, exist_ok=True)
        (root / key).write_bytes(content)
    return str(root)


def read_files(root: Path | str) -> dict[str, bytes]:
    """Return the contents of every file under a local directory, keyed by relative path."""
    root = Path(str(root).removeprefix("file://"))
    files = (path for path in root.rglob("*") if path.is_file())
    return {path.relative_to(root).as_posix(): path.read_bytes() for path in files}


def to_sorted_tuples(df: DataFrame, *column_names: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = (df.select(*column_names) if column_names else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])
