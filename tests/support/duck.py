"""Compare Spark results with the output of the equivalent SQL in DuckDB."""

from __future__ import annotations

from collections import Counter
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from registry_lake.plans import sql
from tests.support.rows import ALL_SCHEMAS


@cache
def connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached in-memory DuckDB connection with a view for each snapshot table."""
    conn = duckdb.connect()
    for name in ALL_SCHEMAS:
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return conn


def run_query(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query and return its result. Shared views are materialized once per snapshot."""
    conn = connection(data_dir)
    for view_name, view_sql in sql.resolve_shared_views(query).items():
        conn.execute(f"CREATE TABLE IF NOT EXISTS {view_name} AS {view_sql}")
    return conn.sql(query).to_arrow_table()


def to_row_multiset(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with floats rounded to 12 significant digits."""
    rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(
        tuple(f"{v:.12g}" if isinstance(v, float) else v for v in row) for row in rows
    )


def assert_same_rows(result: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and rows match, counting duplicates and ignoring row order."""
    actual = result.toArrow()
    assert actual.column_names == expected.column_names
    actual_rows = to_row_multiset(actual)
    expected_rows = to_row_multiset(expected)
    extra = sorted(actual_rows - expected_rows, key=repr)
    missing = sorted(expected_rows - actual_rows, key=repr)
    assert not extra and not missing, f"surplus: {extra[:5]}\nmissing: {missing[:5]}"
