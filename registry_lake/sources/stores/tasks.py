"""Run store requests for the rows of a Spark task, concurrently and with bounded memory."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import chain, islice

import pyarrow as pa

from registry_lake.sources.stores.base import Store

# A task flushes a batch to Spark once it has buffered this many rows or bytes of content.
BATCH_ROWS = 10_000
BATCH_BYTES = 32 * 2**20


def expand_rows(
    batches: Iterable[pa.RecordBatch],
    *,
    store: Store,
    expand: Callable[..., Iterable[tuple]],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Flat-map each row through ``expand(store, *row)``. Errors fail the task."""

    def prefetch(row: tuple) -> Iterator[tuple]:
        """Return a row's results, fetching the first batch eagerly and the rest lazily."""
        results = iter(expand(store, *row))
        return chain(list(islice(results, BATCH_ROWS)), results)

    with _concurrent_mapper(store) as concurrent_map:
        rows = (row for batch in batches for row in _rows(batch, batch.schema.names))
        group_results = (
            concurrent_map(prefetch, group)
            for group in _groups(rows, _group_size(store))
        )
        for chunk in _groups(
            chain.from_iterable(chain.from_iterable(group_results)), BATCH_ROWS
        ):
            yield pa.record_batch(_to_arrow_arrays(chunk, schema), schema=schema)


def extend_rows(
    batches: Iterable[pa.RecordBatch],
    *,
    store: Store,
    action: str,
    arguments: list[str],
    keep: list[str],
    result: pa.Field,
) -> Iterator[pa.RecordBatch]:
    """Call the store method ``action`` for each row and append its result and error as columns."""
    result_schema = pa.schema([result, pa.field("error", pa.string())])

    def try_action(row: tuple) -> tuple[object, str | None]:
        try:
            return getattr(store, action)(*row), None
        except OSError as error:
            return None, f"{type(error).__name__}: {error}"

    with _concurrent_mapper(store) as concurrent_map:
        for batch in batches:
            passthrough = batch.select(keep)
            offset, results, buffered_bytes = 0, [], 0
            for group in _groups(_rows(batch, arguments), _group_size(store)):
                for value, error in concurrent_map(try_action, group):
                    results.append((value, error))
                    buffered_bytes += len(value) if isinstance(value, bytes) else 0
                if (
                    buffered_bytes >= BATCH_BYTES
                    or offset + len(results) == batch.num_rows
                ):
                    columns = passthrough.slice(
                        offset, len(results)
                    ).columns + _to_arrow_arrays(results, result_schema)
                    yield pa.record_batch(columns, names=keep + result_schema.names)
                    offset, results, buffered_bytes = offset + len(results), [], 0


@contextmanager
def _concurrent_mapper(store: Store) -> Iterator[Callable]:
    """Connect to the store and yield a ``map`` with up to ``store.concurrency`` threads."""

    def threaded_map(func: Callable, rows: list[tuple]) -> Iterator:
        chunks = _groups(iter(rows), math.ceil(len(rows) / store.concurrency))
        return chain.from_iterable(
            pool.map(lambda chunk: list(map(func, chunk)), chunks)
        )

    with store, ThreadPoolExecutor(store.concurrency) as pool:
        yield threaded_map if store.concurrency > 1 else map


def _group_size(store: Store) -> int:
    return store.concurrency * store.run_length


def _groups(rows: Iterator[tuple], size: int) -> Iterator[list[tuple]]:
    while group := list(islice(rows, size)):
        yield group


def _rows(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def _to_arrow_arrays(rows: list[tuple], schema: pa.Schema) -> list[pa.Array]:
    return [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)]
