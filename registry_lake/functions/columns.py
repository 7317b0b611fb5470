"""Small helpers for building column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_non_empty(*values: ColumnOrName) -> Column:
    """Return true where every string is non-null and non-empty."""
    return reduce(operator.and_, (as_column(value) != "" for value in values))


def coalesce_false(value: ColumnOrName) -> Column:
    """Replace a null boolean with false, e.g. for the unmatched rows of an outer join."""
    return F.coalesce(as_column(value), F.lit(False))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown on it.

    The optimizer pushes a filter below a projection by inlining the expression, which would parse
    each document once per reference. It does not inline expressions through a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
