"""Helpers for quoting column names, avoiding repeated evaluation, prefix scans and sums."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    zip_with,
)

# Appending to an array copies it, so scans run in chunks to avoid quadratic cost.
_SCAN_CHUNK_SIZE = 128


def column(name: str | Column) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    if isinstance(name, Column):
        return name
    return col("`" + name.replace("`", "``") + "`")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def chunk_array(items: Column) -> Column:
    """Split an array into chunks, for use in folds that append one result per element."""

    def split_into_chunks(items: Column) -> Column:
        starts = sequence(lit(1), size(items) + 1, lit(_SCAN_CHUNK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE))

    return let(items, split_into_chunks)


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return an integer array's exclusive prefix scan from 0. ``merge`` must be associative."""

    def scan(items: Column, initial: Column) -> Column:
        def append_prefix(acc: Column, item: Column) -> Column:
            return concat(acc, array(merge(element_at(acc, -1), item)))

        return F.slice(aggregate(items, array(initial), append_prefix), 1, size(items))

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = transform(chunks, lambda chunk: aggregate(chunk, lit(0), merge))
        return flatten(zip_with(chunks, scan(chunk_totals, lit(0)), scan))

    return let(chunk_array(values), scan_chunks)


def offsets(lengths: Column) -> Column:
    """Return the start offsets of consecutive segments with the given lengths."""
    return exclusive_scan(lengths, lambda acc, length: acc + length)


def with_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Move the named columns to the end and prevent downstream filters from recomputing them.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parse
    would run once per reference. Filters on a generator's output are not pushed down.
    """
    other_cols = [column(name) for name in df.columns if name not in names]
    return df.select(*other_cols, inline(array(struct(*map(column, names)))))


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so that a report still produces its fixed rows on empty input."""
    return df.unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(), allowMissingColumns=True
    )


def total(name: str | Column) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(name), lit(0))
