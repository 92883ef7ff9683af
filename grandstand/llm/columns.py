"""Column expressions for text and spans, and helpers to avoid column name collisions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    floor,
    from_json,
    lit,
    regexp_extract_all,
    struct,
    substring,
    transform,
)

from grandstand.functions.columns import column, let

# Extracting a substring scans the text from the start, so long texts are split into pages first.
_PAGE_CHARS = 2048


def null_to_empty(text: str | Column) -> Column:
    """Replace nulls in a text column with the empty string."""
    return coalesce(column(text), lit(""))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all leftmost non-overlapping regex matches, or one capture group from each."""
    return regexp_extract_all(text, lit(pattern), group)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array of any length as one literal; ``F.lit`` creates an expression per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_in_integers(column_name: str, integers: Sequence[int]) -> Column:
    """Test membership like ``isin``, without a JVM call for each of thousands of values."""
    in_list = ",".join(map(str, integers))
    return expr(f"{column_name} IN ({in_list})") if in_list else lit(False)


def span(start: Column, end: Column, **labels: Column) -> Column:
    """Build a struct of the labels, ``start`` and ``end`` (0-based code points, end exclusive)."""
    label_cols = (value.alias(name) for name, value in labels.items())
    return struct(*label_cols, start.alias("start"), end.alias("end"))


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span in an array."""

    def extract_span(pages: Column, bounds: Column) -> Column:
        first_page, last_page = (
            floor(bounds[field] / _PAGE_CHARS) for field in ("start", "end")
        )
        page_text = array_join(
            F.slice(pages, first_page + 1, last_page - first_page + 1), ""
        )
        return substring(
            page_text,
            bounds["start"] % _PAGE_CHARS + 1,
            bounds["end"] - bounds["start"],
        )

    pages = matches(text, f"(?s).{{1,{_PAGE_CHARS}}}+")
    return let(
        pages,
        lambda pages: transform(spans, lambda bounds: extract_span(pages, bounds)),
    )


def packed(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with the working columns."""
    aliased_cols = (value.alias(name) for name, value in working_cols.items())
    return df.select(struct(*map(column, df.columns)).alias("row"), *aliased_cols)


def unpack_columns(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the columns saved by ``packed`` and add the outputs, replacing same-named columns."""
    names = df.schema["row"].dataType.names
    input_cols = {
        name.lower() if name.lower() in output_cols else name: col("row")[name]
        for name in names
    }
    return df.select(
        *(value.alias(name) for name, value in (input_cols | output_cols).items())
    )


def unpack_with_struct(df: DataFrame, result: Column) -> DataFrame:
    """Call ``unpack_columns`` with each field of a struct as an output, evaluating the struct once."""
    result_df = df.select("row", result.alias("result"))
    names = result_df.schema["result"].dataType.names
    return unpack_columns(result_df, **{name: col("result")[name] for name in names})
