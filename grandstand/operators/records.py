"""Parsing of JSON and CSV lines into rows, and serialization back to JSON lines.

Input lines are read from ``line_text``. A JSON record with an open schema is stored in ``members``,
as described by its ``RecordLayout``, and serialized to a line of text in ``record``.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, get, size, struct, to_json
from pyspark.sql.types import StructField, StructType

from grandstand.functions.columns import column, with_pushdown_barrier
from grandstand.functions.csv_text import csv_fields
from grandstand.functions.json_text import RecordLayout, decode
from grandstand.functions.text import is_blank
from grandstand.operators.counters import MetricTarget, drop_rows


def parse_json_lines(
    lines: DataFrame, layout: RecordLayout, name: str = "line_text"
) -> DataFrame:
    """Parse lines into ``members``; null unless the trimmed line is exactly one JSON object."""
    layout_match, members = _build_split_expressions(layout, name)
    parsed = lines.withColumn("_usual", layout_match).withColumn("members", members)
    return with_pushdown_barrier(parsed.drop("_usual"), "members")


def is_blank_line() -> Column:
    """Return whether a row from ``parse_json_lines`` contains only whitespace."""
    return col("members").isNull() & is_blank("line_text")


def is_invalid_line() -> Column:
    """Return whether a row from ``parse_json_lines`` is neither a valid record nor blank."""
    return col("members").isNull() & ~is_blank("line_text")


def filter_valid_records(
    parsed: DataFrame, invalid_metric: MetricTarget = None
) -> DataFrame:
    """Keep the valid records from ``parse_json_lines``. Blank lines aren't counted as invalid."""
    filtered = (
        drop_rows(parsed, is_invalid_line(), invalid_metric)
        if invalid_metric is not None
        else parsed
    )
    return filtered.filter(col("members").isNotNull()).drop("line_text")


def decode_fields(
    records: DataFrame,
    layout: RecordLayout,
    schema: Iterable[StructField],
    json_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a typed column for each field, decoded from ``members``.

    ``json_keys`` maps field names to case-sensitive JSON keys where they differ. A value of the
    wrong type decodes to null without affecting other fields, and is preserved in the record.
    """

    def decode_field(field: StructField) -> Column:
        return decode(
            layout.value(col("members"), _key(field, json_keys)), field.dataType
        )

    return records.withColumns({field.name: decode_field(field) for field in schema})


def ingest_jsonl(
    lines: DataFrame,
    schema: StructType,
    json_keys: Mapping[str, str] | None = None,
    invalid_metric: MetricTarget = None,
) -> DataFrame:
    """Return one row per valid JSON line, replacing ``line_text`` with the schema's fields."""
    layout = RecordLayout(
        tuple(dict.fromkeys(_key(field, json_keys) for field in schema))
    )
    records = filter_valid_records(parse_json_lines(lines, layout), invalid_metric)
    typed = decode_fields(records, layout, schema, json_keys)
    return typed if "members" in schema.names else typed.drop("members")


def skip_header(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file by ``line_no``, regardless of its content."""
    return lines.filter(col("line_no") > 1)


def csv_field_count() -> Column:
    """Return the number of CSV fields in ``line_text``."""
    return size(csv_fields(col("line_text")))


def ingest_csv(
    lines: DataFrame, col_names: Sequence[str], invalid_metric: MetricTarget = None
) -> DataFrame:
    """Map untrimmed CSV fields to ``col_names`` by position; drop lines of any other width."""
    passthrough = [column(name) for name in lines.columns if name != "line_text"]
    parsed = with_pushdown_barrier(
        lines.withColumn("_fields", csv_fields(col("line_text"))), "_fields"
    )
    fields = col("_fields")
    valid = drop_rows(parsed, size(fields) != len(col_names), invalid_metric)
    return valid.select(
        *passthrough, *(get(fields, i).alias(name) for i, name in enumerate(col_names))
    )


def encode_jsonl(
    df: DataFrame, json_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Serialize each row to a JSON ``record``, with explicit nulls and unescaped non-ASCII text.

    ``json_keys`` maps the columns to write, in order, to their JSON keys; the default is all
    columns under their own names.
    """
    json_keys = json_keys or {name: name for name in df.columns}
    row = struct(*(column(name).alias(key) for name, key in json_keys.items()))
    return df.select(to_json(row, {"ignoreNullFields": "false"}).alias("record"))


def decode_jsonl(
    records: DataFrame,
    schema: Iterable[StructField],
    json_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Deserialize ``encode_jsonl`` output to the columns of ``schema``, followed by ``record``."""
    fields = {_key(field, json_keys): field for field in schema}
    json_schema = StructType(
        [StructField(key, field.dataType) for key, field in fields.items()]
    )
    parsed = records.select(from_json("record", json_schema).alias("row"), "record")
    return parsed.select(
        *(col("row")[key].alias(f.name) for key, f in fields.items()), "record"
    )


def _key(field: StructField, json_keys: Mapping[str, str] | None) -> str:
    return (json_keys or {}).get(field.name, field.name)


@lru_cache
def _build_split_expressions(layout: RecordLayout, name: str) -> tuple[Column, Column]:
    """Build the session-independent split expressions. Cached to save about 1,000 JVM calls."""
    return layout.match_usual(column(name)), layout.split(column(name), col("_usual"))
