"""Flatten nested event fields outside the declared schema so that they can be queried."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, inline, when
from pyspark.sql.types import LongType, StringType

from grandstand.functions.json_leaves import extract_leaves
from grandstand.functions.json_text import RecordLayout, decode, json_type
from grandstand.operators.records import parse_json_lines
from grandstand.schemas import EVENT_JSON_KEYS
from grandstand.sources.stored import save_version
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import new_scratch_path

_DECLARED_LAYOUT = RecordLayout(tuple(EVENT_JSON_KEYS.values()))


def extract_undeclared_leaves(lines: DataFrame) -> DataFrame:
    """Return one typed row per JSON leaf under a valid line's undeclared keys, with no shuffle."""
    lineage_columns = ("file_name", "line_no")
    value = col("value")
    member = explode(_DECLARED_LAYOUT.others(col("members"))).alias("member")
    members = parse_json_lines(lines, _DECLARED_LAYOUT).select(*lineage_columns, member)
    value_type = json_type(value)
    return members.select(
        *lineage_columns, inline(extract_leaves(col("member")))
    ).select(
        *lineage_columns,
        "path",
        value_type.alias("json_type"),
        when(value_type.isin("string", "boolean"), decode(value, StringType())).alias(
            "text_value"
        ),
        decode(value, LongType()).alias("integer_value"),
        when(value_type == "number", value.cast("double")).alias("number_value"),
    )


def flatten_undeclared_fields(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten undeclared event fields into path/value rows, then write and return them."""
    leaves = extract_undeclared_leaves(read_table(spark, data_dir, "fan_lines"))
    return save_version(leaves, output_dir or new_scratch_path(spark, "undeclared"))
