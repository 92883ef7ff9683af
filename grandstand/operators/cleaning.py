"""Row-level cleaning operators. None of them shuffle, and all support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from grandstand.functions.columns import column
from grandstand.functions.text import equals_trimmed, match_key, standard_id
from grandstand.operators.counters import MetricTarget, drop_rows


def standardize_id(
    df: DataFrame, input_col: str, output_col: str | None = None
) -> DataFrame:
    """Normalize an ID column to lowercase letters plus digits, in place or into ``output_col``."""
    return df.withColumn(
        output_col or input_col, standard_id(column(input_col).cast("string"))
    )


def exclude_value(
    df: DataFrame, input_col: str, value: str, drop_metric: MetricTarget = None
) -> DataFrame:
    """Drop rows whose trimmed text equals ``value`` (case-sensitive). Nulls are kept."""
    return drop_rows(df, equals_trimmed(input_col, value), drop_metric)


def normalize_key(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add a join key for free text that ignores case and extra whitespace."""
    return df.withColumn(output_col, match_key(column(input_col).cast("string")))


def project_struct(df: DataFrame, fields: Sequence[str], output_col: str) -> DataFrame:
    """Add a struct column built from the given columns."""
    return df.withColumn(output_col, struct(*map(column, fields)))
