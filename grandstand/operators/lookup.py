"""Lookup enrichment on join keys normalized for case and whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from grandstand.functions.columns import column
from grandstand.operators.cleaning import normalize_key, project_struct
from grandstand.operators.joins import lookup_join


def build_lookup(
    df: DataFrame,
    name_col: str,
    fields: Sequence[str],
    order_by: Sequence[str],
    key: str = "key",
    output_col: str = "value",
) -> DataFrame:
    """Build a lookup table with one row per ``key``, the normalized value of ``name_col``.

    ``fields`` are nested in the struct ``output_col``. For duplicate keys, all fields come from the
    last row by ``order_by``.
    """
    keyed = project_struct(normalize_key(df, name_col, key), fields, output_col)
    latest = max_by(column(output_col), struct(*map(column, order_by)))
    return keyed.groupBy(column(key)).agg(latest.alias(output_col))


def enrich_with_lookup(
    df: DataFrame, name_col: str, lookup: DataFrame, key: str = "key"
) -> DataFrame:
    """Left-join the lookup's non-key columns, matching its ``key`` to the normalized ``name_col``.

    The row count is preserved. Unmatched rows get nulls, with a struct column being null as a
    whole. Existing columns of ``df`` with the same names are replaced.
    """
    keyed = normalize_key(df, name_col, "_key").drop(*(set(lookup.columns) - {key}))
    return lookup_join(keyed, lookup.withColumnRenamed(key, "_key"), ["_key"]).drop(
        "_key"
    )
