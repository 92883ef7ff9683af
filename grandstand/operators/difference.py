"""Semantic diff of two JSON Lines datasets, ignoring formatting differences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    sha2,
    to_json,
    try_parse_json,
    unhex,
    when,
)

from grandstand.functions.json_text import is_json
from grandstand.operators.joins import lookup_join
from grandstand.sources.workspace import materialize


def diff_records(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``record`` whose counts (``old_copies``, ``new_copies``) differ between inputs.

    Line order, key order, whitespace, escapes and number formatting are ignored. A line that is not
    a single JSON value with unique keys is compared as raw text. Only digests are shuffled for the
    comparison; the text is then joined back for those that differ.
    """
    combined = old.select(_canonical_record(), lit(False).alias("is_new")).union(
        new.select(_canonical_record(), lit(True))
    )
    hashed = combined.withColumn("digest", unhex(sha2("record", 256)))
    counts = hashed.groupBy("digest").agg(
        count_if(~col("is_new")).alias("old_copies"),
        count_if("is_new").alias("new_copies"),
    )
    mismatches = materialize(counts.filter(col("old_copies") != col("new_copies")))
    mismatched_records = lookup_join(hashed, mismatches, ["digest"], "inner")
    return mismatched_records.select("record", "old_copies", "new_copies").distinct()


def _canonical_record() -> Column:
    line = col("line_text")
    # The VARIANT type sorts object keys at every nesting level.
    sorted_json = when(is_json(line), to_json(try_parse_json(line)))
    return coalesce(sorted_json, line).alias("record")
