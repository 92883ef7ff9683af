"""Fuzzy matching of misspelled names against reference names by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    sequence,
    struct,
    substring,
)

from grandstand.operators.joins import lookup_join


def fuzzy_match_names(
    df: DataFrame, lookup: DataFrame, name_col: str, max_edits: int
) -> DataFrame:
    """Return ``nearest`` and ``distance`` for each name within ``max_edits`` of a ``lookup`` name.

    An edit inserts, deletes or substitutes one code point; ties go to the lookup name that sorts
    first. Names are not compared pairwise. When a matching lookup name is split into
    ``max_edits + 1`` segments, at least one is unedited and near its original position, so an
    equi-join on segments finds every candidate (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011).
    """
    text, length, segment_no, shift = map(
        col, (name_col, "length", "segment_no", "shift")
    )

    def explode_range(first: Column | int, last: Column | int) -> Column:
        return explode(sequence(lit(first), lit(last)))

    def get_offset(segment_index: Column) -> Column:
        return floor(segment_index * length / (max_edits + 1)).cast("int")

    start = get_offset(segment_no)
    size = get_offset(segment_no + 1) - get_offset(segment_no)
    segments = (
        lookup.select(
            name_col,
            F.length(text).alias("length"),
            explode_range(0, max_edits).alias("segment_no"),
        )
        .withColumn("segment", substring(text, start + 1, size))
        .withColumnRenamed(name_col, "nearest")
    )
    suffix_shift = F.length(text) - length - shift
    probes = (
        df.select(name_col, explode_range(0, max_edits).alias("segment_no"))
        .withColumn(
            "length",
            explode_range(F.length(text) - max_edits, F.length(text) + max_edits),
        )
        .withColumn("shift", explode_range(-segment_no, segment_no))
        .filter((F.abs(suffix_shift) <= max_edits - segment_no) & (start + shift >= 0))
        .withColumn("segment", substring(text, start + shift + 1, size))
    )
    candidates = lookup_join(
        probes, segments, ["length", "segment_no", "segment"], "inner"
    )
    return (
        candidates.withColumn("distance", levenshtein(name_col, "nearest", max_edits))
        .filter(col("distance") >= 0)
        .groupBy(name_col)
        .agg(F.min(struct("distance", "nearest")).alias("best"))
        .select(name_col, "best.nearest", "best.distance")
    )
