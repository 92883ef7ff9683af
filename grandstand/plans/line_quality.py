"""Input data quality checks: counters, line reconciliation, schema drift and duplicate files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from grandstand.functions.columns import let
from grandstand.functions.json_text import is_object, json_type
from grandstand.functions.text import is_blank, trim
from grandstand.operators.counters import (
    BAD_CSV_WIDTH,
    INVALID_JSON,
    OTHER_DEVICE,
    count_rows,
)
from grandstand.operators.groups import fingerprint, with_group_summary, with_share
from grandstand.operators.joins import lookup_join
from grandstand.operators.records import (
    csv_field_count,
    is_blank_line,
    is_invalid_line,
    parse_json_lines,
    skip_header,
)
from grandstand.plans.events import (
    EVENT_LAYOUT,
    build_edition_lookup,
    is_excluded,
    with_event_fields,
    with_location,
)
from grandstand.plans.layers import country_rows, parse_event_records
from grandstand.schemas import COUNTRY_COLUMNS, EVENT_COLUMNS, EVENT_JSON_KEYS
from grandstand.sources.tables import read_table, read_tables
from grandstand.sources.workspace import materialize


def inspect_lines(lines: DataFrame, *fields: str) -> DataFrame:
    """Return all event lines, with ``members``, ``device_type`` and ``fields`` for valid ones."""
    return with_event_fields(
        parse_json_lines(lines, EVENT_LAYOUT), "device_type", *fields
    )


def is_kept_line() -> Column:
    """Return a predicate for the ``inspect_lines`` rows that reach the cleaned layer."""
    return col("members").isNotNull() & ~is_excluded()


def line_counts() -> list[Column]:
    """Return aggregates over ``inspect_lines`` for total lines and dropped lines by reason."""
    return [
        count("*").alias("total_lines"),
        count_if(is_blank_line()).alias("blank_lines"),
        count_if(is_invalid_line()).alias("invalid_lines"),
        count_if(is_excluded()).alias("excluded"),
    ]


def count_wrong_width_lines(lines: DataFrame, width: int) -> DataFrame:
    """Count numbered CSV lines without ``width`` fields, including blanks but not the header."""
    return count_rows(skip_header(lines), {BAD_CSV_WIDTH: csv_field_count() != width})


def compute_layer_counters(
    event_lines: DataFrame, country_lines: DataFrame
) -> DataFrame:
    """Compute the layer job's three counters as a DataFrame without writing any layer."""
    drop_conditions = {INVALID_JSON: is_invalid_line(), OTHER_DEVICE: is_excluded()}
    event_counts = count_rows(inspect_lines(event_lines), drop_conditions)
    return event_counts.unionByName(
        count_wrong_width_lines(country_lines, len(COUNTRY_COLUMNS))
    )


def quality_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the JSON lines, country rows and Other-device events the layer job would drop."""
    return compute_layer_counters(
        *read_tables(spark, data_dir, "fan_lines", "country_lines")
    )


def count_invalid_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines in the JSON feed that are neither blank nor a single JSON object."""
    line = col("line_text")
    trimmed = when(line.startswith("{") & line.endswith("}"), line).otherwise(
        trim(line)
    )
    is_invalid = let(trimmed, lambda text: (text != "") & ~is_object(text))
    return count_rows(
        read_table(spark, data_dir, "fan_lines"), {INVALID_JSON: is_invalid}
    )


def count_bad_csv_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines in the CSV feed that don't have eight fields."""
    return count_wrong_width_lines(
        read_table(spark, data_dir, "fan_csv_lines"), len(EVENT_COLUMNS)
    )


def count_excluded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in the typed feed with device type Other."""
    return count_rows(
        read_table(spark, data_dir, "fan_events"), {OTHER_DEVICE: is_excluded()}
    )


def reconcile_files(event_lines: DataFrame, country_lines: DataFrame) -> DataFrame:
    """Count each event file's lines by outcome. The five outcomes sum to ``total_lines``."""
    lookup = build_edition_lookup(country_rows(country_lines))
    enriched = with_location(inspect_lines(event_lines, "viewer_country"), lookup)
    is_matched = col("location").isNotNull()
    return enriched.groupBy("file_name").agg(
        *line_counts(),
        count_if(is_kept_line() & is_matched).alias("matched"),
        count_if(is_kept_line() & ~is_matched).alias("unmatched"),
    )


def file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line counts per event file to show that every line is accounted for."""
    return reconcile_files(*read_tables(spark, data_dir, "fan_lines", "country_lines"))


def profile_key_types(lines: DataFrame) -> DataFrame:
    """Return the record count, file count and first delivery time per top-level key and JSON type.

    A record missing a declared key is counted under that key with type ``absent``.
    """
    position = col("at")
    per_file = (
        parse_event_records(lines)
        .select(
            "file_name", "delivered_at", posexplode("members").alias("at", "member")
        )
        .groupBy(
            "file_name",
            position,
            EVENT_LAYOUT.head(col("member"), position).alias("head"),
        )
        .agg(count("*").alias("records"), F.min("delivered_at").alias("delivered_at"))
    )
    key, value_prefix = EVENT_LAYOUT.entry(col("head"), position)
    return (
        per_file.withColumns({"key_name": key, "json_type": json_type(value_prefix)})
        .withColumn("declared", col("key_name").isin(*EVENT_JSON_KEYS.values()))
        .groupBy("key_name", "json_type", "declared")
        .agg(
            F.sum("records").alias("records"),
            count_distinct("file_name").alias("files"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
        .filter(col("declared") | (col("json_type") != "absent"))
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report observed keys and types, with first-seen times, to detect upstream schema changes."""
    return profile_key_types(read_table(spark, data_dir, "fan_lines"))


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in any order, as a previously delivered ``original_file``.

    Fingerprints reduce the search to one row per file. Only files that share a fingerprint are
    compared line by line. False positives are regrouped among themselves, so the result is exact.
    """
    content = struct(
        fingerprint("line_text").alias("hash"), count("*").alias("total_lines")
    )
    delivery = struct(F.max("delivered_at").alias("at"), "file_name")
    candidates = lines.groupBy("file_name").agg(
        content.alias("content"), delivery.alias("delivery")
    )
    original, confirmed = col("least.file_name"), []
    while True:
        later_files = with_group_summary(candidates, "content", "delivery").filter(
            "delivery != least"
        )
        candidate_pairs = materialize(
            later_files.select(*candidates.columns, original.alias("original_file"))
        )
        false_positives = materialize(
            _find_false_positive_files(lines, candidate_pairs)
        )
        confirmed.append(
            candidate_pairs.join(false_positives, "file_name", "left_anti")
        )
        if false_positives.isEmpty():
            duplicates = reduce(DataFrame.unionByName, confirmed)
            return duplicates.select(
                "file_name", "original_file", "content.total_lines"
            )
        candidates = candidate_pairs.join(
            false_positives, "file_name", "left_semi"
        ).drop("original_file")


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event files redelivered under a different name, which would be double-counted."""
    return find_duplicate_files(read_table(spark, data_dir, "fan_lines"))


def find_partial_duplicate_files(lines: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Find files where at least ``min_share`` of the non-blank lines come from one earlier file.

    Unlike ``find_duplicate_files``, this detects truncated or extended copies. Each line is
    attributed to the file that delivered it first, with ties broken by the smallest file name, so
    no pairwise file comparison is needed.
    """
    occurrences = (
        lines.filter(~is_blank("line_text"))
        .groupBy(unhex(sha2("line_text", 256)).alias("digest"), "file_name")
        .agg(count("*").alias("lines"), F.min("delivered_at").alias("delivered_at"))
        .withColumn("delivery", struct("delivered_at", "file_name"))
    )
    counts_by_origin = (
        with_group_summary(occurrences, "digest", "delivery")
        .groupBy("file_name", col("least.file_name").alias("earlier_file"))
        .agg(F.sum("lines").alias("repeated_lines"))
    )
    return with_share(
        counts_by_origin, "file_name", "earlier_file", "repeated_lines"
    ).filter((col("earlier_file") != col("file_name")) & (col("share") >= min_share))


def overlapping_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event files that mostly duplicate an earlier file, even if truncated or extended."""
    return find_partial_duplicate_files(read_table(spark, data_dir, "fan_lines"))


def _find_false_positive_files(
    lines: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    file_name = explode(array("file_name", "original_file")).alias("file_name")
    files_to_compare = candidate_pairs.select(file_name, "original_file").distinct()
    counts = (
        lookup_join(lines, files_to_compare, ["file_name"], "inner")
        .groupBy("original_file", "file_name", "line_text")
        .count()
    )
    is_original = col("file_name") == col("original_file")
    # A candidate has the same total line count as its original, so a one-way anti join is enough.
    mismatches = counts.filter(~is_original).join(
        counts.filter(is_original), ["original_file", "line_text", "count"], "left_anti"
    )
    return mismatches.select("file_name").distinct()
