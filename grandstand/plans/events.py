"""Cleaning rules shared by all fan event jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from grandstand.functions.columns import with_pushdown_barrier, total
from grandstand.functions.json_text import RecordLayout
from grandstand.functions.text import equals_trimmed
from grandstand.functions.times import DAY, to_seconds, parse_timestamp
from grandstand.operators.cleaning import exclude_value, normalize_key, standardize_id
from grandstand.operators.counters import MetricTarget
from grandstand.operators.lookup import build_lookup, enrich_with_lookup
from grandstand.operators.records import decode_fields
from grandstand.schemas import (
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    EVENT_JSON_KEYS,
    EXCLUDED_DEVICE,
    LOCATION_COLUMNS,
    LOCATION_KEY,
)

EVENT_LAYOUT = RecordLayout((*EVENT_JSON_KEYS.values(), LOCATION_KEY))

# Columns that identify duplicate events after cleaning.
EVENT_DEDUP_KEY = tuple("race" if name == "race_id" else name for name in EVENT_COLUMNS)

# Columns that identify the view a cleaned row reports on.
VIEW_KEY = ("fan_id", "race", "event_at")

# Sort order for reports of the same view, nulls first. Each report supersedes those before it.
REPORT_ORDER = (
    "delivered_at",
    "seconds_watched",
    "merchandising_clicked",
    "prediction_clicked",
    "device_type",
    "viewer_country",
)


def is_excluded() -> Column:
    """Return a predicate matching events from the device category that cleaning drops."""
    return equals_trimmed("device_type", EXCLUDED_DEVICE)


def known(*columns: str) -> Column:
    """Return a predicate that all ``columns`` are non-null, eligible for Parquet pushdown."""
    first, *rest = columns
    return col(first).isNotNull() & known(*rest) if rest else col(first).isNotNull()


def clean(events: DataFrame, excluded_metric: MetricTarget = None) -> DataFrame:
    """Drop events from excluded devices and add the standardized ``race`` and ``country_key``."""
    filtered = exclude_value(events, "device_type", EXCLUDED_DEVICE, excluded_metric)
    return normalize_key(
        standardize_id(filtered, "race_id", "race"), "viewer_country", "country_key"
    )


def with_event_timestamp(events: DataFrame) -> DataFrame:
    """Add ``event_at``: the parsed event timestamp, or null if it is invalid."""
    return with_pushdown_barrier(
        events.withColumn("event_at", parse_timestamp("event_time")), "event_at"
    )


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Keep events with a valid timestamp and add it as ``event_at``."""
    return with_event_timestamp(events).filter(known("event_at"))


def build_view_intervals(events: DataFrame) -> DataFrame:
    """Return cleaned views with ``start`` and ``end`` added.

    Only views with a race, a valid timestamp and a duration of one second to one day are kept.
    """
    valid_events = events.filter(
        known("race_id") & col("seconds_watched").between(1, DAY)
    )
    views = filter_valid_timestamps(clean(valid_events)).withColumn(
        "start", to_seconds("event_at")
    )
    return views.withColumn("end", col("start") + col("seconds_watched"))


def get_view_reports(events: DataFrame) -> DataFrame:
    """Return cleaned events with a complete view key: a fan, a race and a valid timestamp."""
    return filter_valid_timestamps(clean(events.filter(known("fan_id", "race_id"))))


def get_first_visits(events: DataFrame) -> DataFrame:
    """Return the earliest valid timestamp per fan and race among the cleaned events."""
    return (
        get_view_reports(events)
        .groupBy("fan_id", "race")
        .agg(F.min("event_at").alias("first_at"))
    )


def with_event_fields(records: DataFrame, *columns: str) -> DataFrame:
    """Add the given event columns (all eight by default), decoded from ``members``."""
    fields = [EVENT_SCHEMA[name] for name in columns or EVENT_COLUMNS]
    return decode_fields(records, EVENT_LAYOUT, fields, EVENT_JSON_KEYS)


def with_value(records: DataFrame, key: str, value: Column) -> DataFrame:
    """Set one JSON key of each event's ``members`` to the JSON text ``value``."""
    return records.withColumn(
        "members", EVENT_LAYOUT.with_value(col("members"), key, value)
    )


def serialize_records(records: DataFrame) -> DataFrame:
    """Replace ``members`` with ``record``, the event serialized as a JSON line."""
    return records.withColumn("record", EVENT_LAYOUT.join(col("members"))).drop(
        "members"
    )


def build_country_lookup(
    countries: DataFrame, fields: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Map ``country_key`` to a ``location`` struct using the table's last loaded row per key."""
    return build_lookup(
        countries, "country", fields, ["row_no"], "country_key", "location"
    )


def build_edition_lookup(country_rows: DataFrame) -> DataFrame:
    """Map ``country_key`` to a ``location`` struct using its last CSV row by file and line."""
    order_by = ["file_name", "line_no"]
    return build_lookup(
        country_rows, "country", LOCATION_COLUMNS, order_by, "country_key", "location"
    )


def with_location(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the ``location`` struct for ``viewer_country``, or null if there is no match."""
    return enrich_with_lookup(events, "viewer_country", lookup, "country_key")


def location_columns() -> list[Column]:
    """Return a ``matched`` flag and the five flattened ``location`` fields."""
    fields = [col("location")[name].alias(name) for name in LOCATION_COLUMNS]
    return [col("location").isNotNull().alias("matched"), *fields]


def engagement() -> list[Column]:
    """Return the ``events``, ``seconds``, ``predictions`` and ``merch_clicks`` aggregates."""
    return [
        count("*").alias("events"),
        total("seconds_watched").alias("seconds"),
        count_if("prediction_clicked").alias("predictions"),
        count_if("merchandising_clicked").alias("merch_clicks"),
    ]


def totals(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [total(name).alias(name) for name in columns]
