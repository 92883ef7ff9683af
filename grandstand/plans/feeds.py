"""Ingest, clean, export, deduplicate and union the three event feeds."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    json_object_keys,
    lit,
    nullif,
    sign,
    size,
    to_json,
    when,
)

from grandstand.functions.text import to_flag, to_integer
from grandstand.operators.cleaning import (
    exclude_value,
    normalize_key,
    project_struct,
    standardize_id,
)
from grandstand.operators.counters import BAD_CSV_WIDTH, INVALID_JSON, OTHER_DEVICE
from grandstand.operators.records import (
    decode_jsonl,
    encode_jsonl,
    ingest_csv,
    ingest_jsonl,
    skip_header,
)
from grandstand.operators.skew import aggregate_in_bounded_partitions
from grandstand.plans.events import (
    EVENT_DEDUP_KEY,
    clean,
    build_country_lookup,
    known,
    totals,
    with_location,
    with_event_timestamp,
)
from grandstand.schemas import (
    EVENT_SCHEMA,
    EVENT_COLUMNS,
    EVENT_JSON_KEYS,
    EXCLUDED_DEVICE,
)
from grandstand.sources.shards import read_shards, write_shards
from grandstand.sources.stored import save_version
from grandstand.sources.tables import read_table, read_tables
from grandstand.sources.workspace import new_scratch_path

# Maps each feed to its source table.
FEEDS = {"json": "fan_lines", "csv": "fan_csv_lines", "typed": "fan_events"}


def json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid JSON lines into typed events with their source file and line number."""
    lines = read_table(spark, data_dir, "fan_lines").drop("delivered_at")
    return ingest_jsonl(lines, EVENT_SCHEMA, EVENT_JSON_KEYS, INVALID_JSON)


def csv_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV lines of the expected width into string columns, with file and line number."""
    lines = read_table(spark, data_dir, "fan_csv_lines").drop("delivered_at")
    return ingest_csv(skip_header(lines), EVENT_COLUMNS, BAD_CSV_WIDTH)


def standard_race_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and standardized race ID of each typed event."""
    events = read_table(spark, data_dir, "fan_events").select(
        "fan_id", "event_time", "race_id"
    )
    return standardize_id(events, "race_id", "race")


def without_other_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out typed events with device type Other, leaving the rest unchanged."""
    events = read_table(spark, data_dir, "fan_events")
    return exclude_value(events, "device_type", EXCLUDED_DEVICE, OTHER_DEVICE)


def country_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed event's country name and its normalized join key."""
    events = read_table(spark, data_dir, "fan_events")
    event_countries = events.select("fan_id", "event_time", "viewer_country")
    return normalize_key(event_countries, "viewer_country", "country_key")


def nested_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest each typed event's watch time and clicks in an ``engagement`` JSON object."""
    measures = ["seconds_watched", "prediction_clicked", "merchandising_clicked"]
    events = project_struct(
        read_table(spark, data_dir, "fan_events"), measures, "engagement"
    )
    engagement = to_json("engagement", {"ignoreNullFields": "false"})
    return events.select(
        "fan_id", "race_id", "event_time", engagement.alias("engagement")
    )


def encoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each typed event as a JSON ``record`` with the eight declared keys."""
    return encode_jsonl(read_table(spark, data_dir, "fan_events"), EVENT_JSON_KEYS)


def export_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str = "fan_events",
) -> DataFrame:
    """Write the typed events as JSON Lines shards and return the rows read back from them."""
    output_dir = output_dir or new_scratch_path(spark, "export")
    write_shards(encoded_events(spark, data_dir), output_dir, prefix)
    written = decode_jsonl(
        read_shards(spark, output_dir, prefix), EVENT_SCHEMA, EVENT_JSON_KEYS
    )
    key_count = size(json_object_keys("record")).alias("key_count")
    return written.select(*EVENT_COLUMNS, key_count, "record")


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Clean and deduplicate events, adding the first delivery time and a ``copies`` count.

    A correction with a different watch time or click flags counts as a distinct event.
    """
    first_delivery = F.min("delivered_at").alias("first_delivered_at")
    copies = count("*").alias("copies")
    return aggregate_in_bounded_partitions(
        clean(events),
        ["fan_id", "event_time", "seconds_watched"],
        lambda df: df.groupBy(*EVENT_DEDUP_KEY).agg(first_delivery, copies),
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the cleaned events so that redeliveries are not double-counted."""
    return deduplicate_with_counts(read_table(spark, data_dir, "fan_events"))


def parse_csv_events(lines: DataFrame) -> DataFrame:
    """Parse numbered CSV lines into typed events. Empty fields and malformed values become null."""
    rows = ingest_csv(skip_header(lines), EVENT_COLUMNS)
    typed_columns = {name: nullif(col(name), lit("")) for name in EVENT_COLUMNS} | {
        "seconds_watched": to_integer("seconds_watched"),
        "prediction_clicked": to_flag("prediction_clicked"),
        "merchandising_clicked": to_flag("merchandising_clicked"),
    }
    return rows.withColumns(typed_columns)


def union_feeds(
    json_lines: DataFrame, csv_lines: DataFrame, events: DataFrame
) -> DataFrame:
    """Union and clean all three feeds, tagging each event with its source ``feed``."""
    tables = (
        ingest_jsonl(json_lines, EVENT_SCHEMA, EVENT_JSON_KEYS),
        parse_csv_events(csv_lines),
        events,
    )
    tagged = (
        table.select(lit(feed).alias("feed"), *EVENT_COLUMNS)
        for feed, table in zip(FEEDS, tables)
    )
    return clean(reduce(DataFrame.unionByName, tagged))


def combine_feeds(
    json_lines: DataFrame, csv_lines: DataFrame, events: DataFrame, countries: DataFrame
) -> DataFrame:
    """Enrich the output of ``union_feeds`` with parsed timestamps, countries and continents."""
    cleaned = with_event_timestamp(union_feeds(json_lines, csv_lines, events))
    return with_location(
        cleaned, build_country_lookup(countries, ["country", "continent"])
    ).select(
        "feed",
        "fan_id",
        "race",
        "event_at",
        "device_type",
        "seconds_watched",
        "prediction_clicked",
        "merchandising_clicked",
        "location.*",
    )


def unify_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the JSON, CSV and typed feeds as one cleaned, location-enriched table and return it."""
    tables = read_tables(spark, data_dir, *FEEDS.values(), "countries")
    return save_version(
        combine_feeds(*tables), output_dir or new_scratch_path(spark, "unified")
    )


def compare_feeds(events: DataFrame) -> DataFrame:
    """Count events by feed and list missing feeds for each race in the ``union_feeds`` output.

    ``fans`` counts distinct fans across feeds. ``shared_fans`` counts those in more than one feed,
    who would be double-counted by summing the per-feed audiences.
    """
    count_columns = [f"{feed}_events" for feed in FEEDS]
    per_fan = events.groupBy("race", "fan_id").agg(
        *(
            count_if(col("feed") == feed).alias(name)
            for feed, name in zip(FEEDS, count_columns)
        )
    )
    in_multiple_feeds = sum(map(sign, count_columns)) > 1
    missing_feeds = (
        when(col(name) == 0, feed) for feed, name in zip(FEEDS, count_columns)
    )
    per_race = per_fan.groupBy("race").agg(
        *totals(*count_columns),
        count("fan_id").alias("fans"),
        count_if(known("fan_id") & in_multiple_feeds).alias("shared_fans"),
    )
    return per_race.withColumn("missing_feeds", concat_ws(",", *missing_feeds))


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed coverage per race to detect missing deliveries."""
    return compare_feeds(union_feeds(*read_tables(spark, data_dir, *FEEDS.values())))
