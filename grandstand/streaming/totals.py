"""Running aggregates over typed events: windowed race engagement and per-fan state.

Both are streaming aggregations, so each batch is partially aggregated before the shuffle and a hot
race or fan key does not cause skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.columns import total
from grandstand.functions.times import to_seconds
from grandstand.operators.joins import lookup_join
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    engagement,
    known,
    filter_valid_timestamps,
    with_event_timestamp,
)
from grandstand.sources.stored import KeyedTable
from grandstand.sources.tables import read_table, stream_table
from grandstand.sources.workspace import new_scratch_path
from grandstand.streaming.running import start_update_stream, table_path


def window_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of engagement per race in 15-minute windows that slide every 5 minutes."""
    schema = """
        race string, window_start timestamp_ntz, events long, seconds long, predictions long,
        merch_clicks long
    """
    return KeyedTable(spark, table_path(folder), schema, ["race", "window_start"])


def start_windows(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``window_table``, including windows that receive late events."""
    windows = (
        filter_valid_timestamps(clean(events))
        .groupBy("race", window("event_at", "15 minutes", "5 minutes"))
        .agg(*engagement())
        .withColumn("window_start", col("window.start"))
    )
    table = window_table(events.sparkSession, folder)
    return start_update_stream(windows, table.update, folder, interval)


def stream_race_windows(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process available events and return engagement in sliding windows, for a live dashboard."""
    folder = folder or new_scratch_path(spark, "window-stream")
    start_windows(
        stream_table(spark, data_dir, "fan_events"), folder
    ).awaitTermination()
    return window_table(spark, folder).read()


def fan_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of each fan's running totals and last known viewing country."""
    schema = """
        fan_id string, events long, seconds long, located_at timestamp_ntz, country_key string,
        currency string
    """
    return KeyedTable(spark, table_path(folder), schema, ["fan_id"])


def start_fan_state(
    events: DataFrame, countries: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert changed fans into ``fan_table``. A late event never overwrites a newer location."""
    views = with_event_timestamp(clean(events.filter(known("fan_id"))))
    location_struct = struct(
        (-to_seconds("event_at")).alias("age"),
        "country_key",
        "location.currency",
        col("event_at").alias("located_at"),
    )
    fans = (
        lookup_join(
            views, build_country_lookup(countries, ["currency"]), ["country_key"]
        )
        .groupBy("fan_id")
        .agg(
            count("*").alias("events"),
            total("seconds_watched").alias("seconds"),
            F.min(when(known("event_at", "location"), location_struct)).alias("latest"),
        )
        .select("fan_id", "events", "seconds", "latest.*")
    )
    return start_update_stream(
        fans, fan_table(events.sparkSession, folder).update, folder, interval
    )


def stream_fan_state(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process available events and return per-fan totals and last country, for personalization."""
    folder = folder or new_scratch_path(spark, "fan-stream")
    events = stream_table(spark, data_dir, "fan_events")
    start_fan_state(
        events, read_table(spark, data_dir, "countries"), folder
    ).awaitTermination()
    return fan_table(spark, folder).read()
