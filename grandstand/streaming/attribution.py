"""Attribute each merchandising click to the fan's latest prediction click in the same race."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import HOUR, day_of, slot, to_seconds
from grandstand.plans.events import known, get_view_reports
from grandstand.sources.stored import KeyedTable
from grandstand.sources.tables import BYTES_PER_BATCH, stream_table
from grandstand.sources.workspace import new_scratch_path
from grandstand.streaming.history import read_nearby_partitions
from grandstand.streaming.running import start_update_stream, table_path

ATTRIBUTION_WINDOW = HOUR

_VIEWER_KEY = ("fan_id", "race")


def click_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the click table, with one row per fan, race and second that has a click.

    ``shopped`` flags a merchandising click. ``prediction_at`` is the time of the fan's latest
    prediction click in the hour up to and including that second.
    """
    schema = """
        fan_id string, race string, event_at timestamp_ntz, shopped boolean,
        prediction_at timestamp_ntz, event_date date
    """
    key = [*_VIEWER_KEY, "event_at"]
    return KeyedTable(spark, table_path(folder), schema, key, partition="event_date")


def get_attributed_clicks(table: KeyedTable) -> DataFrame:
    """Return the attributed merchandising clicks in ``click_table``, with their lag in seconds."""
    return table.read(col("shopped") & known("prediction_at")).select(
        *_VIEWER_KEY,
        col("event_at").alias("merch_at"),
        "prediction_at",
        (to_seconds("event_at") - to_seconds("prediction_at")).alias("lag_seconds"),
    )


def start_attribution(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``click_table``, handling late and out-of-order clicks.

    A stream-stream join would pair every merchandising click with every prediction in its window.
    Instead, each batch is sorted by event time together with the stored clicks for the same fans,
    races and days. There is no limit on lateness.
    """
    table = click_table(events.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> bool:
        clicks = batch_df.withColumn("is_new", lit(True))
        if table.commits():
            stored_df = read_nearby_partitions(table, batch_df, _VIEWER_KEY)
            clicks = clicks.union(stored_df.select(*batch_df.columns, lit(False)))
        return table.update(_compute_click_updates(clicks), batch_id)

    is_merch = col("merchandising_clicked")
    is_prediction = col("prediction_clicked")
    click_stream = get_view_reports(events.filter(is_merch | is_prediction)).select(
        *_VIEWER_KEY,
        "event_at",
        is_merch.eqNullSafe(True).alias("shopped"),
        when(is_prediction, col("event_at")).alias("prediction_at"),
    )
    return start_update_stream(click_stream, merge_batch, folder, interval)


def stream_click_attribution(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Process available events and return merchandising clicks up to an hour after a prediction."""
    folder = folder or new_scratch_path(spark, "attribution-stream")
    events = stream_table(spark, data_dir, "fan_events", bytes_per_batch)
    start_attribution(events, folder).awaitTermination()
    return get_attributed_clicks(click_table(spark, folder))


def _compute_click_updates(clicks: DataFrame) -> DataFrame:
    """Return the per-second rows that have a new click or whose attribution has changed.

    A fan's clicks are partitioned by clock hour, along with the previous hour's predictions. This
    limits each window partition to one row per second over two hours.
    """
    clicks_by_second = clicks.groupBy(*_VIEWER_KEY, "event_at").agg(
        *(F.max(name).alias(name) for name in ("shopped", "prediction_at", "is_new"))
    )
    event_hour = slot(to_seconds("event_at"), ATTRIBUTION_WINDOW)
    is_prediction = col("prediction_at") == col("event_at")
    hour_offset = explode(when(is_prediction, lit([0, 1])).otherwise(lit([0])))
    hour_window = Window.partitionBy(*_VIEWER_KEY, event_hour + col("ahead")).orderBy(
        "event_at"
    )
    running_window = hour_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    attribution = when(
        to_seconds("event_at") - to_seconds("latest") <= ATTRIBUTION_WINDOW,
        col("latest"),
    )
    is_changed = col("is_new") | ~attribution.eqNullSafe(col("prediction_at"))
    return (
        clicks_by_second.withColumn("ahead", hour_offset)
        .withColumn("latest", F.max("prediction_at").over(running_window))
        .filter((col("ahead") == 0) & is_changed)
        .withColumns({"prediction_at": attribution, "event_date": day_of("event_at")})
    )
