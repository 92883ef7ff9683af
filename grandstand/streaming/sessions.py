"""Sessionize each fan's events, starting a new session after a gap of more than an hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import HOUR, day_of, slot, to_seconds
from grandstand.plans.events import clean, known, filter_valid_timestamps, totals
from grandstand.sources.stored import KeyedTable
from grandstand.sources.tables import BYTES_PER_BATCH, stream_table
from grandstand.sources.workspace import new_scratch_path
from grandstand.streaming.history import read_nearby_partitions
from grandstand.streaming.running import start_update_stream, table_path

SESSION_GAP = HOUR


def session_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the session table, with one row per session, including open sessions.

    The partition column ``filed_under`` is the session's start date, or null if the session extends
    past the next day. All sessions overlapping a given day are therefore in a few known partitions.
    """
    schema = """
        fan_id string, session_start timestamp_ntz, last_event_at timestamp_ntz, events long,
        merch_clicks long, filed_under date
    """
    key = ["fan_id", "session_start", "filed_under"]
    return KeyedTable(spark, table_path(folder), schema, key, partition="filed_under")


def start_sessions(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``session_table``. Late events can extend or merge sessions.

    Spark's session windows either drop late events or re-emit every session in each batch, so each
    batch is merged into the stored sessions for the same fans and days instead.
    """
    table = session_table(events.sparkSession, folder)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> bool:
        partial_sessions = _build_partial_sessions(batch_df).withColumn(
            "is_new", lit(True)
        )
        if table.commits():
            stored_df = read_nearby_partitions(table, batch_df, ["fan_id"], days_back=2)
            existing = stored_df.withColumn("is_new", lit(False)).select(
                partial_sessions.columns
            )
            partial_sessions = partial_sessions.union(existing)
        return table.update(_compute_session_updates(partial_sessions), batch_id)

    views = filter_valid_timestamps(clean(events.filter(known("fan_id"))))
    session_events = views.select("fan_id", "event_at", "merchandising_clicked")
    return start_update_stream(session_events, merge_batch, folder, interval)


def stream_fan_sessions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Process available events and return each fan's sessions, split on gaps of over an hour."""
    folder = folder or new_scratch_path(spark, "session-stream")
    events = stream_table(spark, data_dir, "fan_events", bytes_per_batch)
    start_sessions(events, folder).awaitTermination()
    return session_table(spark, folder).read().drop("filed_under")


def _build_partial_sessions(views: DataFrame) -> DataFrame:
    """Aggregate each fan's events into one partial session per clock hour (at most 24 a day)."""
    return (
        views.groupBy("fan_id", slot(to_seconds("event_at"), SESSION_GAP).alias("slot"))
        .agg(
            F.min("event_at").alias("session_start"),
            F.max("event_at").alias("last_event_at"),
            count("*").alias("events"),
            count_if("merchandising_clicked").alias("merch_clicks"),
        )
        .drop("slot")
    )


def _compute_session_updates(partial_sessions: DataFrame) -> DataFrame:
    """Return sessions with new events, plus tombstones for the stored sessions they supersede."""
    fan_window = Window.partitionBy("fan_id").orderBy("session_start", "is_new")
    prev_end = F.max("last_event_at").over(
        fan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = col("session_start")
    sessions = (
        partial_sessions.withColumn(
            "after_gap", to_seconds(start) - to_seconds(prev_end) > SESSION_GAP
        )
        .withColumn("session_no", count_if("after_gap").over(fan_window))
        .groupBy("fan_id", "session_no")
        .agg(
            F.min(start).alias("new_start"),
            F.max("last_event_at").alias("last_event_at"),
            *totals("events", "merch_clicks"),
            collect_list(when(~col("is_new"), _session_partition_struct(start))).alias(
                "old_filings"
            ),
            bool_or("is_new").alias("changed"),
        )
    )
    new_key = _session_partition_struct(col("new_start"))
    affected_keys = explode(array_union("old_filings", array(new_key)))
    changed_sessions = sessions.filter("changed").withColumn("filing", affected_keys)
    return changed_sessions.select(
        "*", "filing.*", (col("filing") != new_key).alias("removed")
    )


def _session_partition_struct(start: Column) -> Column:
    partition_date = when(
        datediff(day_of("last_event_at"), day_of(start)) <= 1, day_of(start)
    )
    return struct(start.alias("session_start"), partition_date.alias("filed_under"))
