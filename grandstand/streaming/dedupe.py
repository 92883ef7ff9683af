"""Deduplicate cleaned events, regardless of how often or how late they are redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    format_string,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import day_of
from grandstand.operators.joins import is_broadcastable
from grandstand.plans.events import EVENT_DEDUP_KEY, clean, with_event_timestamp
from grandstand.sources.stored import AppendTable
from grandstand.sources.tables import BYTES_PER_BATCH, stream_table
from grandstand.sources.workspace import materialize, new_scratch_path
from grandstand.streaming.running import start_update_stream, table_path

_UNDATED_PARTITIONS = 32


def distinct_event_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the deduplicated event table, partitioned by date or, for undated events, by hash."""
    schema = """
        fan_id string, race string, event_time string, viewer_country string, device_type string,
        seconds_watched long, prediction_clicked boolean, merchandising_clicked boolean,
        filed_under string
    """
    return AppendTable(spark, table_path(folder), schema, "filed_under")


def start_dedupe(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends previously unseen events to ``distinct_event_table``.

    ``dropDuplicates`` would shuffle all duplicates of an event to one task and store every event
    again on the executors' disks. Instead, duplicates are combined map-side and each batch is
    checked against only the table partitions that it has events for.
    """
    table = distinct_event_table(events.sparkSession, folder)

    def append_new_events(batch_df: DataFrame, batch_id: int) -> bool:
        new_df = _with_partition_key(batch_df.distinct())
        if table.commits():
            new_df = materialize(new_df)
            new_df = _filter_new_events(
                new_df, table.read(new_df.select(collect_set("filed_under")).first()[0])
            )
        return table.append(new_df, batch_id)

    return start_update_stream(
        clean(events).select(*EVENT_DEDUP_KEY), append_new_events, folder, interval
    )


def stream_dedupe_events(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Process available events and return them cleaned and deduplicated, with no lateness limit."""
    folder = folder or new_scratch_path(spark, "dedupe-stream")
    events = stream_table(spark, data_dir, "fan_events", bytes_per_batch)
    start_dedupe(events, folder).awaitTermination()
    return distinct_event_table(spark, folder).read().drop("filed_under")


def _with_partition_key(events: DataFrame) -> DataFrame:
    bucket = pmod(xxhash64(*EVENT_DEDUP_KEY), lit(_UNDATED_PARTITIONS))
    partition_key = coalesce(
        day_of("event_at").cast("string"), format_string("untimed-%02d", bucket)
    )
    return with_event_timestamp(events).select(
        *EVENT_DEDUP_KEY, partition_key.alias("filed_under")
    )


def _filter_new_events(events: DataFrame, stored_df: DataFrame) -> DataFrame:
    # Wrap the event columns in a struct to make the joins null-safe.
    incoming, existing = (
        df.select(struct(*events.columns).alias("event")) for df in (events, stored_df)
    )
    if is_broadcastable(incoming):
        # Broadcast a small batch to avoid shuffling all stored events for its dates.
        existing = existing.join(broadcast(incoming), "event", "left_semi")
    return incoming.join(existing, "event", "left_anti").select("event.*")
