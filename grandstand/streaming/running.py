"""Start streaming jobs that resume from their checkpoints.

Each job stores its progress in ``checkpoint`` and its output in ``table``, under its own folder.
With a trigger ``interval`` such as ``"1 minute"``, it runs until stopped. Without one, it processes
the available data and exits, which suits scheduled runs.

No job sets a watermark: events can arrive weeks late or with years of clock skew, and none may be
dropped. Aggregation state is therefore kept in RocksDB, where it is not limited by the heap. Jobs
that need individual past events look them up in their own output table; see ``history``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from grandstand.session import preferring
from grandstand.sources import files
from grandstand.sources.workspace import scratch

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def table_path(folder: str) -> str:
    """Return the output table path under a job's folder."""
    return files.join(folder, "table")


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query. State store settings already set on the session take precedence."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.option("checkpointLocation", files.join(folder, "checkpoint"))
    # A query copies the session config at startup, so the config can be restored right after.
    with preferring(spark, _STATE_SETTINGS):
        return writer.trigger(**trigger).start()


def start_update_stream(
    changes: DataFrame,
    write_batch: Callable[[DataFrame, int], bool],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each batch's new or changed rows and its ID to ``write_batch``.

    The last batch may be replayed after a restart. ``write_batch`` must skip it and return False.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch():
            is_new = write_batch(batch_df, batch_id)
        if not is_new:
            # Force evaluation, since Spark commits a batch's state only when it is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = changes.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(changes.sparkSession, writer, folder, interval)
