"""Streaming jobs that build the enriched layer and data quality counters from JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from grandstand.functions.times import day_of
from grandstand.plans import layers
from grandstand.plans.events import (
    serialize_records,
    location_columns,
    with_event_fields,
)
from grandstand.plans.line_quality import inspect_lines, is_kept_line, line_counts
from grandstand.schemas import EVENT_SCHEMA, EVENT_COLUMNS, LOCATION_TYPE
from grandstand.sources import files
from grandstand.sources.shards import Batch, Writer, write_shards
from grandstand.sources.stored import KeyedTable
from grandstand.sources.tables import read_table, stream_table
from grandstand.sources.workspace import new_scratch_path
from grandstand.streaming.running import start, start_update_stream, table_path


def start_enriched_table(
    lines: DataFrame, countries: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Stream enriched events to Parquet with source metadata, typed columns and ``record``."""
    records = layers.apply_stages(
        layers.ENRICHED_EVENTS, layers.parse_event_records(lines), countries
    )
    writer = serialize_records(with_event_fields(records)).writeStream.format("parquet")
    return start(
        lines.sparkSession, writer.option("path", table_path(folder)), folder, interval
    )


def start_enriched_layer(
    lines: DataFrame,
    countries: DataFrame,
    enriched_dir: str,
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each batch to the enriched layer as JSON Lines shards in the layer job's format."""
    owner_uri = files.Folder(lines.sparkSession, folder).uri

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(Writer.STREAM, batch_id, owner_uri)
        write_shards(batch_df, enriched_dir, layers.ENRICHED_EVENTS.prefix, batch)

    writer = layers.enrich_lines(lines, countries).writeStream.foreachBatch(write_batch)
    return start(lines.sparkSession, writer, folder, interval)


def stream_enriched_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process available JSON lines and return cleaned events enriched with location data."""
    folder = folder or new_scratch_path(spark, "enriched-stream")
    countries = layers.country_rows(read_table(spark, data_dir, "country_lines"))
    lines = stream_table(spark, data_dir, "fan_lines")
    start_enriched_table(lines, countries, folder).awaitTermination()
    schema = f"file_name string, line_no long, {EVENT_SCHEMA.toDDL()}, location {LOCATION_TYPE}"
    events = spark.read.schema(schema).parquet(table_path(folder))
    return events.select("file_name", "line_no", *EVENT_COLUMNS, *location_columns())


def counter_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of line counts per delivery date, in total and by validation outcome."""
    schema = """
        delivery_date date, total_lines long, blank_lines long, invalid_lines long, excluded long,
        kept long, invalid_share double
    """
    return KeyedTable(spark, table_path(folder), schema, ["delivery_date"])


def start_counters(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts daily line counts into ``counter_table``."""
    counters = (
        inspect_lines(lines)
        .groupBy(day_of("delivered_at").alias("delivery_date"))
        .agg(*line_counts(), count_if(is_kept_line()).alias("kept"))
        .withColumn("invalid_share", col("invalid_lines") / col("total_lines"))
    )
    table = counter_table(lines.sparkSession, folder)
    return start_update_stream(counters, table.update, folder, interval)


def stream_quality_counters(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Process available JSON lines and return daily reject counts, to detect a failing producer."""
    folder = folder or new_scratch_path(spark, "counter-stream")
    start_counters(
        stream_table(spark, data_dir, "fan_lines"), folder
    ).awaitTermination()
    return counter_table(spark, folder).read()
