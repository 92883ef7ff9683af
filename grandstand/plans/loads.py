"""Idempotent incremental loads, safe to interrupt and rerun without losing or duplicating rows."""

from collections.abc import Iterator, Sequence
from datetime import date
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    lit,
    when,
)

from grandstand.functions.columns import total
from grandstand.functions.times import day_of, start_of_day, start_of_week
from grandstand.operators.groups import top_per_group
from grandstand.operators.joins import lookup_join
from grandstand.plans import layers
from grandstand.plans.events import (
    REPORT_ORDER,
    VIEW_KEY,
    clean,
    build_country_lookup,
    known,
    totals,
    get_view_reports,
    with_location,
    with_event_timestamp,
)
from grandstand.schemas import LOCATION_TYPE
from grandstand.sources import files
from grandstand.sources.lines import list_files, read_listed
from grandstand.sources.receipts import write_and_count
from grandstand.sources.shards import Batch, Writer
from grandstand.sources.stored import AppendTable, KeyedTable
from grandstand.sources.tables import read_table, read_tables
from grandstand.sources.workspace import materialize, new_scratch_path, scratch

FILES_PER_LOAD = 100_000

_VIEW_SCHEMA = """
    fan_id string, race string, event_at timestamp_ntz, viewer_country string, device_type string,
    seconds_watched long, prediction_clicked boolean, merchandising_clicked boolean,
    delivered_at timestamp_ntz
"""


class IncrementalFileLoader:
    """Loads each event file into the enriched layer exactly once, tracking files by name.

    A load writes its own numbered shards and then commits its files to the ledger. If it is
    interrupted before the commit, the next load reuses its number and overwrites those shards.
    """

    def __init__(self, countries: DataFrame, enriched_dir: str, ledger_dir: str):
        """``countries`` is the ``country_rows`` output used for enrichment."""
        schema = "file_name string, load_no int, total_lines long, records long, matched long"
        self.countries = countries
        self.enriched_dir = enriched_dir
        self.ledger = AppendTable(countries.sparkSession, ledger_dir, schema)

    def load_files(self, glob: str, files_per_load: int = FILES_PER_LOAD) -> None:
        """Load the matching files that aren't in the ledger, without opening the others.

        A backlog is split into multiple loads, each committed separately.
        """
        spark = self.countries.sparkSession
        pending_files = materialize(self._not_loaded(list_files(spark, glob)))
        paths = (row.path for row in pending_files.toLocalIterator())
        self._load(read_listed(spark, list(islice(paths, files_per_load))))
        while batch_paths := list(islice(paths, files_per_load)):
            self._load(read_listed(spark, batch_paths))

    def load_lines(self, lines: DataFrame) -> None:
        """Load the lines whose ``file_name`` isn't in the ledger."""
        self._load(self._not_loaded(lines))

    def last_load(self) -> DataFrame:
        """Return one row with the file, line, record and match counts of the latest load."""
        entries = self.ledger.read().filter(
            col("load_no") == self.ledger.next_number() - 1
        )
        sums = totals("total_lines", "records", "matched")
        return entries.agg(count("*").alias("files"), *sums)

    def _not_loaded(self, df: DataFrame) -> DataFrame:
        if not self.ledger.commits():
            return df
        self.ledger.recover()
        return lookup_join(
            df, self.ledger.read().select("file_name"), ["file_name"], "left_anti"
        )

    def _load(self, lines: DataFrame) -> None:
        load_no = self.ledger.next_number()
        if lines.isEmpty():
            self.ledger.append(self.ledger.read().filter(lit(False)), load_no)
            return
        counts = write_and_count(
            layers.enrich_lines_keep_dropped(lines, self.countries),
            known("record").cast("int") + known("location").cast("int"),
            self.enriched_dir,
            layers.ENRICHED_EVENTS.prefix,
            Batch(Writer.LOAD, load_no, self.ledger.folder.uri),
        )
        sums = [
            total(when(col("outcome") >= min_outcome, col("count"))).alias(name)
            for min_outcome, name in enumerate(["total_lines", "records", "matched"])
        ]
        entries = counts.groupBy("file_name").agg(*sums)
        self.ledger.append(entries.withColumn("load_no", lit(load_no)), load_no)


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 4, 27),),
) -> DataFrame:
    """Incrementally load new files into the enriched layer and return the ledger.

    Runs one load per cutoff for the files fully delivered before it, then one for the remaining
    files, and a final load to confirm that nothing is pending.
    """
    lines, country_lines = read_tables(spark, data_dir, "fan_lines", "country_lines")
    output_dir = output_dir or new_scratch_path(spark, "layers")
    loader = IncrementalFileLoader(
        layers.country_rows(country_lines),
        files.join(output_dir, layers.ENRICHED_EVENTS.folder),
        files.join(output_dir, "ledger"),
    )
    for cutoff in cutoffs:
        after_cutoff = lines.filter(col("delivered_at") >= start_of_day(cutoff)).select(
            "file_name"
        )
        deferred_files = materialize(after_cutoff.distinct())
        loader.load_lines(
            lookup_join(lines, deferred_files, ["file_name"], "left_anti")
        )
    loader.load_lines(lines)
    loader.load_lines(lines)
    return loader.ledger.read()


def view_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of the latest report per view, partitioned by event week."""
    schema = f"{_VIEW_SCHEMA}, event_week date"
    return KeyedTable(spark, path, schema, VIEW_KEY, partition="event_week")


def upsert_views(table: KeyedTable, events: DataFrame) -> None:
    """Upsert reports into ``view_table``, writing only the affected views.

    Precedence depends only on the reports' values, so batches can be applied in any order and
    replayed safely.
    """
    reports = (
        get_view_reports(events)
        .withColumn("event_week", start_of_week("event_at"))
        .to(table.schema)
    )
    with scratch():
        if table.commits():
            reports = materialize(reports)
            weeks = reports.select(
                collect_set("event_week").cast("array<string>")
            ).first()[0]
            existing = table.read(partitions=weeks)
            reports = reports.union(
                lookup_join(existing, reports.select(*VIEW_KEY), VIEW_KEY, "left_semi")
            )
        precedence = [desc_nulls_last(name) for name in REPORT_ORDER]
        table.update(
            top_per_group(reports, VIEW_KEY, precedence, 1), table.next_number()
        )


def upsert_event_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 4, 21),),
) -> DataFrame:
    """Upsert corrections to keep the latest report per view, and return the table.

    ``cutoffs`` splits the events into batches by delivery time.
    """
    table = view_table(spark, output_dir or new_scratch_path(spark, "views"))
    for batch in split_by_delivery_cutoffs(
        read_table(spark, data_dir, "fan_events"), cutoffs
    ):
        upsert_views(table, batch)
    return table.read().drop("event_week")


def daily_table(spark: SparkSession, path: str) -> AppendTable:
    """Return the table of enriched events, partitioned by event date and tagged by load number."""
    schema = f"{_VIEW_SCHEMA}, location {LOCATION_TYPE}, load_no int, event_date date"
    return AppendTable(spark, path, schema, "event_date")


def publish_load(
    table: AppendTable, events: DataFrame, countries: DataFrame, load_no: int
) -> None:
    """Append a load to ``daily_table``. Late rows become new files in their date partitions."""
    enriched = with_location(
        with_event_timestamp(clean(events)), build_country_lookup(countries)
    )
    rows = enriched.withColumns(
        {"load_no": lit(load_no), "event_date": day_of("event_at")}
    )
    table.append(rows, load_no)


def publish_daily_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2026, 4, 21),),
) -> DataFrame:
    """Publish enriched events, including late arrivals, by event date and return daily totals.

    ``cutoffs`` splits the deliveries into loads. ``added_events`` counts rows after the first load.
    """
    events, countries = read_tables(spark, data_dir, "fan_events", "countries")
    table = daily_table(spark, output_dir or new_scratch_path(spark, "daily"))
    for load_no, batch in enumerate(
        split_by_delivery_cutoffs(events, cutoffs), start=1
    ):
        publish_load(table, batch, countries, load_no)
    return (
        table.read()
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if(col("load_no") > 1).alias("added_events"),
            count("location").alias("matched"),
            total("seconds_watched").alias("seconds"),
        )
    )


def split_by_delivery_cutoffs(
    events: DataFrame, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Yield disjoint batches of the events delivered before each cutoff, then the remainder."""
    for cutoff in sorted(cutoffs):
        is_before_cutoff = col("delivered_at") < start_of_day(cutoff)
        yield events.filter(is_before_cutoff)
        events = events.filter(~is_before_cutoff)
    yield events
