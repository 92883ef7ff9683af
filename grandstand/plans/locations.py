"""Location enrichment for typed events: lookups, as-of joins, imputation and re-enrichment."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from grandstand.operators.groups import weighted_mode
from grandstand.operators.joins import lookup_join
from grandstand.plans.countries import (
    build_country_changelog,
    lookup_table,
    merge_lookups,
    with_valid_to,
)
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    build_edition_lookup,
    known,
    location_columns,
    with_location,
    with_event_timestamp,
)
from grandstand.plans.layers import country_rows
from grandstand.schemas import EVENT_SCHEMA, EVENT_COLUMNS, LOCATION_TYPE
from grandstand.sources.stored import KeyedTable, SnapshotTable
from grandstand.sources.tables import read_tables
from grandstand.sources.workspace import materialize, new_scratch_path

_VIEW_COLUMNS = ("fan_id", "race_id", "event_time", "viewer_country")

# Maximum number of keys worth pushing down to a scan as a filter.
_MAX_PUSHDOWN_KEYS = 1_000


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every typed event, unchanged, with the location matching its country name."""
    events, countries = read_tables(spark, data_dir, "fan_events", "countries")
    enriched = with_location(events, build_country_lookup(countries))
    return enriched.select(*EVENT_COLUMNS, *location_columns())


def join_location_as_of(
    events: DataFrame, countries: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Join each cleaned event to the location that was valid at its event time.

    ``origin`` is ``revision``, ``base`` (before any revision, or without a valid time) or ``none``.
    A country's validity periods don't overlap, so a single join finds the match without sorting.
    """
    periods = with_valid_to(build_country_changelog(countries, revisions))
    after_start = ~known("valid_from") | (col("valid_from") <= col("event_at"))
    before_end = ~known("valid_to", "event_at") | (col("event_at") < col("valid_to"))
    origin = when(known("revision_id"), "revision").when(known("location"), "base")
    enriched = lookup_join(
        with_event_timestamp(clean(events)),
        periods,
        ["country_key"],
        "left",
        after_start & before_end,
    )
    return enriched.select(
        *_VIEW_COLUMNS,
        origin.otherwise("none").alias("origin"),
        "revision_id",
        "location.*",
    )


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich events with point-in-time locations, so that revisions don't affect earlier events."""
    tables = read_tables(
        spark, data_dir, "fan_events", "countries", "country_revisions"
    )
    return join_location_as_of(*tables)


def get_modal_countries(events: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the most frequent matched ``country_key`` among each fan's cleaned events.

    Ties go to the smallest key. Fans with no unmatched events need no imputation and are omitted.
    """
    counts = (
        clean(events.filter(known("fan_id"))).groupBy("fan_id", "country_key").count()
    )
    return (
        lookup_join(counts, lookup, ["country_key"])
        .withColumn("matched_key", when(known("location"), col("country_key")))
        .groupBy("fan_id")
        .agg(
            weighted_mode("matched_key", "count").alias("country_key"),
            bool_or(~known("location")).alias("misses"),
        )
        .filter(col("misses") & known("country_key"))
        .drop("misses")
    )


def impute_locations(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Add each cleaned event's country, imputing the fan's most frequent one if it is unmatched.

    ``origin`` is ``reported``, ``inferred`` or ``none``. The per-fan table grows with the data, so
    only unmatched events are joined to it and matched events avoid the shuffle.
    """
    lookup = build_country_lookup(countries, ["country", "continent"])
    enriched = lookup_join(
        clean(events).select(*_VIEW_COLUMNS, "country_key"), lookup, ["country_key"]
    )
    matched = enriched.filter(known("location"))
    unmatched = enriched.filter(~known("location"))
    modal_countries = materialize(get_modal_countries(events, lookup))
    with_imputed_key = lookup_join(
        unmatched.select(*_VIEW_COLUMNS), modal_countries, ["fan_id"]
    )
    imputed = lookup_join(with_imputed_key, lookup, ["country_key"])
    origin = when(known("location"), "inferred").otherwise("none")
    return matched.select(
        *_VIEW_COLUMNS, lit("reported").alias("origin"), "location.*"
    ).unionByName(imputed.select(*_VIEW_COLUMNS, origin.alias("origin"), "location.*"))


def backfill_missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each event's country, falling back to the fan's most frequent one if it is unmatched."""
    return impute_locations(*read_tables(spark, data_dir, "fan_events", "countries"))


def located_events_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the enriched events table, keyed by country so updates write only affected events."""
    schema = f"{EVENT_SCHEMA.toDDL()}, country_key string, location {LOCATION_TYPE}"
    return KeyedTable(spark, path, schema, ["country_key"], order="country_key")


def write_located_events(
    table: KeyedTable, events: DataFrame, lookup: DataFrame
) -> None:
    """Populate ``located_events_table`` with the cleaned events and their locations."""
    snapshots = _applied_lookup_table(table)
    version = snapshots.replace(lookup.withColumn("outcome", lit("inserted")))
    table.update(lookup_join(clean(events), lookup, ["country_key"]), version)


def apply_location_updates(table: KeyedTable, edition: DataFrame) -> DataFrame:
    """Merge a country edition into the last applied lookup and update the affected events.

    Returns those events with their new ``location``; ``was_matched`` is true if one was set before.
    """
    snapshots = _applied_lookup_table(table)
    key = col("country_key")
    current_lookup = snapshots.read(max(table.commits())).drop("outcome")
    version = snapshots.replace(merge_lookups(current_lookup, edition))
    changes = snapshots.read(version).filter(col("outcome").isin("inserted", "updated"))
    keys = [row[0] for row in changes.select(key).take(_MAX_PUSHDOWN_KEYS + 1)]
    existing = table.read(key.isin(keys) if len(keys) <= _MAX_PUSHDOWN_KEYS else None)
    table.update(
        lookup_join(existing.drop("location"), changes, ["country_key"], "inner"),
        version,
    )
    prior_match_flags = changes.select(
        key, (col("outcome") == "updated").alias("was_matched")
    )
    return lookup_join(table.read_update(version), prior_match_flags, ["country_key"])


def reenrich_changed_countries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update and return the stored events whose location changed in a new country edition.

    An empty table is first initialized from the typed feed and the country table.
    """
    events, countries, lines = read_tables(
        spark, data_dir, "fan_events", "countries", "country_lines"
    )
    table = located_events_table(
        spark, output_dir or new_scratch_path(spark, "located")
    )
    if not table.commits():
        write_located_events(table, events, build_country_lookup(countries))
    updated = apply_location_updates(table, build_edition_lookup(country_rows(lines)))
    return updated.select(*_VIEW_COLUMNS, "was_matched", "location.*")


def _applied_lookup_table(table: KeyedTable) -> SnapshotTable:
    """Return the lookup snapshots for ``table``.

    Each snapshot is written first and takes effect once ``table`` commits the same version.
    """
    return lookup_table(table.spark, table.folder / "_lookup")
