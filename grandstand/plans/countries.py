"""Country lookup maintenance: key conflicts, unmatched keys, upserts and version history."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from grandstand.functions.text import match_key
from grandstand.operators.counters import BAD_CSV_WIDTH
from grandstand.operators.joins import lookup_join
from grandstand.operators.spelling import fuzzy_match_names
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    build_edition_lookup,
    known,
)
from grandstand.plans.layers import country_rows
from grandstand.plans.line_quality import count_wrong_width_lines
from grandstand.schemas import COUNTRY_COLUMNS, LOCATION_COLUMNS, LOCATION_TYPE
from grandstand.sources.stored import SnapshotTable
from grandstand.sources.tables import read_table, read_tables
from grandstand.sources.workspace import materialize, new_scratch_path

_LOG = logging.getLogger(__name__)

# A country's descriptive attributes: every location field except its name.
_ATTRIBUTE_COLUMNS = [name for name in LOCATION_COLUMNS if name != "country"]


def location_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five location fields for each country key."""
    lookup = build_country_lookup(read_table(spark, data_dir, "countries"))
    return lookup.select("country_key", "location.*")


def find_unmatched_countries(
    events: DataFrame, countries: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return country keys not in the lookup, with event and fan counts and the closest match."""
    lookup_keys = countries.select(match_key("country").alias("country_key"))
    unmatched = materialize(
        lookup_join(clean(events), lookup_keys, ["country_key"], "left_anti")
        .groupBy("country_key")
        .agg(count("*").alias("events"), count_distinct("fan_id").alias("fans"))
    )
    has_key = col("country_key") != ""
    matches = fuzzy_match_names(
        unmatched.filter(has_key), lookup_keys.filter(has_key), "country_key", max_edits
    )
    return unmatched.join(
        matches.withColumnRenamed("nearest", "nearest_key"), "country_key", "left"
    )


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched country names with audience size and closest match, to prioritize fixes."""
    return find_unmatched_countries(
        *read_tables(spark, data_dir, "fan_events", "countries")
    )


def find_conflicting_keys(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Return country keys with conflicting rows and the number of events each one affects."""
    conflicts = (
        countries.groupBy(match_key("country").alias("country_key"))
        .agg(
            count("*").alias("country_rows"),
            count_distinct(struct(*_ATTRIBUTE_COLUMNS)).alias("variants"),
            F.max("row_no").alias("winning_row_no"),
        )
        .filter(col("variants") > 1)
    )
    counts_by_name = clean(events).groupBy("viewer_country").count()
    counts_by_key = counts_by_name.groupBy(
        match_key("viewer_country").alias("country_key")
    ).agg(F.sum("count").alias("events"))
    return conflicts.join(counts_by_key, "country_key", "left").fillna({"events": 0})


def country_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report countries with conflicting duplicate rows and the number of events affected."""
    return find_conflicting_keys(
        *read_tables(spark, data_dir, "fan_events", "countries")
    )


def merge_lookups(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two lookups by key, preferring the ``location`` from ``updates`` when present.

    ``outcome`` is ``inserted``, ``updated``, ``unchanged`` or ``retained`` (not in ``updates``).
    """
    old, new = col("old"), col("location")
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    joined = stored.withColumnRenamed("location", "old").join(
        updates, "country_key", "full"
    )
    return joined.select(
        "country_key", outcome.alias("outcome"), coalesce(new, old).alias("location")
    )


def lookup_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the stored lookup table, which records the latest merge outcome for each key."""
    schema = f"country_key string, outcome string, location {LOCATION_TYPE}"
    return SnapshotTable(spark, path, schema)


def upsert_edition(table: SnapshotTable, lines: DataFrame) -> int:
    """Upsert an edition's CSV lines into ``lookup_table`` and return the dropped line count."""
    table.replace(
        merge_lookups(
            table.read().drop("outcome"), build_edition_lookup(country_rows(lines))
        )
    )
    dropped_count = count_wrong_width_lines(lines, len(COUNTRY_COLUMNS)).first().value
    _LOG.info("dropped rows: %s=%d", BAD_CSV_WIDTH, dropped_count)
    return dropped_count


def merge_country_edition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a new CSV edition into the stored lookup and return each country's merge outcome.

    On the first run, the stored lookup is initialized from the country table.
    """
    countries, lines = read_tables(spark, data_dir, "countries", "country_lines")
    table = lookup_table(spark, output_dir or new_scratch_path(spark, "lookup"))
    if not table.commits():
        table.replace(
            build_country_lookup(countries).withColumn("outcome", lit("inserted"))
        )
    upsert_edition(table, lines)
    return table.read().select("country_key", "outcome", "location.*")


def build_country_changelog(countries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return each key's initial ``location`` (null ``valid_from``) and its later revisions.

    Undated revisions are ignored. For the same key and ``valid_from``, the highest
    ``revision_id`` is kept.
    """
    latest_revisions = (
        revisions.filter(known("valid_from"))
        .groupBy(match_key("country").alias("country_key"), "valid_from")
        .agg(
            F.max("revision_id").alias("revision_id"),
            max_by(struct(*LOCATION_COLUMNS), "revision_id").alias("location"),
        )
    )
    return latest_revisions.unionByName(
        build_country_lookup(countries), allowMissingColumns=True
    )


def with_valid_to(changelog: DataFrame) -> DataFrame:
    """Add ``valid_to``: the key's next ``valid_from``, or null for its latest entry."""
    return changelog.withColumn("valid_to", lead("valid_from").over(_version_window()))


def build_country_versions(countries: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build SCD Type 2 country history with contiguous periods, skipping no-op revisions."""
    attributes = struct(*_ATTRIBUTE_COLUMNS)
    changes = (
        build_country_changelog(countries, revisions)
        .select("country_key", "valid_from", "location.*")
        .withColumn(
            "restated", attributes.eqNullSafe(lag(attributes).over(_version_window()))
        )
        .filter(~col("restated"))
    )
    version_no = row_number().over(_version_window()).alias("version_no")
    return with_valid_to(changes).select(
        "country_key", version_no, "valid_from", "valid_to", *_ATTRIBUTE_COLUMNS
    )


def country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each country with its validity period, for point-in-time queries."""
    return build_country_versions(
        *read_tables(spark, data_dir, "countries", "country_revisions")
    )


def _version_window() -> WindowSpec:
    # Each partition holds one country's revisions, so its size is independent of event volume.
    return Window.partitionBy("country_key").orderBy(asc_nulls_first("valid_from"))
