"""Best-effort repair of dirty timestamps, country names and fan IDs.

The layers and reports use strict parsing and matching. These jobs show what else can be recovered.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from grandstand.functions.text import match_key, to_integer, trim
from grandstand.functions.times import start_of_day, parse_timestamp
from grandstand.operators.groups import weighted_mode
from grandstand.operators.joins import lookup_join
from grandstand.plans.countries import find_unmatched_countries
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    known,
    with_event_timestamp,
)
from grandstand.plans.locations import get_modal_countries
from grandstand.sources.tables import read_table, read_tables
from grandstand.sources.workspace import materialize

# Alternative timestamp formats sent by apps, as (regex, replacement) rewrites to the declared one.
_SLASH_TIMESTAMP_PATTERN = r"\A(..)/(..)/(....) (..:..)\z"
_TIMESTAMP_FORMATS = {
    "padded": (r"\A(.{10}) (.{8})\z", "$1 $2"),
    "iso": (r"\A(.{10})T(.{8})Z?\z", "$1 $2"),
    "day_first": (_SLASH_TIMESTAMP_PATTERN, "$3-$2-$1 $4:00"),
    "month_first": (_SLASH_TIMESTAMP_PATTERN, "$3-$1-$2 $4:00"),
}

# Minimum name length per unit of edit distance; short codes would fuzzy-match too many names.
_CHARACTERS_PER_EDIT = 4


def repair_timestamps(events: DataFrame) -> DataFrame:
    """Return events with a non-null but invalid timestamp, along with an inferred ``event_at``.

    Tries every format and picks the latest candidate at or before the delivery time, which also
    resolves day/month ambiguity. ``layout`` names the chosen format. Both columns are null if no
    candidate qualifies.
    """
    text = col("text")
    parsed_by_format = {
        format_name: when(
            text.rlike(pattern),
            parse_timestamp(regexp_replace(text, pattern, replacement)),
        )
        for format_name, (pattern, replacement) in _TIMESTAMP_FORMATS.items()
    }
    epoch_offset = when(text.rlike(r"\A[0-9]{10}\z"), to_integer(text)).cast(
        "interval second"
    )
    parsed_by_format["epoch"] = start_of_day(date(1970, 1, 1)) + epoch_offset

    def build_candidate(format_name: str) -> Column:
        timestamp = col(format_name)
        delay = (col("delivered_at") - timestamp).alias("delay")
        candidate = struct(
            delay, lit(format_name).alias("layout"), timestamp.alias("event_at")
        )
        return when(timestamp <= col("delivered_at"), candidate)

    return (
        with_event_timestamp(events.filter(known("event_time")))
        .filter(~known("event_at"))
        .withColumn("text", trim("event_time"))
        .withColumns(parsed_by_format)
        .withColumn("best", least(*map(build_candidate, parsed_by_format)))
        .select(
            "fan_id",
            "race_id",
            "event_time",
            "delivered_at",
            "best.layout",
            "best.event_at",
        )
    )


def recover_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse timestamps in alternative formats for events that time-based reports exclude."""
    return repair_timestamps(read_table(spark, data_dir, "fan_events"))


def fuzzy_match_locations(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Return cleaned events unmatched due to a typo or accent, with the closest country match."""
    close_matches = find_unmatched_countries(events, countries).filter(
        col("distance") * _CHARACTERS_PER_EDIT <= length("country_key")
    )
    lookup = build_country_lookup(countries).withColumnRenamed(
        "country_key", "nearest_key"
    )
    aliases = lookup_join(close_matches, lookup, ["nearest_key"]).drop(
        "events", "fans", "nearest_key"
    )
    return lookup_join(
        clean(events), materialize(aliases), ["country_key"], "inner"
    ).select(
        "fan_id", "race_id", "event_time", "viewer_country", "distance", "location.*"
    )


def enrich_misspelled_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add locations to events whose country differs from the lookup only by a typo or accent."""
    return fuzzy_match_locations(
        *read_tables(spark, data_dir, "fan_events", "countries")
    )


def infer_aliases(
    events: DataFrame,
    countries: DataFrame,
    min_fans: int = 2,
    min_agreement: float = 0.5,
) -> DataFrame:
    """Map unmatched country names to the ``likely_key`` that their fans report in other events.

    This resolves codes and translations, which fuzzy matching cannot. Each fan who uses a name and
    has a modal country casts one vote for that country. ``fans`` is the number of votes, and
    ``agreement`` is the top country's share of them.
    """
    lookup = build_country_lookup(countries, ["country"])
    eligible = clean(events).filter(known("fan_id") & (col("country_key") != ""))
    unmatched = lookup_join(eligible, lookup, ["country_key"], "left_anti")
    modal_countries = materialize(get_modal_countries(events, lookup)).toDF(
        "fan_id", "usual_key"
    )
    return (
        lookup_join(
            unmatched.select("fan_id", "country_key").distinct(),
            modal_countries,
            ["fan_id"],
            "inner",
        )
        .groupBy("country_key", "usual_key")
        .count()
        .groupBy("country_key")
        .agg(
            weighted_mode("usual_key", "count").alias("likely_key"),
            F.sum("count").alias("fans"),
            (F.max("count") / F.sum("count")).alias("agreement"),
        )
        .filter((col("fans") >= min_fans) & (col("agreement") > min_agreement))
    )


def learn_country_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the country for codes and other unmatched names from the fans who use them."""
    return infer_aliases(*read_tables(spark, data_dir, "fan_events", "countries"))


def find_fan_id_variants(events: DataFrame) -> DataFrame:
    """Find fan IDs that differ only in case or whitespace from a more frequent ``usual_fan_id``.

    Reports compare IDs exactly, so each variant is counted as an extra fan.
    """
    id_counts = (
        events.filter(known("fan_id"))
        .groupBy("fan_id")
        .agg(count("*").alias("events"))
        .withColumn("account", match_key("fan_id"))
    )
    canonical_ids = id_counts.groupBy("account").agg(
        weighted_mode("fan_id", "events").alias("usual_fan_id"),
        count("*").alias("spellings"),
    )
    return (
        id_counts.join(canonical_ids.filter(col("spellings") > 1), "account")
        .filter(col("fan_id") != col("usual_fan_id"))
        .select("fan_id", "usual_fan_id", "events")
    )


def fan_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report case and whitespace variants of fan IDs, which inflate audience counts."""
    return find_fan_id_variants(read_table(spark, data_dir, "fan_events"))
