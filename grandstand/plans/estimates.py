"""Audience metrics from fixed-size sketches, which avoid shuffling every fan or view."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    when,
    xxhash64,
)

from grandstand.functions.columns import total
from grandstand.functions.text import trim
from grandstand.functions.times import start_of_week
from grandstand.operators.skew import may_be_frequent
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    known,
    filter_valid_timestamps,
    totals,
    with_location,
)
from grandstand.sources.stored import save_version
from grandstand.sources.tables import read_table, read_tables
from grandstand.sources.workspace import materialize, new_scratch_path

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers: at most 16 KB, and a standard error of 0.8%.
_REGISTER_BITS = 14

# KLL sketch size parameter, giving a rank error of about 0.15%.
_QUANTILE_SKETCH_SIZE = 2_000


def build_weekly_fan_sketches(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the exact ``events`` count and an HLL ``sketch`` of fans per continent and week."""
    views = filter_valid_timestamps(clean(events.filter(known("fan_id"))))
    # Hash the ID first because the sketch would skip empty strings.
    sketch = hll_sketch_agg(xxhash64("fan_id"), _REGISTER_BITS)
    return (
        with_location(views, build_country_lookup(countries, ["continent"]))
        .groupBy("location.continent", start_of_week("event_at").alias("week_start"))
        .agg(count("*").alias("events"), sketch.alias("sketch"))
    )


def estimate_distinct_fans(sketches: DataFrame) -> DataFrame:
    """Estimate distinct fans at week, continent and total ``grain`` using only the sketches.

    Sketches for the same week, e.g. from separate loads, are merged without double-counting fans.
    """
    approx_fans = hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_fans")

    def aggregate_at_grain(grain: str, *keys: str) -> DataFrame:
        merged = sketches.groupBy(*keys).agg(*totals("events"), approx_fans)
        return merged.select(lit(grain).alias("grain"), "*")

    return (
        aggregate_at_grain("week", "continent", "week_start")
        .unionByName(
            aggregate_at_grain("continent", "continent"), allowMissingColumns=True
        )
        .unionByName(aggregate_at_grain("total"), allowMissingColumns=True)
    )


def approx_unique_fans(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate unique fans by continent and week, saving sketches for longer-period rollups."""
    sketches = build_weekly_fan_sketches(
        *read_tables(spark, data_dir, "fan_events", "countries")
    )
    return estimate_distinct_fans(
        save_version(sketches, output_dir or new_scratch_path(spark, "fan-sketches"))
    )


def estimate_duration_quantiles(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Estimate view duration quantiles per continent and device.

    Each estimate is an observed duration with a rank error of at most 1%.
    """
    views = clean(events.filter(known("seconds_watched")))
    sketch = kll_sketch_agg_bigint("seconds_watched", _QUANTILE_SKETCH_SIZE)
    quantiles = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank))
        for name, rank in QUANTILES.items()
    }
    return (
        with_location(views, build_country_lookup(countries, ["continent"]))
        .groupBy("location.continent", trim("device_type").alias("device"))
        .agg(count("*").alias("events"), sketch.alias("sketch"))
        .withColumns(quantiles)
        .drop("sketch")
    )


def approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail view durations per continent and device without sorting views."""
    return estimate_duration_quantiles(
        *read_tables(spark, data_dir, "fan_events", "countries")
    )


def find_heavy_hitter_fans(events: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the accounts that send more than ``1 / one_in`` of all events with a fan ID.

    A fixed number of hash buckets finds candidates with no false negatives. A second pass counts
    only the IDs in buckets that reach the threshold, so few IDs are shuffled and counts are exact.
    """
    fan_id = col("fan_id")
    identified_events = events.filter(known("fan_id"))
    candidate = when(may_be_frequent(identified_events, fan_id, one_in), fan_id).alias(
        "fan_id"
    )
    counts = materialize(
        identified_events.groupBy(candidate).agg(count("*").alias("approx_events"))
    )
    total_events = lit(counts.select(total("approx_events")).first()[0]).cast("long")
    heavy_hitters = counts.filter(
        known("fan_id") & (col("approx_events") * one_in > total_events)
    )
    return heavy_hitters.withColumn("total_events", total_events)


def approx_heavy_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts with an outsized share of events, which are likely shared or automated."""
    return find_heavy_hitter_fans(read_table(spark, data_dir, "fan_events"))
