"""Audience reports by country, continent, language and currency.

Unless noted, events with device type Other are excluded. Where possible, events are aggregated
before they are joined to the country lookup.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc,
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    covar_pop,
    desc,
    explode,
    get,
    grouping_id,
    inline,
    lit,
    size,
    split,
    stddev_pop,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from grandstand.functions.columns import append_null_row
from grandstand.functions.text import match_key, to_number, trim
from grandstand.functions.times import DAY, start_of_week
from grandstand.operators.groups import top_per_group, with_share
from grandstand.operators.joins import lookup_join
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    engagement,
    known,
    filter_valid_timestamps,
    totals,
    with_location,
)
from grandstand.schemas import EXCLUDED_DEVICE
from grandstand.sources.tables import read_tables

INDICATORS = (
    "gdp",
    "population",
    "growth_rate",
    "life_expectancy",
    "median_age",
    "urban_share",
)

_INPUT_TABLES = ("fan_events", "countries")


def rollup_engagement_by_location(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up engagement at country, continent and total ``grain``.

    Events that don't match the lookup have a null country and continent. ``fans`` is a distinct
    count, so it is not additive across rows.
    """
    measures = ("seconds", "predictions", "merch_clicks")
    sums = totals("events", *measures)
    enriched = with_location(
        clean(events), build_country_lookup(countries, ["continent", "country"])
    )
    per_fan = enriched.groupBy("location.continent", "location.country", "fan_id").agg(
        *engagement()
    )
    grain = get(lit(["country", "continent", "total"]), bit_count(grouping_id()))
    return (
        append_null_row(per_fan)
        .rollup("continent", "country")
        .agg(grain.alias("grain"), count_distinct("fan_id").alias("fans"), *sums)
        .filter((col("events") > 0) | (col("grain") == "total"))
        .select("grain", "continent", "country", "events", "fans", *measures)
    )


def geo_engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fans, watch time and clicks by country, with continent subtotals and a grand total."""
    return rollup_engagement_by_location(*read_tables(spark, data_dir, *_INPUT_TABLES))


def compute_device_shares(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute each device's share of a continent's events, including Other to show its impact."""
    pre_aggregated = events.groupBy("viewer_country", "device_type").agg(
        count("*").alias("events"),
        F.sum(col("seconds_watched").cast("double")).alias("seconds"),
        count("seconds_watched").alias("measured"),
    )
    per_device = (
        with_location(pre_aggregated, build_country_lookup(countries, ["continent"]))
        .groupBy("location.continent", trim("device_type").alias("device"))
        .agg(*totals("events", "seconds", "measured"))
    )
    return with_share(per_device, "continent", "device", "events").select(
        "continent",
        "device",
        col("device").eqNullSafe(EXCLUDED_DEVICE).alias("excluded"),
        "events",
        "share",
        try_divide("seconds", "measured").alias("mean_seconds"),
    )


def device_mix_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report device shares by continent, to show where excluding Other drops the most viewers."""
    return compute_device_shares(*read_tables(spark, data_dir, *_INPUT_TABLES))


def rank_top_countries(
    events: DataFrame, countries: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` countries for each race, ranked by distinct fan count."""
    audiences = (
        clean(events.filter(known("race_id", "fan_id")))
        .groupBy("race", "country_key")
        .agg(count_distinct("fan_id").alias("fans"), count("*").alias("events"))
    )
    lookup = build_country_lookup(countries, ["country"])
    matched = lookup_join(audiences, lookup, ["country_key"], "inner")
    ranked = top_per_group(matched, ["race"], [desc("fans"), asc("country_key")], top_n)
    return ranked.select(
        "race", "place", "country_key", "location.country", "fans", "events"
    )


def top_countries_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each race's top three countries by fan count, to target its promotion."""
    return rank_top_countries(*read_tables(spark, data_dir, *_INPUT_TABLES))


def rank_top_fans(
    events: DataFrame, countries: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` fans for each country, ranked by total watch time.

    Only views lasting between one second and one day count toward watch time.
    """
    duration = col("seconds_watched")
    per_fan = (
        clean(events.filter(known("fan_id")))
        .groupBy("country_key", "fan_id")
        .agg(
            F.sum(when(duration.between(1, DAY), duration).otherwise(0)).alias(
                "seconds"
            ),
            count("*").alias("events"),
        )
    )
    country_keys = countries.select(match_key("country").alias("country_key"))
    matched = lookup_join(per_fan, country_keys, ["country_key"], "left_semi")
    ranked = top_per_group(
        matched, ["country_key"], [desc("seconds"), asc("fan_id")], top_n
    )
    return ranked.select("country_key", "place", "fan_id", "seconds", "events")


def top_fans_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's top ten fans by watch time, for loyalty rewards."""
    return rank_top_fans(*read_tables(spark, data_dir, *_INPUT_TABLES))


def compute_market_reach(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute fans per million people and GDP per capita, including countries with no fans."""
    audiences = (
        clean(events).groupBy("country_key").agg(count_distinct("fan_id").alias("fans"))
    )
    indicators = build_country_lookup(countries, ["population", "gdp"]).select(
        "country_key", "location.*"
    )
    fan_count = coalesce("fans", lit(0))
    population = to_number("population")
    valid_population = when(population > 0, population)
    return indicators.join(audiences, "country_key", "left").select(
        "country_key",
        fan_count.alias("fans"),
        population.alias("population_millions"),
        (fan_count / valid_population).alias("fans_per_million"),
        (1_000 * to_number("gdp") / valid_population).alias("gdp_per_capita"),
    )


def audience_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fan penetration and GDP per capita by country, to identify growth markets."""
    return compute_market_reach(*read_tables(spark, data_dir, *_INPUT_TABLES))


def aggregate_audience_by_language(
    events: DataFrame, countries: DataFrame
) -> DataFrame:
    """Aggregate the audience by official language.

    ``weighted_events`` splits each event evenly across its country's languages.
    """
    language_keys = transform(
        split("location.main_language", ","), lambda name: match_key(name)
    )
    languages = array_remove(array_distinct(language_keys), "")
    country_languages = (
        build_country_lookup(countries, ["main_language"])
        .select(
            "country_key", languages.alias("all"), size(languages).alias("languages")
        )
        .select("country_key", "languages", explode("all").alias("language_key"))
    )
    per_fan = clean(events).groupBy("country_key", "fan_id").count()
    return (
        lookup_join(per_fan, country_languages, ["country_key"], "inner")
        .groupBy("language_key")
        .agg(
            F.sum("count").alias("events"),
            count_distinct("fan_id").alias("fans"),
            count_distinct("country_key").alias("country_count"),
            F.sum(col("count") / col("languages")).alias("weighted_events"),
        )
    )


def language_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audience by official language, to help choose commentary languages."""
    return aggregate_audience_by_language(*read_tables(spark, data_dir, *_INPUT_TABLES))


def aggregate_weekly_shop_clicks(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum shop clicks by currency and week, with the previous week's rate and a running total."""
    pre_aggregated = (
        filter_valid_timestamps(clean(events))
        .groupBy("viewer_country", start_of_week("event_at").alias("week_start"))
        .agg(*engagement())
    )
    weekly_totals = (
        with_location(pre_aggregated, build_country_lookup(countries, ["currency"]))
        .groupBy("location.currency", "week_start")
        .agg(*totals("events", "merch_clicks"))
        .withColumn("merch_rate", col("merch_clicks") / col("events"))
    )
    window = Window.partitionBy("currency").orderBy(unix_date("week_start"))
    return weekly_totals.withColumns(
        {
            "previous_rate": F.max("merch_rate").over(window.rangeBetween(-7, -7)),
            "clicks_to_date": F.sum("merch_clicks").over(window),
        }
    )


def weekly_merchandising_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly shop clicks by local currency, to help choose which currencies to support."""
    return aggregate_weekly_shop_clicks(*read_tables(spark, data_dir, *_INPUT_TABLES))


def compute_indicator_correlations(
    events: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of each indicator with each click rate, across countries.

    The correlation is null if either variable is constant or there are fewer than two countries.
    """
    pre_aggregated = clean(events).groupBy("viewer_country").agg(*engagement())
    per_country = pre_aggregated.groupBy(
        match_key("viewer_country").alias("country_key")
    ).agg(*totals("events", "predictions", "merch_clicks"))
    indicators = build_country_lookup(countries, INDICATORS).select(
        "country_key", "location.*"
    )
    observations = append_null_row(per_country.join(indicators, "country_key"))
    click_columns = {"prediction_rate": "predictions", "merch_rate": "merch_clicks"}
    indicator_metric_pairs = [
        struct(
            lit(indicator).alias("indicator"),
            lit(metric).alias("metric"),
            col(indicator).alias("figure"),
            (col(click_columns[metric]) / col("events")).alias("rate"),
        )
        for indicator, metric in product(INDICATORS, click_columns)
    ]
    return (
        observations.select(inline(array(*indicator_metric_pairs)))
        .withColumn("figure", to_number("figure"))
        .withColumn("rate", when(known("figure"), col("rate")))
        .groupBy("indicator", "metric")
        .agg(
            count("figure").alias("country_count"),
            _correlation("figure", "rate").alias("correlation"),
        )
    )


def demographic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how countries' click rates correlate with GDP, population, age and urban share."""
    return compute_indicator_correlations(*read_tables(spark, data_dir, *_INPUT_TABLES))


def _correlation(x: str, y: str) -> Column:
    # In ANSI mode, Spark's corr fails if either column is constant.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
