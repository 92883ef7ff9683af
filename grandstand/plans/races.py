"""Race viewership reports. Unless noted, events with device type Other are excluded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from grandstand.functions.columns import total
from grandstand.functions.text import standard_id, trim
from grandstand.functions.times import HOUR, from_seconds, slot, to_seconds
from grandstand.operators.groups import with_previous, with_running_total, with_share
from grandstand.operators.intervals import compute_peak_concurrency
from grandstand.plans.events import (
    clean,
    is_excluded,
    known,
    totals,
    build_view_intervals,
    get_view_reports,
)
from grandstand.sources.tables import read_table

PERCENTILES = (25, 50, 90, 99)
MINUTE_MARKS = range(10, 121, 10)


def summarize_races(events: DataFrame) -> DataFrame:
    """Summarize each race's audience, watch time, clicks and events ``excluded`` by cleaning."""
    is_included = ~col("excluded")
    per_fan = (
        events.withColumn("excluded", is_excluded())
        .groupBy(
            standard_id("race_id").alias("race"),
            when(is_included, col("fan_id")).alias("fan"),
        )
        .agg(
            count_if(~is_included).alias("excluded"),
            count_if(is_included).alias("events"),
            total(when(is_included, col("seconds_watched"))).alias("seconds"),
            count_if(is_included & col("prediction_clicked")).alias("predictions"),
            count_if(is_included & col("merchandising_clicked")).alias("merch_clicks"),
        )
    )
    per_race = per_fan.groupBy("race").agg(
        *totals("excluded", "events"),
        count("fan").alias("fans"),
        *totals("seconds", "predictions", "merch_clicks"),
    )
    return per_race.withColumns(
        {
            "prediction_rate": try_divide("predictions", "events"),
            "merch_rate": try_divide("merch_clicks", "events"),
        }
    )


def race_engagement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fans, watch time, clicks and events dropped by cleaning for each race."""
    return summarize_races(read_table(spark, data_dir, "fan_events"))


def compute_duration_percentiles(events: DataFrame) -> DataFrame:
    """Compute exact view duration percentiles per race, by nearest rank without interpolation.

    Views are first counted by duration, so only the histogram needs to be sorted.
    """
    duration_column = "seconds_watched"
    histogram = (
        clean(events.filter(known(duration_column)))
        .groupBy("race", duration_column)
        .count()
    )
    cumulative = with_running_total(
        histogram, ["race"], duration_column, shiftright(duration_column, 16), "count"
    )
    meets_rank = {p: 100 * col("running") >= p * col("overall") for p in PERCENTILES}
    return cumulative.groupBy("race").agg(
        F.sum("count").alias("events"),
        *(
            F.min(when(meets_rank[p], col(duration_column))).alias(f"p{p}")
            for p in PERCENTILES
        ),
    )


def watch_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact view duration percentiles per race, which resist outliers better than a mean."""
    return compute_duration_percentiles(read_table(spark, data_dir, "fan_events"))


def compute_dropoff_curves(events: DataFrame) -> DataFrame:
    """For each race, count the fans whose total watch time reaches each minute mark."""
    per_fan = (
        clean(events.filter(known("race_id", "fan_id")))
        .groupBy("race", "fan_id")
        .agg(F.sum(greatest("seconds_watched", lit(0))).alias("seconds"))
    )
    mark_counts = [
        struct(
            lit(minutes).alias("minute_mark"),
            count("*").alias("fans"),
            count_if(col("seconds") >= 60 * minutes).alias("fans_reaching"),
        )
        for minutes in MINUTE_MARKS
    ]
    return (
        per_fan.groupBy("race")
        .agg(array(*mark_counts).alias("marks"))
        .select("race", inline("marks"))
        .withColumn("share", col("fans_reaching") / col("fans"))
    )


def audience_dropoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each race's audience retention at 10, 20, ... 120 minutes, to show when fans leave."""
    return compute_dropoff_curves(read_table(spark, data_dir, "fan_events"))


def compute_audience_peaks(events: DataFrame) -> DataFrame:
    """Compute each race's peak concurrent views and the first second at which the peak occurs."""
    return compute_peak_concurrency(build_view_intervals(events), ["race"]).select(
        "race",
        col("intervals").alias("view_count"),
        col("peak").alias("peak_views"),
        from_seconds("second").alias("peak_at"),
    )


def peak_concurrent_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each race's peak concurrent views and peak time, to plan streaming capacity."""
    return compute_audience_peaks(read_table(spark, data_dir, "fan_events"))


def compute_funnels(events: DataFrame) -> DataFrame:
    """Compute each race's conversion funnel from view to prediction to shop click.

    A fan converts with a shop click at or after their first prediction. ``other_shoppers`` counts
    the remaining fans with a shop click.
    """
    event_at = col("event_at")
    per_fan = (
        get_view_reports(events)
        .groupBy("race", "fan_id")
        .agg(
            F.min(when(col("prediction_clicked"), event_at)).alias("first_prediction"),
            F.max(when(col("merchandising_clicked"), event_at)).alias("last_shop"),
        )
    )
    conversions = count_if(col("last_shop") >= col("first_prediction"))
    return per_fan.groupBy("race").agg(
        count("*").alias("viewers"),
        count("first_prediction").alias("predictors"),
        conversions.alias("converted"),
        (count("last_shop") - conversions).alias("other_shoppers"),
        try_divide(conversions, count("first_prediction")).alias("conversion_rate"),
    )


def click_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each race's fan count at each funnel stage: view, prediction and shop click."""
    return compute_funnels(read_table(spark, data_dir, "fan_events"))


def count_device_transitions(events: DataFrame) -> DataFrame:
    """Count device transitions between a fan's consecutive views of the same race.

    Transitions to the same device are included.
    """
    views = (
        get_view_reports(events)
        .withColumns({"second": to_seconds("event_at"), "device": trim("device_type")})
        .filter(col("device") != "")
        .select("fan_id", "race", "second", "device")
        .distinct()
    )
    lagged = with_previous(
        views,
        ["fan_id", "race"],
        ["second", "device"],
        slot("second", HOUR),
        "previous",
    )
    transitions = (
        lagged.filter(known("previous.device"))
        .groupBy(
            col("previous.device").alias("from_device"),
            col("device").alias("to_device"),
        )
        .agg(count("*").alias("moves"), count_distinct("fan_id").alias("fans"))
    )
    return with_share(transitions, "from_device", "to_device", "moves")


def device_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how fans switch devices during a race, to show which transitions matter most."""
    return count_device_transitions(read_table(spark, data_dir, "fan_events"))
