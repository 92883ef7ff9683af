"""Fan activity and retention. Excludes events with device type Other or a null fan ID."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    nullif,
    sequence,
    when,
)

from grandstand.functions.columns import total
from grandstand.functions.text import trim
from grandstand.functions.times import day_of, start_of_week
from grandstand.operators.groups import weighted_mode
from grandstand.operators.intervals import compute_interval_coverage
from grandstand.plans.events import (
    clean,
    engagement,
    known,
    filter_valid_timestamps,
    build_view_intervals,
    with_event_timestamp,
)
from grandstand.sources.tables import read_table

ACTIVITY_WINDOWS = (1, 7, 28)


def profile_fans(events: DataFrame) -> DataFrame:
    """Summarize each fan's activity, clicks, first and last view times, and most used device."""
    views = clean(events.filter(known("fan_id")))
    event_count, *engagement_totals = engagement()
    activity = (
        with_event_timestamp(views)
        .groupBy("fan_id")
        .agg(
            event_count,
            count_distinct("race").alias("races"),
            *engagement_totals,
            F.min("event_at").alias("first_seen"),
            F.max("event_at").alias("last_seen"),
        )
    )
    devices = (
        views.groupBy("fan_id", nullif(trim("device_type"), lit("")).alias("device"))
        .count()
        .groupBy("fan_id")
        .agg(weighted_mode("device", "count").alias("main_device"))
    )
    return activity.join(devices, "fan_id")


def fan_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per fan with activity, clicks and main device, for support and marketing."""
    return profile_fans(read_table(spark, data_dir, "fan_events"))


def compute_net_watch_time(events: DataFrame) -> DataFrame:
    """Compute watch time per fan and race, counting duplicate and overlapping intervals once."""
    coverage = compute_interval_coverage(
        build_view_intervals(events.filter(known("fan_id"))), ["fan_id", "race"]
    )
    return coverage.withColumnsRenamed(
        {"intervals": "view_count", "gross": "gross_seconds", "net": "net_seconds"}
    )


def net_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watch time per fan and race without double-counting duplicates or second screens."""
    return compute_net_watch_time(read_table(spark, data_dir, "fan_events"))


def compute_weekly_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for each cohort of fans first seen in the same week.

    Both windows have one row per week in each partition, regardless of a fan's or cohort's event
    count.
    """
    views = filter_valid_timestamps(clean(events.filter(known("fan_id"))))
    active_weeks = views.select(
        "fan_id", start_of_week("event_at").alias("week")
    ).distinct()
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("fan_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_fans"))
        # The whole cohort is active in its first week, so the maximum is the cohort size.
        .withColumn(
            "cohort_fans", F.max("active_fans").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", col("active_fans") / col("cohort_fans"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each week's new fans return in each subsequent week."""
    return compute_weekly_retention(read_table(spark, data_dir, "fan_events"))


def active_fans(events: DataFrame) -> DataFrame:
    """Count new fans and exact rolling 1-, 7- and 28-day active fans for each date with events.

    Each active day is carried forward until the fan's next one, so a fan is counted once per date
    without a distinct count per window. Rows are aggregated by day and span before being exploded.
    """
    max_window_days = max(ACTIVITY_WINDOWS)
    views = filter_valid_timestamps(clean(events.filter(known("fan_id"))))
    active_days = views.select("fan_id", day_of("event_at").alias("day")).distinct()
    fan_window = Window.partitionBy("fan_id").orderBy("day")
    span = least(datediff(lead("day").over(fan_window), "day"), lit(max_window_days))
    span_counts = (
        active_days.withColumns(
            {"span": span, "is_first": lag("day").over(fan_window).isNull()}
        )
        .groupBy("day", "span")
        .agg(count("*").alias("fans"), count_if("is_first").alias("new"))
    )
    age = col("age")
    return (
        span_counts.withColumn("age", explode(sequence(lit(0), col("span") - 1)))
        .groupBy(date_add("day", age).alias("event_date"))
        .agg(
            total(when(age == 0, col("new"))).alias("new_fans"),
            *(
                total(when(age < n, col("fans"))).alias(f"fans_{n}d")
                for n in ACTIVITY_WINDOWS
            ),
        )
        .filter(col("fans_1d") > 0)
    )


def rolling_active_fans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact daily, weekly and 28-day active fan counts, to track audience growth."""
    return active_fans(read_table(spark, data_dir, "fan_events"))
