"""Event data quality: profiling, validation, ID collisions, late arrivals and corrections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    struct,
    when,
)

from grandstand.functions.columns import total, append_null_row
from grandstand.functions.text import is_blank, normalize_id, standard_id
from grandstand.functions.times import DAY, HOUR, day_of, to_seconds
from grandstand.operators.groups import weighted_mode, with_share
from grandstand.plans.events import (
    REPORT_ORDER,
    VIEW_KEY,
    known,
    get_view_reports,
    with_event_timestamp,
)
from grandstand.schemas import EVENT_COLUMNS
from grandstand.session import preferring
from grandstand.sources.stored import save_version
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import new_scratch_path


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile each event field as a string: null, blank and distinct counts, max length, mode."""
    string_cols = [col(name).cast("string") for name in EVENT_COLUMNS]
    value_counts = (
        append_null_row(events.select(lit(1).alias("rows"), *string_cols))
        .unpivot("rows", list(EVENT_COLUMNS), "field_name", "value")
        .groupBy("field_name", "value")
        .agg(count("rows").alias("rows"))
    )
    value, row_count = col("value"), col("rows")
    return value_counts.groupBy("field_name").agg(
        total(when(value.isNull(), row_count)).alias("null_rows"),
        total(when(is_blank(value), row_count)).alias("blank_rows"),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        weighted_mode("value", "rows").alias("top_value"),
        F.max(when(value.isNotNull(), row_count)).alias("top_rows"),
    )


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls, blanks and distribution per event field, to assess a feed before cleaning."""
    return profile_fields(read_table(spark, data_dir, "fan_events"))


def with_violations(events: DataFrame) -> DataFrame:
    """Add ``violations``: the comma-separated names of the validation rules each row fails."""
    rules = {
        "missing_fan": ~known("fan_id") | is_blank("fan_id"),
        "missing_race": ~known("race_id") | is_blank("race_id"),
        "bad_time": ~known("event_at"),
        "future_time": col("event_at") > col("delivered_at"),
        "bad_seconds": ~known("seconds_watched") | (col("seconds_watched") < 0),
        "missing_flag": ~known("prediction_clicked", "merchandising_clicked"),
    }
    violations = concat_ws(
        ",", *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return with_event_timestamp(events).select(
        *events.columns, violations.alias("violations")
    )


def quarantine_invalid_events(
    events: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write partitions ``verdict=passed`` and ``verdict=failed`` in one pass, and return both."""
    verdict = when(col("violations") == "", "passed").otherwise("failed")
    validated = with_violations(events).withColumn("verdict", verdict)
    # Concurrent writers keep one file open per verdict, so tasks need not buffer and sort rows.
    with preferring(
        events.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": "3"}
    ):
        written = save_version(validated, output_dir, "verdict")
    valid_events = written.filter(col("verdict") == "passed").drop(
        "verdict", "violations"
    )
    return valid_events, written.filter(col("verdict") == "failed").drop("verdict")


def validate_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid events separately; return the invalid ones with their violations."""
    events = read_table(spark, data_dir, "fan_events")
    return quarantine_invalid_events(
        events, output_dir or new_scratch_path(spark, "validated")
    )[1]


def find_race_name_collisions(events: DataFrame) -> DataFrame:
    """Find standardized race IDs shared by names that differ in more than case and separators.

    Return one row per race and ``plain_form``, with its raw ID count, event count and share of the
    race's events.
    """
    variants = (
        events.filter(known("race_id"))
        .groupBy("race_id")
        .count()
        .groupBy(
            standard_id("race_id").alias("race"),
            normalize_id("race_id").alias("plain_form"),
        )
        .agg(count("*").alias("spellings"), F.sum("count").alias("events"))
    )
    return with_share(variants, "race", "plain_form", "events").filter(col("share") < 1)


def race_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report race names merged by lossy ID standardization, which may mix races in every report."""
    return find_race_name_collisions(read_table(spark, data_dir, "fan_events"))


def compute_daily_lateness(events: DataFrame) -> DataFrame:
    """Summarize the delay between event time and delivery time for each delivery date."""
    delays = with_event_timestamp(events).select(
        day_of("delivered_at").alias("delivery_date"),
        (to_seconds("delivered_at") - to_seconds("event_at")).alias("delay"),
    )
    delay = col("delay")
    return delays.groupBy("delivery_date").agg(
        count("*").alias("events"),
        count_if(delay.isNull()).alias("untimed"),
        count_if(delay < 0).alias("early"),
        count_if(delay.between(0, 2 * HOUR)).alias("within_2h"),
        count_if(delay.between(2 * HOUR + 1, DAY)).alias("within_24h"),
        count_if(delay > DAY).alias("over_24h"),
        F.max(delay).alias("max_delay_seconds"),
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily delivery delays, to decide how long reports must accept late-arriving data."""
    return compute_daily_lateness(read_table(spark, data_dir, "fan_events"))


def summarize_restatements(events: DataFrame) -> DataFrame:
    """Summarize per-race metric changes between the first and final report of each view.

    A view is corrected if the two differ in seconds or flags. Changes are net sums, treating null
    as 0 or no click. ``settled_at`` is when the final report of the last corrected view arrived.
    """
    measures = {
        "seconds_watched": "seconds_change",
        "prediction_clicked": "predictions_change",
        "merchandising_clicked": "merch_clicks_change",
    }
    report = struct(
        *(name for name in REPORT_ORDER if name in ("delivered_at", *measures))
    )
    first, final = col("first"), col("final")
    is_corrected = first.dropFields("delivered_at") != final.dropFields("delivered_at")

    def compute_net_change(name: str) -> Column:
        return total(final[name].cast("long")) - total(first[name].cast("long"))

    return (
        get_view_reports(events)
        .groupBy(*VIEW_KEY)
        .agg(F.min(report).alias("first"), F.max(report).alias("final"))
        .groupBy("race")
        .agg(
            count("*").alias("views"),
            count_if(is_corrected).alias("corrected_views"),
            *(
                compute_net_change(name).alias(output_col)
                for name, output_col in measures.items()
            ),
            F.max(when(is_corrected, final["delivered_at"])).alias("settled_at"),
        )
    )


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much corrections change each race's metrics and when those metrics stabilize."""
    return summarize_restatements(read_table(spark, data_dir, "fan_events"))
