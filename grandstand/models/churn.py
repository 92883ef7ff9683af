"""Churn prediction: which recently active fans will be inactive for the next four weeks."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, datediff, lit, log1p, when

from grandstand.functions.columns import total
from grandstand.functions.times import day_of
from grandstand.models.fitting import fit_regression
from grandstand.plans.events import clean, known, filter_valid_timestamps
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

PERIOD_DAYS = 28


def daily_activity(events: DataFrame) -> DataFrame:
    """Return the ``count`` of cleaned events with valid timestamps per fan and ``day``."""
    views = filter_valid_timestamps(clean(events.filter(known("fan_id"))))
    return views.groupBy("fan_id", day_of("event_at").alias("day")).count()


def active_fans(activity: DataFrame, cutoff: date) -> DataFrame:
    """Return fans active in the four weeks before ``cutoff`` and whether they then ``churned``.

    ``features`` captures viewing recency, frequency and volume before the cutoff.
    """
    age = datediff(lit(cutoff), "day")

    def count_events(min_age: int, max_age: int) -> Column:
        return total(when(age.between(min_age, max_age), col("count")))

    recent = (1, PERIOD_DAYS)
    previous = (PERIOD_DAYS + 1, 2 * PERIOD_DAYS)
    recency = F.min(when(age >= 1, age)) / PERIOD_DAYS
    frequencies = [
        log1p(count_if(age.between(*period))) for period in (recent, previous)
    ]
    volumes = [log1p(count_events(*period)) for period in ((1, 7), recent, previous)]
    features = array(
        recency, *frequencies, *volumes, *(recency * freq for freq in frequencies)
    )
    return (
        activity.filter(age.between(1 - PERIOD_DAYS, 2 * PERIOD_DAYS))
        .groupBy("fan_id")
        .agg(
            count_events(*recent).alias("recent_events"),
            (count_events(1 - PERIOD_DAYS, 0) == 0).alias("churned"),
            features.alias("features"),
        )
        .filter(col("recent_events") > 0)
        .withColumn("features", array_to_vector("features"))
    )


def train(fans: DataFrame) -> GeneralizedLinearRegressionModel | None:
    """Fit a logistic regression on the output of ``active_fans``, or return None if it is empty."""
    train_df = materialize(
        fans.select("features", col("churned").cast("double").alias("label"))
    )
    if train_df.isEmpty():
        return None
    return fit_regression(
        train_df,
        family="binomial",
        regParam=1e-3,
        tol=1e-3,
        predictionCol="churn_probability",
    )


def predict(
    model: GeneralizedLinearRegressionModel | None, fans: DataFrame
) -> DataFrame:
    """Replace the features from ``active_fans`` with ``churn_probability``; 0.5 without a model."""
    scored = (
        model.transform(fans)
        if model
        else fans.withColumn("churn_probability", lit(0.5))
    )
    return scored.drop("features")


def fan_churn_model(
    spark: SparkSession,
    data_dir: str,
    train_at: date = date(2026, 4, 27),
    score_at: date = date(2026, 5, 25),
) -> DataFrame:
    """Predict each active fan's four-week churn probability, training at an earlier cutoff."""
    if (score_at - train_at).days < PERIOD_DAYS:
        raise ValueError(
            "the outcomes learned from must be known by the scoring cut-off"
        )
    activity = materialize(daily_activity(read_table(spark, data_dir, "fan_events")))
    return predict(
        train(active_fans(activity, train_at)), active_fans(activity, score_at)
    )
