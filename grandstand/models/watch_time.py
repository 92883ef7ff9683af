"""Predict watch time from the features available when a view starts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, lower, regexp_extract

from grandstand.functions.text import trim
from grandstand.functions.times import HOUR, is_before_day
from grandstand.models.personalized import PersonalizedModel, traits
from grandstand.plans.events import clean, filter_valid_timestamps
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import new_scratch_path

SHORTEST, LONGEST = 1, HOUR


def train(views: DataFrame, path: str) -> PersonalizedModel:
    """Train on views with a known watch time and save the model to ``path``."""
    train_df = _with_features(views).withColumn(
        "label", col("seconds_watched").cast("double")
    )
    return PersonalizedModel.fit(
        train_df, "gaussian", prior=LONGEST / 2, shrinkage=3.0, path=path
    )


def predict(model: PersonalizedModel, views: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, clipped to between one second and one hour."""
    seconds = greatest(least("score", lit(LONGEST)), lit(SHORTEST))
    return model.score(_with_features(views)).select(
        *views.columns, seconds.alias("predicted_seconds")
    )


def watch_time_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = date(2026, 5, 25),
) -> DataFrame:
    """Train on views before ``cutoff`` and predict watch time for the rest."""
    events = read_table(spark, data_dir, "fan_events")
    views = filter_valid_timestamps(
        clean(events.filter(col("seconds_watched").between(SHORTEST, LONGEST)))
    )
    is_train = is_before_day("event_time", cutoff)
    model = train(
        views.filter(is_train), model_dir or new_scratch_path(spark, "watch-time-model")
    )
    return predict(model, views.filter(~is_train)).select(
        "fan_id",
        "race_id",
        "event_time",
        "device_type",
        "seconds_watched",
        "predicted_seconds",
    )


def _with_features(views: DataFrame) -> DataFrame:
    # Use the series as a feature: future races are unseen in training, but their series are not.
    series = lower(regexp_extract("race_id", "[A-Za-z]+", 0))
    return views.select("*", traits(device=lower(trim("device_type")), series=series))
