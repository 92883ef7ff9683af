"""Predict the probability that a view leads to a shop click."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, greatest, least, lit, lower, width_bucket

from grandstand.functions.text import trim
from grandstand.functions.times import HOUR, is_before_day
from grandstand.models.personalized import PersonalizedModel, traits
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    known,
    filter_valid_timestamps,
    with_location,
)
from grandstand.schemas import EVENT_COLUMNS
from grandstand.sources.tables import read_tables
from grandstand.sources.workspace import new_scratch_path

_LENGTH_BANDS = 9

# Clip log-odds to this magnitude so that probabilities never round to exactly 0 or 1.
_MAX_LOG_ODDS = 20.0


def with_view_features(events: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the ``traits`` features: device, prediction click, watch time bucket and country."""
    enriched = with_location(events, build_country_lookup(countries, ["country"]))
    return enriched.select(
        *events.columns,
        traits(
            device=lower(trim("device_type")),
            predicted=col("prediction_clicked"),
            length=width_bucket("seconds_watched", lit(0), lit(HOUR), _LENGTH_BANDS),
            country=col("location.country"),
        ),
    )


def train(views: DataFrame, path: str) -> PersonalizedModel:
    """Train on featurized views with a known shop click label and save the model to ``path``."""
    train_df = views.withColumn("label", col("merchandising_clicked").cast("double"))
    return PersonalizedModel.fit(
        train_df, "binomial", prior=0.5, shrinkage=1.5, path=path
    )


def predict(model: PersonalizedModel, views: DataFrame) -> DataFrame:
    """Add ``click_probability``, strictly between 0 and 1, to featurized views."""
    log_odds = greatest(least("score", lit(_MAX_LOG_ODDS)), lit(-_MAX_LOG_ODDS))
    probability = (1 / (1 + exp(-log_odds))).alias("click_probability")
    return model.score(views).select(*views.columns, probability)


def merch_click_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    cutoff: date = date(2026, 5, 25),
) -> DataFrame:
    """Train on views before ``cutoff`` and predict shop click probability for the rest."""
    events, countries = read_tables(spark, data_dir, "fan_events", "countries")
    views = with_view_features(
        filter_valid_timestamps(clean(events.filter(known("merchandising_clicked")))),
        countries,
    )
    is_train = is_before_day("event_time", cutoff)
    model = train(
        views.filter(is_train), model_dir or new_scratch_path(spark, "shop-click-model")
    )
    return predict(model, views.filter(~is_train)).select(
        *EVENT_COLUMNS, "click_probability"
    )
