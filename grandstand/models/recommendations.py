"""Race replay recommendations using item-based collaborative filtering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from grandstand.operators.groups import top_per_group, with_rank
from grandstand.operators.joins import lookup_join
from grandstand.operators.overlap import top_k_similar_sets
from grandstand.operators.skew import is_hot_key, get_shuffle_partitions
from grandstand.plans.events import get_first_visits
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

# Popularity score of the most watched race, kept tiny so that it only serves to backfill a list.
_POPULARITY_SCORE = 1e-6


def select_holdout(visits: DataFrame) -> DataFrame:
    """Return ``fan_id`` and second ``race`` for fans with 3+ races in ``get_first_visits``."""
    first_three = top_per_group(visits, ["fan_id"], [asc("first_at"), asc("race")], 3)
    second_race = F.max(when(col("place") == 2, col("race")))
    fans = first_three.groupBy("fan_id").agg(
        second_race.alias("race"), count("*").alias("races")
    )
    return fans.filter(col("races") == 3).select("fan_id", "race")


def recommend(watched: DataFrame, top_k: int = 5, neighbours: int = 10) -> DataFrame:
    """Return each fan's ``top_k`` unwatched races, or all of them if there are fewer.

    ``watched`` holds distinct ``fan_id`` and ``race`` pairs. Each watched race adds its audience
    similarity to the scores of its nearest ``neighbours``, and the most popular races backfill the
    list. Cost scales with the number of pairs, not with fans times races.
    """
    watched = materialize(watched.select("race", "fan_id"))
    similarities = top_k_similar_sets(watched.toDF("name", "member"), neighbours)
    similarities = materialize(
        similarities.select("name", "other", "similarity").toDF(
            "race", "other", "score"
        )
    )
    popularity = materialize(_rank_by_popularity(watched))
    # Repartition by fan first to avoid shuffling the neighbour scores, which have ten times as many
    # rows. Hot keys (fans with too many races for one task) stay distributed.
    is_hot = is_hot_key(watched, ["fan_id"])
    partitioned = watched.filter(~is_hot).repartition(
        get_shuffle_partitions(watched.sparkSession), "fan_id"
    )
    return _select_top_races(partitioned, similarities, popularity, top_k).unionByName(
        _select_top_races(watched.filter(is_hot), similarities, popularity, top_k)
    )


def race_recommendations(
    spark: SparkSession, data_dir: str, neighbours: int = 10
) -> DataFrame:
    """Recommend five race replays to each fan based on viewing history.

    Pairs from ``select_holdout`` are excluded from training; recall on them measures quality.
    The model keeps each race's ``neighbours`` most similar races; adding more gives weaker signals.
    """
    visits = materialize(get_first_visits(read_table(spark, data_dir, "fan_events")))
    train_df = visits.join(select_holdout(visits), ["fan_id", "race"], "left_anti")
    return recommend(train_df, neighbours=neighbours)


def _rank_by_popularity(watched: DataFrame) -> DataFrame:
    """Return each ``race`` with its 1-based ``rank`` by descending number of fans."""
    audiences = watched.groupBy("race").agg((-count("*")).alias("rarity"))
    return with_rank(audiences, struct("rarity", "race")).drop("rarity")


def _select_top_races(
    watched: DataFrame, similarities: DataFrame, popularity: DataFrame, top_k: int
) -> DataFrame:
    neighbour_scores = lookup_join(watched, similarities, ["race"], "inner")
    # Take enough popular races to guarantee ``top_k`` that the fan has not watched.
    ranks = explode(sequence(lit(1), col("count") + top_k)).alias("rank")
    backfill_ranks = watched.groupBy("fan_id").count().select("fan_id", ranks)
    popular = lookup_join(backfill_ranks, popularity, ["rank"], "inner")
    candidates = (
        neighbour_scores.select("fan_id", col("other").alias("race"), "score")
        .union(popular.select("fan_id", "race", _POPULARITY_SCORE / col("rank")))
        .union(watched.select("fan_id", "race", lit(float("-inf"))))
        .groupBy("fan_id", "race")
        .agg(F.sum("score").alias("score"))
        .filter(col("score") > 0)
    )
    top_races = top_per_group(
        candidates, ["fan_id"], [desc("score"), asc("race")], top_k
    )
    return top_races.select("fan_id", "place", "race", "score")
