"""Graph analysis of races and accounts connected by shared fans and views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from grandstand.functions.times import day_of
from grandstand.operators.cleaning import standardize_id
from grandstand.operators.components import (
    connected_components,
    build_shared_item_edges,
)
from grandstand.operators.groups import with_group_summary, with_previous
from grandstand.operators.joins import lookup_join
from grandstand.operators.overlap import top_k_similar_sets
from grandstand.operators.pagerank import pagerank
from grandstand.plans.events import (
    clean,
    get_first_visits,
    known,
    filter_valid_timestamps,
)
from grandstand.sources.tables import read_table
from grandstand.sources.workspace import materialize

# Columns that must match, in addition to the race, for two events to count as the same view.
_VIEW_MATCH_COLUMNS = ("event_time", "viewer_country", "device_type", "seconds_watched")


def find_similar_races(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Find each race's ``top_n`` most similar races by Jaccard similarity of their audiences."""
    views = clean(events.filter(known("fan_id", "race_id")))
    audiences = materialize(
        views.select("race", "fan_id").distinct().toDF("name", "member")
    )
    return top_k_similar_sets(audiences, top_n).withColumnsRenamed(
        {"name": "race", "other": "other_race", "shared": "shared_fans"}
    )


def race_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each race's five most similar races by audience, for cross-promotion."""
    return find_similar_races(read_table(spark, data_dir, "fan_events"))


def rank_gateway_races(events: DataFrame) -> DataFrame:
    """Score races by the audience they drive to later races, directly or transitively.

    Each race has edges to the races that its fans first visited immediately before it, and
    ``score`` is its PageRank in that graph.
    """
    visits = with_previous(
        get_first_visits(events),
        ["fan_id"],
        ["first_at", "race"],
        day_of("first_at"),
        "previous",
    )
    transitions = visits.select(
        col("race").alias("source"), col("previous.race").alias("target")
    )
    edges = materialize(
        transitions.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    fan_counts = edges.groupBy(col("source").alias("race")).agg(
        F.sum("weight").alias("fans")
    )
    return fan_counts.join(pagerank(edges).withColumnRenamed("node", "race"), "race")


def gateway_race_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report race scores by downstream audience, to find the races that drive fan acquisition."""
    return rank_gateway_races(read_table(spark, data_dir, "fan_events"))


def group_linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts that report identical views, on any device, in two or more races.

    Links are transitive: each group is a connected component, identified by its minimum fan ID.
    """
    complete_events = events.filter(known("fan_id", "race_id", *_VIEW_MATCH_COLUMNS))
    hashed = complete_events.withColumn("digest", xxhash64(*_VIEW_MATCH_COLUMNS))
    # Nearly all views are unique, and shuffling only their hashes is enough to filter them out.
    duplicate_hashes = (
        hashed.groupBy("digest").count().filter(col("count") > 1).select("digest")
    )
    candidates = lookup_join(
        hashed, materialize(duplicate_hashes), ["digest"], "left_semi"
    )
    views = filter_valid_timestamps(standardize_id(candidates, "race_id")).select(
        col("fan_id").alias("member"),
        to_json(struct("race_id", *_VIEW_MATCH_COLUMNS)).alias("item"),
        col("race_id").alias("scope"),
    )
    components = connected_components(
        build_shared_item_edges(materialize(views.distinct()))
    )
    return with_group_summary(components, "component", "node").select(
        col("node").alias("fan_id"),
        col("component").alias("group_id"),
        col("size").alias("group_size"),
    )


def linked_fan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of accounts that repeatedly send identical views, inflating audience counts."""
    return group_linked_accounts(read_table(spark, data_dir, "fan_events"))
