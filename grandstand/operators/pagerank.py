"""Weighted PageRank."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, lit, when

from grandstand.functions.columns import total
from grandstand.operators.joins import is_broadcastable, lookup_join, salted_join
from grandstand.operators.skew import build_salt
from grandstand.sources.workspace import materialize

# Number of iterations run as one Spark query between materializations of the scores.
_ITERATIONS_PER_PASS = 12


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute a ``score`` per ``node``. Scores sum to 1, with a total error of about ``tolerance``.

    ``edges`` has one row of ``source``, ``target`` and positive ``weight`` per edge, and is read
    several times. A row with a null target only declares its source node. Teleportation and the
    scores of dangling nodes (no outgoing edges) are distributed uniformly over all nodes.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    weights = materialize(_build_transition_weights(edges))
    nodes = weights.groupBy(col("source").alias("node")).agg(
        (F.max("share") == 0).alias("sink")
    )
    join_weights = _make_score_joiner(weights)
    # Fraction of the error left after one pass; converts the last change into an error bound.
    decay = damping**_ITERATIONS_PER_PASS
    with ExitStack() as cleanup:
        scores, metrics = _materialize_scores(
            nodes.withColumns({"score": lit(1.0), "before": lit(0.0)}), cleanup
        )
        while metrics["change"] * decay > tolerance * (1 - decay):
            with cleanup.pop_all():
                scores, metrics = _materialize_scores(
                    _run_pass(scores, metrics, join_weights, damping), cleanup
                )
        return materialize(
            scores.select(
                "node", (col("score") / (metrics["mass"] or 1)).alias("score")
            )
        )


def _run_pass(
    scores: DataFrame, metrics: dict[str, float], join_weights: Callable, damping: float
) -> DataFrame:
    # Hold the teleport term fixed within a pass to avoid a global sum per iteration. Scores are
    # expressed in units of it so that every pass reuses the same compiled code.
    teleport = (1 - damping + damping * metrics["sunk"] / metrics["mass"]) / metrics[
        "nodes"
    ]
    initial = scores.select(
        "node", "sink", (col("score") / metrics["mass"]).alias("before")
    )
    scaled = initial.select(
        col("node").alias("source"), (col("before") / teleport).alias("score")
    )
    next_score = 1 + damping * F.sum(col("share") * col("score"))
    for _ in range(_ITERATIONS_PER_PASS):
        scaled = (
            join_weights(scaled)
            .groupBy("target")
            .agg(next_score)
            .toDF("source", "score")
        )
    updated = scaled.select(
        col("source").alias("node"), (col("score") * teleport).alias("score")
    )
    return initial.join(updated, "node")


def _build_transition_weights(edges: DataFrame) -> DataFrame:
    """Normalize edge weights per source and add zero-weight self-loops so no node is dropped."""
    valid_edges = edges.filter(col("target").isNotNull())
    outgoing = materialize(
        valid_edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    )
    probability = col("weight") / col("outgoing")
    nodes = (
        edges.select(explode(array("source", "target")).alias("source"))
        .dropna()
        .distinct()
    )
    self_loops = nodes.withColumns({"target": col("source"), "share": lit(0.0)})
    return self_loops.union(
        lookup_join(valid_edges, outgoing, ["source"]).select(
            "source", "target", probability
        )
    )


def _make_score_joiner(weights: DataFrame) -> Callable[[DataFrame], DataFrame]:
    if is_broadcastable(weights):
        return lambda scores: scores.join(broadcast(weights), "source")
    salt = build_salt(weights, ["source"])
    return lambda scores: salted_join(weights, scores, ["source"], salt, "inner")


def _materialize_scores(
    scores: DataFrame, cleanup: ExitStack
) -> tuple[DataFrame, dict[str, float]]:
    observation = Observation()
    observed = scores.observe(
        observation,
        count("*").alias("nodes"),
        total("score").alias("mass"),
        total(when(col("sink"), col("score"))).alias("sunk"),
        total(F.abs(col("score") - col("before"))).alias("change"),
    )
    return materialize(observed, cleanup), observation.get
