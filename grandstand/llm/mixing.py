"""Mix sources to target weights with capped water-filling, using only DataFrame operations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from grandstand.functions.columns import column, total
from grandstand.llm.columns import array_literal, null_to_empty, packed, unpack_columns
from grandstand.operators.groups import with_rank, with_running_total
from grandstand.operators.joins import lookup_join
from grandstand.operators.skew import get_shuffle_partitions
from grandstand.sources.workspace import materialize

WORD = r"[^\x20\x09-\x0D]+"


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, nulls last."""
    sources = docs.select(column(source).alias("source")).distinct()
    ranked = with_rank(sources, struct(isnull("source"), "source"))
    weight = array_literal(pattern, "double")[(col("rank") - 1) % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Compute each document's repeat count in a mix of ``budget`` words (default: the corpus size).

    The budget is allocated according to ``weights``, a table of ``source`` and ``weight``. Each
    source is capped at ``max_epochs`` epochs, and its excess is redistributed to the others by
    weight. A source contributes as many full epochs as its target allows. The remainder is sampled
    from a seeded shuffle of its documents, cut off at the point nearest the target, so a source
    misses its target by at most half a document.

    Adds or replaces the document's ``size`` in words, its source's ``source_size`` and
    ``target``, its ``repeats``, and ``taken``, which is ``size * repeats``.

    A null text has size 0, and a null source is treated as its own source. Sources without a
    positive weight get no budget. Rows with the same ID and text all count and are sampled together,
    like one larger document. If all sources reach their cap, the mix stays below the budget. The
    result does not depend on the input partitioning.
    """
    size = col("size")
    sample_key = col("draw")
    full_epochs = col("whole")
    sized_docs = packed(
        docs,
        origin=_null_safe_source_key(column(source)),
        size=regexp_count(null_to_empty(text), lit(WORD)).cast("long"),
        draw=shiftrightunsigned(xxhash64(lit(seed), column(doc_id), column(text)), 1),
    )
    sampling_units = materialize(
        sized_docs.groupBy("origin", "draw").agg(F.sum(size).alias("size"))
    )
    quotas = materialize(_compute_quotas(sampling_units, weights, budget, max_epochs))
    docs_with_quotas = lookup_join(
        sized_docs,
        materialize(_with_sampling_cutoff(quotas, sampling_units)),
        ["origin"],
    )
    repeats = when(sample_key <= col("last_draw"), full_epochs + 1).otherwise(
        full_epochs
    )
    return unpack_columns(
        docs_with_quotas,
        size=size,
        source_size=col("source_size"),
        target=col("target"),
        taken=size * repeats,
        repeats=repeats.cast("int"),
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Explode each plan row into ``repeats`` rows, adding a 1-based ``epoch``."""
    epochs = explode(sequence(lit(1), "repeats"))
    return plan.filter(col("repeats") > 0).withColumn("epoch", epochs)


def _null_safe_source_key(source: Column) -> Column:
    """Wrap the source in a struct to form a null-safe join key."""
    return struct(source.alias("source"))


def _compute_quotas(
    sampling_units: DataFrame, weights: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target``, full epochs (``whole``) and remaining words (``rest``)."""
    source_size = col("source_size")
    weight = col("weight")
    target = col("target")
    source_sizes = sampling_units.groupBy("origin").agg(
        F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(
        _null_safe_source_key(col("source")).alias("origin")
    ).agg(F.max(weight.cast("double")).alias("weight"))
    sources = materialize(
        source_sizes.join(source_weights, "origin", "left").withColumn(
            "weight", greatest(weight, lit(0.0))
        )
    )
    if budget is None:
        budget = sources.select(total(source_size)).first()[0]
    capacity = source_size * max_epochs
    level = _solve_water_filling(sources, capacity, budget)
    full_epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    allocations = sources.withColumn("target", least(capacity, weight * level))
    return allocations.withColumns(
        {"whole": full_epochs, "rest": target - full_epochs * source_size}
    )


def _solve_water_filling(sources: DataFrame, capacity: Column, budget: float) -> float:
    """Return the words per unit of weight that fill the budget, subject to source capacities.

    Each iteration caps the sources at capacity and splits the remaining budget among the others.
    """
    level, previous_n_capped = 0.0, None
    while True:
        is_capped = capacity <= col("weight") * level
        n_capped, capped_words, uncapped_weight = sources.select(
            count_if(is_capped),
            total(when(is_capped, capacity)),
            total(when(~is_capped, col("weight"))),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return level
        level = max(level, (budget - capped_words) / uncapped_weight)
        previous_n_capped = n_capped


def _with_sampling_cutoff(quotas: DataFrame, sampling_units: DataFrame) -> DataFrame:
    """Add ``last_draw``, the largest sample key included in each source's fractional epoch.

    Sample keys are uniform, so equal-width ranges split even the largest source into even buckets.
    """
    bucket = floor(
        col("draw") / 2.0**63 * get_shuffle_partitions(sampling_units.sparkSession)
    )
    running_totals = with_running_total(
        sampling_units, ["origin"], "draw", bucket, "size"
    )
    within_quota = lookup_join(
        running_totals, quotas.select("origin", "rest"), ["origin"]
    ).filter(col("running") - col("size") / 2 < col("rest"))
    cutoffs = within_quota.groupBy("origin").agg(F.max("draw").alias("last_draw"))
    return quotas.join(cutoffs, "origin", "left")
