"""Top-k set similarity search using exact Jaccard similarity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from grandstand.operators.groups import fingerprint, top_per_group
from grandstand.operators.joins import is_broadcastable, lookup_join
from grandstand.operators.skew import get_shuffle_partitions
from grandstand.sources.workspace import materialize


def top_k_similar_sets(
    memberships: DataFrame, k: int, max_rare_freq: int = 256
) -> DataFrame:
    """Return the ``k`` most similar other sets for each set, among those it overlaps.

    ``memberships`` holds distinct, non-null rows of ``name`` (the set) and ``member``, and is read
    several times. The result has ``name``, ``place``, ``other``, ``shared`` and ``similarity``,
    with ties broken by the smallest ``other``.

    A rare member, one in at most ``max_rare_freq`` sets, is counted by pairing its sets directly,
    at a bounded cost per membership. A frequent (``wide``) member may be in every set, so its sets
    are never expanded into all pairs; see ``_add_frequent_member_overlaps``. The result does not
    depend on ``max_rare_freq``.
    """
    member_flags = memberships.groupBy("member").agg(
        (count("*") > max_rare_freq).alias("wide")
    )
    frequent_members = materialize(member_flags.filter("wide"))
    sizes = memberships.groupBy("name").agg(count("*").alias("size"))
    if frequent_members.isEmpty():
        pairs = _join_set_attributes(
            _count_rare_member_overlaps(memberships), materialize(sizes)
        )
    else:
        flagged = lookup_join(memberships, frequent_members, ["member"])
        rare_overlaps = _count_rare_member_overlaps(
            flagged.filter(col("wide").isNull())
        )
        pairs = _add_frequent_member_overlaps(
            rare_overlaps, flagged.filter("wide"), sizes, k
        )
    return _top_k_pairs(pairs, k)


def _jaccard_similarity(overlap: Column) -> Column:
    return overlap / (col("size") + col("other_size") - overlap)


def _top_k_pairs(pairs: DataFrame, k: int) -> DataFrame:
    similarity = _jaccard_similarity(col("shared")).alias("similarity")
    scored = pairs.select("name", "other", "shared", similarity)
    top_pairs = top_per_group(scored, ["name"], [desc("similarity"), asc("other")], k)
    return top_pairs.select("name", "place", "other", "shared", "similarity")


def _count_rare_member_overlaps(memberships: DataFrame) -> DataFrame:
    postings = memberships.groupBy("member").agg(
        sort_array(collect_list("name")).alias("names")
    )
    later_names = F.slice("names", col("at") + 2, size("names"))
    overlaps = (
        postings.select("names", posexplode("names").alias("at", "name"))
        .select("name", explode(later_names).alias("other"))
        .groupBy("name", "other")
        .agg(count("*").alias("shared"))
    )
    reversed_pair = struct(col("other").alias("name"), col("name").alias("other"))
    return overlaps.select(
        inline(array(struct("name", "other"), reversed_pair)), "shared"
    )


def _add_frequent_member_overlaps(
    rare_overlaps: DataFrame, frequent: DataFrame, sizes: DataFrame, k: int
) -> DataFrame:
    """Return the top-k candidate pairs with their full overlap, including frequent members.

    Rare-member overlaps give each set a threshold (``bar``), a lower bound on its k-th highest
    similarity. A pair is pruned if it would miss the threshold even when sharing all its frequent
    members. A set with too few frequent members to reach it needs no additional candidates.
    """
    threshold = col("bar")
    frequent_count = col("wide_size")
    signatures = frequent.groupBy("name").agg(
        fingerprint("member").alias("kind"), count("*").alias("wide_size")
    )
    sets = materialize(sizes.join(signatures, "name", "left").fillna({"wide_size": 0}))
    rare_overlaps = _join_set_attributes(materialize(rare_overlaps), sets)
    kth_pairs = _top_k_pairs(rare_overlaps, k).filter(col("place") == k)
    thresholds = materialize(kth_pairs.select("name", col("similarity").alias("bar")))

    def prune(df: DataFrame, upper_bound: Column) -> DataFrame:
        return (
            lookup_join(df, thresholds, ["name"])
            .fillna({"bar": 0.0})
            .filter(upper_bound >= threshold)
        )

    smallest_sets = materialize(
        top_per_group(sets.dropna(), ["kind"], _size_ordering(), k + 1)
    )
    representatives = smallest_sets.filter(col("place") == 1).select("name", "kind")
    members = materialize(
        lookup_join(frequent, representatives, ["name"], "inner").select(
            "kind", "member"
        )
    )
    max_overlap = col("shared") + least(frequent_count, "other_wide_size")
    candidates = prune(rare_overlaps, _jaccard_similarity(max_overlap)).select(
        "name", "other", "shared"
    )
    probe_sets = materialize(prune(sets.dropna(), frequent_count / col("size")))
    pairs = candidates.union(
        _find_frequent_member_candidates(probe_sets, members, smallest_sets, k)
    )
    pairs = pairs.groupBy("name", "other").agg(F.max("shared").alias("shared"))
    pairs = _join_set_attributes(materialize(pairs), sets)

    signature_pairs = materialize(
        pairs.select("kind", "other_kind").dropna().distinct()
    )
    right_members = members.withColumnRenamed("kind", "other_kind")
    left_members = lookup_join(signature_pairs, members, ["kind"], "inner")
    shared_members = lookup_join(
        left_members, right_members, ["other_kind", "member"], "left_semi"
    )
    signature_overlaps = materialize(
        shared_members.groupBy("kind", "other_kind").count()
    )
    with_counts = lookup_join(pairs, signature_overlaps, ["kind", "other_kind"])
    return with_counts.withColumn("shared", col("shared") + coalesce("count", lit(0)))


def _find_frequent_member_candidates(
    probe_sets: DataFrame, members: DataFrame, smallest_sets: DataFrame, k: int
) -> DataFrame:
    """Find sets that could rank in each probe set's top ``k`` through frequent members alone.

    Sets with the same frequent members share a signature (``kind``), and their overlap is counted
    between signatures instead of between sets. For equal overlap, smaller sets are more similar, so
    only the ``k + 1`` smallest can qualify. A signature pair is skipped if even its smallest sets,
    sharing every frequent member, would fall below the threshold.
    """
    signatures = probe_sets.groupBy("kind", "wide_size").agg(
        *(F.min(n).alias(n) for n in ("size", "bar"))
    )
    left_members = lookup_join(members, materialize(signatures), ["kind"], "inner")
    min_sizes = smallest_sets.filter(col("place") == 1).select(
        "kind", "wide_size", "size"
    )
    aliases = {name: f"other_{name}" for name in min_sizes.columns}
    right_members = lookup_join(members, min_sizes, ["kind"]).withColumnsRenamed(
        aliases
    )
    can_qualify = _jaccard_similarity(least("wide_size", "other_wide_size")) >= col(
        "bar"
    )
    partitioned = left_members.repartition(
        get_shuffle_partitions(left_members.sparkSession), "kind"
    )
    matches = lookup_join(
        partitioned, materialize(right_members), ["member"], "inner", can_qualify
    )
    signature_overlaps = matches.groupBy("kind", "other_kind").count()

    eligible = signature_overlaps.join(
        smallest_sets.withColumnRenamed("kind", "other_kind"), "other_kind"
    )
    candidates = top_per_group(
        eligible.drop("place"), ["kind", "count"], _size_ordering(), k + 1
    )
    candidates = materialize(candidates.select("kind", col("name").alias("other")))
    pairs = lookup_join(probe_sets, candidates, ["kind"], "inner")
    return pairs.filter(col("name") != col("other")).select("name", "other", lit(0))


def _size_ordering() -> list[Column]:
    return [asc("size"), asc("name")]


def _join_set_attributes(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    others = sets.toDF(
        *("other" if name == "name" else f"other_{name}" for name in sets.columns)
    )
    if is_broadcastable(sets):
        return pairs.join(broadcast(sets), "name").join(broadcast(others), "other")
    # Materialize the pairs so that each hot-key scan doesn't recompute the overlaps.
    return lookup_join(
        lookup_join(materialize(pairs), sets, ["name"]), others, ["other"]
    )
