"""Connected components of members that share items, directly or transitively."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnull,
    least,
    struct,
    when,
)

from grandstand.operators.groups import with_group_summary
from grandstand.operators.joins import lookup_join
from grandstand.sources.workspace import materialize


def build_shared_item_edges(memberships: DataFrame) -> DataFrame:
    """Build edges connecting members that share items in at least two different scopes.

    ``memberships`` holds distinct rows of ``member``, ``item`` and the item's ``scope``, and is
    read twice. The returned edges (``node``, ``neighbour``) are far fewer than the full set of such
    links but yield the same connected components.

    To avoid generating all pairs, each member is compared only with the item's minimum member. If
    all are linked to it, the item adds no further connectivity. Only the items left unresolved by
    this check go through cycle detection.
    """
    member = col("member")
    min_member = col("least")
    shared = materialize(
        with_group_summary(memberships, "item", "member").filter(col("size") > 1)
    )
    non_min_members = shared.filter(member != min_member)
    pairs = materialize(
        non_min_members.groupBy(member, min_member).agg(_spans_scopes())
    )
    links = pairs.filter("linked").select(
        member.alias("node"), min_member.alias("neighbour")
    )

    unlinked_pairs = pairs.filter(~col("linked"))
    unlinked = lookup_join(
        non_min_members, unlinked_pairs, ["member", "least"], "left_semi"
    )
    unresolved_items = materialize(unlinked.select("item", "size").distinct())
    # An item with only two members has already had its only pair compared.
    if unresolved_items.filter(col("size") > 2).isEmpty():
        return links
    remaining = lookup_join(
        shared, unresolved_items.select("item"), ["item"], "left_semi"
    )
    return links.unionByName(_links_from_cycles(remaining.drop("least")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the minimum node of its connected ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (SoCC 2014). Neither step increases the edge count, and the number of
    iterations is logarithmic in chain length. Components that have converged to stars are excluded
    from later iterations, so one long chain doesn't force them all to be reprocessed. Each
    iteration's intermediate tables are deleted once the next iteration's edges are materialized.
    """
    node = col("node")
    neighbour = col("neighbour")
    stars = []
    with ExitStack() as cleanup:
        edges = materialize(_orient_edges(edges, node, neighbour), cleanup)
        while not (
            non_star_nodes := materialize(_find_non_star_nodes(edges), cleanup)
        ).isEmpty():
            with cleanup.pop_all() as pass_cleanup:
                minimums = materialize(
                    _find_min_neighbours(edges, non_star_nodes), pass_cleanup
                )
                joined = lookup_join(edges, minimums, ["neighbour"])
                stars.append(materialize(joined.filter(isnull("least")).drop("least")))
                large_stars = joined.select(
                    "node", col("least").alias("neighbour")
                ).dropna()
                edges = materialize(_run_small_star(large_stars, pass_cleanup), cleanup)
        members = _symmetrize_edges(
            reduce(DataFrame.unionByName, stars, materialize(edges))
        )
    return members.select("node", least(node, neighbour).alias("component")).distinct()


def _spans_scopes() -> Column:
    return (F.min("scope") != F.max("scope")).alias("linked")


def _links_from_cycles(memberships: DataFrame) -> DataFrame:
    """Find links as 4-cycles in the member-item graph, each from its highest-degree vertex.

    Paths are followed only towards lower-degree vertices, so a high-degree item or member is never
    expanded into pairs (Chiba and Nishizeki, SIAM Journal on Computing, 1985).
    """
    sized = memberships.withColumnRenamed("size", "members")
    with_degrees = with_group_summary(sized, "member", "item").withColumnRenamed(
        "size", "items"
    )
    edges = materialize(with_degrees.drop("least"))
    member_ranks_higher = col("items") >= col("members")

    co_members = edges.select("item", struct("items", "member").alias("fellow"))
    from_members = (
        lookup_join(co_members, edges.filter(member_ranks_higher), ["item"], "inner")
        .filter(col("fellow") < struct("items", "member"))
        .groupBy(col("member").alias("node"), col("fellow.member").alias("neighbour"))
        .agg(_spans_scopes())
        .filter("linked")
        .drop("linked")
    )

    item_key = struct("members", "item", "scope")
    other_items = edges.select("member", item_key.alias("other"))
    item_pairs = (
        lookup_join(
            other_items, edges.filter(~member_ranks_higher), ["member"], "inner"
        )
        .filter((col("other") < item_key) & (col("other.scope") != col("scope")))
        .select("member", array("item", "other.item").alias("pair"))
    )
    from_items = with_group_summary(item_pairs, "pair", "member").select(
        col("member").alias("node"), col("least").alias("neighbour")
    )
    return from_members.unionByName(from_items.filter(col("node") != col("neighbour")))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(
        col("neighbour").alias("node"), col("node").alias("neighbour")
    )
    return edges.select(inline(array(struct("node", "neighbour"), reversed_edge)))


def _orient_edges(df: DataFrame, left: Column, right: Column) -> DataFrame:
    """Return distinct edges directed from the larger to the smaller node, without self-loops."""
    endpoints = greatest(left, right).alias("node"), least(left, right).alias(
        "neighbour"
    )
    return df.filter(left != right).select(*endpoints).distinct()


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Find nodes of degree > 1 with a smaller minimum neighbour (``least``). A star has none."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return node_stats.filter((col("least") < col("node")) & (col("degree") > 1)).drop(
        "degree"
    )


def _find_min_neighbours(edges: DataFrame, non_star_nodes: DataFrame) -> DataFrame:
    """Find the closed-neighbourhood minimum of each lower edge endpoint in a non-star component."""
    non_star_edges = lookup_join(edges, non_star_nodes, ["node"], "left_semi")
    candidates = non_star_edges.select(
        "neighbour", col("neighbour").alias("least")
    ).union(non_star_nodes)
    return candidates.groupBy("neighbour").agg(F.min("least").alias("least"))


def _run_small_star(edges: DataFrame, cleanup: ExitStack) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbour = col("neighbour")
    min_neighbour = col("least")
    minimums = materialize(
        edges.groupBy("node").agg(F.min(neighbour).alias("least")), cleanup
    )
    source = when(neighbour == min_neighbour, col("node")).otherwise(neighbour)
    return _orient_edges(
        lookup_join(edges, minimums, ["node"], "inner"), source, min_neighbour
    )
