"""Find near-duplicate embeddings using E8 lattice LSH and cosine similarity verification."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from grandstand.functions.columns import column
from grandstand.llm.batches import Batches, to_list_array, map_slices
from grandstand.llm.lattice import LatticeTables, meet, plan_tables, probes_home_cell
from grandstand.llm.steps import process_in_steps
from grandstand.llm.vectors import (
    TILE_ROWS,
    compare_in_tiles,
    is_valid_vector,
    to_matrix,
    estimate_row_bytes,
    normalize_rows,
)
from grandstand.operators.components import connected_components
from grandstand.operators.joins import lookup_join
from grandstand.sources.workspace import materialize

_QUERY_BATCH_SIZE = 128
# Lattices processed per batch; probe selection needs 240 values per lattice and vector.
_LATTICE_BATCH_SIZE = 8192
# Only this many of the largest cells are searched for cliques. The rest are verified pairwise.
_MAX_PIVOTS = 256


def group_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    probes: int = 3,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return one row per vector with its integer ID, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if one probes the other's cell in any hash table and their cosine
    similarity, in double precision, is at least ``threshold``. A pair exactly at the threshold is
    found with probability ``recall``. ``component_id`` is the minimum ID in the connected
    component, and the vector with that ID is flagged as ``kept``.

    Exact duplicates are hashed once, and the dense core of a large cell is counted as a clique
    instead of being compared pairwise. Pairs are never shuffled: each task emits only link counts
    and a spanning forest. Hash tables go through ``process_in_steps`` to bound disk usage.

    A row has no links if its ID is null or its vector is null, zero or has a null or non-finite
    element. Shorter vectors are zero-padded. Rows with the same ID are all returned and share a
    component. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    id_col = column(vec_id).cast("long")
    vector_col = column(vector)
    valid_vector = when(id_col.isNotNull() & is_valid_vector(vector_col), vector_col)
    vectors = embeddings.select(id_col.alias("id"), valid_vector.alias("vector"))
    distinct_vectors = (
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("id").alias("first"), count("*").alias("copies"))
    )
    nodes = materialize(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )
    n_nodes, n_dims = nodes.select(count("*"), F.max(size("vector"))).first()
    tables = plan_tables(n_nodes, n_dims or 1, threshold, recall, probes, seed)

    def find_links(probe_rows: DataFrame) -> DataFrame:
        verify = partial(_verify, tables, threshold)
        schema = "node long, links long, first long, neighbour long"
        return compare_in_tiles(
            probe_rows, ["cell", "table", "clique"], verify, schema, tile_rows
        )

    hashed = _with_cliques(
        _with_cells(nodes, tables), tables, threshold, tile_rows // 8
    )
    table_bytes = n_nodes * (probes + 2) * estimate_row_bytes(n_dims or 1)
    links = process_in_steps(
        _explode_probes(hashed, tables),
        "table",
        len(tables.shifts),
        table_bytes,
        find_links,
    )
    members = lookup_join(
        vectors, materialize(_summarize_links(hashed, links)), ["vector"]
    )
    members = materialize(members.drop("vector"))
    edges = links.select("first", "neighbour").union(members.select("id", "first"))
    components = materialize(connected_components(edges.toDF("node", "neighbour")))
    component = coalesce("component", "id")
    return lookup_join(
        members, components.withColumnRenamed("node", "id"), ["id"]
    ).select(
        col("id").alias(vec_id),
        coalesce("n_links", lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _compute_cells(tables: LatticeTables, unit_vectors: np.ndarray) -> np.ndarray:
    batch_size = max(1, _LATTICE_BATCH_SIZE * 8 // tables.shifts.size)
    batches = [
        unit_vectors[start : start + batch_size]
        for start in range(0, len(unit_vectors), batch_size)
    ]
    return np.concatenate([tables.cells(batch) for batch in batches])


def _to_unit_vectors(tables: LatticeTables, vectors: pa.ListArray) -> np.ndarray:
    return normalize_rows(to_matrix(vectors, len(tables.projection)))


def _with_cells(nodes: DataFrame, tables: LatticeTables) -> DataFrame:
    """Add ``cells``: for each hash table, the vector's home cell followed by all cells it probes."""

    def hash_vectors(vectors: pa.Array) -> pa.Array:
        probe_cells = _compute_cells(tables, _to_unit_vectors(tables, vectors))
        all_cells = np.concatenate([probe_cells[..., :1], probe_cells], axis=-1)
        return to_list_array(
            all_cells.ravel(), np.full(len(all_cells), all_cells[0].size)
        )

    return materialize(
        nodes.withColumn(
            "cells", map_slices(col("vector"), hash_vectors, "array<long>")
        )
    )


def _with_cliques(
    hashed: DataFrame, tables: LatticeTables, threshold: float, size_threshold: int
) -> DataFrame:
    """Add ``clique``: the 1-based index of the first pivot within half the threshold angle, else 0.

    A pivot is one vector from a cell with more than ``size_threshold`` vectors. By the triangle
    inequality, any two vectors in the same clique meet the similarity threshold.
    """
    home_cells = hashed.groupBy(col("cells")[0].alias("cell")).agg(
        count("*").alias("size"), min_by("vector", xxhash64("vector")).alias("pivot")
    )
    largest_cells = (
        home_cells.filter(col("size") > size_threshold)
        .orderBy(desc("size"), "cell")
        .limit(_MAX_PIVOTS)
    )
    pivots = _to_unit_vectors(tables, largest_cells.toArrow()["pivot"].combine_chunks())
    half_angle_cosine = np.sqrt((1 + threshold) / 2) + 1e-9

    def assign_cliques(vectors: pa.Array) -> pa.Array:
        is_near_pivot = (
            _to_unit_vectors(tables, vectors) @ pivots.T >= half_angle_cosine
        )
        return pa.array(np.pad(is_near_pivot, [(0, 0), (1, 0)]).argmax(axis=1))

    return materialize(
        hashed.withColumn("clique", map_slices(col("vector"), assign_cliques, "long"))
    )


def _explode_probes(hashed: DataFrame, tables: LatticeTables) -> DataFrame:
    """Explode each vector into a member row per home cell and a query row per probed cell.

    Each cell is partitioned by ``clique``. A query is replicated to partition 0 (no clique) and to
    the partition of every clique except its own.
    """
    slot = col("slot")
    slots_per_table = tables.probes + 2
    is_query = col("asks")
    clique = col("clique")
    exploded = hashed.select("*", posexplode("cells").alias("slot", "cell"))
    probe_cols = {
        "table": floor(slot / slots_per_table),
        "asks": slot % slots_per_table > 0,
    }
    probe_rows = exploded.withColumns(probe_cols).drop("cells", "slot")
    members_by_cell = probe_rows.filter(~is_query & (clique > 0)).groupBy(
        "cell", "table"
    )
    cell_cliques = materialize(
        members_by_cell.agg(collect_set(clique).alias("present"))
    )
    other_cliques = coalesce(array_except("present", array(clique)), array())
    target_cliques = when(is_query, concat(array(lit(0)), other_cliques)).otherwise(
        array(clique)
    )
    replicated = lookup_join(probe_rows, cell_cliques, ["cell", "table"]).withColumn(
        "clique", explode(target_cliques)
    )
    return replicated.drop("present")


def _summarize_links(hashed: DataFrame, links: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``first`` for each linked ``vector``.

    ``first`` is the minimum ID in the vector's clique, or among its duplicates if it has no clique.
    """
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    cliques = hashed.filter(col("clique") > 0).groupBy("clique")
    clique_stats = cliques.agg(
        F.sum("copies").alias("size"), F.min("first").alias("leader")
    )
    # Safe to broadcast: there is at most one clique per pivot.
    node_stats = hashed.join(degrees, "node", "left").join(
        broadcast(clique_stats), "clique", "left"
    )
    n_links = coalesce("links", lit(0)) + coalesce("size", "copies") - 1
    min_id = coalesce("leader", "first").alias("first")
    return node_stats.filter(n_links > 0).select(
        "vector", min_id, n_links.alias("n_links")
    )


def _verify(
    tables: LatticeTables,
    threshold: float,
    askers: pa.RecordBatch,
    members: pa.RecordBatch,
) -> Batches:
    """Compare query vectors (``askers``) with cell members by cosine similarity.

    Yield each linked vector's link count and root ID, counting only pairs assigned to this tile.
    """
    tile = pa.concat_batches([askers, members])
    unit_vectors = _to_unit_vectors(tables, tile["vector"])
    nodes = tile["node"].to_numpy()
    cells = None
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for start in range(0, len(askers), _QUERY_BATCH_SIZE):
        cosines = (
            unit_vectors[start : min(start + _QUERY_BATCH_SIZE, len(askers))]
            @ unit_vectors[len(askers) :].T
        )
        query_idx, member_idx = np.nonzero(cosines >= threshold)
        pairs = np.array([query_idx + start, member_idx + len(askers)])
        pairs = pairs[:, nodes[pairs[0]] != nodes[pairs[1]]]
        if pairs.size:
            cells = _compute_cells(tables, unit_vectors) if cells is None else cells
            pairs = _deduplicate_pairs(pairs, nodes, cells, tile["table"][0].as_py())
            np.add.at(link_counts, pairs, tile["copies"].to_numpy()[pairs[::-1]])
            roots = _union_pairs(roots, pairs)
    if len(linked_idx := np.flatnonzero(link_counts)):
        min_ids = tile["first"].to_numpy()
        columns = [
            nodes[linked_idx],
            link_counts[linked_idx],
            min_ids[linked_idx],
            min_ids[roots[linked_idx]],
        ]
        yield pa.record_batch(columns, ["node", "links", "first", "neighbour"])


def _deduplicate_pairs(
    pairs: np.ndarray, nodes: np.ndarray, cells: np.ndarray, table: int
) -> np.ndarray:
    """Drop pairs found in earlier tables; for mutual probes, keep the query with the lower node ID."""
    for earlier_table in range(table):
        pairs = pairs[
            :, ~meet(cells[pairs[0], earlier_table], cells[pairs[1], earlier_table])
        ]
    query_idx, member_idx = pairs
    is_mutual = probes_home_cell(cells[member_idx, table], cells[query_idx, table])
    return pairs[:, ~is_mutual | (nodes[query_idx] < nodes[member_idx])]


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Merge the pairs in a union-find forest and return each row's root."""
    while ((pair_roots := roots[pairs])[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
