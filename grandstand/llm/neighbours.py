"""Approximate maximum inner product search using windows along shifted Hilbert curves.

Vectors and queries are range-partitioned by their key on each curve. Each query is compared with
the vectors in a window around its position, then the candidates are merged and ranked exactly. An
extra coordinate first reduces inner products to distances (Bachrach et al., RecSys 2014).
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from grandstand.functions.columns import column
from grandstand.llm.batches import (
    Batches,
    to_list_array,
    map_slices,
    places,
    iter_slices,
)
from grandstand.llm.hilbert import fit_curves
from grandstand.llm.steps import process_in_steps
from grandstand.llm.vectors import (
    TILE_ROWS,
    compare_in_tiles,
    is_valid_vector,
    to_matrix,
    estimate_row_bytes,
    normalize_rows,
)
from grandstand.operators.groups import top_per_group, with_running_total
from grandstand.sources.workspace import materialize

_QUERY_BATCH_SIZE = 128
# Batch size for computing curve keys, measured as vector bytes times the number of curves.
_KEYED_BYTES = 2**24
_CANDIDATES_SCHEMA = "query_id long, node long, score double"


class SearchResult(NamedTuple):
    """The ``neighbours``, the ``curves`` and ``window`` used, and their recall on the sample."""

    neighbours: DataFrame
    curves: int
    window: int
    sampled_recall: float


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.95,
    curves: int = 16,
    window: int | None = None,
    queries_per_entry: int = 1000,
    sample_rows: int = 512,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> SearchResult:
    """Find each query's approximate top ``k``, as ``query_id``, ``rank``, vector ID and ``score``.

    The score is the inner product of the original vectors in double precision. Ties go to the
    smaller ID, and a query never matches the vector with its own ID.

    Every vector is indexed; a sample of ``sample_rows`` is only used to centre the curves. ``window``
    is the number of vectors scanned on either side of a query on each curve. It defaults to the
    smallest that reaches ``recall`` on ``sample_rows`` queries, measured against brute-force search.
    Clustered data therefore gets narrow windows, and unclustered data gets wide ones.

    More curves reach the target recall with fewer comparisons, but each costs a shuffle of the
    vectors. The curve count is quadrupled while a vector would be compared with more than
    ``queries_per_entry`` queries per curve, as long as doing so reduces total comparisons.

    Rows are dropped if they lack an integer ID, or if their vector is null, zero or has a null or
    non-finite element. Rows are deduplicated by ID, keeping the greatest vector. Shorter vectors
    are zero-padded. Other columns are ignored.
    """
    combined = _prepare_vectors(vectors, vec_id, vector, False).union(
        _prepare_vectors(queries, vec_id, vector, True)
    )
    deduplicated = materialize(
        combined.groupBy("node", "asks").agg(F.max("vector").alias("vector"))
    )
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    max_norm = F.max(when(~col("asks"), norm))
    width, radius, n_queries, n_vectors = deduplicated.select(
        F.max(size("vector")), max_norm, count_if("asks"), count_if(~col("asks"))
    ).first()
    space = _VectorSpace(width or 1, radius or 1.0)

    def build_index(curves: int) -> _CurveIndex:
        indexed_df = materialize(
            _with_curve_positions(deduplicated, space, curves, sample_rows, seed)
        )
        min_windows = _min_windows_for_exact_neighbours(
            indexed_df, space, k, sample_rows, seed
        )
        required_window = max(
            k + 1, int(np.quantile(min_windows, recall, method="higher"))
        )
        return _CurveIndex(indexed_df, curves, window or required_window, min_windows)

    index = build_index(curves)
    max_window = window or max(
        4 * (k + 1), queries_per_entry * n_vectors // max(2 * n_queries, 1)
    )
    while (
        index.window > max_window
        and 4 * (next_index := build_index(4 * index.curves)).window < index.window
    ):
        index = next_index

    def search_step(windows: DataFrame) -> DataFrame:
        search_tile = partial(_search_windows, space, k, index.window)
        candidates = compare_in_tiles(
            windows, ["range", "curve"], search_tile, _CANDIDATES_SCHEMA, tile_rows
        )
        return _rank_neighbours(candidates, k)

    windows = _assign_ranges(index.placed, index.window, tile_rows)
    rows_per_curve = n_vectors + n_queries * (2 * index.window // tile_rows + 2)
    candidates = process_in_steps(
        windows,
        "curve",
        index.curves,
        rows_per_curve * estimate_row_bytes(space.width),
        search_step,
    )
    neighbours = _rank_neighbours(candidates, k).select(
        "query_id", "rank", col("node").alias(vec_id), "score"
    )
    sampled_recall = float(np.mean(index.gaps <= index.window))
    return SearchResult(neighbours, index.curves, index.window, sampled_recall)


class _CurveIndex(NamedTuple):
    """Rows with their curve positions, and the minimum window for each sampled exact neighbour."""

    placed: DataFrame
    curves: int
    window: int
    gaps: np.ndarray


class _VectorSpace(NamedTuple):
    """The maximum dimension of any vector, and the maximum L2 norm of the corpus vectors."""

    width: int
    radius: float

    def lifted(self, vectors: pa.ListArray, query_mask: pa.Array) -> np.ndarray:
        """Map vectors onto a unit sphere, where a larger inner product means a shorter distance."""
        matrix = to_matrix(vectors, self.width)
        is_query = query_mask.to_numpy(zero_copy_only=False)[:, None]
        scaled = np.where(is_query, normalize_rows(matrix), matrix / self.radius)
        extra_coordinate = np.sqrt(
            (1 - np.square(scaled).sum(axis=1, keepdims=True)).clip(0)
        )
        return np.hstack([scaled, extra_coordinate])


def _prepare_vectors(
    df: DataFrame, vec_id: str, vector: str, is_query: bool
) -> DataFrame:
    rows = df.select(
        column(vec_id).cast("long").alias("node"), column(vector).alias("vector")
    )
    return (
        rows.dropna()
        .filter(is_valid_vector(col("vector")))
        .withColumn("asks", lit(is_query))
    )


def _rank_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Return each query's distinct top ``k``. Duplicates across curves share a score and rank."""
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "node")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k).distinct()


def _collect_sample(df: DataFrame, sample_rows: int, seed: int) -> pa.RecordBatch:
    table = df.orderBy(xxhash64(lit(seed), "node")).limit(sample_rows).toArrow()
    return pa.record_batch(
        [values.combine_chunks() for values in table.columns], table.column_names
    )


def _with_curve_positions(
    df: DataFrame, space: _VectorSpace, n_curves: int, sample_rows: int, seed: int
) -> DataFrame:
    """Add ``places``: the number of corpus vectors up to and including this row on each curve."""
    sample = _collect_sample(df.filter(~col("asks")), sample_rows, seed)
    points = space.lifted(sample["vector"], sample["asks"])
    curves = fit_curves(
        points if len(points) else np.zeros((1, space.width + 1)), n_curves, seed
    )

    def compute_keys(batch: pa.StructArray) -> pa.Array:
        points = space.lifted(*batch.flatten())
        return to_list_array(curves.keys(points).ravel(), np.full(len(batch), n_curves))

    slice_bytes = _KEYED_BYTES // n_curves
    curve_keys = posexplode(
        map_slices(struct("vector", "asks"), compute_keys, "array<long>", slice_bytes)
    )
    # IDs split runs of equal keys. Queries sort first, next to the small IDs that win ties.
    sort_key = struct("key", (~col("asks")).cast("int").alias("counts"), "node")
    entries = df.select("node", "asks", curve_keys.alias("curve", "key"))
    partitioned = entries.select("curve", sort_key.alias("order")).repartitionByRange(
        "curve", "order"
    )
    materialized = materialize(
        partitioned.select("*", "order.counts", spark_partition_id().alias("range"))
    )
    running_counts = with_running_total(
        materialized, ["curve"], "order", col("range"), "counts"
    )
    positions = running_counts.groupBy(
        "order.node", (col("order.counts") == 0).alias("asks")
    ).agg(
        sort_array(collect_list(struct("curve", "running")))["running"].alias("places")
    )
    return df.join(positions, ["node", "asks"])


def _min_windows(
    query_positions: np.ndarray, vector_positions: np.ndarray
) -> np.ndarray:
    """Return the smallest window around each query position that contains the vector position."""
    offsets = vector_positions - query_positions
    return np.where(offsets > 0, offsets, 1 - offsets)


def _min_windows_for_exact_neighbours(
    indexed_df: DataFrame, space: _VectorSpace, k: int, sample_rows: int, seed: int
) -> np.ndarray:
    """Return the smallest window that finds each exact neighbour of the sampled queries."""
    query_sample = _collect_sample(indexed_df.filter("asks"), sample_rows, seed)

    def search_brute_force(batches: Batches) -> Batches:
        for members in (
            chunk for batch in batches for chunk in iter_slices(batch, 2**21)
        ):
            for query_indices, member_indices, candidates in _select_top_k(
                space, k, query_sample, members
            ):
                position_arrays = query_sample["places"].take(query_indices), members[
                    "places"
                ].take(member_indices)
                min_windows = _min_windows(
                    *(positions.flatten().to_numpy() for positions in position_arrays)
                )
                yield candidates.append_column(
                    "gap",
                    pa.array(min_windows.reshape(len(candidates), -1).min(axis=1)),
                )

    candidates = indexed_df.filter(~col("asks")).mapInArrow(
        search_brute_force, f"{_CANDIDATES_SCHEMA}, gap long"
    )
    exact_neighbours = top_per_group(
        candidates, ["query_id"], [desc("score"), col("node")], k
    )
    min_windows = exact_neighbours.select("gap").toArrow()["gap"].to_numpy()
    return min_windows if len(min_windows) else np.ones(1)


def _assign_ranges(indexed_df: DataFrame, window: int, range_rows: int) -> DataFrame:
    """Assign each vector one ``range`` per curve, and each query every range its window overlaps."""
    position, is_query = col("place"), col("asks")
    first = when(is_query, greatest(position - window + 1, lit(0))).otherwise(position)
    last = when(is_query, position + window).otherwise(position)
    ranges = sequence(floor(first / range_rows), floor(last / range_rows))
    exploded = indexed_df.select(
        "node", "asks", "vector", posexplode("places").alias("curve", "place")
    )
    return exploded.withColumn("range", explode(ranges))


def _search_windows(
    space: _VectorSpace,
    k: int,
    window: int,
    askers: pa.RecordBatch,
    members: pa.RecordBatch,
) -> Batches:
    """Search each batch of adjacent queries with one matrix product over their merged windows."""
    askers, members = askers.sort_by("place"), members.sort_by("place")
    member_positions = members["place"].to_numpy()
    for start in range(0, len(askers), _QUERY_BATCH_SIZE):
        query_batch = askers.slice(start, _QUERY_BATCH_SIZE)
        query_positions = query_batch["place"].to_numpy()
        low, high = np.searchsorted(
            member_positions,
            [query_positions[0] - window, query_positions[-1] + window],
            "right",
        )
        in_window = (
            _min_windows(query_positions[:, None], member_positions[low:high]) <= window
        )
        yield from (
            candidates
            for *_, candidates in _select_top_k(
                space, k, query_batch, members[low:high], in_window
            )
        )


def _select_top_k(
    space: _VectorSpace,
    k: int,
    askers: pa.RecordBatch,
    members: pa.RecordBatch,
    allowed: np.ndarray | bool = True,
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Yield each query's top ``k`` allowed members as both row indices plus their IDs and score.

    A matrix product shortlists candidates, with a tolerance for rounding error. These are rescored
    one dimension at a time, so that a pair gets an identical score in every task.
    """
    member_matrix = to_matrix(members["vector"], space.width)
    member_ids = members["node"].to_numpy()
    allowed = allowed & (askers["node"].to_numpy()[:, None] != member_ids)
    for start in range(0, len(askers) if len(members) else 0, _QUERY_BATCH_SIZE):
        query_matrix = to_matrix(
            askers["vector"].slice(start, _QUERY_BATCH_SIZE), space.width
        )
        batch_mask = allowed[start : start + len(query_matrix)]
        approx_scores = np.where(batch_mask, query_matrix @ member_matrix.T, -np.inf)
        threshold = np.partition(approx_scores, -min(k, len(member_ids)), axis=1)[
            :, -min(k, len(member_ids))
        ]
        tolerance = (
            1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(member_matrix).max()
        )
        query_indices, member_indices = np.nonzero(
            batch_mask & (approx_scores >= (threshold - tolerance)[:, None])
        )
        scores = sum(
            query_matrix[query_indices, dim] * member_matrix[member_indices, dim]
            for dim in range(space.width)
        )
        top_k = np.lexsort((member_ids[member_indices], -scores, query_indices))[
            places(np.bincount(query_indices)) < k
        ]
        if len(top_k):
            query_indices, member_indices = (
                query_indices[top_k] + start,
                member_indices[top_k],
            )
            columns = [
                askers["node"].take(query_indices),
                member_ids[member_indices],
                scores[top_k],
            ]
            yield query_indices, member_indices, pa.record_batch(
                columns, ["query_id", "node", "score"]
            )
