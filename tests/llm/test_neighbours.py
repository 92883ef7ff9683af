"""Tests for Hilbert curve ordering, and for nearest-neighbour search against brute force."""

from itertools import product

import numpy as np
import pytest

from grandstand.llm import jobs
from grandstand.llm.hilbert import hilbert_keys
from grandstand.llm.neighbours import nearest_neighbours
from grandstand.llm.steps import SHUFFLE_SETTING
from grandstand.llm.tables import read_corpus_table
from tests.comparing import assert_same_rows
from tests.llm import samples


def reference_neighbours(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-float(np.dot(vectors[query_id], v)), n)
            for n, v in vectors.items()
            if n != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def recall(actual, expected):
    actual, expected = (
        {(row[0], row[2]) for row in rows} for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    return len(actual & expected) / len(expected)


def search_neighbours(spark, vectors, query_ids, k, **kwargs):
    df = samples.embeddings(spark, vectors.items())
    return nearest_neighbours(
        df, df.filter(df.vec_id.isin(list(query_ids))), k, **kwargs
    )


@pytest.mark.parametrize("axes, bits", [(2, 4), (3, 3), (8, 2)])
def test_consecutive_hilbert_keys_map_to_adjacent_cells(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert (np.sort(keys) == np.arange(len(cells))).all()
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_job_meets_recall_target_with_exact_scores(spark, corpus_dir):
    rows = read_corpus_table(spark, corpus_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    actual = sorted(jobs.embedding_neighbours(spark, corpus_dir).collect())
    assert (
        recall(
            actual,
            reference_neighbours(vectors, [n for n in vectors if n % 20 == 0], 20),
        )
        >= 0.9
    )
    assert all(r.score == sum(vectors[r.query_id] * vectors[r.vec_id]) for r in actual)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_small_window_suffices_for_clustered_vectors_with_varying_norms(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(200, 48))[rng.integers(200, size=6000)]
    points = (points + 0.1 * rng.normal(size=points.shape)) * rng.uniform(
        0.9, 1.1, (6000, 1)
    )
    vectors = dict(enumerate(points))
    query_ids = range(0, 6000, 50)
    result = search_neighbours(
        spark, vectors, query_ids, 10, sample_rows=64, tile_rows=500
    )
    assert result.window < 100 and result.sampled_recall >= 0.95
    assert (
        recall(
            result.neighbours.collect(), reference_neighbours(vectors, query_ids, 10)
        )
        >= 0.9
    )


def test_trades_window_size_for_more_curves_to_reduce_comparisons(spark):
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(3000, 32))))
    query_ids = range(0, 3000, 20)
    wide = search_neighbours(spark, vectors, query_ids, 5, curves=8)
    narrow = search_neighbours(
        spark, vectors, query_ids, 5, curves=8, queries_per_entry=10
    )
    assert (wide.curves, narrow.curves) == (8, 32)
    assert narrow.curves * narrow.window < 0.8 * wide.curves * wide.window
    assert (
        recall(narrow.neighbours.collect(), reference_neighbours(vectors, query_ids, 5))
        >= 0.9
    )


def test_one_curve_per_batch_matches_single_pass(spark, setting, written_plans):
    vectors = dict(enumerate(np.random.default_rng(6).normal(size=(300, 8))))
    single_pass = search_neighbours(
        spark, vectors, range(30), 5, curves=3, window=10
    ).neighbours.collect()
    with setting(SHUFFLE_SETTING, 1):
        batched = search_neighbours(
            spark, vectors, range(30), 5, curves=3, window=10
        ).neighbours.collect()
    assert_same_rows(batched, single_pass)
    assert sum("compare_tiles" in plan for plan in written_plans) == 1 + 3


def test_full_window_matches_brute_force_across_tiles(spark, no_broadcasts):
    vectors = dict(enumerate(np.random.default_rng(4).integers(1, 4, (120, 3)) * 1.0))
    result = search_neighbours(
        spark, vectors, vectors, 7, curves=2, window=120, tile_rows=16
    )
    assert_same_rows(
        result.neighbours.collect(), reference_neighbours(vectors, vectors, 7)
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = {vec_id: np.array([0.1, 0.7, 0.3]) for vec_id in range(900)}
    result = search_neighbours(spark, vectors, [1, 450, 899], 3, tile_rows=64)
    assert result.window == 4
    assert_same_rows(
        result.neighbours.collect(), reference_neighbours(vectors, [1, 450, 899], 3)
    )


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [3.0]),
        (3, [-1.0, 0.0, 5.0]),
        (None, [9.0, 9.0]),
    ]
    df = samples.embeddings(spark, rows + list(enumerate(samples.INVALID_VECTORS, 100)))
    df = samples.with_colliding_columns(df, "rank", "score")
    actual = nearest_neighbours(
        df, df.filter("vec_id NOT IN (2, 3)")
    ).neighbours.collect()
    assert_same_rows(actual, [(1, 1, 2, 3.0), (1, 2, 3, -1.0)])


@pytest.mark.parametrize("vectors, queries", [(0, 0), (1, 0), (0, 1)])
def test_empty_vectors_or_queries_return_no_rows(spark, vectors, queries):
    df = samples.embeddings(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(df.limit(vectors), df.limit(queries)).neighbours.collect()
        == []
    )
