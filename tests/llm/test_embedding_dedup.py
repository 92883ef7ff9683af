"""Tests for lattice decoding, and for deduplication against all-pairs cosine similarity."""

import numpy as np
import pytest

from grandstand.llm import embedding_dedup, jobs
from grandstand.llm.embedding_dedup import group_embeddings
from grandstand.llm.lattice import ROOTS, meet, nearest_points, plan_tables
from grandstand.llm.steps import SHUFFLE_SETTING
from grandstand.llm.tables import read_corpus_table
from grandstand.llm.vectors import normalize_rows
from tests.comparing import assert_same_rows
from tests.llm import samples
from tests.plain import components


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    noise = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * noise


def reference_groups(ids, vectors):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9) & ~np.eye(
        len(ids), dtype=bool
    )
    component_ids = components(
        [(ids[a], ids[b]) for a, b in zip(*np.nonzero(adjacency))]
    )
    return [
        (n, int(degree), component_ids.get(n, n), component_ids.get(n, n) == n)
        for n, degree in zip(ids, adjacency.sum(1))
    ]


def test_decoder_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (3000, 8))
    nearest = nearest_points(points)
    assert len(ROOTS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert (
        np.isin(nearest % 1, [0, 0.5]).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ ROOTS.T).max() <= 1


@pytest.mark.parametrize("count, threshold", [(10**4, 0.9), (10**8, 0.9), (10**4, 0.7)])
def test_lsh_tables_meet_recall_target_and_limit_false_positives(count, threshold):
    rng = np.random.default_rng(1)
    tables = plan_tables(count, 32, threshold, 0.99, 3, seed=0)
    vectors = normalize_rows(rng.normal(size=(400, 32)))

    def collision_rate(cosine):
        pair_cells = (
            tables.cells(rows).swapaxes(0, 1)
            for rows in (vectors, make_vectors_at_cosine(rng, vectors, cosine))
        )
        return np.any(list(map(meet, *pair_cells)), axis=0).mean()

    assert collision_rate(threshold) >= 0.97
    assert (
        collision_rate(0) < {0.9: 0.1 if count < 10**6 else 0.01, 0.7: 0.7}[threshold]
    )


@pytest.mark.parametrize("tile_rows", [16, 4096])
def test_clusters_chains_and_duplicates_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(2)
    anchors = normalize_rows(rng.normal(size=(60, 24)))
    chain = [anchors[:1]]
    for _ in range(12):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.93))
    cluster = make_vectors_at_cosine(rng, anchors[[1] * 150], 0.955)
    near = make_vectors_at_cosine(rng, anchors[2:30], 0.9001)
    far = make_vectors_at_cosine(rng, anchors[30:], 0.8999)
    dense_clusters = make_vectors_at_cosine(
        rng, np.vstack([anchors[1], cluster[1]] * 40), 0.995
    )
    vectors = np.vstack(
        [
            anchors,
            *chain,
            cluster,
            cluster[[0] * 40],
            dense_clusters,
            dense_clusters[:9],
            near * 7,
            far,
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    groups = group_embeddings(
        samples.embeddings(spark, zip(ids, vectors)),
        recall=1 - 1e-7,
        tile_rows=tile_rows,
    )
    assert_same_rows(groups.collect(), reference_groups(ids, vectors))


def test_batched_lsh_tables_count_each_edge_once(spark, setting, written_plans):
    rng = np.random.default_rng(4)
    vectors = make_vectors_at_cosine(
        rng, normalize_rows(rng.normal(size=(20, 24))).repeat(5, axis=0), 0.955
    )
    with setting(SHUFFLE_SETTING, 200_000):
        groups = group_embeddings(
            samples.embeddings(spark, enumerate(vectors)), recall=1 - 1e-5
        )
    assert_same_rows(groups.collect(), reference_groups(range(100), vectors))
    assert sum("compare_tiles" in plan for plan in written_plans) > 1


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    comparisons = spark.sparkContext.accumulator(0)
    original_verify = embedding_dedup._verify

    def spy_verify(tables, threshold, queries, candidates):
        comparisons.add(len(queries) * len(candidates))
        return original_verify(tables, threshold, queries, candidates)

    monkeypatch.setattr(embedding_dedup, "_verify", spy_verify)
    cluster = make_vectors_at_cosine(
        np.random.default_rng(3), np.eye(16)[[0] * 20_000], 0.997
    )
    groups = group_embeddings(samples.embeddings(spark, enumerate(cluster)))
    assert groups.groupBy("n_links", "component_id").count().collect() == [
        (19_999, 0, 20_000)
    ]
    assert comparisons.value < len(cluster)


def test_job_matches_brute_force(spark, corpus_dir):
    ids, vectors, _ = zip(*read_corpus_table(spark, corpus_dir, "embeddings").collect())
    actual = jobs.embedding_duplicates(spark, corpus_dir).collect()
    assert_same_rows(actual, reference_groups(ids, np.array(vectors)))


def test_handles_edge_case_ids_and_vectors(spark, no_broadcasts):
    invalid_rows = list(enumerate(samples.INVALID_VECTORS * 2, 100))
    rows = [
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (2, [1e-300]),
        (None, [1.0]),
        (4, [-1.0, 0.0, 0.1]),
    ]
    groups = group_embeddings(
        samples.with_colliding_columns(
            samples.embeddings(spark, rows + invalid_rows), "kept"
        )
    )
    expected = [
        (3, 2, 2, False),
        *[(2, 2, 2, True)] * 2,
        (None, 0, None, True),
        (4, 0, 4, True),
    ]
    assert_same_rows(
        groups.collect(),
        expected + [(vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert group_embeddings(samples.embeddings(spark, [])).collect() == []
