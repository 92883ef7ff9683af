"""Tests comparing generic operators with brute-force results on random data with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, permutations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    raise_error,
    repeat,
    spark_partition_id,
)

from grandstand.operators import groups
from grandstand.operators.components import (
    connected_components,
    build_shared_item_edges,
)
from grandstand.operators.intervals import (
    compute_interval_coverage,
    compute_peak_concurrency,
)
from grandstand.operators.joins import (
    BROADCAST_SETTING,
    is_broadcastable,
    lookup_join,
    salted_join,
)
from grandstand.operators.lookup import build_lookup, enrich_with_lookup
from grandstand.operators.overlap import top_k_similar_sets
from grandstand.operators.pagerank import pagerank
from grandstand.operators.skew import TASK_ROWS_SETTING, build_salt
from grandstand.operators.spelling import fuzzy_match_names
from grandstand.plans.feeds import deduplicate_with_counts
from grandstand.sources.workspace import materialize, get_checkpoint_dir
from tests.comparing import assert_same_rows, get_physical_plan
from tests.plain import components
from tests.samples import make_df

KEYS = ["hot"] * 4 + ["a", "b", "", None]


def group_values_by_key(pairs):
    values = defaultdict(list)
    for key, value in pairs:
        values[key].append(value)
    return values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_preserves_join_results(spark, how):
    df = make_df(
        spark, [(key, n % 3) for n, key in enumerate(KEYS * 20)], "key string, n int"
    )
    lookup = make_df(
        spark, [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, value int"
    )
    expected = df.join(lookup, "key", how).collect()
    salt = build_salt(df, ["key"])
    assert_same_rows(salted_join(df, lookup, ["key"], salt, how).collect(), expected)
    assert_same_rows(lookup_join(df, lookup, ["key"], how).collect(), expected)


def test_salting_distributes_identical_rows_across_partitions(
    spark, no_broadcasts, setting
):
    df = spark.range(0, 6_000, 1, 24).select(least("id", lit(100)).alias("key"))
    with setting("spark.sql.adaptive.enabled", False), setting(
        "spark.sql.shuffle.partitions", 24
    ):
        joined = lookup_join(df, spark.range(200).toDF("key"), ["key"])
        partition_sizes = Counter(
            row[0] for row in joined.select(spark_partition_id()).collect()
        )
    assert partition_sizes.total() == 6_000 and max(partition_sizes.values()) < 1_500


def test_salting_distributes_hot_key_from_single_partition(spark, setting):
    df = spark.range(0, 6_000, 1, 1).withColumn("key", least("id", lit(100)))
    with setting("spark.sql.shuffle.partitions", 24):
        rows_per_salt = dict(
            df.groupBy(build_salt(df, ["key"]).of_row).count().collect()
        )
    assert len(rows_per_salt) == 24 and max(rows_per_salt.values()) < 500


def test_broadcast_check_does_not_evaluate_table_backed_by_large_files(spark, setting):
    stored_df = materialize(spark.range(9_000))
    with setting(BROADCAST_SETTING, 10_000):
        assert not is_broadcastable(
            stored_df.select(raise_error("computed").cast("int"))
        )


def test_broadcast_depends_on_byte_size_not_row_count(spark, setting):
    df = spark.range(10).toDF("key")
    with setting(BROADCAST_SETTING, 10_000), setting(
        "spark.sql.autoBroadcastJoinThreshold", -1
    ):
        for length, should_broadcast in [(10, True), (2_000, False)]:
            lookup = df.withColumn("text", repeat(lit("x"), length))
            assert (
                "Broadcast" in get_physical_plan(lookup_join(df, lookup, ["key"]))
            ) == should_broadcast


def test_lookup_uses_latest_record_and_returns_null_struct_when_unmatched(spark):
    versions = [(1, "Chile", "a"), (2, "CHILE", None)]
    versions_df = make_df(spark, versions, "n int, `a.name` string, v string")
    lookup = build_lookup(versions_df, "a.name", ["a.name", "v"], ["n"])
    df = make_df(
        spark, [(" chile", "old"), ("Chilé", "old")], "place string, value string"
    )
    enriched = enrich_with_lookup(df, "place", lookup)
    assert_same_rows(enriched.collect(), [(" chile", ("CHILE", None)), ("Chilé", None)])


@pytest.mark.parametrize("piece_length", [1, 7, 1_000])
def test_lag_and_running_total_span_bucket_boundaries(spark, piece_length):
    rng = random.Random(piece_length)
    rows = [
        (rng.choice(KEYS), position, rng.randrange(1, 9))
        for position in range(-100, 100)
    ]
    df = make_df(spark, rows, "key string, at int, n long")
    bucket = floor(col("at") / piece_length)
    expected_lags, expected_totals = [], []
    for group_rows in group_values_by_key((row[0], row) for row in rows).values():
        sums = list(accumulate(n for _, _, n in group_rows))
        shifted = [None, *(position for _, position, _ in group_rows)]
        expected_lags += [
            (*row, previous) for row, previous in zip(group_rows, shifted)
        ]
        expected_totals += [
            (*row, cumsum, sums[-1]) for row, cumsum in zip(group_rows, sums)
        ]
    lagged = groups.with_previous(df, ["key"], ["at"], bucket, "before")
    assert_same_rows(
        lagged.withColumn("before", col("before.at")).collect(), expected_lags
    )
    totals = groups.with_running_total(df, ["key"], "at", bucket, "n")
    assert_same_rows(
        totals.select(*df.columns, "running", "overall").collect(), expected_totals
    )


def test_shares_are_relative_to_group_total(spark):
    rows = [(key, member, member + 1) for member, key in enumerate(KEYS * 9)]
    sums = {
        key: sum(values)
        for key, values in group_values_by_key((k, n) for k, _, n in rows).items()
    }
    shares = groups.with_share(
        make_df(spark, rows, "key string, m int, n long"), "key", "m", "n"
    )
    assert_same_rows(shares.collect(), [(*row, row[2] / sums[row[0]]) for row in rows])


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).withColumn("key", col("id") % 2)
    assert "row_number(), 3, Partial" in get_physical_plan(
        groups.top_per_group(df, ["key"], ["id"], 3)
    )


@pytest.mark.parametrize("slot_length", [1, 10, 1_000])
def test_interval_operators_match_per_second_counts(spark, slot_length):
    rng = random.Random(slot_length)
    starts = [(rng.choice(KEYS), rng.randrange(0, 300, 5)) for _ in range(80)]
    rows = [(key, start, start + rng.choice([1, 5, 10, 25])) for key, start in starts]
    expected_peaks, expected_coverage = [], []
    for key, spans in group_values_by_key(
        (key, range(start, end)) for key, start, end in rows
    ).items():
        concurrency = Counter(second for span in spans for second in span)
        first_peak = min(concurrency, key=lambda second: (-concurrency[second], second))
        num_islands = sum(second - 1 not in concurrency for second in concurrency)
        expected_peaks.append((key, len(spans), concurrency[first_peak], first_peak))
        expected_coverage.append(
            (key, len(spans), concurrency.total(), len(concurrency), num_islands)
        )
    df = make_df(spark, rows, "key string, start long, end long")
    assert_same_rows(
        compute_peak_concurrency(df, ["key"], slot_length).collect(), expected_peaks
    )
    assert_same_rows(
        compute_interval_coverage(df, ["key"], slot_length).collect(), expected_coverage
    )


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_fuzzy_match_names_matches_brute_force(spark, max_edits):
    def edit_distance(a, b):
        row = list(range(len(b) + 1))
        for x in a:
            prev_row, row = row, [row[0] + 1]
            for i, y in enumerate(b):
                row.append(
                    min(row[-1] + 1, prev_row[i + 1] + 1, prev_row[i] + (x != y))
                )
        return row[-1]

    rng = random.Random(max_edits)
    names, candidates = (
        {"".join(rng.choices("abéè🏁", k=rng.randint(1, 9))) for _ in range(count)}
        for count in (600, 60)
    )
    best_matches = {
        name: min((edit_distance(name, other), other) for other in candidates)
        for name in names
    }
    dfs = (make_df(spark, zip(values), "name string") for values in (names, candidates))
    assert_same_rows(
        fuzzy_match_names(*dfs, "name", max_edits).collect(),
        [
            (name, other, n)
            for name, (n, other) in best_matches.items()
            if n <= max_edits
        ],
    )


@pytest.mark.parametrize("max_narrow", [0, 6, 1_000])
def test_top_k_similar_sets_is_exact_for_any_frequency_threshold(spark, max_narrow):
    rng = random.Random(3)
    frequencies = [60, 45, 30, 12] + [rng.randint(1, 4) for _ in range(50)]
    rows = [
        (name, m)
        for m, freq in enumerate(frequencies)
        for name in rng.sample(range(64), freq)
    ]
    sets = {name: set(members) for name, members in group_values_by_key(rows).items()}
    pairs = group_values_by_key(
        (
            a,
            (
                -len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
                b,
                len(sets[a] & sets[b]),
            ),
        )
        for a, b in permutations(sets, 2)
        if sets[a] & sets[b]
    )
    expected = [
        (name, rank, other, overlap, -neg_jaccard)
        for name, candidates in pairs.items()
        for rank, (neg_jaccard, other, overlap) in enumerate(
            sorted(candidates)[:3], start=1
        )
    ]
    result = top_k_similar_sets(
        make_df(spark, rows, "name int, member int"), 3, max_narrow
    )
    assert_same_rows(result.collect(), expected)


def test_top_k_similar_sets_is_exact_with_many_sets_and_frequent_members(spark):
    rng = np.random.default_rng(4)
    frequent_mask = rng.random((2_000, 50)) < 0.2
    block_mask = np.arange(2_000)[:, None] // 10 == np.arange(5_700) // 30
    incidence = np.hstack(
        [frequent_mask, block_mask & (rng.random(block_mask.shape) < 0.7)]
    )
    overlap = (incidence.astype("f4") @ incidence.T.astype("f4")).astype(int)
    sizes = incidence.sum(axis=1)
    similarity = overlap / (sizes[:, None] + sizes - overlap) - np.eye(len(sizes))
    expected = [
        (name, rank, other, int(overlap[name, other]), float(similarity[name, other]))
        for name, top_k in enumerate(
            np.argsort(-similarity, kind="stable")[:, :5].tolist()
        )
        for rank, other in enumerate(top_k, start=1)
    ]
    memberships = materialize(
        make_df(spark, np.argwhere(incidence).tolist(), "name int, member int")
    )
    assert_same_rows(top_k_similar_sets(memberships, 5).collect(), expected)


@pytest.mark.parametrize(
    "length, broadcast_bytes", [(200, 10**6), (200, 5_000), (12, -1)]
)
def test_connected_components_on_chain_star_and_pair(
    spark, setting, length, broadcast_bytes
):
    chain = random.Random(5).sample(range(length), length)
    edges = [
        *zip(chain, chain[1:]),
        *((350, leaf) for leaf in range(300, 350)),
        (400, 401),
    ]
    with setting(BROADCAST_SETTING, broadcast_bytes):
        result = connected_components(
            make_df(spark, edges * 2, "node int, neighbour int")
        )
    assert_same_rows(result.collect(), components(edges).items())


def test_connected_components_does_not_retain_edges_per_iteration(spark):
    checkpoint_dir = Path(get_checkpoint_dir(spark))
    dirs_before = set(checkpoint_dir.iterdir())
    edges = make_df(spark, [(n, n + 1) for n in range(12)], "node int, neighbour int")
    assert connected_components(edges).filter("component = 0").count() == 13
    checkpoints = [
        str(folder / "rows") for folder in set(checkpoint_dir.iterdir()) - dirs_before
    ]
    assert spark.read.parquet(*checkpoints).count() == 12


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_shared_item_edges_yield_same_components_as_all_pairs(spark, seed):
    rng, rows = random.Random(seed), set()
    for offset in range(0, 4_000, 20):
        members = rng.randint(2, 9)
        num_items = rng.randint(2, 9)
        for _ in range(members + num_items + rng.randrange(6)):
            item = offset + rng.randrange(num_items)
            rows.add((offset + rng.randrange(members), item, item % 3))
    scopes = defaultdict(set)
    for (_, scope), members in group_values_by_key(
        (row[1:], row[0]) for row in rows
    ).items():
        for pair in combinations(sorted(members), 2):
            scopes[pair].add(scope)
    edges = build_shared_item_edges(
        make_df(spark, rows, "member int, item int, scope int")
    ).collect()
    assert components(edges) == components(
        [pair for pair in scopes if len(scopes[pair]) > 1]
    )


def test_shared_item_edge_count_is_linear_for_clique(spark):
    rows = [(member, item, item) for member in range(2_000) for item in range(5)]
    assert (
        build_shared_item_edges(
            make_df(spark, rows, "member int, item int, scope int")
        ).count()
        == 1_999
    )


def test_pagerank_without_broadcasts_matches_exact_solution(spark, no_broadcasts):
    rng, size = random.Random(2), 30
    weights = np.zeros((size, size))
    for _ in range(150):
        weights[rng.choice([0, rng.randrange(22)]), rng.randrange(28)] += 1
    edges = [(int(a), int(b), weights[a, b]) for a, b in zip(*weights.nonzero())]
    edges += [(node, None, 1.0) for node in range(size)]
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15 / size)
    )
    scores = pagerank(
        make_df(spark, edges, "source int, target int, weight double")
    ).collect()
    assert (
        np.abs(np.array([score for _, score in sorted(scores)]) - expected).sum() < 1e-8
    )


def test_deduplication_scales_task_count_and_preaggregates_hot_keys(spark, setting):
    events = spark.range(0, 9_000, 1, 2).selectExpr(
        "if(id < 4000, string(id div 2), null) AS fan_id",
        "'Coastal 07' AS race_id",
        *(
            f"string(null) AS {name}"
            for name in ("event_time", "viewer_country", "device_type")
        ),
        "60L AS seconds_watched",
        *(f"true AS {name}_clicked" for name in ("prediction", "merchandising")),
        "TIMESTAMP_NTZ '2026-03-01 00:00:00' AS delivered_at",
    )
    with setting(TASK_ROWS_SETTING, 300):
        deduplicated = deduplicate_with_counts(materialize(events))
    rows = deduplicated.withColumn("task", spark_partition_id()).collect()
    expected = [(None, 5_000), *((str(fan), 2) for fan in range(2_000))]
    assert_same_rows([(row.fan_id, row.copies) for row in rows], expected)
    counts_by_task = group_values_by_key(
        (row.task, row.copies) for row in rows if row.fan_id
    )
    assert max(map(sum, counts_by_task.values())) <= 300
    assert [row.task >= 9_000 // 300 for row in rows if not row.fan_id] == [True]
