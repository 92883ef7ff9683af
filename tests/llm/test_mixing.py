"""Tests for water-filling against hand-computed and SQL results, and sampling against targets."""

import random
from collections import Counter

import pytest

from grandstand.llm import jobs
from grandstand.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm import samples
from tests.samples import make_df

SCHEMA = "doc_id long, text string, source string"


def make_weights_df(spark, **weights):
    return make_df(spark, list(weights.items()), "source string, weight double")


def assert_near_targets(rows):
    for source in {row.source for row in rows}:
        group = [row for row in rows if row.source == source]
        abs_error = abs(sum(row.taken for row in group) - group[0].target)
        assert abs_error <= max(row.size for row in group) / 2 + 1e-6
        assert max(row.repeats for row in group) <= min(
            3, min(row.repeats for row in group) + 1
        )


def test_job_meets_reference_sql_targets(spark, corpus_dir):
    result = jobs.source_mix(spark, corpus_dir)
    samples.assert_matches_reference_sql(result, "source_targets", corpus_dir)
    samples.assert_no_python_udfs(get_physical_plan(result))
    assert_near_targets(result.collect())


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Capping source a at 30 raises b's target from 250 to 323, so b is then capped at 300.
    sources = ["a"] + ["b"] * 10 + ["c"] * 50 + ["d"] * 30 + ["unweighted"] * 9
    docs = make_df(
        spark, [(n, "w " * 10, source) for n, source in enumerate(sources)], SCHEMA
    )
    plan = plan_mix(
        docs, make_weights_df(spark, a=2.0, b=2.0, c=3.0, d=1.0, absent=9.0)
    )
    rows = plan.collect()
    assert {r.source: r.target for r in rows} == dict(
        a=30, b=300, c=502.5, d=167.5, unweighted=0
    )
    mixed = apply_mix(plan).collect()
    assert Counter(row.source for row in mixed) == dict(a=3, b=30, c=50, d=17)
    assert len({(row.doc_id, row.epoch) for row in mixed}) == len(mixed)


def test_budget_above_total_capacity_repeats_every_document_for_max_epochs(spark):
    docs = make_df(spark, [(1, "a b", "x"), (2, "c", "y")], SCHEMA)
    plan = plan_mix(
        docs, make_weights_df(spark, x=1.0, y=0.3), budget=1000, max_epochs=2
    )
    assert_same_rows(plan.select("target", "taken").collect(), [(4.0, 4), (2.0, 2)])


def test_sampling_depends_on_seed_but_not_partitioning(spark, no_broadcasts, setting):
    rng = random.Random(1)
    rows = [
        (n, samples.prose(rng, rng.randint(1, 30)), rng.choice("hhhab"))
        for n in range(300)
    ]
    docs = make_df(spark, rows, SCHEMA)
    weights = make_weights_df(spark, h=1.0, a=1.0, b=1.0)
    baseline = plan_mix(docs, weights).collect()
    assert_near_targets(baseline)
    with setting("spark.sql.shuffle.partitions", 11):
        assert_same_rows(plan_mix(docs.repartition(5), weights).collect(), baseline)
    assert sorted(plan_mix(docs, weights, seed=1).collect()) != sorted(baseline)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, setting):
    sources = ["", "B", "a", "a10", "a2", "é", "Ａ", "\U0001d405", None]
    docs = make_df(spark, [(source,) for source in sources[::-1] * 2], "source string")
    with setting("spark.sql.adaptive.coalescePartitions.enabled", False):
        assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
            zip(sources, [5, 2, 1] * 3)
        )


def test_preserves_edge_case_rows_and_computes_word_counts(spark):
    rows = [
        (n, text, [None, "a"][n % 2]) for n, text in enumerate(samples.EDGE_CASE_TEXTS)
    ]
    rows += [
        rows[5],
        (None, "no id", None),
        (None, None, "wordless"),
        (7, "w " * 200_000, "a"),
    ]
    docs = samples.with_colliding_columns(
        make_df(spark, rows, SCHEMA), "size", "Target"
    )
    plan_rows = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).collect()
    assert_same_rows([row[:3] for row in plan_rows], rows)
    samples.assert_colliding_columns_preserved(plan_rows)
    assert all(
        r.size == len(samples.split_words(r.text)) and r.taken <= 3 * r.size
        for r in plan_rows
    )
    targets = {row.source: row.target for row in plan_rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in plan_rows))
    assert targets["wordless"] == 0 < targets[None]


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], SCHEMA)
    assert apply_mix(plan_mix(docs, assign_cyclic_weights(docs, (1,)))).collect() == []
