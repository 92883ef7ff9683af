"""Test sketch-based estimates and PageRank scores against exact results."""

import math

import numpy as np
import pytest

from grandstand.plans import estimates, networks
from grandstand.plans.twins import with_shared_views
from grandstand.sources.tables import read_tables
from tests import samples
from tests.comparing import connect_duckdb


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, data_root):
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return request.getfixturevalue(f"{request.param}_dir")


def run_exact_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_shared_views(sql)).fetchall()


def test_approx_unique_fans_is_within_five_percent(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """
        SELECT ['week', 'continent', '', 'total'][grouping(continent, monday) + 1], continent,
               monday, count(*), count(DISTINCT fan_id)
        FROM (SELECT *, date_trunc('week', event_at)::DATE AS monday FROM located)
        WHERE fan_id IS NOT NULL AND event_at IS NOT NULL
        GROUP BY ROLLUP (continent, monday)
        """,
    )
    rows = estimates.approx_unique_fans(spark, data_dir).collect()
    approx_counts = {row[:4]: row.approx_fans for row in rows}
    assert len(rows) == len(exact_counts)
    for *group, fan_count in exact_counts:
        assert approx_counts[tuple(group)] == pytest.approx(fan_count, rel=0.05)


def test_merged_sketches_do_not_double_count_fans(spark, awkward_dir):
    tables = read_tables(spark, awkward_dir, "fan_events", "countries")
    sketches = estimates.build_weekly_fan_sketches(*tables)
    single, merged = (
        estimates.estimate_distinct_fans(df).filter("grain = 'total'").first()
        for df in (sketches, sketches.union(sketches))
    )
    assert (merged.events, merged.approx_fans) == (
        2 * single.events,
        single.approx_fans,
    )


def test_quantiles_are_observed_values_within_one_percent_rank_error(spark, data_dir):
    sql = "SELECT continent, device, list(seconds_watched) FROM located"
    groups = run_exact_query(
        data_dir, f"{sql} WHERE seconds_watched IS NOT NULL GROUP BY ALL"
    )
    rows = {
        row[:2]: row
        for row in estimates.approx_watch_quantiles(spark, data_dir).collect()
    }
    assert len(rows) == len(groups)
    for continent, device, durations in groups:
        row = rows[continent, device]
        assert row.events == len(durations) and row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            assert row[name] in durations
            assert sum(n < row[name] for n in durations) <= math.ceil(
                (quantile + 0.01) * row.events
            )
            assert sum(n <= row[name] for n in durations) >= math.floor(
                (quantile - 0.01) * row.events
            )


def test_heavy_hitters_are_exactly_the_fans_above_threshold(spark, data_dir):
    sql = (
        "SELECT fan_id, count(*) FROM fan_events WHERE fan_id IS NOT NULL GROUP BY ALL"
    )
    counts = dict(run_exact_query(data_dir, sql))
    total = sum(counts.values())
    expected = sorted(
        (fan, count, total) for fan, count in counts.items() if count > total / 500
    )
    assert sorted(estimates.approx_heavy_fans(spark, data_dir).collect()) == expected


def test_heavy_hitter_is_not_evicted_by_later_infrequent_fans(spark, tmp_path):
    fan_ids = ["early"] * 41 + [f"F{i}" for i in range(19_959)]
    data_dir = samples.write_tables(
        tmp_path, fan_events=[samples.event(fan_id=f) for f in fan_ids]
    )
    assert estimates.approx_heavy_fans(spark, data_dir).collect() == [
        ("early", 41, 20_000)
    ]


def test_gateway_pagerank_matches_linear_system_solution(spark, data_dir):
    edges = run_exact_query(
        data_dir,
        """
        SELECT race, lag(race) OVER (PARTITION BY fan_id ORDER BY min(event_at), race)
        FROM kept WHERE fan_id IS NOT NULL AND race IS NOT NULL AND event_at IS NOT NULL
        GROUP BY fan_id, race
        """,
    )
    race_index = {race: i for i, race in enumerate(sorted({race for race, _ in edges}))}
    n_races = len(race_index)
    weights = np.zeros((n_races, n_races))
    fan_counts = [0] * n_races
    for race, previous_race in edges:
        fan_counts[race_index[race]] += 1
        if previous_race is not None:
            weights[race_index[race], race_index[previous_race]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(n_races) - 0.85 * transitions.T, np.full(n_races, 0.15) / n_races
    )

    rows = sorted(networks.gateway_race_rank(spark, data_dir).collect())
    assert [row[:2] for row in rows] == list(zip(race_index, fan_counts))
    assert np.abs(np.array([row.score for row in rows]) - scores).sum() < 1e-8
