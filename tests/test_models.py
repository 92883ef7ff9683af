"""Model tests covering holdout accuracy, data leakage and edge-case inputs."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col

from grandstand.models import churn, recommendations, segments, shop_clicks, watch_time
from grandstand.models.fitting import fit_regression
from grandstand.models.personalized import PersonalizedModel
from grandstand.plans.twins import with_shared_views
from grandstand.schemas import TABLE_SCHEMAS
from tests import samples
from tests.comparing import assert_same_rows, connect_duckdb, get_physical_plan

CUTOFF = "DATE '2026-05-25'"


@pytest.fixture(scope="module")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def other_future_dir(tmp_path_factory):
    """Write the edge-case tables with merchandising click labels flipped from the cutoff on."""
    tables = samples.generate_edge_case_tables()
    tables["fan_events"] = [
        (
            (*row[:7], None if row[7] is None else not row[7], row[8])
            if is_in_holdout(row)
            else row
        )
        for row in tables["fan_events"]
    ]
    return samples.write_tables(tmp_path_factory.mktemp("other-future"), **tables)


def is_in_holdout(event):
    return (event[2] or "") >= "2026-05-25"


def run_duckdb_query(data_dir, sql):
    return connect_duckdb(data_dir).sql(with_shared_views(sql)).fetchall()


def compute_auc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    num_positives = labels.sum()
    return (ranks[labels].mean() - (num_positives + 1) / 2) / (
        len(labels) - num_positives
    )


def test_merch_click_model_beats_base_rate(spark, sample_dir):
    rows = shop_clicks.merch_click_model(spark, sample_dir).collect()
    ((base_rate, holdout_count),) = run_duckdb_query(
        sample_dir,
        f"""SELECT avg(merchandising_clicked::INT) FILTER (event_at < {CUTOFF}),
                   count(merchandising_clicked) FILTER (event_at >= {CUTOFF}) FROM kept""",
    )
    labels, probs = (np.array([row[i] for row in rows]) for i in (7, 8))
    assert len(rows) == holdout_count and compute_auc(labels, probs) > 0.68
    loss, base_loss = (
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (probs, base_rate)
    )
    assert loss < 0.95 * base_loss


def test_holdout_labels_do_not_leak_into_click_predictions(
    spark, awkward_dir, other_future_dir
):
    actual, flipped = (
        shop_clicks.merch_click_model(spark, data_dir)
        .drop("merchandising_clicked")
        .collect()
        for data_dir in (awkward_dir, other_future_dir)
    )
    assert actual and all(0 < row.click_probability < 1 for row in actual)
    assert_same_rows(actual, flipped)


def test_watch_time_model_beats_mean_baseline(spark, sample_dir, tmp_path):
    predictions = watch_time.watch_time_model(spark, sample_dir, str(tmp_path))
    assert "GreaterThanOrEqual(event_time,2026-05-25)" in get_physical_plan(predictions)
    rows = predictions.collect()
    ((train_mean, holdout_count),) = run_duckdb_query(
        sample_dir,
        f"""SELECT avg(seconds_watched) FILTER (event_at < {CUTOFF}),
                   count(*) FILTER (event_at >= {CUTOFF})
            FROM kept WHERE seconds_watched BETWEEN 1 AND 3600""",
    )
    actual, predicted = (np.array([row[i] for row in rows]) for i in (4, 5))
    assert len(rows) == holdout_count
    assert np.linalg.norm(actual - predicted) < 0.9 * np.linalg.norm(
        actual - train_mean
    )

    # The reloaded model must reproduce the predictions without the label column.
    unlabeled_df = predictions.drop("seconds_watched", "predicted_seconds")
    rescored_df = watch_time.predict(
        PersonalizedModel.load(spark, str(tmp_path)), unlabeled_df
    )
    assert_same_rows(rescored_df.collect(), [(*row[:4], row[5]) for row in rows])


@pytest.mark.parametrize(
    "past", [[], [samples.event(event_time="2026-04-20 10:00:00")]]
)
def test_models_handle_minimal_training_data(spark, tmp_path, past):
    null_features = dict.fromkeys(
        ["fan_id", "race_id", "viewer_country", "device_type"]
    )
    null_labels = {"seconds_watched": None, "merchandising_clicked": None}
    events = [samples.event(event_time="2026-06-01 10:00:00", **null_features), *past]
    events.append(
        samples.event(event_time="2026-05-20 10:00:00", fan_id="F9", **null_labels)
    )
    data_dir = samples.write_tables(tmp_path, fan_events=events)
    assert (
        0 < shop_clicks.merch_click_model(spark, data_dir).first().click_probability < 1
    )
    assert (
        1
        <= watch_time.watch_time_model(spark, data_dir).first().predicted_seconds
        <= 3_600
    )
    assert 0 <= churn.fan_churn_model(spark, data_dir).first().churn_probability <= 1


def test_watch_time_model_learns_effects_for_dominant_and_rare_series(spark, tmp_path):
    names = ["".join(letters) for letters in product("abcdefghi", repeat=3)][:600]
    durations = {name: 3000 if i % 2 else 600 for i, name in enumerate(names)} | {
        "z": 100
    }
    events = [
        samples.event(fan_id=None, race_id=n, seconds_watched=s)
        for n, s in durations.items()
    ]
    views = samples.make_df(
        spark, events * 12 + events[-1:] * 5000, TABLE_SCHEMAS["fan_events"]
    )
    watch_time.train(views, str(tmp_path))
    predictions = watch_time.predict(
        PersonalizedModel.load(spark, str(tmp_path)), views.distinct()
    )
    assert (
        max(
            abs(row.predicted_seconds - row.seconds_watched)
            for row in predictions.collect()
        )
        < 300
    )


def test_regression_logs_non_convergence(spark, caplog):
    features = array_to_vector(array("id"))
    label = (col("id") > 4).cast("double")
    fit_regression(
        spark.range(9).withColumns({"features": features, "label": label}),
        2,
        family="binomial",
    )
    assert "not converged" in caplog.text


def test_churn_model_exceeds_auc_threshold(spark, sample_dir):
    rows = churn.fan_churn_model(spark, sample_dir).collect()
    expected = run_duckdb_query(
        sample_dir,
        f"""SELECT fan_id, count(*) FILTER (days BETWEEN -28 AND -1) AS recent,
                   count(*) FILTER (days BETWEEN 0 AND 27) = 0
            FROM (SELECT fan_id, event_at::DATE - {CUTOFF} AS days FROM kept)
            WHERE fan_id IS NOT NULL GROUP BY fan_id HAVING recent > 0""",
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert compute_auc([row[2] for row in rows], [row[3] for row in rows]) > 0.75


def test_holdout_events_do_not_leak_into_churn_predictions(spark, tmp_path):
    def predict_churn(name, events):
        data_dir = samples.write_tables(tmp_path / name, fan_events=events)
        return churn.fan_churn_model(spark, data_dir).drop("churned").collect()

    days = pd.date_range("2026-03-02", "2026-06-21")
    visits = np.random.default_rng(1).integers([80, len(days)], size=(300, 2))
    events = [
        samples.event(fan_id=f"F{fan}", event_time=str(days[day]))
        for fan, day in visits
    ]
    train_events = [event for event in events if not is_in_holdout(event)]
    assert_same_rows(predict_churn("all", events), predict_churn("past", train_events))


def test_segments_are_compact_and_assign_fans_to_nearest_centroid(spark, sample_dir):
    rows = segments.fan_segments(spark, sample_dir).collect()
    expected_features = run_duckdb_query(
        sample_dir,
        """SELECT fan_id, avg(least(greatest(coalesce(seconds_watched, 0), 0), 3600)) / 3600,
                  avg((prediction_clicked IS TRUE)::INT), avg((merchandising_clicked IS TRUE)::INT)
           FROM kept WHERE fan_id IS NOT NULL GROUP BY fan_id""",
    )
    assert_same_rows([row[:4] for row in rows], expected_features)
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() > 0.98
    assert ((points - centroids[labels]) ** 2).sum() < 0.4 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("lengths", [[], [5, 5], [0, 9, 9], [0] * 200 + [1, 2, 3_600]])
def test_segment_count_matches_distinct_feature_vectors(spark, lengths):
    events = [
        samples.event(fan_id=f"F{n}", seconds_watched=s) for n, s in enumerate(lengths)
    ]
    rows = segments.segment_fans(
        samples.make_df(spark, events, TABLE_SCHEMAS["fan_events"])
    ).collect()
    assert len({row.segment for row in rows}) == len(set(lengths))
    assert len({(row.watch_share, row.segment) for row in rows}) == len(set(lengths))


def get_validated_recommendations(spark, data_dir):
    """Validate each fan's recommendations and return them with the training and held-out races."""
    histories = run_duckdb_query(
        data_dir,
        """SELECT fan_id, list(race ORDER BY first_at, race)
           FROM (SELECT fan_id, race, min(event_at) AS first_at FROM kept GROUP BY ALL)
           WHERE COLUMNS(*) IS NOT NULL GROUP BY fan_id""",
    )
    held_out = {fan: races.pop(1) for fan, races in histories if len(races) >= 3}
    train_races = {fan: set(races) for fan, races in histories}
    catalogue = set().union(*train_races.values())
    recs_by_fan = defaultdict(list)
    for row in sorted(recommendations.race_recommendations(spark, data_dir).collect()):
        recs_by_fan[row.fan_id].append(row)
    assert recs_by_fan.keys() <= train_races.keys()
    for fan, watched in train_races.items():
        races, scores = {row.race for row in recs_by_fan[fan]}, [
            row.score for row in recs_by_fan[fan]
        ]
        assert races <= catalogue - watched and len(races) == min(
            5, len(catalogue - watched)
        )
        assert [row.place for row in recs_by_fan[fan]] == list(range(1, len(races) + 1))
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
    return recs_by_fan, train_races, held_out


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    recs_by_fan, train_races, held_out = get_validated_recommendations(
        spark, sample_dir
    )
    viewer_counts = Counter(
        race for watched in train_races.values() for race in watched
    )
    popular_races = [race for race, _ in viewer_counts.most_common()]
    hits = sum(
        race in {row.race for row in recs_by_fan[fan]} for fan, race in held_out.items()
    )
    baseline_hits = sum(
        race
        in [
            candidate
            for candidate in popular_races
            if candidate not in train_races[fan]
        ][:5]
        for fan, race in held_out.items()
    )
    assert hits > 2 * baseline_hits


def test_recommendations_handle_fans_with_few_unwatched_races(
    spark, awkward_dir, empty_dir
):
    recs_by_fan, _, _ = get_validated_recommendations(spark, awkward_dir)
    assert min(map(len, recs_by_fan.values())) < 5
    assert get_validated_recommendations(spark, empty_dir) == ({}, {}, {})
