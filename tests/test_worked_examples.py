"""Test report and data cleaning jobs on small synthetic inputs against hand-computed results."""

from datetime import date, datetime

import pytest

from grandstand.plans import (
    event_quality,
    fans,
    feeds,
    line_quality,
    markets,
    mending,
    races,
)
from tests.comparing import assert_same_rows
from tests.samples import country, event, make_line_rows, write_tables

WEEK_1 = date(2026, 3, 2)
WEEK_2 = date(2026, 3, 9)
COUNTRIES = [
    (1, *country("Arland", "Ar", "2", "North", "Arish, Bonic", "Ara")),
    (2, *country("Bo", "B", "4", "South", "Bonic", "Bon")),
]


def at(day, hour, minute=0):
    return datetime(2026, 3, day, hour, minute)


SEASON_EVENTS = [
    ("F1", "Cup 1", at(2, 10), "Arland", "Phone", 600, True, False),
    ("F1", "cup-1", at(2, 10, 5), "arland", "Laptop", 900, False, True),
    ("F2", "Cup 1", at(2, 10, 10), "Bo", "Phone", 300, None, True),
    ("F3", "Cup 1", at(2, 10), "Bo", "Other", 60, False, False),
    ("F1", "Dash 2", at(9, 10), "Arland", "Phone", 1200, False, False),
    ("F4", "Dash 2", at(9, 11), "Atlantis", "Phone", 100, True, None),
]
EXPECTED_METRICS_BY_LOCATION = {
    ("North", "Arland"): (3, 1, 2700, 1, 1),
    ("South", "Bo"): (1, 1, 300, 0, 1),
    (None, None): (1, 1, 100, 1, 0),
}
# Arland has the higher prediction rate and Bo the higher merchandising rate, so each
# correlation across these two countries is 1 or -1.
EXPECTED_PREDICTION_CORRELATIONS = {
    "gdp": 1.0,
    "population": -1.0,
    "life_expectancy": -1.0,
}
EXPECTED_PREDICTION_CORRELATIONS |= dict.fromkeys(
    ["growth_rate", "median_age", "urban_share"]
)

EXPECTED_REPORTS = {
    races.race_engagement_summary: [
        ("cup1", 1, 3, 2, 1800, 1, 2, 1 / 3, 2 / 3),
        ("dash2", 0, 2, 2, 1300, 1, 0, 0.5, 0.0),
    ],
    races.watch_time_percentiles: [
        ("cup1", 3, 300, 600, 900, 900),
        ("dash2", 2, 100, 100, 1200, 1200),
    ],
    races.audience_dropoff_curve: [
        (race, minute, 2, *((1, 0.5) if minute <= 20 else (0, 0.0)))
        for race in ("cup1", "dash2")
        for minute in range(10, 121, 10)
    ],
    races.peak_concurrent_views: [
        ("cup1", 3, 2, at(2, 10, 5)),
        ("dash2", 2, 1, at(9, 10)),
    ],
    races.click_funnel: [("cup1", 2, 1, 1, 1, 1.0), ("dash2", 2, 1, 0, 0, 0.0)],
    races.device_switches: [("Phone", "Laptop", 1, 1, 1.0)],
    markets.geo_engagement_rollup: [
        *(
            ("country", *location, *metrics)
            for location, metrics in EXPECTED_METRICS_BY_LOCATION.items()
        ),
        *(
            ("continent", location[0], None, *metrics)
            for location, metrics in EXPECTED_METRICS_BY_LOCATION.items()
        ),
        ("total", None, None, 5, 3, 3100, 2, 2),
    ],
    markets.device_mix_by_continent: [
        ("North", "Phone", False, 2, 2 / 3, 900.0),
        ("North", "Laptop", False, 1, 1 / 3, 900.0),
        ("South", "Phone", False, 1, 0.5, 300.0),
        ("South", "Other", True, 1, 0.5, 60.0),
        (None, "Phone", False, 1, 1.0, 100.0),
    ],
    markets.top_countries_per_race: [
        ("cup1", 1, "arland", "Arland", 1, 2),
        ("cup1", 2, "bo", "Bo", 1, 1),
        ("dash2", 1, "arland", "Arland", 1, 1),
    ],
    markets.top_fans_per_country: [
        ("arland", 1, "F1", 2700, 3),
        ("bo", 1, "F2", 300, 1),
    ],
    markets.audience_per_capita: [
        ("arland", 1, 2.0, 0.5, 120e3),
        ("bo", 1, 4.0, 0.25, 20e3),
    ],
    markets.language_audience: [("arish", 3, 1, 1, 1.5), ("bonic", 4, 2, 2, 2.5)],
    markets.weekly_merchandising_by_currency: [
        ("Ara", WEEK_1, 2, 1, 0.5, None, 1),
        ("Ara", WEEK_2, 1, 0, 0.0, 0.5, 1),
        ("Bon", WEEK_1, 1, 1, 1.0, None, 1),
        (None, WEEK_2, 1, 0, 0.0, None, 0),
    ],
    markets.demographic_correlations: [
        (
            indicator,
            metric,
            0 if indicator == "median_age" else 2,
            correlation and sign * correlation,
        )
        for indicator, correlation in EXPECTED_PREDICTION_CORRELATIONS.items()
        for metric, sign in [("prediction_rate", 1), ("merch_rate", -1)]
    ],
    fans.fan_profiles: [
        ("F1", 3, 2, 2700, 1, 1, at(2, 10), at(9, 10), "Phone"),
        ("F2", 1, 1, 300, 0, 1, at(2, 10, 10), at(2, 10, 10), "Phone"),
        ("F4", 1, 1, 100, 1, 0, at(9, 11), at(9, 11), "Phone"),
    ],
    fans.net_watch_time: [
        ("F1", "cup1", 2, 1500, 1200, 1),
        ("F2", "cup1", 1, 300, 300, 1),
        ("F1", "dash2", 1, 1200, 1200, 1),
        ("F4", "dash2", 1, 100, 100, 1),
    ],
    fans.cohort_retention: [
        (WEEK_1, 0, 2, 2, 1.0),
        (WEEK_1, 1, 1, 2, 0.5),
        (WEEK_2, 0, 1, 1, 1.0),
    ],
    fans.rolling_active_fans: [(WEEK_1, 2, 2, 2, 2), (WEEK_2, 1, 2, 2, 3)],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, events=(), **tables):
        data_dir = write_tables(
            tmp_path, fan_events=events, countries=COUNTRIES, **tables
        )
        return job(spark, data_dir).collect()

    return run_job


@pytest.mark.parametrize("job", EXPECTED_REPORTS, ids=lambda job: job.__name__)
def test_report_matches_expected_rows(run, job):
    events = [
        (fan, race, str(time), *rest, at(20, 0))
        for fan, race, time, *rest in SEASON_EVENTS
    ]
    assert_same_rows(run(job, events), EXPECTED_REPORTS[job])


def test_alternate_time_formats_resolve_to_latest_timestamp_before_delivery(run):
    expected = {
        "2026-03-04T20:32:00Z": ("iso", at(4, 20, 32)),
        "04/03/2026 20:14": ("day_first", at(4, 20, 14)),
        "03/02/2026 08:00": ("month_first", at(2, 8)),
        "1772409600": ("epoch", at(2, 0)),
        "31/02/2026 10:00": (None, None),
    }
    times = [*expected, "2026-03-02 10:00:00", None]
    rows = run(
        mending.recover_event_times,
        [event(event_time=t, delivered_at=at(5, 0)) for t in times],
    )
    assert {row.event_time: (row.layout, row.event_at) for row in rows} == expected


def test_fuzzy_country_match_limits_edit_distance_by_name_length(run):
    events = [
        event(viewer_country=name) for name in ("Árland", "Arland", "Ba", "Irlend")
    ]
    rows = run(mending.enrich_misspelled_countries, events)
    assert [(r.viewer_country, r.distance, r.capital) for r in rows] == [
        ("Árland", 1, "Ar")
    ]


def test_country_alias_requires_two_fans_and_a_majority(run):
    countries_by_fan = {
        "A": "Arland AR X",
        "B": "Arland AR AR Y",
        "C": "Bo AR X",
        "D": "AR",
    }
    events = [
        event(fan_id=fan, viewer_country=name)
        for fan, names in countries_by_fan.items()
        for name in names.split()
    ]
    assert_same_rows(
        run(mending.learn_country_aliases, events), [("ar", "arland", 3, 2 / 3)]
    )


def test_fan_id_variants_map_to_most_frequent_spelling(run):
    events = [
        event(fan_id=fan) for fan in ("f1", "f1", "f1", "F1", " f1", " f1", "F2", None)
    ]
    assert_same_rows(
        run(mending.fan_id_variants, events), [("F1", "f1", 1), (" f1", "f1", 2)]
    )


def test_file_overlaps_when_half_its_lines_were_already_delivered(run):
    lines = make_line_rows("z", "abcd", at(2, 0)) + make_line_rows(
        "copy", "ab x", at(3, 0)
    )
    rows = run(
        line_quality.overlapping_files,
        fan_lines=lines + make_line_rows("new", "ayz", at(4, 0)),
    )
    assert_same_rows(rows, [("copy", "z", 2, 2 / 3)])


def test_correction_impact_compares_first_and_last_event_versions(run):
    events = [event(), event(fan_id="F2"), event(fan_id="F2", delivered_at=at(9, 0))]
    events.append(event(seconds_watched=9000, delivered_at=at(3, 0)))
    events.append(
        event(seconds_watched=450, merchandising_clicked=True, delivered_at=at(4, 0))
    )
    assert run(event_quality.correction_impact, events) == [
        ("cup1", 2, 1, -150, 0, 1, at(4, 0))
    ]


def test_feed_coverage_lists_missing_feeds(run):
    rows = run(
        feeds.feed_coverage,
        [event(), event(fan_id="F2"), event(race_id="Dash 2", device_type="Other")],
        fan_lines=make_line_rows(
            "j", ['{"FanID": "F1", "RaceID": "CUP_1"}', "junk"], at(2, 0)
        ),
        fan_csv_lines=make_line_rows("c", ["header", "F1,Dash 2,,,,,,"], at(2, 0)),
    )
    assert_same_rows(
        rows, [("cup1", 1, 0, 2, 2, 1, "csv"), ("dash2", 0, 1, 0, 1, 0, "json,typed")]
    )
