"""Tests that stored tables stay correct after interrupted, repeated or out-of-order loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from grandstand.plans import countries, layers, loads, locations, warehouse
from grandstand.plans.events import (
    clean,
    build_country_lookup,
    build_edition_lookup,
    with_location,
)
from grandstand.plans.twins import get_reference_sql, with_shared_views
from grandstand.schemas import EVENT_COLUMNS, TABLE_SCHEMAS
from grandstand.sources.tables import read_table, read_tables
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows


def get_file_mtimes(folder, pattern):
    return {path: path.stat().st_mtime_ns for path in folder.glob(pattern)}


def test_file_backlog_is_loaded_in_single_pass_batches(
    spark, awkward_dir, tmp_path, written_plans
):
    rows = [
        row
        for name in ("_a", "b", "c\n+d")
        for row in samples.make_line_rows(name, ["{}", "junk"])
    ]
    countries_df = layers.country_rows(read_table(spark, awkward_dir, "country_lines"))
    loader = loads.IncrementalFileLoader(
        countries_df, f"{tmp_path}/layer", f"{tmp_path}/ledger"
    )
    loader.load_files(
        samples.write_files(tmp_path / "arrivals", rows), files_per_load=2
    )
    entries = sorted(loader.ledger.read().collect())
    assert [(row.file_name, *row[2:]) for row in entries] == [
        (n, 2, 1, 1) for n, *_ in rows[::2]
    ]
    assert sorted(row.load_no for row in entries) == [1, 1, 2]
    assert sum("regexp_replace" in plan for plan in written_plans) == 2
    assert not [plan for plan in written_plans if "InMemoryRelation" in plan]


def test_upserts_are_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "fan_events")
    table = loads.view_table(spark, str(tmp_path))
    for batch in (2, 0, 2, 1):
        loads.upsert_views(
            table, events.filter(pmod(F.hash(*events.columns), lit(3)) == batch)
        )
    expected_sql = get_reference_sql(loads.upsert_event_corrections)
    assert_matches_sql(table.read().drop("event_week"), expected_sql, awkward_dir)

    files_before = set(map(str, tmp_path.rglob("part-*")))
    loads.upsert_views(
        table, samples.make_df(spark, [samples.event()], TABLE_SCHEMAS["fan_events"])
    )
    changed_files = files_before ^ set(map(str, tmp_path.rglob("part-*")))
    assert changed_files and all("=2026-03-02" in path for path in changed_files)
    assert table.read_update(table.next_number() - 1).count() == 1


def test_late_arriving_rows_only_modify_their_date_partitions(
    spark, awkward_dir, tmp_path
):
    events, countries_df = read_tables(spark, awkward_dir, "fan_events", "countries")
    table = loads.daily_table(spark, str(tmp_path))
    loads.publish_load(table, events, countries_df, 1)
    mtimes_before = get_file_mtimes(tmp_path, "event_date=*/part-*")
    late_events = samples.make_df(
        spark, [samples.event(event_time="2026-03-08 01:00:00")], events.schema
    )
    for _ in range(2):
        loads.publish_load(table, late_events, countries_df, 2)
    changed_files = (
        mtimes_before.items() ^ get_file_mtimes(tmp_path, "event_date=*/part-*").items()
    )
    assert [path.parent.name for path, _ in changed_files] == ["event_date=2026-03-08"]
    (added_row,) = spark.read.parquet(str(tmp_path)).filter("load_no = 2").collect()
    assert (added_row.race, added_row.location.currency) == ("cup1", "Ara")
    assert added_row.event_date == date(2026, 3, 8)


def test_country_edition_merge_is_idempotent(spark, awkward_dir, tmp_path):
    first, second = (
        countries.merge_country_edition(spark, awkward_dir, str(tmp_path))
        for _ in range(2)
    )
    assert_same_rows(first.drop("outcome").collect(), second.drop("outcome").collect())
    assert {row.outcome for row in second.collect()} == {"unchanged", "retained"}


def test_reenrichment_matches_full_recompute(spark, awkward_dir, tmp_path):
    locations.reenrich_changed_countries(spark, awkward_dir, str(tmp_path))
    events, countries_df, lines = read_tables(
        spark, awkward_dir, "fan_events", "countries", "country_lines"
    )
    edition = build_edition_lookup(layers.country_rows(lines))
    expected = with_location(
        clean(events),
        countries.merge_lookups(build_country_lookup(countries_df), edition),
    )
    actual = locations.located_events_table(spark, str(tmp_path)).read()
    columns = [*EVENT_COLUMNS, "location"]
    assert_same_rows(
        actual.select(columns).collect(), expected.select(columns).collect()
    )


def test_edition_is_diffed_against_last_applied_edition(spark, tmp_path, written_plans):
    def apply_edition(name, *edition):
        data_dir = samples.write_tables(
            tmp_path / name,
            fan_events=[
                samples.event(viewer_country=country)
                for country in ("Arland", "Nova", "Ex")
            ],
            countries=[
                (1, *samples.country("Arland", money="Old")),
                (2, *samples.country("Ex")),
            ],
            country_lines=samples.make_line_rows(
                "f", ["header", *map(samples.csv_line, edition)]
            ),
        )
        rows = locations.reenrich_changed_countries(
            spark, data_dir, f"{tmp_path}/table"
        ).collect()
        stored_df = locations.located_events_table(spark, f"{tmp_path}/table").read()
        currencies = dict(
            stored_df.select("viewer_country", "location.currency").collect()
        )
        assert stored_df.count() == 3
        return {row.viewer_country: row.was_matched for row in rows}, currencies

    new, old = (
        samples.country("Arland", money=currency) for currency in ("New", "Old")
    )
    nova = samples.country("Nova", money="N")
    others = {"Nova": "N", "Ex": "Ara"}
    assert apply_edition("1", new, nova) == (
        {"Arland": True, "Nova": False},
        {"Arland": "New"} | others,
    )
    assert apply_edition("2", old, nova) == (
        {"Arland": True},
        {"Arland": "Old"} | others,
    )
    assert "EqualTo(country_key,arland)" in "".join(written_plans)
    assert apply_edition("3", new) == ({"Arland": True}, {"Arland": "New"} | others)
    assert apply_edition("4", new) == ({}, {"Arland": "New"} | others)


def test_surrogate_keys_are_stable_across_interruptions_and_reruns(
    spark, awkward_dir, tmp_path
):
    def interrupt(*_):
        raise InterruptedError

    events, countries_df = read_tables(spark, awkward_dir, "fan_events", "countries")
    star_schema = warehouse.StarSchema(spark, str(tmp_path))
    star_schema.facts.append = interrupt
    with pytest.raises(InterruptedError):
        star_schema.load(events.filter("delivered_at < '2026-03-09'"), countries_df, 1)
    members_before = {
        name: set(table.read().collect())
        for name, table in star_schema.dimensions.items()
    }
    for _ in range(2):
        result = warehouse.load_star_schema(
            spark, awkward_dir, str(tmp_path), [date(2026, 3, 9)]
        )

    facts_sql = """
        SELECT fan_id, race, device, if(matched, country_key, NULL) AS country_key, continent,
            event_time, seconds_watched, prediction_clicked, merchandising_clicked, delivered_at
        FROM located
    """
    assert_matches_sql(
        result.select(result.columns[4:]), with_shared_views(facts_sql), awkward_dir
    )
    rows = result.collect()
    for i, (name, table) in enumerate(star_schema.dimensions.items()):
        members = set(table.read().collect())
        assert members_before[name] and members_before[name] <= members
        assert sorted(member[0] for member in members) == list(
            range(1, len(members) + 1)
        )
        key_pairs = {(row[i], row[i + 4]) for row in rows}
        assert key_pairs == {member[:2] for member in members} | {(0, None)}
        assert len(dict(key_pairs)) == len(set(dict(key_pairs).values()))


def test_warehouse_load_scans_events_twice_and_rerun_adds_no_scans(
    spark, awkward_dir, tmp_path, written_plans
):
    events, countries_df = read_tables(spark, awkward_dir, "fan_events", "countries")
    for _ in range(2):
        warehouse.StarSchema(spark, str(tmp_path)).load(events, countries_df, 1)
        assert sum("device_type" in plan for plan in written_plans) == 2
