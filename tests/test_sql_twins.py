"""Test that every job with a reference SQL query returns the same rows as that query."""

from importlib import resources

import pytest

from grandstand import catalogue, plans, streaming
from grandstand.plans import (
    countries,
    line_quality,
    loads,
    locations,
    mending,
    networks,
)
from grandstand.plans.twins import get_reference_sql
from grandstand.streaming import totals
from tests.comparing import assert_matches_sql, get_physical_plan

# Physical plan operators that compute a Cartesian product or send rows to Python workers.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


def find_jobs_with_sql_equivalent(package):
    jobs_by_name = {job.__name__: job for job in catalogue.discover_jobs().values()}
    sql_files = (resources.files(package) / "sql").iterdir()
    query_names = {sql_file.name.removesuffix(".sql") for sql_file in sql_files}
    return [jobs_by_name[name] for name in sorted(query_names - {"shared_views"})]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


JOBS = find_jobs_with_sql_equivalent(plans) + find_jobs_with_sql_equivalent(streaming)


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@parametrize_jobs(JOBS)
def test_job_matches_sql_and_avoids_unscalable_operators(
    spark, request, written_plans, job, tables
):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    plan = "".join([*written_plans, get_physical_plan(result_df)])
    assert not [node for node in UNSCALABLE_OPERATORS if node in plan]
    assert_matches_sql(result_df, get_reference_sql(job), data_dir)


@parametrize_jobs(
    [
        locations.located_events,
        locations.enrich_as_of,
        locations.backfill_missing_country,
        countries.unmatched_countries,
        line_quality.resent_files,
        loads.incremental_file_load,
        mending.learn_country_aliases,
        networks.race_audience_overlap,
        totals.stream_fan_state,
    ]
)
def test_job_matches_sql_with_broadcast_joins_disabled(
    spark, awkward_dir, no_broadcasts, job
):
    result_df = job(spark, awkward_dir)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, get_reference_sql(job), awkward_dir)
