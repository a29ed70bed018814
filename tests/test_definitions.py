"""Tests that every query expressible in SQL matches its reference SQL definition."""

import importlib

import pytest

from eventlake.catalog import get_all_queries, get_package_queries
from eventlake.sources.snapshot import RestoredLake
from tests.comparing import assert_same_table, run_sql

PACKAGES = ["sources", "operators", "plans", "quality", "analytics", "streaming"]


def get_defined_queries() -> list:
    """Return pytest parameters pairing each query with the SQL definition of the same name."""
    pairs = []
    for package in PACKAGES:
        definitions = vars(importlib.import_module(f"eventlake.{package}.sql"))
        pairs += [
            pytest.param(query, definitions[name.upper()], id=name)
            for name, query in get_package_queries(package).items()
            if name.upper() in definitions
        ]
    return pairs


@pytest.mark.parametrize("query, definition", get_defined_queries())
def test_query_matches_sql_on_typical_data(spark, usual_snapshot, query, definition):
    assert_same_table(query(spark, usual_snapshot), run_sql(definition, usual_snapshot))


@pytest.mark.parametrize("query, definition", get_defined_queries())
def test_query_matches_sql_on_edge_cases(
    spark, awkward_snapshot, only_scalable_plans, query, definition
):
    expected = run_sql(definition, awkward_snapshot)
    assert expected.num_rows > 0
    assert_same_table(query(spark, awkward_snapshot), expected)


@pytest.mark.parametrize(
    "name", ["rolling_features", "raw_json_scan", "resume_failed_runs"]
)
def test_live_lake_results_match_snapshot(spark, awkward_snapshot, name):
    datasets = "raw_lines", "curated_events", "daily_features", "job_runs"
    lake = RestoredLake(spark, awkward_snapshot, *datasets)
    query = get_all_queries()[name]
    assert_same_table(query(spark, lake.root), query(spark, awkward_snapshot))


def test_clustered_write_creates_one_file_per_small_partition(spark, awkward_snapshot):
    expected_sql = """SELECT dt, tenant_id, count(*) AS row_count, 1::BIGINT AS file_count
        FROM curated_events GROUP BY dt, tenant_id"""
    actual_df = get_all_queries()["cluster_by_partition"](spark, awkward_snapshot)
    assert_same_table(actual_df, run_sql(expected_sql, awkward_snapshot))
