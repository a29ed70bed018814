"""Tests for the physical plan properties that determine query cost at scale."""

import re

import pytest
from pyspark.sql import DataFrame

from eventlake.catalog import get_all_queries
from eventlake.operators.curate import curate
from eventlake.operators.features import daily_features
from eventlake.schemas import PARTITION_KEY
from eventlake.sources.scratch import materialize
from eventlake.sources.writing import cluster_by_partition
from tests.lakes import MON, TUE, make_event, record
from tests.test_definitions import get_defined_queries

# All other queries have their plans checked when they are compared with their SQL definitions.
QUERIES_WITHOUT_DEFINITION = sorted(
    get_all_queries().keys() - {query.id for query in get_defined_queries()}
)


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def test_daily_features_prunes_columns_and_partitions_and_shuffles_once(lake, plan_of):
    lake.store(make_event("A", "e1"), make_event("A", "e1", TUE))
    features_df = daily_features(lake.events.read([MON]))
    assert len(features_df.inputFiles()) == 1
    assert get_scanned_columns(plan_of(features_df)) == {"event_type"}
    assert count_shuffles(plan_of(features_df)) == 1


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, awkward_snapshot, plan_of
):
    plan = plan_of(get_all_queries()["dedup_latest"](spark, awkward_snapshot))
    assert count_shuffles(plan) == 1
    assert "partial_max" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(event_id\)", plan)
    assert plan.count("try_cast") == 1


def test_features_from_raw_does_not_scan_payload(spark, awkward_snapshot, plan_of):
    plan = plan_of(get_all_queries()["features_from_raw"](spark, awkward_snapshot))
    expected_columns = {"landing_dt", "tenant_id", "event_id", "event_ts", "event_type"}
    assert get_scanned_columns(plan) == expected_columns


@pytest.mark.parametrize(
    "name, parser",
    [
        ("empty_input_check", "from_json"),
        ("raw_schema_drift", "parseJson"),
        ("visitor_features", "json_tuple"),
        ("purchase_attribution", "json_tuple"),
    ],
)
def test_json_is_parsed_once(spark, awkward_snapshot, plan_of, name, parser):
    assert (
        plan_of(get_all_queries()[name](spark, awkward_snapshot)).count(f"{parser}(")
        == 1
    )


def test_ingest_scans_json_once_despite_partition_sizing(lake, plan_of):
    lake.put(MON, "A", record("A", "e1"))
    clustered_df = cluster_by_partition(curate(lake.raw.read()), PARTITION_KEY)
    clustered_df.collect()
    assert plan_of(clustered_df).partition("Initial Plan")[0].count("Scan json") == 1


@pytest.mark.parametrize("name", QUERIES_WITHOUT_DEFINITION)
def test_queries_use_only_scalable_operators(
    spark, awkward_snapshot, only_scalable_plans, name
):
    get_all_queries()[name](spark, awkward_snapshot).collect()


def test_detects_unscalable_operator_upstream_of_materialization(
    spark, only_scalable_plans
):
    with pytest.raises(AssertionError):
        materialize(
            spark.range(9).selectExpr("row_number() OVER (ORDER BY id) AS place")
        )
