"""Tests for empty snapshots: jobs that require input fail and other queries return no rows."""

import pytest

from eventlake.catalog import get_all_queries
from eventlake.operators.curate import EmptyInputError

QUERIES_REQUIRING_INPUT = [
    "backfill_features",
    "backfill_range",
    "build_features_day",
    "daily_run",
    "ingest_day",
    "ingest_tenant_day",
    "ingest_tenants",
    "require_non_empty",
]


@pytest.mark.parametrize("name", QUERIES_REQUIRING_INPUT)
def test_jobs_requiring_input_raise_empty_input_error(spark, empty_snapshot, name):
    with pytest.raises(EmptyInputError):
        get_all_queries()[name](spark, empty_snapshot)


def test_daily_run_without_input_is_logged_as_failed(spark, empty_snapshot):
    run_log_df = get_all_queries()["record_daily_runs"](spark, empty_snapshot)
    assert run_log_df.select("job", "last_state", "rows_written").collect() == [
        ("features", "failed", 0)
    ]


@pytest.mark.parametrize(
    "name",
    sorted(get_all_queries().keys() - {*QUERIES_REQUIRING_INPUT, "record_daily_runs"}),
)
def test_other_queries_return_no_rows(spark, empty_snapshot, name):
    assert get_all_queries()[name](spark, empty_snapshot).collect() == []
