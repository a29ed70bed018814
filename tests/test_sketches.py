"""Tests that compare sketch estimates with exact results."""

import math

import pytest

from eventlake.functions.sql import FEED, IS_ACCEPTED, IS_VALID, VISITS
from eventlake.sketches import queries
from eventlake.sketches.quantiles import estimate_arrival_delays
from tests.comparing import run_sql, sorted_rows
from tests.lakes import make_delivered_record, make_dataframe, record

EXACT_VISITORS_SQL = f"""
SELECT tenant_id, grain, period_start, count(*), count(DISTINCT visitor)
FROM (
    SELECT tenant_id, visitor, unnest(['day', 'week', 'month', 'total']) AS grain,
        unnest([dt, date_trunc('week', dt)::DATE, date_trunc('month', dt)::DATE, NULL])
            AS period_start
    FROM {VISITS})
GROUP BY ALL
"""

EXACT_EVENTS_SQL = f"""
SELECT dt, tenant_id, count(*), count(DISTINCT event_id) FROM {FEED} WHERE {IS_ACCEPTED}
GROUP BY ALL
"""

ALL_DELAYS_SQL = f"""
SELECT landing_dt, tenant_id, list_sort(list(epoch_us(landed_at) - epoch_us(event_ts_ts)))
FROM {FEED} WHERE {IS_VALID} GROUP BY ALL
"""

KEY_COUNTS_SQL = """
SELECT tenant_id, event_id, count(*) FROM raw_events WHERE tenant_id <> '' AND event_id NOTNULL
GROUP BY ALL
"""


@pytest.fixture(params=["large_snapshot", "awkward_snapshot"])
def snapshot(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert that the last column is within 5% for nearly all rows and the others match exactly."""
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    errors = [
        (abs(row[-1] - exact_row[-1]), exact_row[-1])
        for row, exact_row in zip(estimated, exact)
    ]
    assert all(error <= max(0.15 * exact_count, 5) for error, exact_count in errors)
    assert sum(
        error <= max(0.05 * exact_count, 2) for error, exact_count in errors
    ) >= 0.95 * len(errors)
    assert all(1 <= row[-1] <= row[-2] for row in estimated)


def test_approx_active_visitors_is_within_tolerance_for_all_periods(spark, snapshot):
    estimated = sorted_rows(queries.approx_active_visitors(spark, snapshot))
    assert_close_counts(estimated, sorted_rows(run_sql(EXACT_VISITORS_SQL, snapshot)))


def test_approx_duplicate_rate_is_within_tolerance(spark, snapshot):
    rows = sorted_rows(queries.approx_duplicate_rate(spark, snapshot))
    assert_close_counts(
        [row[:-1] for row in rows], sorted_rows(run_sql(EXACT_EVENTS_SQL, snapshot))
    )
    assert all(
        rate == (records - events) / records for *_, records, events, rate in rows
    )


def test_delay_percentile_rank_error_is_within_half_percent(spark, snapshot):
    estimated = sorted_rows(queries.approx_arrival_delay(spark, snapshot))
    exact = sorted_rows(run_sql(ALL_DELAYS_SQL, snapshot))
    for row, (day, tenant, delays) in zip(estimated, exact, strict=True):
        assert row[:4] + row[-1:] == (day, tenant, len(delays), delays[0], delays[-1])
        assert list(row[3:]) == sorted(row[3:])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[4:]):
            min_rank = max(math.floor((quantile - 0.005) * len(delays)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(delays))
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_extreme_delay_percentiles_are_not_rounded_beyond_min_and_max(spark):
    future_record = record("A", "e1") | {"event_ts": "9999-12-31T23:59:59.999999Z"}
    (row,) = sorted_rows(
        estimate_arrival_delays(
            make_dataframe(spark, "raw_events", [make_delivered_record(future_record)])
        )
    )
    assert len(set(row[3:])) == 1


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, snapshot):
    counts = {row[:2]: row[2] for row in sorted_rows(run_sql(KEY_COUNTS_SQL, snapshot))}
    total = sum(counts.values())
    reported = sorted_rows(queries.approx_hot_event_keys(spark, snapshot))
    hot_keys = {key for key, count in counts.items() if count > total / 1000}
    assert hot_keys and hot_keys <= {row[:2] for row in reported}
    for tenant, event_id, estimate, total_count in reported:
        assert total_count == total
        assert (
            abs(estimate - counts[tenant, event_id])
            <= total / 2000
            <= counts[tenant, event_id]
        )
