"""Tests for backfilling gaps, resuming failed runs and reingesting stale partitions."""

from eventlake.plans.features import run_days
from eventlake.plans.ingest import ingest_day, ingest_tenants
from eventlake.plans.recovery import catch_up, reingest_stale, resume_failed
from eventlake.plans.run_log import INGEST, RunLog
from eventlake.sources.folders import Partition
from tests.comparing import sorted_rows
from tests.lakes import (
    MON,
    THU,
    TUE,
    WED,
    at,
    make_event,
    make_dataframe,
    record,
    stopped_while_replacing,
)


def attempt(attempt_id: int, tenant: str, state: str | None) -> dict:
    base_run = {
        "job": "ingest",
        "run_date": MON,
        "try_number": 1,
        "started_at": at(TUE, "00:05"),
    }
    return base_run | {"attempt_id": attempt_id, "tenant_id": tenant, "state": state}


def get_log_entries_after(lake, attempt_id: int) -> list[tuple]:
    newer_runs_df = lake.read("job_runs").filter(f"attempt_id > {attempt_id}")
    return sorted(newer_runs_df.select("attempt_id", "tenant_id", "state").collect())


def test_catch_up_backfills_only_missing_partitions(spark, lake):
    for day in (MON, TUE, WED):
        lake.put(day, "A", record("A", "e1", day))
    lake.put(MON, "sent-nothing", "")
    run_days(spark, lake.root, MON)
    ingest_day(spark, lake.root, WED)
    files_before = lake.files_of()

    written_df = catch_up(spark, lake.root, MON, THU)
    assert sorted_rows(written_df.select("dt", "reingested")) == [
        (TUE, True),
        (WED, False),
    ]
    files_after = lake.files_of()
    assert files_before < files_after

    assert catch_up(spark, lake.root, MON, THU).isEmpty()
    assert lake.files_of() == files_after


def test_resume_logs_each_outcome_and_skips_successful_runs(spark, lake):
    states = {"done": "success", "cut": "running", "empty": None, "rejected": "failed"}
    lake.store_flat(
        "job_runs", *(attempt(i, *pair) for i, pair in enumerate(states.items(), 1))
    )
    lake.put(MON, "done", record("done", "new"))
    lake.put(MON, "cut", record("cut", "new"), record("done", "misfiled"))
    lake.put(MON, "rejected", record("rejected", None))
    lake.store(make_event("done", "old"))

    with stopped_while_replacing(lake.events):
        resume_failed(spark, lake.root)
    assert [state for *_, state in get_log_entries_after(lake, 4)] == ["failed"] * 3

    resume_failed(spark, lake.root)
    assert lake.event_keys() == [(MON, "cut", "new"), (MON, "done", "old")]
    expected_entries = [
        (8, "cut", "success"),
        (9, "empty", "failed"),
        (10, "rejected", "success"),
    ]
    assert get_log_entries_after(lake, 7) == expected_entries

    files_before = lake.files_of()
    resume_failed(spark, lake.root)
    assert get_log_entries_after(lake, 10) == [(11, "empty", "failed")]
    assert lake.files_of() == files_before


def test_stale_partition_is_reingested_once(spark, lake):
    lake.store_flat("job_runs", attempt(1, "A", "success"), attempt(2, "B", "failed"))
    for tenant in "AB":
        lake.put(MON, tenant, record(tenant, "landed-after-the-run"))
    written_df = reingest_stale(spark, lake.root, lake.raw.files())
    assert sorted_rows(written_df.select("tenant_id")) == [("A",)]
    assert reingest_stale(spark, lake.root, lake.raw.files()).isEmpty()


def test_catch_up_refreshes_counts_after_crash_between_writes(spark, lake):
    lake.put(MON, "A", record("A", "e1"), record("A", "e2"))
    stale_row = {"dt": MON, "tenant_id": "A", "event_count": 99}
    lake.features.append(make_dataframe(spark, "daily_features", [stale_row]))
    with stopped_while_replacing(lake.features):
        catch_up(spark, lake.root, MON, TUE)
    assert sorted_rows(catch_up(spark, lake.root, MON, TUE)) == [
        (MON, "A", 2, 0, 0, 0.0, True)
    ]
    assert catch_up(spark, lake.root, MON, TUE).isEmpty()


def test_regular_runs_create_run_log_used_for_recovery(spark, lake):
    lake.put(MON, "A", record("A", "e1"), record("A", "e1"), record("A", "e2"))
    lake.put(MON, "rejected", record("rejected", None))
    lake.store(make_event("rejected", "old"))
    run_days(spark, lake.root, MON, tenants=["A", "late", "rejected"])
    log_df = (
        lake.read("job_runs").filter("started_at <= ended_at").orderBy("attempt_id")
    )
    assert log_df.select(
        "attempt_id", "job", "tenant_id", "state", "rows_written"
    ).collect() == [
        (1, "ingest", "A", "success", 2),
        (2, "ingest", "late", "failed", 0),
        (3, "ingest", "rejected", "success", 0),
        (4, "features", None, "success", 2),
    ]

    lake.put(MON, "late", record("late", "e1"))
    lake.put(MON, "A", record("A", "e3"))
    assert sorted_rows(resume_failed(spark, lake.root).select("tenant_id")) == [
        ("late",)
    ]
    assert reingest_stale(spark, lake.root, lake.raw.files()).count() == 3


def test_in_progress_attempt_is_logged_as_running(spark, lake):
    lake.put(MON, "B", record("B", "e1"))
    with RunLog(lake).attempts(INGEST, [Partition(MON, "A")], at(TUE, "00:05")):
        ingest_tenants(spark, lake.root, MON, ["B"])
        assert get_log_entries_after(lake, 0) == [
            (1, "A", "running"),
            (2, "B", "success"),
        ]
