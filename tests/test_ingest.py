"""Integration tests for ingestion and feature builds using files on disk."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from eventlake.operators.curate import EmptyInputError
from eventlake.operators.features import build_sorted_report
from eventlake.plans.features import build_features, run_days
from eventlake.plans.ingest import ingest_day, ingest_range, ingest_tenants
from tests.lakes import (
    MON,
    THU,
    TUE,
    WED,
    LocalLake,
    make_event,
    make_dataframe,
    record,
    stopped_while_replacing,
)


def test_daily_run_keeps_latest_versions_and_builds_features(spark, lake):
    lake.put(
        MON,
        "T1",
        record("T1", "e1", clock="10:00:00", kind="click", page="home"),
        record("T1", "e1", clock="10:00:05", kind="click", page="home"),
        record("T1", "e2", clock="11:00:00", page="pricing"),
    )
    lake.put(
        MON, "T2", record("T2", "a1", kind="click"), record("T2", "a2", kind="purchase")
    )
    for _ in range(2):
        run_days(spark, lake.root, MON)
        assert lake.event_keys("event_ts", "payload_json") == [
            (MON, "T1", "e1", f"{MON}T10:00:05Z", '{"page":"home"}'),
            (MON, "T1", "e2", f"{MON}T11:00:00Z", '{"page":"pricing"}'),
            (MON, "T2", "a1", f"{MON}T10:00:00Z", None),
            (MON, "T2", "a2", f"{MON}T10:00:00Z", None),
        ]
        assert lake.feature_rows() == [
            (MON, "T1", 2, 0, 1, 0.0),
            (MON, "T2", 2, 1, 1, 0.5),
        ]
        assert len(lake.files_of()) == 4


def test_filters_before_deduplicating_and_breaks_ties(spark, lake):
    # The malformed line and mistyped fields are synthetic test data.
    lake.put(
        MON,
        "A",
        *(
            record("A", "by-type", kind=event_type)
            for event_type in ("purchase", "view", None)
        ),
        *(record("A", "by-payload", v=value) for value in ("2", "1")),
        record("A", "off-day", kind="click"),
        record("A", "off-day") | {"event_ts": f"{MON}T23:30:00-02:00"},
        record("A", "typed", qty=2, gift=True, note=None),
        record("A", 9) | {"payload": "text"},
        record("A", "", kind=None),
        record("A", "no-time") | {"event_ts": "10:00:00"},
        *(record(tenant, "no-tenant") for tenant in (None, "")),
        record("A", None),
        "{broken",
    )
    ingest_day(spark, lake.root, MON)
    assert lake.event_keys("event_type", "payload_json") == [
        (MON, "A", "", None, None),
        (MON, "A", "9", "view", None),
        (MON, "A", "by-payload", "view", '{"v":"2"}'),
        (MON, "A", "by-type", "view", None),
        (MON, "A", "off-day", "click", None),
        (MON, "A", "typed", "view", '{"qty":"2","gift":"true","note":null}'),
    ]


def test_all_tenant_ingest_reads_only_json_from_day_and_tenant_directories(spark, lake):
    lake.put(MON, None, record("007", "under-the-day"))
    lake.put(MON, "7", record("7", "own"), record("007", "misfiled"))
    for name in ("part.json.tmp", "part.JSON"):
        lake.put(MON, "7", record("7", name), name=name)
    ingest_day(spark, lake.root, MON, tenant="")
    expected = [
        (MON, "007", "misfiled"),
        (MON, "007", "under-the-day"),
        (MON, "7", "own"),
    ]
    assert lake.event_keys() == expected


def test_misrouted_record_does_not_overwrite_other_tenant_partition(spark, lake):
    lake.store(
        make_event("A", "old"), make_event("B", "old"), make_event("A", "old", TUE)
    )
    unchanged_files = lake.files_of("tenant_id=B") | lake.files_of(f"dt={TUE}")
    lake.put(MON, "A", record("A", "new"), record("B", "misfiled"))
    ingest_day(spark, lake.root, MON, "A")
    assert lake.event_keys() == [
        (MON, "A", "new"),
        (MON, "B", "old"),
        (TUE, "A", "old"),
    ]
    assert unchanged_files < lake.files_of()


def test_tenant_ids_are_not_treated_as_glob_patterns(spark, lake):
    selected_tenants = ["*", "a b", "a%20b", "a/b", "{a,b}"]
    for tenant in [*selected_tenants, "a", "a+b", "A B"]:
        lake.put(MON, tenant, record(tenant, "own"), record("*", f"from {tenant}"))
    ingest_tenants(spark, lake.root, MON, [*selected_tenants, "silent"])
    expected = {(MON, t, "own") for t in selected_tenants} | {
        (MON, "*", f"from {t}") for t in selected_tenants
    }
    assert set(lake.event_keys()) == expected


@pytest.mark.parametrize(
    "day, tenant", [(TUE, None), (WED, None), (MON, "B"), (TUE, "A")]
)
def test_run_with_empty_input_fails_without_writing(spark, lake, day, tenant):
    lake.put(MON, "A", record("A", "e1"))
    lake.put(TUE, "A", "", "[]")
    lake.put(TUE, "B")
    with pytest.raises(EmptyInputError):
        run_days(spark, lake.root, day, tenants=tenant and [tenant])
    assert not Path(lake.root, "curated").exists()


def test_preserves_existing_partitions_when_all_records_are_rejected(spark, lake):
    lake.store(make_event("A", "old"))
    files_before = lake.files_of()
    lake.put(MON, "A", record("A", "early", TUE))
    ingest_day(spark, lake.root, MON)
    assert lake.files_of() == files_before


def test_backfill_matches_individual_daily_runs(spark, lake, tmp_path):
    daily_lake = LocalLake(spark, str(tmp_path / "by-day"))
    for target_lake in (lake, daily_lake):
        for day in (MON, TUE, THU):
            target_lake.put(
                day, "A", record("A", "every-day", day), record("A", f"of {day}", MON)
            )
    ingest_range(spark, lake.root, MON, THU)
    for day in (THU, MON, TUE):
        ingest_day(spark, daily_lake.root, day)
    assert lake.event_keys("event_ts") == daily_lake.event_keys("event_ts")
    assert len(lake.event_keys()) == 4


def test_feature_build_reads_only_requested_days_and_preserves_other_rows(spark, lake):
    lake.store(
        make_event("A", "e1"),
        make_event("A", "e1", TUE, kind="purchase"),
        make_event(None, "e1", TUE),
    )
    build_features(spark, lake.root, MON)
    for path, _ in lake.files_of(f"events/dt={MON}"):
        path.write_text("made unreadable for the test")
    build_features(spark, lake.root, TUE, WED)
    assert lake.feature_rows() == [
        (MON, "A", 1, 0, 0, 0.0),
        (TUE, "A", 1, 1, 0, 1.0),
        (TUE, None, 1, 0, 0, 0.0),
    ]
    with pytest.raises(EmptyInputError):
        build_features(spark, lake.root, WED, THU)


def test_daily_run_can_be_retried_after_crash_between_stages(spark, lake):
    lake.store(make_event("B", "old"))
    lake.put(MON, "A", record("A", "e1", kind="click"))
    with stopped_while_replacing(lake.features):
        run_days(spark, lake.root, MON)
    run_days(spark, f"file://{lake.root}/", MON)
    assert lake.feature_rows() == [(MON, "A", 1, 0, 1, 0.0), (MON, "B", 1, 0, 0, 0.0)]


def test_report_is_sorted_lexicographically(spark):
    rows = [
        make_event(tenant, "e1", day)
        for day in (TUE, MON)
        for tenant in ("t2", "t10", None, "T3")
    ]
    report = build_sorted_report(
        make_dataframe(spark, "curated_events", rows)
    ).collect()
    expected = [
        (str(day), tenant) for day in (MON, TUE) for tenant in (None, "T3", "t10", "t2")
    ]
    assert [(row.dt, row.tenant_id) for row in report] == expected
    assert [row.position for row in report] == list(range(1, 9))


def test_overlong_tenant_id_raises_descriptive_error_without_writing(spark, lake):
    lake.put(MON, "A", record("A", "e1"), record("x" * 245, "e1"))
    lake.put(TUE, "A", record("A", "e1", TUE), record("long:" * 36, "e1", TUE))
    ingest_day(spark, lake.root, MON)
    with pytest.raises(
        PySparkException, match="tenant_id is too long for a folder name: long:"
    ):
        ingest_day(spark, lake.root, TUE)
    assert lake.events.partitions() == {(MON, "A"), (MON, "x" * 245)}
