"""Tests for lake mirroring and lakes on non-local file systems."""

from pathlib import Path
from uuid import uuid4

import pytest

from eventlake.plans.features import build_features, run_days
from eventlake.plans.merge import upsert_events
from eventlake.plans.mirror import MirrorError, mirror_lake
from eventlake.sources.tables import PartitionedTable
from tests.comparing import assert_same_table, sorted_rows
from tests.lakes import (
    MON,
    LocalLake,
    at,
    make_delivered_record,
    make_event,
    make_dataframe,
    record,
    stopped_while_replacing,
)


@pytest.fixture
def mounted(spark, tmp_path: Path) -> tuple[str, LocalLake]:
    """Return a lake's ViewFS root URI and a LocalLake for its backing directory."""
    mount_table = f"store{uuid4().hex}"
    local_dir = tmp_path / "disk"
    local_dir.mkdir()
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mnt", local_dir.as_uri()
    )
    return f"viewfs://{mount_table}/mnt/lake", LocalLake(spark, str(local_dir / "lake"))


def test_daily_run_and_merge_support_non_local_file_system(spark, mounted):
    root, local_lake = mounted
    local_lake.put(MON, "a:b", record("a:b", "e1"), record("a:b", "e2"))
    run_days(spark, root, MON)
    late_records = [
        make_delivered_record(record("a:b", event_id, clock="11:00:00", kind="click"))
        for event_id in ("e2", "e3")
    ]
    upsert_events(
        spark,
        root,
        make_dataframe(spark, "raw_events", late_records),
        with_features=True,
    )
    assert [event_type for *_, event_type in local_lake.event_keys("event_type")] == [
        "view",
        "click",
        "click",
    ]
    assert local_lake.feature_rows() == [(MON, "a:b", 3, 0, 2, 0.0)]
    assert (
        sorted_rows(local_lake.read("job_runs").select("state")) == [("success",)] * 2
    )


def test_mirror_copies_only_changed_partitions_after_crash(spark, lake, mounted):
    mirror_root, mirror = mounted
    lake.store(
        make_event("same", "e1"),
        make_event("same", "e2"),
        make_event("007", "e1"),
        make_event(None, "e1"),
    )
    build_features(spark, lake.root, MON)
    time_shifted_event = make_event("007", "e1") | {
        "event_ts_ts": at(MON, "10:00:00.000001")
    }
    mirror.store(
        make_event("same", "e2"), time_shifted_event, make_event("stray", "e1")
    )
    mirror.store(make_event("same", "e1"))
    unchanged_files = lake.files_of() | mirror.files_of("tenant_id=s")

    with stopped_while_replacing(LocalLake(spark, mirror_root).events):
        mirror_lake(spark, lake.root, mirror_root)
    report_df = (
        mirror_lake(spark, lake.root, mirror_root)
        .filter("dataset = 'events'")
        .drop("dataset", "dt")
    )
    assert sorted_rows(report_df) == [
        ("007", "replaced", 1, 1),
        ("same", "kept", 2, 2),
        ("stray", "only_in_mirror", 1, 1),
        (None, "added", 0, 1),
    ]
    assert unchanged_files < lake.files_of() | mirror.files_of()
    assert_same_table(
        mirror.events.read().filter("NOT tenant_id <=> 'stray'"), lake.events.read()
    )
    assert mirror.feature_rows() == lake.feature_rows()
    rerun_report_df = mirror_lake(spark, lake.root, mirror_root)
    assert {row.action for row in rerun_report_df.collect()} == {
        "kept",
        "only_in_mirror",
    }


def test_mirror_fails_when_copy_differs_from_source(spark, lake, tmp_path, monkeypatch):
    lake.store(make_event("A", "e1"), make_event("A", "e2"))
    # Simulate losing a row during the copy.
    monkeypatch.setattr(
        PartitionedTable,
        "replace_partitions",
        lambda table, rows: table.append(rows.limit(1)),
    )
    with pytest.raises(MirrorError):
        mirror_lake(spark, lake.root, str(tmp_path / "mirror"))
