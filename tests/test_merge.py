"""Tests for upserts into the curated table, including crash recovery."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import explode, lit, raise_error, sequence

from eventlake.plans.features import build_features, run_days
from eventlake.plans.ingest import ingest_day
from eventlake.plans.maintenance import clean_up_interrupted_jobs
from eventlake.plans.merge import rescue_late_events, upsert_events
from eventlake.plans.rewrite import open_lake, rewrite_events
from eventlake.session import session_settings
from tests.comparing import sorted_rows
from tests.lakes import (
    MON,
    TUE,
    WED,
    make_delivered_record,
    make_event,
    make_dataframe,
    record,
    stopped_while_moving,
    stopped_while_replacing,
)

STORED = [
    make_event("A", "kept"),
    make_event("A", "revised"),
    make_event("B", "same"),
    make_event(None, "old"),
]
INCOMING = [
    make_delivered_record(record("A", "kept", clock="09:00:00", kind="click")),
    make_delivered_record(record("A", "revised", clock="11:00:00", kind="click")),
    make_delivered_record(
        record("A", "revised", clock="12:00:00", kind="purchase"), WED
    ),
    make_delivered_record(record("A", "late"), TUE),
    make_delivered_record(record("A", "early", TUE)),
    make_delivered_record(record("B", "same")),
]
MERGED = [
    (MON, "A", "kept", "view"),
    (MON, "A", "late", "view"),
    (MON, "A", "revised", "purchase"),
    (MON, "B", "same", "view"),
    (MON, None, "old", "view"),
]


def merge(lake, records: list[dict]) -> list[tuple]:
    incoming_df = make_dataframe(lake.spark, "raw_events", records)
    return sorted_rows(
        upsert_events(lake.spark, lake.root, incoming_df, with_features=True)
    )


def test_merge_rewrites_events_and_features_only_for_changed_partitions(spark, lake):
    lake.store(*STORED)
    build_features(spark, lake.root, MON)
    unchanged_files = lake.files_of() - lake.files_of("tenant_id=A")
    assert merge(lake, INCOMING) == [(MON, "A", 3, 1, 0, 1 / 3, 1, 1)]
    assert lake.event_keys("event_type") == MERGED
    files_after_merge = lake.files_of()
    assert unchanged_files < files_after_merge

    assert merge(lake, INCOMING) == []
    assert lake.files_of() == files_after_merge
    assert not any(Path(lake.staging).iterdir())


def test_merge_is_independent_of_batch_order(lake):
    lake.store(*STORED)
    for batch in (INCOMING[2:], INCOMING[:2]):
        merge(lake, batch)
    assert lake.event_keys("event_type") == MERGED


def test_merge_rewrites_only_files_with_updated_rows(lake):
    lake.store(make_event("A", "other"))
    unchanged_files = lake.files_of()
    lake.store(make_event("A", "revised"))
    merge(lake, INCOMING)
    assert unchanged_files < lake.files_of()
    assert len(lake.files_of(f"events/dt={MON}/tenant_id=A")) == 3


def test_large_checksummed_file_is_rewritten_as_multiple_files_after_crash(spark, lake):
    event_ids = explode(sequence(lit(1), lit(5000)).cast("array<string>"))
    events_df = make_dataframe(
        spark, "curated_events", [make_event("a:%", "")]
    ).withColumn("event_id", event_ids)
    writer = events_df.write.option("parquet.block.size", 4096).partitionBy(
        "dt", "tenant_id"
    )
    writer.parquet(lake.events.path)
    updates = [
        make_delivered_record(record("a:%", "7", clock="11:00:00", kind="click"))
    ]
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "8k"}
    with session_settings(spark, small_split_conf), stopped_while_moving(1):
        merge(lake, updates)
    merge(lake, updates)
    assert len(lake.files_of("events/")) > 1
    assert sorted_rows(lake.events.read().groupBy("event_type").count()) == [
        ("click", 1),
        ("view", 4999),
    ]


@pytest.mark.parametrize(
    "moves, drop_next", [(0, False), (1, False), (1, True), (2, False)]
)
def test_crash_during_file_move_or_after_deletion_loses_no_rows(lake, moves, drop_next):
    lake.store(*STORED)
    with stopped_while_moving(moves, drop_next):
        merge(lake, INCOMING)
    merge(lake, INCOMING)
    assert lake.event_keys("event_type") == MERGED


def test_retry_refreshes_features_after_crash_between_writes(lake):
    lake.store(*STORED)
    with stopped_while_replacing(lake.features):
        merge(lake, INCOMING)
    merge(lake, INCOMING)
    assert lake.feature_rows() == [(MON, "A", 3, 1, 0, 1 / 3)]


def test_recovered_rewrite_does_not_overwrite_newer_data(spark, lake):
    lake.put(MON, "A", record("A", "ingested-later"))
    with stopped_while_moving(0):
        merge(lake, INCOMING[:1])
    ingest_day(spark, lake.root, MON)
    clean_up_interrupted_jobs(spark, lake.root, shutil.rmtree)
    assert lake.event_keys() == [(MON, "A", "ingested-later")]
    assert not list(Path(lake.staging).glob("*/files"))


def test_staging_failure_leaves_table_unchanged_and_no_ready_marker(lake):
    lake.store(*STORED)
    files_before = lake.files_of()
    failing_df = lake.events.read().filter(
        raise_error("made to fail for the test").isNull()
    )
    with pytest.raises(PySparkException), open_lake(
        lake.spark, lake.root
    ) as leased_lake:
        rewrite_events(leased_lake, failing_df)
    assert lake.files_of() == files_before
    assert not list(Path(lake.staging).rglob("READY"))


def test_late_arriving_records_are_merged_within_max_lag(spark, lake):
    lake.put(MON, "A", record("A", "on-time"))
    lake.put(
        TUE,
        "A",
        record("A", "one-day-late", kind="click"),
        record("A", "not-late", TUE),
    )
    lake.put(WED, "A", record("A", "two-days-late"))
    run_days(spark, lake.root, MON)
    rescue_late_events(spark, lake.root, TUE, WED, max_lag_days=1)
    assert lake.event_keys() == [(MON, "A", "on-time"), (MON, "A", "one-day-late")]
    assert lake.feature_rows() == [(MON, "A", 2, 0, 1, 0.0)]
