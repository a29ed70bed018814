"""Tests for lease-based locking between concurrent jobs on the same lake."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from threading import Event

import pytest

from eventlake.plans import leases, rewrite
from eventlake.plans.features import build_features, run_days
from eventlake.plans.ingest import ingest_day
from eventlake.plans.merge import upsert_events
from eventlake.plans.rewrite import open_lake
from eventlake.sources.folders import Partition
from tests.lakes import (
    MON,
    TUE,
    make_delivered_record,
    make_event,
    make_dataframe,
    record,
)


def test_overlapping_leases_are_mutually_exclusive(spark, lake):
    active_scopes = []
    scopes = [None, [MON], [Partition(MON, "A")], [Partition(MON, "A"), TUE]]

    def hold_lease(scope: list | None) -> int:
        with open_lake(spark, lake.root, scope):
            active_scopes.append(scope)
            time.sleep(0.05)
            holder_count = len(active_scopes)
            active_scopes.remove(scope)
        return holder_count

    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(hold_lease, scopes * 3)) == {1}


def test_running_merge_is_not_preempted_and_blocks_only_its_partitions(
    spark, lake, monkeypatch
):
    lake.store(make_event("A", "e1"))
    lake.put(MON, "B", record("B", "e1"))
    staged = Event()
    resumed = Event()
    publish_calls = []
    original_publish = rewrite._publish

    def publish_when_resumed(*args: object) -> None:
        publish_calls.append(args)
        staged.set()
        resumed.wait(60)
        original_publish(*args)

    monkeypatch.setattr(rewrite, "_publish", publish_when_resumed)
    other_session = spark.newSession()
    late_df = make_dataframe(
        other_session, "raw_events", [make_delivered_record(record("A", "e2"))]
    )
    with ThreadPoolExecutor() as pool:
        merge_future = pool.submit(upsert_events, other_session, lake.root, late_df)
        assert staged.wait(60)
        ingest_day(spark, lake.root, MON, "B")
        build_future = pool.submit(build_features, spark, lake.root, MON)
        with pytest.raises(TimeoutError):
            build_future.result(timeout=2)
        resumed.set()
        merge_future.result(), build_future.result()
    assert len(publish_calls) == 1
    assert [row[:3] for row in lake.feature_rows()] == [(MON, "A", 2), (MON, "B", 1)]


def test_killed_job_blocks_others_only_until_lease_expires(spark, lake, monkeypatch):
    monkeypatch.setattr(leases, "LEASE_TIME", timedelta(seconds=4))
    lake.put(MON, "A", record("A", "e1"))
    stale_lease = leases.Lease(spark, lake.staging, leases.EVERYTHING)
    run_days(spark, lake.root, MON)
    started_at = lake.read("job_runs").toArrow()["started_at"][0].as_py()
    assert started_at - stale_lease.since >= leases.LEASE_TIME
    with pytest.raises(leases.LeaseLostError), stale_lease.publishing():
        pass


def test_running_job_renews_its_lease(spark, lake, monkeypatch):
    monkeypatch.setattr(leases, "LEASE_TIME", timedelta(seconds=3))

    def acquire_lease() -> None:
        with open_lake(spark, lake.root):
            pass

    with ThreadPoolExecutor() as pool, open_lake(spark, lake.root), pytest.raises(
        TimeoutError
    ):
        pool.submit(acquire_lease).result(timeout=6)
