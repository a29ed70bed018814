"""Tests for streaming jobs with out-of-order events and replayed micro-batches."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from eventlake.schemas import DATASETS
from eventlake.streaming import ingest, sql, tenants, visitors
from eventlake.streaming.job import StreamJob
from tests.comparing import assert_same_table, run_sql, sorted_rows
from tests.lakes import MON, TUE, at, make_delivered_record, make_event, record

JOBS = [
    (ingest.LiveDailyFeatures, "raw_events", sql.STREAM_DAILY_FEATURES),
    (ingest.VersionLog, "raw_events", sql.STREAM_DROP_REDELIVERIES),
    (ingest.RecordRouter, "raw_events", sql.STREAM_LATE_EVENT_ROUTING),
    (tenants.SilenceAlerts, "raw_events", sql.STREAM_SILENCE_ALERTS),
    (tenants.SlidingFeatures, "curated_events", sql.STREAM_SLIDING_FEATURES),
    (visitors.LiveSessions, "curated_events", sql.STREAM_SESSIONS),
    (visitors.ClickPurchaseJoin, "curated_events", sql.STREAM_CLICK_PURCHASE_JOIN),
]
JOB_NAMES = [job.__name__ for job, *_ in JOBS]


class FileStreamHarness:
    """Run a streaming job against a file source, writing one input file per micro-batch."""

    def __init__(self, spark, base_dir: Path, job: type[StreamJob], dataset: str):
        self.job = job(spark, str(base_dir / "job"))
        self._schema = DATASETS[dataset]
        self._arrivals = base_dir / "arrivals"
        self._arrivals.mkdir()
        self.source = spark.readStream.schema(self._schema).parquet(str(self._arrivals))

    def send(self, *rows: dict) -> None:
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(self._schema))
        pq.write_table(
            table, self._arrivals / f"{len(list(self._arrivals.iterdir()))}.parquet"
        )
        self.job.drain(self.source)

    def result(self, *columns: str) -> list[tuple]:
        return sorted_rows(self.job.read().select(*columns or "*"))


def delete_batch_commit(job: StreamJob, batch_id: int) -> None:
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    (commits_dir,) = Path(job.folder, "_progress").glob("*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job, dataset, definition", JOBS, ids=JOB_NAMES)
def test_results_are_unaffected_by_event_order_and_replays(
    spark, tmp_path, awkward_snapshot, job, dataset, definition
):
    rows = pq.read_table(f"{awkward_snapshot}/{dataset}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    harness = FileStreamHarness(spark, tmp_path, job, dataset)
    harness.send(*rows[0::3])
    harness.send(*rows[1::3])
    delete_batch_commit(harness.job, 1)
    harness.send(*rows[2::3])
    result_df = harness.job.read()
    if job is ingest.RecordRouter:
        result_df = ingest.summarize_routes(result_df)
    assert_same_table(result_df, run_sql(definition, awkward_snapshot))


def test_continuous_ingest_keeps_latest_versions_after_replay(spark, lake):
    job = ingest.ContinuousIngest(spark, lake.root)
    # The malformed line is synthetic test data.
    lake.put(MON, "A", record("A", "e1"), record("A", "e2"), "{broken")
    job.drain(lake.raw.stream(10))
    delete_batch_commit(job, 0)
    newer = record("A", "e1", clock="11:00:00")
    older = record("A", "e2", clock="09:00:00")
    lake.put(MON, None, newer, older, record("A", "early", TUE))
    job.drain(lake.raw.stream(10))
    expected = [
        (MON, "A", "e1", f"{MON}T11:00:00Z"),
        (MON, "A", "e2", f"{MON}T10:00:00Z"),
    ]
    assert lake.event_keys("event_ts") == expected


@pytest.mark.parametrize("job", [ingest.ContinuousIngest, ingest.LiveDailyFeatures])
def test_rows_written_per_batch_stay_constant(spark, tmp_path, job):
    harness, rows_written, seen_files = (
        FileStreamHarness(spark, tmp_path, job, "raw_events"),
        [],
        set(),
    )
    for batch in range(4):
        harness.send(
            *(make_delivered_record(record("A", f"e{batch}-{i}")) for i in range(1000))
        )
        paths = Path(harness.job.folder).rglob("*.parquet")
        current_files = {(path, path.stat().st_mtime_ns) for path in paths}
        rows_written.append(
            sum(
                pq.read_metadata(path).num_rows
                for path, _ in current_files - seen_files
            )
        )
        seen_files = current_files
    assert rows_written == [rows_written[0]] * 4 and rows_written[0] <= 1002


def test_click_purchase_join_emits_all_pairs_for_hot_key(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, visitors.ClickPurchaseJoin, "curated_events"
    )
    harness.send(
        *(make_event("A", f"c{n}", kind="click", visitor="busy") for n in range(2500))
    )
    harness.send(
        *(make_event("A", f"p{n}", kind="purchase", visitor="busy") for n in range(40))
    )
    assert (
        harness.job.read().count() == harness.job.read().distinct().count() == 100_000
    )


def test_revised_event_type_updates_click_and_purchase_counts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, ingest.LiveDailyFeatures, "raw_events")
    harness.send(make_delivered_record(record("A", "e1", kind="click")))
    assert harness.result() == [(MON, "A", 1, 0, 1, 0.0)]
    harness.send(
        make_delivered_record(record("A", "e1", clock="11:00:00", kind="purchase"))
    )
    assert harness.result() == [(MON, "A", 1, 1, 0, 1.0)]


def test_sliding_windows_drop_late_events_when_max_lateness_is_set(spark, tmp_path):
    job = partial(tenants.SlidingFeatures, max_lateness="1 hour")
    harness = FileStreamHarness(spark, tmp_path, job, "curated_events")
    for day in (MON, TUE, TUE, MON):
        harness.send(make_event("A", "e1", day))
    assert harness.result("event_count") == [(1,)] * 4 + [(2,)] * 4


def test_silence_alert_opens_during_inactivity_and_closes_on_resume(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, tenants.SilenceAlerts, "raw_events")
    harness.send(
        make_delivered_record(record("A", "e1"), MON, "08:00"),
        make_delivered_record(record("B", "e1"), MON, "09:01"),
    )
    assert harness.result("tenant_id", "resumed_at") == [("A", None)]
    harness.send(make_delivered_record(record("A", None), MON, "09:30"))
    assert harness.result("tenant_id", "resumed_at") == [
        ("A", at(MON, "09:30").replace(tzinfo=None))
    ]


def test_late_records_split_then_retract_alert_spanning_midnight(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, tenants.SilenceAlerts, "raw_events")

    def send_and_get_alerts(*arrivals: tuple) -> list[str]:
        harness.send(
            *(
                make_delivered_record(record("A", "e1"), *arrival)
                for arrival in arrivals
            )
        )
        return [
            f"{start:%H:%M}-{end:%H:%M}"
            for start, end in harness.result("silent_from", "resumed_at")
        ]

    assert send_and_get_alerts((MON, "22:00"), (TUE, "01:00")) == ["22:00-01:00"]
    assert send_and_get_alerts((MON, "23:30")) == ["22:00-23:30", "23:30-01:00"]
    assert send_and_get_alerts((MON, "20:00"), (MON, "23:00"), (TUE, "00:30")) == [
        "20:00-22:00"
    ]


def test_silence_alerts_use_no_state_store_and_do_not_reread_earlier_days(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, tenants.SilenceAlerts, "raw_events")
    arrivals = [(MON, "08:00"), (MON, "23:50"), (TUE, "00:10")]
    harness.send(
        *(make_delivered_record(record("A", "e1"), *arrival) for arrival in arrivals)
    )
    (previous_day_file,) = Path(harness.job.folder).glob(f"*/day={MON}/*/*.parquet")
    original_content = previous_day_file.read_bytes()
    # Deliberately corrupt the file so that the batch fails if it reads it.
    previous_day_file.write_bytes(b"no table")
    harness.send(make_delivered_record(record("A", "e1"), TUE, "03:00"))
    previous_day_file.write_bytes(original_content)
    assert len(harness.result()) == 2
    assert not list(Path(harness.job.folder).glob("_progress/*/state"))


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, visitors.LiveSessions, "curated_events"
    )
    harness.send(make_event("A", "e1", MON, "23:40", visitor="v"))
    harness.send(make_event("A", "e2", TUE, "00:40", visitor="v"))
    assert harness.result("event_count") == [(1,), (1,)]
    harness.send(make_event("A", "e3", TUE, "00:10", visitor="v"))
    assert harness.result("event_count") == [(3,)]


def test_click_purchase_join_matches_at_window_boundary_in_either_order(
    spark, tmp_path
):
    harness = FileStreamHarness(
        spark, tmp_path, visitors.ClickPurchaseJoin, "curated_events"
    )
    harness.send(make_event("A", "first", TUE, "00:20", "purchase", visitor="v"))
    harness.send(make_event("A", "click", MON, "23:50", "click", visitor="v"))
    harness.send(make_event("A", "second", TUE, "00:20", "purchase", visitor="v"))
    assert harness.result("purchase_event_id") == [("first",), ("second",)]


@pytest.mark.parametrize("job, dataset", [case[:2] for case in JOBS], ids=JOB_NAMES)
def test_job_handles_empty_batch(spark, tmp_path, job, dataset):
    harness = FileStreamHarness(spark, tmp_path, job, dataset)
    harness.send()
    assert harness.result() == []


def test_read_ignores_uncommitted_files(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        ingest.RecordRouter(spark, lake.live)
    job = ingest.RecordRouter(spark, str(tmp_path / "routes"))
    lake.put(MON, "A", record("A", "e1"))
    job.drain(lake.raw.stream(10))
    (committed_file,) = Path(job.folder).rglob("*.parquet")
    shutil.copy(committed_file, committed_file.with_name("part-uncommitted.parquet"))
    assert job.read().count() == 1
