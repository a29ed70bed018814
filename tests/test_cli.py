"""Integration tests that run the CLI against a test data lake."""

from itertools import product

import pyarrow.parquet as pq
import pytest

from eventlake.cli import EXIT_FOLDERS_REMAIN, EXIT_NO_INPUT, main
from eventlake.sketches.distinct import (
    visitor_sketch_table,
    estimate_visitors_by_period,
)
from eventlake.streaming.ingest import VersionLog
from eventlake.streaming.visitors import LiveSessions
from tests.comparing import sorted_rows
from tests.lakes import (
    MON,
    THU,
    TUE,
    WED,
    at,
    make_delivered_record,
    make_event,
    record,
)


def test_batch_workflow_end_to_end(lake, tmp_path):
    roster = [{"tenant_id": tenant, "scheduled": tenant == "A"} for tenant in "AB"]
    lake.store_flat("tenant_roster", *roster)
    lake.store_flat(
        "raw_events", *(make_delivered_record(record(tenant, "e1")) for tenant in "ABC")
    )
    lake.put(TUE, "A", record("A", "e2", TUE), record("A", "late", kind="click"))

    def run(command: str, *options: object) -> int:
        return main([command, lake.root, *map(str, options)])

    assert run("land", "--records", lake.flat_table("raw_events")) == 0
    assert run("run", "--days", MON, "--scheduled") == 0
    assert run("ingest", "--days", MON, "--tenant", "B") == 0
    assert run("features", "--days", MON) == 0
    assert [row[:2] for row in lake.feature_rows()] == [(MON, "A"), (MON, "B")]
    assert run("ingest", "--days", f"{WED}..{THU}") == EXIT_NO_INPUT

    for command in ("catch-up", "quarantine", "rescue-late", "compact"):
        assert run(command, "--days", f"{MON}..{THU}") == 0
    assert lake.feature_rows()[0] == (MON, "A", 2, 0, 1, 0.0)
    assert pq.read_table(lake.quarantine)["reason"].to_pylist() == ["late"]

    assert (
        run(
            "query",
            "feature_reconciliation",
            "--days",
            MON,
            "--output",
            tmp_path / "out",
        )
        == 0
    )
    assert pq.read_table(tmp_path / "out")["status"].to_pylist() == ["ok"] * 4


@pytest.mark.parametrize(
    "command, state",
    [("resume", "failed"), ("reingest-stale", "success"), ("stream", None)],
)
def test_commands_discover_input_automatically(lake, command, state):
    job_run = {"attempt_id": 1, "job": "ingest", "run_date": MON, "tenant_id": "A"}
    lake.store_flat(
        "job_runs", job_run | {"state": state, "started_at": at(TUE, "00:05")}
    )
    lake.put(MON, "A", record("A", "e1"))
    assert main([command, lake.root]) == 0
    assert lake.event_keys() == [(MON, "A", "e1")]


def test_republishing_day_overwrites_only_that_partition(spark, lake):
    lake.store(
        make_event("A", "e1", visitor="v1", qty="2"),
        make_event("A", "e1", TUE, visitor="v1"),
    )
    for command, day in product(["flatten", "sketch"], [MON, TUE, TUE]):
        assert main([command, lake.root, "--days", str(day)]) == 0
    assert pq.read_table(lake.flat_events)["qty"].to_pylist() == [2, None]
    periods = estimate_visitors_by_period(
        visitor_sketch_table(spark, lake.visitor_sketches).read()
    )
    assert sorted_rows(periods.filter("grain = 'total'")) == [
        ("A", "total", None, 2, 1)
    ]


def test_watch_streams_from_landing_zone_or_events_directory(spark, lake):
    lake.put(MON, "A", record("A", "e1"), record("A", "e1"))
    assert main(["watch", lake.root, "--job", "versions"]) == 0
    assert VersionLog(spark, f"{lake.live}/versions").read().count() == 1

    lake.store(make_event("A", "e1", visitor="v1"))
    with pytest.raises(ValueError, match="needs a source"):
        main(["watch", lake.root, "--job", "sessions"])
    assert (
        main(["watch", lake.root, "--job", "sessions", "--source", lake.events.path])
        == 0
    )
    sessions = LiveSessions(spark, f"{lake.live}/sessions").read()
    assert sorted_rows(sessions.select("tenant_id", "visitor")) == [("A", "v1")]


@pytest.mark.parametrize(
    "command", [["expire", "--today", str(THU)], ["erase"], ["repair"]]
)
def test_prints_obsolete_partitions_without_deleting_them(lake, capsys, command):
    lake.store(make_event("A", "e1", TUE, visitor="v1") | {"dt": MON})
    lake.store_flat("tenant_roster", {"tenant_id": "A", "retention_days": 1})
    lake.store_flat("erasure_requests", {"tenant_id": "A", "visitor": "v1"})
    files_before = lake.files_of()
    assert main([*command, lake.root]) == EXIT_FOLDERS_REMAIN
    assert capsys.readouterr().out.splitlines() == [
        f"{lake.events.path}/dt={MON}/tenant_id=A"
    ]
    assert files_before <= lake.files_of()


@pytest.mark.parametrize("days", ["2024-02-30", "yesterday", f"{TUE}..{MON}"])
def test_rejects_invalid_days_before_starting_spark(days):
    with pytest.raises(SystemExit):
        main(["ingest", "lake", "--days", days])


@pytest.mark.parametrize("name", ["top_pages", "ingest_day"])
def test_query_rejects_unsupported_date_range(lake, name):
    with pytest.raises(ValueError, match=name):
        main(["query", lake.root, name, "--days", f"{MON}..{TUE}"])


@pytest.mark.parametrize("options", [[], ["--days", str(MON)], ["--tenant", "A"]])
def test_query_requires_explicit_day_and_tenant(lake, options):
    with pytest.raises(ValueError, match="needs --"):
        main(["query", lake.root, "ingest_tenant_day", *options])


def test_invalid_lake_root_raises_file_not_found(lake):
    with pytest.raises(FileNotFoundError):
        main(["query", lake.root, "feature_report"])
