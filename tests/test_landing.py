"""Tests for landing zone reads and writes."""

from eventlake.defaults import Period
from eventlake.quality import queries as reports
from eventlake.quality.lines import quarantine
from eventlake.session import session_settings
from eventlake.sources import queries as scans
from eventlake.sources.folders import Partition
from tests.comparing import sorted_rows
from tests.lakes import (
    MON,
    TUE,
    make_delivered_record,
    make_event,
    make_dataframe,
    record,
)


def test_read_lists_only_selected_partitions(lake):
    for day, tenant in ((MON, "A"), (MON, "B"), (TUE, "A")):
        lake.put(day, tenant, record(tenant, "e1", day))
    assert len(lake.raw.read([MON]).inputFiles()) == 2
    assert len(lake.raw.read_folders({Partition(MON, "A")}).inputFiles()) == 1


def test_repeated_landing_appends_only_missing_copies(spark, lake):
    duplicate_record = make_delivered_record(
        record("A", "e1", note='line\nbreak, "quote" and \x01', empty=None)
    )
    null_key_record = make_delivered_record(record(None, None)) | {"payload": {}}
    rows = [duplicate_record] * 3 + [
        null_key_record,
        make_delivered_record(record("", "e2"), TUE),
    ]
    for batch in (rows[2:4], rows, rows):
        lake.raw.land(make_dataframe(spark, "raw_events", batch))
    landed_df = lake.raw.read().select(
        "landing_dt", "landing_tenant", "tenant_id", "event_id"
    )
    expected = [(MON, "A", "A", "e1")] * 3 + [
        (MON, None, None, None),
        (TUE, None, "", "e2"),
    ]
    assert sorted_rows(landed_df) == expected


def test_line_numbers_are_preserved_across_input_splits(spark, lake):
    lake.put(MON, "a:b", *map(str, range(1, 501)), name="long 100%.json")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        lines_df = lake.raw.lines().select(
            "landing_tenant", "file_name", "line_no", "line"
        )
        actual = set(sorted_rows(lines_df))
    assert actual == {
        ("a:b", "long 100%.json", line_no, str(line_no)) for line_no in range(1, 501)
    }


def test_file_ids_match_between_raw_files_and_raw_lines(lake):
    lake.put(MON, "A", "{}", name="a.json")
    lake.put(MON, None, "[{}]", name="b.txt")
    lines_df = lake.read("raw_lines").select("file_id", "line")
    joined_df = lake.read("raw_files").join(lines_df, "file_id")
    actual_df = joined_df.select("landing_tenant", "file_name", "size_bytes", "line")
    assert sorted_rows(actual_df) == [
        ("A", "a.json", 3, "{}"),
        (None, "b.txt", 5, "[{}]"),
    ]


def test_quarantine_is_idempotent_and_preserves_other_days(lake):
    # The malformed line is synthetic test data.
    lake.put(MON, "A", record("A", "fine"), "", "{broken")
    lake.put(TUE, "A", record("A", "late", MON))
    for day in (MON, TUE, TUE):
        quarantine_df = quarantine(lake.raw.lines([day]), lake.quarantine)
    actual = sorted_rows(quarantine_df.select("landing_dt", "line_no", "reason"))
    assert actual == [(MON, 3, "malformed"), (TUE, 1, "late")]


def test_scans_read_all_days_unless_given_date_range(spark, lake):
    for day in (MON, TUE):
        lake.put(day, "A", record("A", "e1", day))
        lake.store(make_event("A", "e1", day))
    for scan in (scans.raw_partition_scan, scans.curated_day_scan):
        assert scan(spark, lake.root).count() == 2
        assert scan(spark, lake.root, Period(TUE, TUE)).count() == 1


def test_empty_files_are_listed_and_input_check_prunes_other_days(spark, lake):
    lake.store_flat(
        "tenant_roster", *({"tenant_id": t, "scheduled": True} for t in ("a:é", "B"))
    )
    lake.put(MON, "a:é", name="no bytes%.json")
    lake.put(TUE, "B", record("B", "e1", TUE))
    profile_df = reports.landing_file_profile(spark, lake.root)
    assert sorted_rows(profile_df.select("landing_tenant", "empty_files")) == [
        ("B", 0),
        ("a:é", 1),
    ]
    check_df = reports.empty_input_check(spark, lake.root, Period(MON, MON))
    assert sorted_rows(check_df.select("tenant_id", "status")) == [
        ("B", "missing"),
        ("a:é", "empty"),
    ]
    assert not [path for path in check_df.inputFiles() if f"dt={TUE}" in path]


def test_line_feed_is_the_only_line_separator(lake):
    lake.put(MON, "A", '{"tenant_id":\r"A"}', '{"tenant_id":"B"}\r', "\r")
    assert sorted_rows(lake.raw.read().select("tenant_id")) == [("A",), ("B",)]
    lines = sorted_rows(lake.raw.lines().select("line_no", "line"))
    assert lines == [(1, '{"tenant_id":\r"A"}'), (2, '{"tenant_id":"B"}'), (3, "")]


def test_md5_collisions_are_not_reported_as_duplicate_uploads(spark, lake):
    # A published pair of strings whose MD5 digests collide.
    template = (
        "TEXTCOLLBYfGiJUETHQ4h{}cKSMd5zYpgqf1YRDhkmxHkhPWptrkoyz28wnI9V0aHeAuaKnak"
    )
    for letter in "AE":
        lake.put(MON, "A", template.format(letter))
    assert reports.repeated_file_uploads(spark, lake.root).isEmpty()
