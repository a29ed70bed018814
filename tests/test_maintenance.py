"""Tests for partition repair, compaction, retention and erasure."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit, sequence

from eventlake.plans.erasure import erase_visitors
from eventlake.plans.features import build_features
from eventlake.plans.maintenance import (
    compact,
    expire_partitions,
    find_fragmented_partitions,
    profile_partitions,
    repair_days,
)
from eventlake.quality.consistency import compute_partition_checksums
from tests.comparing import sorted_rows
from tests.lakes import (
    MON,
    THU,
    TUE,
    WED,
    SimulatedCrash,
    make_event,
    make_dataframe,
    stopped_while_replacing,
)


def stop_instead_of_removing(path: str) -> None:
    raise SimulatedCrash(path)


def test_repair_moves_events_without_data_loss_on_crash_before_deletion(spark, lake):
    misplaced_event = make_event("A", "e1", TUE, "00:30:00", "purchase") | {"dt": MON}
    lake.store(
        misplaced_event,
        make_event("A", "e1", TUE, "00:10:00"),
        make_event("A", "e2", TUE),
        make_event("B", "e1"),
    )
    unchanged_files = lake.files_of("tenant_id=B")
    with pytest.raises(SimulatedCrash):
        repair_days(spark, lake.root, stop_instead_of_removing)
    repair_days(spark, lake.root, shutil.rmtree)
    expected = [
        (MON, "B", "e1", "view"),
        (TUE, "A", "e1", "purchase"),
        (TUE, "A", "e2", "view"),
    ]
    assert lake.event_keys("event_type") == expected
    assert lake.events.partitions() == {(MON, "B"), (TUE, "A")}
    assert unchanged_files < lake.files_of()


def test_compaction_preserves_rows_after_crash_and_skips_unfragmented_partitions(
    spark, lake
):
    lake.store(
        make_event("A", "e1"),
        make_event(None, "e1"),
        make_event("B", "e1"),
        make_event("A", "e1", TUE),
    )
    lake.store(
        make_event("A", "e2"), make_event(None, "e2"), make_event("A", "e2", TUE)
    )
    checksums_before = sorted_rows(compute_partition_checksums(lake.events.read()))
    unchanged_files = lake.files_of("tenant_id=B") | lake.files_of(f"dt={TUE}")
    with stopped_while_replacing(lake.events, f"dt={MON}/tenant_id=A"):
        compact(spark, lake.root, [MON])
    compact(spark, lake.root, [MON])
    assert (
        sorted_rows(compute_partition_checksums(lake.events.read())) == checksums_before
    )
    assert len(lake.files_of(f"dt={MON}")) == 3
    assert unchanged_files < lake.files_of()


def test_compaction_splits_oversized_file_and_drops_empty_file(spark, lake):
    single_row_df = make_dataframe(
        spark, "curated_events", [make_event("B", "e1")]
    ).drop("dt", "tenant_id")
    event_ids = explode(sequence(lit(1), lit(1_000_001)).cast("array<string>"))
    partition_prefix = f"{lake.events.path}/dt={MON}/tenant_id="
    single_row_df.withColumn("event_id", event_ids).coalesce(1).write.parquet(
        f"{partition_prefix}A"
    )
    single_row_df.limit(0).write.parquet(f"{partition_prefix}B")
    lake.store(make_event("B", "e1"))
    compact(spark, lake.root)
    assert find_fragmented_partitions(lake.events).isEmpty()
    row_counts_df = profile_partitions(lake.events).select("tenant_id", "row_count")
    assert sorted_rows(row_counts_df) == [("A", 1_000_001), ("B", 1)]


def test_retention_deletes_only_expired_partitions(spark, lake):
    lake.store(
        *(
            make_event(tenant, "e1", day)
            for tenant in ("A", "B", None)
            for day in (MON, TUE)
        )
    )
    retention_policies = [
        {"tenant_id": "A", "retention_days": 2},
        {"tenant_id": "B", "retention_days": -1},
    ]
    roster_df = make_dataframe(spark, "tenant_roster", retention_policies)
    retained_files = lake.files_of() - lake.files_of(f"dt={MON}/tenant_id=A")
    for expected_expired in ([(MON, "A", 3, True, 1, 0)], []):
        report_df = expire_partitions(spark, lake.root, THU, roster_df, shutil.rmtree)
        assert sorted_rows(report_df.filter("expired")) == expected_expired
        assert lake.files_of() == retained_files


@pytest.mark.parametrize("stopped_in", [None, "events", "features"])
def test_erasure_removes_events_from_all_parquet_files(spark, lake, stopped_in):
    # The visitor IDs are synthetic test data.
    lake.store(
        make_event("A", "erased", visitor="v1", kind="purchase"),
        make_event("A", "stays", visitor="v2"),
        make_event("A", "erased", TUE, visitor="v1"),
        make_event("A", "stays", WED),
        make_event("B", "stays", visitor="v1"),
    )
    build_features(spark, lake.root, MON, WED)
    unchanged_files = lake.files_of("tenant_id=B") | lake.files_of(f"dt={WED}")
    request_rows = [
        {"tenant_id": "A", "visitor": visitor} for visitor in ("v1", "v1", None)
    ]
    requests_df = make_dataframe(spark, "erasure_requests", request_rows)
    if stopped_in:
        with stopped_while_replacing(
            getattr(lake, stopped_in), f"dt={MON}/tenant_id=A"
        ):
            erase_visitors(spark, lake.root, requests_df, shutil.rmtree)
    erase_visitors(spark, lake.root, requests_df, shutil.rmtree)

    partitions = [(MON, "A"), (MON, "B"), (WED, "A")]
    assert lake.event_keys() == [(*partition, "stays") for partition in partitions]
    assert lake.feature_rows() == [
        (*partition, 1, 0, 0, 0.0) for partition in partitions
    ]
    assert unchanged_files < lake.files_of()
    for path in filter(Path.is_file, Path(lake.root).rglob("*.parquet")):
        assert "erased" not in pq.ParquetFile(path).read().to_pydict().get(
            "event_id", []
        )
