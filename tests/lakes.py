"""Helpers for building small test lakes and injecting failures mid-write."""

import json
import shutil
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time, timezone
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from eventlake.schemas import DATASETS
from eventlake.sources import files
from eventlake.sources.lake import Lake
from eventlake.sources.tables import PartitionedTable
from tests.awkward import compact_json
from tests.comparing import sorted_rows

MON, TUE, WED, THU = (date(2024, 5, day) for day in (6, 7, 8, 9))


def at(day: date, clock: str) -> datetime:
    """Combine a date and an ISO time string into a UTC timestamp."""
    return datetime.combine(day, time.fromisoformat(clock), timezone.utc)


def record(tenant, event_id, day=MON, clock="10:00:00", kind="view", **payload) -> dict:
    """Build a raw record in the format sent by producers."""
    return {
        "tenant_id": tenant,
        "event_id": event_id,
        "event_ts": f"{day}T{clock}Z",
        "event_type": kind,
        "payload": payload or None,
    }


def make_delivered_record(
    raw_record: dict, day: date = MON, clock: str = "12:00:00"
) -> dict:
    """Build a decoded feed record that landed in its own tenant's partition."""
    partition = {"landing_dt": day, "landing_tenant": raw_record["tenant_id"]}
    return raw_record | partition | {"landed_at": at(day, clock)}


def make_event(
    tenant, event_id, day=MON, clock="10:00:00", kind="view", **payload
) -> dict:
    """Build the curated row corresponding to ``record`` called with the same arguments."""
    raw_record = record(tenant, event_id, day, clock, kind, **payload)
    payload_json = compact_json(raw_record.pop("payload"))
    return raw_record | {
        "dt": day,
        "event_ts_ts": at(day, clock),
        "payload_json": payload_json,
    }


def make_dataframe(spark: SparkSession, dataset: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named dataset. Missing columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(DATASETS[dataset]))
    )


class LocalLake(Lake):
    """A lake on the local filesystem."""

    def put(
        self, day: date, tenant: str | None, *lines: dict | str, name: str = ""
    ) -> None:
        """Write one raw file to simulate a producer upload."""
        partition_dir = Path(self.raw.path, f"dt={day}")
        if tenant:
            partition_dir /= f"tenant_id={quote(tenant, safe='+')}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        texts = (line if isinstance(line, str) else json.dumps(line) for line in lines)
        (partition_dir / (name or f"{uuid4()}.json")).write_text(
            "".join(f"{text}\n" for text in texts)
        )

    def store(self, *events: dict) -> None:
        """Append curated rows, writing one new file per affected partition."""
        self.events.append(make_dataframe(self.spark, "curated_events", list(events)))

    def store_flat(self, dataset: str, *rows: dict) -> None:
        """Append rows to an unpartitioned table."""
        make_dataframe(self.spark, dataset, list(rows)).write.parquet(
            self.flat_table(dataset), "append"
        )

    def event_keys(self, *columns: str) -> list[tuple]:
        """Return the date, tenant, event id and any extra ``columns`` of every curated row."""
        return sorted_rows(
            self.events.read().select("dt", "tenant_id", "event_id", *columns)
        )

    def feature_rows(self) -> list[tuple]:
        """Return all rows of the feature table as sorted tuples."""
        return sorted_rows(self.features.read())

    def files_of(self, pattern: str = "") -> set[tuple[Path, int]]:
        """Return (path, mtime) for event and feature data files whose path contains ``pattern``."""
        paths = Path(self.root, "curated").glob("*/dt=*/*/*.parquet")
        return {
            (path, path.stat().st_mtime_ns) for path in paths if pattern in str(path)
        }


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stopped_while_replacing(table: PartitionedTable, *dropped: str) -> Iterator[None]:
    """Simulate a crash while overwriting ``table``, with only the ``dropped`` partitions deleted."""
    original_replace = PartitionedTable.replace_partitions

    def failing_replace(
        self: PartitionedTable, *args: object, **kwargs: object
    ) -> None:
        if self.path != table.path:
            return original_replace(self, *args, **kwargs)
        for partition_dir in dropped:
            shutil.rmtree(Path(table.path, partition_dir))
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(PartitionedTable, "replace_partitions", failing_replace)
        yield


@contextmanager
def stopped_while_moving(moves: int, drop_next: bool = False) -> Iterator[None]:
    """Simulate a crash after ``moves`` file moves, deleting the next target if ``drop_next``."""
    original_move = files.move

    def failing_move(spark: SparkSession, targets: dict[str, str]) -> None:
        pairs = list(targets.items())
        original_move(spark, dict(pairs[:moves]))
        if drop_next:
            Path(pairs[moves][1]).unlink()
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move", failing_move)
        yield
