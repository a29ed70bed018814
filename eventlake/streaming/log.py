"""Append-only streaming tables with idempotent micro-batch writes."""

from collections.abc import Collection
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.types import StructType

from eventlake.functions.time import utc_day
from eventlake.operators.curate import dedup_latest
from eventlake.schemas import LONG, schema_of
from eventlake.sources.files import exists
from eventlake.sources.tables import PartitionedTable


class BatchLog:
    """A table partitioned by day and batch ID.

    Spark replays an interrupted batch on restart. A batch reads only earlier batches and
    overwrites only its own partitions, so the result is the same wherever it was interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        day: str,
        small: bool = False,
    ):
        table_schema = StructType([*schema, *schema_of(batch_id=LONG)])
        self._table = PartitionedTable(
            spark, path, table_schema, [day, "batch_id"], small
        )

    def append(self, df: DataFrame, batch_id: int, clustered: bool = False) -> None:
        """Write one batch. Pass ``clustered`` if ``df`` is already partitioned for writing."""
        self._table.replace_partitions(
            df.withColumn("batch_id", lit(batch_id)), clustered
        )

    def days(self, batch_id: int | None = None) -> set[date]:
        """List the days with data, optionally for one batch, using directory names only."""
        return {
            day
            for path, day in self._table.day_folders().items()
            if batch_id is None
            or exists(self._table.spark, f"{path}/batch_id={batch_id}")
        }

    def read(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read rows with their ``batch_id``, optionally limited to ``days`` or earlier batches."""
        df = self._table.read(days)
        return df if before is None else df.filter(col("batch_id") < before)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one batch, listing files only for the days it wrote to."""
        return self.read(self.days(batch_id)).filter(col("batch_id") == batch_id)


class TimeBounds(NamedTuple):
    """The UTC dates in a batch, and its minimum and maximum timestamps as literals.

    Each log file covers the narrow time range of one batch. A filter on these bounds is pushed
    down to the scan, which then skips files outside the range.
    """

    days: set[date]
    first: Column
    last: Column


def get_time_bounds(batch: DataFrame, timestamp_col: Column | str) -> TimeBounds:
    """Return the time bounds of a batch. An empty batch has no days and null timestamps."""
    micros = unix_micros(timestamp_col)
    daily_bounds = (
        batch.groupBy(utc_day(timestamp_col))
        .agg(F.min(micros), F.max(micros))
        .collect()
    )
    timestamps = [ts for _, *min_max in daily_bounds for ts in min_max]
    bounds = (
        lit(agg_fn(timestamps, default=None)).cast("long") for agg_fn in (min, max)
    )
    return TimeBounds({day for day, *_ in daily_bounds}, *map(timestamp_micros, bounds))


def get_latest_live_entries(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Return the latest changelog entry per key, unless it is a tombstone (``live`` is false)."""
    latest = dedup_latest(entries, keys, ["batch_id", "live"])
    return latest.filter("live").drop("batch_id", "live")
