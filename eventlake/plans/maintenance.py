"""Maintenance jobs for the curated table: repair, compaction and retention.

The library never deletes folders from a user's lake directly. When a job makes entire folders
obsolete, it calls the ``remove`` callback with each path; the lake's owner decides what that does.
"""

import logging
from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    datediff,
    explode,
    input_file_name,
    lit,
    octet_length,
)

from eventlake.functions.time import utc_day
from eventlake.operators.curate import dedup_latest
from eventlake.operators.joins import null_safe_join
from eventlake.plans.rewrite import find_orphaned_copies, open_lake, rewrite_events
from eventlake.schemas import PARTITION_KEY
from eventlake.sources.scratch import materialize
from eventlake.sources.tables import PartitionedTable, collect_partitions
from eventlake.sources.writing import MAX_FILE_ROWS

logger = logging.getLogger(__name__)

RemoveCallback = Callable[[str], None]

MIN_MEAN_FILE_ROWS = 100_000


class FoldersRemainError(Exception):
    """Obsolete folders were reported but not deleted, so their rows are still readable."""


def repair_days(
    spark: SparkSession,
    root: str,
    remove: RemoveCallback,
    days: Collection[date] | None = None,
) -> None:
    """Move misdated events to the partition for their UTC day and deduplicate the result.

    Scans all stored days unless ``days`` is given. Only the source and target partitions are
    rewritten. Emptied partitions are removed last, so an interruption never loses an event. It
    can leave duplicates, which the next run resolves.
    """
    event_day = utc_day("event_ts_ts")
    with open_lake(spark, root) as lake:
        misdated = lake.events.read(days).filter(col("dt") != event_day)
        affected = collect_partitions(
            misdated.withColumn("dt", explode(array("dt", event_day)))
        )
        logger.info("misdated events leave or enter %d partitions", len(affected))
        if not affected:
            return
        repaired = dedup_latest(
            lake.events.read_partitions(affected).withColumn("dt", event_day)
        )
        for path in lake.events.paths_of(
            affected - collect_partitions(rewrite_events(lake, repaired))
        ):
            remove(path)


def compact(
    spark: SparkSession, root: str, days: Collection[date] | None = None
) -> None:
    """Compact fragmented partitions, optionally limited to ``days``."""
    with open_lake(spark, root, days) as lake:
        fragmented = collect_partitions(find_fragmented_partitions(lake.events, days))
        logger.info("%d partitions are fragmented", len(fragmented))
        if fragmented:
            rewrite_events(lake, lake.events.read_partitions(fragmented))


def find_fragmented_partitions(
    table: PartitionedTable, days: Collection[date] | None = None
) -> DataFrame:
    """Return partitions with too many files for their row count, or an empty or oversized file."""
    rows_per_file = table.read(days).groupBy(*PARTITION_KEY, input_file_name()).count()
    stats = rows_per_file.groupBy(*PARTITION_KEY).agg(
        count("*").alias("filled_files"),
        F.sum("count").alias("row_count"),
        F.max("count").alias("largest_file"),
    )
    return null_safe_join(
        stats, _count_files_per_partition(table, days), PARTITION_KEY
    ).filter(
        (col("file_count") > ceil(col("row_count") / MIN_MEAN_FILE_ROWS))
        | (col("file_count") > col("filled_files"))
        | (col("largest_file") > MAX_FILE_ROWS)
    )


def profile_partitions(table: PartitionedTable) -> DataFrame:
    """Return the row count, time range, payload bytes and file count of each curated partition."""
    partitions = table.read().groupBy(*PARTITION_KEY)
    stats = partitions.agg(
        count("*").alias("row_count"),
        F.min("event_ts_ts").alias("first_ts"),
        F.max("event_ts_ts").alias("last_ts"),
        coalesce(F.sum(octet_length("payload_json")), lit(0)).alias("payload_bytes"),
    )
    return null_safe_join(stats, _count_files_per_partition(table), PARTITION_KEY)


def expire_partitions(
    spark: SparkSession,
    root: str,
    today: date,
    roster: DataFrame,
    remove: RemoveCallback,
) -> DataFrame:
    """Remove the curated partitions that are older than their tenant's ``retention_days``.

    Nothing expires for tenants that are missing from the roster or have a null or negative
    retention. Returns each original partition's age, expiry flag and row counts before and after.
    """

    def count_rows(events: PartitionedTable, alias: str) -> DataFrame:
        return events.read().groupBy(*PARTITION_KEY).agg(count("*").alias(alias))

    retention = roster.filter(col("retention_days") >= 0).select(
        "tenant_id", "retention_days"
    )
    age = datediff(lit(today), "dt")
    is_expired = coalesce(age > col("retention_days"), lit(False))
    with open_lake(spark, root) as lake:
        before = materialize(
            count_rows(lake.events, "rows_before")
            .join(retention, "tenant_id", "left")
            .select(
                *PARTITION_KEY,
                age.alias("age_days"),
                is_expired.alias("expired"),
                "rows_before",
            )
        )
        expired_paths = lake.events.paths_of(
            collect_partitions(before.filter("expired"))
        )
        logger.info("%d partitions have expired", len(expired_paths))
        for path in expired_paths:
            remove(path)
        after = materialize(count_rows(lake.events, "rows_after"))
    return null_safe_join(before, after, PARTITION_KEY, "left").fillna(0, "rows_after")


def clean_up_interrupted_jobs(
    spark: SparkSession, root: str, remove: RemoveCallback
) -> None:
    """Complete the pending commits of interrupted jobs and remove their orphaned event copies."""
    with open_lake(spark, root) as lake:
        for path in find_orphaned_copies(lake):
            remove(path)


def _count_files_per_partition(
    table: PartitionedTable, days: Collection[date] | None = None
) -> DataFrame:
    return (
        table.data_files(days)
        .groupBy(*PARTITION_KEY)
        .agg(count("*").alias("file_count"))
    )
