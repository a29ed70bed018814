"""Read-only consistency checks between the stored tables and against their source data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    date_sub,
    lit,
    md5,
    octet_length,
    row_number,
    substring,
    unix_micros,
    when,
)

from eventlake.functions.metrics import COUNT_COLUMNS
from eventlake.functions.time import explode_days
from eventlake.operators.curate import (
    filter_accepted_records,
    group_by_event,
    select_curated_columns,
    version,
)
from eventlake.operators.features import daily_features
from eventlake.operators.joins import null_safe_join
from eventlake.quality.files import find_non_empty_folders
from eventlake.schemas import EVENT_KEY, PARTITION_KEY
from eventlake.sources.scratch import materialize


def preview_backfill(records: DataFrame, events: DataFrame) -> DataFrame:
    """Return the curated rows that ingesting ``records`` would add, remove or change.

    Only partitions that would be overwritten are compared. A single shuffle deduplicates the
    records and pairs each event's latest version with its stored row.
    """
    incoming = select_curated_columns(filter_accepted_records(records))
    affected_partitions = materialize(incoming.select(*PARTITION_KEY).distinct())
    stored = events.join(affected_partitions, PARTITION_KEY, "left_semi")
    combined = stored.select(*EVENT_KEY, version().alias("old")).unionByName(
        incoming.select(*EVENT_KEY, version().alias("new")), allowMissingColumns=True
    )
    pairs = group_by_event(combined).agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    old, new = col("old"), col("new")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    diff_cols = [
        col(side)[name].alias(f"{side}_{name}")
        for name in ("event_ts", "event_type", "payload_json")
        for side in ("old", "new")
    ]
    return pairs.filter(~old.eqNullSafe(new)).select(
        *EVENT_KEY, change.alias("change"), *diff_cols
    )


def reconcile_features(
    events: DataFrame, features: DataFrame, since: date
) -> DataFrame:
    """Compare stored features with recomputed counts from ``since``, the earliest retained day."""
    in_retention = col("dt") >= since
    stored_cols = [f"stored_{name}" for name in COUNT_COLUMNS]
    recomputed = daily_features(events.filter(in_retention)).select(
        *PARTITION_KEY, *COUNT_COLUMNS
    )
    stored = (
        features.filter(in_retention)
        .select(*recomputed.columns)
        .toDF(*PARTITION_KEY, *stored_cols)
    )
    status = (
        when(col("stored_event_count").isNull(), "missing")
        .when(col("event_count").isNull(), "orphan")
        .when(array(*COUNT_COLUMNS) == array(*stored_cols), "ok")
        .otherwise("stale")
    )
    joined = null_safe_join(recomputed, stored, PARTITION_KEY, "full")
    return joined.withColumn("status", status).fillna(0, COUNT_COLUMNS)


def compute_partition_checksums(events: DataFrame) -> DataFrame:
    """Compute each partition's row count and checksum, independent of file layout and row order.

    Use these to compare two lakes, or one lake before and after a migration, without copying data.
    The checksum is the sum of the first 60 bits of each row's MD5, so any engine can compute it.
    """
    micros = unix_micros("event_ts_ts").cast("string")
    values = [*map(col, ("event_id", "event_ts", "event_type", "payload_json")), micros]
    # Length-prefix each value so that nulls and field boundaries are unambiguous.
    encoded = [coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values]
    digest = conv(substring(md5(concat(*encoded)), 1, 15), 16, 10).cast("decimal(28,0)")
    return events.groupBy(*PARTITION_KEY).agg(
        count("*").alias("row_count"),
        (F.sum(digest) % 2**60).cast("long").alias("checksum"),
    )


def find_missing_ranges(
    events: DataFrame, roster: DataFrame, files: DataFrame, start: date, end: date
) -> DataFrame:
    """Find date ranges with no curated data for each scheduled tenant, with raw file counts."""
    expected = roster.filter("scheduled").select(
        explode_days(start, end).alias("dt"), "tenant_id"
    )
    actual = (
        events.filter(col("dt").between(start, end)).select(*PARTITION_KEY).distinct()
    )
    landed = find_non_empty_folders(files).toDF(*PARTITION_KEY, "files")
    missing = expected.join(actual, PARTITION_KEY, "left_anti").join(
        landed, PARTITION_KEY, "left"
    )
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    range_id = date_sub(
        "dt", row_number().over(Window.partitionBy("tenant_id").orderBy("dt"))
    )
    return (
        missing.withColumn("run", range_id)
        .groupBy("tenant_id", "run")
        .agg(
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            count("*").alias("day_count"),
            coalesce(F.sum("files"), lit(0)).alias("file_count"),
            count("files").alias("recoverable_days"),
        )
        .drop("run")
    )
