"""Upsert new, updated and late-arriving events into the curated table.

Inserts are appended as new files, and only files that contain a superseded row are rewritten.
Existing rows are not shuffled as long as the incoming batch is small enough to broadcast.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if

from eventlake.functions.records import lag_days
from eventlake.functions.time import day_range
from eventlake.operators.curate import (
    select_curated_columns,
    dedup_latest,
    filter_valid_records,
    version,
)
from eventlake.operators.features import (
    compute_count_deltas,
    daily_features,
    merge_partial_counts,
)
from eventlake.operators.joins import broadcast_if_small
from eventlake.plans.rewrite import LeasedLake, open_lake, patch_events
from eventlake.schemas import EVENT_KEY, PARTITION_KEY
from eventlake.sources.folders import Partition
from eventlake.sources.lake import Lake
from eventlake.sources.scratch import materialize
from eventlake.sources.tables import collect_partitions
from eventlake.sources.whole_files import file_path, paths_of
from eventlake.sources.writing import cluster_by_partition

MAX_LAG_DAYS = 7


def upsert_events(
    spark: SparkSession,
    root: str,
    records: DataFrame,
    max_lag_days: int = MAX_LAG_DAYS,
    with_features: bool = False,
) -> DataFrame:
    """Upsert records that landed on their event date or at most ``max_lag_days`` after it.

    Existing and incoming versions are ranked by the same rule, so the merge is idempotent and
    independent of order and batching. An identical redelivery writes nothing.

    Returns the updated feature rows of the changed partitions, with insert and update counts.
    If ``with_features`` is set, these rows are also written to the feature table.
    """
    return _merge(
        spark, root, _prepare_incoming_events(records, 0, max_lag_days), with_features
    )


def rescue_late_events(
    spark: SparkSession,
    root: str,
    start_date: date,
    end_date: date,
    max_lag_days: int = MAX_LAG_DAYS,
) -> DataFrame:
    """Merge the late-arriving records that daily runs skip, for a range of landing days.

    Features of the changed partitions are written, and returned as in ``upsert_events``.
    Re-ingesting a day overwrites its partitions, so run this again after a backfill.
    """
    raw_records = Lake(spark, root).raw.read(day_range(start_date, end_date))
    return _merge(
        spark,
        root,
        _prepare_incoming_events(raw_records, 1, max_lag_days),
        with_features=True,
    )


def merge_events(
    spark: SparkSession, root: str, records: DataFrame, max_lag_days: int = MAX_LAG_DAYS
) -> None:
    """Like ``upsert_events``, but without computing features for the changed partitions."""
    incoming = _prepare_incoming_events(records, 0, max_lag_days)
    partitions = collect_partitions(incoming)
    with open_lake(spark, root, partitions) as lake:
        _apply_changes(lake, _changes(lake, incoming, partitions))


def _merge(
    spark: SparkSession, root: str, incoming: DataFrame, with_features: bool
) -> DataFrame:
    partitions = collect_partitions(incoming)
    with open_lake(spark, root, partitions) as lake:
        changes = _changes(lake, incoming, partitions)
        features = materialize(_compute_updated_features(lake, changes))
        _apply_changes(lake, changes, features if with_features else None)
    return features


def _prepare_incoming_events(
    records: DataFrame, min_lag_days: int, max_lag_days: int
) -> DataFrame:
    eligible = filter_valid_records(records).filter(
        lag_days().between(min_lag_days, max_lag_days)
    )
    return materialize(dedup_latest(select_curated_columns(eligible)))


def _changes(lake: Lake, incoming: DataFrame, partitions: set[Partition]) -> DataFrame:
    """Return inserts and updates, with each update's old version (``displaced``) and file path.

    Scans only the key columns of existing rows, then reads only the files that contain a match.
    """
    incoming_keys = broadcast_if_small(incoming.select(*EVENT_KEY))
    existing_keys = lake.events.read_partitions(partitions).select(
        *EVENT_KEY, file_path()
    )
    existing = lake.events.read_files(
        paths_of(existing_keys.join(incoming_keys, EVENT_KEY, "left_semi"))
    )
    versions = existing.select(*EVENT_KEY, file_path(), version().alias("displaced"))
    joined = incoming.join(
        versions.join(incoming_keys, EVENT_KEY, "left_semi"), EVENT_KEY, "left"
    )
    return materialize(
        joined.filter(col("path").isNull() | (version() > col("displaced")))
    )


def _apply_changes(
    lake: LeasedLake, changes: DataFrame, features: DataFrame | None = None
) -> None:
    if changes.isEmpty():
        return
    is_new = col("path").isNull()
    inserts = cluster_by_partition(
        changes.filter(is_new).drop("displaced"), PARTITION_KEY
    )
    updates = changes.filter(~is_new).select(*EVENT_KEY, version().alias("better"))
    existing = lake.events.read_files(paths_of(changes)).select("*", file_path())
    joined = existing.join(broadcast_if_small(updates), EVENT_KEY, "left")
    merged = joined.withColumn("best", coalesce("better", version()))
    patch_events(
        lake, inserts.unionByName(merged.select(*EVENT_KEY, "best.*", "path")), features
    )


def _compute_updated_features(lake: Lake, changes: DataFrame) -> DataFrame:
    """Compute post-merge features for the changed partitions, with insert and update counts."""
    current_features = daily_features(
        lake.events.read_partitions(collect_partitions(changes))
    )
    change_counts = changes.groupBy(*PARTITION_KEY).agg(
        count_if(col("path").isNull()).alias("inserted_count"),
        count("path").alias("updated_count"),
    )
    return merge_partial_counts(current_features, compute_count_deltas(changes)).join(
        change_counts, PARTITION_KEY
    )
