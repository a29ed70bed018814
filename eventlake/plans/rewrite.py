"""Partition leasing and recoverable in-place rewrites of the curated table.

An interrupted ingest can simply be rerun, but a merge or compaction overwrites its own input. Their
output is therefore staged in the lake and marked ready before it is published. If the job is
interrupted after that, the next job to lease one of those partitions publishes the staged output.
"""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, pmod, xxhash64
from pyspark.sql.types import StructType

from eventlake.operators.features import daily_features
from eventlake.operators.joins import null_safe_join
from eventlake.plans.leases import EVERYTHING, Lease, leased
from eventlake.schemas import CURATED_EVENT, DAILY_FEATURES, PARTITION_KEY
from eventlake.sources import files
from eventlake.sources.folders import Partition
from eventlake.sources.lake import Lake
from eventlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

TARGET_FILE_ROWS = 500_000

# Staging subfolders that hold event copies: full partitions (ROWS) and individual files (FILES).
ROWS, FILES = "rows", "files"
_SUMMARY = "summary"
_WITH_FEATURES = "WITH_FEATURES"


class LeasedLake(Lake):
    """A lake together with the ``lease`` that the current job holds on all or part of it."""

    def __init__(self, spark: SparkSession, root: str, lease: Lease):
        super().__init__(spark, root)
        self.lease = lease


@contextmanager
def open_lake(
    spark: SparkSession, root: str, parts: Iterable[date | Partition] | None = None
) -> Iterator[LeasedLake]:
    """Lease the given days or partitions (default: the whole lake) within a ``with`` block.

    Waits for conflicting leases, then completes any pending commits left by interrupted jobs.
    """

    def to_scope_path(part: date | Partition) -> tuple[str, ...]:
        return (
            (str(part),)
            if isinstance(part, date)
            else (str(part.day), part.tenant or "")
        )

    scope = EVERYTHING if parts is None else frozenset(map(to_scope_path, parts))
    with leased(spark, Lake(spark, root).staging, scope) as lease:
        lake = LeasedLake(spark, root, lease)
        for stage in lease.orphans:
            logger.warning("finishing the rewrite that a stopped job left in %s", stage)
            _publish(lake, stage)
            lease.finish(stage)
        yield lake


def rewrite_events(
    lake: LeasedLake, events: DataFrame, with_features: bool = False
) -> DataFrame:
    """Overwrite the partitions present in ``events`` and return their features.

    If ``with_features`` is set, the features are also written in the same recoverable commit.
    """
    stage = lake.lease.folder
    features = materialize(daily_features(stage.store(events, ROWS)))
    stage.store(features, _SUMMARY)
    _commit(lake, with_features)
    return features


def patch_events(
    lake: LeasedLake, events: DataFrame, features: DataFrame | None = None
) -> None:
    """Add and replace individual files, as described in ``PartitionedTable.stage_files``.

    Rows are written once to staging and then moved into place. If given, ``features`` are written
    in the same recoverable commit.
    """
    stage = lake.lease.folder
    lake.events.stage_files(events, f"{stage.path}/{FILES}")
    if features is not None:
        stage.store(features, _SUMMARY)
    _commit(lake, with_features=features is not None)


def find_orphaned_copies(lake: LeasedLake) -> list[str]:
    """List folders of event copies left by interrupted jobs. Requires a lease on the whole lake."""
    spark = lake.spark
    stages = files.list_children(spark, lake.staging)
    candidates = [f"{stage}/{name}" for stage in stages for name in (ROWS, FILES)]
    for table_path in [lake.events.path, lake.raw.path, *lake.derived_tables()]:
        candidates += [
            *files.list_children(spark, table_path, ".spark-staging-"),
            f"{table_path}/_temporary",
        ]
    return [path for path in candidates if files.exists(spark, path)]


def _commit(lake: LeasedLake, with_features: bool) -> None:
    stage = lake.lease.folder
    if with_features:
        files.touch(lake.spark, f"{stage.path}/{_WITH_FEATURES}")
    with lake.lease.publishing():
        _publish(lake, stage.path)
    for name in (ROWS, FILES, _SUMMARY, _WITH_FEATURES):
        stage.remove(f"{stage.path}/{name}")


def _publish(lake: Lake, stage: str) -> None:
    """Publish staged output. Idempotent, so it is safe to retry after any interruption."""

    def read_staged(name: str, schema: StructType) -> DataFrame:
        return lake.spark.read.schema(schema).parquet(files.literal(f"{stage}/{name}"))

    staged_names = files.list_children(lake.spark, stage).values()
    if FILES in staged_names:
        lake.events.adopt_files(f"{stage}/{FILES}")
    if ROWS in staged_names:
        event_counts = read_staged(_SUMMARY, DAILY_FEATURES).select(
            *PARTITION_KEY, "event_count"
        )
        file_bucket = pmod(
            xxhash64("event_id"), ceil(col("event_count") / TARGET_FILE_ROWS)
        )
        events = null_safe_join(
            read_staged(ROWS, CURATED_EVENT), event_counts, PARTITION_KEY
        )
        lake.events.replace_partitions(
            events.repartition(*PARTITION_KEY, file_bucket), clustered=True
        )
    if _WITH_FEATURES in staged_names:
        lake.features.replace_partitions(read_staged(_SUMMARY, DAILY_FEATURES))
