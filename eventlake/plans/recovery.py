"""Detect and reprocess only the runs that were missed, interrupted or made stale by late files."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from eventlake.functions.records import is_data_file, is_non_empty
from eventlake.functions.time import day_range
from eventlake.operators.features import daily_features
from eventlake.plans.ingest import ingest_folders, ingest_separately
from eventlake.plans.rewrite import open_lake
from eventlake.plans.run_log import INGEST, RunLog
from eventlake.schemas import FOLDER_KEY
from eventlake.sources.files import list_children, exists, touch
from eventlake.sources.folders import Partition
from eventlake.sources.lake import Lake
from eventlake.sources.scratch import OwnFolder
from eventlake.sources.tables import collect_partitions

logger = logging.getLogger(__name__)

RUN_KEY = ["run_date", "tenant_id"]

_BEGUN, _DONE = ".begun", ".done"


def catch_up(
    spark: SparkSession, root: str, start_date: date, end_date: date
) -> DataFrame:
    """Process the days in a date range with missing output and return the feature rows written.

    A day is re-ingested, and flagged as ``reingested``, if a tenant folder has records but no
    curated partition. Features are rebuilt for those days and for days where a curated partition
    has no feature row. Use ``reingest_stale`` for new files in a folder that has a partition.

    Marker files in the lake track pending days until their features are written, so a rerun after
    an interruption reprocesses them even if their output looks complete.
    """
    days = day_range(start_date, end_date)
    with open_lake(spark, root, days) as lake:
        prior_markers = {
            marker: day
            for marker, day in _find_pending_markers(lake).items()
            if start_date <= day <= end_date
        }
        pending_days = find_pending_days(lake, days) | set(prior_markers.values())
        marker_folder = OwnFolder(spark, lake.catch_up_marks, "run")
        for day in pending_days:
            touch(spark, f"{marker_folder.path}/{day}{_BEGUN}")
        if pending_days:
            ingest_folders(
                lake, lake.raw.tenant_folders(pending_days), lake.raw.read(pending_days)
            )

        curated_partitions = lake.events.partitions(days)
        missing_features = curated_partitions - lake.features.partitions(days)
        rebuild_days = pending_days | {partition.day for partition in missing_features}
        if rebuild_days:
            lake.features.replace_partitions(
                daily_features(lake.events.read(rebuild_days))
            )
        for marker in prior_markers:
            touch(spark, f"{marker}{_DONE}")
        marker_folder.remove(marker_folder.path)

    logger.info(
        "ingested %d days and built the features of %d",
        len(pending_days),
        len(rebuild_days),
    )
    features = lake.features.read_partitions(
        {p for p in curated_partitions if p.day in rebuild_days}
    )
    return features.withColumn("reingested", col("dt").isin(sorted(pending_days)))


def find_pending_days(lake: Lake, days: list[date]) -> set[date]:
    """Return the days on which a tenant folder has records but no curated partition.

    Prunes candidates by folder name, then reads only up to the first record of each remaining day.
    """
    unmatched_by_day: dict[date, set[Partition]] = {}
    for folder in lake.raw.tenant_folders(days) - lake.events.partitions(days):
        unmatched_by_day.setdefault(folder.day, set()).add(folder)
    return {
        day
        for day, folders in unmatched_by_day.items()
        if not lake.raw.read_folders(folders).isEmpty()
    }


def resume_failed(
    spark: SparkSession, root: str, run_log_path: str | None = None
) -> DataFrame:
    """Retry tenant-day ingests whose latest attempt did not succeed and return the rows written.

    ``run_log_path`` defaults to the lake's run log folder. New attempts are appended to the log,
    so a second call skips those that succeeded.
    """
    runs = RunLog(Lake(spark, root), run_log_path).read()
    return _reingest_folders(spark, root, find_unfinished_runs(runs), run_log_path)


def find_unfinished_runs(runs: DataFrame) -> DataFrame:
    """Return run dates and tenants whose latest ingest failed, was interrupted or never started."""
    last_state = max_by("state", "attempt_id").alias("state")
    latest = _filter_tenant_ingests(runs).groupBy(*RUN_KEY).agg(last_state)
    return latest.filter(~col("state").eqNullSafe("success")).select(*RUN_KEY)


def reingest_stale(
    spark: SparkSession, root: str, files: DataFrame, run_log_path: str | None = None
) -> DataFrame:
    """Rerun the ingests that missed any of the listed ``files`` and return the rows written.

    Stale folders are read in full, including old files. New attempts are logged as in
    ``resume_failed``, so a folder is not stale again until another file lands.
    """
    runs = RunLog(Lake(spark, root), run_log_path).read()
    return _reingest_folders(spark, root, find_stale_folders(files, runs), run_log_path)


def find_stale_folders(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Return tenant-days where a data file landed after the last successful ingest started."""
    latest_arrivals = (
        files.filter(is_data_file()).groupBy(*FOLDER_KEY).agg(F.max("landed_at"))
    )
    latest_ingests = (
        _filter_tenant_ingests(runs)
        .filter(col("state") == "success")
        .groupBy(*RUN_KEY)
        .agg(F.max("started_at").alias("started_at"))
    )
    joined = latest_arrivals.toDF(*RUN_KEY, "landed_at").join(latest_ingests, RUN_KEY)
    return joined.filter(col("landed_at") > col("started_at")).select(*RUN_KEY)


def _find_pending_markers(lake: Lake) -> dict[str, date]:
    """Map marker paths to the days that are still pending from interrupted catch-up runs."""
    return {
        marker: date.fromisoformat(name.removesuffix(_BEGUN))
        for run_folder in list_children(lake.spark, lake.catch_up_marks)
        for marker, name in list_children(lake.spark, run_folder).items()
        if name.endswith(_BEGUN) and not exists(lake.spark, f"{marker}{_DONE}")
    }


def _reingest_folders(
    spark: SparkSession, root: str, run_keys: DataFrame, run_log_path: str | None
) -> DataFrame:
    written_partitions = ingest_separately(
        spark, root, collect_partitions(run_keys, RUN_KEY), run_log_path
    )
    return Lake(spark, root).events.read_partitions(written_partitions)


def _filter_tenant_ingests(runs: DataFrame) -> DataFrame:
    return runs.filter((col("job") == INGEST) & is_non_empty("tenant_id"))
