"""Run the lake jobs against a snapshot.

Each function restores a temporary lake, runs one job on it and reads back the result.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake import defaults
from eventlake.operators.curate import EmptyInputError
from eventlake.plans import (
    erasure,
    features,
    ingest,
    maintenance,
    merge,
    recovery,
    run_log,
)
from eventlake.schemas import FOLDER_KEY
from eventlake.sources.files import partition_discovery_settings
from eventlake.sources.folders import Partition
from eventlake.sources.snapshot import RestoredLake, read_feed, read_table
from eventlake.sources.writing import run_concurrently


def ingest_day(
    spark: SparkSession, source: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Ingest one day for all tenants and return the curated table."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events")
    ingest.ingest_day(spark, lake.root, day)
    return lake.events.read()


def ingest_tenant_day(
    spark: SparkSession,
    source: str,
    day: date = defaults.RUN_DATE,
    tenant: str = defaults.TENANT,
) -> DataFrame:
    """Ingest one day for one tenant from its own folder and return the curated table."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events")
    ingest.ingest_day(spark, lake.root, day, tenant)
    return lake.events.read()


def ingest_tenants(
    spark: SparkSession, source: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Ingest one day for the roster's scheduled tenants and return the curated table."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events")
    tenants = ingest.scheduled_tenants(read_table(spark, source, "tenant_roster"))
    ingest.ingest_tenants(spark, lake.root, day, tenants)
    return lake.events.read()


def backfill_range(
    spark: SparkSession, source: str, period: defaults.Period = defaults.INGEST_BACKFILL
) -> DataFrame:
    """Re-ingest a date range in one job and return the curated table."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events")
    ingest.ingest_range(spark, lake.root, *period)
    return lake.events.read()


def build_features_day(
    spark: SparkSession, source: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Build one day's features from the curated table and return the feature table."""
    lake = RestoredLake(spark, source, "curated_events", "daily_features")
    features.build_features(spark, lake.root, day)
    return lake.features.read()


def backfill_features(
    spark: SparkSession,
    source: str,
    period: defaults.Period = defaults.FEATURE_BACKFILL,
) -> DataFrame:
    """Rebuild features for a date range in one job and return the feature table."""
    lake = RestoredLake(spark, source, "curated_events", "daily_features")
    features.build_features(spark, lake.root, *period)
    return lake.features.read()


def daily_run(
    spark: SparkSession, source: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Ingest one day, build its features and return the feature table."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events", "daily_features")
    features.run_days(spark, lake.root, day)
    return lake.features.read()


def catch_up(
    spark: SparkSession, source: str, period: defaults.Period = defaults.LANDING_DAYS
) -> DataFrame:
    """Process only the days with missing output and return the feature rows written."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events", "daily_features")
    return recovery.catch_up(spark, lake.root, *period)


def resume_failed_runs(spark: SparkSession, source: str) -> DataFrame:
    """Retry ingests whose latest attempt did not succeed and return the curated table."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events", "job_runs")
    recovery.resume_failed(spark, lake.root)
    return lake.events.read()


def reingest_stale_partitions(spark: SparkSession, source: str) -> DataFrame:
    """Re-ingest folders with new files since their last successful ingest; return written rows."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events", "job_runs")
    return recovery.reingest_stale(
        spark, lake.root, read_table(spark, source, "raw_files")
    )


def upsert_late_events(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the decoded feed, including late records, and return the curated table."""
    lake = RestoredLake(spark, source, "curated_events")
    merge.merge_events(spark, lake.root, read_feed(spark, source))
    return lake.events.read()


def refresh_changed_features(spark: SparkSession, source: str) -> DataFrame:
    """Upsert the decoded feed and return updated features for the changed partitions."""
    lake = RestoredLake(spark, source, "curated_events", "daily_features")
    return merge.upsert_events(
        spark, lake.root, read_feed(spark, source), with_features=True
    )


def rescue_late_events(
    spark: SparkSession, source: str, period: defaults.Period = defaults.LANDING_DAYS
) -> DataFrame:
    """Upsert late landing zone records and return updated features for the changed partitions."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events")
    return merge.rescue_late_events(spark, lake.root, *period)


def repair_misdated_events(spark: SparkSession, source: str) -> DataFrame:
    """Move misdated events to the partition for their UTC day and return the curated table."""
    lake = RestoredLake(spark, source, "curated_events")
    maintenance.repair_days(spark, lake.root, lake.folder.remove)
    return lake.events.read()


def apply_retention(
    spark: SparkSession, source: str, today: date = defaults.TODAY
) -> DataFrame:
    """Remove expired curated partitions and return per-partition row counts before and after."""
    lake = RestoredLake(spark, source, "curated_events")
    roster = read_table(spark, source, "tenant_roster")
    return maintenance.expire_partitions(
        spark, lake.root, today, roster, lake.folder.remove
    )


def erase_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Apply visitor erasure requests and return the curated table."""
    lake = RestoredLake(spark, source, "curated_events", "daily_features")
    requests = read_table(spark, source, "erasure_requests")
    erasure.erase_visitors(spark, lake.root, requests, lake.folder.remove)
    return lake.events.read()


def erase_from_landing_zone(spark: SparkSession, source: str) -> DataFrame:
    """Apply visitor erasure requests to the landing zone and return all remaining raw lines."""
    lake = RestoredLake(spark, source)
    lake.restore_named_files(read_table(spark, source, "raw_lines"))
    erasure.erase_from_landing_zone(
        spark, lake.root, read_table(spark, source, "erasure_requests")
    )
    return lake.raw.lines().select(*FOLDER_KEY, "file_name", "line_no", "line")


def record_daily_runs(
    spark: SparkSession, source: str, day: date = defaults.RUN_DATE
) -> DataFrame:
    """Run one day's scheduled ingest and feature build, and return a run log summary."""
    lake = RestoredLake(
        spark, source, "raw_lines", "curated_events", "daily_features", "job_runs"
    )
    tenants = ingest.scheduled_tenants(read_table(spark, source, "tenant_roster"))
    ingest.ingest_separately(
        spark, lake.root, {Partition(day, tenant) for tenant in tenants if tenant}
    )
    _run_ignoring_empty_input(features.build_features, spark, lake.root, day)
    return run_log.get_latest_attempts(run_log.RunLog(lake).read())


def overlapping_jobs(
    spark: SparkSession, source: str, day: date = defaults.TODAY
) -> DataFrame:
    """Return features after a concurrent daily run, upsert of earlier records and rebuild."""
    lake = RestoredLake(spark, source, "raw_lines", "curated_events", "daily_features")
    earlier_records = read_feed(spark, source).filter(col("landing_dt") < day)
    stored_days = list(lake.events.day_folders().values())
    jobs = [
        lambda: _run_ignoring_empty_input(features.run_days, spark, lake.root, day),
        lambda: merge.upsert_events(
            spark, lake.root, earlier_records, with_features=True
        ),
        lambda: _run_ignoring_empty_input(
            features.build_features_of, spark, lake.root, stored_days
        ),
    ]
    with partition_discovery_settings(spark, lake.root):
        run_concurrently(spark, jobs)
    return lake.features.read()


def _run_ignoring_empty_input(job: Callable[..., None], *args: object) -> None:
    """Run a job. On empty input, it logs failed attempts without stopping other jobs."""
    with suppress(EmptyInputError):
        job(*args)
