"""Entry points for running the data quality reports on a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlake import defaults
from eventlake.functions.time import day_range
from eventlake.quality import consistency, deliveries, drift, files, lines
from eventlake.sources.lake import Lake
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.snapshot import read_events, read_feed, read_table, read_tables


def discover_tenants(spark: SparkSession, source: str) -> DataFrame:
    """Return the tenants that landed data each day, with their roster status."""
    return files.find_landed_tenants(
        *read_tables(spark, source, "raw_files", "tenant_roster")
    )


def landing_file_profile(spark: SparkSession, source: str) -> DataFrame:
    """Report the data volume and the empty, late and ignored file counts per landing folder."""
    return files.profile_folders(read_table(spark, source, "raw_files"))


def ingest_latency(spark: SparkSession, source: str) -> DataFrame:
    """Report the ingest latency and the backlog of pending files per tenant folder."""
    return files.compute_ingest_latency(
        *read_tables(spark, source, "raw_files", "job_runs")
    )


def quarantine_rejected_records(spark: SparkSession, source: str) -> DataFrame:
    """Quarantine each rejected record with its reason and raw line, and return the table."""
    folder = create_scratch_folder(spark, "quarantine")
    return lines.quarantine(read_table(spark, source, "raw_lines"), folder.path)


def empty_input_check(
    spark: SparkSession, source: str, period: defaults.Period = defaults.LANDING_DAYS
) -> DataFrame:
    """Check whether each scheduled tenant's daily ingest would fail, write nothing or succeed."""
    landed = Lake(spark, source).landed(day_range(*period))
    return lines.check_input_readiness(
        *landed, read_table(spark, source, "tenant_roster"), *period
    )


def raw_schema_drift(spark: SparkSession, source: str) -> DataFrame:
    """Report the observed fields and JSON types, and whether they match the expected schema."""
    return lines.profile_raw_fields(read_table(spark, source, "raw_lines"))


def repeated_file_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Find raw files that duplicate an earlier file line for line."""
    return lines.find_duplicate_uploads(read_table(spark, source, "raw_lines"))


def erased_visitor_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Find raw files that would restore erased visitors' data if re-ingested."""
    return lines.find_erasure_exposure(
        *read_tables(spark, source, "raw_lines", "erasure_requests")
    )


def ingest_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Count invalid, off-day, superseded and kept records per landing day and tenant."""
    return deliveries.reconcile_record_counts(read_feed(spark, source))


def misfiled_tenant_report(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the records that landed outside their tenant's folder."""
    return deliveries.summarize_misfiled_records(read_feed(spark, source))


def off_day_event_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the events dropped by the run-date filter, by tenant and days late or early."""
    return deliveries.summarize_off_day_records(read_feed(spark, source))


def duplicate_version_report(spark: SparkSession, source: str) -> DataFrame:
    """Count redelivered, revised and ambiguous events per day and tenant."""
    return deliveries.summarize_duplicates(read_feed(spark, source))


def feature_completeness_by_wait(spark: SparkSession, source: str) -> DataFrame:
    """Report daily feature completeness at several cutoffs after the end of the day."""
    return deliveries.compute_completeness_by_wait(read_feed(spark, source))


def payload_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile payload keys per tenant and event type."""
    return deliveries.profile_payload_keys(read_feed(spark, source))


def reingest_diff(spark: SparkSession, source: str) -> DataFrame:
    """Return the curated rows that a backfill from the decoded feed would add, remove or change."""
    tables = read_tables(spark, source, "raw_events", "curated_events")
    return consistency.preview_backfill(*tables)


def partition_checksums(spark: SparkSession, source: str) -> DataFrame:
    """Compute the row count and checksum of each curated partition, for comparing two lakes."""
    return consistency.compute_partition_checksums(read_events(spark, source))


def feature_reconciliation(
    spark: SparkSession, source: str, since: date = defaults.CURATED_DAYS.first
) -> DataFrame:
    """Classify each feature row as correct, stale, orphaned or missing."""
    tables = read_tables(spark, source, "curated_events", "daily_features")
    return consistency.reconcile_features(*tables, since)


def missing_partition_ranges(
    spark: SparkSession, source: str, period: defaults.Period = defaults.EXPECTED_DAYS
) -> DataFrame:
    """Find the date ranges in which a scheduled tenant has no curated data."""
    tables = read_tables(spark, source, "curated_events", "tenant_roster", "raw_files")
    return consistency.find_missing_ranges(*tables, *period)


def volume_anomalies(
    spark: SparkSession, source: str, period: defaults.Period = defaults.CURATED_DAYS
) -> DataFrame:
    """Classify each tenant's daily event count as a surge, a drop or normal."""
    return drift.detect_volume_anomalies(read_events(spark, source), *period)


def event_type_drift(spark: SparkSession, source: str) -> DataFrame:
    """Compare each tenant's daily event type distribution with the preceding seven days."""
    return drift.detect_event_type_drift(read_events(spark, source))
