"""Implementations of the CLI commands.

Each function's name is the command name, its docstring is the help text, and its parameters after
the Spark session are the CLI arguments. Commands never delete lake directories. When a directory
becomes obsolete, they print its path, one per line, for the operator to delete with an external
tool, and report that deletion is still pending.
"""

import inspect
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import SparkSession

from eventlake.analytics.catalogue import write_flattened_events
from eventlake.catalog import Query, get_all_queries
from eventlake.defaults import Period
from eventlake.functions.time import day_range
from eventlake.plans import erasure, maintenance, merge, recovery
from eventlake.plans.features import build_features, run_days
from eventlake.plans.ingest import ingest_range, scheduled_tenants
from eventlake.plans.maintenance import FoldersRemainError
from eventlake.plans.mirror import mirror_lake
from eventlake.plans.rewrite import open_lake
from eventlake.quality import lines
from eventlake.schemas import CURATED_EVENT, DELIVERED_RECORD
from eventlake.sketches.distinct import publish_visitor_sketches
from eventlake.sources.files import literal
from eventlake.sources.lake import Lake
from eventlake.sources.tables import collect_days
from eventlake.streaming.ingest import (
    ContinuousIngest,
    LiveDailyFeatures,
    RecordRouter,
    VersionLog,
)
from eventlake.streaming.tenants import SilenceAlerts, SlidingFeatures
from eventlake.streaming.visitors import ClickPurchaseJoin, LiveSessions

Tenants = list[str] | None

FILES_PER_BATCH = 100_000

# Streaming jobs that maintain their own tables: name -> (job class, input schema).
LIVE_JOBS = {
    "daily-features": (LiveDailyFeatures, DELIVERED_RECORD),
    "versions": (VersionLog, DELIVERED_RECORD),
    "routes": (RecordRouter, DELIVERED_RECORD),
    "silences": (SilenceAlerts, DELIVERED_RECORD),
    "sliding-features": (SlidingFeatures, CURATED_EVENT),
    "sessions": (LiveSessions, CURATED_EVENT),
    "click-purchases": (ClickPurchaseJoin, CURATED_EVENT),
}


def run(
    spark: SparkSession,
    root: str,
    days: Period,
    tenant: Tenants = None,
    scheduled: bool = False,
) -> None:
    """Run the full daily pipeline for a date range: ingest, then build features."""
    run_days(spark, root, *days, _resolve_tenants(spark, root, tenant, scheduled))


def ingest(
    spark: SparkSession,
    root: str,
    days: Period,
    tenant: Tenants = None,
    scheduled: bool = False,
) -> None:
    """Ingest the raw files for a date range into curated partitions."""
    ingest_range(spark, root, *days, _resolve_tenants(spark, root, tenant, scheduled))


def features(spark: SparkSession, root: str, days: Period) -> None:
    """Build tenant features from the curated events in a date range."""
    build_features(spark, root, *days)


def catch_up(spark: SparkSession, root: str, days: Period) -> None:
    """Backfill the dates in a range that are missing curated or feature output."""
    recovery.catch_up(spark, root, *days)


def resume(spark: SparkSession, root: str, run_log: str | None = None) -> None:
    """Retry the ingests whose latest attempt in the run log did not succeed."""
    recovery.resume_failed(spark, root, run_log)


def reingest_stale(
    spark: SparkSession,
    root: str,
    days: Period | None = None,
    run_log: str | None = None,
) -> None:
    """Reingest the landing directories that have received files since their last ingest."""
    recovery.reingest_stale(
        spark, root, Lake(spark, root).raw.files(_expand_period(days)), run_log
    )


def rescue_late(
    spark: SparkSession, root: str, days: Period, max_lag_days: int = merge.MAX_LAG_DAYS
) -> None:
    """Merge late records from the given landing dates by event date and recompute features."""
    merge.rescue_late_events(spark, root, *days, max_lag_days)


def stream(
    spark: SparkSession,
    root: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Merge the files that have landed since the last run into the curated table."""
    source = Lake(spark, root).raw.stream(files_per_batch)
    ContinuousIngest(spark, root).start(source, every).awaitTermination()


def watch(
    spark: SparkSession,
    root: str,
    job: str,
    source: str | None = None,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update a table under live/ from newly arrived files."""
    lake = Lake(spark, root)
    job_class, schema = LIVE_JOBS[job]
    if source:
        reader = spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        stream_df = reader.option("basePath", source).parquet(literal(source))
    elif schema is DELIVERED_RECORD:
        stream_df = lake.raw.stream(files_per_batch)
    else:
        raise ValueError(
            f"{job} needs a source: a folder to which each event is added once"
        )
    job_class(spark, f"{lake.live}/{job}").start(stream_df, every).awaitTermination()


def land(spark: SparkSession, root: str, records: str) -> None:
    """Export decoded records to the landing zone without duplicating existing records."""
    decoded_df = spark.read.schema(DELIVERED_RECORD).parquet(literal(records))
    with open_lake(
        spark, root, filter(None, collect_days(decoded_df, "landing_dt"))
    ) as lake:
        lake.raw.land(decoded_df)


def quarantine(spark: SparkSession, root: str, days: Period) -> None:
    """Quarantine the records that ingest rejects for the given landing dates, with reasons."""
    with open_lake(spark, root, _expand_period(days)) as lake:
        lines.quarantine(lake.raw.lines(_expand_period(days)), lake.quarantine)


def flatten(spark: SparkSession, root: str, days: Period) -> None:
    """Publish curated events for a date range with common payload keys as typed columns."""
    with open_lake(spark, root, _expand_period(days)) as lake:
        write_flattened_events(lake.events.read(_expand_period(days)), lake.flat_events)


def sketch(spark: SparkSession, root: str, days: Period) -> None:
    """Write visitor sketches for a date range, for approximate distinct counts over any period."""
    with open_lake(spark, root, _expand_period(days)) as lake:
        publish_visitor_sketches(
            lake.events.read(_expand_period(days)), lake.visitor_sketches
        )


def compact(spark: SparkSession, root: str, days: Period | None = None) -> None:
    """Compact fragmented curated partitions into fewer files."""
    maintenance.compact(spark, root, _expand_period(days))


def repair(spark: SparkSession, root: str, days: Period | None = None) -> None:
    """Move misdated events to their UTC date partition and print emptied directories to delete."""
    with _report_folders_to_delete() as on_remove:
        maintenance.repair_days(spark, root, on_remove, _expand_period(days))


def expire(spark: SparkSession, root: str, today: date) -> None:
    """Print the curated directories to delete under the tenant roster's retention periods."""
    roster_df = Lake(spark, root).read("tenant_roster")
    with _report_folders_to_delete() as on_remove:
        maintenance.expire_partitions(spark, root, today, roster_df, on_remove)


def erase(spark: SparkSession, root: str, landed: bool = False) -> None:
    """Apply visitor erasure requests and print the directories that must still be deleted."""
    requests_df = Lake(spark, root).read("erasure_requests")
    if landed:
        erasure.erase_from_landing_zone(spark, root, requests_df)
    with _report_folders_to_delete() as on_remove:
        erasure.erase_visitors(spark, root, requests_df, on_remove)


def leftovers(spark: SparkSession, root: str) -> None:
    """Complete interrupted rewrites and print the leftover directories to delete."""
    with _report_folders_to_delete() as on_remove:
        maintenance.clean_up_interrupted_jobs(spark, root, on_remove)


def mirror(spark: SparkSession, root: str, target: str) -> None:
    """Replicate out-of-sync curated and feature partitions to a target root and verify them."""
    mirror_lake(spark, root, target).groupBy("dataset", "action").count().show()


def query(
    spark: SparkSession,
    root: str,
    name: str,
    days: Period | None = None,
    tenant: Tenants = None,
    output: str | None = None,
) -> None:
    """Run a read-only query on a lake or snapshot and show or save the result."""
    query_fn = get_all_queries()[name]
    result_df = query_fn(
        spark, root, **_build_query_arguments(query_fn, days, tenant or [])
    )
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(truncate=60)


def _build_query_arguments(
    query_fn: Query, days: Period | None, tenants: list[str]
) -> dict[str, object]:
    """Validate the CLI options and map them to the query's keyword arguments.

    Sample date and tenant defaults must be overridden because they do not apply to a real lake.
    """
    name, kwargs = query_fn.__name__, {}
    params = inspect.signature(query_fn).parameters
    date_params = [
        p for p in params.values() if p.annotation in (date, Period, Period | None)
    ]
    if days and (
        not date_params
        or (date_params[0].annotation is date and days.first != days.last)
    ):
        raise ValueError(f"{name} takes {'a single day' if date_params else 'no days'}")
    if len(tenants) > ("tenant" in params):
        raise ValueError(
            f"{name} takes {'a single' if 'tenant' in params else 'no'} tenant"
        )
    if days:
        kwargs[date_params[0].name] = (
            days.first if date_params[0].annotation is date else days
        )
    if tenants:
        kwargs["tenant"] = tenants[0]
    for param in filter(None, [*date_params, params.get("tenant")]):
        if param.default is not None and param.name not in kwargs:
            raise ValueError(
                f"{name} needs {'--days' if param in date_params else '--tenant'}"
            )
    return kwargs


@contextmanager
def _report_folders_to_delete() -> Iterator[maintenance.RemoveCallback]:
    reported_paths = []

    def report_path(path: str) -> None:
        print(path)
        reported_paths.append(path)

    yield report_path
    if reported_paths:
        raise FoldersRemainError(
            f"{len(reported_paths)} folders must be deleted to complete the job"
        )


def _resolve_tenants(
    spark: SparkSession, root: str, named: Tenants, scheduled: bool
) -> Tenants:
    """Return the tenants to process, or None for all tenants. Empty names are ignored."""
    tenants = [tenant for tenant in named or [] if tenant]
    if scheduled:
        return tenants + scheduled_tenants(Lake(spark, root).read("tenant_roster"))
    return tenants or None


def _expand_period(days: Period | None) -> list[date] | None:
    return day_range(*days) if days else None
