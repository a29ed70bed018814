"""Ingest JSON files from the landing zone into curated partitions.

Each job overwrites only the partitions that receive rows. A run with no input records raises
``EmptyInputError`` before writing. A run whose records are all rejected succeeds and leaves
existing partitions unchanged. Each tenant folder is recorded as an attempt in the run log.
"""

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from eventlake.functions.time import day_range
from eventlake.operators.curate import curate, require_non_empty
from eventlake.plans.rewrite import LeasedLake, open_lake
from eventlake.plans.run_log import INGEST, RunLog
from eventlake.schemas import FOLDER_KEY, PARTITION_KEY
from eventlake.sources.folders import Partition
from eventlake.sources.tables import collect_partitions

logger = logging.getLogger(__name__)


def ingest_range(
    spark: SparkSession,
    root: str,
    first: date,
    last: date,
    tenants: Iterable[str] | None = None,
) -> None:
    """Ingest a date range in one pass, skipping days without files.

    Records outside any tenant folder are read only in a run for all tenants. If ``tenants`` is
    given, only their folders are read and other tenants' records are dropped: one misplaced record
    would otherwise overwrite its tenant's entire partition.
    """
    days = day_range(first, last)
    input_description = f"raw records from {first} through {last}"
    if tenants is None:
        with open_lake(spark, root, days) as lake:
            ingest_folders(
                lake,
                lake.raw.tenant_folders(days),
                lake.raw.read(days),
                input_description,
            )
    else:
        tenant_ids = sorted(set(filter(None, tenants)))
        folders = {Partition(day, tenant) for day in days for tenant in tenant_ids}
        input_description += f" in the folders of {len(tenant_ids)} tenants"
        with open_lake(spark, root, folders) as lake:
            tenant_filter = col("tenant_id").isin(tenant_ids)
            ingest_folders(
                lake,
                folders,
                lake.raw.read_folders(folders),
                input_description,
                tenant_filter,
            )
    logger.info("ingested the %s", input_description)


def ingest_folders(
    lake: LeasedLake,
    folders: set[Partition],
    raw_df: DataFrame,
    required_input: str | None = None,
    belongs: Column | None = None,
    run_log: str | None = None,
) -> set[Partition]:
    """Curate records that pass the ``belongs`` filter and return the ``folders`` with rows written.

    Each folder is logged as an attempt, which is marked as failed if the folder has no records. If
    ``required_input`` (a description of the expected input) is given, the whole job fails when
    ``raw_df`` is empty.
    """
    with RunLog(lake, run_log).attempts(INGEST, folders, lake.lease.since) as outcomes:
        if required_input:
            require_non_empty(raw_df, required_input)
        filtered_df = raw_df if belongs is None else raw_df.filter(belongs)
        lake.events.replace_partitions(curate(filtered_df))

        stored_df = lake.events.read_partitions(folders)
        written_df = stored_df.filter(
            col("_metadata.file_modification_time") >= lake.lease.since
        )
        counts = written_df.groupBy(*PARTITION_KEY).count().collect()
        written_counts = {
            Partition(day, tenant): row_count for day, tenant, row_count in counts
        }
        rejected_folders = collect_partitions(
            lake.raw.read_folders(folders - written_counts.keys()), FOLDER_KEY
        )
        outcomes.update(dict.fromkeys(rejected_folders, 0) | written_counts)
    return set(written_counts)


def ingest_day(
    spark: SparkSession, root: str, day: date, tenant: str | None = None
) -> None:
    """Ingest one day for one tenant, or for all tenants if ``tenant`` is None or empty."""
    ingest_range(spark, root, day, day, [tenant] if tenant else None)


def ingest_tenants(
    spark: SparkSession, root: str, day: date, tenants: Iterable[str]
) -> None:
    """Ingest one day for the given tenants, skipping those without landing data."""
    ingest_range(spark, root, day, day, tenants)


def ingest_separately(
    spark: SparkSession, root: str, folders: set[Partition], run_log: str | None = None
) -> set[Partition]:
    """Ingest each tenant-day partition from its own folder only; return those with rows written.

    This takes a single pass but is equivalent to one run per folder. An empty folder is marked as
    failed in the run log without affecting the others.
    """
    if not folders:
        return set()
    with open_lake(spark, root, folders) as lake:
        raw_df = lake.raw.read_folders(folders)
        tenant_filter = expr("tenant_id = landing_tenant")
        written_partitions = ingest_folders(
            lake, folders, raw_df, belongs=tenant_filter, run_log=run_log
        )
    logger.info(
        "ingested %d tenant days, of which %d got rows",
        len(folders),
        len(written_partitions),
    )
    return written_partitions


def scheduled_tenants(tenants_df: DataFrame) -> list[str]:
    """Return the tenant IDs scheduled for the daily ingest, which determine the folders it reads."""
    return [
        tenant
        for (tenant,) in tenants_df.filter("scheduled").select("tenant_id").collect()
    ]
