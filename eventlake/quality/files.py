"""Data quality reports on the landing zone file listing (one row per file)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    median,
    try_divide,
    unix_micros,
    when,
)

from eventlake.functions.records import is_data_file, is_non_empty
from eventlake.functions.time import day_end
from eventlake.schemas import FOLDER_KEY


def find_non_empty_folders(files: DataFrame) -> DataFrame:
    """Return the tenant folders that contain non-empty data files, with a count of those files."""
    non_empty = files.filter(
        is_data_file() & (col("size_bytes") > 0) & is_non_empty("landing_tenant")
    )
    return non_empty.groupBy(*FOLDER_KEY).agg(count("*").alias("file_count"))


def find_landed_tenants(files: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the tenants that landed data each day and whether they are scheduled for ingest."""
    tenants = roster.select(col("tenant_id").alias("landing_tenant"), "scheduled")
    status = (
        when(col("scheduled"), "scheduled")
        .when(~col("scheduled"), "unscheduled")
        .otherwise("unknown")
    )
    joined = find_non_empty_folders(files).join(tenants, "landing_tenant", "left")
    return joined.select(*FOLDER_KEY, "file_count", status.alias("roster_status"))


def compute_ingest_latency(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the ingest latency and the backlog of pending data files per tenant folder.

    Latency runs from a file's arrival to the end of the first successful ingest of its folder that
    started at or after that time. Each ingest covers the interval since the previous one started,
    so a file matches at most one run.
    """
    successful_runs = runs.filter(
        (col("job") == "ingest") & (col("state") == "success")
    )
    run_window = Window.partitionBy("run_date", "tenant_id").orderBy("started_at")
    ingests = (
        successful_runs.dropna(subset=["started_at", "ended_at"])
        .groupBy("run_date", "tenant_id", "started_at")
        .agg(F.min("ended_at").alias("ended_at"))
        .withColumn("since", lag("started_at").over(run_window))
    )
    join_conditions = [
        col("landing_dt") == col("run_date"),
        col("landing_tenant") == col("tenant_id"),
        col("landed_at") <= col("started_at"),
        col("since").isNull() | (col("landed_at") > col("since")),
    ]
    is_pending = col("ended_at").isNull()
    latency_seconds = (unix_micros("ended_at") - unix_micros("landed_at")) / 1e6
    return (
        files.filter(is_data_file() & is_non_empty("landing_tenant"))
        .join(ingests, join_conditions, "left")
        .groupBy(*FOLDER_KEY)
        .agg(
            count("*").alias("file_count"),
            count_if(is_pending).alias("waiting_files"),
            F.sum(when(is_pending, col("size_bytes")).otherwise(0)).alias(
                "waiting_bytes"
            ),
            F.min(when(is_pending, col("landed_at"))).alias("waiting_since"),
            avg(latency_seconds).alias("mean_wait_seconds"),
            F.max(latency_seconds).alias("max_wait_seconds"),
        )
    )


def profile_folders(files: DataFrame) -> DataFrame:
    """Compute each folder's data volume and its counts of empty, late and ignored files.

    The exact median needs one counter per distinct file size. A folder of n bytes has at most
    sqrt(2n) distinct sizes, regardless of its file count.
    """
    size = when(is_data_file(), col("size_bytes"))
    is_late = is_data_file() & (col("landed_at") >= day_end("landing_dt"))
    folder_stats = files.groupBy(*FOLDER_KEY).agg(
        count_if(is_data_file()).alias("data_files"),
        count_if(~is_data_file()).alias("ignored_files"),
        count_if(size == 0).alias("empty_files"),
        count_if(is_late).alias("late_files"),
        coalesce(F.sum(size), lit(0)).alias("total_bytes"),
        median(size).alias("median_bytes"),
    )
    day_bytes = F.sum("total_bytes").over(Window.partitionBy("landing_dt"))
    return folder_stats.withColumn("day_share", try_divide("total_bytes", day_bytes))
