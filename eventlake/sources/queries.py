"""Queries that run the lake's scans and sinks against real files restored from a snapshot."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name

from eventlake.defaults import Period
from eventlake.functions.payload import payload_to_json
from eventlake.functions.time import day_range
from eventlake.operators.curate import curate, parse_records
from eventlake.operators.features import daily_features
from eventlake.schemas import PARTITION_KEY
from eventlake.sources.snapshot import RestoredLake, read_events, read_feed


def raw_json_scan(spark: SparkSession, source: str) -> DataFrame:
    """Read all landing zone records, unfiltered, with partition columns and parsed timestamps."""
    return _with_payload_json(
        parse_records(RestoredLake(spark, source, "raw_lines").raw.read())
    )


def raw_partition_scan(
    spark: SparkSession,
    source: str,
    period: Period | None = None,
    tenant: str | None = None,
) -> DataFrame:
    """Read raw records, optionally pruning partitions by landing date range and tenant."""
    landing_zone = RestoredLake(spark, source, "raw_lines").raw
    days = period and day_range(*period)
    if tenant:
        tenant_partitions = {
            partition
            for partition in landing_zone.tenant_folders(days)
            if partition.tenant == tenant
        }
        return _with_payload_json(landing_zone.read_folders(tenant_partitions))
    return _with_payload_json(landing_zone.read(days))


def land_raw_events(spark: SparkSession, source: str) -> DataFrame:
    """Export the decoded feed to an empty landing zone and read it back."""
    landing_zone = RestoredLake(spark, source).raw
    landing_zone.land(read_feed(spark, source))
    return _with_payload_json(landing_zone.read())


def curated_day_scan(
    spark: SparkSession, source: str, period: Period | None = None
) -> DataFrame:
    """Read curated events for an optional date range, taking day and tenant from the paths."""
    events = RestoredLake(spark, source, "curated_events").events
    return events.read(period and day_range(*period))


def cluster_by_partition(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows and files per partition after a clustered write of all curated events."""
    events = RestoredLake(spark, source, "curated_events").events.read()
    rows_per_file = events.groupBy(*PARTITION_KEY, input_file_name()).count()
    return rows_per_file.groupBy(*PARTITION_KEY).agg(
        F.sum("count").alias("row_count"), count("*").alias("file_count")
    )


def curated_sink(spark: SparkSession, source: str) -> DataFrame:
    """Curate the decoded feed, overwrite the affected partitions and return the curated table."""
    table = RestoredLake(spark, source, "curated_events").events
    table.replace_partitions(curate(read_feed(spark, source)))
    return table.read()


def feature_sink(spark: SparkSession, source: str) -> DataFrame:
    """Recompute features from all curated events, overwrite their rows and return the table."""
    table = RestoredLake(spark, source, "daily_features").features
    table.replace_partitions(daily_features(read_events(spark, source)))
    return table.read()


def _with_payload_json(records: DataFrame) -> DataFrame:
    serialized = records.withColumn("payload_json", payload_to_json("payload"))
    return serialized.drop("payload", "landed_at")
