"""Approximate distinct counts using HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from eventlake.functions.metrics import event_count, sum_columns
from eventlake.functions.time import explode_periods
from eventlake.operators.curate import filter_accepted_records
from eventlake.operators.sequences import visits
from eventlake.schemas import DAY, LONG, PARTITION_KEY, TEXT, schema_of
from eventlake.sources.tables import PartitionedTable

# 2^14 registers give a standard error of 0.8% and use at most 16 kB per sketch.
PRECISION_BITS = 14

VISITOR_SKETCH = schema_of(
    dt=DAY, tenant_id=TEXT, event_count=LONG, sketch=BinaryType()
)


def visitor_sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the table of daily sketches, which can be retained longer than the source events."""
    return PartitionedTable(spark, path, VISITOR_SKETCH, ["dt"])


def visitor_sketches(events: DataFrame) -> DataFrame:
    """Build a visitor sketch and an exact count of visitor events per day and tenant."""
    return (
        visits(events)
        .groupBy(*PARTITION_KEY)
        .agg(event_count(), _hll_sketch("visitor"))
    )


def publish_visitor_sketches(events: DataFrame, path: str) -> DataFrame:
    """Overwrite the sketch partitions for the days in ``events`` and return the full table."""
    table = visitor_sketch_table(events.sparkSession, path)
    table.replace_partitions(visitor_sketches(events))
    return table.read()


def estimate_visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each tenant's daily, weekly, monthly and total visitors."""
    periods = sketches.select(
        "*", explode_periods("dt", ["day", "week", "month", "total"])
    )
    merged = periods.groupBy("tenant_id", "grain", "period_start").agg(
        *sum_columns("event_count"), hll_union_agg("sketch").alias("sketch")
    )
    return merged.withColumn(
        "visitor_estimate", _estimate_distinct_count(at_most="event_count")
    ).drop("sketch")


def estimate_duplicate_rates(records: DataFrame) -> DataFrame:
    """Estimate the deduplicated event count and the duplicate rate per day and tenant."""
    sketches = (
        filter_accepted_records(records)
        .groupBy(*PARTITION_KEY)
        .agg(count("*").alias("record_count"), _hll_sketch("event_id"))
    )
    estimates = sketches.withColumn(
        "event_estimate", _estimate_distinct_count(at_most="record_count")
    )
    duplicate_count = col("record_count") - col("event_estimate")
    return estimates.withColumn(
        "duplicate_rate", duplicate_count / col("record_count")
    ).drop("sketch")


def _hll_sketch(column_name: str) -> Column:
    # Hash first because the sketch ignores empty strings, which count as values here.
    return hll_sketch_agg(xxhash64(column_name), PRECISION_BITS).alias("sketch")


def _estimate_distinct_count(at_most: str) -> Column:
    return least(hll_sketch_estimate("sketch"), at_most)
