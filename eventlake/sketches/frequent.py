"""Detect hot keys: event IDs reused so often that deduplication would collapse distinct events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    inline,
    left,
    length,
    lit,
    spark_partition_id,
    split,
    substr,
)

from eventlake.functions.records import has_required_ids

_MERGE_GROUPS = 256


def find_hot_event_keys(records: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find (tenant_id, event_id) keys that account for more than ``1 / one_in`` of all records.

    Each task maintains a frequent-items sketch with ten counters per key that could qualify.
    Reported keys are never undercounted, and are overcounted by less than a third of the threshold.
    Sketches are merged in two stages, so no single task receives all of them.
    """
    max_items_tracked = lit(10 * one_in)
    composite_key = concat(length("tenant_id"), lit(":"), "tenant_id", "event_id")
    partial_sketches = (
        records.filter(has_required_ids())
        .select(
            composite_key.alias("key"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("key"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("records"),
        )
    )
    # Group by a constant so empty input yields no rows; a global sketch aggregate would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("records").alias("total_count"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), lit(2 * one_in))
    hot_keys = merged.select(inline(top_k), "total_count").filter(
        col("count") * one_in > col("total_count")
    )
    key_parts = split("item", ":", 2)
    tenant_length = key_parts[0].cast("int")
    return hot_keys.select(
        left(key_parts[1], tenant_length).alias("tenant_id"),
        substr(key_parts[1], tenant_length + 1).alias("event_id"),
        col("count").alias("count_estimate"),
        "total_count",
    )
