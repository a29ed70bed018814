"""Aggregate events into tenant features."""

from functools import reduce
from itertools import accumulate, chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count_if, create_map, lit, row_number

from eventlake.functions.metrics import (
    COUNT_COLUMNS,
    feature_counts,
    is_event_type,
    purchase_rate,
    sum_columns,
)
from eventlake.schemas import PARTITION_KEY
from eventlake.sources.scratch import materialize


def aggregate_features(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute each group's event, purchase and click counts and purchase rate in one pass."""
    return events.groupBy(*keys).agg(*feature_counts()).select("*", purchase_rate())


def daily_features(events: DataFrame) -> DataFrame:
    """Compute the feature table, with one row for each day and tenant that has events."""
    return aggregate_features(events, *PARTITION_KEY)


def compute_count_deltas(changes: DataFrame) -> DataFrame:
    """Compute the net change in daily counts: incoming events minus their ``displaced`` versions."""

    def count_delta(event_type: str) -> Column:
        displaced_has_type = col("displaced.event_type").eqNullSafe(event_type)
        return (
            count_if(is_event_type(event_type)) - count_if(displaced_has_type)
        ).alias(f"{event_type}_count")

    new_event_count = count_if(col("displaced").isNull()).alias("event_count")
    return changes.groupBy(*PARTITION_KEY).agg(
        new_event_count, count_delta("purchase"), count_delta("click")
    )


def merge_partial_counts(*partial_counts: DataFrame) -> DataFrame:
    """Sum partial daily counts into feature rows."""
    combined = reduce(
        DataFrame.union,
        (df.select(*PARTITION_KEY, *COUNT_COLUMNS) for df in partial_counts),
    )
    return (
        combined.groupBy(*PARTITION_KEY)
        .agg(*sum_columns(*COUNT_COLUMNS))
        .select("*", purchase_rate())
    )


def build_sorted_report(events: DataFrame) -> DataFrame:
    """Return daily counts with keys cast to strings, sorted by key and numbered by ``position``.

    Row numbers are computed per day, then offset by the cumulative row count of earlier days.
    """
    keys = [col(name).cast("string") for name in PARTITION_KEY]
    counts = materialize(daily_features(events).select(*keys, *COUNT_COLUMNS))
    rows_per_day = dict(sorted(counts.groupBy("dt").count().collect()))
    offsets = zip(rows_per_day, accumulate(rows_per_day.values(), initial=0))
    day_offset = create_map(*map(lit, chain(*offsets))).cast("map<string,bigint>")[
        col("dt")
    ]
    day_row_number = row_number().over(Window.partitionBy("dt").orderBy("tenant_id"))
    return counts.withColumn("position", day_offset + day_row_number).orderBy(
        "position"
    )
