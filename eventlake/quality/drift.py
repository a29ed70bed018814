"""Detect per-tenant volume anomalies and event type drift that other checks would miss."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from eventlake.functions.metrics import event_count
from eventlake.functions.time import explode_days
from eventlake.operators.joins import with_group_totals
from eventlake.schemas import PARTITION_KEY


def detect_volume_anomalies(
    events: DataFrame, start: date, end: date, threshold: float = 5.0
) -> DataFrame:
    """Score each tenant's daily event counts in median absolute deviations (MAD) from the median.

    Days without events count as 0, so an outage shows as a drop. Medians keep the baseline robust
    to outliers. For an even number of days, the lower median is used.
    """
    in_period = events.filter(
        col("dt").between(start, end) & col("tenant_id").isNotNull()
    )
    counts = in_period.groupBy(*PARTITION_KEY).agg(event_count())
    date_spine = (
        counts.select("tenant_id").distinct().withColumn("dt", explode_days(start, end))
    )

    def tenant_median(col_name: str) -> Column:
        median = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {col_name})")
        return median.over(Window.partitionBy("tenant_id")).cast("long")

    residual = col("event_count") - col("median_count")
    score = col("score")
    label = (
        when(score > threshold, "surge")
        .when(score < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        date_spine.join(counts, PARTITION_KEY, "left")
        .fillna({"event_count": 0})
        .withColumn("median_count", tenant_median("event_count"))
        .withColumn("distance", F.abs(residual))
        .withColumn("deviation", tenant_median("distance"))
        .withColumn("score", residual / greatest("deviation", lit(1)))
        .withColumn("verdict", label)
        .drop("distance")
    )


def detect_event_type_drift(events: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compare each tenant's daily event type distribution with the preceding ``baseline_days``.

    A renamed event type appears as one ``new`` type and one ``vanished`` type.
    """
    group_cols = [*PARTITION_KEY, "event_type"]
    day_offset = explode(sequence(lit(0), lit(baseline_days)))
    is_same_day = col("ahead") == 0
    # Each daily count contributes to its own day and to the baselines of the following days.
    counts = (
        events.groupBy(*group_cols)
        .count()
        .withColumn("ahead", day_offset)
        .withColumn("dt", date_add("dt", "ahead"))
        .groupBy(*group_cols)
        .agg(
            F.sum(when(is_same_day, col("count")).otherwise(0)).alias("event_count"),
            F.sum(when(~is_same_day, col("count")).otherwise(0)).alias(
                "baseline_count"
            ),
        )
    )
    status = (
        when(col("baseline_total") == 0, "no_baseline")
        .when(col("baseline_count") == 0, "new")
        .when(col("event_count") == 0, "vanished")
        .otherwise("present")
    )
    return (
        with_group_totals(
            counts,
            PARTITION_KEY,
            day_total="event_count",
            baseline_total="baseline_count",
        )
        .filter(col("day_total") > 0)
        .select(
            *counts.columns,
            try_divide("event_count", "day_total").alias("share"),
            try_divide("baseline_count", "baseline_total").alias("baseline_share"),
            status.alias("status"),
        )
    )
