"""Tenant features at time grains other than the UTC day.

Events are first aggregated by hour or day, so window functions run over each tenant's time
series rather than its raw events.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    datediff,
    from_utc_timestamp,
    grouping,
    lit,
    split,
    struct,
    try_divide,
    unix_date,
)

from eventlake.functions.metrics import COUNT_COLUMNS, purchase_rate, sum_columns
from eventlake.functions.time import HOUR, explode_periods, floor_time, utc_day
from eventlake.operators.features import daily_features, aggregate_features
from eventlake.operators.joins import null_safe_join
from eventlake.schemas import EVENT_KEY, PARTITION_KEY
from eventlake.sources.scratch import materialize

# IANA time zones that Spark accepts but Java omits from its available zone IDs.
_UNLISTED_ZONES = ["EST", "HST", "MST", "GMT+0", "GMT-0"]


def aggregate_by_hour(events: DataFrame) -> DataFrame:
    """Aggregate features by tenant and UTC hour, with a running event count for each day."""
    hourly = aggregate_features(
        events, "tenant_id", floor_time("event_ts_ts", HOUR).alias("hour_start")
    )
    day_window = Window.partitionBy("tenant_id", utc_day("hour_start")).orderBy(
        "hour_start"
    )
    return hourly.withColumn("day_event_count", F.sum("event_count").over(day_window))


def compute_rollups(events: DataFrame) -> DataFrame:
    """Roll up features by week, month and all time, per tenant and across all tenants."""
    periods = daily_features(events).select(
        "*", explode_periods("dt", ["week", "month", "total"])
    )
    period_key = ["grain", "period_start"]
    grouped = periods.groupingSets(
        [[*period_key, "tenant_id"], period_key], *period_key, "tenant_id"
    )
    totals = grouped.agg(
        (grouping("tenant_id") == 1).alias("all_tenants"), *sum_columns(*COUNT_COLUMNS)
    )
    return totals.select(
        *period_key, "all_tenants", "tenant_id", *COUNT_COLUMNS, purchase_rate()
    )


def compute_rolling_features(events: DataFrame, features: DataFrame) -> DataFrame:
    """Compute rolling features over 7 and 28 calendar days, plus week-over-week growth.

    Days whose events are still retained are recomputed; other days fall back to ``features``.
    """
    counts = struct("event_count", "purchase_count")
    recomputed = daily_features(events).select(*PARTITION_KEY, counts.alias("fresh"))
    stored = features.select(*PARTITION_KEY, counts.alias("stored"))
    joined = null_safe_join(recomputed, stored, PARTITION_KEY, "full")
    daily_counts = joined.withColumn("day", coalesce("fresh", "stored")).select(
        *PARTITION_KEY, "day.*"
    )

    def rolling_sum(col_name: str, days: int, offset_days: int = 0) -> Column:
        tenant_window = Window.partitionBy("tenant_id").orderBy(unix_date("dt"))
        return F.sum(col_name).over(
            tenant_window.rangeBetween(1 - days - offset_days, -offset_days)
        )

    def rolling_purchase_rate(days: int) -> Column:
        return try_divide(
            rolling_sum("purchase_count", days), rolling_sum("event_count", days)
        )

    return daily_counts.select(
        *PARTITION_KEY,
        "event_count",
        rolling_sum("event_count", 7).alias("events_7d"),
        rolling_sum("event_count", 28).alias("events_28d"),
        rolling_purchase_rate(7).alias("purchase_rate_7d"),
        rolling_purchase_rate(28).alias("purchase_rate_28d"),
        try_divide(
            rolling_sum("event_count", 7), rolling_sum("event_count", 7, 7)
        ).alias("week_growth"),
    )


def aggregate_by_local_day(events: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate features by each tenant's local date, using UTC for missing or invalid zones."""
    is_valid_zone = array_contains(
        _get_time_zone_names(events.sparkSession), col("zone_name")
    )
    tenant_zones = roster.filter(is_valid_zone).select("tenant_id", "zone_name")
    events_with_zone = events.join(tenant_zones, "tenant_id", "left").fillna(
        {"zone_name": "UTC"}
    )
    local_day = utc_day(from_utc_timestamp("event_ts_ts", col("zone_name")))
    return aggregate_features(
        events_with_zone, "tenant_id", local_day.alias("local_dt"), "zone_name"
    )


def with_prior_features(events: DataFrame, features: DataFrame) -> DataFrame:
    """Join each event to its tenant's latest stored features from an earlier day, of any age.

    The as-of lookup is resolved once per day and tenant, so events need only an equi-join.
    """
    feature_struct = struct(
        col("dt").alias("feature_dt"), *COUNT_COLUMNS, "purchase_rate"
    )
    event_days = events.select(*PARTITION_KEY).distinct()
    timeline = features.select(
        *PARTITION_KEY, feature_struct.alias("stored")
    ).unionByName(event_days, allowMissingColumns=True)
    prior_days_window = (
        Window.partitionBy("tenant_id")
        .orderBy(unix_date("dt"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    resolved = timeline.withColumn("prior", F.max("stored").over(prior_days_window))
    lookup = materialize(
        resolved.filter(col("stored").isNull()).select(*PARTITION_KEY, "prior.*")
    )
    feature_age = datediff("dt", "feature_dt").alias("feature_age_days")
    enriched = events.join(lookup, PARTITION_KEY, "left")
    return enriched.select(
        *EVENT_KEY,
        "event_type",
        "feature_dt",
        feature_age,
        *COUNT_COLUMNS,
        "purchase_rate",
    )


def _get_time_zone_names(spark: SparkSession) -> Column:
    """Return the IANA time zone names known to the JVM, since it performs the conversion."""
    jvm_zones = spark._jvm.String.join(
        " ", spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    names = [
        name for name in jvm_zones if not name.startswith("SystemV/")
    ] + _UNLISTED_ZONES
    return split(lit(" ".join(names)), " ")
