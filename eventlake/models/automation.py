"""Rule-based detection of automated visitors: crawlers, scripts and shared visitor ids."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, percentile_approx, struct, when

from eventlake.functions.metrics import COUNT_COLUMNS, feature_counts, purchase_rate
from eventlake.functions.payload import extract_payload_values
from eventlake.functions.time import HOUR, floor_time, utc_day
from eventlake.operators.joins import null_safe_join
from eventlake.operators.sequences import visits
from eventlake.schemas import PARTITION_KEY, VISITOR_KEY
from eventlake.sources.scratch import materialize


@dataclass(frozen=True)
class AutomationThresholds:
    """Upper bounds on plausible human activity. A visitor exceeding any is flagged as automated."""

    events_per_hour: int = 600
    hours_per_day: float = 10.0
    accounts: int = 4
    # For a visitor with no logins or purchases, both of these must be exceeded.
    anonymous_events: int = 100
    times_median_visitor: float = 10.0


def automated_visitors(
    events: DataFrame, thresholds: AutomationThresholds = AutomationThresholds()
) -> DataFrame:
    """Return automated visitors with their activity statistics and first matching ``reason``.

    ``too_fast`` exceeds the hourly event threshold, ``always_on`` exceeds the active hours per day
    threshold, ``many_accounts`` indicates a shared browser, and ``crawler`` has far more events
    than the tenant's median visitor but no logins or purchases.
    """
    visitor_stats = materialize(_compute_visitor_stats(events))
    median = percentile_approx("event_count", 0.5)
    crawler_threshold = greatest(
        median * thresholds.times_median_visitor, lit(thresholds.anonymous_events)
    )
    tenant_thresholds = visitor_stats.groupBy("tenant_id").agg(
        crawler_threshold.alias("heavy")
    )
    is_browse_only = (col("account_count") == 0) & (col("purchase_count") == 0)
    reason = (
        when(col("peak_hour_events") > thresholds.events_per_hour, "too_fast")
        .when(col("hours_per_day") > thresholds.hours_per_day, "always_on")
        .when(col("account_count") > thresholds.accounts, "many_accounts")
        .when(is_browse_only & (col("event_count") > col("heavy")), "crawler")
    )
    classified = null_safe_join(visitor_stats, tenant_thresholds, ["tenant_id"]).select(
        *visitor_stats.columns, reason.alias("reason")
    )
    return classified.filter(col("reason").isNotNull())


def compute_human_features(
    events: DataFrame, thresholds: AutomationThresholds = AutomationThresholds()
) -> DataFrame:
    """Compute human-only daily features, plus automated counts and the top automated visitor.

    Events without a visitor id cannot be classified and count as human.
    """
    bot_id = col("visitor").alias("robot")
    flagged = automated_visitors(events, thresholds).select(*VISITOR_KEY, bot_id)
    traffic_counts = (
        events.select(*PARTITION_KEY, "event_type", extract_payload_values("visitor"))
        .join(materialize(flagged), VISITOR_KEY, "left")
        .groupBy(*PARTITION_KEY, "robot")
        .agg(*feature_counts())
    )
    is_human = col("robot").isNull()
    automated_metrics = {
        "automated_event_count": F.sum(
            when(~is_human, col("event_count")).otherwise(0)
        ),
        "automated_click_count": F.sum(
            when(~is_human, col("click_count")).otherwise(0)
        ),
        "automated_visitors": F.count("robot"),
        "top_automated_visitor": F.max(when(~is_human, struct("event_count", "robot")))[
            "robot"
        ],
    }
    daily_counts = traffic_counts.groupBy(*PARTITION_KEY).agg(
        *(
            F.sum(when(is_human, col(name)).otherwise(0)).alias(name)
            for name in COUNT_COLUMNS
        ),
        *(column.alias(name) for name, column in automated_metrics.items()),
    )
    return daily_counts.select(
        *PARTITION_KEY, *COUNT_COLUMNS, purchase_rate(), *automated_metrics
    )


def _compute_visitor_stats(events: DataFrame) -> DataFrame:
    """Compute per-visitor counts, peak hourly events, hours per active day and account count."""
    bucketed = visits(events, "account").withColumns(
        {"hour": floor_time("event_ts_ts", HOUR), "day": utc_day("event_ts_ts")}
    )
    dimensions = ["hour", "day", "account"]
    grouped = bucketed.groupingSets(
        [[*VISITOR_KEY, dim] for dim in dimensions], *VISITOR_KEY, *dimensions
    )
    hourly_counts = {
        name: when(col("hour").isNotNull(), col(name)) for name in COUNT_COLUMNS
    }
    return (
        grouped.agg(*feature_counts())
        .groupBy(*VISITOR_KEY)
        .agg(
            *(F.sum(count).alias(name) for name, count in hourly_counts.items()),
            F.max(hourly_counts["event_count"]).alias("peak_hour_events"),
            (F.count("hour") / F.count("day")).alias("hours_per_day"),
            F.count("account").alias("account_count"),
        )
    )
