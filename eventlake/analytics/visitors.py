"""Visitor analytics: activity, profiles, cohort retention and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from eventlake.functions.metrics import (
    COUNT_COLUMNS,
    feature_counts,
    is_event_type,
    purchase_rate,
)
from eventlake.operators.components import connected_components
from eventlake.operators.joins import null_safe_join
from eventlake.operators.sequences import visits
from eventlake.schemas import PARTITION_KEY, VISITOR_KEY
from eventlake.sources.scratch import materialize

DAYS_PER_WEEK = 7

_ACCOUNT_KEY = ["tenant_id", "account"]


def aggregate_visitor_days(events: DataFrame) -> DataFrame:
    """Aggregate event counts to one row per visitor and day, regardless of event volume."""
    return visits(events).groupBy(*VISITOR_KEY, "dt").agg(*feature_counts())


def count_active_visitors(events: DataFrame) -> DataFrame:
    """Compute exact counts of daily, weekly, new and purchasing visitors per day and tenant.

    A visit counts towards weekly visitors until the visitor's next visit, for up to seven days.
    These intervals never overlap, so summing them avoids a distinct count over each week.
    """
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("dt")
    visitor_days = aggregate_visitor_days(events).withColumns(
        {
            "is_new": lag("dt").over(visitor_window).isNull(),
            "stretch": least(
                datediff(lead("dt").over(visitor_window), "dt"), lit(DAYS_PER_WEEK)
            ),
        }
    )
    intervals = visitor_days.groupBy(*PARTITION_KEY, "stretch").agg(
        count("*").alias("visitors"),
        count_if("is_new").alias("new"),
        count_if(col("purchase_count") > 0).alias("buying"),
    )
    interval_days = intervals.withColumn(
        "ahead", explode(sequence(lit(0), col("stretch") - 1))
    )
    is_visit_day = col("ahead") == 0
    return (
        interval_days.groupBy(date_add("dt", "ahead").alias("dt"), "tenant_id")
        .agg(
            F.sum(when(is_visit_day, col("visitors"))).alias("daily_visitors"),
            F.sum("visitors").alias("weekly_visitors"),
            F.sum(when(is_visit_day, col("new"))).alias("new_visitors"),
            F.sum(when(is_visit_day, col("buying"))).alias("buyers"),
        )
        .filter(col("daily_visitors").isNotNull())
    )


def build_visitor_profiles(events: DataFrame) -> DataFrame:
    """Compute visitor features, including first and last seen, last purchase and top channel.

    Grouping sets aggregate by day and by channel in a single pass. A second aggregation takes
    the totals from the day rows and the most frequent channel from the channel rows.
    """
    grouping_sets = [[*VISITOR_KEY, "dt"], [*VISITOR_KEY, "channel"]]
    partial_aggs = (
        visits(events, "channel")
        .groupingSets(grouping_sets, *VISITOR_KEY, "dt", "channel")
        .agg(
            *feature_counts(),
            F.min("event_ts_ts").alias("first_seen"),
            F.max("event_ts_ts").alias("last_seen"),
            F.max(when(is_event_type("purchase"), col("event_ts_ts"))).alias(
                "last_purchase"
            ),
        )
    )
    channel_sort_key = when(
        col("channel").isNotNull(), struct(-col("event_count"), "channel")
    )
    totals = [
        F.sum(when(col("dt").isNotNull(), col(name))).alias(name)
        for name in COUNT_COLUMNS
    ]
    activity_aggs = {
        "active_days": count("dt"),
        "first_seen": F.min("first_seen"),
        "last_seen": F.max("last_seen"),
        "last_purchase": F.max("last_purchase"),
        "top_channel": F.min(channel_sort_key)["channel"],
    }
    profiles = partial_aggs.groupBy(*VISITOR_KEY).agg(
        *totals, *(c.alias(n) for n, c in activity_aggs.items())
    )
    return profiles.select(
        *VISITOR_KEY, *COUNT_COLUMNS, purchase_rate(), *activity_aggs
    )


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute day-N retention for cohorts of visitors grouped by first-seen date."""
    cohort_dt = F.min("dt").over(Window.partitionBy(*VISITOR_KEY))
    active_counts = (
        aggregate_visitor_days(events)
        .withColumn("cohort_dt", cohort_dt)
        .groupBy(
            "tenant_id", "cohort_dt", datediff("dt", "cohort_dt").alias("day_offset")
        )
        .agg(count("*").alias("active_count"))
    )
    # The whole cohort is active on day 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active_count").over(
        Window.partitionBy("tenant_id", "cohort_dt")
    )
    cohorts = active_counts.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn(
        "retention_rate", col("active_count") / col("cohort_size")
    )


def resolve_identities(events: DataFrame) -> DataFrame:
    """Map each visitor to a person using connected components of the visitor-account graph.

    ``person_id`` is the smallest visitor ID in the component. A visitor who never logs in forms
    a singleton component.
    """
    logins = materialize(
        visits(events, "account").select(*VISITOR_KEY, "account").distinct()
    )
    accounts = logins.select(*_ACCOUNT_KEY).dropna()
    identifiers = (
        logins.select(*VISITOR_KEY)
        .unionByName(accounts, allowMissingColumns=True)
        .distinct()
    )
    nodes = materialize(identifiers.withColumn("node", monotonically_increasing_id()))
    edges = logins.join(nodes.select(*VISITOR_KEY, "node"), VISITOR_KEY).join(
        nodes.select(*_ACCOUNT_KEY, col("node").alias("other")), _ACCOUNT_KEY
    )
    labelled_nodes = nodes.join(connected_components(edges), "node", "left")
    labelled_nodes = labelled_nodes.withColumn(
        "component", coalesce("component", "node")
    )

    component_stats = labelled_nodes.groupBy("component").agg(
        F.min("visitor").alias("person_id"),
        count("visitor").alias("visitor_count"),
        count("account").alias("account_count"),
    )
    resolved = null_safe_join(
        labelled_nodes.filter(col("visitor").isNotNull()),
        component_stats,
        ["component"],
    )
    return resolved.select(*VISITOR_KEY, "person_id", "visitor_count", "account_count")
