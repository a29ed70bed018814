"""Analytics queries that run against a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.analytics import catalogue, journeys, navigation, periods, visitors
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.snapshot import read_events, read_table


def hourly_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute hourly tenant features with a running event count for each day."""
    return periods.aggregate_by_hour(read_events(spark, source))


def feature_rollups(spark: SparkSession, source: str) -> DataFrame:
    """Roll up features by week, month and all time, per tenant and across all tenants."""
    return periods.compute_rollups(read_events(spark, source))


def rolling_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute rolling 7-day and 28-day features and week-over-week growth per tenant."""
    features = read_table(spark, source, "daily_features")
    return periods.compute_rolling_features(read_events(spark, source), features)


def local_day_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily features in each tenant's local time zone."""
    roster = read_table(spark, source, "tenant_roster")
    return periods.aggregate_by_local_day(read_events(spark, source), roster)


def enrich_events_with_features(spark: SparkSession, source: str) -> DataFrame:
    """Join each event to its tenant's latest stored features from an earlier day."""
    features = read_table(spark, source, "daily_features")
    return periods.with_prior_features(read_events(spark, source), features)


def flatten_payload(spark: SparkSession, source: str) -> DataFrame:
    """Write and return a table of all events with common payload keys as typed columns."""
    return catalogue.write_flattened_events(
        read_events(spark, source), create_scratch_folder(spark, "flat").path
    )


def top_pages(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten most clicked pages per day and tenant."""
    return catalogue.get_most_clicked_pages(read_events(spark, source))


def sku_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate daily purchases, buyers and revenue by tenant and product."""
    return catalogue.compute_product_revenue(read_events(spark, source))


def active_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact counts of daily, weekly, new and purchasing visitors per tenant."""
    return visitors.count_active_visitors(read_events(spark, source))


def visitor_features(spark: SparkSession, source: str) -> DataFrame:
    """Compute each visitor's features over the full event history."""
    return visitors.build_visitor_profiles(read_events(spark, source))


def retention_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return visitors.compute_cohort_retention(read_events(spark, source))


def stitch_identities(spark: SparkSession, source: str) -> DataFrame:
    """Map each visitor to a person ID based on shared logins."""
    return visitors.resolve_identities(read_events(spark, source))


def sessionize_events(spark: SparkSession, source: str) -> DataFrame:
    """Group each visitor's events into sessions, with counts and entry and exit pages."""
    return journeys.sessions(read_events(spark, source))


def conversion_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count visitors per tenant who progress from view to click to purchase within 24 hours."""
    return journeys.compute_funnel(read_events(spark, source))


def purchase_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each purchase to the visitor's last click in the preceding seven days."""
    return journeys.compute_last_click_attribution(read_events(spark, source))


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute page-to-page transition counts and probabilities per tenant."""
    return navigation.compute_page_transitions(read_events(spark, source))


def page_importance(spark: SparkSession, source: str) -> DataFrame:
    """Score each tenant's pages by PageRank over the navigation graph."""
    return navigation.page_rank(read_events(spark, source))


def page_conversion_probability(spark: SparkSession, source: str) -> DataFrame:
    """Compute the probability that a visit to each page leads to a purchase within ten steps."""
    return navigation.compute_conversion_probabilities(read_events(spark, source))
