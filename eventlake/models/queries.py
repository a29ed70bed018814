"""Queries that train and apply the models on a snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventlake import defaults
from eventlake.models import (
    automation,
    event_types,
    forecast,
    propensity,
    recommendations,
    segments,
)
from eventlake.models.learned_automation import compute_automation_scores
from eventlake.sources.snapshot import read_events, read_tables


def purchase_propensity(
    spark: SparkSession, source: str, cutoff: date = defaults.PROPENSITY_CUTOFF
) -> DataFrame:
    """Predict each visitor's purchase probability for the week starting at the cutoff."""
    return propensity.score_purchase_propensity(read_events(spark, source), cutoff)


def visitor_segments(spark: SparkSession, source: str) -> DataFrame:
    """Cluster all visitors into five segments by events, clicks, purchases and active days."""
    return segments.segment_visitors(read_events(spark, source))


def forecast_tenant_volume(
    spark: SparkSession, source: str, cutoff: date = defaults.FORECAST_CUTOFF
) -> DataFrame:
    """Forecast each tenant's hourly event volume for the 48 hours starting at the cutoff."""
    return forecast.forecast_hourly_volume(read_events(spark, source), cutoff)


def infer_missing_event_type(
    spark: SparkSession, source: str, cutoff: date = defaults.TYPE_INFERENCE_CUTOFF
) -> DataFrame:
    """Predict the type of unlabelled events and of all events in the holdout period."""
    return event_types.infer_event_types(read_events(spark, source), cutoff)


def recommend_skus(
    spark: SparkSession, source: str, cutoff: date = defaults.RECOMMENDATION_CUTOFF
) -> DataFrame:
    """Recommend five products per visitor, excluding any they interacted with before the cutoff."""
    return recommendations.recommend(read_events(spark, source), cutoff)


def detect_automated_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily features with crawlers and shared browser ids excluded and counted separately."""
    return automation.compute_human_features(read_events(spark, source))


def automated_visitor_report(spark: SparkSession, source: str) -> DataFrame:
    """List suspected crawlers and shared browser ids with the reason each was flagged."""
    return automation.automated_visitors(read_events(spark, source))


def score_audited_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Train on labelled visitors and predict the probability that each audited one is automated."""
    return compute_automation_scores(
        *read_tables(spark, source, "audit_events", "visitor_labels")
    )
