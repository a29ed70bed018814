"""Sketch-based approximate queries over a snapshot."""

from pyspark.sql import DataFrame, SparkSession

from eventlake.sketches import distinct, frequent, quantiles
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.snapshot import read_events, read_feed


def approx_active_visitors(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct visitors per tenant and period from persisted daily sketches."""
    scratch = create_scratch_folder(spark, "sketches")
    sketches = distinct.publish_visitor_sketches(
        read_events(spark, source), scratch.path
    )
    return distinct.estimate_visitors_by_period(sketches)


def approx_duplicate_rate(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the distinct event count and duplicate delivery rate per day and tenant."""
    return distinct.estimate_duplicate_rates(read_feed(spark, source))


def approx_arrival_delay(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail delay from event to arrival, per landing day and tenant."""
    return quantiles.estimate_arrival_delays(read_feed(spark, source))


def approx_hot_event_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find event keys that account for more than 0.1% of all records."""
    return frequent.find_hot_event_keys(read_feed(spark, source))
