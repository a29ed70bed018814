"""Tenant feature expressions: event, purchase and click counts and purchase rate, at any grain."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide

COUNT_COLUMNS = ["event_count", "purchase_count", "click_count"]


def is_event_type(event_type: str) -> Column:
    """Check for an exact event type match. A null type yields false rather than null."""
    return col("event_type").eqNullSafe(event_type)


def event_count() -> Column:
    """Count all events in a group, regardless of type."""
    return count("*").alias("event_count")


def count_event_type(event_type: str) -> Column:
    """Count the events of the given type in a group, aliased as ``<type>_count``."""
    return count_if(is_event_type(event_type)).alias(f"{event_type}_count")


def feature_counts() -> list[Column]:
    """Return the event, purchase and click count aggregations."""
    return [event_count(), count_event_type("purchase"), count_event_type("click")]


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up counts from a finer grain."""
    return [F.sum(col_name).alias(col_name) for col_name in col_names]


def purchase_rate() -> Column:
    """Return purchases divided by total events (not clicks), or null if there are no events."""
    return try_divide("purchase_count", "event_count").alias("purchase_rate")
