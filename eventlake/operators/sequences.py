"""Order-dependent operations on visitor events that avoid sorting a whole history in one task.

A shared browser ID or a crawler can account for a large share of all events. To handle this skew,
events are sorted within short time slices, and only a fixed number of rows per slice is sorted
across slices. ``with_next_event`` and ``as_of_lookup`` expect events prepared by
``assign_time_slices``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lead,
    row_number,
    struct,
    unix_micros,
    when,
)

from eventlake.functions.payload import extract_payload_values
from eventlake.functions.time import floor_time, shift_timestamp
from eventlake.operators.joins import null_safe_join
from eventlake.operators.ranking import MAX_WINDOW_ROWS, add_range_buckets
from eventlake.schemas import VISITOR_KEY
from eventlake.sources.scratch import materialize

# Sort order of a visitor's events. The ID and date only break ties between equal timestamps.
EVENT_ORDER = ["event_ts_ts", "event_id", "dt"]

SLICE_WIDTH = timedelta(minutes=5)
SESSION_GAP = timedelta(minutes=30)


def visits(events_df: DataFrame, *payload_keys: str) -> DataFrame:
    """Return events that have a visitor, with ``visitor`` and ``payload_keys`` as columns.

    Visitor IDs are scoped to a tenant, so events missing either ID are dropped.
    """
    with_tenant_df = events_df.filter(col("tenant_id").isNotNull())
    extracted_df = with_tenant_df.select(
        "*", extract_payload_values("visitor", *payload_keys)
    )
    return extracted_df.filter(col("visitor").isNotNull())


def assign_time_slices(
    events_df: DataFrame, *tiebreakers: Column, width: timedelta = SLICE_WIDTH
) -> DataFrame:
    """Add ``slice``, an increasing ID that splits each visitor's events into small time buckets.

    A slice spans ``width``. If a visitor has more than ``MAX_WINDOW_ROWS`` events in one, it is
    split further, even within a single timestamp, where events are ordered by ``tiebreakers``
    first. Oversized slices are found from timestamps alone, and only those slices are checked for
    skewed visitors.
    """
    sliced_df = events_df.withColumn(
        "slice", unix_micros(floor_time("event_ts_ts", width))
    )
    is_oversized = col("count") > MAX_WINDOW_ROWS
    oversized_df = sliced_df.groupBy("slice").count().filter(is_oversized)
    if oversized_df.isEmpty():
        return sliced_df

    slice_keys = ["slice", "tenant_id", "_visitor"]
    keyed_df = sliced_df.select("*", extract_payload_values(_visitor="visitor"))
    counts_df = (
        keyed_df.join(materialize(oversized_df), "slice", "left_semi")
        .groupBy(*slice_keys)
        .count()
    )
    hot_keys_df = materialize(counts_df.filter(is_oversized))
    if hot_keys_df.isEmpty():
        return sliced_df

    order_by = [*slice_keys, "event_ts_ts", *tiebreakers, *EVENT_ORDER[1:]]
    skewed_df = null_safe_join(keyed_df, hot_keys_df, slice_keys, "left_semi")
    bucketed_df = add_range_buckets(skewed_df, order_by, "_range", MAX_WINDOW_ROWS)
    # Slice IDs are in microseconds, which leaves room for bucket IDs between consecutive slices.
    resliced_df = bucketed_df.withColumn("slice", col("slice") + col("_range")).select(
        *sliced_df.columns
    )
    return (
        null_safe_join(keyed_df, hot_keys_df, slice_keys, "left_anti")
        .select(*sliced_df.columns)
        .union(resliced_df)
    )


def with_next_event(df: DataFrame, fields: list[str], max_gap: timedelta) -> DataFrame:
    """Add ``next``, a struct with the timestamp and ``fields`` of the visitor's next event.

    It is null if no event follows within ``max_gap``. Only the last row of a slice has no
    successor in that slice. A second window finds it by sorting the first and last rows of all the
    visitor's slices together, while interior rows stay partitioned by slice.
    """

    def build_lead_struct(window: WindowSpec) -> Column:
        values = (
            lead(name).over(window).alias(name) for name in ("event_ts_ts", *fields)
        )
        return struct(*values)

    slice_window = Window.partitionBy("slice", *VISITOR_KEY).orderBy(*EVENT_ORDER)
    sliced_df = df.withColumns(
        {
            "_place": row_number().over(slice_window),
            "next": build_lead_struct(slice_window),
        }
    )
    next_time = col("next.event_ts_ts")
    is_interior = (col("_place") > 1) & next_time.isNotNull()
    boundary_window = Window.partitionBy(
        "visitor", "tenant_id", when(is_interior, col("slice"))
    )
    cross_slice_next = build_lead_struct(boundary_window.orderBy("slice", "_place"))
    with_next_df = sliced_df.withColumn(
        "next", when(next_time.isNull(), cross_slice_next).otherwise(col("next"))
    )
    is_within_gap = next_time <= shift_timestamp("event_ts_ts", max_gap)
    return with_next_df.select(
        *df.columns, when(is_within_gap, col("next")).alias("next")
    )


def as_of_lookup(
    df: DataFrame, is_probe: Column, lookup_value: Column, tolerance: timedelta
) -> DataFrame:
    """Return each probe row with ``latest``, the visitor's maximum ``lookup_value`` as of its time.

    ``lookup_value`` is a struct whose first field is ``event_ts_ts``, or null for rows that are
    not match candidates. A match older than ``tolerance`` yields null. The last row of each slice
    (flagged ``_courier``) forward-fills across slices: it propagates its slice's maximum to the
    visitor's later slices and receives the maximum of the earlier ones.
    """
    slice_window = Window.partitionBy("slice", *VISITOR_KEY)
    running_window = slice_window.orderBy("event_ts_ts")
    is_last_in_slice = col("_courier")
    sliced_df = (
        df.filter(is_probe | lookup_value.isNotNull())
        .withColumn("_probe", is_probe)
        .withColumns(
            {
                "latest": F.max(lookup_value).over(running_window),
                "_probed": F.max("_probe").over(running_window),
                "_courier": lead("_probe").over(running_window).isNull(),
            }
        )
        .filter(col("_probe") | is_last_in_slice)
    )
    prior_slices_window = (
        Window.partitionBy(*VISITOR_KEY, when(~is_last_in_slice, col("slice")))
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_tolerance = col("event_ts_ts") <= shift_timestamp(
        "latest.event_ts_ts", tolerance
    )
    return (
        sliced_df.withColumn(
            "_carried",
            when(is_last_in_slice, F.max("latest").over(prior_slices_window)),
        )
        .filter("_probed")
        .withColumn("latest", coalesce("latest", F.max("_carried").over(slice_window)))
        .filter("_probe")
        .select(*df.columns, when(is_within_tolerance, col("latest")).alias("latest"))
    )


def build_activity_spans(
    df: DataFrame, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate each visitor's rows into one span, with ``aggregates``, per ``gap``-wide slice.

    A session gap cannot fit inside such a slice, so its rows share a session and need no sorting.
    """
    grouped = df.groupBy(floor_time("event_ts_ts", gap).alias("slice"), *VISITOR_KEY)
    return grouped.agg(
        F.min("event_ts_ts").alias("session_start"),
        F.max("event_ts_ts").alias("session_end"),
        *aggregates,
    ).drop("slice")


def assign_session_numbers(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add a 1-based ``session_no``, shared by spans that overlap or are at most ``gap`` apart."""
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("_reached").isNull() | (
        col("session_start") > shift_timestamp("_reached", gap)
    )
    with_prior_end_df = spans.withColumn("_reached", max_prior_end)
    return with_prior_end_df.withColumn(
        "session_no", count_if(is_new_session).over(visitor_window)
    ).drop("_reached")


def session_bounds() -> list[Column]:
    """Return the aggregate expressions that compute a session's start and end from its spans."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
