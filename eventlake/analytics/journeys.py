"""Visitor journey analytics: sessionization, conversion funnels and last-click attribution."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
)

from eventlake.functions.metrics import (
    event_count,
    is_event_type,
    sum_columns,
    count_event_type,
)
from eventlake.functions.payload import extract_payload_values
from eventlake.functions.time import shift_timestamp
from eventlake.operators.sequences import (
    EVENT_ORDER,
    SESSION_GAP,
    SLICE_WIDTH,
    build_activity_spans,
    as_of_lookup,
    assign_time_slices,
    assign_session_numbers,
    session_bounds,
    visits,
)
from eventlake.schemas import EVENT_KEY, VISITOR_KEY

FUNNEL_WINDOW = timedelta(hours=24)
ATTRIBUTION_WINDOW = timedelta(days=7)


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Build visitor sessions with entry and exit pages, split on inactivity longer than ``gap``."""
    page_visit = when(col("page").isNotNull(), struct(*EVENT_ORDER, "page"))
    spans = build_activity_spans(
        visits(events, "page"),
        gap,
        event_count(),
        count_event_type("purchase"),
        F.min(page_visit).alias("entry"),
        F.max(page_visit).alias("exit"),
    )
    return (
        assign_session_numbers(spans, gap)
        .groupBy(*VISITOR_KEY, "session_no")
        .agg(
            *session_bounds(),
            *sum_columns("event_count", "purchase_count"),
            F.min("entry")["page"].alias("entry_page"),
            F.max("exit")["page"].alias("exit_page"),
        )
    )


def compute_funnel(events: DataFrame, window: timedelta = FUNNEL_WINDOW) -> DataFrame:
    """Count visitors per tenant who view, then click, then purchase within ``window`` of the view.

    Any view can start the funnel. Events are pre-aggregated per visitor and time slice, so a
    sequence either falls within one slice or continues from the latest start in earlier slices.
    """
    prior_slices_window = (
        Window.partitionBy(*VISITOR_KEY)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clicked_view = coalesce(
        "view_before_click", when(col("first_click").isNotNull(), col("earlier_view"))
    )
    slices = (
        _summarize_funnel_buckets(events, min(window, SLICE_WIDTH))
        .withColumn("earlier_view", F.max("last_view").over(prior_slices_window))
        .withColumn(
            "earlier_clicked_view", F.max(clicked_view).over(prior_slices_window)
        )
    )

    def is_within_window(view_col: str, step_col: str) -> Column:
        return col(step_col) <= shift_timestamp(view_col, window)

    clicked = col("view_before_click").isNotNull() | is_within_window(
        "earlier_view", "first_click"
    )
    purchased = (
        col("whole_chain")
        | is_within_window("earlier_view", "purchase_after_click")
        | is_within_window("earlier_clicked_view", "first_purchase")
    )
    stages = {
        "viewed": col("last_view").isNotNull(),
        "clicked": clicked,
        "purchased": purchased,
    }
    return (
        slices.groupBy(*VISITOR_KEY)
        .agg(*(bool_or(reached).alias(stage) for stage, reached in stages.items()))
        .groupBy("tenant_id")
        .agg(
            count("*").alias("visitors"),
            *(count_if(stage).alias(stage) for stage in stages),
        )
        .withColumn("conversion_rate", try_divide("purchased", "viewed"))
    )


def compute_last_click_attribution(
    events: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Attribute each purchase to the visitor's last click in the lookback ``window``, if any."""
    clicks_and_purchases = events.filter(col("event_type").isin("click", "purchase"))
    # Sort purchases last on timestamp ties so that a simultaneous click is eligible.
    sliced_events = assign_time_slices(clicks_and_purchases, is_event_type("purchase"))
    parsed_events = sliced_events.select(
        "*", extract_payload_values("visitor", "page", "channel")
    )
    has_visitor_key = col("tenant_id").isNotNull() & col("visitor").isNotNull()
    click = when(
        is_event_type("click") & has_visitor_key,
        struct(*EVENT_ORDER, "page", "channel"),
    )
    return as_of_lookup(parsed_events, is_event_type("purchase"), click, window).select(
        *EVENT_KEY,
        col("event_ts_ts").alias("purchase_ts"),
        "visitor",
        col("latest.event_id").alias("click_event_id"),
        col("latest.event_ts_ts").alias("click_ts"),
        col("latest.page").alias("click_page"),
        col("latest.channel").alias("click_channel"),
    )


def _summarize_funnel_buckets(events: DataFrame, width: timedelta) -> DataFrame:
    """Aggregate the timestamps needed to evaluate the funnel, per visitor and time slice."""
    slice_key = ["slice", *VISITOR_KEY]
    view_ts, click_ts, purchase_ts = (
        col(step) for step in ("view", "click", "purchase")
    )
    # Simultaneous steps do not advance the funnel, so break ties in reverse funnel order.
    sliced_events = assign_time_slices(
        events, is_event_type("view"), is_event_type("click"), width=width
    )
    steps = visits(sliced_events).select(
        *slice_key,
        *(
            when(is_event_type(s), col("event_ts_ts")).alias(s)
            for s in ("view", "click", "purchase")
        ),
    )
    slice_window = Window.partitionBy(*slice_key)
    steps_with_bounds = steps.withColumns(
        {
            "first_view": F.min(view_ts).over(slice_window),
            "first_click": F.min(click_ts).over(slice_window),
            "last_click": F.max(click_ts).over(slice_window),
            "last_purchase": F.max(purchase_ts).over(slice_window),
        }
    )
    is_funnel_complete = (col("first_view") < click_ts) & (
        click_ts < col("last_purchase")
    )
    return steps_with_bounds.groupBy(*slice_key).agg(
        F.max(view_ts).alias("last_view"),
        F.min(click_ts).alias("first_click"),
        F.min(purchase_ts).alias("first_purchase"),
        F.max(when(view_ts < col("last_click"), view_ts)).alias("view_before_click"),
        F.min(when(purchase_ts > col("first_click"), purchase_ts)).alias(
            "purchase_after_click"
        ),
        bool_or(is_funnel_complete).alias("whole_chain"),
    )
