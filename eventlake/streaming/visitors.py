"""Streaming sessionization and click-to-purchase joins that handle out-of-order visitor events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.streaming import DataStreamWriter

from eventlake.functions.metrics import (
    COUNT_COLUMNS,
    feature_counts,
    is_event_type,
    sum_columns,
)
from eventlake.functions.time import floor_time, shift_timestamp, utc_day
from eventlake.operators.joins import tiled_skew_join
from eventlake.operators.sequences import (
    SESSION_GAP,
    build_activity_spans,
    assign_session_numbers,
    session_bounds,
    visits,
)
from eventlake.schemas import DAY, FLAG, INSTANT, LONG, TEXT, VISITOR_KEY, schema_of
from eventlake.sources.scratch import materialize
from eventlake.streaming.job import StreamJob, foreach_batch_writer
from eventlake.streaming.log import (
    BatchLog,
    TimeBounds,
    get_latest_live_entries,
    get_time_bounds,
)

CLICK_LOOKBACK = timedelta(minutes=30)

_VISIT_COLUMNS = ["tenant_id", "event_ts_ts", "event_type", "payload_json"]
_VISITOR = dict.fromkeys(VISITOR_KEY, TEXT)

_SESSION_KEY = [*VISITOR_KEY, "session_start", "session_end"]
_SESSION = schema_of(
    **_VISITOR,
    session_start=INSTANT,
    session_end=INSTANT,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
    end_day=DAY,
    live=FLAG,
)

_JOIN_EVENT = schema_of(
    **_VISITOR, dt=DAY, event_id=TEXT, event_ts_ts=INSTANT, event_type=TEXT, day=DAY
)
_CLICK_PURCHASE_PAIR = schema_of(
    **_VISITOR,
    purchase_dt=DAY,
    purchase_event_id=TEXT,
    purchase_ts=INSTANT,
    click_dt=DAY,
    click_event_id=TEXT,
    click_ts=INSTANT,
)


class LiveSessions(StreamJob):
    """Maintains visitor sessions, extending or merging stored ones as events arrive.

    Sessions are partitioned by end date, so a batch reads only those that end late enough to
    merge with its earliest event.
    """

    columns = _VISIT_COLUMNS

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self._gap = gap
        self._log = BatchLog(spark, f"{self.folder}/sessions", _SESSION, "end_day")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        visits_df = visits(source).select(*VISITOR_KEY, "event_ts_ts", "event_type")
        return foreach_batch_writer(visits_df, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Sessionize a micro-batch, appending merged sessions and tombstones for superseded ones."""
        spans_df = materialize(
            build_activity_spans(batch_df, self._gap, *feature_counts())
        )
        bounds = get_time_bounds(spans_df, shift_timestamp("session_start", -self._gap))
        if not bounds.days:
            return
        days = {day for day in self._log.days() if day >= min(bounds.days)}
        recent_df = self._log.read(days, before=batch_id).filter(
            col("session_end") >= bounds.first
        )
        entries_df = recent_df.join(spans_df, VISITOR_KEY, "left_semi").drop("end_day")
        changes_df = self._changes(
            spans_df, get_latest_live_entries(entries_df, _SESSION_KEY)
        )
        self._log.append(
            changes_df.withColumn("end_day", utc_day("session_end")), batch_id
        )

    def read(self) -> DataFrame:
        return get_latest_live_entries(self._log.read().drop("end_day"), _SESSION_KEY)

    def _changes(self, spans_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        combined_df = spans_df.withColumn("is_new", lit(True)).unionByName(
            stored_df.withColumn("is_new", lit(False))
        )
        group_keys = [*VISITOR_KEY, "session_no"]
        affected_df = (
            assign_session_numbers(combined_df, self._gap)
            .withColumn(
                "touched", F.max("is_new").over(Window.partitionBy(*group_keys))
            )
            .filter("touched")
        )
        merged_df = affected_df.groupBy(*group_keys).agg(
            *session_bounds(), *sum_columns(*COUNT_COLUMNS)
        )
        superseded_df = affected_df.filter(~col("is_new"))
        return merged_df.select(*spans_df.columns, lit(True).alias("live")).unionByName(
            superseded_df.select(*spans_df.columns, lit(False).alias("live"))
        )


class ClickPurchaseJoin(StreamJob):
    """Joins each purchase to the same visitor's clicks within the ``lookback`` window.

    A pair is appended by the first batch in which both of its events have arrived.
    """

    columns = [*_VISIT_COLUMNS, "dt", "event_id"]

    def __init__(
        self, spark: SparkSession, folder: str, lookback: timedelta = CLICK_LOOKBACK
    ):
        super().__init__(spark, folder)
        self._reach = lookback
        self._steps = BatchLog(
            spark, f"{self.folder}/clicks_and_purchases", _JOIN_EVENT, "day"
        )
        self._pairs = BatchLog(
            spark, f"{self.folder}/pairs", _CLICK_PURCHASE_PAIR, "purchase_dt"
        )

    def writer(self, source: DataFrame) -> DataStreamWriter:
        events_df = visits(source.filter(col("event_type").isin("click", "purchase")))
        dated_df = events_df.withColumn("day", utc_day("event_ts_ts")).select(
            *_JOIN_EVENT.names
        )
        return foreach_batch_writer(dated_df, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Log a micro-batch of clicks and purchases, and append the newly matched pairs."""
        self._steps.append(batch_df, batch_id)
        is_new = col("batch_id") == batch_id
        new_df = self._steps.read(self._steps.days(batch_id)).filter(is_new)
        candidates_df = self._steps_near(get_time_bounds(new_df, "event_ts_ts"))
        pairs_df = self._pairs_of(new_df, candidates_df).unionByName(
            self._pairs_of(candidates_df.filter(~is_new), new_df)
        )
        self._pairs.append(pairs_df, batch_id)

    def read(self) -> DataFrame:
        return self._pairs.read().drop("batch_id")

    def _steps_near(self, bounds: TimeBounds) -> DataFrame:
        """Read logged events within a batch's time bounds +/- the lookback, including its own."""
        day_offsets = range(-self._reach.days - 1, self._reach.days + 2)
        days = {
            day + timedelta(days=offset)
            for day in bounds.days
            for offset in day_offsets
        }
        start_ts = shift_timestamp(bounds.first, -self._reach)
        end_ts = shift_timestamp(bounds.last, self._reach)
        return self._steps.read(days).filter(
            col("event_ts_ts").between(start_ts, end_ts)
        )

    def _pairs_of(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Join purchases in ``left_df`` to clicks in ``right_df`` within the lookback window.

        Adding a time bucket to the join key splits up a high-volume visitor's events. A purchase
        can only match clicks in its own bucket or the previous one. Skewed buckets are spread
        across multiple tasks.
        """
        purchase_bucket, click_bucket = (
            floor_time(name, self._reach) for name in ("purchase_ts", "click_ts")
        )
        candidate_buckets = explode(
            array(purchase_bucket, shift_timestamp(purchase_bucket, -self._reach))
        )
        purchases_df = _select_join_side(left_df, "purchase").withColumn(
            "slice", candidate_buckets
        )
        clicks_df = _select_join_side(right_df, "click").withColumn(
            "slice", click_bucket
        )
        within_lookback = col("purchase_ts").between(
            col("click_ts"), shift_timestamp("click_ts", self._reach)
        )
        return tiled_skew_join(purchases_df, clicks_df, ["slice", *VISITOR_KEY]).filter(
            within_lookback
        )


def _select_join_side(events_df: DataFrame, event_type: str) -> DataFrame:
    suffixes = {"dt": "dt", "event_id": "event_id", "event_ts_ts": "ts"}
    aliased_columns = (
        col(name).alias(f"{event_type}_{suffix}") for name, suffix in suffixes.items()
    )
    return events_df.filter(is_event_type(event_type)).select(
        *VISITOR_KEY, *aliased_columns
    )
