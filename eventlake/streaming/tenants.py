"""Per-tenant streaming metrics and alerts. State is at most a few values per tenant and hour."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, lit, max_by, when, window
from pyspark.sql.streaming import DataStreamWriter

from eventlake.functions.metrics import COUNT_COLUMNS, feature_counts, purchase_rate
from eventlake.functions.records import is_non_empty
from eventlake.functions.time import HOUR, floor_time, shift_timestamp, utc_day
from eventlake.schemas import DAY, FLAG, INSTANT, LONG, TEXT, schema_of
from eventlake.sources.scratch import materialize
from eventlake.streaming.job import StreamJob, foreach_batch_writer
from eventlake.streaming.log import BatchLog, get_latest_live_entries, get_time_bounds

# Each shuffle partition writes a state file per batch. With thousands of partitions on a large
# cluster, that would cost far more than processing the few rows left after partial aggregation.
_SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}

_WINDOW_KEY = ["tenant_id", "window_start", "window_end"]
_WINDOW = schema_of(
    day=DAY,
    tenant_id=TEXT,
    window_start=INSTANT,
    window_end=INSTANT,
    **dict.fromkeys(COUNT_COLUMNS, LONG),
)

_ALERT_KEY = ["tenant_id", "resumed_at"]
_ALERT = schema_of(
    day=DAY,
    tenant_id=TEXT,
    silent_from=INSTANT,
    alert_at=INSTANT,
    resumed_at=INSTANT,
    live=FLAG,
)
_FEED = schema_of(
    day=DAY, tenant_id=TEXT, first_at=INSTANT, last_at=INSTANT, alert_at=INSTANT
)


class SlidingFeatures(StreamJob):
    """Computes per-tenant features over sliding event-time windows.

    Running counts are kept in the state store, and each batch writes the windows it updated. There
    is no watermark by default. If ``max_lateness`` is set, older windows are finalized and evicted
    from state.
    """

    columns = ["tenant_id", "event_ts_ts", "event_type"]
    settings = _SMALL_STATE_SETTINGS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "1 hour",
        slide_duration: str = "15 minutes",
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self._max_lateness = max_lateness
        self._window = window("event_ts_ts", length, slide_duration)
        self._log = BatchLog(spark, f"{self.folder}/windows", _WINDOW, "day")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        if self._max_lateness:
            source = source.withWatermark("event_ts_ts", self._max_lateness)
        counts = source.groupBy("tenant_id", self._window).agg(*feature_counts())
        updates = counts.select("tenant_id", "window.*", *COUNT_COLUMNS).toDF(
            *_WINDOW_KEY, *COUNT_COLUMNS
        )
        updates_with_day = updates.withColumn("day", utc_day("window_start"))
        return foreach_batch_writer(updates_with_day, self._log.append).outputMode(
            "update"
        )

    def read(self) -> DataFrame:
        latest_counts = (max_by(name, "batch_id").alias(name) for name in COUNT_COLUMNS)
        return (
            self._log.read()
            .groupBy(*_WINDOW_KEY)
            .agg(*latest_counts)
            .select("*", purchase_rate())
        )


class SilenceAlerts(StreamJob):
    """Raises an alert when a tenant sends no records for longer than ``max_gap``.

    Stream time is the latest arrival across all tenants. An alert opens once stream time passes its
    ``alert_at``, closes when the tenant resumes, and is retracted if late records fall in the gap.

    Each batch stores one row per tenant: its first and last arrival and any open alert. Closed
    alerts are partitioned by end date, so a batch reads only those that its records could affect.
    Spark's state store is not used.
    """

    columns = ["tenant_id", "landed_at"]

    def __init__(self, spark: SparkSession, folder: str, max_gap: timedelta = HOUR):
        super().__init__(spark, folder)
        self._patience = max_gap
        self._closed = BatchLog(spark, f"{self.folder}/closed", _ALERT, "day")
        self._feeds = BatchLog(spark, f"{self.folder}/feeds", _FEED, "day")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(
            source.filter(is_non_empty("tenant_id")).dropna(), self.process
        )

    def process(self, arrivals: DataFrame, batch_id: int) -> None:
        """Write this batch's changes to closed alerts, then the updated bounds of every feed."""
        # No gap within a bucket of width max_gap can trigger an alert, so only min and max matter.
        buckets = arrivals.groupBy(
            "tenant_id", floor_time("landed_at", self._patience)
        ).agg(F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at"))
        intervals = materialize(buckets.select("tenant_id", "first_at", "last_at"))
        feeds = self._feeds.read_batch(batch_id - 1).select(*intervals.columns)

        first_day = min(get_time_bounds(intervals, "first_at").days, default=date.max)
        days = {day for day in self._closed.days() if day >= first_day}
        stored_alerts = materialize(
            get_latest_live_entries(
                self._closed.read(days, before=batch_id), _ALERT_KEY
            )
        )
        current_alerts = materialize(
            self._silences(
                intervals.union(_split_feeds_at_alerts(feeds, stored_alerts))
            )
        )
        upserts = current_alerts.join(
            stored_alerts, current_alerts.columns, "left_anti"
        ).withColumn("live", lit(True))
        tombstones = stored_alerts.join(
            current_alerts, _ALERT_KEY, "left_anti"
        ).withColumn("live", lit(False))
        self._closed.append(upserts.unionByName(tombstones), batch_id)
        self._feeds.append(self._ends(intervals.union(feeds)), batch_id, clustered=True)

    def read(self) -> DataFrame:
        # A batch is visible only once its feeds are written, so no alert is both open and closed.
        (last_batch_id,) = (
            self._feeds.read(sorted(self._feeds.days())[-1:])
            .agg(F.max("batch_id"))
            .first()
        )
        num_batches = 0 if last_batch_id is None else last_batch_id + 1
        closed_alerts = get_latest_live_entries(
            self._closed.read(before=num_batches), _ALERT_KEY
        )
        inactive_feeds = self._feeds.read_batch(num_batches - 1).filter(
            col("alert_at").isNotNull()
        )
        open_alerts = inactive_feeds.select(
            "tenant_id", col("last_at").alias("silent_from"), "alert_at"
        )
        return open_alerts.unionByName(
            closed_alerts.drop("day"), allowMissingColumns=True
        )

    def _silences(self, intervals: DataFrame) -> DataFrame:
        """Return closed alerts for the gaps between possibly overlapping activity intervals."""
        tenant_window = Window.partitionBy("tenant_id").orderBy("first_at")
        previous_end = F.max("last_at").over(
            tenant_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gaps = intervals.withColumn("silent_from", previous_end).select(
            utc_day("first_at").alias("day"),
            "tenant_id",
            "silent_from",
            shift_timestamp("silent_from", self._patience).alias("alert_at"),
            col("first_at").alias("resumed_at"),
        )
        return gaps.filter(col("resumed_at") > col("alert_at"))

    def _ends(self, intervals: DataFrame) -> DataFrame:
        """Return each tenant's first and last arrival, and ``alert_at`` if stream time passed it."""
        stream_time = get_time_bounds(intervals, "last_at").last
        alert_at = shift_timestamp("last_at", self._patience)
        bounds = intervals.groupBy("tenant_id").agg(
            F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at")
        )
        return bounds.withColumns(
            {
                "day": utc_day(stream_time),
                "alert_at": when(stream_time > alert_at, alert_at),
            }
        )


def _split_feeds_at_alerts(feeds: DataFrame, alerts: DataFrame) -> DataFrame:
    """Split feeds at closed alerts into activity intervals (tenant_id, first_at, last_at)."""
    leading_gaps = feeds.select("tenant_id", lit(None), "first_at")
    trailing_gaps = feeds.select("tenant_id", "last_at", lit(None))
    gaps = (
        alerts.select("tenant_id", "silent_from", "resumed_at")
        .union(leading_gaps)
        .union(trailing_gaps)
    )
    next_gap_start = lead("silent_from").over(
        Window.partitionBy("tenant_id").orderBy("silent_from")
    )
    return (
        gaps.select("tenant_id", "resumed_at", next_gap_start)
        .toDF(*feeds.columns)
        .dropna()
    )
