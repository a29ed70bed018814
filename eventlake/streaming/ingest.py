"""Streaming jobs that curate, aggregate, deduplicate and route raw records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from eventlake.functions.metrics import COUNT_COLUMNS
from eventlake.functions.records import empty_to_null, is_valid, lag_days
from eventlake.functions.time import day_end
from eventlake.operators.curate import (
    filter_accepted_records,
    select_curated_columns,
    get_latest_event_types,
    parse_records,
)
from eventlake.operators.features import compute_count_deltas, merge_partial_counts
from eventlake.operators.joins import broadcast_if_small, null_safe_join
from eventlake.plans.merge import merge_events
from eventlake.schemas import (
    CURATED_EVENT,
    DAILY_FEATURES,
    DELIVERED_RECORD,
    EVENT_KEY,
    PARTITION_KEY,
    RAW_RECORD,
    TEXT,
    schema_of,
)
from eventlake.sources.files import exists, literal
from eventlake.sources.lake import Lake
from eventlake.sources.scratch import materialize
from eventlake.sources.tables import collect_days
from eventlake.streaming.job import StreamJob, foreach_batch_writer
from eventlake.streaming.log import BatchLog, get_time_bounds

_LANDED_COLUMNS = ["landing_dt", *RAW_RECORD.names]

_TYPED_EVENT = StructType(
    [CURATED_EVENT[name] for name in (*EVENT_KEY, "event_ts_ts", "event_type")]
)
_COUNT_CHANGE = StructType(
    [DAILY_FEATURES[name] for name in (*PARTITION_KEY, *COUNT_COLUMNS)]
)
_VERSION = StructType([*_TYPED_EVENT, CURATED_EVENT["payload_json"]])
_ROUTED_RECORD = StructType([*DELIVERED_RECORD, *schema_of(route=TEXT)])


class ContinuousIngest(StreamJob):
    """Upserts landed records into the curated table of the lake in the job's directory.

    The result matches that of the daily batch runs. The merge is idempotent, so replaying a batch
    has no effect. Each batch writes its new events and rewrites the files containing updated ones.
    """

    columns = _LANDED_COLUMNS

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(source, self.process)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch. As in the daily run, a record must land on its event date."""
        merge_events(self.spark, self.folder, records, max_lag_days=0)

    def read(self) -> DataFrame:
        return Lake(self.spark, self.folder).events.read()


class LiveDailyFeatures(StreamJob):
    """Incrementally updates the feature table in the job's directory, without a curated table.

    The timestamp and type of each event's latest version are logged. Each batch looks up only its
    own event keys in that log, adds new versions to the counts and subtracts superseded ones. The
    deltas are stored per batch, so a replay overwrites them instead of double counting.
    """

    columns = [name for name in _LANDED_COLUMNS if name != "payload"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._types = BatchLog(spark, f"{self.folder}/event_types", _TYPED_EVENT, "dt")
        self._counts = BatchLog(
            spark, f"{self.folder}/counts", _COUNT_CHANGE, "dt", small=True
        )
        self._features = Lake(spark, folder).features

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(filter_accepted_records(source), self.process)

    def process(self, accepted: DataFrame, batch_id: int) -> None:
        """Log the changes from a batch of accepted records and overwrite affected partitions."""
        latest = materialize(get_latest_event_types(accepted))
        days = collect_days(latest, "dt")
        keys = broadcast_if_small(latest.select(*EVENT_KEY))
        logged = self._types.read(days, before=batch_id).join(
            keys, EVENT_KEY, "left_semi"
        )
        version = struct("event_ts_ts", "event_type")
        previous_versions = get_latest_event_types(logged).select(
            *EVENT_KEY, version.alias("displaced")
        )
        is_newer = col("displaced").isNull() | (version > col("displaced"))
        changes = materialize(
            latest.join(previous_versions, EVENT_KEY, "left").filter(is_newer)
        )
        self._types.append(changes, batch_id)
        self._counts.append(compute_count_deltas(changes), batch_id)

        deltas = self._counts.read(days)
        affected_partitions = deltas.filter(col("batch_id") == batch_id).select(
            *PARTITION_KEY
        )
        self._features.replace_partitions(
            merge_partial_counts(deltas.join(affected_partitions, PARTITION_KEY))
        )

    def read(self) -> DataFrame:
        return self._features.read()


class VersionLog(StreamJob):
    """Deduplicates an at-least-once feed into a log containing each event version exactly once.

    Duplicates share an event timestamp, so only the batch's event-time range needs to be checked,
    no matter how late a redelivery arrives.
    """

    columns = _LANDED_COLUMNS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._log = BatchLog(spark, f"{self.folder}/versions", _VERSION, "dt")

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return foreach_batch_writer(source, self.process)

    def process(self, records: DataFrame, batch_id: int) -> None:
        """Append the event versions not already logged by an earlier batch."""
        versions = select_curated_columns(filter_accepted_records(records)).select(
            *_VERSION.names
        )
        days, min_ts, max_ts = get_time_bounds(versions, "event_ts_ts")
        logged = self._log.read(days, before=batch_id)
        existing_versions = logged.filter(col("event_ts_ts").between(min_ts, max_ts))
        new_versions = null_safe_join(
            versions.distinct(), existing_versions, _VERSION.names, "left_anti"
        )
        self._log.append(new_versions, batch_id)

    def read(self) -> DataFrame:
        return self._log.read().drop("batch_id")


class RecordRouter(StreamJob):
    """Appends each full record to ``routed/route=<route>``. No records are dropped."""

    columns = DELIVERED_RECORD.names

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        if literal(folder) != folder:
            # Spark ignores the sink's commit log for glob paths and would read uncommitted files.
            raise ValueError(
                f"cannot route into a folder that looks like a pattern: {folder}"
            )
        self._routed = f"{self.folder}/routed"

    def writer(self, source: DataFrame) -> DataStreamWriter:
        routed = (
            parse_records(source)
            .withColumn("route", route())
            .select(*_ROUTED_RECORD.names)
        )
        writer = routed.writeStream.format("parquet").partitionBy("route", "landing_dt")
        return writer.option("path", self._routed)

    def read(self) -> DataFrame:
        paths = [self._routed] if exists(self.spark, self._routed) else []
        return self.spark.read.schema(_ROUTED_RECORD).parquet(*paths)


def route() -> Column:
    """Classify a parsed record. ``after_close`` has the right date but missed the daily run."""
    return (
        when(~is_valid(), "invalid")
        .when(lag_days() < 0, "early")
        .when(lag_days() > 0, "late")
        .when(col("landed_at") >= day_end("landing_dt"), "after_close")
        .otherwise("accepted")
    )


def summarize_routes(routed: DataFrame) -> DataFrame:
    """Return the record count and first and last arrival time per route, day and tenant."""
    return routed.groupBy("route", "landing_dt", empty_to_null("tenant_id")).agg(
        count("*").alias("record_count"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
