"""Queries that run each step from raw records to features on a snapshot, for inspection."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col

from eventlake.functions import metrics, payload, time
from eventlake.operators import curate, features
from eventlake.schemas import PARTITION_KEY
from eventlake.sources.snapshot import read_events, read_feed

_RECORD_COLUMNS = ["landing_dt", "tenant_id", "event_id", "event_ts"]


def parse_event_time(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw record with its parsed event timestamp, which is null if unparseable."""
    parsed_ts = time.parse_event_time(col("event_ts"))
    return read_feed(spark, source).select(
        *_RECORD_COLUMNS, parsed_ts.alias("event_ts_ts")
    )


def derive_event_date(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw record with its UTC event date, which is null without a valid timestamp."""
    return curate.parse_records(read_feed(spark, source)).select(*_RECORD_COLUMNS, "dt")


def payload_to_json(spark: SparkSession, source: str) -> DataFrame:
    """Return each raw record with its payload serialized to the stored JSON format."""
    payload_json = payload.payload_to_json("payload")
    return read_feed(spark, source).select(
        *_RECORD_COLUMNS, payload_json.alias("payload_json")
    )


def curated_projection(spark: SparkSession, source: str) -> DataFrame:
    """Project each raw record onto the seven curated columns, without filtering."""
    return curate.select_curated_columns(curate.parse_records(read_feed(spark, source)))


def required_fields_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw records that have a tenant, an event ID and a parseable timestamp."""
    return curate.filter_valid_records(read_feed(spark, source)).select(
        *_RECORD_COLUMNS, "event_type"
    )


def run_date_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the raw records whose event date matches their landing date."""
    parsed_df = curate.parse_records(read_feed(spark, source))
    return curate.filter_by_run_date(parsed_df, col("landing_dt")).select(
        *_RECORD_COLUMNS, "event_type"
    )


def require_non_empty(spark: SparkSession, source: str) -> DataFrame:
    """Return all raw records, raising an error if there are none."""
    raw_df = curate.require_non_empty(read_feed(spark, source), "raw records")
    return raw_df.select(*_RECORD_COLUMNS, "event_type")


def rank_event_versions(spark: SparkSession, source: str) -> DataFrame:
    """Rank the accepted versions of each event by precedence; ingest keeps rank 1."""
    return curate.rank_versions(read_feed(spark, source))


def dedup_latest(spark: SparkSession, source: str) -> DataFrame:
    """Return the top-ranked accepted version of each event, per day and tenant."""
    return curate.curate(read_feed(spark, source))


def dedup_latest_across_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the latest row for each event across the full curated history."""
    return curate.deduplicate_across_days(read_events(spark, source))


def daily_event_count(spark: SparkSession, source: str) -> DataFrame:
    """Count curated events per day and tenant."""
    return _group_by_partition(spark, source).agg(metrics.event_count())


def daily_purchase_count(spark: SparkSession, source: str) -> DataFrame:
    """Count purchases per day and tenant; groups with only other event types get 0."""
    return _group_by_partition(spark, source).agg(metrics.count_event_type("purchase"))


def daily_click_count(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks per day and tenant; groups with only other event types get 0."""
    return _group_by_partition(spark, source).agg(metrics.count_event_type("click"))


def purchase_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return the ratio of purchases to all events per day and tenant, with both counts."""
    return features.daily_features(read_events(spark, source)).drop("click_count")


def feature_report(spark: SparkSession, source: str) -> DataFrame:
    """Return event, purchase and click counts per day and tenant, sorted and numbered."""
    return features.build_sorted_report(read_events(spark, source))


def features_from_raw(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily features directly from raw records, without writing a curated table."""
    accepted_df = curate.filter_accepted_records(read_feed(spark, source))
    return features.daily_features(curate.get_latest_event_types(accepted_df))


def _group_by_partition(spark: SparkSession, source: str) -> GroupedData:
    return read_events(spark, source).groupBy(*PARTITION_KEY)
