"""Parse, filter and deduplicate raw records into curated events."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc_nulls_last, explode, struct

from eventlake.functions.payload import payload_to_json
from eventlake.functions.records import is_valid
from eventlake.functions.time import parse_event_time, utc_day
from eventlake.operators.ranking import rank_in_groups
from eventlake.schemas import CURATED_EVENT, EVENT_KEY

# Deduplication order for versions of an event: descending, nulls last. Time and type are the
# business criteria; the other two are tie-breakers that make the result independent of input order.
PRECEDENCE = ["event_ts_ts", "event_type", "payload_json", "event_ts"]


class EmptyInputError(ValueError):
    """Raised when a job's input is empty, which usually indicates an upstream failure."""


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return ``df``, or raise ``EmptyInputError`` if it is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyInputError(f"found no {description}")
    return df


def parse_records(records: DataFrame) -> DataFrame:
    """Add the event timestamp (``event_ts_ts``) and UTC date (``dt``), both null if unparseable."""
    # Wrap the timestamp in explode() so that it is parsed once. Otherwise the optimiser would
    # inline the expression into every downstream filter that references it.
    event_time = explode(array(parse_event_time(col("event_ts"))))
    return records.withColumn("event_ts_ts", event_time).withColumn(
        "dt", utc_day("event_ts_ts")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Parse records and keep those with a tenant, an event id and a valid timestamp."""
    return parse_records(records).filter(is_valid())


def filter_by_run_date(parsed: DataFrame, run_date: date | Column) -> DataFrame:
    """Keep parsed records whose event date is the run date, dropping late and early arrivals."""
    return parsed.filter(col("dt") == run_date)


def filter_accepted_records(records: DataFrame) -> DataFrame:
    """Keep valid records whose event date matches their landing date, as the daily runs do.

    The landing date serves as each record's run date, so a multi-day run equals one run per day.
    """
    return filter_by_run_date(filter_valid_records(records), col("landing_dt"))


def select_curated_columns(parsed: DataFrame) -> DataFrame:
    """Project parsed records onto the curated table's schema."""
    serialized = parsed.withColumn("payload_json", payload_to_json("payload"))
    return serialized.select(*CURATED_EVENT.names)


def version(*tie_breakers: str) -> Column:
    """Build a sortable struct for an event version. Deduplication keeps the maximum."""
    return struct(*PRECEDENCE, *tie_breakers)


def group_by_event(versions: DataFrame, keys: list[str] = EVENT_KEY) -> GroupedData:
    """Group versions by event key.

    Spark uses sort-based aggregation for strings, which is fastest with a high-cardinality leading
    key. The keys are reversed to lead with the id rather than the date, which a whole run may share.
    """
    return versions.groupBy(*reversed(keys))


def dedup_latest(
    versions: DataFrame, keys: list[str] = EVENT_KEY, precedence: list[str] = PRECEDENCE
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``precedence`` values.

    Partial aggregation means that even a heavily skewed key shuffles only one row per task. The
    remaining columns come from the selected row and act as final tie-breakers.
    """
    other_columns = [name for name in versions.columns if name not in keys + precedence]
    latest = group_by_event(versions, keys).agg(
        F.max(struct(*precedence, *other_columns)).alias("_best")
    )
    return latest.select(*keys, "_best.*").select(*versions.columns)


def get_latest_event_types(parsed: DataFrame) -> DataFrame:
    """Return each event's latest timestamp and type for counting, without reading the payload."""
    precedence = PRECEDENCE[:2]
    return dedup_latest(parsed.select(*EVENT_KEY, *precedence), precedence=precedence)


def curate(records: DataFrame) -> DataFrame:
    """Transform raw records into curated events.

    Filtering precedes deduplication, so an invalid, late or early revision never replaces a row.
    """
    return dedup_latest(select_curated_columns(filter_accepted_records(records)))


def rank_versions(records: DataFrame) -> DataFrame:
    """Rank the accepted versions of each event by precedence. Ingestion keeps rank 1."""
    versions = select_curated_columns(filter_accepted_records(records))
    sort_order = [desc_nulls_last(name) for name in PRECEDENCE]
    return rank_in_groups(
        versions, EVENT_KEY, sort_order, "version_rank", "version_count"
    )


def deduplicate_across_days(events: DataFrame) -> DataFrame:
    """Return the latest row per tenant and event id, with its first date and day count."""
    per_event = group_by_event(events, ["tenant_id", "event_id"]).agg(
        F.max(version("dt")).alias("best"),
        F.min("dt").alias("first_dt"),
        count("*").alias("day_count"),
    )
    return per_event.select("*", "best.*").select(
        *CURATED_EVENT.names, "first_dt", "day_count"
    )
