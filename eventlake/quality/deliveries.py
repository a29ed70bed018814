"""Data quality reports on decoded records: ingest outcomes, duplicates and misplaced records."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    length,
    lit,
    lower,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from eventlake.functions.records import empty_to_null, is_valid, lag_days
from eventlake.functions.time import day_end, shift_timestamp
from eventlake.operators.curate import (
    filter_accepted_records,
    group_by_event,
    select_curated_columns,
    parse_records,
    filter_valid_records,
)
from eventlake.operators.joins import null_safe_join
from eventlake.schemas import EVENT_KEY, PARTITION_KEY

WAIT_HOURS = (0, 1, 3, 6, 12, 24, 48)


def reconcile_record_counts(records: DataFrame) -> DataFrame:
    """Count invalid, off-day, superseded and kept records per landing day and tenant."""
    is_accepted = is_valid() & (lag_days() == 0)
    counts = (
        parse_records(records)
        .groupBy("landing_dt", empty_to_null("tenant_id"))
        .agg(
            count("*").alias("read_count"),
            count_if(~is_valid()).alias("invalid_count"),
            count_if(is_valid() & ~is_accepted).alias("off_day_count"),
            count_distinct(when(is_accepted, col("event_id"))).alias("kept_count"),
        )
    )
    rejected_count = col("invalid_count") + col("off_day_count")
    return counts.select(
        *counts.drop("kept_count").columns,
        (col("read_count") - rejected_count - col("kept_count")).alias(
            "superseded_count"
        ),
        "kept_count",
        (rejected_count / col("read_count")).alias("loss_rate"),
    )


def summarize_misfiled_records(records: DataFrame) -> DataFrame:
    """Count accepted records outside their tenant's folder and the events per-tenant runs miss."""
    in_tenant_folder = col("landing_tenant").eqNullSafe(col("tenant_id"))
    group_cols = ["dt", "landing_tenant", "tenant_id"]
    return _count_misplaced_records(
        filter_accepted_records(records),
        in_tenant_folder,
        group_cols,
        "missed_event_count",
    )


def summarize_off_day_records(records: DataFrame) -> DataFrame:
    """Count valid late or early records by tenant and lag, and the events no daily run curates."""
    with_lag = filter_valid_records(records).withColumn("lag_days", lag_days())
    return _count_misplaced_records(
        with_lag, col("lag_days") == 0, ["tenant_id", "lag_days"], "lost_event_count"
    )


def summarize_duplicates(records: DataFrame) -> DataFrame:
    """Count redelivered, revised and ambiguous events per day and tenant.

    An event is ambiguous if its latest versions tie on timestamp and type but differ in payload.
    Payloads are hashed with SHA-256 before the shuffle.
    """
    versions = select_curated_columns(filter_accepted_records(records))
    versions = versions.withColumn(
        "content", sha2(coalesce("payload_json", lit("")), 256)
    )
    order_cols = ["event_ts_ts", "event_type"]
    version = struct(*order_cols, unhex("content").alias("content"))
    # Inverting the bits reverses the digest order, so max() picks the smallest digest on a tie.
    inverted_version = struct(
        *order_cols, _invert_hex_bits(col("content")).alias("content")
    )
    min_latest_digest = _invert_hex_bits(F.hex(F.max(inverted_version)["content"]))
    events = group_by_event(versions).agg(
        count("*").alias("records"),
        (F.min(version) != F.max(version)).alias("revised"),
        (F.max(version)["content"] != min_latest_digest).alias("ambiguous"),
    )
    return events.groupBy(*PARTITION_KEY).agg(
        F.sum("records").alias("record_count"),
        count("*").alias("event_count"),
        count_if((col("records") > 1) & ~col("revised")).alias("redelivered_count"),
        count_if("revised").alias("revised_count"),
        count_if("ambiguous").alias("ambiguous_count"),
        F.max("records").alias("max_records"),
    )


def compute_completeness_by_wait(
    records: DataFrame, wait_hours: Sequence[int] = WAIT_HOURS
) -> DataFrame:
    """Compute the counts a feature build would see at each cutoff after the end of the day.

    An event's latest version at each cutoff is aggregated into a separate column, so records are
    shuffled once rather than once per cutoff.
    """

    def latest_at_cutoff(hours: int) -> Column:
        on_time = col("landed_at") < shift_timestamp(
            day_end("dt"), timedelta(hours=hours)
        )
        return F.max(when(on_time, struct("event_ts_ts", "event_type"))).alias(
            f"best_{hours}"
        )

    def count_at_cutoff(hours: int) -> Column:
        latest = col(f"best_{hours}")
        return struct(
            lit(hours).alias("wait_hours"),
            count(latest).alias("event_count"),
            count_if(latest["event_type"] == "purchase").alias("purchase_count"),
            count_if(latest["event_type"] == "click").alias("click_count"),
        )

    events = group_by_event(filter_accepted_records(records)).agg(
        *map(latest_at_cutoff, wait_hours)
    )
    counts = events.groupBy(*PARTITION_KEY).agg(
        array(*map(count_at_cutoff, wait_hours)).alias("builds"),
        count("*").alias("final_event_count"),
    )
    return counts.select(
        *PARTITION_KEY, inline("builds"), "final_event_count"
    ).withColumn("completeness", col("event_count") / col("final_event_count"))


def profile_payload_keys(records: DataFrame) -> DataFrame:
    """Profile payload keys per tenant and event type, including coverage and date range."""
    group_cols = ["tenant_id", "event_type"]
    exploded_payload = explode("payload").alias("payload_key", "value")
    entries = records.select(*group_cols, "landing_dt", exploded_payload)
    key_stats = entries.groupBy(*group_cols, "payload_key").agg(
        count("*").alias("record_count"),
        count_if(col("value").isNull()).alias("null_count"),
        F.max(length("value")).alias("max_length"),
        F.min("landing_dt").alias("first_dt"),
        F.max("landing_dt").alias("last_dt"),
    )
    totals = records.groupBy(*group_cols).agg(count("*").alias("sent"))
    return null_safe_join(key_stats, totals, group_cols).select(
        *group_cols,
        "payload_key",
        "record_count",
        "null_count",
        (col("record_count") / col("sent")).alias("coverage"),
        "max_length",
        "first_dt",
        "last_dt",
    )


def _count_misplaced_records(
    records: DataFrame,
    in_expected_folder: Column,
    group_cols: list[str],
    lost_count_col: str,
) -> DataFrame:
    """Count misplaced records, their events and events with no correctly placed copy, per group."""
    event_cols = dict.fromkeys(EVENT_KEY + group_cols)
    misplaced = (
        records.filter(~in_expected_folder)
        .groupBy(*event_cols)
        .agg(count("*").alias("records"))
    )
    correctly_placed = (
        records.filter(in_expected_folder)
        .groupBy(*EVENT_KEY)
        .agg(lit(True).alias("placed"))
    )
    return (
        misplaced.join(correctly_placed, EVENT_KEY, "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("records").alias("record_count"),
            count("*").alias("event_count"),
            count_if(col("placed").isNull()).alias(lost_count_col),
        )
    )


def _invert_hex_bits(hex_col: Column) -> Column:
    return unhex(translate(lower(hex_col), "0123456789abcdef", "fedcba9876543210"))
