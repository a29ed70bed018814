"""Queries that run each streaming job to completion on a snapshot replayed in micro-batches."""

import math

from pyspark.sql import DataFrame, SparkSession

from eventlake.functions.records import is_data_file
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.snapshot import RestoredLake, read_events, read_feed
from eventlake.streaming import ingest, tenants, visitors
from eventlake.streaming.job import StreamJob
from eventlake.streaming.replay import REPLAY_BATCHES, replay


def stream_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Stream all landed files into an empty curated table and return the result."""
    lake = RestoredLake(spark, source, "raw_lines")
    file_count = lake.raw.files().filter(is_data_file()).count()
    files_per_batch = max(1, math.ceil(file_count / REPLAY_BATCHES))
    job = ingest.ContinuousIngest(spark, lake.root)
    job.drain(lake.raw.stream(files_per_batch))
    return job.read()


def stream_daily_features(spark: SparkSession, source: str) -> DataFrame:
    """Return daily features from a stream of raw records, accounting for event revisions."""
    return _replay_feed(ingest.LiveDailyFeatures, spark, source)


def stream_drop_redeliveries(spark: SparkSession, source: str) -> DataFrame:
    """Return the deduplicated log of event versions."""
    return _replay_feed(ingest.VersionLog, spark, source)


def stream_late_event_routing(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the accepted, after-close, late, early and invalid outputs."""
    return ingest.summarize_routes(_replay_feed(ingest.RecordRouter, spark, source))


def stream_silence_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return open and closed alerts for feeds that were inactive for over an hour."""
    return _replay_feed(tenants.SilenceAlerts, spark, source)


def stream_sliding_features(spark: SparkSession, source: str) -> DataFrame:
    """Return tenant features over one-hour windows that slide every 15 minutes."""
    return _replay_events(tenants.SlidingFeatures, spark, source)


def stream_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Return visitor sessions from a stream of events, including open sessions."""
    return _replay_events(visitors.LiveSessions, spark, source)


def stream_click_purchase_join(spark: SparkSession, source: str) -> DataFrame:
    """Join each purchase to the same visitor's clicks in the preceding 30 minutes."""
    return _replay_events(visitors.ClickPurchaseJoin, spark, source)


def _replay_feed(
    job_cls: type[StreamJob], spark: SparkSession, source: str
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream").path
    return replay(job_cls(spark, folder), read_feed(spark, source), "landed_at")


def _replay_events(
    job_cls: type[StreamJob], spark: SparkSession, source: str
) -> DataFrame:
    folder = create_scratch_folder(spark, "stream").path
    return replay(job_cls(spark, folder), read_events(spark, source), "event_ts_ts")
