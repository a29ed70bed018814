"""The feature build job, and the daily pipeline that runs it after ingest."""

import logging
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import SparkSession

from eventlake.functions.time import day_range
from eventlake.operators.curate import EmptyInputError
from eventlake.operators.features import daily_features
from eventlake.plans.ingest import ingest_range
from eventlake.plans.rewrite import open_lake
from eventlake.plans.run_log import FEATURES, RunLog
from eventlake.sources.folders import Partition
from eventlake.sources.scratch import materialize

logger = logging.getLogger(__name__)


def build_features(
    spark: SparkSession, root: str, first: date, last: date | None = None
) -> None:
    """Rebuild features for one curated day or a date range, leaving all other rows unchanged.

    Raises ``EmptyInputError`` before writing if none of the days has a curated event.
    """
    build_features_of(spark, root, day_range(first, last or first))


def build_features_of(spark: SparkSession, root: str, days: Collection[date]) -> None:
    """Rebuild features for the given days.

    Each day is logged as an attempt, which is marked as failed if it produces no rows.
    """
    partitions = [Partition(day, None) for day in days]
    range_description = f"from {min(days, default='the first day')} through {max(days, default='the last')}"
    with (
        open_lake(spark, root, days) as lake,
        RunLog(lake).attempts(FEATURES, partitions, lake.lease.since) as outcomes,
    ):
        features_df = materialize(daily_features(lake.events.read(days)))
        daily_counts = features_df.groupBy("dt").count().collect()
        if not daily_counts:
            raise EmptyInputError(f"found no curated events {range_description}")
        lake.features.replace_partitions(features_df)
        outcomes.update(
            {Partition(day, None): row_count for day, row_count in daily_counts}
        )
    logger.info("built the features %s", range_description)


def run_days(
    spark: SparkSession,
    root: str,
    first: date,
    last: date | None = None,
    tenants: Iterable[str] | None = None,
) -> None:
    """Ingest one day or a date range, then build its features from the updated curated table.

    Features are computed from the stored table rather than during ingest, so they also cover
    existing partitions that this run did not overwrite.
    """
    ingest_range(spark, root, first, last or first, tenants)
    build_features(spark, root, first, last)
