"""Replicate the curated and feature tables to a second root, with checksum verification."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, unix_micros, when

from eventlake.operators.checksums import compute_checksums
from eventlake.operators.joins import null_safe_join
from eventlake.plans.rewrite import open_lake
from eventlake.schemas import PARTITION_KEY
from eventlake.sources.lake import Lake
from eventlake.sources.scratch import materialize
from eventlake.sources.tables import PartitionedTable, collect_partitions

logger = logging.getLogger(__name__)


class MirrorError(RuntimeError):
    """A copied partition does not match its source, which may have changed during the copy."""


def mirror_lake(spark: SparkSession, root: str, mirror_root: str) -> DataFrame:
    """Copy the partitions whose rows differ, verify them, and return a per-partition report.

    The roots may be on different file systems, and the source is never modified. ``action`` is
    ``added``, ``replaced``, ``kept`` or ``only_in_mirror`` (missing from the source and left
    untouched). Changes are detected from the rows alone, so a rerun needs no saved state.
    """
    source = Lake(spark, root)
    with open_lake(spark, mirror_root) as mirror:
        events_report = _mirror_table("events", source.events, mirror.events)
        return events_report.union(
            _mirror_table("features", source.features, mirror.features)
        )


def _mirror_table(
    dataset: str, source: PartitionedTable, mirror: PartitionedTable
) -> DataFrame:
    action = (
        when(col("wanted").isNull(), "only_in_mirror")
        .when(col("before").isNull(), "added")
        .when(col("before") != col("wanted"), "replaced")
        .otherwise("kept")
    )
    source_checksums = _compute_partition_checksums(source.read(), "wanted")
    mirror_checksums = _compute_partition_checksums(mirror.read(), "before")
    plan = materialize(
        null_safe_join(
            source_checksums, mirror_checksums, PARTITION_KEY, "full"
        ).withColumn("action", action)
    )
    if mirror_only_count := plan.filter(col("wanted").isNull()).count():
        logger.warning(
            "%d partitions of the %s are only in the mirror", mirror_only_count, dataset
        )

    needs_copy = col("action").isin("added", "replaced")
    partitions_to_copy = collect_partitions(plan.filter(needs_copy))
    if partitions_to_copy:
        mirror.replace_partitions(source.read_partitions(partitions_to_copy))
    copied_checksums = _compute_partition_checksums(
        mirror.read_partitions(partitions_to_copy), "after"
    )
    report = materialize(null_safe_join(plan, copied_checksums, PARTITION_KEY, "left"))
    if mismatch := report.filter(
        needs_copy & ~col("after").eqNullSafe(col("wanted"))
    ).first():
        raise MirrorError(
            f"the copy of the {dataset} of {mismatch.tenant_id} on {mismatch.dt} differs"
        )

    return report.select(
        lit(dataset).alias("dataset"),
        *PARTITION_KEY,
        "action",
        coalesce("before.rows", lit(0)).alias("rows_before"),
        coalesce("after.rows", "before.rows").alias("rows_after"),
    )


def _compute_partition_checksums(df: DataFrame, alias: str) -> DataFrame:
    """Return each partition's row count and checksum in a struct column named ``alias``."""
    # Convert timestamps to epoch microseconds, since JSON serialization would lose that precision.
    lossless_cols = (
        unix_micros(c).alias(c) if dtype == "timestamp" else c for c, dtype in df.dtypes
    )
    checksums = compute_checksums(
        df, PARTITION_KEY, to_json(struct(*lossless_cols)), "rows", "checksum"
    )
    return checksums.select(*PARTITION_KEY, struct("rows", "checksum").alias(alias))
