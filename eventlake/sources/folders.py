"""List and parse the lake's ``dt=D/tenant_id=T`` partition directories.

This module only handles directory names, so its cost is bounded by days times tenants. Listing
and reading the data files is left to Spark.
"""

import re
from collections.abc import Collection
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from eventlake.sources.files import list_children

# The directory name Spark uses for a null or empty partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


class Partition(NamedTuple):
    """A (day, tenant) partition, the lake's unit of storage and overwrite."""

    day: date
    tenant: str | None


def parse_partition(day_folder: str, tenant_folder: str) -> Partition:
    """Parse the directory names ``dt=D`` and ``tenant_id=T`` into a ``Partition``."""
    day, tenant = (name.partition("=")[2] for name in (day_folder, tenant_folder))
    has_tenant = tenant not in ("", NULL_FOLDER)
    return Partition(date.fromisoformat(day), unquote(tenant) if has_tenant else None)


def day_folders(
    spark: SparkSession,
    table_path: str,
    days: Collection[date] | None = None,
    column: str = "dt",
) -> dict[str, date]:
    """Map a table's date partition paths to their dates, optionally filtered to ``days``."""
    day_by_path = {
        path: date.fromisoformat(value)
        for path, value in list_children(spark, table_path, f"{column}=").items()
        if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
    }
    return {
        path: day for path, day in day_by_path.items() if days is None or day in days
    }


def tenant_folders(
    spark: SparkSession, table_path: str, days: Collection[date] | None = None
) -> dict[str, Partition]:
    """Map a table's tenant directory paths to their partitions, optionally filtered to ``days``.

    Names are decoded before comparison, so a tenant ID is never interpolated into a path or glob.
    """
    return {
        path: parse_partition(*path.split("/")[-2:])
        for day_path in day_folders(spark, table_path, days)
        for path in list_children(spark, day_path, "tenant_id=")
    }


def partition_paths(
    spark: SparkSession, table_path: str, partitions: Collection[Partition]
) -> list[str]:
    """Return the existing directory paths for the given partitions of a table."""
    partition_by_path = tenant_folders(
        spark, table_path, {partition.day for partition in partitions}
    )
    return [
        path for path, partition in partition_by_path.items() if partition in partitions
    ]
