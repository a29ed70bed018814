"""Parquet tables partitioned by day, and optionally by tenant within each day."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from urllib.parse import unquote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import BinaryType, StructType

from eventlake.schemas import INSTANT, LONG, PARTITION_KEY, TEXT, schema_of
from eventlake.sources import files, folders
from eventlake.sources.folders import Partition
from eventlake.sources.writing import cluster_by_partition, writer_of

_BINARY_FILE = schema_of(
    path=TEXT, modificationTime=INSTANT, length=LONG, content=BinaryType()
)


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose first partition column is a date. Reads as empty until the first write."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: list[str]
    # True if every partition has only a few rows, so writes can skip size estimation.
    small: bool = False

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given days without listing other days' files."""
        return self._load("parquet", self.schema, self.day_folders(days))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given (day, tenant) partitions without listing other partitions' files."""
        return self._load("parquet", self.schema, self.paths_of(partitions))

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given data files of the table."""
        return self._load("parquet", self.schema, paths)

    def day_folders(self, days: Collection[date] | None = None) -> dict[str, date]:
        """Map each day partition's path to its date, optionally restricted to ``days``."""
        return folders.day_folders(self.spark, self.path, days, self.partition_by[0])

    def partitions(self, days: Collection[date] | None = None) -> set[Partition]:
        """List the table's (day, tenant) partitions using directory names only."""
        return set(folders.tenant_folders(self.spark, self.path, days).values())

    def paths_of(self, partitions: Collection[Partition]) -> list[str]:
        """Return the existing directories for the given (day, tenant) partitions."""
        return folders.partition_paths(self.spark, self.path, partitions)

    def data_files(self, days: Collection[date] | None = None) -> DataFrame:
        """List the path, mtime, length and partition of each data file, including empty ones."""
        listing_schema = StructType(
            [*_BINARY_FILE, *(self.schema[name] for name in self.partition_by)]
        )
        return self._load("binaryFile", listing_schema, self.day_folders(days)).drop(
            "content"
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Unlike ``replace_partitions``, this is not idempotent."""
        self._write(df, "append", clustered=False)

    def replace_partitions(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        This is idempotent. Pass ``clustered`` if ``df`` is already partitioned to match the
        desired file layout.
        """
        self._write(df, "overwrite", clustered)

    def stage_files(self, df: DataFrame, staging_dir: str) -> None:
        """Write ``df`` to a staging directory for ``adopt_files``, without repartitioning.

        Rows whose ``path`` refers to an existing data file replace that file's entire content.
        Rows with a null ``path`` are appended to their partitions.
        """
        replaced_file = substring_index("path", "/", -1).alias("replaces")
        with writer_of(df.select(*self.schema.names, replaced_file)) as writer:
            writer.partitionBy(*self.partition_by, "replaces").parquet(staging_dir)

    def adopt_files(self, staging_dir: str) -> None:
        """Move staged files into their partitions. If interrupted, a retry moves the rest."""
        staged_paths = files.data_files(self.spark, staging_dir)
        days = {
            folders.parse_partition(*path.split("/")[-4:-2]).day
            for path in staged_paths
        }
        partition_by_path = folders.tenant_folders(self.spark, self.path, days)
        existing_dirs = {
            partition: path for path, partition in partition_by_path.items()
        }
        moves = {}
        for (day, tenant, replaces), paths in groupby(
            staged_paths, lambda path: path.split("/")[-4:-1]
        ):
            target_dir = existing_dirs.get(
                folders.parse_partition(day, tenant), f"{self.path}/{day}/{tenant}"
            )
            file_names = {path: _deterministic_file_name(path) for path in paths}
            if (replaced_file := replaces.partition("=")[2]) != folders.NULL_FOLDER:
                # The last part file overwrites the original, so a retry still picks the same part.
                file_names[max(file_names)] = unquote(replaced_file)
            moves |= {path: f"{target_dir}/{name}" for path, name in file_names.items()}
        files.move(self.spark, moves)

    def _write(self, df: DataFrame, mode: str, clustered: bool) -> None:
        df = df.select(*self.schema.names)
        if self.small:
            df = df.repartition(*self.partition_by)
        elif not clustered:
            df = cluster_by_partition(df, self.partition_by)
        with writer_of(df) as writer:
            writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.path, mode, self.partition_by)

    def _load(
        self, file_format: str, schema: StructType, paths: Collection[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if not paths:
            return reader.parquet().limit(0)
        with files.partition_discovery_settings(self.spark, self.path):
            df = reader.load(
                [files.literal(path) for path in paths], file_format, basePath=self.path
            )
        return df.select(*schema.names)


def collect_days(df: DataFrame, column: str) -> set[date]:
    """Collect the distinct dates in a column."""
    return {day for (day,) in df.select(column).distinct().collect()}


def collect_partitions(
    df: DataFrame, columns: list[str] = PARTITION_KEY
) -> set[Partition]:
    """Collect the distinct (day, tenant) partitions: one entry each, regardless of row count."""
    return {Partition(*row) for row in df.select(*columns).distinct().collect()}


def _deterministic_file_name(staged_path: str) -> str:
    """Return a stable name, so retrying a move interrupted after its copy adds no duplicates."""
    return (
        f"part-{uuid5(NAMESPACE_URL, staged_path.rpartition('/replaces=')[2])}.parquet"
    )
