"""Read and restore snapshots: lake exports with one flat ``<name>.parquet`` table per dataset.

A query's ``source`` is either a snapshot directory or the root of a live lake, and is read-only.
Reports read it directly. Jobs that modify a lake run against a temporary copy restored from the
source into a scratch directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, replace, url_encode

from eventlake.functions.records import empty_to_null, is_data_file
from eventlake.sources.lake import Lake
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.whole_files import write_lines
from eventlake.sources.writing import run_concurrently


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a dataset from a snapshot or a lake."""
    return Lake(spark, source).read(name)


def read_tables(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    """Read multiple datasets and return them in the given order."""
    return [read_table(spark, source, name) for name in names]


def read_events(spark: SparkSession, source: str) -> DataFrame:
    """Read the curated events."""
    return read_table(spark, source, "curated_events")


def read_feed(spark: SparkSession, source: str) -> DataFrame:
    """Read the decoded feed: one row per delivered record, including invalid records."""
    return read_table(spark, source, "raw_events")


class RestoredLake(Lake):
    """A temporary lake with the named datasets restored from a source into the standard layout.

    Supported datasets are ``raw_lines``, ``curated_events``, ``daily_features`` and ``job_runs``.
    """

    def __init__(self, spark: SparkSession, source: str, *names: str):
        self.folder = create_scratch_folder(spark, "lake")
        super().__init__(spark, self.folder.path)
        writers = {
            "raw_lines": self._restore_files,
            "curated_events": self.events.append,
            "daily_features": self.features.append,
            "job_runs": lambda runs: runs.write.parquet(self.run_log),
        }
        write_tasks = [
            partial(writers[name], read_table(spark, source, name)) for name in names
        ]
        run_concurrently(spark, write_tasks)

    def restore_named_files(self, lines: DataFrame) -> None:
        """Restore ``raw_lines`` with original file names and line order, for jobs that need them."""
        encoded_tenant = replace(
            url_encode(empty_to_null("landing_tenant")), lit("+"), lit("%20")
        )
        day_dir = concat(lit("dt="), "landing_dt")
        tenant_dir = concat(lit("tenant_id="), encoded_tenant)
        path = concat_ws(
            "/", lit(self.raw.path), day_dir, tenant_dir, "file_name"
        ).alias("path")
        sort_columns = ["file_id", "line_no"]
        lines_with_path = lines.select(path, "line", *sort_columns).fillna("", "line")
        write_lines(lines_with_path, self.folder, "restoring", sort_columns)

    def _restore_files(self, lines: DataFrame) -> None:
        self.raw.append_lines(lines.filter(is_data_file()))
        self.raw.append_lines(lines.filter(~is_data_file()), extension="txt")
