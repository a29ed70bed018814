"""Dataset locations under a lake's root path."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from eventlake.schemas import CURATED_EVENT, DAILY_FEATURES, DATASETS, PARTITION_KEY
from eventlake.sources import files
from eventlake.sources.landing import LandingZone
from eventlake.sources.tables import PartitionedTable


class Lake:
    """Provides access to the datasets under a root: a local path or a URI like ``s3a://lake``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw = LandingZone(spark, f"{self.root}/raw")
        self.events = PartitionedTable(
            spark, f"{self.root}/curated/events", CURATED_EVENT, PARTITION_KEY
        )
        self.features = PartitionedTable(
            spark,
            f"{self.root}/curated/features",
            DAILY_FEATURES,
            PARTITION_KEY,
            small=True,
        )
        self.run_log = self.flat_table("job_runs")
        self.flat_events = f"{self.root}/curated/flat_events"
        self.visitor_sketches = f"{self.root}/curated/visitor_sketches"
        self.live = f"{self.root}/live"
        self.quarantine = f"{self.root}/quarantine"
        self.staging = f"{self.root}/_staging"
        self.catch_up_marks = f"{self.root}/_catch_up"

    def flat_table(self, name: str) -> str:
        """Return the path of a dataset stored as one Parquet file or directory, like the roster."""
        return f"{self.root}/{name}.parquet"

    def derived_tables(self) -> list[str]:
        """Return the paths of all tables, other than curated events, that may hold event copies."""
        job_paths = files.list_children(self.spark, self.live)
        live_tables = (
            table
            for job_path in job_paths
            for table in files.list_children(self.spark, job_path)
        )
        return [self.flat_events, self.quarantine, *live_tables]

    def landed(self, days: Collection[date]) -> tuple[DataFrame, DataFrame]:
        """Return raw files and lines for the given landing days, without listing other days."""
        if files.exists(self.spark, self.flat_table("raw_lines")):
            day_filter = col("landing_dt").isin(list(days))
            return self.read("raw_files").filter(day_filter), self.read(
                "raw_lines"
            ).filter(day_filter)
        self._require_lake("raw_lines")
        return self.raw.files(days), self.raw.text(days)

    def read(self, name: str) -> DataFrame:
        """Read one of ``DATASETS`` from its flat table, falling back to the partitioned layout."""
        schema = DATASETS[name]
        partitioned_readers = {
            "raw_files": self.raw.files,
            "raw_lines": self.raw.lines,
            "raw_events": self.raw.read,
            "curated_events": self.events.read,
            "daily_features": self.features.read,
        }
        if name not in partitioned_readers or files.exists(
            self.spark, self.flat_table(name)
        ):
            return self.spark.read.schema(schema).parquet(
                files.literal(self.flat_table(name))
            )
        self._require_lake(name)
        return partitioned_readers[name]().select(*schema.names)

    def _require_lake(self, name: str) -> None:
        if not any(
            files.exists(self.spark, f"{self.root}/{zone}")
            for zone in ("raw", "curated")
        ):
            raise FileNotFoundError(
                f"{self.root} is no lake, and holds no {name}.parquet"
            )
