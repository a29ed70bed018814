"""Run log for ingests and feature builds: one row per attempt, day and tenant."""

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from eventlake.plans.leases import EVERYTHING, leased
from eventlake.schemas import JOB_RUN
from eventlake.sources import files
from eventlake.sources.folders import Partition
from eventlake.sources.lake import Lake
from eventlake.sources.writing import to_parquet_bytes

INGEST, FEATURES = "ingest", "features"


class RunLog:
    """A run log at ``path`` (default: the lake's log folder). Reads as empty until written."""

    def __init__(self, lake: Lake, path: str | None = None):
        self._spark = lake.spark
        self._path = path or lake.run_log
        self._leases = f"{lake.root}/_run_log_leases"

    def read(self) -> DataFrame:
        """Return all attempts, including those added by a scheduler."""
        paths = (
            [files.literal(self._path)] if files.exists(self._spark, self._path) else []
        )
        return self._spark.read.schema(JOB_RUN).parquet(*paths)

    @contextmanager
    def attempts(
        self, job: str, runs: Collection[Partition], started_at: datetime
    ) -> Iterator[dict[Partition, int]]:
        """Log one attempt for each of the ``runs`` executed inside a ``with`` block.

        Yields a dict in which the caller records the row count of each successful attempt. All
        others are marked failed on exit. If the job is killed, the attempts stay ``running``.
        Attempt IDs continue from the highest in the log, and earlier attempts are never modified.
        """
        log_file = f"{self._path}/attempts-{uuid4().hex}.parquet"
        row_counts: dict[Partition, int] = {}
        common_fields = {
            "job": job,
            "try_number": 1,
            "state": "running",
            "started_at": started_at,
        }
        with leased(self._spark, self._leases, EVERYTHING):
            last_id = self.read().agg(F.max("attempt_id")).first()[0] or 0
            rows = {
                run: {
                    "attempt_id": attempt_id,
                    "run_date": run.day,
                    "tenant_id": run.tenant,
                    **common_fields,
                }
                for attempt_id, run in enumerate(sorted(runs), last_id + 1)
            }
            files.put(self._spark, log_file, to_parquet_bytes(rows.values(), JOB_RUN))
        try:
            yield row_counts
        finally:
            ended_at = max(datetime.now(timezone.utc), started_at)
            for run, row in rows.items():
                state = "success" if run in row_counts else "failed"
                row.update(
                    state=state, ended_at=ended_at, rows_written=row_counts.get(run, 0)
                )
            with leased(self._spark, self._leases, EVERYTHING):
                files.put(
                    self._spark, log_file, to_parquet_bytes(rows.values(), JOB_RUN)
                )


def get_latest_attempts(runs: DataFrame) -> DataFrame:
    """Return the attempt count and latest outcome for each job, run date and tenant."""
    return runs.groupBy("job", "run_date", "tenant_id").agg(
        count("*").alias("attempt_count"),
        max_by("state", "attempt_id").alias("last_state"),
        max_by("rows_written", "attempt_id").alias("rows_written"),
    )
