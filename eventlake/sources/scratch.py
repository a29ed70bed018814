"""Scratch directories created by a run. These are the only paths the library deletes."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.files import hadoop_path, literal
from eventlake.sources.writing import writer_of

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class OwnFolder:
    """A new, uniquely named directory that is deleted on exit when used as a context manager."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self._spark = spark
        self.path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid4().hex}"
        file_system, jvm_path = hadoop_path(spark, self.path)
        file_system.mkdirs(jvm_path)

    def __enter__(self) -> "OwnFolder":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove(self.path)

    def store(self, df: DataFrame, name: str = "rows") -> DataFrame:
        """Write a DataFrame to this directory as Parquet and read it back."""
        path = f"{self.path}/{name}"
        with writer_of(df) as writer:
            writer.parquet(path)
        return self._spark.read.schema(df.schema).parquet(literal(path))

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or subdirectory within this directory."""
        file_system, jvm_path = self._own(path)
        if not file_system.rename(jvm_path, self._own(new_path)[1]):
            raise OSError(f"could not rename {path} to {new_path}")

    def remove(self, path: str) -> None:
        """Delete this directory or a path inside it. Raise ``ValueError`` for any other path."""
        file_system, jvm_path = self._own(path)
        if not file_system.delete(jvm_path, True) and file_system.exists(jvm_path):
            raise OSError(f"could not remove {path}")

    def _own(self, path: str) -> tuple[JavaObject, JavaObject]:
        is_inside = f"{path}/".startswith(f"{self.path}/")
        if not is_inside or ".." in path.removeprefix(self.path).split("/"):
            raise ValueError(f"{path} was not made by this run, in {self.path}")
        return hadoop_path(self._spark, path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which is shared by all executors.

    Falls back to the system temp directory only in local mode.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> OwnFolder:
    """Create a scratch directory on shared storage, deleted no later than application exit."""
    if scope_path := _scope.get():
        return OwnFolder(spark, scope_path, prefix)
    folder = OwnFolder(spark, get_shared_folder(spark), prefix)
    file_system, jvm_path = hadoop_path(spark, folder.path)
    file_system.deleteOnExit(jvm_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch directories created inside the ``with`` block when it exits.

    Long-running applications should wrap each unit of work in a scope. DataFrames created inside
    the scope may read from those directories, so they must not be used after it exits.
    """
    with OwnFolder(spark, _scope.get() or get_shared_folder(spark), "scope") as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and persist it as a table on shared storage.

    This truncates its lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a later join broadcasts it only if its measured size is small.
    """
    return create_scratch_folder(df.sparkSession, "step").store(df)
