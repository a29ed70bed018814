"""File utilities for any Hadoop-compatible file system."""

import os
import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, closing, contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote
from uuid import uuid4

import pyarrow as pa
from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from eventlake.session import session_settings

_WITH_CHECKSUMS = "org.apache.hadoop.fs.ChecksumFileSystem"


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    jvm_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def get_local_path_resolver(
    spark: SparkSession, folder: str
) -> Callable[[str], str] | None:
    """Return a Hadoop-to-OS path resolver for use in tasks, or None if ``folder`` is not local."""
    file_system, _ = hadoop_path(spark, folder)
    if file_system.getUri().getScheme() != "file":
        return None
    working_dir = file_system.getWorkingDirectory().toUri().getPath()
    scheme_pattern = re.compile(r"\Afile:(//[^/]*)?")
    return lambda path: os.path.join(working_dir, scheme_pattern.sub("", path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.getContentSummary(jvm_path).getLength()


def modified_at(spark: SparkSession, path: str) -> datetime | None:
    """Return the modification time reported by the file system, or None if the file is missing."""
    file_system, jvm_path = hadoop_path(spark, path)
    with _ignore_missing_file():
        millis = file_system.getFileStatus(jvm_path).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, timezone.utc)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.createNewFile(jvm_path)


def read(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, path)
    with _ignore_missing_file(), closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes())


def write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    file_system, jvm_path = hadoop_path(spark, path)
    if is_instance_of(spark.sparkContext._gateway, file_system, _WITH_CHECKSUMS):
        # Use the raw file system so Hadoop does not write a checksum sidecar file on local disk.
        file_system = file_system.getRawFileSystem()
    with closing(file_system.create(jvm_path, True)) as stream:
        stream.write(content)


def put(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid4().hex}"
    write(spark, temp_path, content)
    move(spark, {temp_path: path})


def move(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move files within one file system in the given order, overwriting existing targets."""
    if not targets:
        return
    file_system, _ = hadoop_path(spark, next(iter(targets)))
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")
    for parent_dir in {target.rpartition("/")[0] for target in targets.values()}:
        file_system.mkdirs(path_class(parent_dir))
    rename_overwrites = file_system.getUri().getScheme() == "file"
    if rename_overwrites:
        # Hadoop's LocalFileSystem overwrites atomically on rename. Hive's implementation, which
        # Spark picks, refuses to overwrite.
        uri = file_system.getUri()
        hadoop_conf = file_system.getConf()
        file_system = _java_class(spark, "org.apache.hadoop.fs.LocalFileSystem")()
        file_system.initialize(uri, hadoop_conf)
    for source, target in targets.items():
        source_path = path_class(source)
        target_path = path_class(target)
        if not rename_overwrites and file_system.exists(target_path):
            _rename_with_overwrite(spark, file_system, source_path, target_path)
        elif not file_system.rename(source_path, target_path):
            raise OSError(f"could not move {source} to {target}")


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the Spark data files under a directory, sorted by path."""
    with partition_discovery_settings(spark, folder):
        scan = spark.read.load(literal(folder), "binaryFile", recursiveFileLookup=True)
    return sorted(map(unquote, scan.inputFiles()))


def list_children(spark: SparkSession, path: str, prefix: str = "") -> dict[str, str]:
    """Map the path of each directory entry starting with ``prefix`` to its unprefixed name."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return {}
    prefix_filter = _java_class(spark, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    names = []
    with _ignore_missing_file():
        names = [
            entry.getPath().getName()
            for entry in file_system.listStatus(jvm_path, prefix_filter)
        ]
    return {f"{path}/{name}": name.removeprefix(prefix) for name in sorted(names)}


def list_scan_files(scan: DataFrame) -> DataFrame:
    """Return ``uri``, ``size_bytes`` and ``modified_at`` for every file in a ``binaryFile`` scan.

    Zero-byte files produce no rows but still appear in the scan's file index. The index is
    anti-joined with the scanned rows in the JVM, so only empty files need individual lookups.
    """
    spark = scan.sparkSession
    non_empty_files = scan.select(
        col("_metadata.file_path").alias("uri"), "length", "modificationTime"
    )
    array_seq_class = _java_class(spark, "scala.collection.immutable.ArraySeq")
    input_files = array_seq_class.unsafeWrapArray(scan._jdf.inputFiles())
    string_encoder = _java_class(spark, "org.apache.spark.sql.Encoders").STRING()
    indexed_files = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    uris = indexed_files.select(
        regexp_replace("value", "^([^:/]+):///", "$1:/").alias("uri")
    )
    empty_uris = [
        uri for (uri,) in uris.join(non_empty_files, "uri", "left_anti").collect()
    ]
    mtimes = [modified_at(spark, unquote(uri)) for uri in empty_uris]
    schema = pa.schema(
        {"uri": pa.string(), "size": pa.int64(), "at": pa.timestamp("us", "UTC")}
    )
    empty_files = spark.createDataFrame(
        pa.table([empty_uris, [0] * len(empty_uris), mtimes], schema=schema)
    )
    return non_empty_files.union(empty_files.dropna()).toDF(
        "uri", "size_bytes", "modified_at"
    )


def literal(path: str) -> str:
    """Escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def partition_discovery_settings(
    spark: SparkSession, table: str
) -> AbstractContextManager[None]:
    """Return a context manager that tunes partition discovery for a table's file system.

    Spark launches a parallel listing job for every day with more than 32 tenants. This helps on
    an object store, but is ten times slower than listing a local file system from the driver.
    """
    file_system, _ = hadoop_path(spark, table)
    local_settings = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"}
    return session_settings(
        spark, local_settings if file_system.getUri().getScheme() == "file" else {}
    )


def _rename_with_overwrite(
    spark: SparkSession, file_system: JavaObject, old: JavaObject, new: JavaObject
) -> None:
    rename_enum = _java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_class = _java_class(spark, "org.apache.hadoop.fs.FileContext")
    context_class.getFileContext(file_system.getUri(), file_system.getConf()).rename(
        old, new, options
    )


@contextmanager
def _ignore_missing_file() -> Iterator[None]:
    """Suppress ``FileNotFoundException``, e.g. when a concurrent job has just deleted the file."""
    try:
        yield
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileNotFoundException":
            raise


def _java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
