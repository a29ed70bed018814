"""Shared writer configuration, and repartitioning to control output file sizes."""

import random
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    format_string,
    lit,
    octet_length,
    pmod,
    raise_error,
    regexp_count,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlake.session import session_settings

MAX_FILE_ROWS = 1_000_000

_MAX_NAME_BYTES = 255
# Characters that Spark escapes as %XX in partition directory names.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]"""

_SETTINGS = {
    # Per-file overhead dominates for small partitions, so keep them spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # Unlike Spark's default encoding, this one has statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Parquet would try dictionary encoding for these columns in every file, only to fall back.
_HIGH_CARDINALITY_COLUMNS = [
    "event_id",
    "event_ts",
    "event_ts_ts",
    "payload_json",
    "line",
]

_OPTIONS = {
    "maxRecordsPerFile": MAX_FILE_ROWS,
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in _HIGH_CARDINALITY_COLUMNS
    },
    # Prevent Hadoop from writing a checksum file next to every data file on a mounted disk.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def cluster_by_partition(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition by ``keys``, salting large partitions in proportion to their size.

    Each split is roughly Spark's advisory partition size, so a small partition becomes one file
    while a skewed one is still written by many tasks. The size estimate uses every column, which
    lets Spark reuse an upstream shuffle instead of computing the input twice.

    Fails with the offending value if a partition directory name exceeds the file system limit.
    """
    spark = rows.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    target_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        advisory_size
    )
    row_bytes = sum(
        _size(name, dtype) for name, dtype in rows.dtypes if name not in keys
    )
    split_counts = rows.groupBy(*keys).agg(
        ceil(F.sum(row_bytes) / target_bytes).alias("_pieces")
    )
    for key in keys:
        split_counts = split_counts.withColumn(
            "_pieces", coalesce(_validate_folder_name_length(key), "_pieces")
        )

    # Safe to broadcast: one row per large partition, and the commit lists those directories anyway.
    large_partitions = broadcast(
        split_counts.where("_pieces > 1").select(struct(*keys).alias("_key"), "_pieces")
    )
    joined = rows.join(large_partitions, struct(*keys) == col("_key"), "left")
    # Include the Spark partition ID so that even duplicate rows are spread across splits.
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), "_pieces")
    return (
        joined.withColumn("_piece", salt)
        .repartition(*keys, "_piece")
        .select(*rows.columns)
    )


@contextmanager
def writer_of(rows: DataFrame) -> Iterator[DataFrameWriter]:
    """Yield a writer with the library's standard options, valid only inside the ``with`` block."""
    # Writes with the same attempt ID share a temporary directory, so an append could also
    # commit files left behind by a killed write.
    attempt_options = {
        "mapreduce.job.application.attempt.id": random.SystemRandom().getrandbits(30)
    }
    with session_settings(rows.sparkSession, _SETTINGS):
        yield rows.write.options(**_OPTIONS, **attempt_options)


def to_parquet_bytes(rows: Iterable[dict], schema: StructType) -> bytes:
    """Serialize a small number of rows to an in-memory Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), buffer)
    return buffer.getvalue().to_pybytes()


def run_concurrently(spark: SparkSession, writes: list[Callable[[], object]]) -> None:
    """Run independent writes or jobs concurrently, so cores stay busy while one commits."""
    inherit_job_group = inheritable_thread_target(spark)
    # Hold the settings across all writes, or the first to finish would reset them for the rest.
    with session_settings(spark, _SETTINGS), ThreadPoolExecutor() as pool:
        for future in [pool.submit(inherit_job_group(write)) for write in writes]:
            future.result()


def _size(name: str, dtype: str) -> Column:
    size = octet_length(name) if dtype in ("string", "binary") else 8
    return when(col(name).isNotNull(), size).otherwise(0)


def _validate_folder_name_length(key: str) -> Column:
    """Return a column that raises if a partition directory name is too long, and is null if not."""
    value = col(key).cast("string")
    name_bytes = (
        len(key)
        + 1
        + octet_length(value)
        + 2 * regexp_count(value, lit(_ESCAPED_CHARS_PATTERN))
    )
    message = format_string(f"this {key} is too long for a folder name: %.300s", value)
    return when(name_bytes > _MAX_NAME_BYTES, raise_error(message))
