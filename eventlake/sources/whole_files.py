"""File-level I/O: split files into lines, and overwrite individual files within a directory."""

import os
from codecs import BOM_UTF8
from collections.abc import Callable, Collection, Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    is_valid_utf8,
    lit,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    split,
    substr,
    url_decode,
    when,
    xxhash64,
)

from eventlake.sources import files
from eventlake.sources.scratch import OwnFolder
from eventlake.sources.writing import to_parquet_bytes, writer_of

# Up to this many files, opening or moving them directly is faster than launching a Spark job.
FEW_FILES = 200

# File extensions that Spark decompresses on read.
_COMPRESSED = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_MOVE = "source string, target string, size long"


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes, preserving plus signs and unescaped percent signs."""
    escaped = regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    decoded = url_decode(replace(escaped, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def file_path() -> Column:
    """Return the ``path`` of each row's source file."""
    return percent_decode(col("_metadata.file_path")).alias("path")


def paths_of(df: DataFrame) -> list[str]:
    """Collect the distinct non-null ``path`` values: one per file, regardless of row count."""
    return df.select("path").dropna().distinct().toArrow()["path"].to_pylist()


def is_compressed(path: Column) -> Column:
    """Check whether a path or file name has a compression extension."""
    return path.rlike(_COMPRESSED)


def split_lines(files_df: DataFrame, place: str) -> DataFrame:
    """Explode ``content`` into one row per ``line``, with a 0-based index in column ``place``.

    As with Spark's text reader, a byte order mark is skipped and the trailing newline is optional.
    """
    content = col("content")
    line = col("line")
    is_utf8 = col("_valid")
    without_bom = when(content.startswith(lit(BOM_UTF8)), substr(content, lit(4)))
    # Latin-1 maps every byte to a character, so invalid UTF-8 round-trips unchanged.
    text = when(is_utf8, content.cast("string")).otherwise(
        decode(content, "ISO-8859-1")
    )
    raw_line = when(is_utf8, line).otherwise(encode(line, "ISO-8859-1").cast("string"))
    line_count = F.size("_parts") - (element_at("_parts", -1) == "").cast("int")
    return (
        files_df.withColumn("content", without_bom.otherwise(content))
        .withColumn("_valid", is_valid_utf8(content.cast("string")))
        .withColumn("_parts", split(text, "\n"))
        .select("*", posexplode(F.slice("_parts", 1, line_count)).alias(place, "line"))
        .withColumn("line", raw_line)
        .drop("content", "_valid", "_parts")
    )


def write_files(
    df: DataFrame,
    paths: Collection[str],
    staging: OwnFolder,
    name: str,
    order: Sequence[str] = (),
) -> None:
    """Overwrite each file in ``paths`` with the rows that have its ``path``, or empty it if none.

    Writes sorted text lines if ``order`` is given, and Parquet otherwise. Each file is written by
    one task to the ``name`` subdirectory of ``staging``, on the same file system, and then moved
    into place. An interruption therefore leaves each file either unchanged or fully replaced.
    """
    spark = df.sparkSession
    staging_dir = f"{staging.path}/{name}"
    by_file = df.withColumn("_file", sha2("path", 256)).repartition("_file")
    content = by_file.sortWithinPartitions("_file", *order).drop("path", *order)
    with writer_of(content) as writer:
        writer.option("maxRecordsPerFile", 0).partitionBy("_file")
        writer.save(staging_dir, "text" if order else "parquet")

    staged_paths = {
        path.split("/")[-2]: path for path in files.data_files(spark, staging_dir)
    }
    sources = {
        path: staged_paths.get(f"_file={sha256(path.encode()).hexdigest()}")
        for path in paths
    }
    files.move(spark, {source: path for path, source in sources.items() if source})
    empty_content = b"" if order else to_parquet_bytes([], content.drop("_file").schema)
    for path in (path for path, source in sources.items() if not source):
        files.put(spark, path, empty_content)
    staging.remove(staging_dir)


def write_lines(
    lines: DataFrame, staging: OwnFolder, name: str, order: Sequence[str]
) -> None:
    """Overwrite the text file at each ``path`` with its lines, sorted by ``order``.

    A null ``line`` is a placeholder: its file is written empty if it has no other lines. As in
    ``write_files``, all files are staged before any is replaced, so the input may be read from the
    target files. On a mounted disk, executors both write and move the files. Other storage is only
    accessible through Hadoop, which costs a directory and a driver-side move per file.
    """
    spark = lines.sparkSession
    staging_dir = f"{staging.path}/{name}"
    lines = lines.select("path", "line", *order)
    on_disk = files.get_local_path_resolver(spark, staging_dir)
    if not on_disk:
        write_files(lines.dropna(subset="line"), paths_of(lines), staging, name, order)
        return
    moves = staging.store(
        _stage_files(lines, order, staging_dir, on_disk), f"{name}/moves"
    )
    if moves.count() > FEW_FILES:
        moves = _left_after_moving(moves, on_disk)
    files.move(spark, {move.source: move.target for move in moves.collect()})
    staging.remove(staging_dir)


def _stage_files(
    lines: DataFrame,
    order: Sequence[str],
    staging_dir: str,
    on_disk: Callable[[str], str],
) -> DataFrame:
    """Write each file under ``staging_dir`` and return its ``source``, ``target`` and ``size``."""

    def iter_file_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["path"])
            by_file = pa.ListArray.from_arrays(
                [0, *runs.run_ends.to_pylist()], batch["line"]
            )
            contents = pc.binary_join(by_file, pa.scalar(b"", batch["line"].type))
            yield from zip(runs.values.to_pylist(), contents.to_pylist())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Use a directory per task attempt, so output from a failed attempt is never moved.
        attempt_dir = f"{staging_dir}/{uuid4().hex}"
        moves = []
        os.makedirs(on_disk(attempt_dir))
        for target, chunks in groupby(iter_file_chunks(batches), itemgetter(0)):
            source = f"{attempt_dir}/{len(moves)}"
            with open(on_disk(source), "wb") as file:
                size = sum(file.write(content) for _, content in chunks)
            moves.append({"source": source, "target": target, "size": size})
        if moves:
            yield pa.RecordBatch.from_pylist(moves)

    # Paths share a prefix, so their hashes sort faster. Binary lines need not be valid UTF-8.
    sorted_lines = lines.repartition("path").sortWithinPartitions(
        xxhash64("path"), "path", *order
    )
    line_bytes = (
        coalesce(concat("line", lit("\n")), lit("")).cast("binary").alias("line")
    )
    return sorted_lines.select("path", line_bytes).mapInArrow(write_partition, _MOVE)


def _left_after_moving(moves: DataFrame, on_disk: Callable[[str], str]) -> DataFrame:
    """Move staged files into place and return the moves that must fall back to Hadoop.

    A move falls back if the rename fails (e.g. across devices), or if the target has a ``.crc``
    checksum file that would become stale.
    """

    def try_move(source: str, target: str, size: int) -> bool:
        source, target = on_disk(source), on_disk(target)
        target_dir, name = os.path.split(target)
        if os.path.exists(f"{target_dir}/.{name}.crc"):
            return False
        if not os.path.isdir(target_dir):
            os.makedirs(target_dir, exist_ok=True)
        try:
            os.replace(source, target)
        except FileNotFoundError:
            # Another attempt of this task may have moved it already.
            if os.path.getsize(target) != size:
                raise
        except OSError:
            return False
        return True

    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array([not try_move(**row) for row in batch.to_pylist()], "bool")
            )

    return moves.mapInArrow(move_files, _MOVE)
