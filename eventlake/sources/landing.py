"""Read and write the landing zone, where producers deliver JSON Lines files.

Files are stored under ``dt=D/tenant_id=T/`` or directly under ``dt=D/``. Each record therefore has
two tenant columns: ``landing_tenant`` from its directory and ``tenant_id`` from the record itself.
Spark's partition discovery would overwrite the latter with the former, so it is disabled and
partition values are parsed from the file path.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    input_file_name,
    is_valid_utf8,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    substr,
    substring_index,
    to_json,
    try_parse_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from eventlake.functions.records import (
    DATA_EXTENSION,
    JSON_OPTIONS,
    empty_to_null,
    is_non_empty,
)
from eventlake.operators.joins import except_all
from eventlake.operators.ranking import add_row_numbers_by_block
from eventlake.schemas import (
    PARTITION_KEY,
    RAW_FILE,
    RAW_LINE,
    RAW_RECORD,
    TEXT,
    schema_of,
)
from eventlake.session import rebind_to_session, clone_session
from eventlake.sources import files, folders
from eventlake.sources.folders import NULL_FOLDER, Partition
from eventlake.sources.scratch import create_scratch_folder
from eventlake.sources.tables import collect_days
from eventlake.sources.whole_files import (
    file_path,
    is_compressed,
    paths_of,
    split_lines,
    percent_decode,
)
from eventlake.sources.writing import cluster_by_partition, writer_of

_CORRUPT_RECORD_COLUMN = "_suspect_line"
_READ_SCHEMA = StructType([*RAW_RECORD, *schema_of(**{_CORRUPT_RECORD_COLUMN: TEXT})])
_READ_OPTIONS = {
    **JSON_OPTIONS,
    "pathGlobFilter": f"*.{DATA_EXTENSION}",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# Set lineSep so Spark does not treat a lone carriage return (valid JSON whitespace) as a newline.
_LAYOUT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# With the default 4 MB open cost, Spark would launch a task for every few small files.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}
_SMALL_FILE_BYTES = 2**20

# The JSON writer drops the tenant_id partition column from each line, and the text writer cannot
# use a .json extension. The CSV writer can, and with these options it writes JSON text verbatim.
_VERBATIM_CSV = {
    "sep": "\x01",
    "comment": "\x01",
    "quote": "",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class LandingZone:
    """Reader and writer for a lake's raw files.

    Each record has ``landing_dt``, ``landing_tenant``, the five raw fields and ``landed_at``.
    A malformed line never fails a read; it yields one record with all five fields null. As usual
    in Spark, files whose names start with a dot or an underscore are ignored.
    """

    spark: SparkSession
    path: str

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read records for all days, or only for ``days`` without listing other days' files."""
        return self._records(self._day_folders(days))

    def read_folders(self, partitions: Collection[Partition]) -> DataFrame:
        """Read records from the given tenant partitions, skipping any that do not exist."""
        return self._records(folders.partition_paths(self.spark, self.path, partitions))

    def stream(self, files_per_batch: int) -> DataFrame:
        """Stream records from all files. Each file is read once, however late it arrives."""
        reader = self.spark.readStream.schema(_READ_SCHEMA).options(**_READ_OPTIONS)
        reader.options(
            **_LAYOUT_OPTIONS, maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
        )
        with files.partition_discovery_settings(self.spark, self.path):
            return _as_records(reader.json(files.literal(self.path)))

    def lines(self, days: Collection[date] | None = None) -> DataFrame:
        """Read lines with line endings stripped and 1-based line numbers within each file."""
        small_file_lines, other_lines = self._text_by_size(self._day_folders(days))
        numbered_lines = small_file_lines.withColumn(
            "line_no", col("read_order") + 1
        ).unionByName(
            add_row_numbers_by_block(
                other_lines, ["file_id"], col("split"), [col("read_order")], "line_no"
            )
        )
        line = col("line")
        # The regex strips a trailing CR and repairs invalid UTF-8. It is slow, and most lines need
        # neither, so skip it where possible.
        is_clean = ~line.endswith("\r") & is_valid_utf8(line)
        cleaned_line = when(is_clean, line).otherwise(regexp_replace(line, r"\r\z", ""))
        return numbered_lines.withColumn("line", cleaned_line).select(*RAW_LINE.names)

    def text(self, days: Collection[date] | None = None) -> DataFrame:
        """Read LF-delimited lines with their file metadata, without a shuffle.

        Sorting by ``split`` and then ``read_order`` gives the line order within a file.
        """
        return self.text_of(self._day_folders(days))

    def text_of(self, paths: Collection[str]) -> DataFrame:
        """Read lines from the given files or directories, in the same format as ``text``."""
        small_file_lines, other_lines = self._text_by_size(paths)
        return small_file_lines.unionByName(other_lines)

    def files(self, days: Collection[date] | None = None) -> DataFrame:
        """List each file's partition, name, size and modification time, with a path-based ID."""
        scan = self._load(self.spark.read.format("binaryFile"), self._day_folders(days))
        listing = _select_with_folder_columns(
            files.list_scan_files(scan),
            *_file_identity(col("uri")),
            col("size_bytes"),
            col("modified_at").alias("landed_at"),
            uri=col("uri"),
        )
        return listing.select(*RAW_FILE.names)

    def tenant_folders(self, days: Collection[date] | None = None) -> set[Partition]:
        """Return the (day, tenant) partitions that have a directory, regardless of its contents."""
        partitions = folders.tenant_folders(self.spark, self.path, days).values()
        return {partition for partition in partitions if partition.tenant}

    def land(self, records: DataFrame) -> None:
        """Append records to the partitions given by their ``landing_dt`` and ``landing_tenant``.

        Existing files are never overwritten. Records already in a partition are excluded using
        ``EXCEPT ALL`` semantics, so exports are idempotent and a retry completes an interrupted one.
        """
        lines = _as_lines(records)
        existing_paths = self._day_folders(collect_days(records, "landing_dt"))
        with create_scratch_folder(self.spark, "export") as scratch:
            if existing_paths:
                lines = scratch.store(
                    except_all(lines, _as_lines(self._records(existing_paths)))
                )
            self.append_lines(lines)

    def append_lines(self, lines: DataFrame, extension: str = DATA_EXTENSION) -> None:
        """Append lines as new files in their partitions; those with no tenant go under the day."""
        keyed_lines = lines.select("landing_dt", "landing_tenant", "line").toDF(
            *PARTITION_KEY, "line"
        )
        has_tenant = is_non_empty("tenant_id")
        for condition, partition_cols in (
            (has_tenant, PARTITION_KEY),
            (~has_tenant, ["dt"]),
        ):
            clustered = cluster_by_partition(
                keyed_lines.filter(condition).select(*partition_cols, "line"),
                partition_cols,
            )
            with writer_of(clustered) as writer:
                writer.options(**_VERBATIM_CSV, extension=extension)
                writer.partitionBy(*partition_cols).csv(self.path, mode="append")

    def _day_folders(self, days: Collection[date] | None) -> Collection[str]:
        return folders.day_folders(self.spark, self.path, days)

    def _records(self, paths: Collection[str]) -> DataFrame:
        reader = (
            self.spark.read.format("json").schema(_READ_SCHEMA).options(**_READ_OPTIONS)
        )
        return _as_records(self._load(reader, paths))

    def _text_by_size(self, paths: Collection[str]) -> tuple[DataFrame, DataFrame]:
        """Return the lines of small uncompressed files (0-based ``read_order``) and of the rest.

        The text reader can split and decompress files, but opening a small file takes far longer
        than reading it and blocks the executor's other tasks. Small files are therefore read whole.
        """
        small_file_zone = LandingZone(
            clone_session(self.spark, _SMALL_FILE_SETTINGS), self.path
        )
        scan = small_file_zone._load(
            small_file_zone.spark.read.format("binaryFile"), paths
        )
        size = col("_metadata.file_size")
        name = col("_metadata.file_name")
        is_small = (size <= _SMALL_FILE_BYTES) & ~is_compressed(name)
        file_columns = _file_identity(col("_metadata.file_path"))
        split = col("_metadata.file_block_start").alias("split")

        small_files = _select_with_folder_columns(
            scan.filter(is_small), *file_columns, col("content"), split
        )
        other_paths = paths_of(scan.filter(~is_small).select(file_path()))
        other_lines = _select_with_folder_columns(
            self._load(self.spark.read.format("text"), other_paths),
            *file_columns,
            col("value").alias("line"),
            split,
            monotonically_increasing_id().alias("read_order"),
        )
        small_file_lines = split_lines(
            rebind_to_session(self.spark, small_files), "read_order"
        )
        return small_file_lines.select(*other_lines.columns), other_lines

    def _load(self, reader: DataFrameReader, paths: Collection[str]) -> DataFrame:
        with files.partition_discovery_settings(self.spark, self.path):
            return reader.load(
                [files.literal(path) for path in paths], **_LAYOUT_OPTIONS
            )


def _as_lines(records: DataFrame) -> DataFrame:
    line = to_json(struct(*RAW_RECORD.names))
    return records.select(
        "landing_dt", empty_to_null("landing_tenant"), line.alias("line")
    )


def _as_records(scan: DataFrame) -> DataFrame:
    # Spark returns partial results both for a non-object payload (keep) and for a line truncated
    # inside a nested value (discard). Only the former is valid JSON.
    is_valid_json = (
        col(_CORRUPT_RECORD_COLUMN).isNull()
        | try_parse_json(_CORRUPT_RECORD_COLUMN).isNotNull()
    )
    fields = (when(is_valid_json, col(name)).alias(name) for name in RAW_RECORD.names)
    return _select_with_folder_columns(
        scan, *fields, col("_metadata.file_modification_time").alias("landed_at")
    )


def _file_identity(uri: Column) -> list[Column]:
    name = percent_decode(substring_index(uri, "/", -1))
    return [
        percent_decode(uri).alias("path"),
        xxhash64(uri).alias("file_id"),
        name.alias("file_name"),
    ]


def _select_with_folder_columns(
    scan: DataFrame, *columns: Column, uri: Column | None = None
) -> DataFrame:
    """Select path-derived partition columns, then ``columns``. Skip files outside the layout."""
    # Unlike the _metadata path, input_file_name() is not inlined and re-split in every later filter.
    path_parts = F.split(
        substring_index(input_file_name() if uri is None else uri, "/", -3), "/"
    )
    with_path_parts = scan.select(*columns, path_parts.alias("_tail"))
    grandparent_dir = get("_tail", 0)
    parent_dir = get("_tail", 1)
    encoded_tenant = _strip_prefix(parent_dir, "tenant_id=")
    day = _strip_prefix(
        when(encoded_tenant.isNull(), parent_dir).otherwise(grandparent_dir), "dt="
    )
    # The tenant is percent-encoded twice: once in the directory name and again in the file URI.
    tenant = percent_decode(col("_tenant"))
    return (
        with_path_parts.withColumn("_tenant", percent_decode(encoded_tenant))
        .select(
            day.try_cast("date").alias("landing_dt"),
            when(~col("_tenant").isin("", NULL_FOLDER), tenant).alias("landing_tenant"),
            "*",
        )
        .drop("_tail", "_tenant")
        .filter(col("landing_dt").isNotNull())
    )


def _strip_prefix(text: Column, prefix: str) -> Column:
    """Strip ``prefix`` from a string column, returning null if the prefix is absent."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1)))
