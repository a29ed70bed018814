"""Apply visitor erasure requests to the curated table, its copies and the landing zone.

A request is a (``tenant_id``, ``visitor``) pair. Nulls never match, and duplicate requests have no
extra effect. Both jobs lease the whole lake and are idempotent; a rerun completes interrupted work.
"""

import json
import logging
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    col,
    collect_set,
    count,
    sha2,
    when,
)

from eventlake.functions.payload import extract_payload_values
from eventlake.operators.joins import broadcast_if_small
from eventlake.plans.maintenance import RemoveCallback
from eventlake.plans.rewrite import (
    FILES,
    LeasedLake,
    find_orphaned_copies,
    open_lake,
    rewrite_events,
)
from eventlake.quality.lines import extract_visitor_keys
from eventlake.schemas import EVENT_KEY, VISITOR_KEY
from eventlake.sources import files
from eventlake.sources.scratch import materialize
from eventlake.sources.tables import collect_partitions
from eventlake.sources.whole_files import (
    FEW_FILES,
    file_path,
    is_compressed,
    paths_of,
    write_files,
    write_lines,
)

logger = logging.getLogger(__name__)

# Derived-table columns that may contain a visitor ID, mapped to the SQL that extracts it.
_VISITOR_EXPR_BY_COLUMN = {
    "visitor": "visitor",
    "payload": "payload['visitor']",
    "payload_json": "get_json_object(payload_json, '$.visitor')",
}


def erase_visitors(
    spark: SparkSession, root: str, requests_df: DataFrame, remove: RemoveCallback
) -> None:
    """Delete the visitors' rows from the curated and derived tables, and recompute features.

    In the curated table, only tenants with a request are read and only partitions with a match are
    rewritten. ``remove`` is called for partitions left empty and for orphaned event copies from
    interrupted jobs. In the flat events, quarantine and live tables, only files with a match are
    rewritten.
    """
    with open_lake(spark, root) as lake:
        visitors_df = broadcast_if_small(requests_df.select(*VISITOR_KEY).distinct())
        for table_path in lake.derived_tables():
            _erase_from_table(lake, table_path, visitors_df)

        tenant_ids = {
            row.tenant_id
            for row in visitors_df.select("tenant_id").distinct().collect()
        }
        candidate_partitions = {
            p for p in lake.events.partitions() if p.tenant in tenant_ids
        }
        visits_df = lake.events.read_partitions(candidate_partitions).select(
            *EVENT_KEY, extract_payload_values("visitor")
        )
        delete_keys_df = broadcast_if_small(
            visits_df.join(visitors_df, VISITOR_KEY, "left_semi").select(*EVENT_KEY)
        )
        pending_partitions = collect_partitions(delete_keys_df)
        logger.info("%d partitions hold events to erase", len(pending_partitions))
        if pending_partitions:
            retained_df = lake.events.read_partitions(pending_partitions).join(
                delete_keys_df, EVENT_KEY, "left_anti"
            )
            pending_partitions -= collect_partitions(
                rewrite_events(lake, retained_df, with_features=True)
            )

        # Delete features before events: as long as the events exist, a rerun finds the partition.
        obsolete_paths = lake.features.paths_of(
            pending_partitions
        ) + lake.events.paths_of(pending_partitions)
        for path in obsolete_paths + find_orphaned_copies(lake):
            remove(path)


def erase_from_landing_zone(
    spark: SparkSession, root: str, requests_df: DataFrame
) -> None:
    """Delete the visitors' records from all landing files so that a backfill cannot restore them.

    Records are matched on their own tenant ID, regardless of folder or file extension. A file with
    a match is replaced at the same path, preserving the content and order of its other lines. A
    match in a compressed file raises ``ValueError`` before any file is rewritten.
    """
    with open_lake(spark, root) as lake:
        visitors_df = broadcast_if_small(requests_df.select(*VISITOR_KEY).distinct())
        raw_df = lake.raw.text()
        matches_df = _find_matching_records(raw_df, visitors_df)
        affected_files_df = matches_df.select("path").distinct()
        path_if_compressed = when(is_compressed(col("path")), col("path"))
        file_count, compressed_path = affected_files_df.agg(
            count("*"), F.min(path_if_compressed)
        ).first()
        if compressed_path:
            raise ValueError(
                f"cannot rewrite compressed files, such as {compressed_path}"
            )
        logger.info("%d landed files hold records to erase", file_count)
        if file_count <= FEW_FILES:
            lines_df = lake.raw.text_of(paths_of(affected_files_df))
        else:
            # Spark resolves explicit paths one by one, so reuse the existing scan's file listing.
            lines_df = raw_df.join(
                broadcast_if_small(affected_files_df), "path", "left_semi"
            )
        retained_df = _remove_matching_records(lines_df, matches_df)
        write_lines(retained_df, lake.lease.folder, FILES, ["split", "read_order"])


def _erase_from_table(
    lake: LeasedLake, table_path: str, visitors_df: DataFrame
) -> None:
    """Delete the visitors' rows from a derived table.

    Files are read directly, with only their own columns, whether or not a stream committed them.
    """

    def read_files(paths: list[str], file_format: str = "parquet") -> DataFrame:
        reader = lake.spark.read.format(file_format).option("recursiveFileLookup", True)
        return reader.load(list(map(files.literal, paths))).withColumn(
            "path", file_path()
        )

    partition_paths = [
        path
        for path, name in files.list_children(lake.spark, table_path).items()
        if "=" in name
    ]
    if not partition_paths or read_files(partition_paths, "binaryFile").isEmpty():
        return
    df = read_files(partition_paths)
    visitor_exprs = [
        F.expr(expr)
        for name, expr in _VISITOR_EXPR_BY_COLUMN.items()
        if name in df.columns
    ]
    if "line" in df.columns:
        matches_df = _find_matching_records(df, visitors_df)
        if affected_paths := paths_of(matches_df):
            is_erased_record = array_contains(
                "places", col("record_no") - 1
            ).eqNullSafe(True)
            retained_df = _remove_matching_records(
                read_files(affected_paths), matches_df
            ).filter(~is_erased_record)
            write_files(
                retained_df.select(*df.columns),
                affected_paths,
                lake.lease.folder,
                FILES,
            )
    elif visitor_exprs:
        requests_df = visitors_df.toDF("_tenant", "_visitor")
        join_condition = (col("tenant_id") == col("_tenant")) & (
            visitor_exprs[0] == col("_visitor")
        )
        if affected_paths := paths_of(
            df.join(requests_df, join_condition, "left_semi")
        ):
            retained_df = read_files(affected_paths).join(
                requests_df, join_condition, "left_anti"
            )
            write_files(retained_df, affected_paths, lake.lease.folder, FILES)


def _find_matching_records(lines_df: DataFrame, visitors_df: DataFrame) -> DataFrame:
    """Return the path, line ``digest`` and index in the line (``place``) of each record to erase."""
    matches_df = extract_visitor_keys(lines_df.select("path", "line")).join(
        visitors_df, VISITOR_KEY, "left_semi"
    )
    return materialize(
        matches_df.select("path", sha2("line", 256).alias("digest"), "place")
    )


def _remove_matching_records(lines_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Remove the records at the matched indices (``places``) from each ``line``.

    A line with no remaining records becomes null.
    """

    def remove_elements(line: str, indices: set[int]) -> str | None:
        elements, decoder, end = [], json.JSONDecoder(), 0
        while delimiter := re.compile(r"[ \t\r]*[\[,][ \t\r]*").match(line, end):
            _, end = decoder.raw_decode(line, delimiter.end())
            elements.append(line[delimiter.end() : end])
        retained = [
            element for index, element in enumerate(elements) if index not in indices
        ]
        return f"[{','.join(retained)}]" if retained else None

    @arrow_udf("string")
    def remove_elements_udf(matched_lines: pa.Array, index_lists: pa.Array) -> pa.Array:
        pairs = zip(matched_lines.to_pylist(), index_lists.to_pylist())
        return pa.array(
            [line and remove_elements(line, set(indices)) for line, indices in pairs],
            pa.string(),
        )

    indices_df = matches_df.groupBy("digest").agg(collect_set("place").alias("places"))
    joined_df = lines_df.join(
        broadcast_if_small(indices_df), sha2("line", 256) == col("digest"), "left"
    )
    has_match = col("places").isNotNull()
    redacted_line = remove_elements_udf(when(has_match, col("line")), "places")
    return joined_df.withColumn(
        "line", when(has_match, redacted_line).otherwise(col("line"))
    )
