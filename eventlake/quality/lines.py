"""Line-level reports on raw files, to catch issues hidden by reading with a fixed schema."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    floor,
    forall,
    lit,
    posexplode,
    schema_of_variant,
    sha2,
    substring_index,
    try_element_at,
    try_parse_json,
    try_variant_get,
    unhex,
    when,
)

from eventlake.functions.records import (
    decode_line,
    is_data_file,
    lag_days,
    extract_line_records,
    is_non_empty,
)
from eventlake.functions.time import explode_days
from eventlake.operators.checksums import compute_checksums
from eventlake.operators.curate import parse_records
from eventlake.operators.joins import null_safe_join
from eventlake.operators.ranking import MAX_WINDOW_ROWS, add_row_numbers_by_block
from eventlake.schemas import FOLDER_KEY, RAW_RECORD, VISITOR_KEY
from eventlake.sources.scratch import materialize
from eventlake.sources.tables import PartitionedTable

_LINE_KEY = ["file_id", "line_no"]

# Maps Spark variant type names to JSON types. All other variant types are JSON numbers.
_JSON_TYPES = {
    "STRING": "string",
    "OBJECT": "object",
    "ARRAY": "array",
    "BOOLEAN": "boolean",
    "VOID": "null",
}


def classify_records(lines: DataFrame) -> DataFrame:
    """Label each record in the data files with its first matching rejection ``reason``, if any."""
    line = col("line")
    decoded = lines.filter(is_data_file()).withColumn("decoded", decode_line(line))
    exploded = posexplode(extract_line_records(line, col("decoded"))).alias(
        "place", "record"
    )
    records = decoded.select(*lines.columns, exploded).select("*", "record.*")
    reason = (
        when(col("record").isNull(), "malformed")
        .when(~is_non_empty("tenant_id"), "missing_tenant")
        .when(col("event_id").isNull(), "missing_event_id")
        .when(col("event_ts_ts").isNull(), "unreadable_time")
        .when(lag_days() > 0, "late")
        .when(lag_days() < 0, "early")
    )
    return parse_records(records).withColumns(
        {"record_no": col("place") + 1, "reason": reason}
    )


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Write rejected records with their raw lines, partitioned by landing day; return the table."""
    rejected = classify_records(lines).filter(col("reason").isNotNull())
    rejected = rejected.select(*_LINE_KEY, "record_no", *FOLDER_KEY, "reason", "line")
    table = PartitionedTable(lines.sparkSession, path, rejected.schema, ["landing_dt"])
    table.replace_partitions(rejected)
    return table.read()


def check_input_readiness(
    files: DataFrame, lines: DataFrame, roster: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the input status for each scheduled tenant and each day in the date range.

    A per-tenant ingest would fail on a ``missing`` or ``empty`` folder, write nothing for
    ``all_rejected``, and write the tenant's partition for ``ready``.
    """
    in_scope = is_data_file() & col("landing_dt").between(start, end)
    file_counts = (
        files.filter(in_scope).groupBy(*FOLDER_KEY).agg(count("*").alias("file_count"))
    )
    is_usable = col("reason").isNull() & (col("tenant_id") == col("landing_tenant"))
    record_counts = (
        classify_records(lines.filter(in_scope))
        .groupBy(*FOLDER_KEY)
        .agg(
            count("*").alias("record_count"), count_if(is_usable).alias("usable_count")
        )
    )
    status = (
        when(col("usable_count") > 0, "ready")
        .when(col("record_count") > 0, "all_rejected")
        .when(col("file_count") > 0, "empty")
        .otherwise("missing")
    )
    expected = roster.filter("scheduled").select(explode_days(start, end), "tenant_id")
    return (
        expected.toDF(*FOLDER_KEY)
        .join(file_counts, FOLDER_KEY, "left")
        .join(record_counts, FOLDER_KEY, "left")
        .fillna(0)
        .withColumn("status", status)
        .withColumnsRenamed({"landing_dt": "run_date", "landing_tenant": "tenant_id"})
    )


def parse_variant_records(lines: DataFrame) -> DataFrame:
    """Parse each well-formed ``record`` as a variant map; ``place`` is its 0-based index in the line."""
    document = col("document")
    objects = coalesce(
        document.try_cast("array<map<string,variant>>"),
        array(document.try_cast("map<string,variant>")),
    )
    well_formed = when(
        forall("objects", lambda record: record.isNotNull()), col("objects")
    )
    return (
        lines.withColumn("document", try_parse_json("line"))
        .withColumn("objects", objects)
        .select(*lines.columns, posexplode(well_formed).alias("place", "record"))
    )


def extract_visitor_keys(lines: DataFrame) -> DataFrame:
    """Extract the index (``place``), ``tenant_id`` and ``visitor`` of each well-formed record."""
    record = col("record")
    return parse_variant_records(lines).select(
        *lines.columns,
        "place",
        record["tenant_id"].try_cast("string").alias("tenant_id"),
        try_variant_get(record["payload"], "$.visitor", "string").alias("visitor"),
    )


def profile_raw_fields(lines: DataFrame) -> DataFrame:
    """Profile the top-level fields and JSON types observed in raw records, per landing day."""
    entries = explode("record").alias("field_name", "value")
    fields = parse_variant_records(lines.filter(is_data_file())).select(
        *FOLDER_KEY, entries
    )
    counts = fields.groupBy(
        "landing_dt", "field_name", _json_type("value").alias("json_type")
    ).agg(
        count("*").alias("record_count"),
        count_distinct("landing_tenant").alias("folder_count"),
    )
    field_name = col("field_name")
    json_type = col("json_type")
    is_expected = when(
        field_name == "payload", json_type.isin("object", "null")
    ).otherwise(field_name.isin(RAW_RECORD.names) & (json_type == "string"))
    first_seen = F.min("landing_dt").over(Window.partitionBy(field_name, json_type))
    return counts.withColumns({"expected": is_expected, "first_seen_dt": first_seen})


def find_duplicate_uploads(lines: DataFrame) -> DataFrame:
    """Find files that duplicate an earlier file line for line, regardless of name or folder.

    Files are compared by line count and a 240-bit fingerprint. Each line is hashed with its
    position using SHA-256, so the hashes can be summed in any order and no task holds a whole file.
    """
    hashed = lines.select(*_LINE_KEY, unhex(sha2("line", 256)).alias("digest"))
    block = floor(col("line_no") / MAX_WINDOW_ROWS)
    numbered = add_row_numbers_by_block(
        hashed, ["file_id"], block, [col("line_no")], "position"
    )
    hash_input = concat("digest", col("position").cast("string").cast("binary"))
    files = materialize(
        compute_checksums(
            numbered, ["file_id"], hash_input, "line_count", "fingerprint"
        )
    )
    content_key = ["line_count", "fingerprint"]
    upload_counts = files.groupBy(*content_key).agg(
        F.min("file_id").alias("original_file_id"), count("*").alias("upload_count")
    )
    return (
        null_safe_join(
            files, upload_counts.filter(col("upload_count") > 1), content_key
        )
        .filter(col("file_id") != col("original_file_id"))
        .select("file_id", "original_file_id", "line_count", "upload_count")
    )


def find_erasure_exposure(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Find data files with records subject to an erasure request, with record and visitor counts.

    Until the records are also erased from the landing zone, re-ingesting one of these files would
    restore the visitors' data, regardless of which folder the file is in.
    """
    file_key = ["file_id", *FOLDER_KEY, "file_name"]
    return (
        extract_visitor_keys(lines.filter(is_data_file()))
        .join(requests, VISITOR_KEY, "left_semi")
        .groupBy(*file_key)
        .agg(
            count("*").alias("record_count"),
            count_distinct(*VISITOR_KEY).alias("visitor_count"),
        )
    )


def _json_type(variant_col: str) -> Column:
    type_map = create_map(*(lit(name) for pair in _JSON_TYPES.items() for name in pair))
    top_level_type = substring_index(schema_of_variant(variant_col), "<", 1)
    return coalesce(try_element_at(type_map, top_level_type), lit("number"))
