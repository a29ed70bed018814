"""Expressions for identifying data files and for parsing and validating records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    forall,
    from_json,
    lit,
    nullif,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from eventlake.schemas import RAW_RECORD

DATA_EXTENSION = "json"

# By default Spark accepts unquoted NaN and Infinity, which are not valid JSON.
JSON_OPTIONS = {"allowNonNumericNumbers": "false"}

_ENVELOPE_SCHEMA = StructType(
    [field for field in RAW_RECORD if field.name != "payload"]
)


def is_data_file() -> Column:
    """Check whether ``file_name`` is a file to ingest. Incomplete uploads use other extensions."""
    return col("file_name").endswith(f".{DATA_EXTENSION}")


def is_non_empty(col_name: str) -> Column:
    """Check whether a string column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def empty_to_null(col_name: str) -> Column:
    """Convert empty strings to null, matching how partition values are read back."""
    return nullif(col(col_name), lit("")).alias(col_name)


def has_required_ids() -> Column:
    """Check whether a record has both a tenant ID and an event ID.

    An empty tenant ID counts as missing because it cannot be stored as a partition value. An empty
    event ID is valid.
    """
    return is_non_empty("tenant_id") & col("event_id").isNotNull()


def is_valid() -> Column:
    """Check whether a parsed record has the fields ingest requires. The event type is optional."""
    return has_required_ids() & col("event_ts_ts").isNotNull()


def lag_days() -> Column:
    """Return the days from event date to landing date; negative if the record arrived early."""
    return datediff("landing_dt", "dt")


def decode_line(line: Column) -> Column:
    """Permissively parse a raw JSON line into an array of records, excluding payloads."""
    return from_json(line, ArrayType(_ENVELOPE_SCHEMA), JSON_OPTIONS)


def extract_line_records(line: Column, decoded: Column) -> Column:
    """Return the records that ingest reads from a line, given its ``decode_line`` output.

    A JSON object yields one record, an array of objects yields one per element, and a blank line
    yields none. Any other line is malformed and yields a single null placeholder.
    """
    return (
        when(forall(decoded, lambda record: record.isNotNull()), decoded)
        .when(line.rlike(r"\A[ \t\r\n]*\z"), array())
        .otherwise(array(lit(None)))
    )
