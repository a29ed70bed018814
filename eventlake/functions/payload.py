"""Serialization, value extraction and numeric parsing for the free-form payload."""

from pyspark.sql import Column
from pyspark.sql.functions import json_tuple, to_json, when


def payload_to_json(payload: Column | str) -> Column:
    """Serialize a payload map to compact JSON, preserving key order and null values."""
    return to_json(payload)


def extract_payload_values(*keys: str, **aliased_keys: str) -> Column:
    """Return a generator that parses ``payload_json`` once and emits a string column per key.

    Columns are named after their keys; pass ``alias="key"`` to rename one. Keys are literal, not
    JSON paths. A value is null if its key is missing or the payload is not a JSON object.
    """
    return json_tuple("payload_json", *keys, *aliased_keys.values()).alias(
        *keys, *aliased_keys
    )


def parse_quantity(text: Column) -> Column:
    """Parse a quantity of one to nine digits as an integer, or return null for any other input."""
    return when(text.rlike(r"\A[0-9]{1,9}\z"), text).cast("int")


def parse_amount(text: Column) -> Column:
    """Parse a monetary amount as decimal(14,2); null if it is malformed or has too many digits."""
    return when(text.rlike(r"\A-?[0-9]{1,12}(?:\.[0-9]{1,2})?\z"), text).cast(
        "decimal(14,2)"
    )
