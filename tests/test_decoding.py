"""Tests that all landing zone readers decode lines consistently with a strict JSON parser."""

import itertools
import json
from collections import Counter

import pytest

from eventlake.functions.payload import payload_to_json
from eventlake.quality.lines import classify_records, parse_variant_records
from tests.awkward import MALFORMED_LINES, OTHER_LINES, compact_json
from tests.comparing import sorted_rows
from tests.lakes import MON, record

FIELDS = ["tenant_id", "event_id", "event_ts", "event_type"]
EDGE_CASE_VALUES = [
    None,
    "",
    'é\n"\U0001f600',
    "{}",
    7,
    -1.5,
    True,
    [],
    [{"a": 1}],
    {},
    {"a": {}},
]


def make_malformed_lines() -> list[str]:
    """Generate synthetic lines with wrong types in each field and truncation at each offset."""
    base_record = record("A", "e1", page="/")
    mistyped = [
        {name: value} | base_record | {name: value}
        for name, value in itertools.product(
            [*FIELDS, "payload", "unknown"], EDGE_CASE_VALUES
        )
    ]
    arrays = [
        [base_record, item, base_record] for item in mistyped + EDGE_CASE_VALUES
    ] + [[item] for item in EDGE_CASE_VALUES]
    nested = base_record | {
        "unknown": {"a": [1]},
        "payload": {"screen": {"w": [1]}, "note": "é"},
    }
    long_lines = [
        json.dumps(value)
        for value in (nested, [nested, nested | {"payload": 3}, base_record])
    ]
    truncated = [line[:length] for line in long_lines for length in range(1, len(line))]
    invalid_json = [
        '{"event_id":1,}',
        '{"event_id":01}',
        '{"event_id":"\\x"}',
        '{"event_id":"\t"}',
        "\0",
    ]
    return [
        *map(compact_json, mistyped + arrays),
        *truncated,
        *invalid_json,
        *MALFORMED_LINES,
        *OTHER_LINES,
    ]


def parse_records(line: str) -> list[dict | None]:
    """Parse a line into records, returning [None] if it is malformed."""
    try:
        value = json.loads(line, parse_constant=int) if line.strip() else []
    except ValueError:
        return [None]
    records = value if isinstance(value, list) else [value]
    return records if all(isinstance(item, dict) for item in records) else [None]


def to_decoded_row(parsed: dict | None) -> tuple:
    """Return a record's four string fields and its serialized payload."""

    def to_string(value: object) -> str | None:
        return value if isinstance(value, str) else compact_json(value)

    parsed = parsed or {}
    payload = parsed.get("payload")
    payload_map = (
        {key: to_string(payload[key]) for key in payload}
        if isinstance(payload, dict)
        else None
    )
    return *(to_string(parsed.get(name)) for name in FIELDS), compact_json(payload_map)


@pytest.fixture
def lines(lake) -> list[str]:
    raw_lines = make_malformed_lines()
    lake.put(MON, "A", *raw_lines)
    return raw_lines


def test_ingest_reader_matches_strict_parser(lake, lines):
    actual = Counter(
        sorted_rows(lake.raw.read().select(*FIELDS, payload_to_json("payload")))
    )
    assert actual == Counter(
        to_decoded_row(parsed) for line in lines for parsed in parse_records(line)
    )


def test_quarantine_classification_matches_strict_parser(lake, lines):
    classified_df = classify_records(lake.raw.lines()).selectExpr(
        "line", "reason <=> 'malformed'", *FIELDS
    )
    expected = [
        (line, parsed is None, *to_decoded_row(parsed)[:-1])
        for line in lines
        for parsed in parse_records(line)
    ]
    assert Counter(sorted_rows(classified_df)) == Counter(expected)


def test_variant_field_counts_match_strict_parser(lake, lines):
    field_counts_df = parse_variant_records(lake.raw.lines()).selectExpr(
        "line_no", "size(record)"
    )
    expected = [
        (line_no, len(parsed))
        for line_no, line in enumerate(lines, 1)
        for parsed in parse_records(line)
        if parsed is not None
    ]
    assert Counter(sorted_rows(field_counts_df)) == Counter(expected)


@pytest.mark.parametrize("name", ["_part.json", ".part.json"])
def test_hidden_files_are_not_read(lake, name):
    lake.put(MON, "A", record("A", "e1"), name=name)
    assert lake.raw.read().isEmpty()
