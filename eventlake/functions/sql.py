"""Shared DuckDB SQL fragments for the reference queries over snapshot tables.

Each package defines its expected query results in its ``sql`` module, favoring clarity over
scalability. The tests compare the Spark results against these. Timestamps are in UTC.
"""

from eventlake.defaults import Period

# Common formats only. Rarer ones, such as named time zones, are covered by example-based tests.
_TIMESTAMP_PATTERN = (
    r"\s*\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?\s*"
)

EVENT_TIMESTAMP = rf"""CASE
    WHEN NOT regexp_full_match(event_ts, '{_TIMESTAMP_PATTERN}') THEN NULL
    WHEN regexp_matches(event_ts, '(Z|[+-]\d\d:\d\d)\s*$')
        THEN timezone('UTC', try_cast(trim(event_ts) AS TIMESTAMPTZ))
    ELSE try_cast(trim(event_ts) AS TIMESTAMP) END"""

IS_DATA_FILE = "ends_with(file_name, '.json')"
IS_VALID = "coalesce(tenant_id <> '' AND event_id IS NOT NULL AND event_ts_ts IS NOT NULL, false)"
IS_ACCEPTED = f"({IS_VALID} AND dt = landing_dt)"
IS_AMOUNT = r"regexp_full_match(amount, '-?[0-9]{1,12}(\.[0-9]{1,2})?')"

EVENT_COLUMNS = (
    "dt, tenant_id, event_id, event_ts, event_type, event_ts_ts, payload_json"
)
FEATURE_COLUMNS = (
    "dt, tenant_id, event_count, purchase_count, click_count, purchase_rate"
)

VERSION_ORDER = """event_ts_ts DESC, event_type DESC NULLS LAST, payload_json DESC NULLS LAST,
    event_ts DESC"""
VERSION_RANK = (
    f"row_number() OVER (PARTITION BY dt, tenant_id, event_id ORDER BY {VERSION_ORDER})"
)

PURCHASE_COUNT = "count(*) FILTER (event_type = 'purchase')"
CLICK_COUNT = "count(*) FILTER (event_type = 'click')"
COUNTS = f"count(*) AS event_count, {PURCHASE_COUNT} AS purchase_count, {CLICK_COUNT} AS click_count"
FEATURES = f"{COUNTS}, {PURCHASE_COUNT} / count(*) AS purchase_rate"

# The decoded feed, with each record's parsed timestamp, event date and serialized payload.
FEED = f"""(
    SELECT * REPLACE (timezone('UTC', landed_at) AS landed_at), {EVENT_TIMESTAMP} AS event_ts_ts,
        event_ts_ts::DATE AS dt, to_json(payload)::VARCHAR AS payload_json
    FROM raw_events)"""

# DuckDB's json_valid also accepts NaN, Infinity and trailing commas, which are not valid JSON.
_IS_JSON = r"""json_valid(line) AND NOT regexp_matches(
    regexp_replace(line, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[}\]]')"""

# One row per record across all raw files; a malformed line yields a null record.
ALL_LINE_RECORDS = f"""(
    SELECT * EXCLUDE (doc, records), unnest(records) AS record,
        generate_subscripts(records, 1)::INT AS record_no
    FROM (
        SELECT *, CASE WHEN {_IS_JSON} THEN line::JSON END AS doc,
            CASE WHEN regexp_full_match(line, '[ \t\r\n]*') THEN []
                WHEN json_type(doc) = 'OBJECT' THEN [doc]
                WHEN json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
                    THEN json_extract(doc, '$[*]')
                ELSE [NULL] END AS records
        FROM raw_lines))"""
LINE_RECORDS = f"(FROM {ALL_LINE_RECORDS} WHERE {IS_DATA_FILE})"

# Landing zone records, with the same columns as the decoded feed.
LANDED = f"""(
    SELECT *, {EVENT_TIMESTAMP} AS event_ts_ts, event_ts_ts::DATE AS dt
    FROM (
        SELECT *, record ->> '$.tenant_id' AS tenant_id, record ->> '$.event_id' AS event_id,
            record ->> '$.event_ts' AS event_ts, record ->> '$.event_type' AS event_type,
            CASE WHEN json_type(record, '$.payload') = 'OBJECT'
                THEN to_json(json_extract(record, '$.payload')::MAP(VARCHAR, VARCHAR))::VARCHAR
                END AS payload_json
        FROM {LINE_RECORDS}))"""

# Curated events, with the common payload values extracted into columns.
EVENTS = """(
    SELECT * REPLACE (timezone('UTC', event_ts_ts) AS event_ts_ts),
        doc ->> '$.visitor' AS visitor, doc ->> '$.account' AS account, doc ->> '$.page' AS page,
        doc ->> '$.channel' AS channel, doc ->> '$.sku' AS sku, doc ->> '$.qty' AS qty,
        doc ->> '$.amount' AS amount, doc ->> '$."exp.variant"' AS variant
    FROM (SELECT *, CASE WHEN json_valid(payload_json) THEN payload_json::JSON END AS doc
        FROM curated_events))"""

# Curated events with a non-null tenant and visitor.
VISITS = f"(SELECT * FROM {EVENTS} WHERE tenant_id IS NOT NULL AND visitor IS NOT NULL)"


def between(date_range: Period) -> str:
    """Build a ``BETWEEN`` clause for a date range, to append to a date expression."""
    return f"BETWEEN '{date_range.first}' AND '{date_range.last}'"


def curated(records: str, predicate: str = "true") -> str:
    """Build a subquery that deduplicates the accepted records matching ``predicate``."""
    return f"""(SELECT {EVENT_COLUMNS} FROM {records} WHERE {IS_ACCEPTED} AND ({predicate})
        QUALIFY {VERSION_RANK} = 1)"""


def daily_features_sql(events: str, predicate: str = "true") -> str:
    """Build a subquery of daily tenant features for the events matching ``predicate``."""
    return f"(SELECT dt, tenant_id, {FEATURES} FROM {events} WHERE {predicate} GROUP BY dt, tenant_id)"


def same_partition_sql(left: str, right: str) -> str:
    """Build a join condition on date and tenant, with a null-safe tenant comparison."""
    return f"{left}.dt = {right}.dt AND {left}.tenant_id IS NOT DISTINCT FROM {right}.tenant_id"


def replaced(existing: str, incoming: str, columns: str = EVENT_COLUMNS) -> str:
    """Build a query simulating a dynamic partition overwrite of ``existing`` with ``incoming``."""
    return f"""WITH fresh AS {incoming}
        SELECT {columns} FROM fresh
        UNION ALL
        SELECT {columns} FROM {existing} s ANTI JOIN fresh f ON {same_partition_sql("s", "f")}"""
