"""DuckDB reference SQL defining the expected results of this package's queries."""

from eventlake.functions.sql import (
    EVENT_COLUMNS,
    EVENTS,
    FEATURE_COLUMNS,
    FEED,
    LANDED,
    curated,
    daily_features_sql,
    replaced,
)

_RECORD = """landing_dt, nullif(landing_tenant, '') AS landing_tenant,
    tenant_id, event_id, event_ts, event_type"""

RAW_JSON_SCAN = f"SELECT {_RECORD}, event_ts_ts, dt, payload_json FROM {LANDED}"

RAW_PARTITION_SCAN = f"SELECT {_RECORD}, payload_json FROM {LANDED}"

LAND_RAW_EVENTS = f"SELECT {_RECORD}, payload_json FROM {FEED}"

CURATED_DAY_SCAN = f"SELECT {EVENT_COLUMNS} FROM {EVENTS}"

CURATED_SINK = replaced(EVENTS, curated(FEED))

FEATURE_SINK = replaced(
    "daily_features", daily_features_sql("curated_events"), FEATURE_COLUMNS
)
