"""DuckDB SQL equivalents of the queries in this package."""

from eventlake.functions.sql import (
    VERSION_ORDER,
    CLICK_COUNT,
    COUNTS,
    EVENT_COLUMNS,
    EVENTS,
    FEED,
    IS_ACCEPTED,
    IS_VALID,
    PURCHASE_COUNT,
    VERSION_RANK,
    curated,
    daily_features_sql,
)

_RECORD = "landing_dt, tenant_id, event_id, event_ts"

PARSE_EVENT_TIME = f"SELECT {_RECORD}, event_ts_ts FROM {FEED}"

DERIVE_EVENT_DATE = f"SELECT {_RECORD}, dt FROM {FEED}"

PAYLOAD_TO_JSON = f"SELECT {_RECORD}, payload_json FROM {FEED}"

CURATED_PROJECTION = f"SELECT {EVENT_COLUMNS} FROM {FEED}"

REQUIRED_FIELDS_FILTER = f"SELECT {_RECORD}, event_type FROM {FEED} WHERE {IS_VALID}"

RUN_DATE_FILTER = f"SELECT {_RECORD}, event_type FROM {FEED} WHERE dt = landing_dt"

REQUIRE_NON_EMPTY = f"SELECT {_RECORD}, event_type FROM raw_events"

RANK_EVENT_VERSIONS = f"""
SELECT {EVENT_COLUMNS}, {VERSION_RANK} AS version_rank,
    count(*) OVER (PARTITION BY dt, tenant_id, event_id) AS version_count
FROM {FEED} WHERE {IS_ACCEPTED}
"""

DEDUP_LATEST = f"SELECT * FROM {curated(FEED)}"

DEDUP_LATEST_ACROSS_DAYS = f"""
SELECT {EVENT_COLUMNS}, min(dt) OVER event AS first_dt, count(*) OVER event AS day_count
FROM {EVENTS}
WINDOW event AS (PARTITION BY tenant_id, event_id)
QUALIFY row_number() OVER (event ORDER BY {VERSION_ORDER}, dt DESC) = 1
"""

DAILY_EVENT_COUNT = (
    "SELECT dt, tenant_id, count(*) AS event_count FROM curated_events GROUP BY ALL"
)

DAILY_PURCHASE_COUNT = f"""
SELECT dt, tenant_id, {PURCHASE_COUNT} AS purchase_count FROM curated_events GROUP BY ALL
"""

DAILY_CLICK_COUNT = f"""
SELECT dt, tenant_id, {CLICK_COUNT} AS click_count FROM curated_events GROUP BY ALL
"""

PURCHASE_RATE = (
    f"SELECT * EXCLUDE (click_count) FROM {daily_features_sql('curated_events')}"
)

FEATURE_REPORT = f"""
SELECT *, row_number() OVER (ORDER BY dt, tenant_id NULLS FIRST) AS position
FROM (SELECT dt::VARCHAR AS dt, tenant_id, {COUNTS} FROM curated_events GROUP BY ALL)
ORDER BY position
"""

FEATURES_FROM_RAW = f"SELECT * FROM {daily_features_sql(curated(FEED))}"
