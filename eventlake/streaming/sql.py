"""Batch equivalents of this package's streaming queries, in DuckDB SQL."""

from eventlake.analytics.sql import SESSION_VISITS
from eventlake.functions.sql import (
    COUNTS,
    EVENTS,
    FEATURES,
    FEED,
    IS_ACCEPTED,
    IS_VALID,
    LANDED,
    VISITS,
    curated,
    daily_features_sql,
)

STREAM_INGEST = f"SELECT * FROM {curated(LANDED)}"

STREAM_DAILY_FEATURES = f"SELECT * FROM {daily_features_sql(curated(FEED))}"

STREAM_DROP_REDELIVERIES = f"""
SELECT DISTINCT dt, tenant_id, event_id, event_ts_ts, event_type, payload_json
FROM {FEED} WHERE {IS_ACCEPTED}
"""

STREAM_LATE_EVENT_ROUTING = f"""
SELECT
    CASE WHEN NOT {IS_VALID} THEN 'invalid' WHEN dt > landing_dt THEN 'early'
        WHEN dt < landing_dt THEN 'late' WHEN landed_at >= landing_dt + 1 THEN 'after_close'
        ELSE 'accepted' END AS route,
    landing_dt, nullif(tenant_id, '') AS tenant_id, count(*) AS record_count,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM {FEED} GROUP BY ALL
"""

STREAM_SILENCE_ALERTS = f"""
SELECT tenant_id, landed_at AS silent_from, landed_at + INTERVAL 1 HOUR AS alert_at,
    lead(landed_at) OVER (PARTITION BY tenant_id ORDER BY landed_at) AS resumed_at
FROM (SELECT DISTINCT tenant_id, landed_at FROM {FEED} WHERE tenant_id <> '')
QUALIFY coalesce(resumed_at, max(landed_at) OVER ()) > alert_at
"""

STREAM_SLIDING_FEATURES = f"""
SELECT tenant_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, {FEATURES}
FROM (
    SELECT tenant_id, event_type,
        time_bucket(INTERVAL 15 MINUTE, event_ts_ts) - to_minutes(unnest([0, 15, 30, 45]))
            AS window_start
    FROM {EVENTS})
GROUP BY ALL
"""

STREAM_SESSIONS = f"""
SELECT tenant_id, visitor, min(event_ts_ts) AS session_start, max(event_ts_ts) AS session_end,
    {COUNTS}
FROM {SESSION_VISITS} GROUP BY tenant_id, visitor, session_no
"""

STREAM_CLICK_PURCHASE_JOIN = f"""
SELECT tenant_id, visitor, p.dt AS purchase_dt, p.event_id AS purchase_event_id,
    p.event_ts_ts AS purchase_ts, c.dt AS click_dt, c.event_id AS click_event_id,
    c.event_ts_ts AS click_ts
FROM (FROM {VISITS} WHERE event_type = 'purchase') p
JOIN (FROM {VISITS} WHERE event_type = 'click') c USING (tenant_id, visitor)
WHERE c.event_ts_ts BETWEEN p.event_ts_ts - INTERVAL 30 MINUTE AND p.event_ts_ts
"""
