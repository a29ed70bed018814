"""DuckDB SQL reference implementations of the queries in this package."""

from eventlake.defaults import CURATED_DAYS, EXPECTED_DAYS, LANDING_DAYS, Period
from eventlake.functions.sql import (
    VERSION_ORDER,
    CLICK_COUNT,
    EVENTS,
    FEED,
    IS_ACCEPTED,
    IS_DATA_FILE,
    IS_VALID,
    LANDED,
    LINE_RECORDS,
    PURCHASE_COUNT,
    between,
    curated,
    daily_features_sql,
    same_partition_sql,
)


def _date_series_sql(period: Period) -> str:
    days = (
        f"generate_series(DATE '{period.first}', DATE '{period.last}', INTERVAL 1 DAY)"
    )
    return f"unnest({days})::DATE"


DISCOVER_TENANTS = f"""
SELECT landing_dt, landing_tenant, count(*) AS file_count,
    CASE scheduled WHEN true THEN 'scheduled' WHEN false THEN 'unscheduled' ELSE 'unknown' END
        AS roster_status
FROM raw_files LEFT JOIN tenant_roster ON tenant_id = landing_tenant
WHERE {IS_DATA_FILE} AND size_bytes > 0 AND landing_tenant <> ''
GROUP BY ALL
"""

LANDING_FILE_PROFILE = f"""
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY landing_dt), 0) AS day_share
FROM (
    SELECT landing_dt, landing_tenant,
        count(*) FILTER (is_data) AS data_files,
        count(*) FILTER (NOT is_data) AS ignored_files,
        count(*) FILTER (is_data AND size_bytes = 0) AS empty_files,
        count(*) FILTER (is_data AND timezone('UTC', landed_at) >= landing_dt + 1) AS late_files,
        coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS total_bytes,
        median(size_bytes) FILTER (is_data) AS median_bytes
    FROM (SELECT *, {IS_DATA_FILE} AS is_data FROM raw_files) GROUP BY ALL)
"""

QUARANTINE_REJECTED_RECORDS = f"""
SELECT file_id, line_no, record_no, landing_dt, landing_tenant,
    CASE WHEN record IS NULL THEN 'malformed'
        WHEN coalesce(tenant_id, '') = '' THEN 'missing_tenant'
        WHEN event_id IS NULL THEN 'missing_event_id'
        WHEN event_ts_ts IS NULL THEN 'unreadable_time'
        WHEN dt < landing_dt THEN 'late'
        WHEN dt > landing_dt THEN 'early' END AS reason,
    line
FROM {LANDED} WHERE reason IS NOT NULL
"""

EMPTY_INPUT_CHECK = f"""
WITH expected AS (
    SELECT {_date_series_sql(LANDING_DAYS)} AS landing_dt, tenant_id AS landing_tenant
    FROM tenant_roster WHERE scheduled),
files AS (
    SELECT landing_dt, landing_tenant, count(*) AS listed FROM raw_files WHERE {IS_DATA_FILE}
    GROUP BY ALL),
records AS (
    SELECT landing_dt, landing_tenant, count(*) AS found,
        count(*) FILTER ({IS_ACCEPTED} AND tenant_id = landing_tenant) AS usable
    FROM {LANDED} GROUP BY ALL)
SELECT landing_dt AS run_date, landing_tenant AS tenant_id, coalesce(listed, 0) AS file_count,
    coalesce(found, 0) AS record_count, coalesce(usable, 0) AS usable_count,
    CASE WHEN usable > 0 THEN 'ready' WHEN found > 0 THEN 'all_rejected'
        WHEN listed > 0 THEN 'empty' ELSE 'missing' END AS status
FROM expected
LEFT JOIN files USING (landing_dt, landing_tenant)
LEFT JOIN records USING (landing_dt, landing_tenant)
"""

RAW_SCHEMA_DRIFT = f"""
WITH fields AS (
    SELECT landing_dt, landing_tenant, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS kind
    FROM {LINE_RECORDS}),
census AS (
    SELECT landing_dt, field_name,
        CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
        count(*) AS record_count, count(DISTINCT landing_tenant) AS folder_count
    FROM fields GROUP BY ALL)
SELECT *,
    (field_name IN ('tenant_id', 'event_id', 'event_ts', 'event_type') AND json_type = 'string')
        OR (field_name = 'payload' AND json_type IN ('object', 'null')) AS expected,
    min(landing_dt) OVER (PARTITION BY field_name, json_type) AS first_seen_dt
FROM census
"""

REPEATED_FILE_UPLOADS = """
SELECT file_id, min(file_id) OVER same AS original_file_id, len(content) AS line_count,
    count(*) OVER same AS upload_count
FROM (SELECT file_id, list(line ORDER BY line_no) AS content FROM raw_lines GROUP BY file_id)
WINDOW same AS (PARTITION BY content)
QUALIFY file_id > original_file_id
"""

INGEST_RECONCILIATION = f"""
SELECT landing_dt, tenant AS tenant_id, read_count, invalid_count, off_day_count,
    read_count - invalid_count - off_day_count - kept_count AS superseded_count, kept_count,
    (invalid_count + off_day_count) / read_count AS loss_rate
FROM (
    SELECT landing_dt, nullif(tenant_id, '') AS tenant, count(*) AS read_count,
        count(*) FILTER (NOT {IS_VALID}) AS invalid_count,
        count(*) FILTER ({IS_VALID} AND dt <> landing_dt) AS off_day_count,
        count(DISTINCT event_id) FILTER ({IS_ACCEPTED}) AS kept_count
    FROM {FEED} GROUP BY ALL)
"""

MISFILED_TENANT_REPORT = f"""
SELECT dt, landing_tenant, tenant_id, count(*) AS record_count,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (in_own_folder = 0) AS missed_event_count
FROM (
    SELECT *, count(*) FILTER (landing_tenant = tenant_id)
        OVER (PARTITION BY dt, tenant_id, event_id) AS in_own_folder
    FROM {FEED} WHERE {IS_ACCEPTED})
WHERE landing_tenant IS DISTINCT FROM tenant_id
GROUP BY ALL
"""

OFF_DAY_EVENT_REPORT = f"""
SELECT tenant_id, (landing_dt - dt)::INT AS lag_days, count(*) AS record_count,
    count(DISTINCT (dt, event_id)) AS event_count,
    count(DISTINCT (dt, event_id)) FILTER (on_own_day = 0) AS lost_event_count
FROM (
    SELECT *, count(*) FILTER (landing_dt = dt)
        OVER (PARTITION BY dt, tenant_id, event_id) AS on_own_day
    FROM {FEED} WHERE {IS_VALID})
WHERE landing_dt <> dt
GROUP BY ALL
"""

DUPLICATE_VERSION_REPORT = f"""
WITH versions AS (
    SELECT dt, tenant_id, event_id, count(*) AS records, rank() OVER (
        PARTITION BY dt, tenant_id, event_id
        ORDER BY event_ts_ts DESC, event_type DESC NULLS LAST) AS place
    FROM {FEED} WHERE {IS_ACCEPTED}
    GROUP BY dt, tenant_id, event_id, event_ts_ts, event_type, payload_json),
per_event AS (
    SELECT dt, tenant_id, sum(records) AS records, count(*) AS distinct_versions,
        count(*) FILTER (place = 1) AS tied
    FROM versions GROUP BY dt, tenant_id, event_id)
SELECT dt, tenant_id, sum(records)::BIGINT AS record_count, count(*) AS event_count,
    count(*) FILTER (records > 1 AND distinct_versions = 1) AS redelivered_count,
    count(*) FILTER (distinct_versions > 1) AS revised_count,
    count(*) FILTER (tied > 1) AS ambiguous_count, max(records)::BIGINT AS max_records
FROM per_event GROUP BY ALL
"""

FEATURE_COMPLETENESS_BY_WAIT = f"""
WITH candidates AS (
    SELECT *, landed_at < dt + 1 + to_hours(wait_hours) AS seen
    FROM (SELECT *, unnest([0, 1, 3, 6, 12, 24, 48]) AS wait_hours
        FROM {FEED} WHERE {IS_ACCEPTED})),
winners AS (
    SELECT dt, tenant_id, wait_hours, seen, CASE WHEN seen THEN event_type END AS seen_type
    FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY dt, tenant_id, event_id, wait_hours ORDER BY seen DESC, {VERSION_ORDER}) = 1)
SELECT dt, tenant_id, wait_hours, count(*) FILTER (seen) AS event_count,
    {PURCHASE_COUNT} AS purchase_count, {CLICK_COUNT} AS click_count, count(*) AS final_event_count,
    event_count / final_event_count AS completeness
FROM (SELECT *, seen_type AS event_type FROM winners) GROUP BY dt, tenant_id, wait_hours
"""

PAYLOAD_KEY_PROFILE = """
SELECT tenant_id, event_type, payload_key, count(*) AS record_count,
    count(*) - count(value) AS null_count, count(*) / any_value(sent) AS coverage,
    max(length(value))::INT AS max_length, min(landing_dt) AS first_dt, max(landing_dt) AS last_dt
FROM (
    SELECT *, unnest(map_keys(payload)) AS payload_key, unnest(map_values(payload)) AS value
    FROM (SELECT *, count(*) OVER (PARTITION BY tenant_id, event_type) AS sent FROM raw_events))
GROUP BY tenant_id, event_type, payload_key
"""

REINGEST_DIFF = f"""
WITH n AS {curated(FEED)}, o AS (SELECT * FROM {EVENTS} SEMI JOIN n USING (dt, tenant_id))
SELECT dt, tenant_id, event_id,
    CASE WHEN o.event_ts IS NULL THEN 'added' WHEN n.event_ts IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.event_ts AS old_event_ts, n.event_ts AS new_event_ts,
    o.event_type AS old_event_type, n.event_type AS new_event_type,
    o.payload_json AS old_payload_json, n.payload_json AS new_payload_json
FROM o FULL JOIN n USING (dt, tenant_id, event_id)
WHERE o.event_ts IS DISTINCT FROM n.event_ts OR o.event_ts_ts IS DISTINCT FROM n.event_ts_ts
    OR o.event_type IS DISTINCT FROM n.event_type OR o.payload_json IS DISTINCT FROM n.payload_json
"""

FEATURE_RECONCILIATION = f"""
SELECT coalesce(c.dt, s.dt) AS dt, coalesce(c.tenant_id, s.tenant_id) AS tenant_id,
    coalesce(c.event_count, 0) AS event_count, coalesce(c.purchase_count, 0) AS purchase_count,
    coalesce(c.click_count, 0) AS click_count, s.event_count AS stored_event_count,
    s.purchase_count AS stored_purchase_count, s.click_count AS stored_click_count,
    CASE WHEN s.dt IS NULL THEN 'missing' WHEN c.dt IS NULL THEN 'orphan'
        WHEN c.event_count = s.event_count AND c.purchase_count = s.purchase_count
            AND c.click_count = s.click_count THEN 'ok'
        ELSE 'stale' END AS status
FROM {daily_features_sql("curated_events")} c FULL JOIN daily_features s ON {same_partition_sql("c", "s")}
WHERE coalesce(c.dt, s.dt) >= '{CURATED_DAYS.first}'
"""

MISSING_PARTITION_RANGES = f"""
WITH expected AS (
    SELECT tenant_id, {_date_series_sql(EXPECTED_DAYS)} AS dt FROM tenant_roster WHERE scheduled),
days AS (
    SELECT *, EXISTS (FROM curated_events c WHERE {same_partition_sql("c", "e")}) AS present,
        (SELECT count(*) FROM raw_files WHERE landing_dt = e.dt AND landing_tenant = e.tenant_id
            AND size_bytes > 0 AND {IS_DATA_FILE}) AS files
    FROM expected e)
SELECT tenant_id, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS day_count,
    sum(files)::BIGINT AS file_count, count(*) FILTER (files > 0) AS recoverable_days
FROM (SELECT *, count(*) FILTER (present) OVER (PARTITION BY tenant_id ORDER BY dt) AS run
    FROM days)
WHERE NOT present GROUP BY tenant_id, run
"""

VOLUME_ANOMALIES = f"""
WITH calendar AS (
    SELECT tenant_id, {_date_series_sql(CURATED_DAYS)} AS dt
    FROM (SELECT DISTINCT tenant_id FROM curated_events WHERE tenant_id IS NOT NULL
        AND dt {between(CURATED_DAYS)})),
counts AS (
    SELECT dt, tenant_id, count(event_id) AS event_count
    FROM calendar LEFT JOIN curated_events USING (dt, tenant_id) GROUP BY ALL),
centred AS (
    SELECT *, (median(event_count) OVER (PARTITION BY tenant_id))::BIGINT AS median_count
    FROM counts),
spread AS (
    SELECT *, (median(abs(event_count - median_count)) OVER (PARTITION BY tenant_id))::BIGINT
        AS deviation
    FROM centred)
SELECT *, (event_count - median_count) / greatest(deviation, 1) AS score,
    CASE WHEN score > 5 THEN 'surge' WHEN score < -5 THEN 'drop' ELSE 'normal' END AS verdict
FROM spread
"""

EVENT_TYPE_DRIFT = """
WITH counts AS (
    SELECT d.dt, d.tenant_id, e.event_type, count(*) FILTER (e.dt = d.dt) AS event_count,
        count(*) FILTER (e.dt < d.dt) AS baseline_count
    FROM (SELECT DISTINCT dt, tenant_id FROM curated_events) d
    JOIN curated_events e
        ON e.tenant_id IS NOT DISTINCT FROM d.tenant_id AND e.dt BETWEEN d.dt - 7 AND d.dt
    GROUP BY ALL)
SELECT *, event_count / sum(event_count) OVER tenant_day AS share,
    baseline_count / nullif(sum(baseline_count) OVER tenant_day, 0) AS baseline_share,
    CASE WHEN baseline_share IS NULL THEN 'no_baseline' WHEN baseline_count = 0 THEN 'new'
        WHEN event_count = 0 THEN 'vanished' ELSE 'present' END AS status
FROM counts WINDOW tenant_day AS (PARTITION BY dt, tenant_id)
"""

INGEST_LATENCY = f"""
WITH picked AS (
    SELECT *, ((
        SELECT epoch_us(first(ended_at ORDER BY started_at, ended_at)) FROM job_runs
        WHERE job = 'ingest' AND state = 'success' AND ended_at IS NOT NULL
            AND run_date = landing_dt AND tenant_id = landing_tenant AND started_at >= landed_at
        ) - epoch_us(landed_at)) / 1e6 AS wait
    FROM raw_files WHERE {IS_DATA_FILE} AND landing_tenant <> '')
SELECT landing_dt, landing_tenant, count(*) AS file_count,
    count(*) FILTER (wait IS NULL) AS waiting_files,
    coalesce(sum(size_bytes) FILTER (wait IS NULL), 0)::BIGINT AS waiting_bytes,
    timezone('UTC', min(landed_at) FILTER (wait IS NULL)) AS waiting_since,
    avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM picked GROUP BY ALL
"""

ERASED_VISITOR_EXPOSURE = f"""
SELECT file_id, landing_dt, landing_tenant, file_name, count(*) AS record_count,
    count(DISTINCT (tenant_id, visitor)) AS visitor_count
FROM (SELECT *, payload_json ->> '$.visitor' AS visitor FROM {LANDED})
SEMI JOIN erasure_requests USING (tenant_id, visitor)
GROUP BY ALL
"""

PARTITION_CHECKSUMS = """
WITH framed AS (
    SELECT dt, tenant_id, [
        coalesce(strlen(v) || ':' || v, '-')
        FOR v IN [event_id, event_ts, event_type, payload_json, epoch_us(event_ts_ts)::VARCHAR]
        ] AS parts
    FROM curated_events)
SELECT dt, tenant_id, count(*) AS row_count,
    (sum(('0x' || md5(array_to_string(parts, ''))[:15])::BIGINT) % (1::BIGINT << 60))::BIGINT
        AS checksum
FROM framed GROUP BY ALL
"""
