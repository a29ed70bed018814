"""DuckDB SQL equivalents of this package's queries."""

from eventlake.defaults import (
    FEATURE_BACKFILL,
    INGEST_BACKFILL,
    LANDING_DAYS,
    RUN_DATE,
    TENANT,
    TODAY,
)
from eventlake.functions.sql import (
    ALL_LINE_RECORDS,
    EVENT_COLUMNS,
    EVENTS,
    FEATURE_COLUMNS,
    FEATURES,
    FEED,
    IS_DATA_FILE,
    IS_VALID,
    LANDED,
    LINE_RECORDS,
    VERSION_RANK,
    between,
    curated,
    daily_features_sql,
    replaced,
    same_partition_sql,
)


def _ingest_sql(predicate: str) -> str:
    return replaced(EVENTS, curated(LANDED, predicate))


def _build_features_sql(events: str, predicate: str) -> str:
    return replaced(
        "daily_features", daily_features_sql(events, predicate), FEATURE_COLUMNS
    )


def _tenant_folder_predicate(folders_query: str) -> str:
    return f"""tenant_id = landing_tenant AND EXISTS (
        FROM ({folders_query}) r WHERE r.run_date = landing_dt AND r.tenant_id = landing_tenant)"""


def _merge_sql(records: str, predicate: str) -> str:
    return f"""SELECT * FROM (
            SELECT {EVENT_COLUMNS} FROM {EVENTS}
            UNION ALL
            SELECT {EVENT_COLUMNS} FROM {records} WHERE {IS_VALID} AND {predicate})
        QUALIFY {VERSION_RANK} = 1"""


def _changed_features_sql(merge_query: str) -> str:
    return f"""WITH compared AS (
            SELECT m.*, s.dt IS NULL AS inserted, s.dt IS NOT NULL AND (
                m.event_ts <> s.event_ts OR m.event_ts_ts <> s.event_ts_ts
                OR m.event_type IS DISTINCT FROM s.event_type
                OR m.payload_json IS DISTINCT FROM s.payload_json) AS updated
            FROM ({merge_query}) m
            LEFT JOIN {EVENTS} s ON {same_partition_sql("m", "s")} AND m.event_id = s.event_id)
        SELECT dt, tenant_id, {FEATURES},
            count(*) FILTER (inserted) AS inserted_count, count(*) FILTER (updated) AS updated_count
        FROM compared GROUP BY dt, tenant_id HAVING inserted_count + updated_count > 0"""


_SCHEDULED = "(SELECT tenant_id FROM tenant_roster WHERE scheduled)"

_UNFINISHED = """
SELECT run_date, tenant_id FROM job_runs WHERE job = 'ingest'
QUALIFY attempt_id = max(attempt_id) OVER (PARTITION BY run_date, tenant_id)
    AND state IS DISTINCT FROM 'success'
"""

_STALE = f"""
SELECT run_date, tenant_id
FROM (SELECT run_date, tenant_id, max(started_at) AS started_at FROM job_runs
    WHERE job = 'ingest' AND state = 'success' GROUP BY ALL) j
SEMI JOIN raw_files f ON f.landing_dt = j.run_date AND f.landing_tenant = j.tenant_id
    AND {IS_DATA_FILE} AND f.landed_at > j.started_at
"""

INGEST_DAY = _ingest_sql(f"landing_dt = '{RUN_DATE}'")

INGEST_TENANT_DAY = _ingest_sql(
    f"landing_dt = '{RUN_DATE}' AND landing_tenant = '{TENANT}' AND tenant_id = '{TENANT}'"
)

INGEST_TENANTS = _ingest_sql(
    f"landing_dt = '{RUN_DATE}' AND landing_tenant IN {_SCHEDULED} AND tenant_id IN {_SCHEDULED}"
)

BACKFILL_RANGE = _ingest_sql(f"landing_dt {between(INGEST_BACKFILL)}")

RESUME_FAILED_RUNS = _ingest_sql(_tenant_folder_predicate(_UNFINISHED))

REINGEST_STALE_PARTITIONS = (
    f"SELECT * FROM {curated(LANDED, _tenant_folder_predicate(_STALE))}"
)

BUILD_FEATURES_DAY = _build_features_sql("curated_events", f"dt = '{RUN_DATE}'")

BACKFILL_FEATURES = _build_features_sql(
    "curated_events", f"dt {between(FEATURE_BACKFILL)}"
)

DAILY_RUN = _build_features_sql(f"({INGEST_DAY})", f"dt = '{RUN_DATE}'")

CATCH_UP = f"""
WITH pending AS (
    SELECT DISTINCT landing_dt AS pending_dt FROM {LINE_RECORDS} r
    ANTI JOIN curated_events c ON c.dt = r.landing_dt AND c.tenant_id = r.landing_tenant
    WHERE landing_tenant <> ''
        AND landing_dt {between(LANDING_DAYS)}),
ingested AS ({_ingest_sql("landing_dt IN (FROM pending)")}),
unbuilt AS (
    SELECT DISTINCT dt FROM ingested i ANTI JOIN daily_features f ON {same_partition_sql("i", "f")}
    WHERE dt {between(LANDING_DAYS)})
SELECT *, dt IN (FROM pending) AS reingested
FROM {daily_features_sql("ingested", "dt IN (FROM pending UNION FROM unbuilt)")}
"""

UPSERT_LATE_EVENTS = _merge_sql(FEED, "landing_dt - dt BETWEEN 0 AND 7")

REFRESH_CHANGED_FEATURES = _changed_features_sql(UPSERT_LATE_EVENTS)

RESCUE_LATE_EVENTS = _changed_features_sql(
    _merge_sql(
        LANDED,
        f"landing_dt - dt BETWEEN 1 AND 7 AND landing_dt {between(LANDING_DAYS)}",
    )
)

REPAIR_MISDATED_EVENTS = f"""
SELECT {EVENT_COLUMNS} FROM (SELECT * REPLACE (event_ts_ts::DATE AS dt) FROM {EVENTS})
QUALIFY {VERSION_RANK} = 1
"""

APPLY_RETENTION = f"""
SELECT dt, tenant_id, (DATE '{TODAY}' - dt)::INT AS age_days,
    coalesce(retention_days >= 0 AND age_days > retention_days, false) AS expired,
    rows_before, CASE WHEN expired THEN 0 ELSE rows_before END AS rows_after
FROM (SELECT dt, tenant_id, count(*) AS rows_before FROM curated_events GROUP BY ALL)
LEFT JOIN tenant_roster USING (tenant_id)
"""

ERASE_VISITORS = f"""
SELECT {EVENT_COLUMNS} FROM {EVENTS} ANTI JOIN erasure_requests USING (tenant_id, visitor)
"""

# Matches a JSON object verbatim, up to four levels deep. A JSON function would re-serialize it.
_JSON_OBJECT_PATTERN = r'(?:[^{}"]|"(?:\\.|[^"\\])*"|\{' * 4 + r"\})*" * 4

ERASE_FROM_LANDING_ZONE = rf"""
WITH matched AS (
    SELECT file_id, line_no, list(record_no ORDER BY record_no) FILTER (NOT erased) AS kept
    FROM (
        SELECT *, EXISTS (FROM erasure_requests e WHERE e.tenant_id = (record ->> '$.tenant_id')
            AND e.visitor = (record ->> '$.payload.visitor')) AS erased
        FROM {ALL_LINE_RECORDS})
    GROUP BY ALL HAVING bool_or(erased))
SELECT landing_dt, nullif(l.landing_tenant, '') AS landing_tenant, file_name,
    row_number() OVER (PARTITION BY landing_dt, nullif(l.landing_tenant, ''), file_name
        ORDER BY file_id, l.line_no) AS line_no,
    coalesce('[' || array_to_string(
        list_select(regexp_extract_all(line, '\{{{_JSON_OBJECT_PATTERN}\}}'), kept), ',') || ']', line) AS line
FROM raw_lines l LEFT JOIN matched m USING (file_id, line_no)
WHERE m.file_id IS NULL OR kept IS NOT NULL
"""

_SCHEDULED_FOLDERS = f"""
SELECT DATE '{RUN_DATE}' AS run_date, tenant_id FROM tenant_roster
WHERE scheduled AND tenant_id <> ''
"""

RECORD_DAILY_RUNS = f"""
WITH written AS {curated(LANDED, _tenant_folder_predicate(_SCHEDULED_FOLDERS))},
built AS (
    SELECT tenant_id FROM written
    UNION SELECT tenant_id FROM curated_events WHERE dt = '{RUN_DATE}'),
attempts AS (
    SELECT job, run_date, tenant_id, state, NULL::BIGINT AS rows, attempt_id AS place FROM job_runs
    UNION ALL
    SELECT 'ingest', run_date, tenant_id,
        if(EXISTS (FROM {LINE_RECORDS}
            WHERE landing_dt = run_date AND landing_tenant = f.tenant_id), 'success', 'failed'),
        (SELECT count(*) FROM written w WHERE w.tenant_id = f.tenant_id), NULL
    FROM ({_SCHEDULED_FOLDERS}) f
    UNION ALL
    SELECT 'features', DATE '{RUN_DATE}', NULL,
        if(count(*) > 0, 'success', 'failed'), count(*), NULL
    FROM built)
SELECT job, run_date, tenant_id, count(*) AS attempt_count,
    last(state ORDER BY place NULLS LAST) AS last_state,
    last(rows ORDER BY place NULLS LAST) AS rows_written
FROM attempts GROUP BY ALL
"""

_MERGED_BEFORE_TODAY = _merge_sql(
    FEED, f"landing_dt - dt BETWEEN 0 AND 7 AND landing_dt < '{TODAY}'"
)
_AFTER_ALL_JOBS = replaced(
    f"({_MERGED_BEFORE_TODAY})", curated(LANDED, f"landing_dt = '{TODAY}'")
)

OVERLAPPING_JOBS = _build_features_sql(f"({_AFTER_ALL_JOBS})", "true")
