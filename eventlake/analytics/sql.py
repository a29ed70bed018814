"""Reference implementations of this package's queries in DuckDB SQL."""

from eventlake.functions.sql import (
    CLICK_COUNT,
    EVENTS,
    FEATURE_COLUMNS,
    FEATURES,
    IS_AMOUNT,
    PURCHASE_COUNT,
    VISITS,
    daily_features_sql,
    replaced,
)

_IN_ORDER = "PARTITION BY tenant_id, visitor ORDER BY event_ts_ts, event_id, dt"
_NEXT_IN_TIME = (
    f"lead(event_ts_ts) OVER ({_IN_ORDER}) <= event_ts_ts + INTERVAL 30 MINUTE"
)

_MOVES = f"""(
    SELECT tenant_id, visitor, page AS from_page, lead(page) OVER ({_IN_ORDER}) AS to_page
    FROM {VISITS} WHERE page IS NOT NULL
    QUALIFY to_page <> from_page AND {_NEXT_IN_TIME})"""

HOURLY_FEATURES = f"""
SELECT *, (sum(event_count) OVER (PARTITION BY tenant_id, hour_start::DATE ORDER BY hour_start))
    ::BIGINT AS day_event_count
FROM (SELECT tenant_id, date_trunc('hour', event_ts_ts) AS hour_start, {FEATURES}
    FROM {EVENTS} GROUP BY ALL)
"""

FEATURE_ROLLUPS = f"""
WITH periods AS (
    SELECT *, CASE WHEN grain <> 'total' THEN date_trunc(grain, dt)::DATE END AS period_start
    FROM (SELECT *, unnest(['week', 'month', 'total']) AS grain FROM curated_events))
SELECT grain, period_start, false AS all_tenants, tenant_id, {FEATURES} FROM periods GROUP BY ALL
UNION ALL
SELECT grain, period_start, true, NULL, {FEATURES} FROM periods GROUP BY grain, period_start
"""

ROLLING_FEATURES = f"""
SELECT dt, tenant_id, event_count,
    (sum(event_count) OVER last_7)::BIGINT AS events_7d,
    (sum(event_count) OVER last_28)::BIGINT AS events_28d,
    sum(purchase_count) OVER last_7 / nullif(events_7d, 0) AS purchase_rate_7d,
    sum(purchase_count) OVER last_28 / nullif(events_28d, 0) AS purchase_rate_28d,
    events_7d / nullif(sum(event_count) OVER week_before, 0) AS week_growth
FROM ({replaced("daily_features", daily_features_sql("curated_events"), FEATURE_COLUMNS)})
WINDOW last_7 AS (PARTITION BY tenant_id ORDER BY dt RANGE INTERVAL 6 DAY PRECEDING),
    last_28 AS (PARTITION BY tenant_id ORDER BY dt RANGE INTERVAL 27 DAY PRECEDING),
    week_before AS (PARTITION BY tenant_id ORDER BY dt
        RANGE BETWEEN INTERVAL 13 DAY PRECEDING AND INTERVAL 7 DAY PRECEDING)
"""

LOCAL_DAY_FEATURES = f"""
WITH zones AS (
    SELECT tenant_id, zone_name AS zone FROM tenant_roster
    WHERE zone_name IN (SELECT name FROM pg_timezone_names()))
SELECT tenant_id, timezone(coalesce(zone, 'UTC'), event_ts_ts)::DATE AS local_dt,
    coalesce(zone, 'UTC') AS zone_name, {FEATURES}
FROM curated_events LEFT JOIN zones USING (tenant_id) GROUP BY ALL
"""

ENRICH_EVENTS_WITH_FEATURES = """
SELECT e.dt, e.tenant_id, event_id, event_type, f.dt AS feature_dt,
    (e.dt - f.dt)::INT AS feature_age_days, event_count, purchase_count, click_count, purchase_rate
FROM curated_events e ASOF LEFT JOIN daily_features f ON e.tenant_id = f.tenant_id AND e.dt > f.dt
"""

FLATTEN_PAYLOAD = f"""
SELECT dt, tenant_id, event_id, event_type, event_ts_ts, visitor, account, page, channel, sku,
    variant, CASE WHEN good_qty THEN qty::INT END AS qty,
    CASE WHEN good_amount THEN amount::DECIMAL(14, 2) END AS amount,
    good_qty IS FALSE OR good_amount IS FALSE AS bad_number
FROM (SELECT *, regexp_full_match(qty, '[0-9]{{1,9}}') AS good_qty, {IS_AMOUNT} AS good_amount
    FROM {EVENTS})
"""

TOP_PAGES = f"""
SELECT dt, tenant_id,
    (row_number() OVER (tenant_day ORDER BY click_count DESC, view_count DESC, page))::INT
        AS page_rank,
    page, click_count, view_count, visitor_count,
    click_count / nullif(sum(click_count) OVER tenant_day, 0) AS click_share
FROM (
    SELECT dt, tenant_id, page, {CLICK_COUNT} AS click_count, count(*) - {CLICK_COUNT} AS view_count,
        count(DISTINCT visitor) AS visitor_count
    FROM {EVENTS} WHERE event_type IN ('click', 'view') AND page IS NOT NULL GROUP BY ALL)
WINDOW tenant_day AS (PARTITION BY dt, tenant_id)
QUALIFY page_rank <= 10
"""

SKU_REVENUE = f"""
SELECT dt, tenant_id, sku, count(*) AS purchase_count, count(DISTINCT visitor) AS buyer_count,
    coalesce(sum(paid), 0)::DECIMAL(24, 2) AS revenue, count(*) FILTER (paid < 0) AS refund_count,
    count(*) - count(paid) AS unpriced_count
FROM (SELECT *, CASE WHEN {IS_AMOUNT} THEN amount::DECIMAL(14, 2) END AS paid FROM {EVENTS})
WHERE event_type = 'purchase' GROUP BY ALL
"""

ACTIVE_VISITORS = f"""
WITH seen AS (SELECT *, min(dt) OVER (PARTITION BY tenant_id, visitor) AS first_dt FROM {VISITS})
SELECT d.dt, d.tenant_id, count(DISTINCT visitor) FILTER (s.dt = d.dt) AS daily_visitors,
    count(DISTINCT visitor) AS weekly_visitors,
    count(DISTINCT visitor) FILTER (first_dt = d.dt) AS new_visitors,
    count(DISTINCT visitor) FILTER (s.dt = d.dt AND event_type = 'purchase') AS buyers
FROM (SELECT DISTINCT dt, tenant_id FROM seen) d
JOIN seen s ON s.tenant_id = d.tenant_id AND s.dt BETWEEN d.dt - 6 AND d.dt
GROUP BY ALL
"""

VISITOR_FEATURES = f"""
SELECT tenant_id, visitor, {FEATURES}, count(DISTINCT dt) AS active_days,
    min(event_ts_ts) AS first_seen, max(event_ts_ts) AS last_seen,
    max(event_ts_ts) FILTER (event_type = 'purchase') AS last_purchase,
    first(channel ORDER BY uses DESC, channel) FILTER (channel IS NOT NULL) AS top_channel
FROM (SELECT *, count(*) OVER (PARTITION BY tenant_id, visitor, channel) AS uses FROM {VISITS})
GROUP BY tenant_id, visitor
"""

RETENTION_COHORTS = f"""
WITH seen AS (SELECT *, min(dt) OVER (PARTITION BY tenant_id, visitor) AS cohort_dt FROM {VISITS}),
sizes AS (
    SELECT tenant_id, cohort_dt, count(DISTINCT visitor) AS cohort_size FROM seen GROUP BY ALL)
SELECT tenant_id, cohort_dt, (dt - cohort_dt)::INT AS day_offset,
    count(DISTINCT visitor) AS active_count, cohort_size,
    active_count / cohort_size AS retention_rate
FROM seen JOIN sizes USING (tenant_id, cohort_dt)
GROUP BY tenant_id, cohort_dt, day_offset, cohort_size
"""

STITCH_IDENTITIES = f"""
WITH RECURSIVE logins AS (SELECT DISTINCT tenant_id, visitor, account FROM {VISITS}),
neighbours AS (
    SELECT DISTINCT tenant_id, a.visitor AS reached, b.visitor AS onward
    FROM logins a JOIN logins b USING (tenant_id, account)),
reach AS (
    SELECT tenant_id, visitor, visitor AS reached FROM logins
    UNION
    SELECT tenant_id, visitor, onward FROM reach JOIN neighbours USING (tenant_id, reached)),
named AS (SELECT tenant_id, visitor, min(reached) AS person_id FROM reach GROUP BY ALL),
sizes AS (
    SELECT tenant_id, person_id, count(DISTINCT visitor) AS visitor_count,
        count(DISTINCT account) AS account_count
    FROM named JOIN logins USING (tenant_id, visitor) GROUP BY ALL)
SELECT tenant_id, visitor, person_id, visitor_count, account_count
FROM named JOIN sizes USING (tenant_id, person_id)
"""

# Subquery that assigns a session number to each visit.
SESSION_VISITS = f"""(
    SELECT *, count(*) FILTER (continues IS NOT TRUE) OVER ({_IN_ORDER}) AS session_no
    FROM (
        SELECT *,
            event_ts_ts <= lag(event_ts_ts) OVER ({_IN_ORDER}) + INTERVAL 30 MINUTE AS continues
        FROM {VISITS}))"""

SESSIONIZE_EVENTS = f"""
SELECT tenant_id, visitor, session_no, min(event_ts_ts) AS session_start,
    max(event_ts_ts) AS session_end, count(*) AS event_count, {PURCHASE_COUNT} AS purchase_count,
    first(page ORDER BY event_ts_ts, event_id, dt) FILTER (page IS NOT NULL) AS entry_page,
    last(page ORDER BY event_ts_ts, event_id, dt) FILTER (page IS NOT NULL) AS exit_page
FROM {SESSION_VISITS} GROUP BY ALL
"""

CONVERSION_FUNNEL = f"""
WITH steps AS (SELECT tenant_id, visitor, event_type, event_ts_ts AS ts FROM {VISITS})
SELECT v.tenant_id, count(DISTINCT v.visitor) AS visitors,
    count(DISTINCT v.visitor) FILTER (v.event_type = 'view') AS viewed,
    count(DISTINCT c.visitor) AS clicked, count(DISTINCT p.visitor) AS purchased,
    purchased / nullif(viewed, 0) AS conversion_rate
FROM steps v
LEFT JOIN (FROM steps WHERE event_type = 'click') c
    ON c.tenant_id = v.tenant_id AND c.visitor = v.visitor AND v.event_type = 'view'
    AND c.ts > v.ts AND c.ts <= v.ts + INTERVAL 24 HOUR
LEFT JOIN (FROM steps WHERE event_type = 'purchase') p
    ON p.tenant_id = c.tenant_id AND p.visitor = c.visitor
    AND p.ts > c.ts AND p.ts <= v.ts + INTERVAL 24 HOUR
GROUP BY v.tenant_id
"""

PURCHASE_ATTRIBUTION = f"""
SELECT p.dt, p.tenant_id, p.event_id, p.event_ts_ts AS purchase_ts, p.visitor,
    c.event_id AS click_event_id, c.event_ts_ts AS click_ts, c.page AS click_page,
    c.channel AS click_channel
FROM (FROM {EVENTS} WHERE event_type = 'purchase') p
LEFT JOIN (FROM {EVENTS} WHERE event_type = 'click') c
    ON c.tenant_id = p.tenant_id AND c.visitor = p.visitor
    AND c.event_ts_ts BETWEEN p.event_ts_ts - INTERVAL 168 HOUR AND p.event_ts_ts
QUALIFY row_number() OVER (
    PARTITION BY p.dt, p.tenant_id, p.event_id
    ORDER BY c.event_ts_ts DESC, c.event_id DESC, c.dt DESC) = 1
"""

PAGE_TRANSITIONS = f"""
SELECT *, move_count / sum(move_count) OVER (PARTITION BY tenant_id, from_page) AS probability
FROM (SELECT tenant_id, from_page, to_page, count(*) AS move_count,
    count(DISTINCT visitor) AS visitor_count FROM {_MOVES} GROUP BY ALL)
"""

PAGE_CONVERSION_CHANCE = f"""
WITH RECURSIVE outcomes AS (
    SELECT tenant_id, page, coalesce({_NEXT_IN_TIME}, false) AS continues,
        lead(event_type) OVER ({_IN_ORDER}) IS NOT DISTINCT FROM 'purchase' AS buys,
        lead(page) OVER ({_IN_ORDER}) AS to_page
    FROM {VISITS} WHERE event_type = 'purchase' OR page IS NOT NULL
    QUALIFY event_type IS DISTINCT FROM 'purchase'),
chances AS (
    SELECT DISTINCT 0 AS step, tenant_id, page, 0::BIGINT AS row_count, 0::DOUBLE AS chance
    FROM outcomes
    UNION ALL
    SELECT own.step + 1, o.tenant_id, o.page, count(*),
        avg(CASE WHEN NOT continues THEN 0 WHEN buys THEN 1 ELSE onward.chance END)
    FROM outcomes o
    JOIN chances own ON own.tenant_id = o.tenant_id AND own.page = o.page AND own.step < 10
    LEFT JOIN chances onward ON onward.tenant_id = o.tenant_id AND onward.page = o.to_page
    GROUP BY ALL)
SELECT tenant_id, page, max(row_count) AS row_count,
    max(chance) FILTER (step = 1) AS direct_chance,
    max(chance) FILTER (step = 10) AS conversion_chance
FROM chances GROUP BY ALL
"""
