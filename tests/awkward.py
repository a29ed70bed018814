"""Generate a small synthetic snapshot in which nearly every row is an edge case.

Values are sampled from short lists, so ties, duplicates, nulls and boundary values are common.
The data is skewed toward one tenant, one event id and one visitor.
"""

import json
import random
from datetime import date, datetime, time, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from eventlake.defaults import RUN_DATE, TENANT
from eventlake.schemas import DATASETS

Rows = list[dict]

TENANTS = [TENANT] * 5 + ["007", "7", "a:b/c", "x+y z%41", "{é,[*]}", " Ω='\"#?\\ "]
LANDING_DAYS = [RUN_DATE + timedelta(days=offset) for offset in (-5, -1, 0, 0, 0, 1, 4)]
CURATED_DAYS = [
    RUN_DATE + timedelta(days=offset) for offset in (-18, -8, -7, -1, 0, 0, 1)
]

EVENT_IDS = ["ev-unset"] * 8 + ["", " ", "e1", "E1", "é", "é", "\U0001f600", "～", "9"]
TYPES = ["view", "click", "purchase"] * 4 + [
    None,
    "",
    "Purchase",
    "click ",
    "other",
    "购买",
]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2026-02-30",
    "2026-03-06T25:00:00Z",
    "1772791200000",
]

# Minutes after midnight that fall on or next to session and time bucket boundaries.
MINUTES = [0, 0, 1, 4, 5, 29, 30, 31, 60, 61, 90, 720, 1409, 1410, 1439]

PAYLOAD_VALUES = {
    "visitor": ["v-shared"] * 4 + ["v1", "v2", "V2", "", "same", None],
    "account": ["a1", "a2", "same", "", None, None, None, None],
    "page": ["/", "/", "/a", "/A", "/a/", "/\U0001f600", "/～", "", None],
    "channel": ["mail", "Mail", "direct", "", None],
    "sku": ["k1", "K1", "k2", "k3", "k4", "k5", "k6", "k7", "", None],
    "qty": ["1", "007", "1234567890", " 2", "2\n", "٣", None],
    "amount": [
        "12.50",
        "-3",
        "-0.00",
        "12,50",
        "1e3",
        "1.234",
        "999999999999.99",
        "",
        None,
    ],
    "exp.variant": ["A", None],
    "Page": ['quote " slash \\ tab \t break \n\r separator  '],
}

MALFORMED_LINES = [
    "{broken",
    '{"tenant_id":"7","event_id":"cut","event_ts":"2026-03-06","payload":{"page":"/',
    '{"tenant_id":"7","event_id":"cut","event_ts":"2026-03-06","payload":{}',
    '[{"tenant_id":"7","event_id":"mixed","event_ts":"2026-03-06"},3]',
    '[{"tenant_id":"7","event_id":"cut","event_ts":"2026-03-06"},',
    '{"tenant_id":"7","event_id":NaN,"event_ts":"2026-03-06"}',
    "[1,2]",
    "[[]]",
    '"text"',
    "null",
    "12",
    "true",
    "<html>, with a comma",
]
BLANK_LINES = ["", "  ", "\t", "[]", " [ ] "]
OTHER_LINES = [*BLANK_LINES, "{}", "[{},{}]", '{"Tenant_ID":"7","a.b":[1],"":null}']


def tables(seed: int) -> dict[str, Rows]:
    """Generate rows for every snapshot table, keyed by table name."""
    rng = random.Random(seed)
    files, lines = _make_landed_files(rng)
    return {
        "raw_files": files,
        "raw_lines": lines,
        "raw_events": _make_feed(rng),
        "curated_events": _make_curated_events(rng),
        "daily_features": _make_daily_features(rng),
        "tenant_roster": _make_roster(),
        "job_runs": _make_job_runs(rng),
        "erasure_requests": _make_erasure_requests(),
    }


def write_snapshot(folder: Path, rows_by_table: dict[str, Rows]) -> str:
    """Write tables as a Parquet snapshot. Omitted tables are written empty."""
    for name, schema in DATASETS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(schema)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def compact_json(value: object) -> str | None:
    """Serialize a payload to the compact JSON used in storage, passing None through."""
    return (
        None
        if value is None
        else json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    )


def _random_timestamp(rng: random.Random, day: date) -> datetime:
    offset = timedelta(
        minutes=rng.choice(MINUTES), microseconds=rng.choice([0, 0, 0, 1])
    )
    return datetime.combine(day, time(), timezone.utc) + offset


def _random_timestamp_string(rng: random.Random, timestamp: datetime) -> str:
    naive_ts = timestamp.replace(tzinfo=None)
    local_ts = timestamp.astimezone(
        timezone(timedelta(minutes=rng.choice([-300, 330])))
    )
    variants = [
        f"{naive_ts.isoformat()}Z",
        f" {naive_ts.isoformat()}Z ",
        str(naive_ts),
        local_ts.isoformat(),
    ]
    return rng.choice(variants + [str(naive_ts.date())] * (naive_ts.time() == time()))


def _random_payload(rng: random.Random) -> dict | None:
    size = rng.choice([0, 3, *[len(PAYLOAD_VALUES)] * 6])
    payload = {
        key: rng.choice(PAYLOAD_VALUES[key])
        for key in rng.sample([*PAYLOAD_VALUES], size)
    }
    return None if rng.random() < 0.1 else payload


def _random_record(rng: random.Random, day: date, landing_tenant: str | None) -> dict:
    event_day = day - timedelta(days=rng.choice([0] * 12 + [-1, 1, 7, 8]))
    valid_ts = _random_timestamp_string(rng, _random_timestamp(rng, event_day))
    return {
        "tenant_id": (
            landing_tenant if rng.random() < 0.8 else rng.choice([*TENANTS, "", None])
        ),
        "event_id": rng.choice([*EVENT_IDS, None]),
        "event_ts": (
            valid_ts if rng.random() < 0.9 else rng.choice(UNPARSEABLE_TIMESTAMPS)
        ),
        "event_type": rng.choice(TYPES),
        "payload": _random_payload(rng),
    }


def _random_arrival(rng: random.Random) -> dict:
    day = rng.choice(LANDING_DAYS)
    return {
        "landing_dt": day,
        "landing_tenant": rng.choice([*TENANTS, "", None]),
        "landed_at": _random_timestamp(
            rng, day + timedelta(days=rng.choice([0, 0, 0, 1, 3]))
        ),
    }


def _make_feed(rng: random.Random) -> Rows:
    arrivals = [_random_arrival(rng) for _ in range(900)]
    rows = [
        a | _random_record(rng, a["landing_dt"], a["landing_tenant"]) for a in arrivals
    ]
    updated_rows = [
        row | {"payload": _random_payload(rng)} for row in rng.sample(rows, 150)
    ]
    return rows + updated_rows + rng.choices(rows, k=150)


def _random_line(rng: random.Random, day: date, landing_tenant: str | None) -> str:
    record = _random_record(rng, day, landing_tenant)
    mistyped_fields = rng.choice(
        [
            {"event_id": 9},
            {"event_type": True, "extra": 1.5},
            {"payload": "text"},
            {"payload": ["x"]},
            {"payload": {"qty": 2, "gift": False, "screen": {"w": 1}}},
        ]
    )
    value = rng.choice(
        [record] * 6
        + [record | mistyped_fields, [record, _random_record(rng, day, landing_tenant)]]
    )
    text = json.dumps(value, ensure_ascii=rng.random() < 0.5, separators=(",", ":"))
    return text if rng.random() < 0.8 else rng.choice(MALFORMED_LINES + OTHER_LINES)


def _make_landed_files(rng: random.Random) -> tuple[Rows, Rows]:
    files = []
    lines = []
    contents = [["a", "b"], ["b", "a"]]
    for file_id in rng.sample(range(1000), 120):
        name = rng.choice(["part.json"] * 8 + ["part.JSON", "part.json.tmp"])
        file = _random_arrival(rng) | {"file_id": file_id, "file_name": name}
        partition = file["landing_dt"], file["landing_tenant"]
        new_lines = [
            _random_line(rng, *partition) for _ in range(rng.choice([0, 1, 8, 25]))
        ]
        contents.append(new_lines if rng.random() < 0.8 else rng.choice(contents[:12]))
        files.append(file | {"size_bytes": sum(len(text) + 1 for text in contents[-1])})
        line_numbers = sorted(rng.sample(range(1, 400_000), len(contents[-1])))
        lines += [
            file | {"line_no": n, "line": text}
            for n, text in zip(line_numbers, contents[-1])
        ]
    rng.shuffle(lines)
    return files, lines


def _make_curated_events(rng: random.Random) -> Rows:
    rows_by_key = {}
    for _ in range(900):
        day = rng.choice(CURATED_DAYS)
        timestamp = _random_timestamp(
            rng, day + timedelta(days=rng.choice([0] * 20 + [-1, 1]))
        )
        event_id = rng.choice([rng.choice(EVENT_IDS), f"e{rng.randrange(200)}"])
        tenant = rng.choice([*TENANTS, None])
        payloads = [compact_json(_random_payload(rng))] * 30 + [
            "[1]",
            "null",
            '{"visitor":"v1"',
            "",
        ]
        rows_by_key[day, tenant, event_id] = {
            "dt": day,
            "tenant_id": tenant,
            "event_id": event_id,
            "event_ts": _random_timestamp_string(rng, timestamp),
            "event_type": rng.choice(TYPES),
            "event_ts_ts": timestamp,
            "payload_json": rng.choice(payloads),
        }
    return list(rows_by_key.values())


def _make_daily_features(rng: random.Random) -> Rows:
    older_days = [RUN_DATE - timedelta(days=offset) for offset in (28, 27, 14, 13)]
    days = sorted({*older_days, *CURATED_DAYS})
    keys = [(day, tenant) for day in days for tenant in [*dict.fromkeys(TENANTS), None]]
    feature_values = [(0, 0, 0, 0.0), (4, 1, 2, 0.25), (10, 5, 0, 0.5)]
    columns = DATASETS["daily_features"].names
    return [
        dict(zip(columns, key + rng.choice(feature_values)))
        for key in keys
        if rng.random() < 0.7
    ]


def _make_roster() -> Rows:
    rows = [
        (TENANT, True, "America/Los_Angeles", 10),
        ("007", True, "Asia/Kathmandu", 0),
        ("7", False, "+02:00", -1),
        ("x+y z%41", True, "europe/paris", None),
        ("{é,[*]}", True, None, 3),
        ("silent", True, "", 1),
    ]
    return [dict(zip(DATASETS["tenant_roster"].names, row)) for row in rows]


def _make_job_runs(rng: random.Random) -> Rows:
    def make_attempt(attempt_id: int) -> dict:
        day = rng.choice(LANDING_DAYS)
        started_at = rng.choice(
            [_random_timestamp(rng, day + timedelta(days=1))] * 6 + [None]
        )
        job = rng.choice(["ingest"] * 5 + ["features"])
        return {
            "attempt_id": attempt_id,
            "job": job,
            "run_date": day,
            "tenant_id": (
                rng.choice([*TENANTS, "silent", "", None]) if job == "ingest" else None
            ),
            "try_number": rng.randint(1, 4),
            "state": rng.choice(
                ["success"] * 4 + ["Success", "failed", "running", None]
            ),
            "started_at": started_at,
            "ended_at": started_at
            and started_at + timedelta(minutes=rng.choice([1, 30])),
        }

    return [make_attempt(attempt_id) for attempt_id in rng.sample(range(1000), 90)]


def _make_erasure_requests() -> Rows:
    visitor_keys = [
        (TENANT, "v-shared"),
        (TENANT, "v-shared"),
        (TENANT, None),
        ("7", ""),
        ("gone", "v1"),
    ]
    requested_at = datetime.combine(RUN_DATE, time(), timezone.utc)
    return [
        {
            "request_id": request_id,
            "tenant_id": tenant,
            "visitor": visitor,
            "requested_at": requested_at,
        }
        for request_id, (tenant, visitor) in enumerate(visitor_keys)
    ]
