"""Schemas and key columns for the lake's tables.

Every read uses an explicit schema. Schema inference would require an extra pass over the data and
would parse the tenant IDs ``007`` and ``7`` as the same integer.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TEXT = StringType()
DAY = DateType()
INSTANT = TimestampType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
FLAG = BooleanType()

PARTITION_KEY = ["dt", "tenant_id"]
EVENT_KEY = [*PARTITION_KEY, "event_id"]
FOLDER_KEY = ["landing_dt", "landing_tenant"]
VISITOR_KEY = ["tenant_id", "visitor"]

# The five fields that producers send in each JSON record.
RAW_RECORD = schema_of(
    tenant_id=TEXT,
    event_id=TEXT,
    event_ts=TEXT,
    event_type=TEXT,
    payload=MapType(TEXT, TEXT),
)

# A decoded record with its landing folder (chosen by the producer) and arrival timestamp.
DELIVERED_RECORD = StructType(
    [*RAW_RECORD, *schema_of(landing_dt=DAY, landing_tenant=TEXT, landed_at=INSTANT)]
)

RAW_FILE = schema_of(
    file_id=LONG,
    landing_dt=DAY,
    landing_tenant=TEXT,
    file_name=TEXT,
    size_bytes=LONG,
    landed_at=INSTANT,
)

RAW_LINE = schema_of(
    file_id=LONG,
    line_no=LONG,
    landing_dt=DAY,
    landing_tenant=TEXT,
    file_name=TEXT,
    line=TEXT,
)

CURATED_EVENT = schema_of(
    dt=DAY,
    tenant_id=TEXT,
    event_id=TEXT,
    event_ts=TEXT,
    event_type=TEXT,
    event_ts_ts=INSTANT,
    payload_json=TEXT,
)

DAILY_FEATURES = schema_of(
    dt=DAY,
    tenant_id=TEXT,
    event_count=LONG,
    purchase_count=LONG,
    click_count=LONG,
    purchase_rate=DOUBLE,
)

JOB_RUN = schema_of(
    attempt_id=LONG,
    job=TEXT,
    run_date=DAY,
    tenant_id=TEXT,
    try_number=INT,
    state=TEXT,
    started_at=INSTANT,
    ended_at=INSTANT,
    rows_written=LONG,
)

ROSTER_ENTRY = schema_of(
    tenant_id=TEXT, scheduled=FLAG, zone_name=TEXT, retention_days=INT
)

ERASURE_REQUEST = schema_of(
    request_id=LONG, tenant_id=TEXT, visitor=TEXT, requested_at=INSTANT
)

VISITOR_LABEL = schema_of(tenant_id=TEXT, visitor=TEXT, automated=FLAG)

DATASETS = {
    "raw_files": RAW_FILE,
    "raw_lines": RAW_LINE,
    "raw_events": DELIVERED_RECORD,
    "curated_events": CURATED_EVENT,
    "daily_features": DAILY_FEATURES,
    "job_runs": JOB_RUN,
    "tenant_roster": ROSTER_ENTRY,
    "erasure_requests": ERASURE_REQUEST,
    "audit_events": CURATED_EVENT,
    "visitor_labels": VISITOR_LABEL,
}
