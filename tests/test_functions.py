"""Example-based tests for column expressions."""

from datetime import datetime

from pyspark.sql.functions import col, explode, lit

from eventlake.functions.time import parse_event_time, utc_day
from tests.comparing import sorted_rows

NOON = datetime(2024, 3, 10, 12)

VALID_TIMESTAMPS = {
    "2024-03-10T12:00:00Z": NOON,
    " 2024-03-10 12:00:00\t": NOON,
    "2024-03-10T12:00": NOON,
    "2024-03-11T01:00:00+13:00": NOON,
    "2024-03-10T17:30:00+0530": NOON,
    "2024-03-10 07:00:00-05": NOON,
    "2024-03-10 12:00:00 UTC": NOON,
    "2024-03-10 13:00:00 Europe/Paris": NOON,
    "2024-03-10T12:00:00.123456789Z": NOON.replace(microsecond=123456),
    # This falls in a DST gap in the test session's time zone, which must not affect parsing.
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29": datetime(2024, 2, 29),
    "1969-12-31T23:59:59.5Z": datetime(1969, 12, 31, 23, 59, 59, 500000),
}

INVALID_TIMESTAMPS = [
    None,
    "",
    "now",
    "2024",
    "12:00:00",
    "2023-02-29",
    "2024-03-10T24:00:00Z",
    "2024-03-10T12:00:00+25:00",
    "2024-03-10 12:00:00 Nowhere",
    "2024-03-10 and more",
]


def test_parses_event_timestamps_and_derives_utc_dates(spark):
    input_df = spark.range(1).select(
        explode(lit([*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS])).alias("text")
    )
    parsed_df = input_df.withColumn("instant", parse_event_time(col("text")))
    rows = sorted_rows(parsed_df.withColumn("day", utc_day("instant")))
    assert {
        text: timestamp for text, timestamp, _ in rows
    } == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    assert all(day == (timestamp and timestamp.date()) for _, timestamp, day in rows)
