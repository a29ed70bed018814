"""Event time parsing and UTC date arithmetic, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    date_add,
    date_from_unix_date,
    explode,
    floor,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

SECONDS_PER_DAY = 86_400
HOUR = timedelta(hours=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d(?:\.\d+)?"
_ZONED_PATTERN = _SECOND_PATTERN + r" ?[A-Z+-]\S*"


def parse_event_time(text: Column) -> Column:
    """Parse an ISO 8601 string as a timestamp, or return null if it is invalid.

    Accepts a date, optionally followed by a time. A time with seconds may include an offset or zone
    name; the default is UTC. Spark's built-in cast is more lenient: it resolves a bare ``10:00:00``
    against the current date, which would make reruns nondeterministic.
    """

    def matches_format(pattern: str) -> Column:
        return text.rlike(rf"^\s*{pattern}\s*$")

    trimmed = btrim(text, lit(" \t\n\v\f\r"))
    normalized = (
        when(matches_format(_ZONED_PATTERN), text)
        .when(matches_format(_SECOND_PATTERN), concat(trimmed, lit("Z")))
        .when(matches_format(_MINUTE_PATTERN), concat(trimmed, lit(":00Z")))
        .when(matches_format(_DATE_PATTERN), concat(trimmed, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def day_start(day: Column | str) -> Column:
    """Return midnight UTC at the start of a day."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def day_end(day: Column | str) -> Column:
    """Return the exclusive end of a day: midnight UTC at the start of the next day."""
    return day_start(date_add(day, 1))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration, unaffected by daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + _to_microseconds(duration))


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its epoch-aligned interval."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(_to_microseconds(interval))))


def explode_days(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(lit(day_range(start_date, end_date)))


def explode_periods(date_col: str, grains: list[str]) -> Column:
    """Generate one (grain, period_start) row per grain for the period containing the date.

    Supported grains are ``day``, ``week`` (starting Monday), ``month`` and ``total`` (null start).
    """
    period_starts = {
        "day": col(date_col),
        "week": trunc(date_col, "week"),
        "month": trunc(date_col, "month"),
        "total": lit(None).cast("date"),
    }
    periods = [
        struct(lit(g).alias("grain"), period_starts[g].alias("period_start"))
        for g in grains
    ]
    return inline(array(*periods))


def day_range(start_date: date, end_date: date) -> list[date]:
    """Return the dates from ``start_date`` to ``end_date``, inclusive."""
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)
