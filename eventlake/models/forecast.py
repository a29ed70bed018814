"""Hourly event volume forecasts per tenant."""

from calendar import SATURDAY
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    least,
    lit,
    median,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    weekday,
    when,
)

from eventlake.functions.time import SECONDS_PER_DAY, day_start, explode_days, utc_day
from eventlake.sources.scratch import materialize

_SECONDS_PER_HOUR = 3600
_PRIOR_EVENTS = 5
_TENANT_DAY_KEY = ["tenant_id", "day"]
_TENANT_HOUR_KEY = [*_TENANT_DAY_KEY, "hour"]


def forecast_hourly_volume(
    events: DataFrame, cutoff: date, days_ahead: int = 2
) -> DataFrame:
    """Forecast hourly event counts from ``cutoff`` for each tenant with history.

    The forecast is the tenant's typical volume for the weekday times the hour's typical share,
    both over its full history. ``actual_count`` and ``week_ago_count`` are for evaluation only.
    """
    second_of_day = pmod(unix_seconds("event_ts_ts"), lit(SECONDS_PER_DAY))
    hour = floor(second_of_day / _SECONDS_PER_HOUR).cast("int")
    hourly_counts = materialize(
        events.filter(col("tenant_id").isNotNull())
        .groupBy("tenant_id", utc_day("event_ts_ts").alias("day"), hour.alias("hour"))
        .count()
    )
    history = hourly_counts.filter(col("day") < cutoff)
    daily_volumes = _compute_daily_volumes(history, cutoff)

    daily_forecasts = _forecast_daily_volumes(daily_volumes, cutoff, days_ahead)
    forecast_hours = daily_forecasts.join(
        _compute_hourly_shares(history, daily_volumes), "tenant_id"
    )
    actuals = hourly_counts.toDF(*_TENANT_HOUR_KEY, "actual_count")
    week_ago = hourly_counts.withColumn("day", date_add("day", 7)).toDF(
        *_TENANT_HOUR_KEY, "week_ago_count"
    )
    midnight = unix_seconds(day_start("day"))
    hour_start = timestamp_seconds(midnight + col("hour") * _SECONDS_PER_HOUR)
    forecast = (col("volume") * col("share")).alias("forecast")
    return (
        forecast_hours.join(actuals, _TENANT_HOUR_KEY, "left")
        .join(week_ago, _TENANT_HOUR_KEY, "left")
        .select(
            "tenant_id",
            hour_start.alias("hour_start"),
            "actual_count",
            "week_ago_count",
            forecast,
        )
        .fillna(0)
    )


def _compute_daily_volumes(history: DataFrame, cutoff: date) -> DataFrame:
    """Compute each tenant's daily ``volume``, zero-filling gaps, and its median (``level``)."""
    first_day = F.min("day")
    tenant_ages = history.groupBy("tenant_id").agg(
        datediff(lit(cutoff), first_day).alias("age")
    )
    date_spine = tenant_ages.withColumn("age", explode(sequence(lit(1), "age"))).select(
        "tenant_id", date_sub(lit(cutoff), "age").alias("day")
    )
    volumes = history.groupBy(*_TENANT_DAY_KEY).agg(
        F.sum("count").cast("double").alias("volume")
    )
    median_volume = median("volume").over(Window.partitionBy("tenant_id"))
    return (
        date_spine.join(volumes, _TENANT_DAY_KEY, "left")
        .fillna(0)
        .withColumn("level", median_volume)
    )


def _forecast_daily_volumes(
    daily_volumes: DataFrame, cutoff: date, days_ahead: int
) -> DataFrame:
    """Forecast each day's volume as the median of the same weekday in past weeks.

    The median for the day type (weekend or working day) is included as an extra sample, making
    the forecast robust to a single spike or outage even with a short history.
    """
    past_weekday = weekday("day")
    target_weekday = weekday("target")
    day_type_volume = when(
        (past_weekday >= SATURDAY) == (target_weekday >= SATURDAY), col("volume")
    )
    baseline = coalesce(
        median(day_type_volume).over(Window.partitionBy("tenant_id", "target")), "level"
    )
    is_last_day = col("day") == cutoff - timedelta(days=1)
    samples = array(
        when(past_weekday == target_weekday, col("volume")),
        when(is_last_day, col("usual")),
    )
    return (
        daily_volumes.withColumn(
            "target", explode_days(cutoff, cutoff + timedelta(days=days_ahead - 1))
        )
        .withColumn("usual", baseline)
        .select("tenant_id", col("target").alias("day"), explode(samples).alias("vote"))
        .groupBy(*_TENANT_DAY_KEY)
        .agg(median("vote").alias("volume"))
    )


def _compute_hourly_shares(history: DataFrame, daily_volumes: DataFrame) -> DataFrame:
    """Compute each hour's share of a tenant's daily volume, capping each day at the median volume.

    Additive smoothing gives every hour a pseudocount, which avoids overfitting to the sparse data
    of small tenants.
    """
    scaled_count = col("count") * least(col("level") / col("volume"), lit(1))
    observed = history.join(daily_volumes, _TENANT_DAY_KEY).select(
        "tenant_id", "hour", scaled_count.alias("events")
    )
    all_hours = explode(sequence(lit(0), lit(23)))
    pseudocounts = (
        daily_volumes.select("tenant_id")
        .distinct()
        .select("*", all_hours, lit(_PRIOR_EVENTS))
    )
    smoothed = (
        observed.union(pseudocounts)
        .groupBy("tenant_id", "hour")
        .agg(F.sum("events").alias("events"))
    )
    share = col("events") / F.sum("events").over(Window.partitionBy("tenant_id"))
    return smoothed.select("tenant_id", "hour", share.alias("share"))
