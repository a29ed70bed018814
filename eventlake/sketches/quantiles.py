"""Approximate percentiles of record arrival delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least, percentile_approx, unix_micros

from eventlake.operators.curate import filter_valid_records

PERCENTILES = (50, 95, 99)


def estimate_arrival_delays(records: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate event-to-arrival delay percentiles, in microseconds, per landing day and tenant.

    The min and max are exact. Percentiles have a relative rank error of at most ``1 / accuracy``.
    """
    delay = unix_micros("landed_at") - unix_micros("event_ts_ts")
    estimates = percentile_approx(delay, [p / 100 for p in PERCENTILES], accuracy)

    def clamp_percentile(index: int) -> Column:
        # The sketch stores doubles, so a centuries-long delay can round past the exact min or max.
        clamped = least(greatest(estimates[index], F.min(delay)), F.max(delay))
        return clamped.alias(f"p{PERCENTILES[index]}_us")

    return (
        filter_valid_records(records)
        .groupBy("landing_dt", "tenant_id")
        .agg(
            count("*").alias("record_count"),
            F.min(delay).alias("min_delay_us"),
            *map(clamp_percentile, range(len(PERCENTILES))),
            F.max(delay).alias("max_delay_us"),
        )
    )
