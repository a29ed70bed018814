"""Default dates and tenant for snapshot queries.

Jobs and reports take these values as arguments and do not rely on the defaults.
"""

from datetime import date
from typing import NamedTuple


class Period(NamedTuple):
    """A date range, inclusive at both ends."""

    first: date
    last: date


RUN_DATE = date(2026, 3, 6)
TODAY = date(2026, 3, 9)
TENANT = "orvexa"

LANDING_DAYS = Period(date(2026, 3, 1), date(2026, 3, 10))
CURATED_DAYS = Period(date(2026, 2, 16), date(2026, 3, 8))
EXPECTED_DAYS = Period(CURATED_DAYS.first, LANDING_DAYS.last)

INGEST_BACKFILL = Period(date(2026, 3, 1), date(2026, 3, 9))
FEATURE_BACKFILL = Period(date(2026, 2, 16), date(2026, 3, 7))

# Exclusive training cutoff date for each model.
PROPENSITY_CUTOFF = date(2026, 3, 2)
RECOMMENDATION_CUTOFF = date(2026, 3, 5)
FORECAST_CUTOFF = date(2026, 3, 7)
TYPE_INFERENCE_CUTOFF = date(2026, 3, 7)
