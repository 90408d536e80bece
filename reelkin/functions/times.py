"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400
_DAYS_IN_400_YEARS = 146_097


def epoch_day(seconds: Column) -> Column:
    """Return the number of whole days since the Unix epoch."""
    return F.floor(seconds / DAY_SECONDS)


def utc_date(seconds: Column) -> Column:
    """Return the UTC date, or null if it is out of range for the date type."""
    return F.date_from_unix_date(epoch_day(seconds).try_cast("int"))


def utc_year(seconds: Column) -> Column:
    """Return the UTC year, using the 400-year Gregorian cycle to avoid overflow on extreme device timestamps."""
    day = epoch_day(seconds)
    year_in_cycle = F.year(
        F.date_from_unix_date(F.pmod(day, _DAYS_IN_400_YEARS).cast("int"))
    )
    return year_in_cycle + 400 * F.floor(day / _DAYS_IN_400_YEARS)


def is_timely(max_delay_days: int) -> Column:
    """Check that ``ts`` is between 0 and ``max_delay_days`` days before ``arrived_at``, inclusive."""
    arrival_micros = F.unix_micros("arrived_at")
    event_micros = F.try_multiply(F.col("ts"), F.lit(1_000_000))
    return event_micros.between(
        arrival_micros - max_delay_days * DAY_SECONDS * 1_000_000, arrival_micros
    )
