"""Calendar features for timezone-naive timestamps and dates, independent of session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, hour, trunc, weekday

# Hours of the morning and evening peaks, on any day of the week.
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
HOURS_PER_SLOT = 3
SATURDAY = 5
PERIODS = ("week", "month")


def is_weekend(time: Column) -> Column:
    """Return 1 on Saturday and Sunday, else 0."""
    return (weekday(time) >= SATURDAY).cast("int")


def is_rush_hour(time: Column) -> Column:
    """Return 1 during the morning and evening peaks, else 0."""
    return hour(time).isin(*RUSH_HOURS).cast("int")


def hour_slot(time: Column) -> Column:
    """Return the three-hour slot of the day, from 0 to 7."""
    return floor(hour(time) / HOURS_PER_SLOT).cast("int")


def period_start(time: Column, period: str) -> Column:
    """Truncate ``time`` to the first day of its ``"week"`` (Monday) or ``"month"``."""
    if period not in PERIODS:
        raise ValueError(f"period must be one of {PERIODS}, not {period!r}")
    return trunc(time.cast("date"), period)
