"""Column expressions for date parts and scheduled times encoded as hhmm integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sortable yyyyMM integer, such as 201701."""
    return F.year(date) * 100 + F.month(date)


def day_number(date: Column | str) -> Column:
    """Return a sortable yyyyMMdd integer, such as 20170131."""
    return month_number(date) * 100 + F.dayofmonth(date)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}


def week_parts(date: Column | str) -> dict[str, Column]:
    """Return the ISO week number and day of week (Monday = 0, Sunday = 6)."""
    return {"week_of_year": F.weekofyear(date), "day_of_week": F.weekday(date)}


def calendar_labels(date: Column | str) -> dict[str, Column]:
    """Return the calendar year, month and day of year as strings without leading zeros."""
    parts = {
        "year_label": F.year(date),
        "month_label": F.month(date),
        "day_label": F.dayofyear(date),
    }
    return {name: part.cast("string") for name, part in parts.items()}


def is_clock_time(hhmm: Column) -> Column:
    """Check whether the value is a valid hhmm time. Both 0 and 2400 represent midnight."""
    return hhmm.between(0, 2400) & (hhmm % 100 < 60)


def clock_minutes(hhmm: Column) -> Column:
    """Return minutes since midnight (0 to 1440), or null for an invalid time."""
    return F.when(is_clock_time(hhmm), F.floor(hhmm / 100) * 60 + hhmm % 100).cast(
        "int"
    )


def clock_hour(hhmm: Column) -> Column:
    """Return the hour (0 to 23), or null for an invalid time."""
    return (F.floor(clock_minutes(hhmm) / 60) % 24).cast("int")


def clock_diff_minutes(start: Column, end: Column) -> Column:
    """Return the shortest signed difference between hhmm times (-720 to 719 minutes), wrapping at midnight."""
    half_day = MINUTES_PER_DAY // 2
    return (
        F.pmod(
            clock_minutes(end) - clock_minutes(start) + half_day, F.lit(MINUTES_PER_DAY)
        )
        - half_day
    )


def local_time(date: Column, hhmm: Column) -> Column:
    """Combine a date and hhmm time into a ``timestamp_ntz``. 2400 rolls over to the next day."""
    return date.cast("timestamp_ntz") + F.make_dt_interval(mins=clock_minutes(hhmm))
