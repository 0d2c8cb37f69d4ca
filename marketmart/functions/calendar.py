"""Calendar and clock expressions over zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Lateness buckets of delivered orders, in report order.
ON_TIME = "On Time"
LATE_1_7 = "1–7 days late"
LATE_8_PLUS = "7+ days late"
LATENESS_BUCKETS = [ON_TIME, LATE_1_7, LATE_8_PLUS]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(ts: str | Column) -> Column:
    """First day of the month, as a date (no zone conversion)."""
    return F.trunc(F.to_date(_col(ts)), "month")


def date_key(ts: str | Column) -> Column:
    """yyyymmdd as a number."""
    ts = _col(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("bigint")


def time_key(ts: str | Column) -> Column:
    """hhmmss as a number."""
    ts = _col(ts)
    return (F.hour(ts) * 10000 + F.minute(ts) * 100 + F.second(ts)).cast("bigint")


def weekday(d: str | Column) -> Column:
    """0 for Monday to 6 for Sunday."""
    return F.weekday(_col(d))


def month_name(d: str | Column) -> Column:
    """Full English month name."""
    return F.date_format(_col(d), "MMMM")


def day_name(d: str | Column) -> Column:
    """Full English weekday name."""
    return F.date_format(_col(d), "EEEE")


def time_of_day(hour: str | Column) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, Night otherwise."""
    h = _col(hour)
    return (F.when((h >= 5) & (h < 12), "Morning")
            .when((h >= 12) & (h < 17), "Afternoon")
            .when((h >= 17) & (h < 21), "Evening")
            .otherwise("Night"))


def _micros(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def days_late(delivered: str | Column, estimated: str | Column) -> Column:
    """Delivered minus estimated in whole days, rounded down (1 h early is -1)."""
    diff = _micros(_col(estimated), _col(delivered))
    return F.floor(diff / F.lit(MICROS_PER_DAY)).cast("bigint")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed days with fractions, as double."""
    return _micros(_col(start), _col(end)) / F.lit(float(MICROS_PER_DAY))


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Elapsed hours with fractions, as double."""
    return _micros(_col(start), _col(end)) / F.lit(float(MICROS_PER_HOUR))


def lateness_bucket(days: str | Column, late_days: int = 7) -> Column:
    """'On Time' up to 0 days, '1-7 days late' (en dash) up to late_days, else '7+'."""
    d = _col(days)
    return (F.when(d <= 0, ON_TIME)
            .when(d <= late_days, LATE_1_7)
            .otherwise(LATE_8_PLUS))
