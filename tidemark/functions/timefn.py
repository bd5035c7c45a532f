"""Time conversions computed from epoch values.

Every function here works on epoch arithmetic and date values, so its result
does not depend on the session time zone: a month start is the UTC instant of
the first day of the month at midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_day(ms) -> Column:
    """Whole UTC days since 1970-01-01 (floor) of an epoch-millisecond value."""
    ms = _col(ms)
    return ((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("long")


def utc_date(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(epoch_day(ms).cast("int"))


def date_to_ts(d) -> Column:
    """Timestamp of UTC midnight starting a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * F.lit(86400))


def ts_to_date(ts) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_date(F.unix_millis(_col(ts)))


def month_start_date(ms) -> Column:
    """First day of the UTC calendar month of an epoch-millisecond value."""
    return F.trunc(utc_date(ms), "month")


def month_start(ms) -> Column:
    """UTC month start, as a timestamp, of an epoch-millisecond value."""
    return date_to_ts(month_start_date(ms))


def month_start_of_ts(ts) -> Column:
    """UTC month start of a timestamp."""
    return date_to_ts(F.trunc(ts_to_date(ts), "month"))


def month_index(ts) -> Column:
    """Months since 1970-01 of a month-start timestamp (consecutive integers)."""
    d = ts_to_date(ts)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1


def month_of_year(ts) -> Column:
    """Calendar month 1-12 of a timestamp, in UTC."""
    return F.month(ts_to_date(ts))


def round_to_day(ms) -> Column:
    """Nearest UTC day of an epoch-millisecond value, exact noon to the even day.

    Integer arithmetic only, so no floating-point rounding decides a tie.
    """
    ms = _col(ms)
    rem = F.pmod(ms, F.lit(MS_PER_DAY))
    day = ((ms - rem) / F.lit(MS_PER_DAY)).cast("long")
    half = F.lit(MS_PER_DAY // 2)
    rounded = (F.when(rem > half, day + 1)
               .when(rem < half, day)
               .otherwise(day + F.pmod(day, F.lit(2))))
    return F.date_from_unix_date(rounded.cast("int"))


def ms_to_ts(ms) -> Column:
    """Epoch milliseconds to a timestamp (millisecond precision)."""
    return F.timestamp_millis(_col(ms))


def ts_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 UTC to a timestamp."""
    return F.unix_seconds(_col(ts))


def format_minute(ms) -> Column:
    """UTC text 'yyyy-MM-dd HH:mm' of an epoch-millisecond value, seconds cut.

    Built from the UTC date and the minute of the day, so it is independent
    of the session time zone.
    """
    ms = _col(ms)
    minute_of_day = (F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(60_000)).cast("long")
    hour = (minute_of_day / 60).cast("long")
    minute = F.pmod(minute_of_day, F.lit(60))
    return F.format_string("%s %02d:%02d", F.date_format(utc_date(ms), "yyyy-MM-dd"), hour, minute)


def month_key(ms) -> Column:
    """Months since 1970-01 of an epoch-millisecond value (UTC); grows with time."""
    d = utc_date(ms)
    return (F.year(d) - 1970) * 12 + F.month(d) - 1
