"""Time columns of the logs.

The source systems log times as zone-less text ``yyyy-MM-dd HH:mm:ss``.  Only
text of exactly that shape that names a real instant is a time; date-only,
minute-only, slash-separated and impossible values become null.  Everything
stays ``timestamp_ntz`` so no result depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_log_time(col: str | Column) -> Column:
    """True when the text has the exact log-time shape (not yet validated)."""
    return _c(col).rlike(LOG_TIME_PATTERN)


def parse_log_time(col: str | Column) -> Column:
    """Exact ``yyyy-MM-dd HH:mm:ss`` text as ``timestamp_ntz``; else null."""
    c = _c(col)
    return F.when(is_log_time(c), c.try_cast("timestamp_ntz"))


def day_of(ts: str | Column) -> Column:
    """Calendar day of a time."""
    return F.to_date(_c(ts))


def day_start(ts: str | Column) -> Column:
    """Midnight of the time's day, as ``timestamp_ntz``."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def hour_start(ts: str | Column) -> Column:
    """The time truncated to its clock hour, as ``timestamp_ntz``."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def minute_start(ts: str | Column) -> Column:
    """The time truncated to its clock minute, as ``timestamp_ntz``."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.minute(t), F.lit(0))


def truncate_time(ts: str | Column, unit: str) -> Column:
    """Calendar bucket of a time: ``day``, ``hour`` or ``minute``."""
    if unit == "day":
        return day_start(ts)
    if unit == "hour":
        return hour_start(ts)
    if unit == "minute":
        return minute_start(ts)
    raise ValueError(f"unknown time unit {unit!r}")


def in_period(ts: str | Column, start: _dt.date, end: _dt.date) -> Column:
    """True when the time falls on a day from ``start`` through ``end``."""
    return day_of(ts).between(F.lit(start), F.lit(end))


def school_term(ts: str | Column) -> Column:
    """School term of a time, e.g. ``2016-2017-01``.

    September to January belong to the autumn term ``Y-(Y+1)-01`` of the
    autumn year Y; February to August to the spring term ``(Y-1)-Y-02``.
    """
    t = _c(ts)
    year, month = F.year(t), F.month(t)
    autumn_year = F.when(month >= 9, year).when(month == 1, year - 1)
    spring_year = year
    return F.when(
        autumn_year.isNotNull(),
        F.format_string("%d-%d-01", autumn_year, autumn_year + 1),
    ).otherwise(F.format_string("%d-%d-02", spring_year - 1, spring_year))
