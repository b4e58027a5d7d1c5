"""Ages and elapsed times as Column expressions, computed in UTC.

Two notions of age occur in the analyses:

* calendar age: completed calendar years between two dates;
* day age: whole years of (elapsed days / 365.25), truncated toward zero, usually
  frozen at death and otherwise taken at the extract date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _d(x) -> Column:
    if isinstance(x, _dt.date):
        return F.lit(x)
    return _c(x)


def calendar_age(birth, at) -> Column:
    """Completed calendar years from ``birth`` to ``at`` (an integer)."""
    return F.timestamp_diff("YEAR", _d(birth).cast("timestamp"), _d(at).cast("timestamp")).cast("int")


def day_age(birth, end) -> Column:
    """Whole years of (days from ``birth`` to ``end``) / 365.25, truncated."""
    return (F.datediff(_d(end), _d(birth)) / F.lit(365.25)).cast("int")


def day_age_fraction(birth, end) -> Column:
    """(days from ``birth`` to ``end``) / 365.25, not truncated."""
    return F.datediff(_d(end).cast("date"), _d(birth)) / F.lit(365.25)


def age_frozen_at_death(birth="birthdate", death="deathdate", as_of: _dt.date | None = None) -> Column:
    """Day age at death for the dead, at ``as_of`` for the living."""
    from carelens.sources.tables import AS_OF

    end = F.coalesce(_c(death), F.lit(as_of or AS_OF))
    return day_age(birth, end)


def hours_between(start, stop) -> Column:
    """Fractional hours from ``start`` to ``stop``; negative when stop precedes start."""
    return (F.unix_micros(_c(stop)) - F.unix_micros(_c(start))) / F.lit(MICROS_PER_HOUR)


def days_between(start, stop) -> Column:
    """Fractional days (seconds / 86400) from ``start`` to ``stop``."""
    return (F.unix_micros(_c(stop)) - F.unix_micros(_c(start))) / F.lit(MICROS_PER_DAY)


def whole_days_between(start, stop) -> Column:
    """Whole elapsed days from ``start`` to ``stop``, rounded down."""
    return F.floor(days_between(start, stop)).cast("bigint")


def full_name(first="first", last="last") -> Column:
    """First name, a space, last name; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))
