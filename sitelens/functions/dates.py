"""Working-day and calendar-day arithmetic.

Working days are Monday to Friday with no holidays. Instead of pairing every
date with a calendar table, each date maps to the number of weekdays before it
counted from a fixed Monday, so an inclusive count between two dates is one
subtraction that needs no join and no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 1970-01-05 was a Monday; unix_date counts days from 1970-01-01.
_MONDAY_EPOCH = 4


def _as_date(d: str | Column | dt.date) -> Column:
    if isinstance(d, Column):
        return F.to_date(d)
    if isinstance(d, (dt.date, dt.datetime)):
        return F.lit(d if not isinstance(d, dt.datetime) else d.date())
    return F.to_date(F.col(d))


def weekdays_before(d: str | Column | dt.date) -> Column:
    """Number of Monday-to-Friday dates before ``d`` since the epoch Monday."""
    m = F.unix_date(_as_date(d)) - _MONDAY_EPOCH
    weeks = F.floor(m / 7)
    return (weeks * 5 + F.least(F.pmod(m, F.lit(7)), F.lit(5))).cast("long")


def working_days(start: str | Column | dt.date, end: str | Column | dt.date) -> Column:
    """Monday-to-Friday dates from ``start`` to ``end``, both included.

    Time of day is ignored; 0 when ``start`` is after ``end``.
    """
    end_next = F.date_add(_as_date(end), 1)
    return F.greatest(weekdays_before(end_next) - weekdays_before(start), F.lit(0)).cast("int")


def calendar_days(start: str | Column | dt.date, end: str | Column | dt.date) -> Column:
    """Whole calendar days from ``start`` to ``end``; negative when start is later."""
    return F.datediff(_as_date(end), _as_date(start))


def worked_through(start: str | Column | dt.date, days: int | Column) -> Column:
    """First date up to which more than ``days`` working days have passed since ``start``.

    From then on ``working_days(start, date) > days``.
    """
    n = weekdays_before(start) + days
    return F.date_from_unix_date((F.floor(n / 5) * 7 + F.pmod(n, F.lit(5)) + _MONDAY_EPOCH).cast("int"))
