"""Calendar helpers: keys and attributes derived from a date, and month shifts.

The calendar dimension's attributes are pure functions of the date, so facts derive
them from ``purchase_date`` directly instead of joining the calendar table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.params import Period


def date_key(d: Column) -> Column:
    """Integer key yyyymmdd, e.g. 20170301."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def year_month(d: Column) -> Column:
    """Month label 'yyyy-MM'."""
    return F.date_format(d, "yyyy-MM")


# Calendar attributes available as grouping columns, each a function of the date.
_ATTRIBUTES = {
    "date": lambda d: d,
    "date_key": date_key,
    "year": lambda d: F.year(d),
    "month_number": lambda d: F.month(d),
    "month_name": lambda d: F.date_format(d, "MMMM"),
    "year_month": year_month,
    "quarter": lambda d: F.concat(F.lit("Q"), F.quarter(d).cast("string")),
    "day_of_week": lambda d: F.date_format(d, "EEEE"),
    "is_weekend": lambda d: F.dayofweek(d).isin(1, 7),
}

DATE_ATTRIBUTES = tuple(_ATTRIBUTES)


def date_attribute(name: str, d: Column) -> Column:
    """The calendar attribute ``name`` of date column ``d``."""
    try:
        return _ATTRIBUTES[name](d)
    except KeyError:
        raise ValueError(f"unknown calendar attribute {name!r}") from None


def lit_date(value: dt.date) -> Column:
    return F.lit(value).cast("date")


def in_period(d: Column, period: Period | None) -> Column:
    """Inclusive range test against literal bounds (pushed down to the scan)."""
    if period is None:
        return F.lit(True)
    return d.between(lit_date(period.start), lit_date(period.end))


def _add_months(value: dt.date, months: int) -> dt.date:
    """Calendar month shift with the day clipped to the month end (30 June - 1 = 30 May)."""
    total = value.year * 12 + value.month - 1 + months
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(value.day, last))


def shift_back(period: Period, months: int) -> Period:
    """Both bounds moved back by calendar months, day clipped to the month end."""
    return Period(_add_months(period.start, -months), _add_months(period.end, -months))


def is_month_end(d: Column) -> Column:
    return F.last_day(d) == d


def month_end_shift_targets(d: Column, months: int) -> Column:
    """The dates that selected date ``d`` maps to when the selection moves back ``months``.

    Each date moves back by calendar months with the day clipped; a month's last day
    also brings the rest of the target month, so a whole month maps to a whole month
    (31 March back one month covers 28 February; 30 June covers 30 and 31 May).
    """
    shifted = F.add_months(d, -months)
    end = F.when(is_month_end(d), F.last_day(shifted)).otherwise(shifted)
    return F.sequence(shifted, end)
