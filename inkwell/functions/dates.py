"""Date arguments, calendar periods and birthday matching as Spark columns.

Periods are always half-open date ranges on the raw column, never
``year(d) = y``: a range reaches the Parquet scan as a pushed filter (and
prunes partitions), a function of the column does not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def to_date_value(value: DateLike) -> dt.date:
    """Parse a date argument on the driver.

    Accepts ``datetime.date`` and text such as ``'2014-8-11'`` or
    ``'2014-08-11'``: month and day may lack their leading zeros.
    """
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    year, month, day = (int(part) for part in str(value).strip().split("-"))
    return dt.date(year, month, day)


def date_lit(value: DateLike) -> Column:
    return F.lit(to_date_value(value))


def to_year(value: int | str) -> int:
    """A year argument, also when it is given as text such as ``'2014'``."""
    return int(str(value).strip())


def period_bounds(year: int | str, month: int | str | None = None) -> tuple[dt.date, dt.date]:
    """First day of the period and first day after it."""
    y = to_year(year)
    if month is None:
        return dt.date(y, 1, 1), dt.date(y + 1, 1, 1)
    m = int(month)
    start = dt.date(y, m, 1)
    end = dt.date(y + 1, 1, 1) if m == 12 else dt.date(y, m + 1, 1)
    return start, end


def in_period(col: str | Column, year: int | str, month: int | str | None = None) -> Column:
    """``col`` lies in the calendar year, or in one month of it."""
    c = F.col(col) if isinstance(col, str) else col
    start, end = period_bounds(year, month)
    return (c >= F.lit(start)) & (c < F.lit(end))


def on_or_after(col: str | Column, day: DateLike) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c >= date_lit(day)


def month_start(col: str | Column) -> Column:
    """First day of the month of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def hour_start(col: str | Column) -> Column:
    """Start of the hour of a timestamp without time zone, kept without zone."""
    c = F.col(col) if isinstance(col, str) else col
    # date_trunc would go through the session's time zone and its clock changes.
    past = F.make_dt_interval(F.lit(0), F.lit(0), F.minute(c), F.date_part(F.lit("SECOND"), c))
    return (c - past).cast("timestamp_ntz")


def birth_matches(col: str | Column, day: DateLike, match: str = "date") -> Column:
    """Birth date test: ``match="date"`` compares the whole date, year included;
    ``match="anniversary"`` compares month and day only, so 29 February
    matches only 29 February. NULL never matches."""
    c = F.col(col) if isinstance(col, str) else col
    d = to_date_value(day)
    if match == "date":
        return c == F.lit(d)
    if match == "anniversary":
        return (F.month(c) == F.lit(d.month)) & (F.dayofmonth(c) == F.lit(d.day))
    raise ValueError(f"match must be 'date' or 'anniversary', not {match!r}")
