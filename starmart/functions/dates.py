"""Date conversions for the integer ``yyyyMMdd`` dates of the sales extract."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, col


def int_to_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` integer to date.

    NULL when the value is NULL, 0, its decimal text (minus sign included) is
    not eight characters long, or it is not a real calendar date. Decoded with
    integer arithmetic rather than a date-format parse: eight-character values
    that can be dates are exactly 10000101..99991231, and the nested conditions
    build a date only from a valid month and a day within that month.
    """
    v = col(c)
    year, month, day = (v / 10000).cast("int"), ((v / 100) % 100).cast("int"), v % 100
    first = F.make_date(year, month, F.lit(1))
    in_month = (day >= 1) & (day <= F.dayofmonth(F.last_day(first)))
    return F.when(v.between(10000101, 99991231) & month.between(1, 12),
                  F.when(in_month, F.date_add(first, day - 1)))


def date_to_int(c: ColumnOrName) -> Column:
    """Date to its ``yyyyMMdd`` integer; NULL stays NULL."""
    return (F.year(col(c)) * 10000 + F.month(col(c)) * 100 + F.dayofmonth(col(c))).cast("int")


def month_start(c: ColumnOrName) -> Column:
    return F.trunc(col(c), "month")


def int_date_out_of_range(c: ColumnOrName, low: int = 19000101, high: int = 20500101) -> Column:
    """Integer date that is non-positive, not eight digits, or outside ``[low, high]``.

    Only the range is checked, not the calendar: ``20230231`` passes.
    """
    return (col(c) <= 0) | (F.length(col(c).cast("string")) != 8) | (col(c) > high) | (col(c) < low)


def whole_years_between(birth: ColumnOrName, on: ColumnOrName) -> Column:
    """Completed years of age on a date; a birthday on that date counts."""
    b, d = col(birth), col(on)
    had_birthday = (F.month(d) > F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) >= F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(had_birthday, 0).otherwise(1)).cast("int")
