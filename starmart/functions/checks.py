"""Data-quality predicates. Each flags a row when true; a NULL result flags nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .amounts import sales_inconsistent
from .dates import int_date_out_of_range
from .text import ColumnOrName, col, is_padded

# Earliest plausible birth date.
EARLIEST_BIRTHDATE = dt.date(1924, 1, 1)


def null_key(c: ColumnOrName) -> Column:
    return col(c).isNull()


def untrimmed(c: ColumnOrName) -> Column:
    """Leading or trailing spaces, compared exactly (trailing spaces count)."""
    return is_padded(c)


def bad_cost(c: ColumnOrName) -> Column:
    """Negative or missing cost; zero passes."""
    return (col(c) < 0) | col(c).isNull()


def starts_after_end(start: ColumnOrName, end: ColumnOrName) -> Column:
    return col(start) > col(end)


def bad_int_date(c: ColumnOrName) -> Column:
    return int_date_out_of_range(c)


def order_after_ship_or_due(order: ColumnOrName, ship: ColumnOrName, due: ColumnOrName) -> Column:
    return (col(order) > col(ship)) | (col(order) > col(due))


def birthdate_out_of_range(c: ColumnOrName, as_of: dt.datetime) -> Column:
    """Born before 1924 or after the run's ``as_of``."""
    return (col(c) < F.lit(EARLIEST_BIRTHDATE)) | (col(c) > F.lit(as_of).cast("timestamp_ntz"))


__all__ = [
    "bad_cost", "bad_int_date", "birthdate_out_of_range", "null_key", "order_after_ship_or_due",
    "sales_inconsistent", "starts_after_end", "untrimmed",
]
