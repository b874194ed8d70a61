"""Repair and consistency rules for sales amount, quantity and price.

Both repairs read the raw values, so they must be computed in one projection
over the raw columns: ``(100, 2, 0)`` becomes sales 0 and price 50.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, col


def repaired_sales(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales becomes ``qty * |price|`` when missing, non-positive or inconsistent; NULL beyond the range of ``int``."""
    s, q, p = col(sales), col(qty), col(price)
    expected = q.cast("bigint") * F.abs(p.cast("bigint"))
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected.try_cast("int")).otherwise(s)


def repaired_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """A missing or non-positive price becomes raw sales over quantity, truncated toward zero."""
    s, q, p = col(sales), col(qty), col(price)
    # s - s % q is an exact multiple of q, so the division is exact and the
    # result is the quotient truncated toward zero.
    derived = F.when(q != 0, ((s - s % q) / q).try_cast("int"))
    return F.when(p > 0, p).otherwise(derived)


def sales_inconsistent(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales differs from ``qty * price`` (signed), or any of the three is NULL or non-positive."""
    s, q, p = col(sales), col(qty), col(price)
    return s.isNull() | q.isNull() | p.isNull() | (s != q.cast("bigint") * p) | (s <= 0) | (q <= 0) | (p <= 0)
