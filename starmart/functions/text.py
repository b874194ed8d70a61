"""Text normalisation shared by the cleaning rules and the joins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: ColumnOrName) -> Column:
    """Removes leading and trailing U+0020 spaces; tabs and no-break spaces stay."""
    return F.trim(col(c))


def norm(c: ColumnOrName) -> Column:
    """Code normalisation: spaces trimmed at both ends, upper case."""
    return F.upper(F.trim(col(c)))


def join_key(c: ColumnOrName) -> Column:
    """Text join key: upper case with trailing spaces removed.

    The source systems compare text ignoring case and trailing spaces, so every
    text join and key grouping in the warehouse goes through this expression.
    """
    return F.upper(F.rtrim(col(c)))


def is_padded(c: ColumnOrName) -> Column:
    """True when the value differs from its space-trimmed form (NULL stays NULL)."""
    return col(c) != F.trim(col(c))


def is_blank(c: ColumnOrName) -> Column:
    """True when nothing but spaces remains after trimming (NULL stays NULL)."""
    return F.trim(col(c)) == F.lit("")
