"""Keep one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: Sequence[str], last: bool = False) -> DataFrame:
    """One row per ``key``: the smallest by ``order`` (ascending, NULL first), then
    by the remaining columns in schema order; with ``last``, the largest instead
    (descending, NULL last).

    Implemented as ``min(struct(order..., rest...))`` per key rather than a
    ranking window: the minimum is a partial aggregate, so each task reduces its
    rows per key before the shuffle and a key holding a large share of all rows
    costs no more than any other. (Spark runs it as a sort-based aggregate,
    since the buffer is a struct of variable-length values.) Rows with a NULL key form their own group and
    are returned like any other; callers filter them first when they must go.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    fields = list(order) + rest
    pick = F.max if last else F.min
    packed = pick(F.struct(*[F.col(c) for c in fields])).alias("_row")
    return df.groupBy(key).agg(packed).select(key, *[F.col("_row")[c].alias(c) for c in fields]).select(df.columns)
