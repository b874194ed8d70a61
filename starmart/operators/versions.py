"""Version histories: validity ranges and changes between consecutive versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F


def next_value(value: Column, partition: Column, order: Sequence[Column]) -> Column:
    """The value of the next row of the same partition in ``order`` (NULL for the last)."""
    return F.lead(value).over(Window.partitionBy(partition).orderBy(*order))


def previous_value(value: Column, partition: Column, order: Sequence[Column]) -> Column:
    return F.lag(value).over(Window.partitionBy(partition).orderBy(*order))


def validity_end(start: Column, partition: Column, order: Sequence[Column]) -> Column:
    """End of a version: the day before the next version's start, NULL for the last version.

    Evaluate on raw columns: two versions starting on the same day give an end
    before the start, which the quality checks then report.
    """
    return F.date_sub(next_value(start, partition, order).cast("date"), 1)

