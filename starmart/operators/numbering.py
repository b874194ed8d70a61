"""Dense, repeatable row numbers over a total order, computed in parallel.

An unpartitioned ``row_number()`` window moves the whole table through one
task. Here the table is range-partitioned by the order and checkpointed, so
every partition holds a contiguous, sorted slice that later reads see
unchanged. A row's number is the count of rows in earlier partitions plus its
position inside its own partition; the per-partition counts are a table with
one row per partition, small enough to broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the record's position within its
# partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def dense_number(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Adds ``name`` (bigint), numbering all rows 1..N by ``order``.

    Rows equal in every ordering column get consecutive numbers in an arbitrary
    order, so callers pass orders that only tie on interchangeable rows. The
    result is checkpointed; the Spark session must name a checkpoint folder.
    """
    ordered = df.orderBy(*order).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)).alias("_pos"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias(name),
        *[F.col(c) for c in df.columns],
    )
