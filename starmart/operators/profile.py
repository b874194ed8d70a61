"""Table profiles: counts, duplicate keys, domains and per-column null/blank/padding figures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import is_blank, is_padded


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """One row: total rows, non-NULL keys and distinct non-NULL keys."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(key).alias("non_null_keys"),
        F.count_distinct(key).alias("distinct_keys"),
    )


def duplicate_keys(df: DataFrame, key: Column | str, name: str = "key_value") -> DataFrame:
    """Key values occurring more than once, plus the NULL key whenever present, with their row counts."""
    k = F.col(key) if isinstance(key, str) else key
    counted = df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    return counted.where((F.col("n") > 1) | F.col(name).isNull())


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The exact domain of a column (case and padding significant), NULL listed once when present."""
    return df.select(F.col(column).cast("string").alias("value")).distinct()


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: total rows, NULLs, distinct non-NULL values, and for text
    columns blanks and padded values.

    The counts of every column come from one aggregate. Distinct values are
    counted per column by a grouping on that column alone, which reads one
    column and reduces its values inside each task, instead of one aggregate
    with a distinct count per column, which would copy every row once per column."""
    aggs = [F.count(F.lit(1)).alias("_total")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(is_blank(c)).alias(f"{f.name}__blank"))
            aggs.append(F.count_if(~is_blank(c) & is_padded(c)).alias(f"{f.name}__padded"))
    wide = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        text = isinstance(f.dataType, T.StringType)
        rows.append(F.struct(
            F.lit(f.name).alias("column_name"),
            F.col("_total").cast("bigint").alias("total_rows"),
            F.col(f"{f.name}__nulls").cast("bigint").alias("null_count"),
            (F.col(f"{f.name}__blank") if text else F.lit(None)).cast("bigint").alias("blank_count"),
            (F.col(f"{f.name}__padded") if text else F.lit(None)).cast("bigint").alias("padded_count"),
        ))
    counts = wide.select(F.inline(F.array(*rows)))
    distinct = union_all([
        df.where(F.col(f.name).isNotNull()).groupBy(f.name).agg(F.lit(1).alias("_one"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("distinct_count"))
        .select(F.lit(f.name).alias("column_name"), "distinct_count")
        for f in df.schema.fields])
    return counts.join(distinct, "column_name").select(
        F.lit(table_name).alias("table_name"), "column_name", "total_rows", "null_count", "distinct_count",
        "blank_count", "padded_count")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
