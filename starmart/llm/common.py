"""What the corpus operators share: written intermediate tables and joins that stand hot keys."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.session import shared_dir

# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Keys that skewed_join() broadcasts. Any other key holds at most one row in
# HOT_KEYS of the table, because HOT_KEYS keys hold as many rows or more.
HOT_KEYS = 1000


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to a new folder beside the session's checkpoints and reads it back.

    Later steps then start from files that every executor can reach, so a lost
    executor repeats only the step it was working on."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/corpus-steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_each(spark: SparkSession, parts: Iterable[DataFrame], schema: str) -> DataFrame:
    """Writes the parts one after another to a new folder and reads all of them as one table."""
    path = f"{shared_dir(spark)}/corpus-steps/{uuid.uuid4().hex}"
    for part in chain([spark.createDataFrame([], schema)], parts):
        part.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def skewed_join(rows: DataFrame, table: DataFrame, keys: list[str], size: str | None = None) -> DataFrame:
    """``rows`` INNER JOIN ``table`` on ``keys``, where ``table`` has one row per key.

    A key may hold any share of ``rows``. The rows of the HOT_KEYS most frequent
    keys meet their table rows, at most HOT_KEYS of them, by broadcast and are
    never shuffled; all others are spread by their key. ``size`` names the
    column of ``table`` that counts a key's rows; without it they are counted.
    Both sides are read several times, so they should be stored tables."""
    counted = table.withColumn("_rows", F.col(size)) if size else rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    frequent = materialize(counted.where("_rows > 1").orderBy(F.desc("_rows"), *keys).limit(HOT_KEYS).select(*keys))
    hot = rows.join(F.broadcast(table.join(F.broadcast(frequent), keys, "left_semi")), keys)
    cold = rows.join(F.broadcast(frequent), keys, "left_anti").join(table, keys)
    return hot.unionByName(cold)
