"""Exact deduplication: documents whose texts are equal but for white space.

Copies are combined in three steps, each comparing whole texts: inside every
task, then per digest and salt, then across the salts of a digest. A group that
holds a third of the corpus therefore reaches any one task as a few rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SPACE, materialize, skewed_join

SALTS = 16


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


# A group's rows are ranked by text length, then by falling id, in one decimal
# number, length * 2^64 + (2^63 - 1 - id), which Spark aggregates in a hash table.
_WIDE = "decimal(38,0)"


def _whole(number: int) -> Column:
    return F.lit(str(number)).cast(_WIDE)


def _winner(length: Column, doc_id: Column) -> Column:
    return (length * _whole(1 << 64) + _whole((1 << 63) - 1) - doc_id).cast(_WIDE)


def _winner_id(winner: Column) -> Column:
    return (_whole((1 << 63) - 1) - winner % _whole(1 << 64)).cast("bigint")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when they are identical without white space; a NULL text
    counts as empty, so all empty, blank and NULL texts form one group. The
    longest original text stays, then the smallest id. Ids are whole numbers;
    rows without one are left out, and of repeated rows with the winning id
    every one is kept. ``digest`` only groups texts; two texts with the same
    digest stay apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    contents = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("doc_id"), F.char_length(text).alias("length"),
        F.regexp_replace(text, SPACE, "").alias("content")).withColumn("digest", digest(F.col("content")))

    best, size = F.max("winner").alias("winner"), F.sum("size").alias("size")
    salted = contents.select("digest", "content", (F.spark_partition_id() % SALTS).alias("salt"),
                             _winner(F.col("length"), F.col("doc_id")).alias("winner"), F.lit(1).cast("bigint").alias("size"))
    groups = salted.groupBy("digest", "content", "salt").agg(best, size) \
        .groupBy("digest", "content").agg(best, size) \
        .select("digest", "content", _winner_id(F.col("winner")).alias("keep_id"), F.col("size").alias("group_size"))

    by_digest = materialize(groups.drop("content"))
    keys = ["digest"]
    if not by_digest.groupBy("digest").count().where("count > 1").isEmpty():
        by_digest, keys = materialize(groups), ["digest", "content"]
    members = skewed_join(materialize(contents.select("doc_id", *keys)), by_digest, keys, "group_size")
    return members.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that share an id stay or go together, and stay if one of them would."""
    dropped = exact_duplicates(docs, id_col, text_col).groupBy(F.col("doc_id").alias(id_col)) \
        .agg(F.bool_or("kept").alias("stays")).where("not stays").select(id_col)
    return docs.join(dropped, id_col, "left_anti")
