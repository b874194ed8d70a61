"""Dealing documents into shards of about equal size, copies of a text together.

Groups are placed by the rule of the longest processing time: from the largest
to the smallest, each goes to the shard with the least load so far, which a heap
names. A group too small to matter by itself shares a bin with others, chosen by
its hash, and the bin is placed like a group. So the heap handles a bounded
number of items however many groups there are.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import dense_number
from ..sources.session import ensure_checkpoint_dir
from .common import materialize

# Bytes that a document takes in a shard besides its text.
OVERHEAD = 8
# Bins per shard. A bin, and so the difference between shards, is about this part of a shard at most.
BINS = 500


def place(items: Iterable[tuple[int, bool, int]], shards: int) -> Iterator[tuple[bool, int, int]]:
    """``large, item, shard`` for each ``size, large, item``."""
    heap = [(0, shard) for shard in range(shards)]
    for size, large, item in sorted(items, reverse=True):
        load, shard = heap[0]
        yield large, item, shard
        heapq.heapreplace(heap, (load + size, shard))


def assign_shards(docs: DataFrame, shards: int, bins: int = BINS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, size, text_crc32, shard, slot``.

    ``size`` is the text's UTF-8 length plus OVERHEAD, and ``slot`` the place in
    the shard, from 0, by id. Documents with equal texts share a shard, so a text
    whose copies exceed a shard's even share makes its shard larger than the others.
    A NULL text counts as empty. Repeated rows each take a slot, and rows without
    an id come first. Shards beyond the number of groups stay empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + OVERHEAD).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group")))

    # Two texts with the same hash would only be kept together as well.
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") >= total / (shards * bins)
    small_item = F.pmod("group", F.lit(shards * bins))
    items = rows.groupBy("group").agg(F.sum("size").alias("size")) \
        .groupBy(large.alias("large"), F.when(large, F.col("group")).otherwise(small_item).alias("item")).agg(F.sum("size").alias("size"))
    # At most as many large groups as bins, since together they hold no more than all bytes.
    placed = place(((r["size"], r.large, r.item) for r in items.collect()), shards)
    plan = docs.sparkSession.createDataFrame(list(placed), "large boolean, item bigint, shard int")

    own = plan.where("large").select(F.col("item").alias("group"), F.col("shard").alias("own"))
    shared = plan.where("not large").select(F.col("item").alias("bin"), F.col("shard").alias("shared"))
    dealt = rows.withColumn("bin", small_item).join(F.broadcast(own), "group", "left").join(F.broadcast(shared), "bin", "left") \
        .select(F.coalesce("own", "shared").alias("shard"), "doc_id", "size", "text_crc32")
    ensure_checkpoint_dir(docs.sparkSession)
    numbered = dense_number(dealt, ["shard", "doc_id", "text_crc32", "size"], "place")
    starts = numbered.groupBy("shard").agg(F.min("place").alias("start"))
    return numbered.join(F.broadcast(starts), "shard") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot"))
