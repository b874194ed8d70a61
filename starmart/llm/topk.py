"""Exact nearest vectors by inner product, by a three-phase uniform threshold.

A score is the sum of the partial scores of a vector's slices. First every task
lists, per query and slice, the vectors with the best partial scores; the k-th
best full score among those listed is a level that the final results reach.
A vector that reaches it has at least one slice with its even share of that
level, so this share is sent out as the cutoff, and every task collects the
vectors that some slice brings to it. Only their full scores are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize, materialize_each

SLICES = 2
# Queries that are broadcast at once, and vectors compared with them at once.
QUERY_BLOCK = 16384
VECTOR_BLOCK = 1024
# Largest whole numbers that float32 and float64 add up exactly.
EXACT = ((1 << 24, np.float32), (1 << 53, np.float64))


def scaled(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``vec_id, vector`` with components floor(scale * x); without rows that hold a NULL or non-finite component."""
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("bigint").alias("vec_id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _slices(queries: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slices of both, in the smallest type whose sums are exact."""
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = next((t for most, t in EXACT if top < most), np.int64)
    bounds = np.linspace(0, queries.shape[1], SLICES + 1).astype(int)
    for a, b in zip(bounds, bounds[1:]):
        yield queries[:, a:b].astype(kind), vectors[:, a:b].astype(kind)


def _top(scores: np.ndarray, k: int) -> np.ndarray:
    """A mask of each row's k largest scores, ties to the earlier column."""
    k = min(k, scores.shape[1])
    level = np.partition(scores, -k, axis=1)[:, [-k]]
    above, tied = scores > level, scores == level
    return above | tied & (np.cumsum(tied, axis=1) <= k - above.sum(axis=1, keepdims=True))


def _best(query: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k best entries, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    first = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - first < k]


def _search_block(vectors: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    spark, width = vectors.sparkSession, queries.shape[1]
    sent = spark.sparkContext.broadcast((query_ids, queries))
    schema = "query_id bigint, vec_id bigint, score bigint"

    def run(batches: Iterator[pa.RecordBatch], pick) -> Iterator[pa.RecordBatch]:
        """The k best of each query among the pairs that ``pick`` marks, per task.

        However alike the vectors are, a block leaves k pairs per query."""
        ids, rows = sent.value
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_BLOCK):
                part = batch.slice(at, VECTOR_BLOCK)
                part = part.take(pa.array(np.argsort(part.column(0).to_numpy())))
                vec_id, block = part.column(0).to_numpy(), _matrix(part.column(1), width)
                for start in range(0, len(ids), VECTOR_BLOCK):
                    some = slice(start, start + VECTOR_BLOCK)
                    partial = [a @ b.T for a, b in _slices(rows[some], block)]
                    score, other = sum(partial), ids[some][:, None] != vec_id
                    lowest = -np.inf if score.dtype.kind == "f" else np.iinfo(score.dtype).min
                    marked = pick(partial, some, other, lowest) & other
                    q, v = np.nonzero(_top(np.where(marked, score, lowest), k) & marked)
                    held = np.concatenate([held, [q + start, vec_id[v], score[q, v].astype(np.int64)]], axis=1)
                    if held.shape[1] > 4 * k * len(ids) + 100_000:
                        held = held[:, _best(*held, k)]
        held = held[:, _best(*held, k)]
        yield pa.record_batch([pa.array(ids[held[0]]), pa.array(held[1]), pa.array(held[2])], ["query_id", "vec_id", "score"])

    def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(batches, lambda partial, some, other, lowest: np.logical_or.reduce([_top(np.where(other, p, lowest), k) for p in partial]))

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    listed = vectors.mapInArrow(leaders, schema).withColumn("rank", F.row_number().over(order))
    levels = {r.query_id: r.score for r in listed.where(F.col("rank") == k).select("query_id", "score").collect()}
    lowest = np.iinfo(np.int64).min // 4
    cutoff = spark.sparkContext.broadcast(np.array([levels.get(i, lowest) for i in query_ids.tolist()], np.float64))

    def sufficient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return run(batches, lambda partial, some, other, lowest: np.logical_or.reduce([p >= cutoff.value[some, None] / SLICES for p in partial]))

    return vectors.mapInArrow(sufficient, schema).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding", query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` best other vectors of each query: ``query_id, rank, vec_id, score``.

    Scores are inner products of components rounded down to multiples of
    1/``scale``, as whole numbers; equal scores go to the smaller id. A query
    with fewer candidates gets them all. Vectors that are NULL or hold a NULL or
    non-finite component take no part; shorter vectors count as ending in zeros.
    ``queries`` are rows of ``vectors``; they are compared in blocks of about
    ``query_block`` rows, so what is broadcast does not grow with them.
    """
    spark = vectors.sparkSession
    stored = materialize(scaled(vectors, id_col, vector_col, scale))
    asked = materialize(scaled(queries, id_col, vector_col, scale).dropDuplicates(["vec_id"]))
    count, width = asked.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, stored.agg(F.max(F.size("vector"))).first()[0] or 0)
    blocks = math.ceil(count / query_block)

    def search() -> Iterator[DataFrame]:
        for n in range(blocks):
            block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).toArrow().combine_chunks()
            if block.num_rows:
                ids, rows = block.column(0).to_numpy(), _matrix(pa.concat_arrays(block.column(1).chunks), width)
                yield _search_block(stored, ids, rows, k)

    return materialize_each(spark, search(), "query_id bigint, rank int, vec_id bigint, score bigint")
