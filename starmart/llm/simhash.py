"""SimHash near-duplicate detection.

A document's fingerprint has 64 bits, each the majority of that bit over the
hashes of its word shingles. Fingerprints at most a few bits apart are linked
through self-joins of binary tries: pairs of trie nodes are walked down
together, the bits in which their prefixes differ are added up, and a pair is
dropped when it has more than the links may have.

Fingerprints at most d bits apart are equal in at least one of d + 1 parts. So
there are d + 1 tries, each with another part's bits first, and in these bits
nodes must agree. A trie therefore falls into cells that are never compared with
each other, and a fingerprint is sent to one cell of each trie. Crowded cells are
dealt into blocks, so the memory of a task is bounded however alike the documents
are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialize, skewed_join
from .components import connected_components

HASH_SEED = 42
# Shingles whose bits are counted at once.
SHINGLE_BLOCK = 1 << 16
# Node pairs walked down at once; more wait on a stack.
PAIR_BLOCK = 1 << 18
# Fingerprints of a cell's block.
CELL_SIZE = 1 << 16
# Levels below a trie's root where it is cut into cells, at most.
CELL_DEPTH = 16


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a UTF-8 text; 0 without words, and one shingle of all words if they are fewer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    starts = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, starts, SHINGLE_BLOCK):
        block = words[at:min(at + SHINGLE_BLOCK, starts) + shingle - 1]
        shingles = map(b" ".join, zip(*(block[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > starts).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, fingerprint`` (the 64 bits as a signed long) for every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .mapInArrow(run, "doc_id bigint, fingerprint bigint")


def close_pairs(a: np.ndarray, b: np.ndarray, distance: int, shared: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of ``a`` and ``b`` at most ``distance`` bits apart whose first ``shared`` bits are equal.

    Both are sorted arrays of distinct uint64, so a trie node is a range. When
    they are the same array, each pair comes once, and none of a value with itself."""
    same = a is b
    bits = np.arange(63, -1, -1, dtype=np.uint64)
    limit = np.uint64((1 << 64 - shared) - 1)

    def split(values: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        """Where the second child of each node ``low:high`` starts."""
        ones = counts[id(values)].get(depth)
        if ones is None:
            ones = np.concatenate([[0], np.cumsum((values >> bits[depth]) & np.uint64(1), dtype=np.int64)])
            counts[id(values)][depth] = ones
        return high - (ones[high] - ones[low])

    counts: dict[int, dict[int, np.ndarray]] = {id(a): {}, id(b): {}}
    # Low and high ends of both nodes, and the bits in which their prefixes differ.
    stack = [(0, np.array([[0], [len(a)], [0], [len(b)], [0]]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > PAIR_BLOCK:
            stack += [(depth, part) for part in np.array_split(pairs, math.ceil(pairs.shape[1] / PAIR_BLOCK), axis=1)]
            continue
        al, ah, bl, bh, differ = pairs
        single = (ah - al == 1) & (bh - bl == 1)
        i, j = al[single], bl[single]
        unlike = a[i] ^ b[j]
        near = (np.bitwise_count(unlike) <= distance) & (unlike <= limit)
        if same:
            near &= i != j
        if near.any():
            yield i[near], j[near]
        al, ah, bl, bh, differ = pairs[:, ~single]
        if not len(al) or depth == 64:
            continue
        am, bm = split(a, al, ah, depth), split(b, bl, bh, depth)
        children = [(al, am, bl, bm, differ), (am, ah, bm, bh, differ)]
        if depth >= shared:
            children += [(al, am, bm, bh, differ + 1), (am, ah, bl, bm, differ + 1)]
        kept = []
        for k, c in enumerate(children):
            go = (c[0] < c[1]) & (c[2] < c[3]) & (c[4] <= distance)
            if same and k == 3:  # the mirror image of the pair before
                go &= al != bl
            kept.append(np.stack(c)[:, go])
        stack.append((depth + 1, np.concatenate(kept, axis=1)))


def _spanning_links(nodes: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links from each node to the smallest one it is connected with: as few as connect the same nodes.

    ``nodes`` are sorted; pairs hold positions in it."""
    root = np.arange(len(nodes))
    for i, j in pairs:
        while True:
            ri, rj = root[i], root[j]
            apart = ri != rj
            if not apart.any():
                break
            i, j, ri, rj = i[apart], j[apart], ri[apart], rj[apart]
            np.minimum.at(root, np.maximum(ri, rj), np.minimum(ri, rj))
            while (root != root[root]).any():
                root = root[root]
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def near_links(prints: DataFrame, distance: int, cell_size: int = CELL_SIZE) -> DataFrame:
    """Links ``a, b`` that connect the nodes whose fingerprints are at most ``distance`` bits apart.

    ``prints`` has distinct ``fingerprint`` and distinct ``node``. Pairs already
    connected within a task are left out, which leaves the components as they are."""
    width = 64 // (distance + 1)
    depth = min(width, CELL_DEPTH, max(3, math.ceil(math.log2(max(prints.count(), 1) / cell_size))))
    turned = [F.struct(F.lit(n).alias("trie"), _rotated(F.col("fingerprint"), n * width).alias("fingerprint")) for n in range(distance + 1)]
    placed = prints.select("node", F.explode(F.array(*turned)).alias("x")).select("node", "x.*") \
        .withColumn("cell", F.shiftrightunsigned("fingerprint", 64 - depth).cast("int"))
    # One row per cell, at most 2^CELL_DEPTH for each trie.
    crowd = materialize(placed.groupBy("trie", "cell").agg(F.ceil(F.count(F.lit(1)) / cell_size).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = placed.join(F.broadcast(crowd), ["trie", "cell"]).withColumn("own", own) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("trie", "cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                "fingerprint", "node", (F.col("own") <= F.col("other")).alias("is_low"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        low = group["is_low"].to_numpy(bool)
        prints, ids = group["fingerprint"].to_numpy(np.int64).view(np.uint64), group["node"].to_numpy(np.int64)
        nodes = np.sort(ids)

        def side(mine: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            order = np.argsort(prints[mine])
            return prints[mine][order], np.searchsorted(nodes, ids[mine][order])

        a, a_nodes = side(low)
        b, b_nodes = (a, a_nodes) if low.all() else side(~low)
        found = ((a_nodes[i], b_nodes[j]) for i, j in close_pairs(a, b, distance, width))
        return pd.DataFrame(dict(zip("ab", _spanning_links(nodes, found))))

    return dealt.groupBy("trie", "cell", "low", "high").applyInPandas(join, "a bigint, b bigint")


def _rotated(bits: Column, places: int) -> Column:
    """The 64 bits turned left."""
    return F.shiftleft(bits, places).bitwiseOR(F.shiftrightunsigned(bits, 64 - places)) if places else bits


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is written as 16 hexadecimal digits. Documents are linked
    when their fingerprints differ in at most ``distance`` bits;
    ``component_id`` is the smallest id that links lead to, the document's own
    included. Texts without words, NULL ones too, have fingerprint 0 and are
    linked like others. Rows without an id are left out; repeated rows stay.
    """
    prints = materialize(fingerprints(docs.where(F.col(id_col).isNotNull()), shingle, id_col, text_col))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows")))
    # Repeated ids with different texts have several fingerprints, so nodes are the fingerprints themselves.
    linked = connected_components(near_links(distinct.select("fingerprint", F.col("fingerprint").alias("node")), distance))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    grouped = materialize(grouped)
    smallest = materialize(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = skewed_join(grouped, smallest, ["component"]).select("fingerprint", "component_id", "rows")
    return skewed_join(prints, materialize(named), ["fingerprint"], "rows") \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest id.

    Rows that share an id stay or go together, and stay if one of them would."""
    dropped = near_duplicates(docs, id_col=id_col, **options).groupBy(F.col("doc_id").alias(id_col)) \
        .agg(F.bool_or(F.col("doc_id") == F.col("component_id")).alias("stays")).where("not stays").select(id_col)
    return docs.join(dropped, id_col, "left_anti")
