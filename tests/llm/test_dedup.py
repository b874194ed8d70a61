"""Exact, near and passage deduplication against plain Python versions."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from starmart.llm import components, exact_dedup, simhash

from .rows import empty_documents, odd_documents, prose, texts_of


def expected_copies(texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append(i)
    out = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(texts[i] or ""), i))
        out |= {i: (keep, len(ids), i == keep, hashlib.sha256(content.encode()).hexdigest()) for i in ids}
    return out


def test_exact_duplicates(spark):
    docs = odd_documents(spark)
    got = {r[0]: tuple(r[1:]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == expected_copies(texts_of(docs))
    assert exact_dedup.exact_duplicates(empty_documents(spark)).count() == 0


def test_texts_with_equal_digests_stay_apart(spark):
    docs = odd_documents(spark, plain=12)
    got = exact_dedup.exact_duplicates(docs, digest=lambda content: F.length(content) % 2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {i: v[:2] for i, v in expected_copies(texts_of(docs)).items()}


def test_repeated_rows_of_the_winner_stay(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "ab"), (None, "ab")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).where("kept").collect()) == [(1, 3), (1, 3)]
    assert exact_dedup.drop_exact_duplicates(docs.where("doc_id is not null")).count() == 2


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42) for k in range(max(1, len(words) - 2))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicates(spark):
    base = prose("en", 400, 1).split()
    near = [(300 + n, " ".join([*base[:7 * n], "changed", *base[7 * n + 1:]]), *["x"] * 5) for n in range(20)]
    docs = odd_documents(spark, plain=20)
    docs = docs.unionByName(spark.createDataFrame(near, docs.schema))
    prints = {i: plain_fingerprint(t) for i, t in texts_of(docs).items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert len(set(group.values())) < len(group) - 20
    assert simhash.near_duplicates(empty_documents(spark)).count() == 0


def test_spark_hashes_shingles_alike(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("drei kleine Wörter"))).first()[0]
    assert value % (1 << 64) == xxhash.xxh64_intdigest("drei kleine Wörter", simhash.HASH_SEED)


def test_trie_join_finds_all_close_pairs():
    random = np.random.default_rng(3)
    base = random.integers(0, 1 << 63, 100, dtype=np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << random.integers(0, 64, 100, dtype=np.uint64)) for _ in range(3))]))
    for a, b in ((values, values), (values[::2].copy(), values[1::2].copy())):
        got = [(min(p), max(p)) if a is b else p for i, j in simhash.close_pairs(a, b, 3) for p in zip(i.tolist(), j.tolist())]
        near = np.argwhere(np.bitwise_count(a[:, None] ^ b[None]) <= 3).tolist()
        assert sorted(got) == sorted((i, j) for i, j in near if a is not b or i < j)
    got = [p for i, j in simhash.close_pairs(values, values, 3, shared=16) for p in zip(i.tolist(), j.tolist())]
    alike = np.argwhere((np.bitwise_count(values[:, None] ^ values[None]) <= 3) & (values[:, None] >> 48 == values[None] >> 48)).tolist()
    assert sorted((min(p), max(p)) for p in got) == sorted((i, j) for i, j in alike if i < j)


def test_links_differ_in_any_bits(spark):
    random = np.random.default_rng(4)
    rows = []
    for group in range(60):
        base = int(random.integers(0, 1 << 63)) * 2
        for differing in range(5):  # four bits are too many
            value = base
            for bit in random.choice(64, differing, replace=False).tolist():
                value ^= 1 << bit
            rows.append(value - (value >> 63 << 64))
    values = sorted(set(rows))
    group = {v: v for v in values}
    for _ in range(5):
        group = {v: min(group[w] for w in values if ((v ^ w) & (1 << 64) - 1).bit_count() <= 3) for v in values}
    prints = spark.createDataFrame([(v, v) for v in values], "fingerprint bigint, node bigint")
    for cell_size in (8, simhash.CELL_SIZE):
        found = {r.node: r.component for r in components.connected_components(simhash.near_links(prints, 3, cell_size)).collect()}
        assert {v: found.get(v, v) for v in values} == group


def test_rows_that_share_an_id_are_not_lost(spark):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (2, "quite another text"), (3, "one text")], "doc_id bigint, text string")
    for drop in (exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates):
        assert sorted(r.doc_id for r in drop(docs).collect()) == [1, 2, 2]


def test_blocks_of_a_crowded_cell_are_all_compared(spark):
    prints = spark.range(300).select(F.col("id").alias("fingerprint"), F.col("id").alias("node"))
    found = components.connected_components(simhash.near_links(prints, 1, cell_size=40))
    assert found.count() == 300 and found.agg(F.max("component")).first()[0] == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(0, 40)] + [(100, 100 + n) for n in range(1, 60)] + [(200, 200)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{n: 0 for n in range(41)}, **{100 + n: 100 for n in range(60)}}


def test_rounds_do_not_grow_with_an_ascending_chain(spark, monkeypatch):
    rounds, whole = [], components._with_all
    monkeypatch.setattr(components, "_with_all", lambda *tables: rounds.append(1) or whole(*tables))
    links = [(n, n + 1) for n in range(1000)]
    got = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {r.node: r.component for r in got} == dict.fromkeys(range(1001), 0)
    assert len(rounds) < 16
