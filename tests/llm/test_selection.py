"""Source mixing, URL filtering, nearest vectors and the whole pipeline."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import jobs, mixing, topk, url_filter

from .rows import PROSE, empty_documents, odd_documents, prose, texts_of


def test_targets_are_clamped_and_shared_again(spark):
    sources = spark.createDataFrame([("a", 100.0, 10), ("b", 5.0, 100), ("c", 1.0, 300), ("d", 1.0, 0)], "source string, weight double, source_size bigint")
    target = {r.source: r.target for r in mixing.fill_targets(sources, 2).collect()}
    # a stops at 20; of the other 390 words b would get 325 and stops at 200; c takes the rest.
    assert target == pytest.approx({"a": 20, "b": 200, "c": 190, "d": 0})


def test_mix_comes_near_its_targets(spark):
    docs = odd_documents(spark)
    rows = mixing.mix(docs, (5.0, 2.0, 1.0)).collect()
    texts = texts_of(docs)
    assert {r.doc_id: r["size"] for r in rows} == {i: len(re.findall("[^\x20\x09-\x0d]+", t or "")) for i, t in texts.items()}
    taken, target, own = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.taken
        own[r.source] += r["size"]
        target[r.source] = r.target
        assert r.taken == r["size"] * r.copies and 0 <= r.copies <= 3
    assert sum(target.values()) == pytest.approx(sum(own.values()))
    for source, goal in target.items():
        assert abs(taken[source] - goal) <= max(0.05 * goal, 10)
    assert sorted(rows) == sorted(mixing.mix(docs, (5.0, 2.0, 1.0)).collect())
    assert mixing.mix(empty_documents(spark), (1.0,)).count() == 0
    docs = docs.withColumnsRenamed({"size": "copies", "digest": "_copy", "content": "id"})
    again = mixing.mixed_documents(docs, (5.0, 2.0, 1.0))
    assert again.columns == docs.columns
    assert Counter(r.doc_id for r in again.select("doc_id").collect()) == Counter({r.doc_id: r.copies for r in rows if r.copies})


def test_documents_are_taken_as_often_as_targets_need(spark):
    sizes = {"a": [3, 5, 7, 11, 2, 9], "b": [40, 1, 60, 30, 0], None: [400, 300, 200, 100], "c": [0]}
    rows = [(n, "w " * size, source) for n, (source, size) in enumerate((s, size) for s, own in sizes.items() for size in own)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = {"a": 2.0, "b": 1.0, "c": 2.0, None: 1.0}
    whole = {s: sum(own) for s, own in sizes.items()}
    # Raises all targets together until every word is given out, by small steps.
    level = 0.0
    while sum(min(3 * whole[s], weights[s] * level) for s in sizes) < sum(whole.values()):
        level += 0.01
    got = mixing.mix(docs, (2.0, 1.0, 2.0, 1.0)).collect()
    for s, own in sizes.items():
        goal = min(3 * whole[s], weights[s] * level)
        assert all(r.target == pytest.approx(goal, abs=0.1) for r in got if r.source == s)
        # At most half a document away.
        assert abs(sum(r.taken for r in got if r.source == s) - goal) <= max(own) / 2 + 0.1


def test_url_rules(spark):
    urls = ["https://Blog.Example.ORG/es/1?x", "http://a.org", "http://a.org/", "x://example.org/en/1", "x://example.org/en/2", "http://forum.com/de/a#b",
            "http://forum.com/fr", "http://notorg/", None, "", "no scheme.org/", "://org/", "a\n://b.org/c\nd?"]
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, jobs.URL_RULES).collect()}
    assert got[0] == ("blog.example.org", "/es/1", "example.org/es/", "block")
    assert [got[n][2] for n in range(1, 13)] == [None, "org/", "example.org/en/1", "org/", "com/de/", None, None, None, None, None, "org/", "org/"]
    assert [got[n][:2] for n in (1, 8, 9, 10, 12)] == [("a.org", ""), ("", ""), ("", ""), ("", ""), ("b.org", "/c\nd")]
    assert url_filter.filter_urls(pages.limit(0), jobs.URL_RULES).count() == 0


def test_mined_rules_block_token_combinations(spark):
    labelled = [(f"http://{host}.example/{part}/{n}", host == "casino" and part == "play") for host in ("casino", "museum") for part in ("play", "visit") for n in range(9)]
    urls = ["http://casino.test/play/x", "http://casino.test/visit", "http://museum.test/play", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    known = spark.createDataFrame(labelled, "url string, blocked boolean")
    got = url_filter.filter_urls(pages, (), labelled=known).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "block", 1: "allow", 2: "allow", 3: "allow"}


def judged(url, rules, implied):
    """Verdict of a URL by looking at every rule."""
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url).groups()
    fitting = [r for r in rules if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    if fitting:
        return max(fitting, key=lambda r: len(r.text)).verdict
    return "block" if any(r <= tokens_of(host, path) for r in implied) else "allow"


def tokens_of(host, path):
    found = {f"h={x}" for x in [*host.split("."), *re.split("[.-]", host)]} | {f"p={x}" for x in path.lower().split("/")}
    return frozenset(x for x in found if len(x) > 2 and not re.fullmatch(r"p=[0-9]+([.][a-z0-9]+)?", x))


def test_verdicts_equal_trying_every_token_set(spark):
    pick = random.Random(6)
    urls = [f"http://{pick.choice(['a-b', 'c', 'd'])}.{pick.choice(['org', 'com', 'net'])}/{pick.choice(['fr', 'de', 'x'])}/{pick.choice(['y', 'z', '7'])}"
            for _ in range(300)]
    labels = [(u, ("c." in u and "/de" in u) or "/x/z" in u or pick.random() < 0.05) for u in urls[:200]]
    baskets = [(tokens_of(*re.match("http://([^/]*)(.*)", u).groups()), blocked) for u, blocked in labels]
    implied = []
    for size in range(1, 8):
        for tokens in {frozenset(c) for basket, _ in baskets for c in combinations(sorted(basket), size)}:
            holding = [blocked for basket, blocked in baskets if tokens <= basket]
            if sum(holding) >= 0.03 * len(baskets) and sum(holding) >= 0.8 * len(holding):
                implied.append(tokens)
    rules = (url_filter.PrefixRule("allow", "org", "/"), url_filter.PrefixRule("block", "a-b.org", "/de/"), url_filter.PrefixRule("allow", "com", "/fr"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = url_filter.filter_urls(pages, rules, labelled=spark.createDataFrame(labels, "url string, blocked boolean"), min_support=0.03)
    assert {r.page_id: r.verdict for r in got.collect()} == {n: judged(u, rules, implied) for n, u in enumerate(urls)}
    assert len(implied) > 3


def test_redundant_rules_displace_no_other(spark):
    names = [a + b for a in "abcdefgh" for b in "klmnopqr"]
    labelled = [(f"http://{n}.{n}x/{n}a/{n}b/{n}c", True) for n in names for _ in range(3)]
    labelled += [("http://casino/play", True), ("http://casino/visit", False), ("http://museum/play", False)] * 2
    pages = spark.createDataFrame([(0, "http://casino/play"), (1, "http://casino/visit"), (2, "http://hr.test/")], "page_id bigint, url string")
    got = url_filter.filter_urls(pages, (), labelled=spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "block", 1: "allow", 2: "block"}


def test_segments_with_digits_can_tell(spark):
    labelled = [(f"http://site/{part}/{n}.html", part == "mp3-download") for part in ("mp3-download", "top10") for n in range(9)]
    pages = spark.createDataFrame([(0, "http://other/mp3-download/77"), (1, "http://other/top10/1.html")], "page_id bigint, url string")
    got = url_filter.filter_urls(pages, (), labelled=spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert {r.page_id: r.verdict for r in got} == {0: "block", 1: "allow"}


def nearest(vectors, k):
    """By comparing every pair."""
    whole = {i: [math.floor(256 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    for q, a in whole.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole.items() if i != q)
        yield from ((q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k]))


def test_nearest_vectors(spark):
    rows = [(n, [math.sin(n * k + k) for k in range(1, 7)]) for n in range(70)]
    rows += [(100 + n, [0.5] * 6) for n in range(30)]
    rows += [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, []), (205, [3.0, -2.0]), (206, [90000.0] * 6)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(5)
    for block in (1000, 20):
        assert sorted(map(tuple, topk.top_k(vectors, vectors, k=4, query_block=block).collect())) == sorted(nearest(rows, 4))
    same = [(n, [0.0, 0.0] if n % 3 else [1.0, -1.0]) for n in range(400)]
    alike = spark.createDataFrame(same, vectors.schema).repartition(3)
    assert sorted(map(tuple, topk.top_k(alike, alike, k=3).collect())) == sorted(nearest(same, 3))
    few = vectors.where("vec_id < 3")
    assert sorted(map(tuple, topk.top_k(few, few).collect())) == sorted(nearest(rows[:3], 5))
    assert topk.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    docs = odd_documents(spark, plain=90).drop("content", "size", "digest").withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns, name
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids >= {*range(90)} - {1} and not ids & {100, 101, 102, 103}
    assert len(ids & {1, *range(200, 212)}) == 1
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.where("lossless and n_tokens > 0").count() == tokens.count() > 0
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name


def test_documents_in_several_languages_stay(spark):
    docs = odd_documents(spark, plain=90)
    mixed = "\n".join(prose(lang, 400, 1) for lang in PROSE)
    both = docs.unionByName(spark.createDataFrame([(300, mixed, None, "s0", "c", "s", "d")], docs.schema))
    assert corpus_pipeline.known_language(spark, both, "").where("doc_id = 300").count() == 1


def test_identical_vectors_leave_few_pairs():
    scores = np.zeros((50, 1000))
    scores[:, 7], scores[3, 5] = 1, 2
    kept = topk._top(scores, 4)
    assert [np.flatnonzero(row).tolist() for row in kept[:4]] == [[0, 1, 2, 7]] * 3 + [[0, 1, 5, 7]]
    assert topk._top(scores[:, :2], 4).all()
