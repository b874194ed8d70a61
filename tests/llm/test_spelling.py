"""Spelling variants against a comparison of all pairs of words."""

import random
import re
import zlib
from collections import Counter

from starmart.llm import spelling

from .rows import empty_documents, odd_documents, texts_of


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def variants(n: dict[str, int], ratio: int) -> set[tuple]:
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def test_variants_equal_all_pairs(spark):
    pick = random.Random(5)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 6))) for _ in range(250)} | {"𝒳a", "a𝒳", "𝒳", "letter" * 40, "letter" * 40 + "s"}
    counts = {w: 3 ** pick.randint(0, 8) for w in words}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint").repartition(5), 3)
    assert {tuple(r) for r in got.collect()} == variants(counts, 3)


def test_chains_are_followed_to_their_end(spark):
    chain = ["abcdef"[:k] + "x" * (8 - k) for k in range(7)]
    counts = spark.createDataFrame([(w, 2 ** k) for k, w in enumerate(chain)], "word string, n bigint")
    assert {r.word: r.root for r in spelling.spelling_variants(counts, 2).collect()} == dict.fromkeys(chain, chain[-1])


def test_words_of_odd_documents(spark):
    docs = odd_documents(spark)
    expected = Counter()
    for doc_id, text in texts_of(docs).items():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            chance = zlib.crc32(f"{doc_id}:{word}".encode())
            at = chance % len(word) if chance % 7 == 0 else len(word)
            expected[word[:at] + word[at + 1:]] += 1
    got = spelling.word_counts(docs, min_length=4, min_count=3, typo_rate=7)
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in expected.items() if len(w) >= 4 and n >= 3}
    none = spelling.word_counts(empty_documents(spark), 4, 3)
    assert none.count() == 0 and spelling.spelling_variants(none).count() == 0
