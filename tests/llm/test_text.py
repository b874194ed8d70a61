"""Language identification, piece encoding, licence notices and personal data."""

import random
import re
import time
import zlib
from importlib.resources import files

import numpy as np
import pytest

from starmart.llm import jobs, language_id, licenses, pii, sentencepiece

from .rows import empty_documents, odd_documents, prose, texts_of


def test_languages_of_held_out_documents(spark):
    docs = odd_documents(spark, plain=90)
    got = {r.doc_id: r for r in language_id.identify(docs).collect()}
    texts = texts_of(docs)
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert {i for i, r in got.items() if r.lang_pred == "und"} == {i for i, t in texts.items() if not any(c.isalpha() for c in t or "")}
    judged = [r.lang_pred == r.lang for i, r in got.items() if i < 90 and r.held_out]
    assert len(judged) > 10 and np.mean(judged) >= 0.9
    assert all(0 <= r.score <= 1 for r in got.values())


def test_without_labels_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "text", None), (None, "more", None)], "doc_id bigint, text string, lang string")
    assert [(r.lang_pred, r.score) for r in language_id.identify(docs).collect()] == [("und", 0.0)] * 2
    assert language_id.identify(empty_documents(spark)).count() == 0


def test_languages_with_many_copies_are_learned(spark):
    rows = [(prose(lang, 60, n), lang) for lang, copies in (("en", 1), ("fr", 200)) for n in range(20) for _ in range(copies)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), per_language=20)
    assert model.languages == ["en", "fr"]
    texts = spark.createDataFrame([(prose("fr", 60, n), ) for n in range(30, 40)], "text string")
    assert [r.lang_pred for r in language_id.predict(texts, model).collect()].count("fr") >= 9


@pytest.fixture(scope="module")
def pieces():
    return jobs.load_pieces()


def test_pieces_give_back_every_text(spark, pieces):
    docs = odd_documents(spark)
    encoded = sentencepiece.encode(docs, pieces, giant=2000, chunk=500).cache()
    texts = texts_of(docs)
    assert {r.doc_id: r.text for r in sentencepiece.decode(encoded, pieces).collect()} == texts
    assert all(r.lossless is (None if texts[r.doc_id] is None else True) for r in encoded.collect())
    assert sentencepiece.encode(empty_documents(spark), pieces).count() == 0


def score(pieces, ids):
    """Sum of piece scores; a character outside the vocabulary counts once, at its first byte."""
    library = pieces._library
    total = 0.0
    for i in ids:
        piece = library.id_to_piece(i)
        if library.is_byte(i):
            total += pieces.unknown_score * (int(piece[3:5], 16) & 0xC0 != 0x80)
        else:
            total += pieces.scores[piece]
    return total


def test_chunks_reach_the_best_score_of_the_whole_text(spark, pieces):
    text = prose("fr", 500, 1) + "▁日 x"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    best = pieces.transfer(text, len(text))[0, 0]
    for giant in (1 << 20, 200):
        ids = sentencepiece.encode(docs, pieces, giant=giant, chunk=100).first().token_ids
        assert score(pieces, ids) == best


def test_chunks_give_the_ids_of_the_whole_text(spark, pieces):
    texts = [prose(lang, 900, n) for n, lang in enumerate(("en", "de", "fr"))] + ["x y z " * 700, "é日 ▁\n" * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    whole, cut = ({r.doc_id: r.token_ids for r in sentencepiece.encode(docs, pieces, giant=g, chunk=64).collect()} for g in (1 << 20, 200))
    assert whole == cut


def test_matrices_meet_in_a_tree(spark):
    rng = np.random.default_rng(1)
    matrices = {row: [rng.integers(0, 9, (4, 4)).astype(float) for _ in range(n)] for row, n in ((1, 30), (2, 3), (3, 1))}
    rows = [(row, no, bytearray(m.tobytes())) for row, ms in matrices.items() for no, m in enumerate(ms)]
    got = sentencepiece._meet(spark.createDataFrame(rows, "row long, no int, matrix binary"), 30, 4, fan=3).collect()
    for row, ms in matrices.items():
        ends = [(r["first"], r["last"]) for r in sorted(got, key=lambda r: r.no) if r.row == row]
        assert [a for a, _ in ends] == [0, *[b for _, b in ends[:-1]]] and ends[-1][1] == 0
        best = ms[0]
        for m in ms[1:]:
            best = sentencepiece.combine(best, m)
        assert sum(m[a, b] for m, (a, b) in zip(ms, ends)) == best[0, 0]


def test_transfer_matrices_multiply_associatively(pieces):
    text = prose("en", 60, 2)
    parts = [pieces.transfer(text[k:k + 40 + pieces.longest], 40) for k in (0, 40, 80)]
    left = sentencepiece.combine(sentencepiece.combine(parts[0], parts[1]), parts[2])
    assert np.array_equal(left, sentencepiece.combine(parts[0], sentencepiece.combine(parts[1], parts[2])))
    assert np.array_equal(left[0], pieces.transfer(text[:120 + pieces.longest], 120)[0])


def test_license_notices(spark):
    mit = licenses.TEMPLATES["MIT"][2]
    wrapped = re.sub(r"((?:\S+ ){10})", r"\1\n", mit)
    rows = [(1, "Prose.\nLicensed under the Apache License, Version 2.0.\nMore"), (2, f"é\n\n{wrapped}\n\nrest"), (3, "We license nothing here"),
            (4, None), (5, ""), (6, "LICENSED under cc by-nc 4.0"), (None, "All rights reserved.")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, license string")
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert {i: r.license for i, r in got.items()} == {1: "Apache-2.0", 2: "MIT", 3: None, 4: None, 5: None, 6: "CC-BY-NC-4.0", None: "Proprietary"}
    for i in (1, 2):
        notice = got[i].notices[0]
        assert licenses.bigrams(rows[i - 1][1][notice.start:notice.end]) & licenses.bigrams(mit if i == 2 else rows[0][1])
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_dice_agrees_with_all_templates():
    """Size bounds leave out no template that would match."""
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    for texts in licenses.TEMPLATES.values():
        for text in texts:
            for cut in (text, text.rsplit(" ", 1)[0], "Note: " + text):
                own = licenses.bigrams(cut)
                best = max(2 * len(own & b) / (len(own) + n) for n, _, b in matcher.templates)
                found = matcher.best(cut)
                assert (found and found[1]) == (best if best >= 0.8 else None)


def licences(text):
    return [n[0] for n in licenses.Matcher(licenses.TEMPLATES, 0.8).scan(text)]


# Works and holders are made up for the tests.
@pytest.mark.parametrize("text, expected", [
    ("Copyright 2024 Acme Inc. All rights reserved.", "Proprietary"),
    ("(c) 2020 Foo. Released under the MIT License.", "MIT"),
    ("Read this note before use. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    ("word " * 3000 + "Licensed under CC BY-SA 4.0. " + "word " * 3000, "CC-BY-SA-4.0"),
])
def test_notices_inside_lines(text, expected):
    (name, start, end, dice), = licenses.Matcher(licenses.TEMPLATES, 0.8).scan(text)
    assert name == expected and dice >= 0.8 and end - start < 50


@pytest.mark.parametrize("text, expected", [
    ("# Frob is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
     "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.", "GPL-3.0"),
    ("Frob is free software; you may redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the "
     "Free Software Foundation, either version 3 of the License, or (at your option) any later version.", "AGPL-3.0"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
     "copyright notice and this permission notice appear in all copies.", "ISC"),
    ("This program and its materials are made available under the terms of the Eclipse Public License 2.0.", "EPL-2.0"),
    ("This is free and unencumbered software released into the public domain.", "Unlicense"),
    ("This work is licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("The photos are shared under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.", "CC-BY-NC-SA-4.0"),
    ("/* SPDX-License-Identifier: GPL-2.0-or-later */", "GPL-2.0"),
])
def test_common_notices(text, expected):
    assert licences(text) == [expected]


def test_tags_name_every_licence():
    assert licences("// SPDX-License-Identifier: (GPL-2.0-only WITH Classpath-exception-2.0) OR Zlib") == ["GPL-2.0", "Zlib"]


def test_notices_are_found_wherever_a_stretch_is_alike():
    pick, templates = random.Random(9), {"A": ["one two three four five six seven"], "B": ["six five four one"], "C": ["two"]}
    matcher = licenses.Matcher(templates, 0.8)
    found = 0
    for _ in range(400):
        words = pick.choices("one two three four five six seven eight".split(), k=pick.randint(0, 6))
        at = pick.randint(0, len(words))
        words[at:at] = [w for w in pick.choice(templates["A"] + templates["B"]).split() if pick.random() < 0.93]
        stretches = [licenses.bigrams(" ".join(words[a:b])) for a in range(len(words)) for b in range(a + 1, len(words) + 1)]
        best = {name: max(2 * len(s & t) / (len(s) + len(t)) for s in stretches) for name, (text,) in templates.items()
                for t in [licenses.bigrams(text)]} if stretches else {}
        text = " ".join(words)
        notices = matcher.scan(text)
        assert bool(notices) == any(dice >= 0.8 for dice in best.values()), text
        for name, start, end, dice in notices:
            own, template = licenses.bigrams(text[start:end]), licenses.bigrams(templates[name][0])
            assert 0.8 <= dice == 2 * len(own & template) / (len(own) + len(template)) <= best[name]
        found += len(notices)
    assert found > 100


def test_shared_paragraphs_follow_the_rest():
    """The two BSD licences differ in one clause, the GNU ones share whole paragraphs."""
    for name in ("BSD-2-Clause", "BSD-3-Clause", "GPL-3.0"):
        text = files(licenses.__package__).joinpath("license_texts", f"{name}.txt").read_text(encoding="utf-8")
        assert set(licences(text)) == {name}


def test_reserved_rights_yield_to_a_licence(spark):
    docs = spark.createDataFrame([(1, "(c) Acme. All rights reserved.\nReleased under the MIT License.")], "doc_id bigint, text string")
    assert licenses.scan_licenses(docs).first().license == "MIT"


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            fits = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 12 <= len(digits) <= 19 and luhn(digits or "0"), 9 <= len(digits) <= 15)
            if fits[kind]:
                spans.append((m.start(), kind, m.end()))
    return ",".join(f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in sorted(spans))


def test_personal_data(spark):
    # Addresses and numbers are made up for the test.
    texts = ["mail é a.b@c.example.com_x@y.example, ip 10.0.0.256 1.2.3.4.5.6.7.8 010.1.1.1", "card 4111 1111 1111 1111 and 4111111111111112",
             "+1 (017) 555-7713 +49 30 1234567 +12", None, "", "a" * 30_000, "1 " * 3000, "a@b.c" * 50, "+" * 100 + "1" * 40, "x@y 1.2.3 @.",
             *[f"Call 555-123-{n} now" for n in range(4000, 4020)], *[f"phone: (030) 555-{n}" for n in range(1000, 1020)],
             *[f"total {n} items" for n in range(7654000, 7654040)]]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id bigint, text string, base string")
    got = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    assert {i: r.base_spans for i, r in got.items()} == {n: base_spans(t) for n, t in enumerate(texts)}
    for r in got.values():
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [r.base_spans.count(f"{k}:") for k in pii.KINDS[:4]]
        assert set(filter(None, r.base_spans.split(","))) <= set(r.spans.split(","))
    added = {i for i, r in got.items() if "contact" in r.spans}
    assert added == set(range(10, 50))
    assert pii.find_personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("word", ["{}", "10.{0}.3.{0}", "555-123-4{:03}"])
def test_texts_full_of_numbers(spark, word):
    # Numbers and addresses are made up for the test.
    text = " ".join(word.format(k % 200) for k in range(40_000))
    start = time.monotonic()
    got = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert got.base_spans == base_spans(text)
    # Some seconds; copying what was found so far for every match would take minutes.
    assert time.monotonic() - start < 40
