"""Finding licence notices by comparing text with templates.

A stretch of text matches a licence when the Dice coefficient of their sets of
word bigrams is high enough. It may start and end at any word, so a notice is
found inside a line, across lines and behind comment signs. A match must hold
some of a template's longest bigrams, so most texts are never compared.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from importlib.resources import files
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESERVED = "Proprietary"
# Notices by which works commonly declare their licence, by SPDX identifier.
NOTICES: dict[str, list[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "MIT": ["Released under the MIT License.", "This project is licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
                "version 2 as published by the Free Software Foundation."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                 "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                     "following conditions are met:", "Licensed under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    RESERVED: ["All rights reserved."],
}
# What stands after "under the" or "under the terms of the" where a work names its licence.
NAMES: dict[str, list[str]] = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0", "Apache-2.0 License"],
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "BSD License", "BSD-style license"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License, version 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0",
                "Eclipse Public License, version 2.0", "EPL 2.0"],
    # Without a version, any version ever published may be chosen.
    "GPL-1.0": ["GNU General Public License", "GNU GPL", "GPL"],
    "LGPL-2.0": ["GNU Lesser General Public License", "GNU LGPL", "LGPL"],
}
# By identifier: full name, and versions as they are written.
_GNU = {"GPL": ("GNU General Public License", ("2", "3")), "LGPL": ("GNU Lesser General Public License", ("2.1", "3")),
        "AGPL": ("GNU Affero General Public License", ("3",))}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _templates() -> dict[str, list[str]]:
    """Notices first, then the paragraphs of the full text and, where it is short, the text as a whole."""
    found = defaultdict(list, {name: list(texts) for name, texts in NOTICES.items()})
    names = dict(NAMES)
    for code, (title, versions) in _GNU.items():
        for version in versions:
            full = version if "." in version else f"{version}.0"
            names[f"{code}-{full}"] = [f"{name}{link}{v}" for name in (title, title.removeprefix("GNU "), code, f"GNU {code}") for v in (version, full)
                                       for link in (" version ", " v", " ", "v")]
    for name, titles in names.items():
        found[name] += [f"under the {rest}{title}" for title in titles for rest in ("", "terms of the ")]
    for code, title in _CREATIVE_COMMONS.items():
        for version, port in (("4.0", "International"), ("3.0", "Unported")):
            found[f"CC-{code}-{version}"] += [
                f"{start} {rest}" for start in ("under", "licensed under", "This work is licensed under")
                for rest in (f"CC {code} {version}", f"a CC {code} {version} license", f"the CC {code} {version} license", f"Creative Commons {title} {version}",
                             f"a Creative Commons {title} {version} {port} License", f"the Creative Commons {title} {version} {port} License",
                             f"a Creative Commons {title} {version} License", f"the Creative Commons {title} {version} License")]
    for file in sorted(files(__package__).joinpath("license_texts").iterdir(), key=lambda f: f.name):
        paragraphs = file.read_text(encoding="utf-8").strip().split("\n\n")
        found[file.name.removesuffix(".txt")] += paragraphs + ([" ".join(paragraphs)] if len(paragraphs) < 8 else [])
    return dict(found)


TEMPLATES = _templates()
_WORDS = re.compile(r"[^\W_]+")
_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_TAG = re.compile(rf"SPDX-License-Identifier:[ \t]*(\(*{_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_ID}\)*)*)")
_TAGGED = re.compile(rf"(WITH[ \t]+)?({_ID})")


def lower(text: str) -> str:
    """``text`` in lower case, with every character at its place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _pairs(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(["", *words], [*words, ""])) if words else frozenset()


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of adjacent lower-case words, with a mark at both ends, so that one word has two."""
    return _pairs(_WORDS.findall(lower(text)))


def tagged(text: str) -> Iterator[tuple[str, int, int, float]]:
    """``licence, start, end, 1`` of each licence that an SPDX tag names; how later versions are treated is left out of the name."""
    for tag in _TAG.finditer(text):
        for m in _TAGGED.finditer(text, *tag.span(1)):
            if not m[1] and m[2] not in ("AND", "OR"):
                yield re.sub(r"(-only|-or-later|\+)$", "", m[2]), m.start(2), m.end(2), 1.0


class Matcher:
    def __init__(self, templates: Mapping[str, list[str]], threshold: float):
        self.threshold = threshold
        # Licences share some paragraphs, so a template may stand for several.
        names: dict[frozenset, list[str]] = defaultdict(list)
        words: dict[frozenset, list[str]] = {}
        for name, texts in templates.items():
            for text in texts:
                if (b := bigrams(text)) and name not in names[b]:
                    names[b].append(name)
                    words.setdefault(b, _WORDS.findall(lower(text)))
        self.templates = sorted(((len(b), tuple(n), b) for b, n in names.items()), key=lambda t: t[:2])
        self.words = [words[b] for _, _, b in self.templates]
        self.sizes = [size for size, _, _ in self.templates]
        # With Dice at least t, sizes differ at most by the factor t / (2 - t).
        self.factor = threshold / (2 - threshold)
        # Of n bigrams without the marks, a match holds ``needed`` or more, so it holds one of any n - needed + 1.
        self.needed = [ceil(size * self.factor - 1e-9) - 2 for size in self.sizes]
        self.anchors: dict[tuple[str, str], list[int]] = defaultdict(list)
        self.always = [k for k, n in enumerate(self.needed) if n < 1]
        for k, (_, _, b) in enumerate(self.templates):
            inner = sorted((p for p in b if all(p)), key=lambda p: (-len(p[0]) - len(p[1]), p))
            for p in inner[:len(inner) - self.needed[k] + 1] if self.needed[k] > 0 else ():
                self.anchors[p].append(k)

    def best(self, text: str) -> tuple[tuple[str, ...], float] | None:
        """The licences whose template is most like ``text``, ties to the first by name."""
        return self._best(bigrams(text))

    def _best(self, own: frozenset[tuple[str, str]]) -> tuple[tuple[str, ...], float] | None:
        low, high = bisect_left(self.sizes, len(own) * self.factor - 1e-9), bisect_right(self.sizes, len(own) / self.factor + 1e-9)
        scores = [(-2 * len(own & b) / (len(own) + size), names) for size, names, b in self.templates[low:high]]
        score, names = min(scores, default=(0.0, ()))
        return (names, -score) if own and -score >= self.threshold else None

    def _stretches(self, k: int, words: list[str], places: Mapping[tuple[str, str], list[int]]) -> Iterator[tuple[int, int, int]]:
        """``-gain, first word, last word`` of the stretches most like template ``k``, where gain is what they share less what they don't."""
        size, _, template = self.templates[k]
        first, last, longest = self.words[k][0], self.words[k][-1], int(len(self.words[k]) / self.factor) + 1
        hits = sorted(i for p in template if p in places for i in places[p])
        starts = set(hits)
        if self.needed[k] < 1:
            starts.update(i for i, w in enumerate(words) if w in (first, last))
        else:
            reach = 0
            for i in hits:
                starts.update(j for j in range(max(reach, i - longest), i) if words[j] == first)
                reach = i
        found: tuple[float, int, int, int] | None = None
        for a in sorted(starts):
            if found and a > found[3]:
                yield found[1:]
                found = None
            count = bisect_left(hits, a + longest) - bisect_left(hits, a)
            # Neither the hits ahead nor the marks can make more of it than this.
            most = min(count + 2, size)
            if count < self.needed[k] or 2 * most / (most + size) <= (found[0] if found else 0):
                continue
            seen, shared = set(), 0
            for b in range(a, min(a + longest, len(words))):
                if b > a and (p := (words[b - 1], words[b])) not in seen:
                    seen.add(p)
                    shared += p in template
                both = shared + (words[a] == first) + (words[b] == last)
                dice = 2 * both / (len(seen) + 2 + size)
                if dice >= self.threshold and (not found or dice > found[0]):
                    found = dice, len(seen) + 2 + size - 3 * both, a, b
        if found:
            yield found[1:]

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """``licence, start, end, dice`` of all notices by place. Of stretches that overlap, the one that explains most text stays.

        A paragraph that several licences share counts for the one that the text's other notices speak for."""
        low = lower(text)
        words = _WORDS.findall(low)
        near = {k for p in self.anchors.keys() & zip(words, words[1:]) for k in self.anchors[p]}.union(self.always)
        found = []
        if near:
            places = defaultdict(list)
            for i, p in enumerate(zip(words, words[1:])):
                places[p].append(i)
            stretches = [s for k in sorted(near) if len(self.templates[k][2] & places.keys()) >= self.needed[k] for s in self._stretches(k, words, places)]
            taken = bytearray(len(words))
            for _, a, b in sorted(stretches):
                if not any(taken[a:b + 1]):
                    taken[a:b + 1] = b"\1" * (b + 1 - a)
                    found.append((*self._best(_pairs(words[a:b + 1])), a, b))
        notices = list(tagged(text))
        if found:
            spans = [m.span() for m in _WORDS.finditer(low)]
            told = Counter()
            for names, dice, a, b in found:
                told.update(dict.fromkeys(names, b + 1 - a))
            notices += [(max(names, key=told.__getitem__), spans[a][0], spans[b][1], dice) for names, dice, a, b in found]
        return sorted(notices, key=lambda n: n[1:3])


def scan_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, threshold: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, license, notices``.

    ``notices`` lists what was found as ``license, start, end, dice`` in code
    points, the end exclusive; ``license`` is the one most alike, the first of
    equals, or NULL. That all rights are reserved counts only where no licence
    is given, because licensed works say so too. NULL and empty texts have no notices. Repeated rows and
    rows without an id are scanned like any other.
    """
    matcher = Matcher(templates, threshold)
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    notice = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("dice", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.scan(t.as_py() or "") for t in batch.column(1)]
            best = [min(f, key=lambda n: (n[0] == RESERVED, -n[3], n[1]))[0] if f else None for f in found]
            rows = [[dict(zip(("license", "start", "end", "dice"), n)) for n in f] for f in found]
            yield pa.record_batch([batch.column(0), pa.array(best, pa.string()), pa.array(rows, notice)], ["doc_id", "license", "notices"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, license string, notices array<struct<license:string,start:int,end:int,dice:double>>")
