"""URL filtering by association rules.

FP-growth mines which combinations of URL tokens go with blocked pages. Rules
that are frequent and confident enough are kept, without those that a shorter
rule implies, and stored as an inverted index from token to rules. A URL is
blocked when it holds all tokens of some rule.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialize

# Item that marks a blocked URL; tokens never contain a colon.
BLOCKED = "label:block"


class PrefixRule(NamedTuple):
    """A verdict for all URLs of a host and its subdomains whose path starts with a prefix."""
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path; both empty for NULL or a URL without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[PrefixRule]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits, or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.text).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens: the host's labels and their hyphenated parts, and path segments but page numbers, with or without a file ending."""
    labels = F.split(host, r"[.]")
    tokens = F.flatten(F.array(F.transform(labels, lambda x: F.concat(F.lit("h="), x)),
                               F.transform(F.split(host, r"[.-]"), lambda x: F.concat(F.lit("h="), x)),
                               F.transform(F.split(F.lower(path), "/"), lambda x: F.concat(F.lit("p="), x))))
    return F.array_distinct(F.filter(tokens, lambda x: (F.length(x) > 2) & ~x.rlike("^p=[0-9]+([.][a-z0-9]+)?$")))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> list[list[str]]:
    """Token sets that imply blocking, from rows ``tokens, blocked``.

    All that are frequent and confident enough, but a set that contains another
    rule's set is redundant and goes. An empty list without labels or without a
    blocked one."""
    items = F.when(F.col("blocked"), F.array_append("tokens", F.lit(BLOCKED))).otherwise(F.col("tokens"))
    baskets = labelled.where(F.size("tokens") > 0).select(items.alias("items"))
    if baskets.where(F.array_contains("items", BLOCKED)).isEmpty():
        return []
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    found = materialize(model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED))).select(F.array_sort("antecedent").alias("tokens")))
    rules: list[list[str]] = []
    # The shortest sets left are never redundant; they rule out longer ones before those are collected.
    while (size := found.agg(F.min(F.size("tokens"))).first()[0]) is not None:
        shortest = sorted(r.tokens for r in found.where(F.size("tokens") == size).collect())
        rules += shortest
        found = found.where((F.size("tokens") > size) & ~matches_rules(F.col("tokens"), shortest))
    return rules


def matches_rules(tokens: Column, rules: list[list[str]]) -> Column:
    """True when ``tokens`` hold every token of some rule, looked up by token in an inverted index."""
    if not rules:
        return F.lit(False)
    index: dict[str, list[str]] = {}
    for n, rule in enumerate(rules):
        for t in rule:
            index.setdefault(t, []).append(f"{n}/{len(rule)}")
    postings = F.from_json(F.lit(json.dumps(index)), "map<string,array<string>>")
    hits = F.array_sort(F.flatten(F.transform(F.filter(tokens, lambda t: t.isin(list(index))), lambda t: F.element_at(postings, t))))
    complete = F.filter(F.array_distinct(hits), lambda h: F.size(F.filter(hits, lambda x: x == h)) == F.split(h, "/")[1].cast("int"))
    return F.size(complete) > 0


def filter_urls(pages: DataFrame, rules: Sequence[PrefixRule], id_col: str = "page_id", url_col: str = "url",
                labelled: DataFrame | None = None, min_support: float = 0.01, min_confidence: float = 0.8) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, mined``.

    The longest fitting prefix rule decides; where none fits, the mined rules
    do, and a URL that matches none of them is allowed. ``labelled`` has rows
    ``url, blocked``; without it, the pages that prefix rules decide are the
    labels. NULL, empty and malformed URLs have no host, path or rule and are
    allowed.
    """
    def parsed(df: DataFrame, *more: Column) -> DataFrame:
        host, path = host_and_path(F.col(url_col))
        return df.select(*more, host.alias("host"), path.alias("path"))

    urls = materialize(parsed(pages, F.col(id_col).alias("page_id")).withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    tokens = url_tokens(F.col("host"), F.col("path"))
    if labelled is None:
        known = urls.where("found is not null").select(tokens.alias("tokens"), (F.col("found.verdict") == "block").alias("blocked"))
    else:
        known = parsed(labelled, F.coalesce("blocked", F.lit(False)).alias("blocked")).select(tokens.alias("tokens"), "blocked")
    mined = matches_rules(tokens, mine_rules(known, min_support, min_confidence))
    return urls.withColumn("mined", mined).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(F.col("mined"), "block").otherwise("allow")).alias("verdict"), "mined")
