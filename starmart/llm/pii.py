"""Finding personal data by weak supervision, in Spark expressions throughout.

Patterns find e-mail and IP addresses, payment cards and international phone
numbers. Numbers written in other ways are candidates: three labelers (a layout
pattern, a gazetteer of words that announce a number, and the characters around
it) vote on each or abstain. Expectation-maximisation estimates from their
agreement how reliable each labeler is and how likely each candidate is
personal, and a logistic classifier of spans is trained on those likelihoods.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import materialize

# Runs are matched from their first character and never given up in part, so
# that the time stays in proportion to the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
# Shorter numbers are no cards, and texts may consist of them.
CARD = r"(?<![0-9])[0-9](?:[\x20-]?+[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
KINDS = ("email", "ip", "card", "phone", "contact")
CONTACT = 4  # the place of the last kind, which the classifier decides

# Other numbers that may be a way to reach or to charge someone.
CANDIDATE = r"(?<![0-9A-Za-z.,+@-])\(?+[0-9](?:[().\x20-]{0,2}+[0-9]){6,18}+(?![0-9A-Za-z@])"
LAYOUT = r"^\(?[0-9]{2,5}\)?[\x20.-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,4}$"
# Words that announce a phone number, in English, German, French and Spanish.
ANNOUNCE = ("tel", "telephone", "phone", "call", "mobile", "cell", "fax", "contact", "telefon", "anruf", "handy", "rufnummer",
            "téléphone", "portable", "appelez", "teléfono", "móvil", "llame")
VOTES = ("layout", "gazetteer", "context")
ABSTAIN = -1


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _matches(text: Column, kind: int, pattern: str, guard: Column) -> Column:
    """Array of ``kind, no, gap, match, before``: leftmost matches that don't overlap, how many code points lie before each, and the last 16 of these."""
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    found = F.transform(F.filter(parts, lambda p: p["match"].isNotNull()), lambda p, no: F.struct(
        F.lit(kind).alias("kind"), no.alias("no"), F.char_length(p["gap"]).alias("gap"), p["match"].alias("match"),
        F.right(p["gap"], F.lit(16)).alias("before")))
    return F.when(guard, found).otherwise(F.array())


def _fits(kind: Column, match: Column) -> Column:
    """Whether a match has the right numbers for its kind."""
    digits = _digits(match)
    return F.when(kind == 1, match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")) \
        .when(kind == 2, F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)) \
        .when(kind == 3, F.length(digits).between(9, 15)).otherwise(True)


def _all_matches(text: Column) -> Column:
    has_digit = text.rlike("[0-9]")
    patterns = [(EMAIL, F.contains(text, F.lit("@"))), (IP, has_digit), (CARD, has_digit), (PHONE, F.contains(text, F.lit("+"))), (CANDIDATE, has_digit)]
    return F.concat(*[_matches(text, n, *p) for n, p in enumerate(patterns)])


def _spans(matches: DataFrame) -> DataFrame:
    """``row, kind, start, end, match, before, free`` for the right ones of ``row, kind, no, gap, match, before``.

    ``free`` tells that none of the four patterns found anything there. Matches are
    rows here, so the time stays in proportion to a text that has very many."""
    length = F.char_length("match")
    placed = matches.withColumn("end", F.sum(F.col("gap") + length).over(Window.partitionBy("row", "kind").orderBy("no")).cast("int")) \
        .withColumn("start", F.col("end") - length).where(_fits(F.col("kind"), F.col("match")))
    known = F.col("kind") < CONTACT
    in_text = Window.partitionBy("row")
    before = F.max(F.when(known, F.col("end"))).over(in_text.orderBy("start"))
    after = F.min(F.when(known, F.col("start"))).over(in_text.orderBy(F.desc("start")))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return placed.select("row", "kind", "start", "end", "match", "before", free.alias("free"))


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0).otherwise(ABSTAIN)


def _votes(spans: DataFrame) -> DataFrame:
    """Spans with the labelers' votes and what the classifier sees of them."""
    match, before, digits = F.col("match"), F.col("before"), F.length(_digits(F.col("match")))
    word = F.lower(F.regexp_extract("before", r"(\p{L}+)[^\p{L}]*$", 1))
    return spans.withColumns({
        "layout": _vote(match.rlike(LAYOUT), match.rlike("^[0-9]+$")),
        "gazetteer": _vote(word.isin(*ANNOUNCE), F.lit(False)),
        "context": _vote(before.rlike(r"[:(]\s?$"), before.rlike(r"[#$€£=\"/_|%]\s?$")),
        "digits": digits, "marks": F.char_length("match") - digits})


def estimate_reliability(patterns: DataFrame, rounds: int = 20) -> Column:
    """Probability that a candidate is personal, by its votes.

    Naive Bayes with an unknown class, fitted by expectation-maximisation on
    ``patterns``, which count the candidates by votes: at most three to the
    power of the number of labelers."""
    rows = patterns.groupBy(*VOTES).agg(F.sum("count")).collect()
    prior, right = 0.5, {v: {1: (0.8, 0.2), 0: (0.2, 0.8)} for v in VOTES}

    def posterior(votes: tuple) -> float:
        yes, no = prior, 1 - prior
        for name, v in zip(VOTES, votes):
            if v != ABSTAIN:
                yes, no = yes * right[name][v][0], no * right[name][v][1]
        return yes / (yes + no)

    for _ in range(rounds):
        share = [(r[:-1], r[-1], posterior(r[:-1])) for r in rows]
        prior = (1 + sum(n * p for _, n, p in share)) / (2 + sum(n for _, n, _ in share))
        updated = {}
        for k, name in enumerate(VOTES):
            # One imagined candidate for either vote keeps every rate above 0.
            yes = [1 + sum(n * p for votes, n, p in share if votes[k] == v) for v in (0, 1)]
            no = [1 + sum(n * (1 - p) for votes, n, p in share if votes[k] == v) for v in (0, 1)]
            updated[name] = {v: (yes[v] / sum(yes), no[v] / sum(no)) for v in (0, 1)}
        right = updated

    odds = F.lit(math.log(prior / (1 - prior)))
    for name in VOTES:
        weight = {v: math.log(right[name][v][0] / right[name][v][1]) for v in (0, 1)}
        odds = odds + F.when(F.col(name) == 1, weight[1]).when(F.col(name) == 0, weight[0]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def train_classifier(candidates: DataFrame) -> Column | None:
    """The log-odds of a candidate being personal, as a column; None without candidates."""
    seen = [*VOTES, "digits", "marks"]
    patterns = materialize(candidates.groupBy(*seen).count())
    if patterns.isEmpty():
        return None
    likely = patterns.withColumn("likely", estimate_reliability(patterns))
    labelled = likely.select(*[F.col(c).cast("double").alias(c) for c in seen], F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), (F.col("count") * F.col("likely")).alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("count") * (1 - F.col("likely"))).alias("weight")))).alias("x")).select(*seen, "x.*")
    rows = VectorAssembler(inputCols=seen, outputCol="features").transform(labelled)
    model = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(rows)
    return sum((F.col(c) * w for c, w in zip(seen, model.coefficients.toArray().tolist())), F.lit(model.intercept))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def find_personal_data(docs: DataFrame, confidence: float = 0.9, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_email, n_ip, n_card, n_phone, base_spans, spans``.

    The counts and ``base_spans`` are what the four patterns find; ``spans``
    adds, as ``contact``, numbers that the classifier is at least
    ``confidence`` sure of and that overlap none of those. Spans are written
    ``kind:start:end`` in code points, the end exclusive, ordered by start and
    kind. NULL and empty texts have none. Repeated rows and rows without an id
    are searched like any other.
    """
    # Stored, so that a row keeps its number; documents may share an id.
    rows = materialize(docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                                   _all_matches(F.coalesce(F.col(text_col), F.lit(""))).alias("matches")))
    spans = materialize(_spans(rows.select("row", F.inline("matches"))))
    candidates = _votes(spans.where(F.col("kind") == CONTACT))
    log_odds = train_classifier(candidates)
    found = spans.where(F.col("kind") < CONTACT).select("row", "kind", "start", "end")
    if log_odds is not None:
        sure = candidates.where(F.col("free") & (log_odds >= math.log(confidence / (1 - confidence))))
        found = found.unionByName(sure.select("row", "kind", "start", "end"))
    span = F.struct("start", "kind", "end")
    by_row = found.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("all"),
                                      *[F.count_if(F.col("kind") == n).alias(f"n_{k}") for n, k in enumerate(KINDS[:CONTACT])])
    base = F.filter("all", lambda x: x["kind"] < CONTACT)
    return rows.select("row", "doc_id").join(by_row, "row", "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("bigint").alias(f"n_{k}") for k in KINDS[:CONTACT]],
        F.coalesce(_written(base), F.lit("")).alias("base_spans"), F.coalesce(_written(F.col("all")), F.lit("")).alias("spans"))
