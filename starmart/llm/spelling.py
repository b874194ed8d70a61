"""Grouping spelling variants of the words of a corpus.

Two words one edit apart have nearly the same letters: as binary vectors with one
place for the first a, one for the second a and so on, they differ in at most two
places. The letters are partitioned into PARTS classes. Two differences lie in two
classes at most, so the words agree on all letters of some selection of the other
classes. Every selection is enumerated and gives a word one signature, the words
with equal signatures are joined, and each pair is verified.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTER = r"[A-Za-zÀ-ÿ]"
# Places in which the letters of near words differ at most, and the classes they are dealt into.
DISTANCE = 2
PARTS = 9


def word_counts(docs: DataFrame, min_length: int, min_count: int, typo_rate: int | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``word, n`` for the runs of letters that are long and frequent enough; only A to Z are lower-cased.

    With ``typo_rate``, about one in so many runs loses a letter first, chosen by a
    checksum of document and run, which gives a corpus with known misspellings."""
    run = F.explode(F.regexp_extract_all(text_col, F.lit(f"{LETTER}{{{min_length},}}+"), F.lit(0)))
    words = docs.select(F.col(id_col).alias("doc_id"), run.alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))
    if typo_rate:
        chance = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary"))
        at = (chance % F.char_length("word")).cast("int")
        shorter = F.concat(F.substring(F.col("word"), F.lit(1), at), F.substring(F.col("word"), at + 2, F.char_length("word")))
        words = words.select(F.when(chance % typo_rate == 0, shorter).otherwise(F.col("word")).alias("word")) \
            .where(F.char_length("word") >= min_length)
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def letter_classes(words: DataFrame) -> list[str]:
    """The letters in PARTS classes that occur about equally often; the alphabet bounds what is collected."""
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter").count()
    classes = [[0, ""] for _ in range(PARTS)]
    for letter, n in letters.orderBy(F.desc("count"), "letter").collect():
        least = min(classes)
        least[0] += n
        least[1] += letter
    return [letters for _, letters in classes]


def signatures(word: Column, classes: list[str]) -> Column:
    """A number for every selection of all but DISTANCE classes and the word's letters in these."""
    letters = F.array_join(F.array_sort(F.split(word, "")), "")
    return F.array(*[F.xxhash64(F.lit(n), F.translate(letters, "".join(left_out), ""))
                     for n, left_out in enumerate(combinations(classes, DISTANCE))])


def near_words(words: DataFrame) -> DataFrame:
    """``word, near`` for all pairs of distinct words that differ by one inserted, deleted or replaced character, both ways.

    Only words with almost the same letters share a signature, so its group stays
    small however large the corpus is."""
    signed = materialize(words.select("word", F.explode(signatures(F.col("word"), letter_classes(words))).alias("signature")))
    other = signed.withColumnRenamed("word", "near")
    pairs = signed.join(other, "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)) \
        .select("word", "near").distinct()
    pairs = materialize(pairs)
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("word").alias("near")))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: where the chain of forms ends.

    Every round doubles the steps that a word has taken. A form has few words, as
    each is one edit away, so no key of these joins is hot."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per word of ``word, n``: ``word, form, root, n, n_near, form_n``.

    A word's form is its most frequent near word, the first in code-point order if
    several are, provided it is at least ``ratio`` times as frequent as the word;
    else NULL, as is ``form_n``, the form's frequency. ``root`` is where the forms
    lead to, the word itself without one, and ``n_near`` counts the near words.
    Words must be distinct and not NULL; an empty table gives an empty one.
    """
    words = materialize(words)
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    judged = words.join(best, "word", "left").withColumn("follows", -F.col("best.rank") >= ratio * F.col("n"))
    judged = materialize(judged.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                                       F.when(F.col("follows"), F.col("best.near")).alias("form"),
                                       F.when(F.col("follows"), -F.col("best.rank")).alias("form_n")))
    return judged.join(follow(judged.where("form IS NOT NULL")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
