"""Mixing sources to target weights.

Targets follow from capped water-filling: every source gets its weight's share
of all words, a source that would be repeated too often is clamped at its
maximum, and the excess goes to the others by weight until none is above its
maximum. Documents are then taken in whole repetitions plus, for the fraction,
every so many documents along the source's documents sorted by size, from a
seeded start. A source's total then misses its target by about one document at
most; where that matters, documents of the missing size are taken once more or
once less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.numbering import dense_number
from ..sources.session import ensure_checkpoint_dir
from .common import WORD, materialize, skewed_join

# Share of its target by which a source may miss it without a correction, and
# how many corrections a source gets at most.
TOLERANCE = 0.005
CORRECTIONS = 4


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``source, weight``: the given weights in turn over the sources in code-point order, NULL last."""
    ensure_checkpoint_dir(sources.sparkSession)
    placed = dense_number(sources.select("source").distinct(), [F.asc_nulls_last("source")], "place")
    turn = ((F.col("place") - 1) % len(weights) + 1).cast("int")
    return placed.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"))


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``source, weight, source_size``.

    ``level`` is the target per unit of weight of the sources that are not
    clamped. It only rises, and every pass clamps a source or is the last."""
    cap, weight = F.col("source_size") * F.lit(float(max_epochs)), F.col("weight")
    total, level = sources.agg(F.sum("source_size")).first()[0] or 0, 0.0
    while total:
        clamped = cap <= weight * level
        used, free = sources.agg(F.sum(F.when(clamped, cap).otherwise(0.0)), F.sum(F.when(clamped, 0.0).otherwise(weight))).first()
        if not free or (total - used) / free <= level:
            break
        level = (total - used) / free
    return sources.withColumn("target", F.least(cap, weight * level))


def mix(docs: DataFrame, weights: DataFrame | tuple[float, ...], max_epochs: int = 3, seed: int = 17, id_col: str = "doc_id",
        text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, copies, taken``.

    ``weights`` has a row ``source, weight`` per source, or lists weights that
    the sources take in turn. ``copies`` is how often the mix takes the
    document, at most ``max_epochs``, and ``taken`` the words that makes. NULL is
    a source like any other; a NULL or blank text has size 0; a source without
    words or without a weight has target 0. An empty table gives an empty mix.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                                    word_count(F.col(text_col)).alias("size")))
    if isinstance(weights, tuple):
        weights = cyclic_weights(sized, weights)
    ensure_checkpoint_dir(docs.sparkSession)
    order = [F.asc_nulls_last("source"), F.col("size"), F.xxhash64(F.lit(seed), F.col("doc_id")), F.col("doc_id")]
    placed = dense_number(sized, order, "place").withColumn("key", key).drop("source")
    sources = placed.groupBy("key").agg(F.sum("size").alias("source_size"), F.min("place").alias("first_place"))
    weighed = weights.select(key.alias("key"), "source", "weight")
    sources = sources.join(weighed, "key", "left").withColumn("weight", F.coalesce("weight", F.lit(0.0))) \
        .withColumn("source", F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)))
    targets = fill_targets(materialize(sources), max_epochs)

    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    part = ratio - F.floor(ratio)
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("key")), F.lit(1 << 20)) / float(1 << 20)
    rank = F.col("place") - F.col("first_place")
    extra = F.floor((rank + 1) * part + start) - F.floor(rank * part + start)
    taken = skewed_join(placed, targets, ["key"]) \
        .withColumn("copies", F.least(F.floor(ratio) + extra, F.lit(max_epochs)).cast("int")) \
        .select("place", "key", "doc_id", "source", "size", "source_size", "target", "copies")
    return _corrected(taken, max_epochs).select("doc_id", "source", "size", "source_size", "target", "copies",
                                                (F.col("size") * F.col("copies")).alias("taken"))


def _corrected(taken: DataFrame, max_epochs: int) -> DataFrame:
    """Takes single documents once more or once less in the sources that miss their targets by over TOLERANCE.

    Each time it is the document whose size comes closest to what is missing."""
    for _ in range(CORRECTIONS):
        taken = materialize(taken)
        missing = materialize(taken.groupBy("key").agg((F.max("target") - F.sum(F.col("size") * F.col("copies"))).alias("missing"),
                                                       F.max("target").alias("goal"))
                              .where(F.abs("missing") > F.col("goal") * TOLERANCE).drop("goal"))
        if missing.isEmpty():
            break
        rows = skewed_join(taken.select("key", "place", "size", "copies"), missing, ["key"])
        change = F.signum("missing").cast("int")
        left = F.abs(F.abs("missing") - F.col("size"))
        changes = rows.where((F.col("copies") + change).between(0, max_epochs) & (left < F.abs("missing"))) \
            .groupBy("key").agg(F.min(F.struct(left.alias("left"), "place", change.alias("change"))).alias("best")) \
            .select("best.place", "best.change")
        taken = taken.join(changes, "place", "left").withColumn("copies", F.col("copies") + F.coalesce("change", F.lit(0))).drop("change")
    return taken


def mixed_documents(docs: DataFrame, weights: DataFrame | tuple[float, ...], id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with every document repeated as often as the mix takes it.

    Rows that share an id are taken equally often."""
    copies = mix(docs, weights, id_col=id_col, **options).groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0")
    # The rows are kept in a column of their own, as theirs may have any names.
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*docs.columns).alias("row"))
    return rows.join(copies, F.col("id").eqNullSafe(F.col("doc_id"))) \
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
