"""Left lookups of a large table against a dimension, with a checked broadcast
and salting of hot keys when the dimension is too large to broadcast."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.session import ensure_checkpoint_dir

# A dimension side is broadcast only when it has at most this many rows after
# projection to the lookup columns. Override with ``starmart.broadcast.maxRows``.
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
# Beyond the broadcast limit, a left key with at least this many rows is hot
# (``starmart.skew.hotRows``); its rows are spread over this many salt buckets
# (``starmart.skew.buckets``), and its dimension rows are copied to each bucket.
DEFAULT_HOT_ROWS = 5_000_000
DEFAULT_SALT_BUCKETS = 64
# Share of the left side sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01


def _setting(df: DataFrame, name: str, default: int) -> int:
    value = df.sparkSession.conf.get(name, None)
    return int(value) if value else default


def max_broadcast_rows(df: DataFrame) -> int:
    return _setting(df, "starmart.broadcast.maxRows", DEFAULT_MAX_BROADCAST_ROWS)


def fits_broadcast(df: DataFrame, limit: int | None = None) -> bool:
    """True when ``df`` has at most ``limit`` rows. Every task counts its own rows, so none are moved."""
    return df.count() <= (max_broadcast_rows(df) if limit is None else limit)


def hot_keys(df: DataFrame, key: str, min_rows: int, sample: float = HOT_KEY_SAMPLE) -> DataFrame:
    """Keys estimated, from a sample, to hold at least ``min_rows`` rows.

    At most ``sample rows / (min_rows * sample)`` keys qualify, so the result is
    small enough to broadcast whatever the table's size. The estimate only
    decides where rows are spread, so a missed or extra key changes speed, not
    results, as long as both sides of a join use the same keys."""
    threshold = max(1, int(min_rows * sample))
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample, seed=29)
    return sampled.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= threshold).select(key)


Condition = Callable[[DataFrame, DataFrame], Column]


def _join(left: DataFrame, right: DataFrame, keys: list[str], condition: Condition | None) -> DataFrame:
    """Left join on equal ``keys`` plus an optional extra condition; ``right``'s copies of the keys are dropped."""
    if condition is None:
        return left.join(right, keys, "left")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"{k}_r")
    on = condition(left, renamed)
    for k in keys:
        on = on & (left[k] == renamed[f"{k}_r"])
    return left.join(renamed, on, "left").drop(*[f"{k}_r" for k in keys])


def salted_left_join(left: DataFrame, right: DataFrame, key: str, hot: DataFrame, buckets: int,
                     condition: Condition | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` (and ``condition``) with the rows of hot keys spread over ``buckets``.

    A left row of a hot key goes to the bucket given by a hash of its own
    values (deterministic, so a retried task sends it to the same bucket); the
    right rows of hot keys are copied to every bucket, other keys use bucket 0.
    Left rows with a NULL key match nothing and are spread in the same way.
    Every left row still meets every right row of its key exactly once."""
    flagged = F.broadcast(hot.withColumn("_hot", F.lit(True)))
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.join(flagged, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    salted_right = right.join(flagged, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    return _join(salted_left, salted_right, [key, "_salt"], condition).drop("_salt")


def left_lookup(left: DataFrame, right: DataFrame, left_key: Column, right_key: str,
                limit: int | None = None, condition: Condition | None = None) -> DataFrame:
    """``left`` LEFT OUTER JOIN ``right`` ON ``left_key = right[right_key]`` (AND ``condition``).

    Every left row stays; several matching right rows multiply it; a NULL key
    matches nothing. ``right`` should already be projected to the columns the
    caller needs; ``condition(left, right)`` may compare further columns. The
    right side is broadcast when its row count is within the limit, so the
    large side is never shuffled. Otherwise both sides are hash-partitioned on
    the key, with hot keys of the left side salted across buckets so that no
    single task receives a key holding a large share of the rows.
    """
    keyed = left.withColumn("_lookup_key", left_key)
    side = right.withColumnRenamed(right_key, "_lookup_key")
    if fits_broadcast(side, limit):
        return _join(keyed, F.broadcast(side), ["_lookup_key"], condition).drop("_lookup_key")
    # Stored once, because both sides must be salted by the same keys.
    ensure_checkpoint_dir(left.sparkSession)
    hot = hot_keys(keyed, "_lookup_key", _setting(left, "starmart.skew.hotRows", DEFAULT_HOT_ROWS)).checkpoint()
    buckets = _setting(left, "starmart.skew.buckets", DEFAULT_SALT_BUCKETS)
    return salted_left_join(keyed, side, "_lookup_key", hot, buckets, condition).drop("_lookup_key")
