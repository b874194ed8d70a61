"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import materialize, skewed_join


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``), whole numbers; the component is its smallest node.

    In every round each node joins one of its neighbours or stays, whichever a
    hash puts first, and the links are redrawn between what the nodes joined, until
    none is left. The hash changes with the round, so the number of rounds grows
    with the logarithm of the nodes, in whatever order they are linked."""
    links = materialize(links.where("a <> b").select("a", "b").distinct())
    labels = None
    for turn in count():
        if links.isEmpty():
            break

        def ranked(node: str) -> Column:
            # Neither hash nor node is NULL; the node decides between equal hashes.
            return F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), F.col(node).alias("node"))

        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = materialize(both.groupBy("a").agg(F.min(ranked("b")).alias("first"))
                             .select("a", F.least(ranked("a"), F.col("first"))["node"].alias("to")))
        if labels is None:
            labels = joined.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            moved = skewed_join(labels.withColumnRenamed("component", "a"), _with_all(joined, labels), ["a"])
            labels = materialize(moved.select("node", F.col("to").alias("component")))
        redrawn = skewed_join(links, joined, ["a"]).select(F.col("to").alias("b2"), F.col("b").alias("a"))
        redrawn = skewed_join(materialize(redrawn), joined, ["a"]).select(F.col("b2").alias("a"), F.col("to").alias("b"))
        links = materialize(redrawn.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = materialize(labels.groupBy("component").agg(F.min("node").alias("smallest")))
    return skewed_join(labels, smallest, ["component"]).select("node", F.col("smallest").alias("component"))


def _with_all(joined: DataFrame, labels: DataFrame) -> DataFrame:
    """``joined`` plus the labels that have no links left and so keep their name."""
    settled = labels.select(F.col("component").alias("a")).distinct().join(joined, "a", "left_anti")
    return joined.unionByName(settled.withColumn("to", F.col("a")))
