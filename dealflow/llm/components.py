"""Connected components of a graph given as a table of links.

Each round puts the nodes in a new pseudorandom order. Every node points at the
first one among itself and its neighbours, and the links are redrawn between those
targets; links inside one target vanish. Whatever the shape of the graph, a constant
share of its nodes is expected to vanish in a round, so rounds grow with the
logarithm of the longest chain. A node with very many links is reduced map-side.
Each round's targets and links are checkpointed to the shared folder, so a lost
executor repeats one round at most. Nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.sources.storage import ensure_checkpoint_dir


def contraction(pairs: DataFrame, number: int) -> DataFrame:
    """``node`` and its ``target`` in round ``number``. ``pairs`` holds every link both ways."""

    def place(node: str):
        return F.xxhash64(F.lit(number), node)

    first = pairs.groupBy("a").agg(F.min_by("b", place("b")).alias("b"), F.min(place("b")).alias("place"))
    return first.select(F.col("a").alias("node"), F.when(place("a") < F.col("place"), F.col("a")).otherwise(F.col("b")).alias("target"))


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has columns ``a`` and ``b``. Returns one row per linked node:
    ``node`` and ``component``, a node that all nodes of its component share."""
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select("a", "b")
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    rounds = [contraction(pairs, 0).checkpoint()]
    while True:
        ends = [rounds[-1].select(F.col("node").alias(c), F.col("target").alias(f"t{c}")) for c in "ab"]
        pairs = pairs.join(ends[0], "a").join(ends[1], "b").where("ta <> tb")
        pairs = pairs.select(F.col("ta").alias("a"), F.col("tb").alias("b")).distinct().checkpoint()
        if pairs.isEmpty():
            break
        rounds.append(contraction(pairs, len(rounds)).checkpoint())
    # from the last and smallest round back, each target is replaced by what became of it
    labels = rounds.pop().withColumnRenamed("target", "component")
    for earlier in reversed(rounds):
        later = labels.select(F.col("node").alias("target"), "component")
        labels = earlier.join(later, "target", "left").select("node", F.coalesce("component", "target").alias("component"))
    return labels
