"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.frames import saved


def _stars(links: DataFrame, both: bool) -> DataFrame:
    """One step of the alternating method: each node's chosen neighbours are linked to its smallest neighbour.

    ``links`` has ``a`` > ``b``. With ``both`` the larger neighbours of every
    node move, else the smaller ones and the node itself.
    """
    pairs = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if both else links
    least = pairs.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.first("a")).alias("m"))
    found = pairs.join(least, F.col("a") == F.col("n"))
    if both:
        moved = found.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = found.select("b", "m").unionByName(least.select(F.col("n").alias("b"), "m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.filter(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every node of ``links`` that is not that smallest.

    ``links`` has two columns of longs, in any order and with repeats. Steps
    alternate until the links no longer change; they then form one star around
    each component's smallest node. Only minima are gathered at a node, so a
    node with very many links is summed up before it is shuffled. The links are
    written out after each round.
    """
    x, y = (F.col(f"`{c}`") for c in links.columns[:2])
    now = saved(links.filter(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    mark = lambda df: tuple(df.agg(F.count(F.lit(1)), F.sum(F.pmod(F.xxhash64("a", "b"), F.lit(1 << 30)))).first())
    before, state = None, mark(now)
    while state != before and state[0]:
        before = state
        now = saved(_stars(_stars(now, True), False), "links")
        state = mark(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
