"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.llm.storage import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Every node ties its larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Every node ties itself and its smaller neighbours to the smallest of them; ``a`` is the larger end."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    tied = links.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return tied.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node that has a smaller one.

    ``links`` has the columns ``a`` and ``b``, in any direction. Each turn
    shortens all paths; the links stop changing when they are stars around the
    roots, after a number of turns that grows with the logarithm of the size.
    """
    state = lambda x: tuple(x.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
    now = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before, after = None, state(now)
    while after[0] and after != before:
        now = stored(_small_star(_large_star(now)), "links")
        before, after = after, state(now)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
