"""Mixing sources to target weights by Poisson replication.

A source whose target share is twice its present share gets a mean repetition
rate of two. Each document's number of copies is drawn from the Poisson
distribution with its source's rate, by inverting the distribution at a
uniform number that a seeded hash of the document gives; the same documents
and seed always give the same mix. The copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.llm.storage import stored


def _poisson_distribution(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... until what is left is far below the hash's resolution."""
    most = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    begin = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("sums"))

    def step(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(rate) - F.log(k)
        total = done["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(done["sums"], F.array(total)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), most), begin, step, lambda done: done["sums"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, size: float = 1.0) -> DataFrame:
    """Per source: ``documents`` and the mean number of copies (``rate``) of each.

    ``weights`` are target shares by source, of any sum; sources they leave
    out get rate 0. Without them the target share is the present share to the
    power ``flatten``. The mix has about ``size`` times as many rows as ``docs``.
    """
    counts = docs.groupBy("source").agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weight = F.pow("documents", F.lit(flatten))
    else:
        listed = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else F.create_map().cast("map<string,double>")
        weight = F.coalesce(listed[F.col("source")].cast("double"), F.lit(0.0))
    weighed = stored(counts.withColumn("weight", weight), "source-counts")
    total = weighed.agg(F.sum("documents").alias("documents"), F.sum("weight").alias("weight")).first()
    rate = F.col("weight") / F.lit(float(total.weight or 1)) * F.lit(float(total.documents or 0) * size) / F.col("documents")
    return weighed.select("source", "documents", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.7, size: float = 1.0, seed: int = 7) -> DataFrame:
    """``docs`` with each row repeated as its source's rate asks, in a global random order.

    The columns stay as they are. Documents without a source form a source of
    their own, which only ``flatten`` can weigh. Rows that share a doc_id get
    the same number of copies.
    """
    rates = source_rates(docs, weights, flatten, size)
    curves = stored(rates.where("rate > 0").select(F.col("source").alias("_source"), _poisson_distribution(F.col("rate")).alias("_sums")), "source-curves")
    even = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    whole = docs.select(F.struct("*").alias("_row"), "source", even.alias("_even"), F.xxhash64("doc_id").alias("_id"))
    joined = whole.join(curves, F.col("source").eqNullSafe(F.col("_source")))
    copies = F.size(F.filter("_sums", lambda p: p < F.col("_even")))
    order = F.xxhash64(F.lit(seed + 1), "_id", "_copy")
    return (joined.withColumn("_copies", copies).where("_copies > 0")
            .select("_row", "_id", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .withColumn("_order", order).repartition("_order").sortWithinPartitions("_order").select("_row.*"))
