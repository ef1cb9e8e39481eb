"""Trade rank: where marketplace spending flows, as a PageRank over states.

Nodes are the states; an edge b -> s carries the revenue that customers of b
spend with sellers of s (self-loops included). A random walk follows spending
with probability 0.85 and jumps to a uniformly chosen state otherwise; a state
whose customers spent nothing spreads its weight evenly. The stationary weight
of each state is its trade rank (ranks sum to 1).

The heavy work is one aggregation of the fact into the edge table, whose size
depends only on the number of states. A step of the walk is a linear map over
the states; squaring it doubles the steps it covers, so eight small joins
stand for 256 steps. Each square is checkpointed, which keeps plans short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAMPING = 0.85
DOUBLINGS = 8  # 256 steps leave an error of about 0.85 ** 256, below a double's resolution


def spending_graph(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes(state), edges(src, dst, p))`` with ``p`` = w(src, dst) / W(src).

    One aggregation pass over the fact, per (customer state, seller state)
    with null states kept, gives a table of at most (states + 1)^2 rows; it
    is checkpointed and both the nodes and the edges come from it.
    """
    pairs = (fact.groupBy("customer_state", "seller_state")
             .agg(F.coalesce(F.sum("price"), F.lit(0)).cast("double").alias("w"))
             .checkpoint())
    nodes = (pairs.select(F.inline(F.array(F.struct(F.col("seller_state").alias("state")),
                                           F.struct(F.col("customer_state").alias("state")))))
             .where(F.col("state").isNotNull()).distinct())
    weights = (pairs.where(F.col("customer_state").isNotNull() & F.col("seller_state").isNotNull()
                           & (F.col("w") > 0))
               .select(F.col("customer_state").alias("src"), F.col("seller_state").alias("dst"), "w"))
    out_weight = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    edges = weights.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    return nodes, edges


def _squared(steps: DataFrame) -> DataFrame:
    """The map applied twice: one join and one aggregate."""
    a, b = steps.alias("a"), steps.alias("b")
    return (a.join(b, F.col("a.source").eqNullSafe(F.col("b.target")))
            .groupBy(F.col("a.target").alias("target"), F.col("b.source").alias("source"))
            .agg(F.sum(F.col("a.v") * F.col("b.v")).alias("v")))


def trade_rank(fact: DataFrame) -> DataFrame:
    """``(state, trade_rank)``.

    When states that spent nothing spread their weight evenly, as the random
    jump does, the stationary weights are the solution of
    x = (1 - d) / N + d * P^T x (P without rows for those states), scaled to
    sum 1. The map's rows (target, source, v) add ``v`` times the source's
    weight to the target; the null source stands for the constant 1.
    """
    nodes, edges = spending_graph(fact)
    nobody = F.lit(None).cast("string")
    jump = nodes.select("state", nobody.alias("source"), (F.lit(1.0 - DAMPING) / F.count(F.lit(1)).over(Window.partitionBy())).alias("v"))
    constant = nodes.sparkSession.range(1).select(nobody.alias("target"), nobody.alias("source"), F.lit(1.0).alias("v"))
    steps = edges.select(F.col("dst").alias("target"), F.col("src").alias("source"), (F.lit(DAMPING) * F.col("p")).alias("v")).union(jump).union(constant).checkpoint()
    for _ in range(DOUBLINGS):
        steps = _squared(steps).checkpoint()
    ranks = steps.where("source is null and target is not null")
    return ranks.select(F.col("target").alias("state"), (F.col("v") / F.sum("v").over(Window.partitionBy())).alias("trade_rank"))
