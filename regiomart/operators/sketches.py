"""Approximate aggregates with stated error bounds.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
a group with few values keeps an exact list of hash coupons, so small cities
are counted exactly, and a large group switches to HLL registers with about
0.8% relative standard error at lgK = 14. Quantiles use Greenwald-Khanna
summaries (``percentile_approx``). All of them merge partial sketches
map-side, so a heavy group never gathers its raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch size: 2^14 registers, about 0.8% relative standard
# error, so a 5% bound is more than six standard errors away.
DISTINCT_LG_K = 14
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, keys: Sequence[str], column: str, out: str,
                    lg_k: int = DISTINCT_LG_K) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    sketches = df.where(cond).groupBy(*keys).agg(F.hll_sketch_agg(column, lg_k).alias("_sketch"))
    return sketches.select(*keys, F.hll_sketch_estimate("_sketch").cast("bigint").alias(out))


def approx_quantiles(df: DataFrame, keys: Sequence[str], column: str, quantiles: dict[str, float],
                     accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group: exact value count and approximate quantiles of ``column``."""
    known = df.where(F.col(column).isNotNull())
    qs = F.percentile_approx(column, list(quantiles.values()), accuracy)
    out = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("value_count"), qs.alias("_q"))
    return out.select(*keys, "value_count",
                      *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(quantiles)])


def heavy_hitters(df: DataFrame, key: str, min_share: float, out: str = "lines") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their row counts.

    The counts are exact: a ``groupBy`` with map-side partial counts keeps one
    row per key per task, however large a key's share, and the total is a
    scalar subquery. Exact counts satisfy any tolerance an estimate would.
    """
    total = df.agg(F.count(F.lit(1))).scalar()
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(out))
    return counts.where(F.col(out).cast("double") >= F.lit(float(min_share)) * total)
