"""Single-pass long reports.

A report over the mart or the fact has many sections (totals, per-route,
per-city, per-category figures). Computing each section as its own query
would read and join the input once per section. Here every input row instead
emits one tagged entry per section it belongs to, ``(kind, key...)``, and a
single aggregation computes every section's figures at once. That small
aggregated table is checkpointed, and the sections read it: top-k sections
keep k rows per section before any exchange, a full ranking is numbered over
range partitions, and the remaining rows need no ordering at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiomart.schemas import REPORT_SCHEMA


def entry(kind: str, when: Column | None = None, key1: Column | None = None, key2: Column | None = None,
          **values: Column) -> Column:
    """A tagged entry; ``when`` false or null drops it, a null key drops a keyed entry."""
    fields = [F.lit(kind).alias("kind"),
              (key1 if key1 is not None else F.lit(None)).cast("string").alias("key1"),
              (key2 if key2 is not None else F.lit(None)).cast("string").alias("key2")]
    fields += [v.alias(k) for k, v in values.items()]
    cond = F.lit(True) if when is None else when
    if key1 is not None:
        cond = cond & key1.isNotNull()
    if key2 is not None:
        cond = cond & key2.isNotNull()
    return F.when(cond, F.struct(*fields))


def tagged(df: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """One row per (input row, entry that applies to it)."""
    arr = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return df.select(F.inline(arr))


def rank_in_kind(metric: str, eligible: Column | None = None) -> Column:
    """Row number within the section by ``metric`` descending, keys ascending; rows
    that are not ``eligible`` sort after all eligible ones."""
    order = [F.col(metric).desc_nulls_last(), F.col("key1").asc_nulls_last(), F.col("key2").asc_nulls_last()]
    if eligible is not None:
        order = [eligible.desc()] + order
    return F.row_number().over(Window.partitionBy("kind").orderBy(*order)).cast("bigint")


def top_in_kind(g: DataFrame, kinds: Sequence[str], metric: str, k: int, rank_name: str,
                eligible: Column | None = None) -> DataFrame:
    """The ``k`` best rows of each listed section by ``metric``, with their rank.

    The filter on the row number sits right above the window, so Spark keeps
    only k rows per section in each task before the exchange.
    """
    rows = g.where(F.col("kind").isin(*kinds))
    if eligible is not None:
        rows = rows.where(eligible)
    return rows.withColumn(rank_name, rank_in_kind(metric)).where(F.col(rank_name) <= k)


def numbered_kind(g: DataFrame, kind: str, metric: str, rank_name: str) -> DataFrame:
    """Every row of one section numbered by ``metric``, spread over range partitions."""
    from regiomart.operators.rankings import numbered_in_order
    rows = g.where(F.col("kind") == kind)
    order = [F.col(metric).desc_nulls_last(), F.col("key1").asc_nulls_last(), F.col("key2").asc_nulls_last()]
    return numbered_in_order(rows, order).withColumnRenamed("rank", rank_name)


def report_row(section: str, metric: str, value: Column, when: Column | None = None,
               rank: Column | None = None, label: Column | None = None) -> Column:
    return F.when(F.lit(True) if when is None else when, F.struct(
        F.lit(section).alias("section"),
        (rank if rank is not None else F.lit(None)).cast("bigint").alias("rank"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        F.lit(metric).alias("metric"),
        value.cast("double").alias("value")))


def emit(df: DataFrame, rows: Sequence[Column]) -> DataFrame:
    out = df.select(F.inline(F.filter(F.array(*rows), lambda r: r.isNotNull())))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_SCHEMA])
