"""Rankings: number aggregated rows 1, 2, ... by a metric, descending.

Ties are broken by the group keys ascending (code-point order) and null
metrics sort last, so ties still get different ranks and results are stable.
Rankings only ever run on aggregated rows. A top-k keeps the k best rows per
task before any exchange (``TakeOrderedAndProject`` for one ranking,
``WindowGroupLimit`` per group), so only k rows per task move; a full
ranking is range-partitioned so that no task holds more than its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, keys: Sequence[str]) -> list[Column]:
    return [F.col(metric).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def ranked(df: DataFrame, metric: str, keys: Sequence[str], k: int | None = None) -> DataFrame:
    """Add ``rank`` (BIGINT, first column); keep the best ``k`` rows when ``k`` is given.

    A top-k numbers its k rows after the limit. Without ``k`` every row is
    numbered by ``numbered_in_order``, which never gathers the rows in one task.
    """
    order = _order(metric, keys)
    if k is None:
        return numbered_in_order(df, order)
    top = df.orderBy(*order).limit(k)
    out = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return out.select("rank", *df.columns)


def numbered_in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` (which must be a total order) without one task.

    The rows are range-partitioned and sorted on the order, and checkpointed so
    that partition numbers and row positions stay fixed. A row's rank is the
    number of rows in earlier partitions (from a table with one row per
    partition, broadcast) plus its position in its own partition.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    indexed = ranged.select("*", F.spark_partition_id().alias("_part"),
                            F.monotonically_increasing_id().alias("_row"))
    sizes = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # The row id is (partition << 33) + position within the partition.
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    out = indexed.join(F.broadcast(offsets), "_part")
    return out.select((F.col("_offset") + position + F.lit(1)).cast("bigint").alias("rank"), *df.columns)


def ranked_within(df: DataFrame, groups: Sequence[str], metric: str, keys: Sequence[str],
                  k: int) -> DataFrame:
    """Top ``k`` rows per group with their ``rank`` inside the group."""
    w = Window.partitionBy(*groups).orderBy(*_order(metric, keys))
    out = df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    return out
