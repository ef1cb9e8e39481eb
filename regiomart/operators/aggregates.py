"""Aggregates over the mart or the fact.

Revenue is the sum of line prices only (freight excluded), for every status
and date; an empty or all-null sum is 0. A ticket is revenue over distinct
orders. Means are per row over the non-null values, so an order weighs by its
rows. Group keys that are null are dropped before grouping. Each aggregate is
one ``groupBy``/``agg`` pass with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import avg_of, ratio, revenue
from regiomart.schemas import BUY, LATE, NOT_DELIVERED, SELL


def _non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def total_revenue(df: DataFrame) -> DataFrame:
    return df.agg(revenue().alias("revenue"))


def order_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct("order_id").alias("order_count"))


def average_ticket(df: DataFrame) -> DataFrame:
    """Mean per-order price total: revenue over distinct orders; null when empty."""
    return df.agg(ticket_col().alias("avg_ticket"))


def ticket_col():
    """Revenue over distinct orders; an order whose prices are all null counts with total 0."""
    return ratio(F.coalesce(F.sum("price"), F.lit(0)), F.count_distinct("order_id"))


def route_summary(mart: DataFrame) -> DataFrame:
    return _non_null(mart, ["route"]).groupBy("route").agg(
        revenue().alias("revenue"),
        F.count("product_id").alias("item_count"),
        avg_of("delivery_days").alias("avg_delivery_days"),
        avg_of("promised_days").alias("avg_promised_days"),
        avg_of("review_score").alias("avg_review_score"),
    )


def late_counts(status_col: str = "deadline_status"):
    delivered = F.count_if(~F.col(status_col).eqNullSafe(F.lit(NOT_DELIVERED)))
    late = F.count_if(F.col(status_col) == F.lit(LATE))
    return delivered, late


def late_pct_col(late, delivered):
    """late x 100 / delivered; 0 when nothing was delivered."""
    return F.coalesce(ratio(late, delivered, 100.0), F.lit(0.0))


def late_rate(mart: DataFrame, by: Sequence[str] = ("route",)) -> DataFrame:
    """Per group: delivered rows, late rows and the late percentage (0 when none delivered)."""
    delivered, late = late_counts()
    out = _non_null(mart, by).groupBy(*by).agg(
        delivered.alias("delivered_count"), late.alias("late_count"))
    return out.withColumn("late_pct", late_pct_col(F.col("late_count"), F.col("delivered_count")))


def hub_stats(mart: DataFrame) -> DataFrame:
    """Per seller city: revenue, product lines, distinct sellers and mean line price."""
    return _non_null(mart, ["seller_city"]).groupBy("seller_city").agg(
        revenue().alias("revenue"),
        F.count("product_id").alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        ratio(F.sum("price"), F.count("price")).alias("avg_item_price"),
    )


def revenue_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _non_null(df, keys).groupBy(*keys).agg(revenue().alias("revenue"))


def line_count_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _non_null(df, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("line_count"))


def side_column(side: str) -> str:
    return {SELL: "seller_state", BUY: "customer_state"}[side]


def market_share(fact: DataFrame, state: str, side: str) -> DataFrame:
    """Side revenue of ``state`` and its percentage of national revenue, in one pass."""
    on_side = F.col(side_column(side)) == F.lit(state)
    out = fact.agg(revenue(on_side).alias("revenue"), revenue().alias("_national"))
    return out.select("revenue", ratio(F.col("revenue"), F.col("_national"), 100.0).alias("share_pct"))


def trade_balance(fact: DataFrame, state: str) -> DataFrame:
    """Revenue sold minus revenue bought by ``state``; negative is a deficit."""
    out = fact.agg(revenue(F.col("seller_state") == F.lit(state)).alias("sold"),
                   revenue(F.col("customer_state") == F.lit(state)).alias("bought"))
    return out.withColumn("balance", (F.col("sold") - F.col("bought")).cast("decimal(23,2)"))


def lead_time(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean delivery days per row (statuses ignored); null when no value."""
    if by:
        return _non_null(lines, by).groupBy(*by).agg(avg_of("delivery_days").alias("avg_delivery_days"))
    return lines.agg(avg_of("delivery_days").alias("avg_delivery_days"))


def city_ticket(lines: DataFrame, by: str) -> DataFrame:
    """Per city: distinct orders, revenue and revenue over orders."""
    out = _non_null(lines, [by]).groupBy(by).agg(
        F.count_distinct("order_id").alias("order_count"), revenue().alias("revenue"))
    return out.withColumn("avg_ticket", ratio(F.col("revenue"), F.col("order_count")))


def with_min_orders(lines: DataFrame, by: str, n: int) -> DataFrame:
    """Rows of groups with at least ``n`` distinct orders (null groups dropped).

    The qualifying keys come from one aggregate and are joined back with a
    semi join, so no group is ever gathered into one task.
    """
    keys = (_non_null(lines, [by]).groupBy(by).agg(F.count_distinct("order_id").alias("_orders"))
            .where(F.col("_orders") >= F.lit(n)).select(by))
    return lines.join(keys, by, "left_semi").select(*lines.columns)

