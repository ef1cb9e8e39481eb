"""Streaming plans. Each takes the arriving rows as a streaming DataFrame and the
fixed lookups as batch tables, and returns an (unstarted) streaming DataFrame."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import revenue
from regiomart.operators import aggregates as A
from regiomart.operators.joins import with_customers, with_orders, with_sellers
from regiomart.plans.mart import build_mart
from regiomart.schemas import BUY, DEFAULT_STATE, DELIVERED, SELL
from regiomart.sources.tables import MarketplaceTables


def order_buyers(tables: MarketplaceTables) -> DataFrame:
    """The buyer's state of each order, ``order_id`` and ``customer_state``; repeated rows multiply."""
    return with_customers(tables.order_headers.select("order_id", "customer_id"),
                          tables.customers.select("customer_id", "customer_state")).select("order_id", "customer_state")


def seller_sales(items: DataFrame, buyers: DataFrame) -> DataFrame:
    """Running revenue and lines per seller and buyer state, given the ``order_buyers`` (reviews play no part).

    A busy seller's lines are added up before they are shuffled; joined with
    the sellers first, they would all go to one task.
    """
    lines = with_orders(items.select("order_id", "seller_id", "price"), buyers)
    return lines.groupBy("seller_id", "customer_state").agg(F.sum("price").alias("price"), F.count(F.lit(1)).alias("lines"))


def state_revenue(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sell-side and buy-side revenue and lines per state, from a batch of ``seller_sales``."""
    sales = with_sellers(sales, sellers.select("seller_id", "seller_state"))
    roles = sales.select("price", "lines", F.inline(F.array(
        F.struct(F.lit(SELL).alias("side"), F.col("seller_state").alias("state")),
        F.struct(F.lit(BUY).alias("side"), F.col("customer_state").alias("state")))))
    sell, buy = F.col("side") == F.lit(SELL), F.col("side") == F.lit(BUY)
    return roles.where(F.col("state").isNotNull()).groupBy("state").agg(
        revenue(sell).alias("sell_revenue"), revenue(buy).alias("buy_revenue"),
        F.sum(F.when(sell, F.col("lines")).otherwise(0)).alias("sell_lines"),
        F.sum(F.when(buy, F.col("lines")).otherwise(0)).alias("buy_lines"))


def mart_rows(items: DataFrame, tables: MarketplaceTables, state: str = DEFAULT_STATE) -> DataFrame:
    """Arriving lines of the state's sellers, enriched exactly as the batch mart."""
    return build_mart(dataclasses.replace(tables, order_items=items), state)


def route_late_rate(items: DataFrame, tables: MarketplaceTables, state: str = DEFAULT_STATE) -> DataFrame:
    delivered, late = A.late_counts()
    counts = mart_rows(items, tables, state).where(F.col("route").isNotNull()).groupBy("route").agg(
        delivered.alias("delivered_count"), late.alias("late_count"))
    return counts.withColumn("late_pct", A.late_pct_col(F.col("late_count"), F.col("delivered_count")))


def seller_review_scores(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Running mean review score per seller over (review, order line) pairs."""
    pairs = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_score").join(
        items.select("order_id", "seller_id"), "order_id", "inner")
    return pairs.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("scored_lines"), A.avg_of("review_score").alias("avg_review_score"))


def _day(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_purchase_timestamp").isNotNull()).withColumn(
        "day", F.to_date("order_purchase_timestamp"))


def daily_order_rows(orders: DataFrame) -> DataFrame:
    """Per purchase day: order rows (repeats included) and rows with status 'delivered'."""
    return _day(orders).groupBy("day").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("order_status") == F.lit(DELIVERED)).alias("delivered_rows"))


def daily_distinct_orders(orders: DataFrame) -> DataFrame:
    """Per purchase day: distinct orders. The de-duplication state is keyed by
    (day, order id), so a busy day is spread over many state partitions."""
    firsts = _day(orders).where(F.col("order_id").isNotNull()).dropDuplicates(["day", "order_id"])
    return firsts.groupBy("day").agg(F.count(F.lit(1)).alias("order_count"))
