"""The joins of the fact and the mart: single-key equi-joins, null keys match nothing.

No side is forced to broadcast. Spark does so when its statistics put a side
under ``spark.sql.autoBroadcastJoinThreshold``; otherwise the join is shuffled
and adaptive execution splits a skewed partition, such as a seller with a
large share of the lines, into several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key``; the left columns keep their order, the right side's new
    columns follow."""
    out = left.join(right, key, how)
    return out.select(*left.columns, *[c for c in right.columns if c not in left.columns])


def sold_by(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items whose seller is in ``sellers``; a seller listed twice adds no lines."""
    return items.join(sellers.select("seller_id"), "seller_id", "left_semi").select(*items.columns)


def with_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join: drops lines of unknown orders."""
    return _join(lines, orders, "order_id", "inner")


def with_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    return _join(lines, products, "product_id", "left")


def with_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left many-to-many join: an order with two reviews doubles its lines."""
    return _join(lines, reviews, "order_id", "left")


def with_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    return _join(lines, customers, "customer_id", "left")


def with_sellers(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    return _join(lines, sellers, "seller_id", "left")
