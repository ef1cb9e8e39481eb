"""The order ledger: one row per order with its value, freight, dispatch, delivery and review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.functions import avg_of, floored_days, money_sum, revenue
from regiomart.operators.derive import with_day_counts, with_deadline_status
from regiomart.plans.duckdb_sql import days_sql, status_sql
from regiomart.sources import MarketplaceTables, read_stored, store_table
from regiomart.sources.arranged import read_arranged, store_arranged

ARRANGED = {
    "order_headers": ("order_id", "order_status", "order_purchase_timestamp", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("order_id", "order_item_id", "seller_id", "price", "freight_value"),
    "order_reviews": ("order_id", "review_id", "review_score"),
}


def arrange_orders(tables: MarketplaceTables, root: str | None = None) -> None:
    """Store orders, lines and reviews by ``order_id``. Each is shuffled here once, and not again by what joins them."""
    for name, columns in ARRANGED.items():
        store_arranged(tables.get(name).select(*columns), f"by_order/{name}", "order_id", root=root)


def order_ledger(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The ledger (lazy), from the tables that ``arrange_orders`` has stored.

    Repeated rows count once. Orders without lines or reviews have counts of 0;
    lines and reviews of unknown orders are left out.
    """
    orders, lines, reviews = (read_arranged(spark, f"by_order/{name}", "order_id", root) for name in ARRANGED)
    lines = lines.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.size(F.collect_set("seller_id")).cast("bigint").alias("seller_count"), revenue().alias("revenue"), money_sum("freight_value").alias("freight"))
    reviews = reviews.dropDuplicates(["order_id", "review_id"]).groupBy("order_id").agg(F.count(F.lit(1)).alias("review_count"), avg_of("review_score").alias("avg_review_score"))
    dispatch = floored_days(F.col("order_purchase_timestamp"), F.col("order_delivered_carrier_date"))
    orders = with_deadline_status(with_day_counts(orders.dropDuplicates(["order_id"]))).withColumn("dispatch_days", dispatch)
    none = lambda name, kind="bigint": F.coalesce(name, F.lit(0)).cast(kind).alias(name)
    return orders.join(lines, "order_id", "left").join(reviews, "order_id", "left").select(
        "order_id", "order_purchase_timestamp", none("line_count"), none("seller_count"), none("revenue", "decimal(22,2)"), none("freight", "decimal(22,2)"),
        "dispatch_days", "delivery_days", "deadline_status", none("review_count"), "avg_review_score")


def build_ledger(spark: SparkSession, tables: MarketplaceTables, root: str | None = None) -> DataFrame:
    """Store the arranged tables and the ledger made from them; returns it as read back."""
    arrange_orders(tables, root)
    store_table(order_ledger(spark, root), "order_ledger", root)
    return read_stored(spark, "order_ledger", root=root)


_DELIVERY, _PROMISE = (days_sql("order_purchase_timestamp", end) for end in ("order_delivered_customer_date", "order_estimated_delivery_date"))
ORDER_LEDGER_SQL = f"""
SELECT order_id, order_purchase_timestamp, coalesce(line_count, 0) AS line_count, coalesce(seller_count, 0) AS seller_count,
  CAST(coalesce(revenue, 0) AS DECIMAL(22,2)) AS revenue, CAST(coalesce(freight, 0) AS DECIMAL(22,2)) AS freight,
  {days_sql('order_purchase_timestamp', 'order_delivered_carrier_date')} AS dispatch_days, {_DELIVERY} AS delivery_days, {status_sql(_DELIVERY, _PROMISE)} AS deadline_status,
  coalesce(review_count, 0) AS review_count, avg_review_score
FROM (SELECT DISTINCT * FROM order_headers)
LEFT JOIN (SELECT order_id, count(*) AS line_count, count(DISTINCT seller_id) AS seller_count, sum(price) AS revenue, sum(freight_value) AS freight
  FROM (SELECT DISTINCT * FROM order_items) GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, count(*) AS review_count, avg(review_score) AS avg_review_score FROM (SELECT DISTINCT * FROM order_reviews) GROUP BY order_id) USING (order_id)"""
