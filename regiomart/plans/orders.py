"""Single orders by the states of their sellers and their buyer, however many lines, reviews or repeated rows there are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.sources.tables import MarketplaceTables


def orders_by_seller_state(tables: MarketplaceTables) -> DataFrame:
    """The columns of each order, once for every ``seller_state`` among its lines; orders of unknown sellers drop out.

    An order's few states are gathered by ``order_id``, which the join with the
    orders uses as well.
    """
    sellers = tables.sellers.where("seller_state is not null").select("seller_id", "seller_state")
    states = tables.order_items.select("order_id", "seller_id").join(sellers, "seller_id").groupBy("order_id").agg(F.collect_set("seller_state").alias("_states"))
    return tables.order_headers.dropDuplicates(["order_id"]).join(states, "order_id").withColumn("seller_state", F.explode("_states")).drop("_states")


def orders_by_lane(tables: MarketplaceTables, *customer_columns: str) -> DataFrame:
    """``orders_by_seller_state`` with the buyer's ``customer_state`` and further columns; orders of unknown buyers drop out."""
    buyers = tables.customers.where("customer_state is not null").select("customer_id", "customer_state", *customer_columns).dropDuplicates(["customer_id"])
    return orders_by_seller_state(tables).join(buyers, "customer_id")


def purchase_month():
    """The first day of the month of purchase."""
    return F.trunc(F.to_date("order_purchase_timestamp"), "month")


#: ``lane_orders``: what ``orders_by_lane`` returns.
LANE_ORDERS_CTE = """lane_orders AS (
  SELECT o.*, s.seller_state, c.customer_state, c.customer_unique_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM (SELECT DISTINCT * FROM order_headers) o
  JOIN (SELECT DISTINCT order_id, seller_state FROM order_items JOIN sellers USING (seller_id) WHERE seller_state IS NOT NULL) s USING (order_id)
  JOIN (SELECT DISTINCT * FROM customers WHERE customer_state IS NOT NULL) c USING (customer_id))"""
