"""Delivery times that take orders still under way into account (a Kaplan-Meier estimate)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.functions import floored_days
from regiomart.plans.duckdb_sql import days_sql
from regiomart.plans.orders import orders_by_seller_state, purchase_month
from regiomart.sources.tables import MarketplaceTables

REPORT_TIME = dt.datetime(2018, 7, 1)
NEVER_DELIVERED = ("delivered", "canceled", "unavailable")  # if they have no delivery time
ROUNDING = 1e-9


def lead_time_with_open_orders(tables: MarketplaceTables, at: dt.datetime = REPORT_TIME) -> DataFrame:
    """Per seller state and month of purchase, the days in which half and nine tenths of the orders arrive, as known at time ``at``.

    An order not delivered by then has waited for a known number of days and
    counts among those waiting until that day, so that slow deliveries are not
    left out while they are under way. ``delivered_p50_days`` is what the
    delivered orders alone would tell. A percentile is null where fewer have
    arrived.
    """
    placed, delivered, now = F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"), F.lit(at)
    gone = delivered.isNull() & F.col("order_status").isin(*NEVER_DELIVERED)
    known = (orders_by_seller_state(tables).where((placed < now) & ~F.coalesce(gone, F.lit(False)))
             .withColumn("done", F.coalesce(delivered < now, F.lit(False)))
             .select("seller_state", purchase_month().alias("month"), "done", floored_days(placed, F.when(F.col("done"), delivered).otherwise(now)).alias("days")))
    # From here on there is a row per state, month and number of days.
    days = known.groupBy("seller_state", "month", "days").agg(F.count_if("done").alias("done"), F.count_if(~F.col("done")).alias("open"))
    month = Window.partitionBy("seller_state", "month")
    waiting = lambda c: F.sum(c).over(month.orderBy(F.desc("days")))
    left = lambda among: F.product(F.when(F.col("done") > 0, 1 - F.col("done") / waiting(among)).otherwise(1.0)).over(month.orderBy("days"))
    curves = days.withColumn("left", left(F.col("done") + F.col("open"))).withColumn("left_of_delivered", left(F.col("done")))
    first = lambda curve, share: F.min(F.when((F.col("done") > 0) & (F.col(curve) <= share + ROUNDING), F.col("days")))
    return curves.groupBy("seller_state", "month").agg(
        F.sum(F.col("done") + F.col("open")).alias("order_count"), F.sum("open").alias("open_orders"),
        first("left", 0.5).alias("p50_days"), first("left", 0.1).alias("p90_days"), first("left_of_delivered", 0.5).alias("delivered_p50_days"))


LEAD_TIME_WITH_OPEN_ORDERS_SQL = f"""
WITH known AS (
  SELECT seller_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
    coalesce(order_delivered_customer_date < TIMESTAMP '2018-07-01', false) AS done,
    CASE WHEN order_delivered_customer_date < TIMESTAMP '2018-07-01' THEN {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')}
      ELSE {days_sql('order_purchase_timestamp', "TIMESTAMP '2018-07-01'")} END AS days
  FROM (SELECT DISTINCT * FROM order_headers) JOIN (SELECT DISTINCT order_id, seller_state FROM order_items JOIN sellers USING (seller_id) WHERE seller_state IS NOT NULL) USING (order_id)
  WHERE order_purchase_timestamp < TIMESTAMP '2018-07-01'
    AND NOT (order_delivered_customer_date IS NULL AND coalesce(order_status IN ('delivered', 'canceled', 'unavailable'), false))),
steps AS (SELECT DISTINCT seller_state, month, days AS day FROM known WHERE done),
parts AS (SELECT s.seller_state, s.month, day, 1 - count(*) FILTER (done AND days = day) / count(*)::DOUBLE AS kept,
    1 - count(*) FILTER (done AND days = day) / (count(*) FILTER (done))::DOUBLE AS kept_delivered
  FROM steps s JOIN known k ON k.seller_state = s.seller_state AND k.month = s.month AND k.days >= day GROUP BY ALL),
curves AS (SELECT a.seller_state, a.month, a.day, list_product(list(b.kept)) AS waiting, list_product(list(b.kept_delivered)) AS waiting_delivered
  FROM parts a JOIN parts b ON a.seller_state = b.seller_state AND a.month = b.month AND b.day <= a.day GROUP BY ALL)
SELECT seller_state, month, order_count, open_orders, p50_days, p90_days, delivered_p50_days
FROM (SELECT seller_state, month, count(*) AS order_count, count(*) FILTER (NOT done) AS open_orders FROM known GROUP BY ALL)
LEFT JOIN (SELECT seller_state, month, min(day) FILTER (waiting <= 0.5 + 1e-9) AS p50_days, min(day) FILTER (waiting <= 0.1 + 1e-9) AS p90_days,
  min(day) FILTER (waiting_delivered <= 0.5 + 1e-9) AS delivered_p50_days FROM curves GROUP BY ALL) USING (seller_state, month)"""
