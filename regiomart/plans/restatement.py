"""Revenue per state restated with each order line counted once, beside what was reported."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.functions import money_sum, ratio, revenue
from regiomart.plans.fact import build_fact
from regiomart.schemas import BUY, SELL
from regiomart.sources import MarketplaceTables

COUNTS = ("reported", "clean", "restated")


def restate_revenue(tables: MarketplaceTables, clean: MarketplaceTables) -> DataFrame:
    """Per state and side, the reported revenue and what repeated rows and further reviews had added to it.

    ``clean`` are the same tables without repeated rows. A state that only sells
    or only buys has a revenue of 0 on the other side. Lines are summed per pair
    of states first, so that all later steps handle a few thousand rows at most.
    """
    single = replace(clean, order_reviews=clean.order_reviews.where(F.lit(False)))
    lanes = reduce(DataFrame.unionByName, [
        build_fact(t).groupBy("seller_state", "customer_state").agg(revenue().alias("revenue")).withColumn("counted", F.lit(name))
        for name, t in zip(COUNTS, (tables, clean, single), strict=True)])
    nothing = F.lit(0).cast("decimal(22,2)")
    entry = lambda side, state, amount: F.struct(F.lit(side).alias("side"), F.col(state).alias("state"), amount.alias("amount"))
    entries = F.array(entry(SELL, "seller_state", F.col("revenue")), entry(BUY, "seller_state", nothing),
                      entry(BUY, "customer_state", F.col("revenue")), entry(SELL, "customer_state", nothing))
    sides = lanes.select("counted", F.inline(entries)).groupBy("state", "side").agg(
        *[money_sum("amount", F.col("counted") == name).alias(name) for name in COUNTS])
    share = lambda name: ratio(F.col(name), F.sum(name).over(Window.partitionBy("side")), 100.0).alias(f"{name}_share_pct")
    less = lambda a, b: (F.col(a) - F.col(b)).cast("decimal(23,2)")
    return sides.select(
        "state", "side", F.col("reported").alias("reported_revenue"), less("reported", "clean").alias("repeats_excess"),
        less("clean", "restated").alias("reviews_excess"), F.col("restated").alias("restated_revenue"),
        share("reported"), share("restated")).where(F.col("state").isNotNull())


def _lines_sql(counted: str, rows: str, reviews: str) -> str:
    table = lambda name: f"(SELECT {rows} FROM {name})"
    return f"""
SELECT '{counted}' AS counted, price, seller_state, customer_state FROM {table('order_items')}
JOIN {table('order_headers')} USING (order_id) LEFT JOIN {table('customers')} USING (customer_id) LEFT JOIN {table('sellers')} USING (seller_id)
{reviews and f"LEFT JOIN {table('order_reviews')} r USING (order_id)"}"""


def _sum_sql(counted: str) -> str:
    return f"coalesce(sum(price) FILTER (counted = '{counted}'), 0)"


REVENUE_RESTATEMENT_SQL = f"""
WITH lines AS ({_lines_sql('reported', '*', 'r')} UNION ALL {_lines_sql('clean', 'DISTINCT *', 'r')} UNION ALL {_lines_sql('restated', 'DISTINCT *', '')}),
roles AS (SELECT counted, price, seller_state AS state, 'sell' AS side FROM lines UNION ALL SELECT counted, price, customer_state, 'buy' FROM lines),
grid AS (SELECT DISTINCT state, side FROM (SELECT DISTINCT state FROM roles WHERE state IS NOT NULL), (VALUES ('sell'), ('buy')) s(side)),
sums AS (SELECT state, side, {_sum_sql('reported')} AS reported, {_sum_sql('clean')} AS clean, {_sum_sql('restated')} AS restated
  FROM grid LEFT JOIN roles USING (state, side) GROUP BY state, side),
total AS (SELECT {_sum_sql('reported')} AS reported, {_sum_sql('restated')} AS restated FROM lines)
SELECT state, side, CAST(s.reported AS DECIMAL(22,2)) AS reported_revenue, CAST(s.reported - clean AS DECIMAL(23,2)) AS repeats_excess,
  CAST(clean - s.restated AS DECIMAL(23,2)) AS reviews_excess, CAST(s.restated AS DECIMAL(22,2)) AS restated_revenue,
  CAST(s.reported AS DOUBLE) * 100.0 / nullif(CAST(t.reported AS DOUBLE), 0) AS reported_share_pct,
  CAST(s.restated AS DOUBLE) * 100.0 / nullif(CAST(t.restated AS DOUBLE), 0) AS restated_share_pct
FROM sums s, total t"""
