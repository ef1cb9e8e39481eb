"""Seller recruitment targets for a state.

The categories where the state's customers buy most beyond what its own
sellers sell (the supply gap) are where new local supply would keep spending
in the state. For each of the ``k_categories`` largest gaps, the sellers
outside the state that sell most in that category, with their revenue,
orders and mean review score, are the candidates to attract or to learn from.
Both rankings keep only their top rows per group before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import avg_of, revenue
from regiomart.operators.rankings import ranked, ranked_within
from regiomart.schemas import DEFAULT_STATE

TOP_CATEGORIES = 10
SELLERS_PER_CATEGORY = 5


def seller_recruitment_targets(fact: DataFrame, state: str = DEFAULT_STATE, k_categories: int = TOP_CATEGORIES,
                               k_sellers: int = SELLERS_PER_CATEGORY) -> DataFrame:
    buy = F.col("customer_state") == F.lit(state)
    sell = F.col("seller_state") == F.lit(state)
    # Both rankings come from this one table, so that the fact is built once.
    g = (fact.where(F.col("product_category_name").isNotNull()).groupBy("product_category_name", "seller_id")
         .agg(revenue(buy).alias("bought"), revenue(sell).alias("sold"), F.max("seller_state").alias("seller_state"),
              revenue().alias("seller_revenue"), F.count_distinct("order_id").alias("seller_orders"),
              avg_of("review_score").alias("avg_review_score")).checkpoint())
    gaps = (g.groupBy("product_category_name")
            .agg((F.sum("bought") - F.sum("sold")).cast("decimal(23,2)").alias("gap")).where(F.col("gap") > 0))
    top_gaps = ranked(gaps, "gap", ["product_category_name"], k_categories).select(
        F.col("rank").alias("category_rank"), "product_category_name", "gap")
    sellers = (g.where(F.col("seller_state").isNotNull() & ~sell & F.col("seller_id").isNotNull()).drop("bought", "sold")
               .join(top_gaps.select("product_category_name"), "product_category_name", "left_semi"))
    best = ranked_within(sellers, ["product_category_name"], "seller_revenue", ["seller_id"], k_sellers)
    return top_gaps.join(best, "product_category_name").select(
        "category_rank", "product_category_name", "gap", F.col("rank").alias("seller_rank"), "seller_id",
        "seller_state", "seller_revenue", "seller_orders", "avg_review_score")


SELLER_RECRUITMENT_TARGETS_SQL = """
SELECT * FROM (
WITH gaps AS (
  SELECT product_category_name,
         CAST(coalesce(sum(CASE WHEN customer_state = 'BA' THEN price END), 0)
              - coalesce(sum(CASE WHEN seller_state = 'BA' THEN price END), 0) AS DECIMAL(23,2)) AS gap
  FROM fact WHERE product_category_name IS NOT NULL AND (customer_state = 'BA' OR seller_state = 'BA')
  GROUP BY product_category_name),
top_gaps AS (
  SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY gap DESC NULLS LAST, product_category_name ASC NULLS LAST) AS BIGINT)
             AS category_rank, product_category_name, gap
    FROM gaps WHERE gap > 0) WHERE category_rank <= 10),
sellers AS (
  SELECT product_category_name, seller_id, max(seller_state) AS seller_state,
         CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS seller_revenue,
         CAST(count(DISTINCT order_id) AS BIGINT) AS seller_orders, avg(review_score) AS avg_review_score
  FROM fact
  WHERE product_category_name IN (SELECT product_category_name FROM top_gaps)
    AND seller_state IS NOT NULL AND seller_state <> 'BA' AND seller_id IS NOT NULL
  GROUP BY product_category_name, seller_id),
best AS (
  SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY product_category_name
                                      ORDER BY seller_revenue DESC NULLS LAST, seller_id ASC NULLS LAST) AS BIGINT)
                AS seller_rank
    FROM sellers) WHERE seller_rank <= 5)
SELECT t.category_rank, t.product_category_name, t.gap, b.seller_rank, b.seller_id, b.seller_state,
       b.seller_revenue, b.seller_orders, b.avg_review_score
FROM top_gaps t JOIN best b ON t.product_category_name = b.product_category_name)"""
