"""Category fit ranking: which product categories a state's sellers should recruit for.

For the focus state, each category bought by its customers is scored on
four signals, each turned into a percent rank among the state's categories:

- demand: revenue the state's customers spend on it;
- supply gap: that spend minus what the state's own sellers sell in it;
- delivery pain: mean delivery days of those purchases (slow imports are
  where a local seller wins);
- satisfaction gap: 5 minus the mean review score of those purchases.

``fit_score`` is the mean of the four percent ranks; ``rank`` orders the
categories by it (ties by name). All signals come from one pass over the
state's slice of the national fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.functions import revenue
from regiomart.operators import aggregates as A
from regiomart.schemas import DEFAULT_STATE


def category_fit_ranking(fact: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    buy = F.col("customer_state") == F.lit(state)
    sell = F.col("seller_state") == F.lit(state)
    local = fact.where((buy | sell) & F.col("product_category_name").isNotNull())
    signals = local.groupBy("product_category_name").agg(
        revenue(buy).alias("demand"), revenue(sell).alias("local_supply"),
        A.avg_of(F.when(buy, F.col("delivery_days"))).alias("avg_delivery_days"),
        A.avg_of(F.when(buy, F.col("review_score"))).alias("avg_review_score"),
        F.count_distinct(F.when(buy, F.col("order_id"))).alias("orders_bought"))
    signals = signals.where(F.col("orders_bought") > 0).withColumn(
        "supply_gap", (F.col("demand") - F.col("local_supply")).cast("decimal(23,2)"))
    # Percent ranks compare the categories of one state: a window over one
    # row per product category, bounded by the category catalogue.
    def pct(c: str):
        return F.percent_rank().over(Window.orderBy(F.col(c).asc_nulls_first()))

    scored = signals.withColumn("_satisfaction_gap", F.lit(5.0) - F.col("avg_review_score"))
    scored = scored.withColumn("fit_score", (pct("demand") + pct("supply_gap") + pct("avg_delivery_days")
                                             + pct("_satisfaction_gap")) / F.lit(4.0))
    ranked = scored.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("fit_score").desc(), F.col("product_category_name"))).cast("bigint"))
    return ranked.select("rank", "product_category_name", "fit_score", "demand", "local_supply", "supply_gap",
                         "avg_delivery_days", "avg_review_score", "orders_bought")
