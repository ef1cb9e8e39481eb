"""Next-month revenue forecast per product category bought by a state's customers.

Series: monthly revenue per category over the state's buy side, with every
month from the fact's first to its last month present (0 where nothing was
bought). The last month M is the target; only the months before it are used.

Model: the median of the last k months, with k chosen by a rolling one-step
backtest over the training months, pooled over all categories (the k with the
least total absolute error wins, the shorter one on a tie). The median is the
forecast with the least absolute error, and sparse categories that sell in
fewer than half of the months get 0. Early months are forecast from as many
months as there are, so short histories need no other rule. Everything runs as
window functions over one category's series at a time, so the work per task is
one series, however many lines the fact holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.schemas import DEFAULT_STATE

WINDOWS: tuple[int, ...] = (3, 4, 6, 9, 12)


def monthly_series(fact: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """``(product_category_name, month, revenue, is_target)`` with every month of the fact's span.

    One aggregation pass over the fact gives revenue per (category, month) of
    the state's purchases, plus one row per month for every other line (null
    category), which carries the fact's month span. That small table is
    checkpointed, and the span, the category list and the zero-filled grid
    come from it.
    """
    month = F.trunc(F.to_date("order_purchase_timestamp"), "month")
    bought = (F.col("customer_state") == F.lit(state)) & F.col("product_category_name").isNotNull()
    monthly = (fact.where(month.isNotNull())
               .groupBy(F.when(bought, F.col("product_category_name")).alias("product_category_name"),
                        month.alias("month"))
               .agg(F.coalesce(F.sum(F.when(bought, F.col("price"))), F.lit(0)).cast("double").alias("revenue"))
               .checkpoint())
    first = monthly.agg(F.min("month")).scalar()
    last = monthly.agg(F.max("month")).scalar()
    actual = monthly.where(F.col("product_category_name").isNotNull())
    categories = actual.where(F.col("month") < last).select("product_category_name").distinct()
    grid = categories.select("product_category_name",
                             F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return (grid.join(actual, ["product_category_name", "month"], "left")
            .select("product_category_name", "month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
            .withColumn("is_target", F.col("month") == last))


def category_demand_forecast(fact: DataFrame, state: str = DEFAULT_STATE,
                             windows: Sequence[int] = WINDOWS) -> DataFrame:
    series = monthly_series(fact, state)
    by_month = Window.partitionBy("product_category_name").orderBy("month")

    def median(k: int):
        before = F.array_sort(F.collect_list("revenue").over(by_month.rowsBetween(-k, -1)))
        n = F.size(before)
        return F.when(n > 0, (F.get(before, F.floor((n - 1) / 2).cast("int")) + F.get(before, F.floor(n / 2).cast("int"))) / 2)

    forecasts = series.select("*", *[median(k).alias(f"median{k}") for k in windows]).select(
        "product_category_name", "month", "revenue", "is_target",
        F.inline(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"median{k}").alias("forecast")) for k in windows])))
    # Each k's error over the training months; the target month's revenue plays no part.
    error = F.sum(F.when(~F.col("is_target"), F.abs(F.col("forecast") - F.col("revenue"))))
    chosen = forecasts.groupBy("k").agg(error.alias("error")).orderBy(F.col("error").asc_nulls_last(), "k").limit(1).select("k")
    return forecasts.where("is_target").join(F.broadcast(chosen), "k").select(
        "product_category_name", "month", F.greatest(F.coalesce("forecast", F.lit(0.0)), F.lit(0.0)).alias("forecast_revenue"))
