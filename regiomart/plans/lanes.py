"""Lanes between states over time: stored monthly summaries, and the month in which a lane's lateness changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiomart.operators.derive import deadline_status_col, delivery_days_col, promised_days_col
from regiomart.plans.duckdb_sql import days_sql, status_sql
from regiomart.plans.orders import LANE_ORDERS_CTE, orders_by_lane, purchase_month
from regiomart.schemas import LATE, NOT_DELIVERED
from regiomart.sources import MarketplaceTables, fs, read_stored, store_table

LANE = ["seller_state", "customer_state"]
SUMMARIES = "lane_summaries"
BUYERS_LOG_SIZE = 18  # exact up to 2**18 buyers, then within 0.2 % (one standard error)
DAYS_SIZE = 800  # ranks within 0.4 %
SAME = 1e-9


def _month_names(spark: SparkSession, root: str | None) -> dict[str, str]:
    try:
        return {r.month: r.folder for r in read_stored(spark, SUMMARIES, root=root).collect()}
    except FileNotFoundError:
        return {}


def add_lane_summaries(spark: SparkSession, tables: MarketplaceTables, months: list[str] | None = None, root: str | None = None) -> list[str]:
    """Summarise the orders of some months (``'2017-07'``) per lane, by default of all months not stored yet, and return these months.

    A summary holds the number of orders, a sketch of the buyers and one of the
    delivery days. Both kinds of sketches can be merged, so any period is
    answered from them. Months already stored stay as they are unless they are
    named, which takes in orders that came late. A small table lists the folder
    of each month; it is replaced last, so readers never see half a month.
    """
    stored = _month_names(spark, root)
    orders = orders_by_lane(tables, "customer_unique_id").withColumn("month", F.date_format("order_purchase_timestamp", "yyyy-MM")).where("month is not null")
    orders = orders.where(F.col("month").isin(months) if months is not None else ~F.col("month").isin(list(stored)))
    summaries = orders.groupBy("month", *LANE).agg(
        F.count(F.lit(1)).alias("order_count"), F.theta_sketch_agg("customer_unique_id", BUYERS_LOG_SIZE).alias("buyers"),
        F.count(delivery_days_col()).alias("delivered"), F.kll_sketch_agg_bigint(delivery_days_col(), DAYS_SIZE).alias("days"))
    # A few hundred lanes a month.
    folder = store_table(summaries.repartition("month"), f"{SUMMARIES}_by_month", root, ["month"])
    added = [d.removeprefix("month=") for d in fs.list_dirs(spark, folder) if d.startswith("month=")]
    listed = stored | {m: f"{folder}/month={m}" for m in added}
    if added or not stored:
        store_table(spark.createDataFrame(list(listed.items()), "month string, folder string").coalesce(1), SUMMARIES, root)
    return sorted(added)


def lane_summaries(spark: SparkSession, first: str, last: str, root: str | None = None) -> DataFrame:
    """Orders, buyers and delivery days of each lane from month ``first`` to ``last``, from the stored summaries alone.

    ``shared_buyers`` also bought in the opposite direction: in the lane from
    the customers' state to itself. Counts of orders are exact, those of buyers
    beyond 262,144 are estimates. Raises when nothing is stored.
    """
    folders = [r.folder for r in read_stored(spark, SUMMARIES, root=root).where(F.col("month").between(first, last)).collect()]
    schema = "seller_state string, customer_state string, order_count bigint, buyers binary, delivered bigint, days binary"
    months = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    lanes = months.groupBy(*LANE).agg(
        F.sum("order_count").alias("order_count"), F.theta_union_agg("buyers", BUYERS_LOG_SIZE).alias("buyers"),
        F.sum("delivered").alias("delivered"), F.kll_merge_agg_bigint("days", DAYS_SIZE).alias("days"))
    local = lanes.where("seller_state = customer_state").select("customer_state", F.col("buyers").alias("locals"))
    shared = F.when(F.col("seller_state") == F.col("customer_state"), F.theta_sketch_estimate("buyers")).when(
        F.col("locals").isNull(), 0).otherwise(F.theta_sketch_estimate(F.theta_intersection("buyers", "locals")))
    quantile = lambda q: F.when(F.col("delivered") > 0, F.kll_sketch_get_quantile_bigint("days", F.lit(q)))
    return lanes.join(local, "customer_state", "left").select(
        *LANE, "order_count", F.theta_sketch_estimate("buyers").alias("buyers"), shared.cast("bigint").alias("shared_buyers"), quantile(0.5).alias("p50_days"), quantile(0.9).alias("p90_days"))


def lateness_shifts(tables: MarketplaceTables) -> DataFrame:
    """For each lane the month from which deliveries were more or less often late than before.

    Every month but the lane's first parts its delivered orders into those
    before it and the rest. ``strength`` is the chi-square statistic of the two
    late shares; the month where it is greatest counts, the earliest among
    equals. Lanes that were always or never late, or have a single month, have
    no shift.
    """
    status = deadline_status_col(delivery_days_col(), promised_days_col())
    months = (orders_by_lane(tables).where(status != NOT_DELIVERED).groupBy(*LANE, purchase_month().alias("shift_month"))
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(status == LATE).alias("late")))
    # A row per lane and month is left.
    lane = Window.partitionBy(*LANE)
    before = lane.orderBy("shift_month").rowsBetween(Window.unboundedPreceding, -1)
    parts = months.select(*LANE, "shift_month", *[F.sum(c).over(w).alias(f"{c}{i}") for c in ("n", "late") for i, w in (("1", before), ("_all", lane))])
    parts = parts.where("n1 is not null and late_all > 0 and late_all < n_all").withColumns({"n2": F.expr("n_all - n1"), "late2": F.expr("late_all - late1")})
    share = F.col("late_all") / F.col("n_all")
    p1, p2 = F.col("late1") / F.col("n1"), F.col("late2") / F.col("n2")
    parts = parts.withColumn("strength", F.col("n1") * F.col("n2") / F.col("n_all") * (p1 - p2) ** 2 / (share * (1 - share)))
    strongest = parts.withColumn("_most", F.max("strength").over(lane)).where(F.col("strength") >= F.col("_most") * (1 - SAME))
    first = strongest.withColumn("_first", F.min("shift_month").over(lane)).where("shift_month = _first")
    return first.select(*LANE, "shift_month", "strength", F.col("n1").alias("orders_before"), F.col("n2").alias("orders_after"),
                        (p1 * 100).alias("late_pct_before"), (p2 * 100).alias("late_pct_after"))


PERIOD = ("2017-07", "2017-12")

#: Buyers and orders are exact here, and so are the percentiles' neighbours.
LANE_PERIOD_SQL = f"""
WITH {LANE_ORDERS_CTE},
period AS (SELECT *, {days_sql('order_purchase_timestamp', 'order_delivered_customer_date')} AS days FROM lane_orders WHERE month BETWEEN DATE '2017-07-01' AND DATE '2017-12-01'),
buyers AS (SELECT DISTINCT seller_state, customer_state, customer_unique_id FROM period)
SELECT seller_state, customer_state, order_count, buyers, shared_buyers, days FROM
  (SELECT seller_state, customer_state, count(*) AS order_count, list_sort(list(days) FILTER (days IS NOT NULL)) AS days FROM period GROUP BY ALL)
JOIN (SELECT b.seller_state, b.customer_state, count(*) AS buyers, count(l.customer_unique_id) AS shared_buyers FROM buyers b
  LEFT JOIN (SELECT customer_state, customer_unique_id FROM buyers WHERE seller_state = customer_state) l USING (customer_state, customer_unique_id) GROUP BY ALL) USING (seller_state, customer_state)"""

LATENESS_SHIFTS_SQL = f"""
WITH {LANE_ORDERS_CTE},
judged AS (SELECT seller_state, customer_state, month, {status_sql(days_sql('order_purchase_timestamp', 'order_delivered_customer_date'), days_sql('order_purchase_timestamp', 'order_estimated_delivery_date'))} AS status FROM lane_orders),
months AS (SELECT seller_state, customer_state, month, count(*) AS n, count(*) FILTER (status = 'late') AS late FROM judged WHERE status <> 'not_delivered' GROUP BY ALL),
splits AS (SELECT a.seller_state, a.customer_state, a.month, sum(b.n) FILTER (b.month < a.month)::DOUBLE AS n1, sum(b.n) FILTER (b.month >= a.month)::DOUBLE AS n2,
    sum(b.late) FILTER (b.month < a.month) / n1 AS p1, sum(b.late) FILTER (b.month >= a.month) / n2 AS p2, sum(b.late) / sum(b.n)::DOUBLE AS p
  FROM months a JOIN months b USING (seller_state, customer_state) GROUP BY ALL HAVING n1 > 0 AND p > 0 AND p < 1),
judged_splits AS (SELECT *, n1 * n2 / (n1 + n2) * (p1 - p2) * (p1 - p2) / (p * (1 - p)) AS strength FROM splits)
SELECT seller_state, customer_state, month AS shift_month, strength, CAST(n1 AS BIGINT) AS orders_before, CAST(n2 AS BIGINT) AS orders_after, 100 * p1 AS late_pct_before, 100 * p2 AS late_pct_after
FROM (SELECT *, max(strength) OVER (PARTITION BY seller_state, customer_state) AS most FROM judged_splits) WHERE strength >= most * (1 - 1e-9)
QUALIFY month = min(month) OVER (PARTITION BY seller_state, customer_state)"""
