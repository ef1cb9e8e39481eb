"""Every state at once, over the national fact.

Instead of filtering one state, these reports group by the state. A fact row
counts for its seller's state on the sell side and for its customer's state
on the buy side; the two roles are produced by one ``inline`` of a two-entry
array, so the fact is read once and aggregated in one shuffle. Per-state
top-k lists keep k rows per (side, state) with a window limit applied before
the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiomart.functions import floored_days, money_sum, postal_zone, ratio, revenue
from regiomart.operators import aggregates as A
from regiomart.operators.derive import deadline_status_col, promised_days_col, route_col
from regiomart.operators.joins import with_orders
from regiomart.operators.rankings import ranked_within
from regiomart.plans import report as R
from regiomart.plans.duckdb_sql import (
    MONEY, days_sql, fact_with_status_ctes, money_if, ratio_sql, route_sql, status_sql, zone_sql,
)
from regiomart.plans.state_metrics import BUY_MIN_ORDERS, SELL_MIN_ORDERS, TOP_K
from regiomart.schemas import BUY, SELL


def with_status(fact: DataFrame) -> DataFrame:
    """Each fact row with its deadline status (day counts from its own times)."""
    return fact.withColumn("deadline_status", deadline_status_col(F.col("delivery_days"), promised_days_col()))


def by_role(fact: DataFrame, **role_columns: tuple[str, str]) -> DataFrame:
    """One row per (fact row, side): ``side``, ``state`` and the named per-side columns.

    ``role_columns`` maps an output name to its (sell column, buy column).
    Rows whose state is null on a side are dropped for that side.
    """
    def role(side: str, state: str, pick: int) -> Column:
        fields = [F.lit(side).alias("side"), F.col(state).alias("state")]
        fields += [F.col(cols[pick]).alias(name) for name, cols in role_columns.items()]
        return F.struct(*fields)
    keep = [c for c in ("order_id", "price") if c not in role_columns]
    roles = fact.select(*keep, F.inline(F.array(role(SELL, "seller_state", 0), role(BUY, "customer_state", 1))))
    return roles.where(F.col("state").isNotNull())


def all_state_scorecard(fact: DataFrame) -> DataFrame:
    """Per state: revenue sold and bought, national shares, tickets and trade balance.

    One pass over the fact: each row feeds the national total, its seller's
    state and its customer's state. The national total reaches the state rows
    through a window over the aggregated rows (two per state).
    """
    no_order = F.lit(None).cast("string")
    entries = [R.entry("national", order_id=no_order, price=F.col("price")),
               R.entry(SELL, key1=F.col("seller_state"), order_id=F.col("order_id"), price=F.col("price")),
               R.entry(BUY, key1=F.col("customer_state"), order_id=F.col("order_id"), price=F.col("price"))]
    g = R.tagged(fact, entries).groupBy("kind", "key1").agg(
        revenue().alias("revenue"), F.count_distinct("order_id").alias("orders"))
    g = g.withColumn("national", F.max(F.when(F.col("kind") == "national", F.col("revenue")))
                     .over(Window.partitionBy()))
    sell, buy = F.col("kind") == F.lit(SELL), F.col("kind") == F.lit(BUY)
    wide = g.where(F.col("kind") != "national").groupBy(F.col("key1").alias("state")).agg(
        money_sum("revenue", sell).alias("sell_revenue"), money_sum("revenue", buy).alias("buy_revenue"),
        F.coalesce(F.sum(F.when(sell, F.col("orders"))), F.lit(0)).alias("sell_orders"),
        F.coalesce(F.sum(F.when(buy, F.col("orders"))), F.lit(0)).alias("buy_orders"),
        F.max("national").alias("national"))
    return wide.select(
        "state", "sell_revenue", "buy_revenue",
        ratio(F.col("sell_revenue"), F.col("national"), 100.0).alias("sell_share_pct"),
        ratio(F.col("buy_revenue"), F.col("national"), 100.0).alias("buy_share_pct"),
        ratio(F.col("sell_revenue"), F.col("sell_orders")).alias("sell_ticket"),
        ratio(F.col("buy_revenue"), F.col("buy_orders")).alias("buy_ticket"),
        (F.col("sell_revenue") - F.col("buy_revenue")).cast("decimal(23,2)").alias("balance"))


def customer_repeat_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: buying persons, persons with two or more distinct
    orders, and their percentage. Persons are counted per state in two
    aggregation levels (state and person, then state), so a populous state
    is spread over many tasks."""
    placed = (orders.select("order_id", "customer_id")
              .join(customers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
              .where(F.col("customer_state").isNotNull() & F.col("customer_unique_id").isNotNull()
                     & F.col("order_id").isNotNull()))
    per_person = placed.groupBy("customer_state", "customer_unique_id").agg(
        F.count_distinct("order_id").alias("_orders"))
    out = per_person.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"))
    return out.withColumn("repeat_rate_pct", ratio(F.col("repeat_buyers"), F.col("buyers"), 100.0))


def seller_delivery_sla(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines, lines handed to the carrier after the seller's shipping
    deadline, their percentage, and the late-delivery percentage of the lines
    dispatched late and of those dispatched on time (late = 'late' status of
    the order; statuses other than delivered do not count as delivered).

    A line with no carrier date or no deadline counts in ``line_count`` only.
    """
    lines = with_orders(items.select("order_id", "seller_id", "shipping_limit_date"), orders.select(
        "order_id", "order_status", "order_purchase_timestamp", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date"))
    dd = floored_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    pd_ = floored_days(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    status = deadline_status_col(dd, pd_)
    dispatched_late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    dispatched_on_time = F.col("order_delivered_carrier_date") <= F.col("shipping_limit_date")
    delivered = ~status.eqNullSafe(F.lit("not_delivered"))
    late = status == F.lit("late")
    out = lines.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(dispatched_late).alias("late_dispatch_lines"),
        F.count_if(dispatched_late | dispatched_on_time).alias("_dated"),
        F.count_if(dispatched_late & delivered).alias("_ld"), F.count_if(dispatched_late & late).alias("_ll"),
        F.count_if(dispatched_on_time & delivered).alias("_od"), F.count_if(dispatched_on_time & late).alias("_ol"))
    return out.select(
        "seller_id", "line_count", "late_dispatch_lines",
        ratio(F.col("late_dispatch_lines"), F.col("_dated"), 100.0).alias("late_dispatch_pct"),
        ratio(F.col("_ll"), F.col("_ld"), 100.0).alias("late_pct_after_late_dispatch"),
        ratio(F.col("_ol"), F.col("_od"), 100.0).alias("late_pct_after_on_time_dispatch"))


def state_trade_flows(fact: DataFrame) -> DataFrame:
    pairs = fact.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull())
    return pairs.groupBy("seller_state", "customer_state").agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"))


def lane_late_rate(fact: DataFrame) -> DataFrame:
    pairs = with_status(fact.where(F.col("seller_state").isNotNull() & F.col("customer_state").isNotNull()))
    return A.late_rate(pairs, ["seller_state", "customer_state"])


def all_state_route_performance(fact: DataFrame) -> DataFrame:
    """Per seller state and route: lines, revenue, mean delivery days and late percentage."""
    sales = with_status(fact.where(F.col("seller_state").isNotNull()))
    routed = sales.withColumn("route", route_col(
        F.col("seller_state"), F.col("seller_state"), F.col("customer_state"),
        postal_zone(F.col("seller_zip_code_prefix")), postal_zone(F.col("customer_zip_code_prefix"))))
    delivered, late = A.late_counts()
    out = routed.groupBy(F.col("seller_state").alias("state"), "route").agg(
        F.count(F.lit(1)).alias("line_count"), revenue().alias("revenue"),
        A.avg_of("delivery_days").alias("avg_delivery_days"),
        delivered.alias("_delivered"), late.alias("_late"))
    return out.select("state", "route", "line_count", "revenue", "avg_delivery_days",
                      A.late_pct_col(F.col("_late"), F.col("_delivered")).alias("late_pct"))


def all_state_top_cities(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    roles = by_role(fact, city=("seller_city", "customer_city")).where(F.col("city").isNotNull())
    per_city = roles.groupBy("side", "state", "city").agg(revenue().alias("revenue"))
    return ranked_within(per_city, ["side", "state"], "revenue", ["city"], k).select(
        "side", "state", "rank", "city", "revenue")


def all_state_top_categories(fact: DataFrame, k: int = TOP_K) -> DataFrame:
    roles = (by_role(fact, product_category_name=("product_category_name", "product_category_name"))
             .where(F.col("product_category_name").isNotNull()))
    per_cat = roles.groupBy("side", "state", "product_category_name").agg(revenue().alias("revenue"))
    return ranked_within(per_cat, ["side", "state"], "revenue", ["product_category_name"], k).select(
        "side", "state", "rank", "product_category_name", "revenue")


def all_state_city_tickets(fact: DataFrame, k: int = TOP_K, sell_min_orders: int = SELL_MIN_ORDERS,
                           buy_min_orders: int = BUY_MIN_ORDERS) -> DataFrame:
    roles = by_role(fact, city=("seller_city", "customer_city")).where(F.col("city").isNotNull())
    per_city = roles.groupBy("side", "state", "city").agg(
        F.count_distinct("order_id").alias("orders"), F.coalesce(F.sum("price"), F.lit(0)).alias("_revenue"))
    threshold = F.when(F.col("side") == F.lit(SELL), F.lit(sell_min_orders)).otherwise(F.lit(buy_min_orders))
    kept = per_city.where(F.col("orders") >= threshold).withColumn(
        "avg_ticket", ratio(F.col("_revenue"), F.col("orders")))
    return ranked_within(kept, ["side", "state"], "avg_ticket", ["city"], k).select(
        "side", "state", "rank", "city", "avg_ticket")


def seller_scorecard(fact: DataFrame) -> DataFrame:
    """Per seller id (unknown sellers included, with a null state)."""
    delivered, late = A.late_counts()
    out = with_status(fact.where(F.col("seller_id").isNotNull())).groupBy("seller_id").agg(
        F.max("seller_state").alias("seller_state"), revenue().alias("revenue"),
        F.count_distinct("order_id").alias("order_count"), F.count(F.lit(1)).alias("line_count"),
        A.avg_of("delivery_days").alias("avg_delivery_days"),
        delivered.alias("_delivered"), late.alias("_late"),
        A.avg_of("review_score").alias("avg_review_score"))
    return out.select("seller_id", "seller_state", "revenue", "order_count", "line_count", "avg_delivery_days",
                      A.late_pct_col(F.col("_late"), F.col("_delivered")).alias("late_pct"), "avg_review_score")


def category_supply_gap(fact: DataFrame) -> DataFrame:
    """Per (state, category): bought, sold and the gap local sellers could fill."""
    roles = (by_role(fact, product_category_name=("product_category_name", "product_category_name"))
             .where(F.col("product_category_name").isNotNull()))
    out = roles.groupBy("state", "product_category_name").agg(
        revenue(F.col("side") == F.lit(BUY)).alias("bought"),
        revenue(F.col("side") == F.lit(SELL)).alias("sold"))
    return out.withColumn("gap", (F.col("bought") - F.col("sold")).cast("decimal(23,2)"))


def category_freight_burden(fact: DataFrame) -> DataFrame:
    """Freight as a percentage of price per category and buyer's state, over all lines and over those from other states."""
    distant = F.col("seller_state") != F.col("customer_state")
    priced = fact.where("price is not null and product_category_name is not null and customer_state is not null")
    sums = priced.groupBy("product_category_name", "customer_state").agg(
        F.count(F.lit(1)).alias("line_count"), revenue().alias("revenue"), money_sum("freight_value").alias("freight"),
        F.count_if(distant).alias("distant_line_count"), revenue(distant).alias("_revenue"), money_sum("freight_value", distant).alias("_freight"))
    return sums.select("product_category_name", "customer_state", "line_count", "revenue", "freight",
                       ratio(F.col("freight"), F.col("revenue"), 100).alias("freight_pct"), "distant_line_count",
                       ratio(F.col("_freight"), F.col("_revenue"), 100).alias("distant_freight_pct"))


def monthly_state_trade(fact: DataFrame) -> DataFrame:
    """Per purchase month and state: revenue and distinct orders as seller and as buyer."""
    dated = fact.withColumn("month", F.trunc(F.to_date("order_purchase_timestamp"), "month"))
    roles = by_role(dated, month=("month", "month"))
    per_side = roles.groupBy("month", "state", "side").agg(
        revenue().alias("revenue"), F.count_distinct("order_id").alias("orders"))
    sell, buy = F.col("side") == F.lit(SELL), F.col("side") == F.lit(BUY)
    return per_side.groupBy("month", "state").agg(
        money_sum("revenue", sell).alias("sell_revenue"), money_sum("revenue", buy).alias("buy_revenue"),
        F.coalesce(F.sum(F.when(sell, F.col("orders"))), F.lit(0)).cast("bigint").alias("sell_orders"),
        F.coalesce(F.sum(F.when(buy, F.col("orders"))), F.lit(0)).cast("bigint").alias("buy_orders"))


# DuckDB statements over ``fact`` / ``fact_status`` (see duckdb_sql).
_ROLES = """(SELECT 'sell' AS side, seller_state AS state, seller_city AS city, product_category_name,
        order_id, price, order_purchase_timestamp FROM fact WHERE seller_state IS NOT NULL
 UNION ALL
 SELECT 'buy', customer_state, customer_city, product_category_name, order_id, price,
        order_purchase_timestamp FROM fact WHERE customer_state IS NOT NULL)"""

ALL_STATE_SCORECARD_SQL = f"""
SELECT state, sell_revenue, buy_revenue,
       {ratio_sql('sell_revenue', '(SELECT sum(price) FROM fact)', 100.0)} AS sell_share_pct,
       {ratio_sql('buy_revenue', '(SELECT sum(price) FROM fact)', 100.0)} AS buy_share_pct,
       {ratio_sql('sell_revenue', 'sell_orders')} AS sell_ticket,
       {ratio_sql('buy_revenue', 'buy_orders')} AS buy_ticket,
       CAST(sell_revenue - buy_revenue AS DECIMAL(23,2)) AS balance
FROM (SELECT state, {money_if("side = 'sell'")} AS sell_revenue, {money_if("side = 'buy'")} AS buy_revenue,
             count(DISTINCT CASE WHEN side = 'sell' THEN order_id END) AS sell_orders,
             count(DISTINCT CASE WHEN side = 'buy' THEN order_id END) AS buy_orders
      FROM {_ROLES} GROUP BY state)"""

STATE_TRADE_FLOWS_SQL = f"""
SELECT seller_state, customer_state, {MONEY} AS revenue, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state, customer_state"""

LANE_LATE_RATE_SQL = f"""
SELECT seller_state, customer_state, delivered_count, late_count,
       coalesce({ratio_sql('late_count', 'delivered_count', 100.0)}, 0.0) AS late_pct
FROM (SELECT seller_state, customer_state,
             CAST(count_if(deadline_status IS DISTINCT FROM 'not_delivered') AS BIGINT) AS delivered_count,
             CAST(count_if(deadline_status IS NOT DISTINCT FROM 'late') AS BIGINT) AS late_count
      FROM fact_status WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
      GROUP BY seller_state, customer_state)"""

ALL_STATE_ROUTE_PERFORMANCE_SQL = f"""
SELECT state, route, line_count, revenue, avg_delivery_days,
       coalesce({ratio_sql('late', 'delivered', 100.0)}, 0.0) AS late_pct
FROM (SELECT seller_state AS state,
             {route_sql('X', 'seller_state', 'customer_state', zone_sql('seller_zip_code_prefix'),
                        zone_sql('customer_zip_code_prefix')).replace("'X'", 'seller_state')} AS route,
             CAST(count(*) AS BIGINT) AS line_count, {MONEY} AS revenue,
             avg(delivery_days) AS avg_delivery_days,
             count_if(deadline_status IS DISTINCT FROM 'not_delivered') AS delivered,
             count_if(deadline_status IS NOT DISTINCT FROM 'late') AS late
      FROM fact_status WHERE seller_state IS NOT NULL GROUP BY ALL)"""


def _top_per_state_sql(key: str, metric_sql: str, metric: str, having: str = "") -> str:
    return f"""
SELECT side, state, rank, {key}, {metric} FROM (
  SELECT side, state, {key}, {metric},
         CAST(row_number() OVER (PARTITION BY side, state ORDER BY {metric} DESC NULLS LAST,
                                 {key} ASC NULLS LAST) AS BIGINT) AS rank
  FROM (SELECT side, state, {key}, {metric_sql} AS {metric} FROM {_ROLES}
        WHERE {key} IS NOT NULL GROUP BY side, state, {key} {having}))
WHERE rank <= 5"""


ALL_STATE_TOP_CITIES_SQL = _top_per_state_sql("city", MONEY, "revenue")
ALL_STATE_TOP_CATEGORIES_SQL = _top_per_state_sql("product_category_name", MONEY, "revenue")
ALL_STATE_CITY_TICKETS_SQL = _top_per_state_sql(
    "city", ratio_sql("coalesce(sum(price), 0)", "count(DISTINCT order_id)"), "avg_ticket",
    f"HAVING count(DISTINCT order_id) >= CASE WHEN side = 'sell' THEN {SELL_MIN_ORDERS} ELSE {BUY_MIN_ORDERS} END")

SELLER_SCORECARD_SQL = f"""
SELECT seller_id, max(seller_state) AS seller_state, {MONEY} AS revenue,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count, CAST(count(*) AS BIGINT) AS line_count,
       avg(delivery_days) AS avg_delivery_days,
       coalesce({ratio_sql("count_if(deadline_status IS NOT DISTINCT FROM 'late')",
                           "count_if(deadline_status IS DISTINCT FROM 'not_delivered')", 100.0)}, 0.0) AS late_pct,
       avg(review_score) AS avg_review_score
FROM fact_status WHERE seller_id IS NOT NULL GROUP BY seller_id"""

CATEGORY_SUPPLY_GAP_SQL = f"""
SELECT state, product_category_name, bought, sold, CAST(bought - sold AS DECIMAL(23,2)) AS gap
FROM (SELECT state, product_category_name, {money_if("side = 'buy'")} AS bought,
             {money_if("side = 'sell'")} AS sold
      FROM {_ROLES} WHERE product_category_name IS NOT NULL GROUP BY state, product_category_name)"""

CATEGORY_FREIGHT_BURDEN_SQL = """
SELECT product_category_name, customer_state, count(*) AS line_count,
       CAST(sum(price) AS DECIMAL(22,2)) AS revenue, CAST(sum(freight_value) AS DECIMAL(22,2)) AS freight,
       CAST(sum(freight_value) AS DOUBLE) * 100.0 / nullif(CAST(sum(price) AS DOUBLE), 0) AS freight_pct,
       count(*) FILTER (seller_state <> customer_state) AS distant_line_count,
       CAST(sum(freight_value) FILTER (seller_state <> customer_state) AS DOUBLE) * 100.0
           / nullif(CAST(sum(price) FILTER (seller_state <> customer_state) AS DOUBLE), 0) AS distant_freight_pct
FROM fact WHERE price IS NOT NULL AND product_category_name IS NOT NULL AND customer_state IS NOT NULL
GROUP BY product_category_name, customer_state"""

MONTHLY_STATE_TRADE_SQL = f"""
SELECT month, state, {money_if("side = 'sell'")} AS sell_revenue, {money_if("side = 'buy'")} AS buy_revenue,
       CAST(count(DISTINCT CASE WHEN side = 'sell' THEN order_id END) AS BIGINT) AS sell_orders,
       CAST(count(DISTINCT CASE WHEN side = 'buy' THEN order_id END) AS BIGINT) AS buy_orders
FROM (SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month FROM {_ROLES})
GROUP BY month, state"""

STATUS_CTES = fact_with_status_ctes()

CUSTOMER_REPEAT_RATE_SQL = f"""
SELECT state, buyers, repeat_buyers, {ratio_sql('repeat_buyers', 'buyers', 100.0)} AS repeat_rate_pct
FROM (SELECT customer_state AS state, CAST(count(*) AS BIGINT) AS buyers,
             CAST(count_if(n >= 2) AS BIGINT) AS repeat_buyers
      FROM (SELECT c.customer_state, c.customer_unique_id, count(DISTINCT o.order_id) AS n
            FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id
            WHERE c.customer_state IS NOT NULL AND c.customer_unique_id IS NOT NULL AND o.order_id IS NOT NULL
            GROUP BY 1, 2)
      GROUP BY customer_state)"""

SELLER_DELIVERY_SLA_SQL = f"""
SELECT seller_id, line_count, late_dispatch_lines, {ratio_sql('late_dispatch_lines', 'dated', 100.0)} AS late_dispatch_pct,
       {ratio_sql('ll', 'ld', 100.0)} AS late_pct_after_late_dispatch,
       {ratio_sql('ol', 'od', 100.0)} AS late_pct_after_on_time_dispatch
FROM (SELECT seller_id, CAST(count(*) AS BIGINT) AS line_count,
             CAST(count_if(coalesce(lt, false)) AS BIGINT) AS late_dispatch_lines,
             count_if(lt IS NOT NULL) AS dated,
             count_if(coalesce(lt, false) AND st IS DISTINCT FROM 'not_delivered') AS ld,
             count_if(coalesce(lt, false) AND st = 'late') AS ll,
             count_if(coalesce(NOT lt, false) AND st IS DISTINCT FROM 'not_delivered') AS od,
             count_if(coalesce(NOT lt, false) AND st = 'late') AS ol
      FROM (SELECT i.seller_id, o.order_delivered_carrier_date > i.shipping_limit_date AS lt,
                   {status_sql(days_sql('o.order_purchase_timestamp', 'o.order_delivered_customer_date'),
                               days_sql('o.order_purchase_timestamp', 'o.order_estimated_delivery_date'))} AS st
            FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
            WHERE i.seller_id IS NOT NULL)
      GROUP BY seller_id)"""
