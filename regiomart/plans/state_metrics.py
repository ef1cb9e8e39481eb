"""A state's national position as seller and as buyer, over the national fact.

The sell side of state S is the fact rows whose seller is in S, the buy side
those whose customer is in S; a sale inside S is on both sides. Shares divide
by the national revenue computed in the same aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.functions import postal_zone, revenue
from regiomart.operators import aggregates as A
from regiomart.operators.derive import route_col, with_route
from regiomart.operators.filters import in_state
from regiomart.operators.rankings import ranked
from regiomart.plans import report as R
from regiomart.plans.duckdb_sql import MONEY, money_if, rank_sql, ratio_sql, route_sql, zone_sql
from regiomart.schemas import BUY, DEFAULT_STATE, SELL

TOP_K = 5
SELL_MIN_ORDERS = 2
BUY_MIN_ORDERS = 5


def route_class(fact: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Sell-side lines of ``state`` with origin and destination zones and route."""
    from regiomart.operators.derive import with_zones
    return with_route(with_zones(in_state(fact, state, SELL)), state).select(
        "order_id", "order_item_id", "seller_id", "customer_id", "origin_zone", "destination_zone", "route")


def top_cities_by_revenue(fact: DataFrame, state: str, side: str, k: int = TOP_K) -> DataFrame:
    city = "seller_city" if side == SELL else "customer_city"
    return ranked(A.revenue_by(in_state(fact, state, side), [city]), "revenue", [city], k)


def top_cities_by_ticket(fact: DataFrame, state: str, side: str, min_orders: int | None = None,
                         k: int = TOP_K) -> DataFrame:
    """Cities of the side with at least ``min_orders`` distinct orders, by average ticket."""
    city = "seller_city" if side == SELL else "customer_city"
    if min_orders is None:
        min_orders = SELL_MIN_ORDERS if side == SELL else BUY_MIN_ORDERS
    tickets = A.city_ticket(in_state(fact, state, side), city).where(F.col("order_count") >= min_orders)
    return ranked(tickets.select(city, "avg_ticket"), "avg_ticket", [city], k)


def top_categories(fact: DataFrame, state: str, side: str, k: int = TOP_K) -> DataFrame:
    return ranked(A.revenue_by(in_state(fact, state, side), ["product_category_name"]),
                  "revenue", ["product_category_name"], k)


def state_city_trade_flows(fact: DataFrame, state: str = DEFAULT_STATE) -> DataFrame:
    """Revenue, lines and distinct orders from each seller city to each customer
    city, over lines sold and bought inside ``state`` (null cities dropped)."""
    inside = fact.where((F.col("seller_state") == F.lit(state)) & (F.col("customer_state") == F.lit(state))
                        & F.col("seller_city").isNotNull() & F.col("customer_city").isNotNull())
    return inside.groupBy("seller_city", "customer_city").agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("order_id").alias("order_count"))


def city_tickets(fact: DataFrame, state: str) -> DataFrame:
    """Per (side, city): orders, revenue and average ticket, no volume threshold; one pass over the fact."""
    sell, buy = F.col("seller_state") == F.lit(state), F.col("customer_state") == F.lit(state)
    v = dict(order_id=F.col("order_id"), price=F.col("price"))
    entries = [R.entry(SELL, sell, F.col("seller_city"), **v), R.entry(BUY, buy, F.col("customer_city"), **v)]
    cities = R.tagged(fact.where(sell | buy), entries).groupBy(F.col("kind").alias("side"), F.col("key1").alias("city")).agg(
        F.count_distinct("order_id").alias("order_count"), revenue().alias("revenue"))
    return cities.withColumn("avg_ticket", A.ratio(F.col("revenue"), F.col("order_count")))


def state_diagnostics(fact: DataFrame, state: str = DEFAULT_STATE, k: int = TOP_K,
                      sell_min_orders: int = SELL_MIN_ORDERS, buy_min_orders: int = BUY_MIN_ORDERS) -> DataFrame:
    """Shares, tickets, city and category rankings and lead times as one long table,
    in one pass over the fact.

    Every fact row feeds the national total; rows of the state's sellers also
    feed the sell-side sections and rows of its customers the buy-side ones.
    """
    sell = F.col("seller_state") == F.lit(state)
    buy = F.col("customer_state") == F.lit(state)
    no_order = F.lit(None).cast("string")
    route = route_col(state, F.col("seller_state"), F.col("customer_state"),
                      postal_zone(F.col("seller_zip_code_prefix")), postal_zone(F.col("customer_zip_code_prefix")))
    v = dict(price=F.col("price"), dd=F.col("delivery_days"))
    entries = [
        R.entry("national", order_id=no_order, **v),
        R.entry("sell", sell, order_id=F.col("order_id"), **v),
        R.entry("buy", buy, order_id=F.col("order_id"), **v),
        R.entry("sell_city", sell, F.col("seller_city"), order_id=F.col("order_id"), **v),
        R.entry("buy_city", buy, F.col("customer_city"), order_id=F.col("order_id"), **v),
        R.entry("sell_category", sell, F.col("product_category_name"), order_id=no_order, **v),
        R.entry("buy_category", buy, F.col("product_category_name"), order_id=no_order, **v),
        R.entry("sell_route", sell, route, order_id=no_order, **v),
    ]
    g = R.tagged(fact, entries).groupBy("kind", "key1", "key2").agg(
        revenue().alias("revenue"), F.count_distinct("order_id").alias("orders"),
        A.avg_of("dd").alias("avg_delivery_days")).checkpoint()
    g = g.withColumn("avg_ticket", A.ratio(F.col("revenue"), F.col("orders")))
    kind, key = F.col("kind"), F.col("key1")
    # Unranked rows: the national total, both sides and the routes (at most
    # six rows), so the window that hands the total to the sides is tiny.
    plain = g.where(kind.isin("national", "sell", "buy", "sell_route"))
    national = F.max(F.when(kind == "national", F.col("revenue"))).over(Window.partitionBy())
    plain = plain.withColumn("share_pct", A.ratio(F.col("revenue"), national, 100.0))
    rows = [R.report_row("national", "revenue", F.col("revenue"), kind == "national")]
    for side in (SELL, BUY):
        rows += [R.report_row("share", m, F.col(m), kind == side, label=F.lit(side))
                 for m in ("revenue", "share_pct", "avg_ticket")]
    rows += [R.report_row("lead_time", "avg_delivery_days", F.col("avg_delivery_days"), kind == "sell"),
             R.report_row("lead_time", "avg_delivery_days", F.col("avg_delivery_days"), kind == "sell_route",
                          label=key)]
    by_revenue = R.top_in_kind(g, ["sell_city", "buy_city", "sell_category", "buy_category"], "revenue", k,
                               "by_revenue")
    revenue_rows = [R.report_row(section, "revenue", F.col("revenue"), kind == source, F.col("by_revenue"), key)
                    for section, source in (("top_selling_city", "sell_city"), ("top_buying_city", "buy_city"),
                                            ("top_sold_category", "sell_category"),
                                            ("top_bought_category", "buy_category"))]
    threshold = F.when(kind == "sell_city", F.lit(sell_min_orders)).otherwise(F.lit(buy_min_orders))
    by_ticket = R.top_in_kind(g, ["sell_city", "buy_city"], "avg_ticket", k, "by_ticket",
                              eligible=F.col("orders") >= threshold)
    ticket_rows = [R.report_row(section, "avg_ticket", F.col("avg_ticket"), kind == source, F.col("by_ticket"), key)
                   for section, source in (("top_sell_ticket_city", "sell_city"),
                                           ("top_buy_ticket_city", "buy_city"))]
    return R.emit(plain, rows).unionByName(R.emit(by_revenue, revenue_rows)).unionByName(
        R.emit(by_ticket, ticket_rows))


# DuckDB statements over the ``fact`` CTE (see duckdb_sql.FACT_CTES), for state BA.
def _side(side: str, state: str = "BA") -> str:
    return f"{'seller_state' if side == SELL else 'customer_state'} = '{state}'"


NATIONAL_REVENUE_SQL = f"SELECT {MONEY} AS revenue FROM fact"
STATE_SELL_SHARE_SQL = f"""
SELECT revenue, {ratio_sql('revenue', 'national', 100.0)} AS share_pct
FROM (SELECT {money_if(_side(SELL))} AS revenue, {MONEY} AS national FROM fact)"""
STATE_BUY_SHARE_SQL = f"""
SELECT revenue, {ratio_sql('revenue', 'national', 100.0)} AS share_pct
FROM (SELECT {money_if(_side(BUY))} AS revenue, {MONEY} AS national FROM fact)"""
STATE_SELL_TICKET_SQL = (f"SELECT {ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')} AS avg_ticket "
                         f"FROM fact WHERE {_side(SELL)}")
STATE_BUY_TICKET_SQL = (f"SELECT {ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')} AS avg_ticket "
                        f"FROM fact WHERE {_side(BUY)}")
TRADE_BALANCE_SQL = f"""
SELECT sold, bought, CAST(sold - bought AS DECIMAL(23,2)) AS balance
FROM (SELECT {money_if(_side(SELL))} AS sold, {money_if(_side(BUY))} AS bought FROM fact)"""
NATIONAL_TICKET_SQL = f"SELECT {ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')} AS avg_ticket FROM fact"
STATE_LEAD_TIME_SQL = f"SELECT avg(delivery_days) AS avg_delivery_days FROM fact WHERE {_side(SELL)}"
_ROUTED_SALES = f"""(SELECT *, {route_sql('BA', 'seller_state', 'customer_state', zone_sql('seller_zip_code_prefix'),
                                           zone_sql('customer_zip_code_prefix'))} AS route
   FROM fact WHERE {_side(SELL)})"""
ROUTE_LEAD_TIME_SQL = f"""
SELECT route, avg(delivery_days) AS avg_delivery_days FROM {_ROUTED_SALES} GROUP BY route"""
ROUTE_CLASS_SQL = f"""
SELECT order_id, order_item_id, seller_id, customer_id, {zone_sql('seller_zip_code_prefix')} AS origin_zone,
       {zone_sql('customer_zip_code_prefix')} AS destination_zone, route
FROM {_ROUTED_SALES}"""
STATE_SALES_SQL = f"SELECT * FROM fact WHERE {_side(SELL)}"
STATE_PURCHASES_SQL = f"SELECT * FROM fact WHERE {_side(BUY)}"
MIN_ORDERS_FILTER_SQL = f"""
SELECT * FROM fact WHERE {_side(BUY)} AND customer_city IN (
  SELECT customer_city FROM fact WHERE {_side(BUY)} AND customer_city IS NOT NULL
  GROUP BY customer_city HAVING count(DISTINCT order_id) >= 5)"""
STATE_CITY_TRADE_FLOWS_SQL = f"""
SELECT seller_city, customer_city, {MONEY} AS revenue, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact WHERE {_side(SELL)} AND {_side(BUY)} AND seller_city IS NOT NULL AND customer_city IS NOT NULL
GROUP BY seller_city, customer_city"""
CITY_TICKET_SQL = f"""
SELECT 'sell' AS side, seller_city AS city, CAST(count(DISTINCT order_id) AS BIGINT) AS order_count,
       {MONEY} AS revenue, {ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')} AS avg_ticket
FROM fact WHERE {_side(SELL)} AND seller_city IS NOT NULL GROUP BY seller_city
UNION ALL
SELECT 'buy', customer_city, CAST(count(DISTINCT order_id) AS BIGINT), {MONEY},
       {ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')}
FROM fact WHERE {_side(BUY)} AND customer_city IS NOT NULL GROUP BY customer_city"""


def _top_revenue_sql(key: str, where: str) -> str:
    return f"""
SELECT * FROM (
  SELECT {rank_sql('revenue', [key])} AS rank, {key}, revenue
  FROM (SELECT {key}, {MONEY} AS revenue FROM fact WHERE {where} AND {key} IS NOT NULL GROUP BY {key}))
WHERE rank <= 5"""


def _top_ticket_sql(key: str, where: str, n: int) -> str:
    return f"""
SELECT * FROM (
  SELECT {rank_sql('avg_ticket', [key])} AS rank, {key}, avg_ticket
  FROM (SELECT {key}, {ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')} AS avg_ticket FROM fact
        WHERE {where} AND {key} IS NOT NULL GROUP BY {key} HAVING count(DISTINCT order_id) >= {n}))
WHERE rank <= 5"""


TOP_SELLING_CITIES_SQL = _top_revenue_sql("seller_city", _side(SELL))
TOP_BUYING_CITIES_SQL = _top_revenue_sql("customer_city", _side(BUY))
TOP_SOLD_CATEGORIES_SQL = _top_revenue_sql("product_category_name", _side(SELL))
TOP_BOUGHT_CATEGORIES_SQL = _top_revenue_sql("product_category_name", _side(BUY))
TOP_SELL_TICKET_CITIES_SQL = _top_ticket_sql("seller_city", _side(SELL), SELL_MIN_ORDERS)
TOP_BUY_TICKET_CITIES_SQL = _top_ticket_sql("customer_city", _side(BUY), BUY_MIN_ORDERS)


def _long_sql(source: str, section: str, label: str, rank: str, metric: str) -> str:
    return (f"SELECT '{section}' AS section, CAST({rank} AS BIGINT) AS rank, CAST({label} AS VARCHAR) AS label, "
            f"'{metric}' AS metric, CAST({metric} AS DOUBLE) AS value FROM ({source})")


STATE_DIAGNOSTICS_SQL = "\nUNION ALL\n".join([
    _long_sql(NATIONAL_REVENUE_SQL, "national", "NULL", "NULL", "revenue"),
    _long_sql(STATE_SELL_SHARE_SQL, "share", "'sell'", "NULL", "revenue"),
    _long_sql(STATE_SELL_SHARE_SQL, "share", "'sell'", "NULL", "share_pct"),
    _long_sql(STATE_SELL_TICKET_SQL, "share", "'sell'", "NULL", "avg_ticket"),
    _long_sql(STATE_BUY_SHARE_SQL, "share", "'buy'", "NULL", "revenue"),
    _long_sql(STATE_BUY_SHARE_SQL, "share", "'buy'", "NULL", "share_pct"),
    _long_sql(STATE_BUY_TICKET_SQL, "share", "'buy'", "NULL", "avg_ticket"),
    _long_sql(TOP_SELLING_CITIES_SQL, "top_selling_city", "seller_city", "rank", "revenue"),
    _long_sql(TOP_BUYING_CITIES_SQL, "top_buying_city", "customer_city", "rank", "revenue"),
    _long_sql(TOP_SELL_TICKET_CITIES_SQL, "top_sell_ticket_city", "seller_city", "rank", "avg_ticket"),
    _long_sql(TOP_BUY_TICKET_CITIES_SQL, "top_buy_ticket_city", "customer_city", "rank", "avg_ticket"),
    _long_sql(TOP_SOLD_CATEGORIES_SQL, "top_sold_category", "product_category_name", "rank", "revenue"),
    _long_sql(TOP_BOUGHT_CATEGORIES_SQL, "top_bought_category", "product_category_name", "rank", "revenue"),
    _long_sql(STATE_LEAD_TIME_SQL, "lead_time", "NULL", "NULL", "avg_delivery_days"),
    _long_sql(ROUTE_LEAD_TIME_SQL, "lead_time", "route", "NULL", "avg_delivery_days"),
])
FACT_SQL = "SELECT * FROM fact"
