"""KPIs and rankings over a state's dashboard mart.

Every function takes the mart (built lazily or read back from storage) and
returns a small DataFrame; none of them triggers an action.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import money_sum, revenue
from regiomart.operators import aggregates as A
from regiomart.operators.rankings import ranked
from regiomart.plans import report as R
from regiomart.plans.duckdb_sql import MONEY, rank_sql, ratio_sql

TOP_K = 5


def seller_hub_ranking(mart: DataFrame) -> DataFrame:
    """Every seller city by revenue, with lines, distinct sellers and mean line price."""
    return ranked(A.hub_stats(mart), "revenue", ["seller_city"])


def top_mart_categories(mart: DataFrame, k: int = TOP_K) -> DataFrame:
    return ranked(A.revenue_by(mart, ["product_category_name"]), "revenue", ["product_category_name"], k)


def top_destination_cities(mart: DataFrame, k: int = TOP_K) -> DataFrame:
    """Destination (city, state) pairs by number of mart rows, every status included."""
    counts = A.line_count_by(mart, ["customer_city", "customer_state"])
    return ranked(counts, "line_count", ["customer_city", "customer_state"], k)


def delivery_delay_histogram(mart: DataFrame) -> DataFrame:
    """Rows per (route, delivery days minus promised days), whatever the status."""
    known = mart.where(F.col("delivery_days").isNotNull() & F.col("promised_days").isNotNull()
                       & F.col("route").isNotNull())
    return (known.groupBy("route", (F.col("delivery_days") - F.col("promised_days")).alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def review_score_by_delay(mart: DataFrame) -> DataFrame:
    """Per (route, whole-day delay against the promise): lines, scored lines and mean
    review score, so the cost of lateness in ratings can be read per route."""
    known = mart.where(F.col("delivery_days").isNotNull() & F.col("promised_days").isNotNull()
                       & F.col("route").isNotNull())
    return known.groupBy("route", (F.col("delivery_days") - F.col("promised_days")).alias("delay_days")).agg(
        F.count(F.lit(1)).alias("line_count"), F.count("review_score").alias("scored_lines"),
        A.avg_of("review_score").alias("avg_review_score"))


def freight_share_by_route(mart: DataFrame) -> DataFrame:
    """Per route: revenue, freight, freight as a percentage of revenue and mean freight per line."""
    out = mart.where(F.col("route").isNotNull()).groupBy("route").agg(
        revenue().alias("revenue"), money_sum("freight_value").alias("freight"),
        A.ratio(F.sum("freight_value"), F.count("freight_value")).alias("avg_freight"))
    return out.select("route", "revenue", "freight", A.ratio(F.col("freight"), F.col("revenue"), 100.0)
                      .alias("freight_share_pct"), "avg_freight")


def mart_diagnostics(mart: DataFrame, k: int = TOP_K) -> DataFrame:
    """Overview, route performance, seller hubs, top categories and top destinations
    as one long table ``(section, rank, label, metric, value)``, in one pass over the mart.

    Each mart row feeds five sections; the per-section distinct count reads a
    section-specific column (orders for the overview, sellers for the hubs),
    so one distinct aggregate serves them all.
    """
    status = F.col("deadline_status")
    common = dict(price=F.col("price"), product_id=F.col("product_id"), dd=F.col("delivery_days"),
                  pd=F.col("promised_days"), score=F.col("review_score"), status=status)
    entries = [
        R.entry("overview", distinct=F.col("order_id"), **common),
        R.entry("route", key1=F.col("route"), distinct=F.lit(None).cast("string"), **common),
        R.entry("hub", key1=F.col("seller_city"), distinct=F.col("seller_id"), **common),
        R.entry("category", key1=F.col("product_category_name"), distinct=F.lit(None).cast("string"), **common),
        R.entry("destination", key1=F.col("customer_city"), key2=F.col("customer_state"),
                distinct=F.lit(None).cast("string"), **common),
    ]
    delivered, late = A.late_counts("status")
    g = R.tagged(mart, entries).groupBy("kind", "key1", "key2").agg(
        revenue().alias("revenue"), F.count("product_id").alias("item_count"),
        F.count_distinct("distinct").alias("distinct"), F.count(F.lit(1)).alias("line_count"),
        A.avg_of("dd").alias("avg_delivery_days"), A.avg_of("pd").alias("avg_promised_days"),
        A.avg_of("score").alias("avg_review_score"), delivered.alias("delivered_count"),
        late.alias("late_count"), A.ratio(F.sum("price"), F.count("price")).alias("avg_item_price")).checkpoint()
    kind, key = F.col("kind"), F.col("key1")
    plain = g.where(kind.isin("overview", "route")).withColumns({
        "avg_ticket": A.ratio(F.col("revenue"), F.col("distinct")),
        "late_pct": A.late_pct_col(F.col("late_count"), F.col("delivered_count")),
    })
    rows = [R.report_row("overview", m, F.col(c), kind == "overview")
            for m, c in (("revenue", "revenue"), ("order_count", "distinct"), ("avg_ticket", "avg_ticket"))]
    rows += [R.report_row("route", m, F.col(m), kind == "route", label=key)
             for m in ("revenue", "item_count", "avg_delivery_days", "avg_promised_days", "avg_review_score",
                       "delivered_count", "late_count", "late_pct")]
    hubs = R.numbered_kind(g, "hub", "revenue", "by_revenue")
    hub_rows = [R.report_row("hub", m, F.col(c), None, F.col("by_revenue"), key)
                for m, c in (("revenue", "revenue"), ("item_count", "item_count"), ("seller_count", "distinct"),
                             ("avg_item_price", "avg_item_price"))]
    categories = R.top_in_kind(g, ["category"], "revenue", k, "by_revenue")
    destinations = R.top_in_kind(g, ["destination"], "line_count", k, "by_lines")
    return (R.emit(plain, rows).unionByName(R.emit(hubs, hub_rows))
            .unionByName(R.emit(categories, [R.report_row("category", "revenue", F.col("revenue"), None,
                                                          F.col("by_revenue"), key)]))
            .unionByName(R.emit(destinations, [R.report_row("destination", "line_count", F.col("line_count"), None,
                                                            F.col("by_lines"),
                                                            F.concat_ws(" / ", key, F.col("key2")))])))


# DuckDB statements over the ``mart`` CTE (see duckdb_sql.mart_ctes).
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS row_count FROM mart"
GROSS_REVENUE_SQL = f"SELECT {MONEY} AS revenue FROM mart"
DISTINCT_ORDERS_SQL = "SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS order_count FROM mart"
AVERAGE_TICKET_SQL = f"SELECT {ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')} AS avg_ticket FROM mart"
ROUTE_SUMMARY_SQL = f"""
SELECT route, {MONEY} AS revenue, CAST(count(product_id) AS BIGINT) AS item_count,
       avg(delivery_days) AS avg_delivery_days, avg(promised_days) AS avg_promised_days,
       avg(review_score) AS avg_review_score
FROM mart WHERE route IS NOT NULL GROUP BY route"""
ROUTE_LATE_RATE_SQL = f"""
SELECT route, delivered_count, late_count,
       coalesce({ratio_sql('late_count', 'delivered_count', 100.0)}, 0.0) AS late_pct
FROM (SELECT route,
             CAST(count_if(deadline_status IS DISTINCT FROM 'not_delivered') AS BIGINT) AS delivered_count,
             CAST(count_if(deadline_status IS NOT DISTINCT FROM 'late') AS BIGINT) AS late_count
      FROM mart WHERE route IS NOT NULL GROUP BY route)"""
SELLER_HUB_RANKING_SQL = f"""
SELECT {rank_sql('revenue', ['seller_city'])} AS rank, seller_city, revenue, item_count, seller_count,
       avg_item_price
FROM (SELECT seller_city, {MONEY} AS revenue, CAST(count(product_id) AS BIGINT) AS item_count,
             CAST(count(DISTINCT seller_id) AS BIGINT) AS seller_count,
             {ratio_sql('coalesce(sum(price), 0)', 'count(price)')} AS avg_item_price
      FROM mart WHERE seller_city IS NOT NULL GROUP BY seller_city)"""
TOP_MART_CATEGORIES_SQL = f"""
SELECT * FROM (
  SELECT {rank_sql('revenue', ['product_category_name'])} AS rank, product_category_name, revenue
  FROM (SELECT product_category_name, {MONEY} AS revenue FROM mart
        WHERE product_category_name IS NOT NULL GROUP BY product_category_name))
WHERE rank <= 5"""
TOP_DESTINATION_CITIES_SQL = f"""
SELECT * FROM (
  SELECT {rank_sql('line_count', ['customer_city', 'customer_state'])} AS rank, customer_city,
         customer_state, line_count
  FROM (SELECT customer_city, customer_state, CAST(count(*) AS BIGINT) AS line_count FROM mart
        WHERE customer_city IS NOT NULL AND customer_state IS NOT NULL
        GROUP BY customer_city, customer_state))
WHERE rank <= 5"""
DELIVERY_DELAY_HISTOGRAM_SQL = """
SELECT route, delivery_days - promised_days AS delay_days, CAST(count(*) AS BIGINT) AS line_count
FROM mart WHERE delivery_days IS NOT NULL AND promised_days IS NOT NULL AND route IS NOT NULL
GROUP BY route, delivery_days - promised_days"""


def _long_sql(source: str, section: str, label: str, rank: str, metrics: list[str]) -> str:
    return "\n".join(
        f"SELECT '{section}' AS section, CAST({rank} AS BIGINT) AS rank, CAST({label} AS VARCHAR) AS label, "
        f"'{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM {source}" + ("" if i == len(metrics) - 1 else " UNION ALL")
        for i, m in enumerate(metrics))


MART_DIAGNOSTICS_SQL = f"""
SELECT * FROM (
{_long_sql(f"(SELECT {MONEY} AS revenue, count(DISTINCT order_id) AS order_count, "
           f"{ratio_sql('coalesce(sum(price), 0)', 'count(DISTINCT order_id)')} AS avg_ticket FROM mart)",
           'overview', 'NULL', 'NULL', ['revenue', 'order_count', 'avg_ticket'])}
UNION ALL
{_long_sql(f"(SELECT s.*, l.delivered_count, l.late_count, l.late_pct FROM ({ROUTE_SUMMARY_SQL}) s "
           f"JOIN ({ROUTE_LATE_RATE_SQL}) l USING (route))", 'route', 'route', 'NULL',
           ['revenue', 'item_count', 'avg_delivery_days', 'avg_promised_days', 'avg_review_score',
            'delivered_count', 'late_count', 'late_pct'])}
UNION ALL
{_long_sql(f"({SELLER_HUB_RANKING_SQL})", 'hub', 'seller_city', 'rank',
           ['revenue', 'item_count', 'seller_count', 'avg_item_price'])}
UNION ALL
{_long_sql(f"({TOP_MART_CATEGORIES_SQL})", 'category', 'product_category_name', 'rank', ['revenue'])}
UNION ALL
{_long_sql(f"({TOP_DESTINATION_CITIES_SQL})", 'destination', "customer_city || ' / ' || customer_state",
           'rank', ['line_count'])})"""
ROUTE_LINES_SQL = "SELECT * FROM mart WHERE route = 'metro'"
DELIVERED_LINES_SQL = "SELECT * FROM mart WHERE deadline_status IS DISTINCT FROM 'not_delivered'"
LATE_LINES_SQL = "SELECT * FROM mart WHERE deadline_status = 'late'"
MART_SQL = "SELECT * FROM mart"
REVIEW_SCORE_BY_DELAY_SQL = """
SELECT route, delivery_days - promised_days AS delay_days, CAST(count(*) AS BIGINT) AS line_count,
       CAST(count(review_score) AS BIGINT) AS scored_lines, avg(review_score) AS avg_review_score
FROM mart WHERE delivery_days IS NOT NULL AND promised_days IS NOT NULL AND route IS NOT NULL
GROUP BY route, delivery_days - promised_days"""
FREIGHT_SHARE_BY_ROUTE_SQL = f"""
SELECT route, revenue, freight, {ratio_sql('freight', 'revenue', 100.0)} AS freight_share_pct, avg_freight
FROM (SELECT route, {MONEY} AS revenue,
             CAST(coalesce(sum(freight_value), 0) AS DECIMAL(22,2)) AS freight,
             {ratio_sql('sum(freight_value)', 'count(freight_value)')} AS avg_freight
      FROM mart WHERE route IS NOT NULL GROUP BY route)"""
SELLER_HUB_STATS_SQL = f"""
SELECT seller_city, {MONEY} AS revenue, CAST(count(product_id) AS BIGINT) AS item_count,
       CAST(count(DISTINCT seller_id) AS BIGINT) AS seller_count,
       {ratio_sql('coalesce(sum(price), 0)', 'count(price)')} AS avg_item_price
FROM mart WHERE seller_city IS NOT NULL GROUP BY seller_city"""
