"""Runnable jobs: each reads the raw tables under ``tables_dir`` and returns its result.

Instead of a folder, ``tables_dir`` may be tables that are read already:
``read_tables`` with the user's own file names, or the clean tables
(``regiomart.upkeep.read_clean_tables``). Jobs that report on the national fact
also take the stored fact (``read_stored(spark, "national_fact")``), so that
nothing is joined again.

Every job has the signature ``job(spark, tables_dir, ...)`` with keyword
parameters (the focus state defaults to ``'BA'``). Builds that store a table
write it under the shared work folder (``spark.checkpoint.dir`` unless
``root=`` names another) and return it as read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regiomart.operators import aggregates as A
from regiomart.operators import filters
from regiomart.operators import sketches as SK
from regiomart.operators.joins import sold_by
from regiomart.plans import mart_metrics as MM
from regiomart.plans import national as N
from regiomart.plans import sourcing as SO
from regiomart.plans import tables as TB
from regiomart.plans import state_metrics as SM
from regiomart.plans.baskets import BASKET_SHARE
from regiomart.plans.baskets import categories_bought_together as frequent_sets
from regiomart.plans.fact import build_fact
from regiomart.plans.hubs import choose_hubs
from regiomart.plans.lanes import PERIOD, add_lane_summaries, lane_summaries, lateness_shifts
from regiomart.plans.mart import REVIEW_EACH, REVIEW_MEAN, build_mart
from regiomart.plans.ledger import build_ledger
from regiomart.plans.misspellings import misspelt_city_names as find_misspellings
from regiomart.plans.star import build_star, read_star, star_sales
from regiomart.plans.waiting import REPORT_TIME
from regiomart.plans.waiting import lead_time_with_open_orders as waiting_times
from regiomart.schemas import BUY, DEFAULT_STATE, MART_SCHEMA, METRO, SELL
from regiomart.sources import read_mart_csv, read_stored, read_tables, store_table, work_root, write_mart_csv
from regiomart.sources.tables import MarketplaceTables, read_table

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, tables_dir: str | MarketplaceTables) -> MarketplaceTables:
    if isinstance(tables_dir, DataFrame):
        raise TypeError("this job needs the raw tables, not the national fact")
    return tables_dir if isinstance(tables_dir, MarketplaceTables) else read_tables(spark, tables_dir)


def _mart(spark: SparkSession, tables_dir: str, state: str) -> DataFrame:
    return build_mart(_tables(spark, tables_dir), state)


def _fact(spark: SparkSession, tables_dir: str | MarketplaceTables | DataFrame) -> DataFrame:
    return tables_dir if isinstance(tables_dir, DataFrame) else build_fact(_tables(spark, tables_dir))


def mart_table_name(state: str, review_mode: str = REVIEW_EACH) -> str:
    suffix = "" if review_mode == REVIEW_EACH else f"_review_{review_mode}"
    return f"dashboard_mart{suffix}/state={quote(state, safe='')}"


# ---------------------------------------------------------------- builds and files

def dashboard_mart_build(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                         root: str | None = None) -> DataFrame:
    """Build the state's dashboard mart, store it as a new committed version, and
    return it as read back. The number of rows is counted while they are written
    and printed."""
    written = Observation()
    mart = build_mart(_tables(spark, tables_dir), state).observe(written, F.count(F.lit(1)).alias("rows"))
    path = store_table(mart, mart_table_name(state), root)
    print(f"dashboard mart for {state}: {written.get['rows']} rows stored at {path}", file=sys.stderr)
    return read_stored(spark, mart_table_name(state), MART_SCHEMA, root)


def dashboard_mart_review_mean(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                               root: str | None = None) -> DataFrame:
    """The mart with reviews averaged per order first, so reviews add no rows."""
    name = mart_table_name(state, REVIEW_MEAN)
    store_table(build_mart(_tables(spark, tables_dir), state, REVIEW_MEAN), name, root)
    return read_stored(spark, name, root=root)


def national_fact_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build and store the national fact; return it as read back."""
    path = store_table(_fact(spark, tables_dir), "national_fact", root)
    log.info("national fact stored at %s", path)
    return read_stored(spark, "national_fact", root=root)


def raw_tables_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read per raw table (every column parsed, so malformed values raise)."""
    from regiomart.sources.tables import ingest_counts
    return ingest_counts(_tables(spark, tables_dir))


def mart_csv_folder(spark: SparkSession, state: str, root: str | None = None) -> str:
    return f"{work_root(spark, root)}/exports/dashboard_mart_csv/state={quote(state, safe='')}"


def mart_csv_export(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                    path: str | None = None, root: str | None = None) -> DataFrame:
    """Write the mart as headered CSV (a new current version of the export folder)
    and return it as read back."""
    path = path or mart_csv_folder(spark, state, root)
    write_mart_csv(_mart(spark, tables_dir, state), path)
    return read_mart_csv(spark, path)


def mart_csv_load(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                  path: str | None = None, root: str | None = None) -> DataFrame:
    """Load the stored mart CSV folder with the mart schema (the folder must exist)."""
    return read_mart_csv(spark, path or mart_csv_folder(spark, state, root))


def mart_diagnostics(spark: SparkSession, tables_dir: str | None, state: str = DEFAULT_STATE,
                     root: str | None = None, rebuild: bool = True) -> DataFrame:
    """Report on the stored mart of ``state``.

    With ``rebuild`` the mart is first built from the raw tables and stored;
    without it the report runs apart from the build, on the current stored
    version, and raises when none was stored.
    """
    if rebuild:
        dashboard_mart_build(spark, tables_dir, state, root)
    return MM.mart_diagnostics(read_stored(spark, mart_table_name(state), MART_SCHEMA, root))


def state_diagnostics(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.state_diagnostics(_fact(spark, tables_dir), state)


# ---------------------------------------------------------------- slices

def sellers_in_state(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return filters.sellers_in_state(_tables(spark, tables_dir).sellers, state)


def distinct_seller_ids(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return filters.sellers_in_state(_tables(spark, tables_dir).sellers, state).select("seller_id").distinct()


def items_of_state_sellers(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    t = _tables(spark, tables_dir)
    return sold_by(t.order_items, filters.sellers_in_state(t.sellers, state))


def state_sales(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return filters.in_state(_fact(spark, tables_dir), state, SELL)


def state_purchases(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return filters.in_state(_fact(spark, tables_dir), state, BUY)


def route_lines(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                route: str = METRO) -> DataFrame:
    return filters.on_route(_mart(spark, tables_dir, state), route)


def delivered_lines(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return filters.delivered(_mart(spark, tables_dir, state))


def late_lines(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return filters.late(_mart(spark, tables_dir, state))


def min_orders_filter(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE,
                      n: int = SM.BUY_MIN_ORDERS) -> DataFrame:
    """Buy-side lines in customer cities with at least ``n`` distinct orders.

    The state's lines are read twice, so they are checkpointed.
    """
    purchases = filters.in_state(_fact(spark, tables_dir), state, BUY).checkpoint()
    return A.with_min_orders(purchases, "customer_city", n)


def route_class(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.route_class(_fact(spark, tables_dir), state)


# ---------------------------------------------------------------- mart KPIs and rankings

def mart_row_count(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.row_count(_mart(spark, tables_dir, state))


def gross_revenue(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.total_revenue(_mart(spark, tables_dir, state))


def distinct_orders(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.order_count(_mart(spark, tables_dir, state))


def average_ticket(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.average_ticket(_mart(spark, tables_dir, state))


def route_summary(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.route_summary(_mart(spark, tables_dir, state))


def route_late_rate(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.late_rate(_mart(spark, tables_dir, state))


def seller_hub_ranking(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return MM.seller_hub_ranking(_mart(spark, tables_dir, state))


def top_mart_categories(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return MM.top_mart_categories(_mart(spark, tables_dir, state))


def top_destination_cities(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return MM.top_destination_cities(_mart(spark, tables_dir, state))


def delivery_delay_histogram(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return MM.delivery_delay_histogram(_mart(spark, tables_dir, state))


def review_score_by_delay(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return MM.review_score_by_delay(_mart(spark, tables_dir, state))


def freight_share_by_route(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return MM.freight_share_by_route(_mart(spark, tables_dir, state))


# ---------------------------------------------------------------- national view of one state

def national_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.total_revenue(_fact(spark, tables_dir))


def national_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.average_ticket(_fact(spark, tables_dir))


def state_sell_share(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.market_share(_fact(spark, tables_dir), state, SELL)


def state_buy_share(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.market_share(_fact(spark, tables_dir), state, BUY)


def state_sell_ticket(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.average_ticket(filters.in_state(_fact(spark, tables_dir), state, SELL))


def state_buy_ticket(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.average_ticket(filters.in_state(_fact(spark, tables_dir), state, BUY))


def trade_balance(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.trade_balance(_fact(spark, tables_dir), state)


def city_ticket(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.city_tickets(_fact(spark, tables_dir), state)


def state_city_trade_flows(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.state_city_trade_flows(_fact(spark, tables_dir), state)


def state_lead_time(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return A.lead_time(filters.in_state(_fact(spark, tables_dir), state, SELL))


def route_lead_time(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    from regiomart.operators.derive import with_route
    sales = filters.in_state(_fact(spark, tables_dir), state, SELL)
    return A.lead_time(with_route(sales, state), ["route"])


def top_selling_cities(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.top_cities_by_revenue(_fact(spark, tables_dir), state, SELL)


def top_buying_cities(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.top_cities_by_revenue(_fact(spark, tables_dir), state, BUY)


def top_sell_ticket_cities(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.top_cities_by_ticket(_fact(spark, tables_dir), state, SELL)


def top_buy_ticket_cities(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.top_cities_by_ticket(_fact(spark, tables_dir), state, BUY)


def top_sold_categories(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.top_categories(_fact(spark, tables_dir), state, SELL)


def top_bought_categories(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    return SM.top_categories(_fact(spark, tables_dir), state, BUY)


# ---------------------------------------------------------------- every state at once


def all_state_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.all_state_scorecard(_fact(spark, tables_dir))


def state_trade_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.state_trade_flows(_fact(spark, tables_dir))


def lane_late_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.lane_late_rate(_fact(spark, tables_dir))


def all_state_route_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.all_state_route_performance(_fact(spark, tables_dir))


def all_state_top_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.all_state_top_cities(_fact(spark, tables_dir))


def all_state_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.all_state_top_categories(_fact(spark, tables_dir))


def all_state_city_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.all_state_city_tickets(_fact(spark, tables_dir))


def seller_delivery_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return N.seller_delivery_sla(t.order_items, t.order_headers)


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return N.customer_repeat_rate(t.order_headers, t.customers)


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.seller_scorecard(_fact(spark, tables_dir))


def category_supply_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.category_supply_gap(_fact(spark, tables_dir))


def category_freight_burden(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.category_freight_burden(_fact(spark, tables_dir))


def monthly_state_trade(spark: SparkSession, tables_dir: str) -> DataFrame:
    return N.monthly_state_trade(_fact(spark, tables_dir))


# ---------------------------------------------------------------- supply, sellers and reviews

def city_names_unified(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return SO.city_names_unified(t.sellers, t.customers)


def freight_per_kilogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.freight_per_kilogram(build_fact(_tables(spark, tables_dir), "product_weight_g"))


def local_sourcing_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SO.local_sourcing_gain(_fact(spark, tables_dir))


def seller_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return SO.seller_cohort_retention(t.order_items, t.order_headers, t.sellers)


def review_word_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return SO.review_word_scores(t.order_reviews, t.order_items, t.products)


def delivery_days_estimate(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2018, 7, 1), root: str | None = None) -> DataFrame:
    """Estimated and promised delivery days of the orders purchased from ``since`` on, learned from those delivered before."""
    from regiomart.plans.delivery_estimate import estimate_delivery_days, fit_delivery_days
    t = _tables(spark, tables_dir)
    fit_delivery_days(spark, t, since, root)
    return estimate_delivery_days(spark, t, t.order_headers.where(F.col("order_purchase_timestamp") >= F.lit(since)), root)


def bad_review_warning(spark: SparkSession, tables_dir: str, since: dt.datetime = dt.datetime(2018, 7, 1), root: str | None = None) -> DataFrame:
    """The chance of one or two stars for each order delivered from ``since`` on, learned from what was known before."""
    from regiomart.plans.review_warning import estimate_bad_reviews, fit_bad_reviews
    t = _tables(spark, tables_dir)
    fit_bad_reviews(spark, t, since, root)
    return estimate_bad_reviews(spark, t, t.order_headers.where(F.col("order_delivered_customer_date") >= F.lit(since)), root)


# ---------------------------------------------------------------- lanes, hubs, baskets and misspelt names

def lead_time_with_open_orders(spark: SparkSession, tables_dir: str, at: dt.datetime = REPORT_TIME) -> DataFrame:
    return waiting_times(_tables(spark, tables_dir), at)


def hub_choice(spark: SparkSession, tables_dir: str, hubs: int = 10, days: int = 7) -> DataFrame:
    return choose_hubs(_fact(spark, tables_dir), hubs, days)


def misspelt_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City names of sellers, customers and typed addresses, each with the name it is a slip for.

    Typed addresses are read from the folder ``tables_dir``; they take no part if it is tables read already.
    """
    tables = _tables(spark, tables_dir)
    cities = [(tables.sellers, "seller"), (tables.customers, "customer")]
    if isinstance(tables_dir, str):
        cities.append((read_table(spark, tables_dir, "address_entries"), "entry"))
    return find_misspellings([t.select(F.col(f"{role}_state").alias("state"), F.col(f"{role}_city").alias("city")) for t, role in cities])


def lane_summaries_store(spark: SparkSession, tables_dir: str, first: str = PERIOD[0], last: str = PERIOD[1], root: str | None = None) -> DataFrame:
    """Store the summaries of months that have none yet, then answer for the months from ``first`` to ``last``."""
    add_lane_summaries(spark, _tables(spark, tables_dir), root=root)
    return lane_summaries(spark, first, last, root)


def lane_lateness_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lateness_shifts(_tables(spark, tables_dir))


def categories_bought_together(spark: SparkSession, tables_dir: str, share: float = BASKET_SHARE) -> DataFrame:
    t = _tables(spark, tables_dir)
    return frequent_sets(t.order_items, t.products, share)


def order_ledger_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store one row per order with its value, freight, dispatch, delivery and review."""
    return build_ledger(spark, _tables(spark, tables_dir), root)


def bi_star_schema_build(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the national sales with day, seller, customer and product tables around them; return every sale as read back through its keys."""
    build_star(spark, _tables(spark, tables_dir), root)
    return star_sales(read_star(spark, root))


# ---------------------------------------------------------------- per-table steps and checks

def order_day_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.order_day_counts(_tables(spark, tables_dir).order_headers)


def deadline_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.order_deadline_status(_tables(spark, tables_dir).order_headers)


def postal_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.postal_zones(_tables(spark, tables_dir))


def clean_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.clean_categories(_tables(spark, tables_dir).products)


def clean_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.clean_cities(_tables(spark, tables_dir))


def raw_data_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TB.raw_data_audit(_tables(spark, tables_dir))


# ---------------------------------------------------------------- approximate aggregates

def approx_distinct_buyers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buying persons per customer state (customers named by an order)."""
    t = _tables(spark, tables_dir)
    buyers = t.customers.join(t.order_headers.select("customer_id"), "customer_id", "left_semi")
    out = SK.approx_distinct(buyers, ["customer_state"], "customer_unique_id", "buyers")
    return out.select(F.col("customer_state").alias("state"), "buyers")


def approx_distinct_orders_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SK.approx_distinct(_fact(spark, tables_dir), ["customer_state", "customer_city"], "order_id", "orders")


def approx_delivery_days_quantiles(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    mart = _mart(spark, tables_dir, state).where(F.col("route").isNotNull())
    return SK.approx_quantiles(mart, ["route"], "delivery_days", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def heavy_sellers(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines."""
    return SK.heavy_hitters(_tables(spark, tables_dir).order_items, "seller_id", min_share)


# ---------------------------------------------------------------- DuckDB statements (DuckDB)

RAW_TABLES_INGEST_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("sellers", "customers", "products", "order_headers", "order_items", "order_reviews"))
ITEMS_OF_STATE_SELLERS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value
FROM order_items WHERE seller_id IN (SELECT seller_id FROM sellers WHERE seller_state = 'BA')"""
HEAVY_SELLERS_SQL = """
SELECT seller_id, CAST(count(*) AS BIGINT) AS lines FROM order_items WHERE seller_id IS NOT NULL
GROUP BY seller_id HAVING CAST(count(*) AS DOUBLE) >= 0.01 * (SELECT count(*) FROM order_items)"""
SELLERS_IN_STATE_SQL = "SELECT * FROM sellers WHERE seller_state = 'BA'"
DISTINCT_SELLER_IDS_SQL = "SELECT DISTINCT seller_id FROM sellers WHERE seller_state = 'BA'"


# ---------------------------------------------------------------- models over the fact

def state_trade_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from regiomart.plans.trade_rank import trade_rank
    return trade_rank(_fact(spark, tables_dir))


def category_demand_forecast(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    from regiomart.plans.forecast import category_demand_forecast as forecast
    return forecast(_fact(spark, tables_dir), state)


def city_delivery_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    from regiomart.plans.clusters import city_delivery_clusters as clusters
    return clusters(_fact(spark, tables_dir))


def seller_recruitment_targets(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    from regiomart.plans.recruitment import seller_recruitment_targets as targets
    return targets(_fact(spark, tables_dir), state)


def category_fit_ranking(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    from regiomart.plans.fit import category_fit_ranking as fit
    return fit(_fact(spark, tables_dir), state)


# ---------------------------------------------------------------- single operators

def dashboard_mart(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """The state's mart as a lazy plan (nothing stored): the 15 projected mart columns."""
    return build_mart(_tables(spark, tables_dir), state)


def national_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The national fact as a lazy plan (nothing stored)."""
    return _fact(spark, tables_dir)


def _lines_with_orders(t: MarketplaceTables) -> DataFrame:
    from regiomart.operators.joins import with_orders
    return with_orders(t.order_items, t.order_headers)


def lines_with_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their order (inner join: lines of unknown orders drop out)."""
    return _lines_with_orders(_tables(spark, tables_dir))


def lines_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their order and, when known, their product."""
    from regiomart.operators.joins import with_products
    t = _tables(spark, tables_dir)
    return with_products(_lines_with_orders(t), t.products)


def lines_with_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their order and each of its reviews (reviews multiply lines)."""
    from regiomart.operators.joins import with_reviews
    t = _tables(spark, tables_dir)
    return with_reviews(_lines_with_orders(t), t.order_reviews.select("order_id", "review_id", "review_score"))


def lines_with_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their order and, when known, the buying customer."""
    from regiomart.operators.joins import with_customers
    t = _tables(spark, tables_dir)
    return with_customers(_lines_with_orders(t), t.customers)


def lines_with_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines with their order and, when known, the selling seller."""
    from regiomart.operators.joins import with_sellers
    t = _tables(spark, tables_dir)
    return with_sellers(_lines_with_orders(t), t.sellers)


def typed_order_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order row: the purchase, delivery and estimate times, typed without time zone."""
    return _tables(spark, tables_dir).order_headers.select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")


def order_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order row: floored days from purchase to delivery."""
    return TB.order_day_counts(_tables(spark, tables_dir).order_headers).select("order_id", "delivery_days")


def order_promised_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order row: floored days from purchase to the promised date."""
    return TB.order_day_counts(_tables(spark, tables_dir).order_headers).select("order_id", "promised_days")


def seller_hub_stats(spark: SparkSession, tables_dir: str, state: str = DEFAULT_STATE) -> DataFrame:
    """Per seller city of the state's mart: revenue, lines, sellers and mean line price (unranked)."""
    return A.hub_stats(_mart(spark, tables_dir, state))


def state_sales_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every seller state numbered 1, 2, ... by revenue sold (ties by state code)."""
    from regiomart.operators.rankings import ranked
    sales = A.revenue_by(_fact(spark, tables_dir), ["seller_state"])
    return ranked(sales, "revenue", ["seller_state"])


LINES_WITH_ORDERS_SQL = "SELECT * FROM order_items i JOIN order_headers o USING (order_id)"
LINES_WITH_PRODUCTS_SQL = f"SELECT * FROM ({LINES_WITH_ORDERS_SQL}) l LEFT JOIN products p USING (product_id)"
LINES_WITH_REVIEWS_SQL = (f"SELECT * FROM ({LINES_WITH_ORDERS_SQL}) l LEFT JOIN "
                          f"(SELECT order_id, review_id, review_score FROM order_reviews) r USING (order_id)")
LINES_WITH_CUSTOMERS_SQL = f"SELECT * FROM ({LINES_WITH_ORDERS_SQL}) l LEFT JOIN customers c USING (customer_id)"
LINES_WITH_SELLERS_SQL = f"SELECT * FROM ({LINES_WITH_ORDERS_SQL}) l LEFT JOIN sellers s USING (seller_id)"
TYPED_ORDER_TIMESTAMPS_SQL = ("SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, "
                              "order_estimated_delivery_date FROM order_headers")
ORDER_DELIVERY_DAYS_SQL = ("SELECT order_id, CAST(floor((epoch_us(order_delivered_customer_date) - "
                           "epoch_us(order_purchase_timestamp)) / 86400000000) AS BIGINT) AS delivery_days "
                           "FROM order_headers")
ORDER_PROMISED_DAYS_SQL = ("SELECT order_id, CAST(floor((epoch_us(order_estimated_delivery_date) - "
                           "epoch_us(order_purchase_timestamp)) / 86400000000) AS BIGINT) AS promised_days "
                           "FROM order_headers")
STATE_SALES_RANKING_SQL = """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_state ASC NULLS LAST) AS BIGINT) AS rank,
       seller_state, revenue
FROM (SELECT seller_state, CAST(coalesce(sum(price), 0) AS DECIMAL(22,2)) AS revenue
      FROM fact WHERE seller_state IS NOT NULL GROUP BY seller_state)"""
