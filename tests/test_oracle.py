"""Every job with a DuckDB statement equals DuckDB over the same tables.

Runs on the smallest sample and on the deliberately dirty copy (nulls,
repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from regiomart import jobs, upkeep
from regiomart.plans import mart_metrics as MM
from regiomart.plans import national as N
from regiomart.plans import recruitment as RECRUITMENT
from regiomart.plans import sourcing as SO
from regiomart.plans import state_metrics as SM
from regiomart.plans import tables as TB
from regiomart.plans.duckdb_sql import FACT_CTES, mart_ctes
from regiomart.plans.lanes import LATENESS_SHIFTS_SQL
from regiomart.plans.misspellings import MISSPELT_CITY_NAMES_SQL
from regiomart.plans.waiting import LEAD_TIME_WITH_OPEN_ORDERS_SQL
from tests.oracle import compare, duck_connection


def _mart(sql, mean=False):
    return f"WITH {mart_ctes('BA', mean)}\n{sql}"


def _fact(sql):
    return f"WITH {FACT_CTES}\n{sql}"


def _status(sql):
    return f"WITH {N.STATUS_CTES}\n{sql}"


CASES = {
    "dashboard_mart_build": (lambda s, d: jobs.build_mart(jobs._tables(s, d)), _mart(MM.MART_SQL)),
    "dashboard_mart_review_mean": (lambda s, d: jobs.build_mart(jobs._tables(s, d), review_mode="mean"),
                                   _mart(MM.MART_SQL, True)),
    "national_fact": (jobs._fact, _fact(SM.FACT_SQL)),
    "mart_diagnostics": (lambda s, d: MM.mart_diagnostics(jobs._mart(s, d, "BA")), _mart(MM.MART_DIAGNOSTICS_SQL)),
    "state_diagnostics": (jobs.state_diagnostics, _fact(SM.STATE_DIAGNOSTICS_SQL)),
    "raw_tables_ingest": (jobs.raw_tables_ingest, jobs.RAW_TABLES_INGEST_SQL),
    "raw_data_audit": (jobs.raw_data_audit, TB.RAW_DATA_AUDIT_SQL),
    "all_state_scorecard": (jobs.all_state_scorecard, _fact(N.ALL_STATE_SCORECARD_SQL)),
    "sellers_in_state": (jobs.sellers_in_state, jobs.SELLERS_IN_STATE_SQL),
    "distinct_seller_ids": (jobs.distinct_seller_ids, jobs.DISTINCT_SELLER_IDS_SQL),
    "items_of_state_sellers": (jobs.items_of_state_sellers, jobs.ITEMS_OF_STATE_SELLERS_SQL),
    "state_sales": (jobs.state_sales, _fact(SM.STATE_SALES_SQL)),
    "state_purchases": (jobs.state_purchases, _fact(SM.STATE_PURCHASES_SQL)),
    "route_lines": (jobs.route_lines, _mart(MM.ROUTE_LINES_SQL)),
    "delivered_lines": (jobs.delivered_lines, _mart(MM.DELIVERED_LINES_SQL)),
    "late_lines": (jobs.late_lines, _mart(MM.LATE_LINES_SQL)),
    "order_day_counts": (jobs.order_day_counts, TB.ORDER_DAY_COUNTS_SQL),
    "deadline_status": (jobs.deadline_status, TB.DEADLINE_STATUS_SQL),
    "postal_zones": (jobs.postal_zones, TB.POSTAL_ZONES_SQL),
    "route_class": (jobs.route_class, _fact(SM.ROUTE_CLASS_SQL)),
    "clean_categories": (jobs.clean_categories, TB.CLEAN_CATEGORIES_SQL),
    "clean_cities": (jobs.clean_cities, TB.CLEAN_CITIES_SQL),
    "mart_row_count": (jobs.mart_row_count, _mart(MM.ROW_COUNT_SQL)),
    "gross_revenue": (jobs.gross_revenue, _mart(MM.GROSS_REVENUE_SQL)),
    "distinct_orders": (jobs.distinct_orders, _mart(MM.DISTINCT_ORDERS_SQL)),
    "average_ticket": (jobs.average_ticket, _mart(MM.AVERAGE_TICKET_SQL)),
    "route_summary": (jobs.route_summary, _mart(MM.ROUTE_SUMMARY_SQL)),
    "route_late_rate": (jobs.route_late_rate, _mart(MM.ROUTE_LATE_RATE_SQL)),
    "seller_hub_ranking": (jobs.seller_hub_ranking, _mart(MM.SELLER_HUB_RANKING_SQL)),
    "top_mart_categories": (jobs.top_mart_categories, _mart(MM.TOP_MART_CATEGORIES_SQL)),
    "top_destination_cities": (jobs.top_destination_cities, _mart(MM.TOP_DESTINATION_CITIES_SQL)),
    "delivery_delay_histogram": (jobs.delivery_delay_histogram, _mart(MM.DELIVERY_DELAY_HISTOGRAM_SQL)),
    "review_score_by_delay": (jobs.review_score_by_delay, _mart(MM.REVIEW_SCORE_BY_DELAY_SQL)),
    "freight_share_by_route": (jobs.freight_share_by_route, _mart(MM.FREIGHT_SHARE_BY_ROUTE_SQL)),
    "join_orders": (jobs.lines_with_orders, jobs.LINES_WITH_ORDERS_SQL),
    "join_products": (jobs.lines_with_products, jobs.LINES_WITH_PRODUCTS_SQL),
    "join_reviews": (jobs.lines_with_reviews, jobs.LINES_WITH_REVIEWS_SQL),
    "join_customers": (jobs.lines_with_customers, jobs.LINES_WITH_CUSTOMERS_SQL),
    "join_sellers": (jobs.lines_with_sellers, jobs.LINES_WITH_SELLERS_SQL),
    "typed_order_timestamps": (jobs.typed_order_timestamps, jobs.TYPED_ORDER_TIMESTAMPS_SQL),
    "delivery_days": (jobs.order_delivery_days, jobs.ORDER_DELIVERY_DAYS_SQL),
    "promised_days": (jobs.order_promised_days, jobs.ORDER_PROMISED_DAYS_SQL),
    "seller_hub_stats": (jobs.seller_hub_stats, _mart(MM.SELLER_HUB_STATS_SQL)),
    "rank_position": (jobs.state_sales_ranking, _fact(jobs.STATE_SALES_RANKING_SQL)),
    "national_revenue": (jobs.national_revenue, _fact(SM.NATIONAL_REVENUE_SQL)),
    "national_ticket": (jobs.national_ticket, _fact(SM.NATIONAL_TICKET_SQL)),
    "state_sell_share": (jobs.state_sell_share, _fact(SM.STATE_SELL_SHARE_SQL)),
    "state_buy_share": (jobs.state_buy_share, _fact(SM.STATE_BUY_SHARE_SQL)),
    "state_sell_ticket": (jobs.state_sell_ticket, _fact(SM.STATE_SELL_TICKET_SQL)),
    "state_buy_ticket": (jobs.state_buy_ticket, _fact(SM.STATE_BUY_TICKET_SQL)),
    "trade_balance": (jobs.trade_balance, _fact(SM.TRADE_BALANCE_SQL)),
    "city_ticket": (jobs.city_ticket, _fact(SM.CITY_TICKET_SQL)),
    "state_city_trade_flows": (jobs.state_city_trade_flows, _fact(SM.STATE_CITY_TRADE_FLOWS_SQL)),
    "state_lead_time": (jobs.state_lead_time, _fact(SM.STATE_LEAD_TIME_SQL)),
    "route_lead_time": (jobs.route_lead_time, _fact(SM.ROUTE_LEAD_TIME_SQL)),
    "min_orders_filter": (jobs.min_orders_filter, _fact(SM.MIN_ORDERS_FILTER_SQL)),
    "top_selling_cities": (jobs.top_selling_cities, _fact(SM.TOP_SELLING_CITIES_SQL)),
    "top_buying_cities": (jobs.top_buying_cities, _fact(SM.TOP_BUYING_CITIES_SQL)),
    "top_sell_ticket_cities": (jobs.top_sell_ticket_cities, _fact(SM.TOP_SELL_TICKET_CITIES_SQL)),
    "top_buy_ticket_cities": (jobs.top_buy_ticket_cities, _fact(SM.TOP_BUY_TICKET_CITIES_SQL)),
    "top_sold_categories": (jobs.top_sold_categories, _fact(SM.TOP_SOLD_CATEGORIES_SQL)),
    "top_bought_categories": (jobs.top_bought_categories, _fact(SM.TOP_BOUGHT_CATEGORIES_SQL)),
    "state_trade_flows": (jobs.state_trade_flows, _fact(N.STATE_TRADE_FLOWS_SQL)),
    "lane_late_rate": (jobs.lane_late_rate, _status(N.LANE_LATE_RATE_SQL)),
    "all_state_route_performance": (jobs.all_state_route_performance, _status(N.ALL_STATE_ROUTE_PERFORMANCE_SQL)),
    "all_state_top_cities": (jobs.all_state_top_cities, _fact(N.ALL_STATE_TOP_CITIES_SQL)),
    "all_state_top_categories": (jobs.all_state_top_categories, _fact(N.ALL_STATE_TOP_CATEGORIES_SQL)),
    "all_state_city_tickets": (jobs.all_state_city_tickets, _fact(N.ALL_STATE_CITY_TICKETS_SQL)),
    "seller_scorecard": (jobs.seller_scorecard, _status(N.SELLER_SCORECARD_SQL)),
    "customer_repeat_rate": (jobs.customer_repeat_rate, N.CUSTOMER_REPEAT_RATE_SQL),
    "seller_delivery_sla": (jobs.seller_delivery_sla, N.SELLER_DELIVERY_SLA_SQL),
    "category_supply_gap": (jobs.category_supply_gap, _fact(N.CATEGORY_SUPPLY_GAP_SQL)),
    "monthly_state_trade": (jobs.monthly_state_trade, _fact(N.MONTHLY_STATE_TRADE_SQL)),
    "heavy_sellers": (jobs.heavy_sellers, jobs.HEAVY_SELLERS_SQL),
    "seller_recruitment_targets": (jobs.seller_recruitment_targets,
                                   _fact(RECRUITMENT.SELLER_RECRUITMENT_TARGETS_SQL)),
    "city_names_unified": (jobs.city_names_unified, SO.CITY_NAMES_UNIFIED_SQL),
    "freight_per_kilogram": (jobs.freight_per_kilogram, _fact(SO.FREIGHT_PER_KILOGRAM_SQL)),
    "local_sourcing_gain": (jobs.local_sourcing_gain, _fact(SO.LOCAL_SOURCING_GAIN_SQL)),
    "seller_cohort_retention": (jobs.seller_cohort_retention, SO.SELLER_COHORT_RETENTION_SQL),
    "review_word_scores": (jobs.review_word_scores, SO.REVIEW_WORD_SCORES_SQL),
    "lead_time_with_open_orders": (jobs.lead_time_with_open_orders, LEAD_TIME_WITH_OPEN_ORDERS_SQL),
    "misspelt_city_names": (jobs.misspelt_city_names, MISSPELT_CITY_NAMES_SQL),
    "lane_lateness_shift": (jobs.lane_lateness_shift, LATENESS_SHIFTS_SQL),
    "clean_tables_build": (upkeep.clean_tables_build, upkeep.CLEAN_TABLES_SQL),
    "national_reports_publish": (upkeep.national_reports_publish, _status(upkeep.PUBLISHED_REPORTS_SQL)),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, duck_connection(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sample, name):
    folder, con = sample
    job, sql = CASES[name]
    problems = compare(job(spark, folder), con, sql)
    assert not problems, problems
