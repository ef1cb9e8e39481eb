"""The focus state's dashboard mart.

One row per combination of an order line supplied by a seller of the state,
its order, its product, each of the order's reviews, its customer and its
seller. Reviews are joined without deduplication, so an order with two
reviews doubles its lines in revenue, counts and means (but not in distinct
orders); identical item rows are units sold and are never collapsed. The
optional review mode ``"mean"`` averages the scores per order first, so the
join adds no rows.

Join order keeps the three ``order_id`` joins (lines, orders, reviews) back to
back so they share one partitioning, and the state's sellers are reduced
before the large tables are touched (a semi join that Spark turns into a
runtime filter on ``order_items``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import clean_category, clean_city, postal_zone
from regiomart.operators.derive import deadline_status_col, delivery_days_col, promised_days_col, route_col
from regiomart.operators.filters import sellers_in_state
from regiomart.operators.joins import (
    sold_by, with_customers, with_orders, with_products, with_reviews, with_sellers,
)
from regiomart.schemas import DEFAULT_STATE, MART_COLUMNS
from regiomart.sources.tables import MarketplaceTables

REVIEW_EACH = "each"
REVIEW_MEAN = "mean"


def per_order_review_mean(reviews: DataFrame) -> DataFrame:
    """Mean of the non-null scores per order (repeated rows count each time)."""
    return (reviews.where(F.col("order_id").isNotNull())
            .groupBy("order_id").agg(F.avg(F.col("review_score").cast("double")).alias("review_score")))


def mart_lines(tables: MarketplaceTables, state: str = DEFAULT_STATE,
               review_mode: str = REVIEW_EACH) -> DataFrame:
    """The joined, not yet labelled lines of the state's sellers."""
    sellers = sellers_in_state(tables.sellers, state).select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")
    items = sold_by(tables.order_items.select("order_id", "product_id", "seller_id", "price", "freight_value"),
                    sellers)
    orders = tables.order_headers.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    if review_mode == REVIEW_EACH:
        reviews = tables.order_reviews.select("order_id", "review_score")
    elif review_mode == REVIEW_MEAN:
        reviews = per_order_review_mean(tables.order_reviews)
    else:
        raise ValueError(f"unknown review mode {review_mode!r}")
    lines = with_reviews(with_orders(items, orders), reviews)
    lines = with_products(lines, tables.products.select("product_id", "product_category_name"))
    lines = with_customers(lines, tables.customers.select(
        "customer_id", "customer_zip_code_prefix", "customer_city", "customer_state"))
    return with_sellers(lines, sellers)


def label_mart(lines: DataFrame, state: str) -> DataFrame:
    """Day counts, deadline status, route and clean names; the 15 mart columns in order.

    Categories are filled after the product join, so a line whose product is
    unknown is also labelled 'Não Informado'.
    """
    dd, pd_ = delivery_days_col(), promised_days_col()
    route = route_col(state, F.col("seller_state"), F.col("customer_state"),
                      postal_zone(F.col("seller_zip_code_prefix")),
                      postal_zone(F.col("customer_zip_code_prefix")))
    derived = {
        "seller_city": clean_city(F.col("seller_city")),
        "product_category_name": clean_category(F.col("product_category_name")),
        "deadline_status": deadline_status_col(dd, pd_),
        "delivery_days": dd,
        "promised_days": pd_,
        "customer_city": clean_city(F.col("customer_city")),
        "route": route,
    }
    return lines.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in MART_COLUMNS])


def build_mart(tables: MarketplaceTables, state: str = DEFAULT_STATE,
               review_mode: str = REVIEW_EACH) -> DataFrame:
    """The state's dashboard mart (lazy)."""
    return label_mart(mart_lines(tables, state, review_mode), state)
