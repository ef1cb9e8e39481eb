"""The national fact: every order line with its order, buyer, seller, product and review.

Dimensions are cleaned before the joins (cities stripped and title-cased,
categories filled and title-cased on the products rows), so a line whose
product is unknown keeps a null category. Order statuses and dates never
remove rows; repeated rows of any table multiply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import clean_category, clean_city
from regiomart.operators.derive import delivery_days_col
from regiomart.operators.joins import (
    with_customers, with_orders, with_products, with_reviews, with_sellers,
)
from regiomart.schemas import FACT_COLUMNS
from regiomart.sources.tables import MarketplaceTables


def clean_products(products: DataFrame, *more: str) -> DataFrame:
    return products.select("product_id", clean_category(F.col("product_category_name")).alias("product_category_name"), *more)


def clean_customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_zip_code_prefix",
                            clean_city(F.col("customer_city")).alias("customer_city"), "customer_state")


def clean_sellers(sellers: DataFrame) -> DataFrame:
    return sellers.select("seller_id", "seller_zip_code_prefix",
                          clean_city(F.col("seller_city")).alias("seller_city"), "seller_state")


def build_fact(tables: MarketplaceTables, *product_columns: str) -> DataFrame:
    """The national fact (lazy), in the documented column order, then further ``product_columns`` if asked for."""
    items = tables.order_items.select("order_id", "order_item_id", "product_id", "seller_id",
                                      "price", "freight_value")
    orders = tables.order_headers.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    # Buyers join the orders first, so that the many lines are not shuffled on customer_id.
    orders = with_customers(orders, clean_customers(tables.customers))
    lines = with_reviews(with_orders(items, orders), tables.order_reviews.select("order_id", "review_score"))
    lines = with_sellers(lines, clean_sellers(tables.sellers))
    lines = with_products(lines, clean_products(tables.products, *product_columns))
    lines = lines.withColumn("delivery_days", delivery_days_col())
    return lines.select(*FACT_COLUMNS, *product_columns)
