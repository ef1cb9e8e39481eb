"""Declared schemas of the raw tables, the national fact and the state mart.

Columns are always selected and cast by name, so inputs may carry extra
columns in any order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()

# Raw tables: the columns the jobs read, with their declared types.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "sellers": T.StructType([
        T.StructField("seller_id", T.StringType()),
        T.StructField("seller_zip_code_prefix", T.StringType()),
        T.StructField("seller_city", T.StringType()),
        T.StructField("seller_state", T.StringType()),
    ]),
    "customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_length", T.IntegerType()),
        T.StructField("product_description_length", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.IntegerType()),
        T.StructField("product_length_cm", T.IntegerType()),
        T.StructField("product_height_cm", T.IntegerType()),
        T.StructField("product_width_cm", T.IntegerType()),
    ]),
    "order_headers": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", TS),
        T.StructField("order_approved_at", TS),
        T.StructField("order_delivered_carrier_date", TS),
        T.StructField("order_delivered_customer_date", TS),
        T.StructField("order_estimated_delivery_date", TS),
    ]),
    "order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.IntegerType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", TS),
        T.StructField("price", MONEY),
        T.StructField("freight_value", MONEY),
    ]),
    "order_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", TS),
        T.StructField("review_answer_timestamp", TS),
    ]),
}

TABLE_NAMES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# City names as people typed them into forms; no other table refers to it.
RAW_SCHEMAS["address_entries"] = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("entry_city", T.StringType()),
    T.StructField("entry_state", T.StringType()),
])

# Columns a table may lack in an older export; all others are required.
OPTIONAL_COLUMNS: dict[str, frozenset[str]] = {
    "customers": frozenset({"customer_unique_id"}),
    "products": frozenset({
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
    }),
    "order_headers": frozenset({"order_approved_at", "order_delivered_carrier_date"}),
    "order_items": frozenset({"order_item_id", "shipping_limit_date"}),
    "order_reviews": frozenset({
        "review_id", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
    }),
}

# The dashboard mart: one row per (state-seller order line x review), 15 columns.
MART_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("seller_city", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("freight_value", MONEY),
    T.StructField("order_purchase_timestamp", TS),
    T.StructField("deadline_status", T.StringType()),
    T.StructField("delivery_days", T.LongType()),
    T.StructField("promised_days", T.LongType()),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("route", T.StringType()),
])
MART_COLUMNS: tuple[str, ...] = tuple(MART_SCHEMA.fieldNames())

# The national fact: every order line with its order, buyer, seller, product and review.
FACT_COLUMNS: tuple[str, ...] = (
    "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
    "customer_id", "order_status", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date",
    "customer_zip_code_prefix", "customer_city", "customer_state",
    "seller_zip_code_prefix", "seller_city", "seller_state",
    "product_category_name", "review_score", "delivery_days",
)

# Labels used throughout the reports.
DEFAULT_STATE = "BA"
MISSING_CATEGORY = "Não Informado"
DELIVERED = "delivered"
LATE, ON_TIME, NOT_DELIVERED = "late", "on_time", "not_delivered"
METRO, INTRASTATE, INTERSTATE = "metro", "intrastate", "interstate"
SELL, BUY = "sell", "buy"

# The long report layout shared by the mart and state diagnostics.
REPORT_SCHEMA = T.StructType([
    T.StructField("section", T.StringType()),
    T.StructField("rank", T.LongType()),
    T.StructField("label", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
])
