"""Per-table steps and checks on the raw tables: day counts, statuses, zones,
clean names, and a consistency audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.functions import clean_category, clean_city, postal_zone
from regiomart.operators.derive import deadline_status_col, delivery_days_col, promised_days_col
from regiomart.plans.duckdb_sql import category_sql, city_sql, days_sql, status_sql, zone_sql
from regiomart.sources.tables import MarketplaceTables


def order_day_counts(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", delivery_days_col().alias("delivery_days"),
                         promised_days_col().alias("promised_days"))


def order_deadline_status(orders: DataFrame) -> DataFrame:
    return orders.select("order_id", "order_status",
                         deadline_status_col(delivery_days_col(), promised_days_col()).alias("deadline_status"))


def _parties(tables: MarketplaceTables, seller_col: str, customer_col: str, out: str) -> DataFrame:
    sellers = tables.sellers.select(F.lit("seller").alias("party"), F.col("seller_id").alias("id"),
                                    F.col(seller_col).alias(out))
    customers = tables.customers.select(F.lit("customer").alias("party"), F.col("customer_id").alias("id"),
                                        F.col(customer_col).alias(out))
    return sellers.unionByName(customers)


def postal_zones(tables: MarketplaceTables) -> DataFrame:
    parties = _parties(tables, "seller_zip_code_prefix", "customer_zip_code_prefix", "prefix")
    return parties.withColumn("zone", postal_zone(F.col("prefix")))


def clean_categories(products: DataFrame) -> DataFrame:
    return products.select("product_id", clean_category(F.col("product_category_name")).alias("product_category_name"))


def clean_cities(tables: MarketplaceTables) -> DataFrame:
    parties = _parties(tables, "seller_city", "customer_city", "raw")
    return parties.withColumn("city", clean_city(F.col("raw")))


def _table_audit(df: DataFrame, name: str, flags: dict[str, Column],
                 orphans: dict[str, tuple[str, DataFrame, str]]) -> DataFrame:
    """All checks of one table in one grouped pass.

    Rows are partitioned by the first orphan check's key, which serves both the
    grouping and that check's join, so the table is shuffled on it only once.
    They are first grouped by every column, which gives each distinct row with
    its multiplicity (the repeated-row count falls out of it) and shrinks the
    table by its copies before the orphan lookups. Each orphan check is a left
    join with the distinct keys of the other table, so it adds no rows.
    """
    if orphans:
        df = df.repartition(next(iter(orphans.values()))[0])
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    conditions = dict(flags)
    for check, (key, dim, dim_key) in orphans.items():
        found = f"_found_{check}"
        keys = dim.select(F.col(dim_key).alias(found)).where(F.col(found).isNotNull()).distinct()
        grouped = grouped.join(keys, grouped[key] == keys[found], "left")
        conditions[check] = F.col(key).isNotNull() & F.col(found).isNull()
    copies = F.col("_copies")
    sums = [F.sum(copies).alias("rows"), F.sum(copies - F.lit(1)).alias("repeated_rows")]
    sums += [F.sum(F.when(cond, copies).otherwise(F.lit(0))).alias(check) for check, cond in conditions.items()]
    checks = ["rows", "repeated_rows", *conditions]
    totals = grouped.agg(*sums).select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in checks])
    return totals.select(F.lit(name).alias("table_name"), *checks).unpivot(
        ["table_name"], checks, "check", "row_count")


def raw_data_audit(tables: MarketplaceTables) -> DataFrame:
    """Counts of repeated rows, orphan keys, null keys and impossible delivery records."""
    t = tables
    delivered_at = F.col("order_delivered_customer_date")
    audits = [
        _table_audit(t.sellers, "sellers", {}, {}),
        _table_audit(t.customers, "customers", {}, {}),
        _table_audit(t.products, "products", {}, {}),
        _table_audit(t.order_headers, "order_headers", {
            "null_status": F.col("order_status").isNull(),
            "delivered_without_date": (F.col("order_status") == F.lit("delivered")) & delivered_at.isNull(),
            "delivery_before_purchase": delivered_at < F.col("order_purchase_timestamp"),
        }, {"unknown_customer": ("customer_id", t.customers, "customer_id")}),
        _table_audit(t.order_items, "order_items", {
            "null_product": F.col("product_id").isNull(),
            "null_price": F.col("price").isNull(),
        }, {"unknown_order": ("order_id", t.order_headers, "order_id"),
            "unknown_product": ("product_id", t.products, "product_id"),
            "unknown_seller": ("seller_id", t.sellers, "seller_id")}),
        _table_audit(t.order_reviews, "order_reviews", {
            "null_score": F.col("review_score").isNull(),
        }, {"unknown_order": ("order_id", t.order_headers, "order_id")}),
    ]
    out = audits[0]
    for a in audits[1:]:
        out = out.unionByName(a)
    return out


_DD = days_sql("order_purchase_timestamp", "order_delivered_customer_date")
_PD = days_sql("order_purchase_timestamp", "order_estimated_delivery_date")
ORDER_DAY_COUNTS_SQL = f"SELECT order_id, {_DD} AS delivery_days, {_PD} AS promised_days FROM order_headers"
DEADLINE_STATUS_SQL = f"SELECT order_id, order_status, {status_sql(_DD, _PD)} AS deadline_status FROM order_headers"
POSTAL_ZONES_SQL = f"""
SELECT 'seller' AS party, seller_id AS id, seller_zip_code_prefix AS prefix,
       {zone_sql('seller_zip_code_prefix')} AS zone FROM sellers
UNION ALL
SELECT 'customer', customer_id, customer_zip_code_prefix, {zone_sql('customer_zip_code_prefix')} FROM customers"""
CLEAN_CATEGORIES_SQL = (f"SELECT product_id, {category_sql('product_category_name')} AS product_category_name "
                        f"FROM products")
CLEAN_CITIES_SQL = f"""
SELECT 'seller' AS party, seller_id AS id, seller_city AS raw, {city_sql('seller_city')} AS city FROM sellers
UNION ALL
SELECT 'customer', customer_id, customer_city, {city_sql('customer_city')} FROM customers"""


def _audit_sql() -> str:
    parts = []
    for t in ("sellers", "customers", "products", "order_headers", "order_items", "order_reviews"):
        parts.append(f"SELECT '{t}' AS table_name, 'rows' AS \"check\", CAST(count(*) AS BIGINT) AS row_count FROM {t}")
        parts.append(f"SELECT '{t}', 'repeated_rows', CAST((SELECT count(*) FROM {t}) - "
                     f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)")
    def orphan(t, k, d, dk):
        return f"{t} x WHERE x.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} y WHERE y.{dk} = x.{k})"
    more = [
        ("order_items", "unknown_order", orphan("order_items", "order_id", "order_headers", "order_id")),
        ("order_items", "unknown_product", orphan("order_items", "product_id", "products", "product_id")),
        ("order_items", "null_product", "order_items WHERE product_id IS NULL"),
        ("order_items", "unknown_seller", orphan("order_items", "seller_id", "sellers", "seller_id")),
        ("order_items", "null_price", "order_items WHERE price IS NULL"),
        ("order_headers", "unknown_customer", orphan("order_headers", "customer_id", "customers", "customer_id")),
        ("order_headers", "null_status", "order_headers WHERE order_status IS NULL"),
        ("order_headers", "delivered_without_date",
         "order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL"),
        ("order_headers", "delivery_before_purchase",
         "order_headers WHERE order_delivered_customer_date < order_purchase_timestamp"),
        ("order_reviews", "unknown_order", orphan("order_reviews", "order_id", "order_headers", "order_id")),
        ("order_reviews", "null_score", "order_reviews WHERE review_score IS NULL"),
    ]
    parts += [f"SELECT '{t}', '{c}', CAST(count(*) AS BIGINT) FROM {src}" for t, c, src in more]
    return "\nUNION ALL\n".join(parts)


RAW_DATA_AUDIT_SQL = _audit_sql()
