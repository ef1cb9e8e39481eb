"""National sales as a star: one table of sales with day, seller, customer and product tables around it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.operators.rankings import numbered_in_order
from regiomart.plans.duckdb_sql import category_sql, city_sql
from regiomart.plans.fact import clean_customers, clean_products, clean_sellers
from regiomart.schemas import MISSING_CATEGORY
from regiomart.sources import MarketplaceTables, read_stored, store_table
from regiomart.sources.store import new_version

STAR = "sales_star"
AROUND = ("day", "seller", "customer", "product")


def _keyed(members: DataFrame, name: str, before: DataFrame | None) -> DataFrame:
    """``members`` with an integer key: the one they had ``before``, else the next free one. Key 0 is the unknown member."""
    id_, key = f"{name}_id", f"{name}_key"
    members = members.where(F.col(id_).isNotNull()).dropDuplicates([id_])
    known, last = None, 0
    if before is not None:
        known = before.where(F.col(key) > 0).select(id_, key)
        last = known.agg(F.max(key)).first()[0] or 0
    new = members if known is None else members.join(known, id_, "left_anti")
    rows = numbered_in_order(new, [F.col(id_)]).select((F.col("rank") + last).alias(key), *members.columns)
    if known is not None:
        rows = rows.unionByName(members.join(known, id_))
    unknown = members.sparkSession.range(1).select(F.col("id").alias(key), *[F.lit(MISSING_CATEGORY).alias(c) for c in members.columns])
    return rows.unionByName(unknown)


def build_star(spark: SparkSession, tables: MarketplaceTables, root: str | None = None) -> None:
    """Store the five tables. Readers see all of them replaced at once, or none if the build stops half way.

    A repeated line counts once, and lines of unknown orders are left out. A
    seller, customer or product keeps its key from build to build for as long
    as its raw table names it.
    """
    try:
        before = read_star(spark, root)
    except FileNotFoundError:
        before = {}
    parts = f"{STAR}_parts/{new_version()}"

    def kept(name: str, rows: DataFrame) -> DataFrame:
        store_table(rows, f"{parts}/{name}", root)
        return read_stored(spark, f"{parts}/{name}", root=root)

    members = {"seller": clean_sellers(tables.sellers).drop("seller_zip_code_prefix"),
               "customer": clean_customers(tables.customers).drop("customer_zip_code_prefix"), "product": clean_products(tables.products)}
    keys = {name: kept(name, _keyed(rows, name, before.get(name))).where(F.col(f"{name}_key") > 0).select(f"{name}_id", f"{name}_key")
            for name, rows in members.items()}
    orders = tables.order_headers.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_day")).dropDuplicates(["order_id"])
    day_key = F.date_format("purchase_day", "yyyyMMdd").cast("int").alias("day_key")
    days = orders.agg(F.min("purchase_day").alias("first"), F.max("purchase_day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("purchase_day"))
    kept("day", days.select(day_key, "purchase_day", F.year("purchase_day").alias("year"), F.month("purchase_day").alias("month"),
                            F.weekday("purchase_day").alias("weekday")))
    lines = tables.order_items.select("order_id", "order_item_id", "seller_id", "product_id", "price", "freight_value").dropDuplicates(["order_id", "order_item_id"])
    sales = (lines.join(orders.join(keys["customer"], "customer_id", "left"), "order_id")
             .join(keys["seller"], "seller_id", "left").join(keys["product"], "product_id", "left"))
    kept("sales", sales.select("order_id", "order_item_id", day_key, *[F.coalesce(f"{n}_key", F.lit(0)).alias(f"{n}_key") for n in members], "price", "freight_value"))
    store_table(spark.createDataFrame([(parts,)], "parts string").coalesce(1), STAR, root)


def read_star(spark: SparkSession, root: str | None = None) -> dict[str, DataFrame]:
    """The stored tables ``sales``, ``day``, ``seller``, ``customer`` and ``product``; raises if there are none."""
    parts = read_stored(spark, STAR, root=root).first().parts
    return {name: read_stored(spark, f"{parts}/{name}", root=root) for name in ("sales", *AROUND)}


def star_sales(star: dict[str, DataFrame]) -> DataFrame:
    """Every sale with its day, places and category, found through the keys."""
    sales = star["sales"]
    for name in AROUND:
        sales = sales.join(star[name], f"{name}_key")
    return sales.select("order_id", "order_item_id", "purchase_day", "seller_city", "seller_state", "customer_city", "customer_state",
                        "product_category_name", "price", "freight_value")


def _known_sql(table: str, value: str) -> str:
    return f"CASE WHEN {table}_id IS NULL THEN '{MISSING_CATEGORY}' ELSE {value} END"


STAR_SALES_SQL = f"""
SELECT order_id, order_item_id, CAST(order_purchase_timestamp AS DATE) AS purchase_day,
  {_known_sql('s.seller', city_sql('s.seller_city'))} AS seller_city, {_known_sql('s.seller', 's.seller_state')} AS seller_state,
  {_known_sql('c.customer', city_sql('c.customer_city'))} AS customer_city, {_known_sql('c.customer', 'c.customer_state')} AS customer_state,
  {_known_sql('p.product', category_sql('p.product_category_name'))} AS product_category_name, price, freight_value
FROM (SELECT DISTINCT * FROM order_items) i JOIN (SELECT DISTINCT * FROM order_headers) o USING (order_id)
LEFT JOIN sellers s ON i.seller_id = s.seller_id LEFT JOIN (SELECT DISTINCT * FROM customers) c ON o.customer_id = c.customer_id
LEFT JOIN products p ON i.product_id = p.product_id"""
