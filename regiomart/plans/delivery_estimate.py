"""Delivery days estimated at purchase, from the lane, the seller and the kind of product.

The estimate starts at the median of all past deliveries. Each feature then
adds the median of what is still unexplained among the orders that share its
value, weakened where these are few. Only what is known at purchase is used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.functions import floored_days
from regiomart.sources import MarketplaceTables, read_stored, store_table
from regiomart.sources.store import new_version

FEATURES = ("lane", "promised_days", "seller_id", "product_category_name")
TRUST = 100  # orders at which a feature's effect counts half
MODEL = "delivery_days_model"


def _median(c: Column) -> Column:
    return F.percentile_approx(c, 0.5, 1000).cast("double")


def _described(tables: MarketplaceTables, orders: DataFrame) -> DataFrame:
    """A row per order and pair of seller and category in it, with the features; orders without lines have one as well."""
    promised = floored_days(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))
    taken = floored_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    placed = (orders.dropDuplicates(["order_id"]).select("order_id", "customer_id", promised.alias("promised_days"), taken.alias("delivery_days"))
              .join(tables.customers.select("customer_id", "customer_state").dropDuplicates(["customer_id"]), "customer_id", "left"))
    lines = tables.order_items.select("order_id", "seller_id", "product_id").distinct()
    return (placed.join(lines, "order_id", "left").join(tables.sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(tables.products.select("product_id", "product_category_name"), "product_id", "left")
            .withColumn("lane", F.concat_ws(">", "seller_state", "customer_state")).drop("product_id", "customer_id"))


def _with_effect(rows: DataFrame, feature: str, effects: DataFrame) -> DataFrame:
    """``rows`` with the column ``estimate`` raised by the feature's effect; unknown values have none."""
    own = effects.select(F.col("value").alias("_value"), "effect")
    return (rows.join(own, F.col(feature).cast("string") == F.col("_value"), "left")
            .withColumn("estimate", F.col("estimate") + F.coalesce("effect", F.lit(0.0))).drop("_value", "effect"))


def fit_delivery_days(spark: SparkSession, tables: MarketplaceTables, until: dt.datetime, root: str | None = None) -> None:
    """Learn from the orders purchased and delivered before ``until`` and store the model.

    Each fit has tables of its own. The model names them and is stored last, so
    a fit that stops half way leaves the earlier model as it was.
    """
    parts = f"{MODEL}_parts/{new_version()}"
    past = tables.order_headers.where((F.col("order_purchase_timestamp") < F.lit(until)) & (F.col("order_delivered_customer_date") < F.lit(until)))
    store_table(_described(tables, past), f"{parts}/past", root)
    rows = read_stored(spark, f"{parts}/past", root=root)
    level = rows.agg(_median(F.col("delivery_days")).alias("level")).first().level
    rows = rows.withColumn("estimate", F.lit(level).cast("double"))
    for feature in FEATURES:
        left = F.col("delivery_days") - F.col("estimate")
        n = F.count(F.lit(1))
        effects = rows.where(F.col(feature).isNotNull()).groupBy(F.col(feature).cast("string").alias("value")).agg((_median(left) * n / (n + TRUST)).alias("effect"))
        store_table(effects, f"{parts}/{feature}", root)
        rows = _with_effect(rows, feature, read_stored(spark, f"{parts}/{feature}", root=root))
    store_table(spark.createDataFrame([(level, parts)], "level double, parts string").coalesce(1), MODEL, root)


def estimate_delivery_days(spark: SparkSession, tables: MarketplaceTables, orders: DataFrame, root: str | None = None) -> DataFrame:
    """``order_id``, ``estimated_days`` and ``promised_days`` of each order, by the stored model.

    An order of several sellers or categories gets the mean of their estimates.
    Where nothing could be learned, the estimate is the promise.
    """
    level, parts = read_stored(spark, MODEL, root=root).select("level", "parts").first()
    rows = _described(tables, orders).withColumn("estimate", F.coalesce(F.lit(level).cast("double"), F.col("promised_days").cast("double"), F.lit(0.0)))
    for feature in FEATURES:
        rows = _with_effect(rows, feature, read_stored(spark, f"{parts}/{feature}", root=root))
    return rows.groupBy("order_id").agg(F.greatest(F.avg("estimate"), F.lit(0.0)).alias("estimated_days"), F.first("promised_days").alias("promised_days"))
