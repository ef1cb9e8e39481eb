"""How likely an order is to get a bad review, estimated when it is delivered.

The estimate starts at the share of bad reviews among orders that were equally
late or not. How many days early or late the order came, its sellers and its
product categories then each add what such orders had above or below that
share, weakened where there are few of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.operators.derive import with_day_counts
from regiomart.sources import MarketplaceTables, read_stored, store_table
from regiomart.sources.store import new_version

FEATURES = ("delay", "seller", "category")
TRUST = 100  # orders at which a feature's effect counts half
MOST_DAYS = 30  # early or late; further days count as these
BAD_SCORE = 2
MODEL = "bad_review_model"


def _delivered(orders: DataFrame) -> DataFrame:
    """``order_id``, whether it came ``late`` and by how many days (``delay``), once per delivered order."""
    days = with_day_counts(orders.where(F.col("order_delivered_customer_date").isNotNull()).dropDuplicates(["order_id"]))
    delay = F.col("delivery_days") - F.col("promised_days")
    return days.select("order_id", F.coalesce(delay > 0, F.lit(False)).alias("late"), F.greatest(F.least(delay, F.lit(MOST_DAYS)), F.lit(-MOST_DAYS)).alias("delay"))


def _features(tables: MarketplaceTables, delivered: DataFrame) -> DataFrame:
    """``order_id``, ``feature`` and ``value``: the delay, each seller and each category of an order, once each."""
    entry = lambda name, value: F.struct(F.lit(name).alias("feature"), F.col(value).cast("string").alias("value"))
    lines = (tables.order_items.select("order_id", "seller_id", "product_id").distinct().join(delivered.select("order_id"), "order_id")
             .join(tables.products.select("product_id", "product_category_name"), "product_id", "left"))
    bought = lines.select("order_id", F.inline(F.array(entry("seller", "seller_id"), entry("category", "product_category_name")))).distinct()
    return delivered.select("order_id", F.inline(F.array(entry("delay", "delay")))).unionByName(bought)


def bad_reviews(reviews: DataFrame) -> DataFrame:
    """``order_id`` and ``bad``, 1 or 0, of each order with a score: bad if the mean of its reviews is at most two stars."""
    scored = reviews.where(F.col("review_score").isNotNull()).dropDuplicates(["order_id", "review_id"])
    return scored.groupBy("order_id").agg((F.avg("review_score") <= BAD_SCORE).cast("double").alias("bad"))


def fit_bad_reviews(spark: SparkSession, tables: MarketplaceTables, until: dt.datetime, root: str | None = None) -> None:
    """Learn from the orders delivered and the reviews created before ``until``, and store the model, in full or not at all."""
    parts = f"{MODEL}_parts/{new_version()}"
    past = _delivered(tables.order_headers.where(F.col("order_delivered_customer_date") < F.lit(until)))
    known = past.join(bad_reviews(tables.order_reviews.where(F.col("review_creation_date") < F.lit(until))), "order_id")
    store_table(known, f"{parts}/known", root)
    known = read_stored(spark, f"{parts}/known", root=root)
    mean = lambda late: F.coalesce(F.avg(F.when(F.col("late") == late, F.col("bad"))), F.avg("bad"), F.lit(0.0))
    late, on_time = known.agg(mean(True), mean(False)).first()
    left = F.col("bad") - F.when(F.col("late"), late).otherwise(on_time)
    effects = (_features(tables, known).join(known.select("order_id", left.alias("left")), "order_id").where(F.col("value").isNotNull())
               .groupBy("feature", "value").agg((F.sum("left") / (F.count(F.lit(1)) + TRUST)).alias("effect")))
    store_table(effects, f"{parts}/effects", root)
    store_table(spark.createDataFrame([(late, on_time, parts)], "late double, on_time double, parts string").coalesce(1), MODEL, root)


def estimate_bad_reviews(spark: SparkSession, tables: MarketplaceTables, orders: DataFrame, root: str | None = None) -> DataFrame:
    """``order_id`` and ``bad_review_chance`` of each delivered order among ``orders``, by the stored model.

    Several sellers or categories of one order count with the mean of their
    effects. Where nothing could be learned, the chance is 0.
    """
    model = read_stored(spark, MODEL, root=root).first()
    delivered = _delivered(orders)
    effects = _features(tables, delivered).join(read_stored(spark, f"{model.parts}/effects", root=root), ["feature", "value"], "left")
    own = [F.coalesce(F.avg(F.when(F.col("feature") == name, F.coalesce("effect", F.lit(0.0)))), F.lit(0.0)) for name in FEATURES]
    added = effects.groupBy("order_id").agg(sum(own[1:], own[0]).alias("added"))
    chance = F.when(F.col("late"), model.late).otherwise(model.on_time) + F.col("added")
    return delivered.join(added, "order_id").select("order_id", F.greatest(F.least(chance, F.lit(1.0)), F.lit(0.0)).alias("bad_review_chance"))
