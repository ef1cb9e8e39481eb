"""Product categories that buyers put into one order."""

from __future__ import annotations

from decimal import Decimal
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import clean_category

BASKET_SHARE = 0.0001
SETS = "categories string, category_count int, order_count bigint, lift double"


def categories_bought_together(items: DataFrame, products: DataFrame, share: float = BASKET_SHARE) -> DataFrame:
    """Every set of two or more categories that at least ``share`` of the orders hold together.

    ``lift`` is how many times more orders hold the set than if each category
    were bought independently. An order counts for all sets within it; products
    without a known category count for none.
    """
    known = products.where("product_category_name is not null").select("product_id", clean_category(F.col("product_category_name")).alias("category"))
    baskets = items.select("order_id", "product_id").join(known, "product_id").groupBy("order_id").agg(F.collect_set("category").alias("items")).select("items").checkpoint()
    total = baskets.count()
    if not total:
        return baskets.sparkSession.createDataFrame([], SETS)
    least = max(1, ceil(Decimal(str(share)) * total))
    # Half an order less keeps the rounding of the share from moving the limit.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / total, minConfidence=1.0).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq").checkpoint()
    single = sets.where("size(items) = 1").select(F.col("items")[0].alias("category"), (F.col("freq") / total).alias("own_share"))
    chance = sets.where("size(items) > 1").select("items", "freq", F.explode("items").alias("category")).join(single, "category").groupBy("items", "freq").agg(F.product("own_share").alias("chance"))
    return chance.select(F.array_join("items", " + ").alias("categories"), F.size("items").alias("category_count"), F.col("freq").alias("order_count"), (F.col("freq") / (total * F.col("chance"))).alias("lift"))
