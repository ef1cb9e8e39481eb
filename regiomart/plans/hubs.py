"""Choosing hubs: the seller cities that together reach most demand within a few days."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.functions import revenue

SELLER_CITY, CUSTOMER_CITY = ["seller_state", "seller_city"], ["customer_state", "customer_city"]
HUBS = "position int, seller_state string, seller_city string, added_revenue decimal(22,2), reached_pct double"


def choose_hubs(fact: DataFrame, hubs: int = 10, days: int = 7) -> DataFrame:
    """The best ``hubs`` seller cities in the order in which they are worth building up.

    A seller city reaches a customer city if deliveries between them take at
    most ``days`` on average. Each hub is the city that adds most demand
    (``added_revenue``) where no earlier one reaches; ties go to the first by
    state and city. ``reached_pct`` is the share of the country's demand that
    all hubs so far reach. Choosing ends early when no city adds any.
    """
    named = fact.where(" and ".join(f"{c} is not null" for c in CUSTOMER_CITY)).select(*SELLER_CITY, *CUSTOMER_CITY, "price", "delivery_days")
    # One row per pair of cities is left of the fact; demand counts sellers of unknown cities too.
    pairs = named.groupBy(*SELLER_CITY, *CUSTOMER_CITY).agg(F.sum("price").alias("price"), F.sum("delivery_days").alias("_days"), F.count("delivery_days").alias("_n")).checkpoint()
    demand = pairs.groupBy(*CUSTOMER_CITY).agg(revenue().alias("demand"))
    total = demand.agg(F.sum("demand")).first()[0]
    near = pairs.where("seller_state is not null and seller_city is not null").where(F.try_divide("_days", "_n") <= days).select(*SELLER_CITY, *CUSTOMER_CITY)
    open_pairs = near.join(demand, CUSTOMER_CITY).where("demand > 0").checkpoint()
    chosen, reached = [], Decimal(0)
    for position in range(1, hubs + 1):
        best = open_pairs.groupBy(*SELLER_CITY).agg(F.sum("demand").alias("added")).orderBy(F.desc("added"), *SELLER_CITY).first()
        if best is None:
            break
        reached += best.added
        chosen.append((position, best.seller_state, best.seller_city, best.added, float(reached * 100 / total)))
        served = open_pairs.where((F.col("seller_state") == best.seller_state) & (F.col("seller_city") == best.seller_city)).select(*CUSTOMER_CITY)
        open_pairs = open_pairs.join(served, CUSTOMER_CITY, "left_anti").checkpoint()
    return fact.sparkSession.createDataFrame(chosen, HUBS)
