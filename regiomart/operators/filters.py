"""Row filters. States compare exactly: case and spaces matter, null never matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.schemas import BUY, LATE, NOT_DELIVERED, SELL


def sellers_in_state(sellers: DataFrame, state: str) -> DataFrame:
    return sellers.where(F.col("seller_state") == F.lit(state))


def in_state(fact: DataFrame, state: str, side: str) -> DataFrame:
    """Sell side: the seller is in ``state``; buy side: the customer is."""
    column = {SELL: "seller_state", BUY: "customer_state"}[side]
    return fact.where(F.col(column) == F.lit(state))


def on_route(mart: DataFrame, route: str) -> DataFrame:
    return mart.where(F.col("route") == F.lit(route))


def delivered(mart: DataFrame) -> DataFrame:
    """Rows whose status is not 'not_delivered' (late or on time)."""
    return mart.where(~F.col("deadline_status").eqNullSafe(F.lit(NOT_DELIVERED)))


def late(mart: DataFrame) -> DataFrame:
    return mart.where(F.col("deadline_status") == F.lit(LATE))
