"""Derived columns: day counts, deadline status, postal zones, route class, clean names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.functions import clean_category, clean_city, floored_days, postal_zone
from regiomart.schemas import (
    DELIVERED, INTERSTATE, INTRASTATE, LATE, METRO, NOT_DELIVERED, ON_TIME,
)


def delivery_days_col() -> Column:
    return floored_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))


def promised_days_col() -> Column:
    return floored_days(F.col("order_purchase_timestamp"), F.col("order_estimated_delivery_date"))


def deadline_status_col(delivery_days: Column, promised_days: Column,
                        status: Column | None = None) -> Column:
    """'not_delivered' unless the status is exactly 'delivered' (null included);
    then 'late' when the floored delivery days exceed the floored promised days;
    else 'on_time' (also when a day count is missing)."""
    status = F.col("order_status") if status is None else status
    return (F.when(~status.eqNullSafe(F.lit(DELIVERED)), F.lit(NOT_DELIVERED))
            .when(delivery_days > promised_days, F.lit(LATE))
            .otherwise(F.lit(ON_TIME)))


def with_day_counts(df: DataFrame) -> DataFrame:
    """Add ``delivery_days`` and ``promised_days`` (floored days from purchase)."""
    return df.withColumns({"delivery_days": delivery_days_col(),
                           "promised_days": promised_days_col()})


def with_deadline_status(df: DataFrame) -> DataFrame:
    """Add ``deadline_status`` from the order status and the two day counts."""
    dd = F.col("delivery_days") if "delivery_days" in df.columns else delivery_days_col()
    pd_ = F.col("promised_days") if "promised_days" in df.columns else promised_days_col()
    return df.withColumn("deadline_status", deadline_status_col(dd, pd_))


def route_col(state: str | Column, seller_state: Column, customer_state: Column,
              origin_zone: Column, destination_zone: Column) -> Column:
    """metro: both ends in the state and the same (non-null) zone; intrastate: both
    ends in the state; interstate: anything else, unknown customers included.

    ``state`` may be a column, to classify every seller state's lines at once.
    """
    state = state if isinstance(state, Column) else F.lit(state)
    both_in = (seller_state == state) & (customer_state == state)
    return (F.when(both_in & (origin_zone == destination_zone), F.lit(METRO))
            .when(both_in, F.lit(INTRASTATE))
            .otherwise(F.lit(INTERSTATE)))


def with_zones(df: DataFrame) -> DataFrame:
    """Add ``origin_zone`` and ``destination_zone`` from the two postal prefixes."""
    return df.withColumns({
        "origin_zone": postal_zone(F.col("seller_zip_code_prefix")),
        "destination_zone": postal_zone(F.col("customer_zip_code_prefix")),
    })


def with_route(df: DataFrame, state: str) -> DataFrame:
    """Add ``route`` for sell-side lines of ``state`` (zones are derived if absent)."""
    oz = F.col("origin_zone") if "origin_zone" in df.columns else postal_zone(F.col("seller_zip_code_prefix"))
    dz = (F.col("destination_zone") if "destination_zone" in df.columns
          else postal_zone(F.col("customer_zip_code_prefix")))
    return df.withColumn("route", route_col(state, F.col("seller_state"), F.col("customer_state"), oz, dz))


def with_clean_category(df: DataFrame, column: str = "product_category_name") -> DataFrame:
    return df.withColumn(column, clean_category(F.col(column)))


def with_clean_city(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, clean_city(F.col(column)))
