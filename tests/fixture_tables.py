"""A small hand-built marketplace whose figures were worked out by hand.

Customer c9, product p9, seller s9 and order o99 are deliberate orphans;
order o2 has two reviews; o6 has a null status and a delivery before purchase.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from regiomart.schemas import RAW_SCHEMAS
from regiomart.sources.tables import MarketplaceTables


def ts(s: str | None):
    return None if s is None else dt.datetime.fromisoformat(s)


def table(spark: SparkSession, name: str, rows: list[dict]):
    schema = RAW_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)


def golden_rows() -> dict[str, list[dict]]:
    sellers = [dict(seller_id=s, seller_zip_code_prefix=z, seller_city=c, seller_state=st) for s, z, c, st in [
        ("s1", "40010", "salvador", "BA"), ("s2", "42850", " DIAS D'AVILA ", "BA"),
        ("s3", "1310", "sao paulo", "SP"), ("s4", "45650", "ilheus", "BA")]]
    customers = [dict(customer_id=c, customer_unique_id="u" + c, customer_zip_code_prefix=z, customer_city=ci,
                      customer_state=st) for c, z, ci, st in [
        ("c1", "40020", "salvador", "BA"), ("c2", "41100", "SALVADOR", "BA"),
        ("c3", "47400", "xique-xique", "BA"), ("c4", "1310", "sao paulo", "SP")]]
    products = [dict(product_id=p, product_category_name=c) for p, c in [
        ("p1", "cama_mesa_banho"), ("p2", None), ("p3", "pcs")]]
    orders = [dict(order_id=o, customer_id=c, order_status=s, order_purchase_timestamp=ts(p),
                   order_delivered_customer_date=ts(d), order_estimated_delivery_date=ts(e))
              for o, c, s, p, d, e in [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-05 09:00:00", "2018-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-01 10:00:00", "2018-01-10 09:00:00", "2018-01-10 00:00:00"),
        ("o3", "c2", "delivered", "2018-01-01 10:00:00", "2018-01-10 11:00:00", "2018-01-10 00:00:00"),
        ("o4", "c4", "shipped", "2018-01-01 10:00:00", None, "2018-01-20 00:00:00"),
        ("o5", "c3", "delivered", "2018-01-01 10:00:00", None, "2018-01-20 00:00:00"),
        ("o6", "c9", None, "2018-01-02 10:00:00", "2018-01-02 08:00:00", "2018-01-12 00:00:00"),
        ("o7", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-13 10:00:00", "2018-01-20 00:00:00"),
        ("o8", "c1", "canceled", "2018-01-01 10:00:00", None, "2018-01-20 00:00:00")]]
    items = [dict(order_id=o, order_item_id=n, product_id=p, seller_id=s, price=Decimal(pr), freight_value=Decimal(f))
             for n, (o, p, s, pr, f) in enumerate([
        ("o1", "p1", "s1", "100.00", "10.00"), ("o1", "p1", "s1", "100.00", "10.00"),
        ("o2", "p3", "s1", "300.00", "20.00"), ("o3", "p2", "s1", "50.00", "5.00"),
        ("o4", "p3", "s2", "400.00", "30.00"), ("o5", "p9", "s4", "60.00", "6.00"),
        ("o6", "p1", "s2", "40.00", "4.00"), ("o7", "p1", "s3", "80.00", "8.00"),
        ("o8", "p3", "s9", "120.00", "12.00"), ("o99", "p1", "s1", "999.00", "9.00")], start=1)]
    reviews = [dict(review_id=f"r{i}", order_id=o, review_score=sc) for i, (o, sc) in enumerate([
        ("o1", 5), ("o2", 4), ("o2", 2), ("o3", 1), ("o7", 5)])]
    return dict(sellers=sellers, customers=customers, products=products, order_headers=orders,
                order_items=items, order_reviews=reviews)


def tables_from(spark: SparkSession, rows: dict[str, list[dict]]) -> MarketplaceTables:
    return MarketplaceTables(**{name: table(spark, name, r) for name, r in rows.items()})


def golden_tables(spark: SparkSession) -> MarketplaceTables:
    return tables_from(spark, golden_rows())
