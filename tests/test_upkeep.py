"""Refreshing the stored fact by month, clean tables, and delivery estimates."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from regiomart.functions import floored_days
from regiomart.jobs import delivery_days_estimate
from regiomart.plans import delivery_estimate
from regiomart.plans.fact import build_fact
from regiomart.sources import read_stored, read_tables, store_table
from regiomart.upkeep import clean_tables_build, publish_reports, read_monthly_fact, refresh_fact


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_refresh_joins_the_raw_tables_once(spark, folder, work):
    tables, read = read_tables(spark, folder), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(order_id):
        read.add(1)
        return order_id

    refresh_fact(spark, replace(tables, order_items=tables.order_items.withColumn("order_id", counted.asNondeterministic()("order_id"))), work)
    assert read.value == tables.order_items.count()


def test_refresh_rewrites_only_changed_months(spark, folder, work):
    tables = read_tables(spark, folder)
    march = F.trunc(F.to_date("order_purchase_timestamp"), "month") == dt.date(2018, 3, 1)
    refresh_fact(spark, replace(tables, order_headers=tables.order_headers.where(~march)), work)
    before = {r.month: r.folder for r in read_stored(spark, "monthly_fact", root=work).collect()}
    report = refresh_fact(spark, tables, work).collect()
    assert [r.month for r in report if r.rewritten] == [dt.date(2018, 3, 1)]
    after = {r.month: r.folder for r in read_stored(spark, "monthly_fact", root=work).collect()}
    assert {m: f for m, f in after.items() if m != "2018-03"} == before
    stored, built = read_monthly_fact(spark, work), build_fact(tables)
    assert stored.exceptAll(built).count() == built.exceptAll(stored).count() == 0
    assert not any(r.rewritten for r in refresh_fact(spark, tables, work).collect())


def test_clean_tables_have_nothing_left_to_drop(spark, folder, work):
    clean_tables_build(spark, folder, root=work).collect()
    own = f"{work}/own"
    for name in ("sellers", "customers", "products", "order_headers", "order_items", "order_reviews"):
        read_stored(spark, f"clean/{name}", root=work).write.parquet(f"{own}/my_{name}")
    names = {n: f"my_{n}" for n in ("sellers", "customers", "products", "order_headers", "order_items", "order_reviews")}
    again = clean_tables_build(spark, own, names, root=work).collect()
    assert len(again) == 6 and all(r.repeated_rows == r.set_aside_rows == 0 for r in again)
    with pytest.raises(FileNotFoundError):
        clean_tables_build(spark, own, names | {"sellers": "absent"}, root=work)


def test_reports_need_a_stored_fact(spark, work):
    with pytest.raises(FileNotFoundError):
        publish_reports(spark, work)


def test_a_stopped_fit_leaves_the_earlier_model(spark, data_root, work, monkeypatch):
    tables = read_tables(spark, os.path.join(data_root, "sf0.001"))
    estimates = lambda: sorted(map(tuple, delivery_estimate.estimate_delivery_days(spark, tables, tables.order_headers, work).collect()))
    delivery_estimate.fit_delivery_days(spark, tables, dt.datetime(2018, 7, 1), work)
    before = estimates()

    def failing(df, name, root=None):
        if name.endswith("seller_id"):
            raise OSError("no space left")
        return store_table(df, name, root)

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(delivery_estimate, "store_table", failing)
        delivery_estimate.fit_delivery_days(spark, tables, dt.datetime(2017, 9, 1), work)
    assert estimates() == before
    delivery_estimate.fit_delivery_days(spark, tables, dt.datetime(2017, 9, 1), work)
    assert estimates() != before


def test_estimates_beat_the_promise(spark, data_root, work):
    folder = os.path.join(data_root, "sf0.01")
    orders = read_tables(spark, folder).order_headers.dropDuplicates(["order_id"])
    taken = orders.select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                          floored_days(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")).alias("days"))
    estimates = delivery_days_estimate(spark, folder, root=work)
    day = F.lit(dt.datetime(2018, 7, 1))
    assert estimates.count() == orders.where(F.col("order_purchase_timestamp") >= day).count()
    assert estimates.where("estimated_days is null or estimated_days < 0").count() == 0
    median = taken.where((F.col("order_purchase_timestamp") < day) & (F.col("order_delivered_customer_date") < day)).agg(F.percentile("days", 0.5)).first()[0]
    off = lambda c: F.avg(F.abs(F.col("days") - c))
    error = taken.join(estimates, "order_id").agg(off(F.col("estimated_days")).alias("own"), off(F.col("promised_days")).alias("promise"), off(F.lit(median)).alias("median")).first()
    assert error.own <= error.promise and error.own <= 1.05 * error.median
