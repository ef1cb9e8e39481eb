"""Restated revenue, the sales star and the warning of bad reviews."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from regiomart.jobs import bad_review_warning, bi_star_schema_build
from regiomart.plans.restatement import REVENUE_RESTATEMENT_SQL
from regiomart.plans.review_warning import bad_reviews, estimate_bad_reviews
from regiomart.plans.star import STAR_SALES_SQL, read_star
from regiomart.sources import read_tables
from regiomart.upkeep import revenue_restatement
from tests.oracle import compare, duck_connection

SINCE = dt.datetime(2018, 7, 1)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_restated_revenue_matches_duckdb(spark, data_root, work, sample):
    folder = os.path.join(data_root, sample)
    found = revenue_restatement(spark, folder, root=work)
    problems = compare(found, duck_connection(folder), REVENUE_RESTATEMENT_SQL)
    assert not problems, problems
    assert found.where("reported_revenue <> repeats_excess + reviews_excess + restated_revenue").isEmpty()
    assert not found.where("reviews_excess > 0").isEmpty()


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_star_matches_duckdb_and_keeps_its_keys(spark, data_root, work, sample):
    folder = os.path.join(data_root, sample)
    tables = read_tables(spark, folder)
    fewer = replace(tables, sellers=tables.sellers.where("crc32(seller_id) % 2 = 0"), products=tables.products.where("crc32(product_id) % 3 = 0"))
    first = bi_star_schema_build(spark, fewer, root=work)
    before = read_star(spark, work)
    problems = compare(bi_star_schema_build(spark, folder, root=work), duck_connection(folder), STAR_SALES_SQL)
    assert not problems, problems
    now = read_star(spark, work)
    assert first.count() == now["sales"].count()
    for name in ("seller", "customer", "product"):
        key = f"{name}_key"
        assert now[name].count() == now[name].select(key).distinct().count()
        assert before[name].select(key, f"{name}_id").exceptAll(now[name].select(key, f"{name}_id")).isEmpty()
        assert [r[f"{name}_id"] for r in now[name].where(F.col(key) == 0).collect()] == ["Não Informado"]
    span = now["day"].agg(F.count("day_key"), F.datediff(F.max("purchase_day"), F.min("purchase_day"))).first()
    assert span[0] == span[1] + 1


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_bad_review_chances_err_at_most_little_more_than_the_share_by_lateness(spark, data_root, work, sample):
    tables = read_tables(spark, os.path.join(data_root, sample))
    chances = bad_review_warning(spark, tables, SINCE, root=work).toPandas().set_index("order_id")["bad_review_chance"]
    new = tables.order_headers.where(F.col("order_delivered_customer_date") >= F.lit(SINCE))
    assert chances.between(0, 1).all() and chances.index.is_unique and len(chances) == new.select("order_id").distinct().count()
    orders = tables.order_headers.dropDuplicates(["order_id"]).toPandas().set_index("order_id")
    days = lambda end: (orders[end] - orders["order_purchase_timestamp"]).dt.days
    late = days("order_delivered_customer_date") > days("order_estimated_delivery_date")
    past = bad_reviews(tables.order_reviews.where(F.col("review_creation_date") < F.lit(SINCE))).toPandas().set_index("order_id")["bad"]
    past = past[past.index.isin(orders.index[orders["order_delivered_customer_date"] < SINCE])]
    share = past.groupby(late.reindex(past.index)).mean()
    outcome = bad_reviews(tables.order_reviews).toPandas().set_index("order_id")["bad"]
    outcome = outcome[outcome.index.isin(chances.index)]
    error = ((chances.reindex(outcome.index) - outcome) ** 2).mean()
    plain = ((late.reindex(outcome.index).map(share) - outcome) ** 2).mean()
    assert error <= 1.02 * plain
    # New deliveries are estimated from the stored model, without learning again.
    one = estimate_bad_reviews(spark, tables, new.limit(1), work).first()
    assert one.bad_review_chance == pytest.approx(chances[one.order_id])
