"""Approximate aggregates against exact counts over the same rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from regiomart import jobs

SAMPLES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sample", SAMPLES)
def test_distinct_buyers_within_five_percent(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    t = jobs._tables(spark, folder)
    exact = (t.customers.join(t.order_headers.select("customer_id"), "customer_id", "left_semi")
             .where(F.col("customer_state").isNotNull()).groupBy(F.col("customer_state").alias("state"))
             .agg(F.count_distinct("customer_unique_id").alias("exact")))
    got = jobs.approx_distinct_buyers_by_state(spark, folder).join(exact, "state", "full").collect()
    assert got and all(r.buyers is not None and abs(r.buyers - r.exact) <= 0.05 * r.exact for r in got)


@pytest.mark.parametrize("sample", SAMPLES)
def test_distinct_orders_by_city_within_five_percent(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    keys = ["customer_state", "customer_city"]
    exact = (jobs._fact(spark, folder).where(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull())
             .groupBy(*keys).agg(F.count_distinct("order_id").alias("exact")))
    got = jobs.approx_distinct_orders_by_city(spark, folder).join(exact, keys, "full").collect()
    assert got and all(r.orders is not None and abs(r.orders - r.exact) <= 0.05 * r.exact for r in got)


@pytest.mark.parametrize("sample", SAMPLES)
def test_quantiles_within_rank_error(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    mart = jobs._mart(spark, folder, "BA").where(F.col("delivery_days").isNotNull() & F.col("route").isNotNull())
    values = {}
    for r in mart.select("route", "delivery_days").collect():
        values.setdefault(r.route, []).append(r.delivery_days)
    got = {r.route: r for r in jobs.approx_delivery_days_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for route, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[route].value_count == n

        def exact(q):
            return vs[max(0, min(n - 1, math.ceil(q * n) - 1))]
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            v = getattr(got[route], name)
            assert exact(max(q - 0.01, 0)) <= v <= exact(min(q + 0.01, 1)), (route, name, v)


@pytest.mark.parametrize("sample", SAMPLES)
def test_heavy_sellers_against_brute_force(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    items = jobs._tables(spark, folder).order_items.select("seller_id").collect()
    n = len(items)
    counts = {}
    for r in items:
        if r.seller_id is not None:
            counts[r.seller_id] = counts.get(r.seller_id, 0) + 1
    got = {r.seller_id: r.lines for r in jobs.heavy_sellers(spark, folder).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[s] >= 0.005 * n and abs(got[s] - counts[s]) <= 0.005 * n for s in got)
