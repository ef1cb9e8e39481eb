"""Trade rank, demand forecast, delivery clusters and category fit."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regiomart import jobs
from regiomart.plans.forecast import monthly_series


def brute_force_rank(fact_rows):
    states = sorted({s for r in fact_rows for s in (r.seller_state, r.customer_state) if s is not None})
    idx = {s: i for i, s in enumerate(states)}
    n = len(states)
    w = np.zeros((n, n))
    for r in fact_rows:
        if r.seller_state is not None and r.customer_state is not None and r.price is not None:
            w[idx[r.customer_state], idx[r.seller_state]] += float(r.price)
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = np.full(n, 0.15 / n)
        for b in range(n):
            if out[b] > 0:
                nxt += 0.85 * r[b] * w[b] / out[b]
            else:
                nxt += 0.85 * r[b] / n
        if np.abs(nxt - r).sum() < 1e-15:
            r = nxt
            break
        r = nxt
    return dict(zip(states, r))


def test_trade_rank_matches_power_iteration(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    fact = jobs._fact(spark, folder)
    want = brute_force_rank(fact.select("seller_state", "customer_state", "price").collect())
    got = {r.state: r.trade_rank for r in jobs.state_trade_rank(spark, folder).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for s, v in want.items():
        assert abs(got[s] - v) <= 1e-6 * v, (s, got[s], v)


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_not_worse_than_repeating_last_month(spark, data_root, sample):
    folder = os.path.join(data_root, sample)
    fact = jobs._fact(spark, folder)
    series = defaultdict(dict)
    for r in monthly_series(fact, "BA").collect():
        series[r.product_category_name][r.month] = r.revenue
    got = {r.product_category_name: r for r in jobs.category_demand_forecast(spark, folder).collect()}
    assert got and set(got) == set(series)
    model_err = naive_err = 0.0
    for cat, by_month in series.items():
        months = sorted(by_month)
        target, before = months[-1], months[-2]
        assert got[cat].month == target and got[cat].forecast_revenue >= 0
        model_err += abs(got[cat].forecast_revenue - by_month[target])
        naive_err += abs(by_month[before] - by_month[target])
    assert model_err <= naive_err


def test_city_clusters_cover_every_city(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    out = jobs.city_delivery_clusters(spark, folder)
    fact = jobs._fact(spark, folder)
    cities = fact.where(F.col("customer_state").isNotNull() & F.col("customer_city").isNotNull()).select(
        "customer_state", "customer_city").distinct().count()
    rows = out.collect()
    assert len(rows) == cities
    assert {r.cluster for r in rows} <= set(range(5)) and len({r.cluster for r in rows}) > 1


def test_category_fit_ranks_every_bought_category(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = jobs.category_fit_ranking(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    assert all(0 <= r.fit_score <= 1 for r in rows)
    assert all(rows[i].fit_score >= rows[i + 1].fit_score for i in range(len(rows) - 1))
    bought = (jobs._fact(spark, folder).where((F.col("customer_state") == "BA")
                                              & F.col("product_category_name").isNotNull())
              .select("product_category_name").distinct().count())
    assert len(rows) == bought


def test_monthly_series_matches_duckdb(spark, data_root):
    from regiomart.plans.duckdb_sql import FACT_CTES
    from tests.oracle import compare, duck_connection
    folder = os.path.join(data_root, "odd")
    sql = f"""WITH {FACT_CTES},
    span AS (SELECT min(date_trunc('month', order_purchase_timestamp)) AS f,
                    max(date_trunc('month', order_purchase_timestamp)) AS l FROM fact),
    bought AS (SELECT product_category_name, date_trunc('month', order_purchase_timestamp) AS m,
                      CAST(coalesce(sum(price), 0) AS DOUBLE) AS revenue
               FROM fact WHERE customer_state = 'BA' AND product_category_name IS NOT NULL GROUP BY 1, 2),
    cats AS (SELECT DISTINCT product_category_name FROM bought, span WHERE m < l),
    grid AS (SELECT product_category_name, unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS m FROM cats, span)
    SELECT g.product_category_name, CAST(g.m AS DATE) AS month, coalesce(b.revenue, 0.0) AS revenue,
           g.m = (SELECT l FROM span) AS is_target
    FROM grid g LEFT JOIN bought b ON g.product_category_name = b.product_category_name AND g.m = b.m"""
    problems = compare(monthly_series(jobs._fact(spark, folder), "BA"), duck_connection(folder), sql)
    assert not problems, problems
