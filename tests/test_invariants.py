"""Relations that must hold between queries, whatever the data."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from regiomart import jobs
from regiomart.operators import aggregates as A
from regiomart.operators.filters import in_state
from regiomart.plans import mart_metrics as MM
from regiomart.plans import national as N
from regiomart.plans import state_metrics as SM
from regiomart.schemas import SELL


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_route_revenues_add_up(spark, folder):
    mart = jobs._mart(spark, folder, "BA")
    total = A.total_revenue(mart).first().revenue
    assert sum(r.revenue for r in A.route_summary(mart).collect()) == total
    assert total == A.market_share(jobs._fact(spark, folder), "BA", SELL).first().revenue


def test_mart_ticket_equals_sell_ticket(spark, folder):
    mart_ticket = A.average_ticket(jobs._mart(spark, folder, "BA")).first().avg_ticket
    sell_ticket = A.average_ticket(in_state(jobs._fact(spark, folder), "BA", SELL)).first().avg_ticket
    assert mart_ticket == pytest.approx(sell_ticket, rel=1e-12)


def test_top_selling_cities_head_the_hub_ranking(spark, folder):
    mart = jobs._mart(spark, folder, "BA")
    hubs = [(r.seller_city, r.revenue) for r in MM.seller_hub_ranking(mart).orderBy("rank").limit(5).collect()]
    top = [(r.seller_city, r.revenue) for r in SM.top_cities_by_revenue(
        jobs._fact(spark, folder), "BA", SELL).orderBy("rank").collect()]
    assert hubs == top


def test_all_state_blocks_equal_single_state_queries(spark, folder):
    fact = jobs._fact(spark, folder)
    score = {r.state: r for r in N.all_state_scorecard(fact).collect()}
    for state in ("BA", "SP"):
        share = A.market_share(fact, state, SELL).first()
        assert score[state].sell_revenue == share.revenue
        assert score[state].sell_share_pct == pytest.approx(share.share_pct, rel=1e-12)
    tops = N.all_state_top_cities(fact).where((F.col("side") == "buy") & (F.col("state") == "BA"))
    single = SM.top_cities_by_revenue(fact, "BA", "buy")
    assert sorted((r.rank, r.city, r.revenue) for r in tops.collect()) == sorted(
        (r.rank, r.customer_city, r.revenue) for r in single.collect())


def test_flows_add_up_to_national_revenue(spark, folder):
    fact = jobs._fact(spark, folder)
    flows = sum(r.revenue for r in N.state_trade_flows(fact).collect())
    unpaired = A.total_revenue(fact.where(F.col("seller_state").isNull() | F.col("customer_state").isNull()))
    assert flows + unpaired.first().revenue == A.total_revenue(fact).first().revenue


def test_results_do_not_depend_on_partitioning(spark, folder):
    t = jobs._tables(spark, folder)
    from dataclasses import replace
    from regiomart.plans.fact import build_fact
    shuffled = replace(t, order_items=t.order_items.repartition(7, "price"),
                       order_headers=t.order_headers.repartition(3))
    a = sorted(map(tuple, N.seller_scorecard(build_fact(t)).collect()), key=repr)
    b = sorted(map(tuple, N.seller_scorecard(build_fact(shuffled)).collect()), key=repr)
    assert a == b
