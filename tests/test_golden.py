"""The hand-computed fixture: mart rows, KPIs, rankings and the state's national position."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from regiomart.operators import aggregates as A
from regiomart.operators.filters import in_state
from regiomart.plans import mart_metrics as MM
from regiomart.plans import state_metrics as SM
from regiomart.plans.fact import build_fact
from regiomart.plans.mart import build_mart
from regiomart.schemas import BUY, MART_COLUMNS, SELL
from tests.fixture_tables import golden_tables


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-4, abs_tol=1e-4)


def rows_close(got, want):
    assert len(got) == len(want), (got, want)
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            assert (a == b) if isinstance(b, str) else close(a, b), (g, w)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


@pytest.fixture(scope="module")
def mart(tables):
    return build_mart(tables, "BA").cache()


@pytest.fixture(scope="module")
def fact(tables):
    return build_fact(tables).cache()


def test_mart_rows(mart):
    assert tuple(mart.columns) == MART_COLUMNS
    got = {}
    for r in mart.collect():
        got.setdefault(r.order_id, []).append((r.delivery_days, r.promised_days, r.deadline_status, r.route))
    want = {
        "o1": (2, 3, 8, "on_time", "metro"), "o2": (2, 8, 8, "on_time", "intrastate"),
        "o3": (1, 9, 8, "late", "intrastate"), "o4": (1, None, 18, "not_delivered", "interstate"),
        "o5": (1, None, 18, "on_time", "intrastate"), "o6": (1, -1, 9, "not_delivered", "interstate"),
    }
    assert set(got) == set(want)
    for o, (n, dd, pd_, status, route) in want.items():
        assert got[o] == [(dd, pd_, status, route)] * n, o


def test_mart_clean_names(mart):
    cities = {r.seller_city for r in mart.select("seller_city").collect()}
    assert cities == {"Salvador", "Dias D'Avila", "Ilheus"}
    cats = {r[0] for r in mart.select("product_category_name").collect()}
    assert cats == {"Cama Mesa Banho", "Pcs", "Não Informado"}


def test_mart_kpis(mart):
    assert A.row_count(mart).first().row_count == 8
    assert A.total_revenue(mart).first().revenue == 1350
    assert A.order_count(mart).first().order_count == 6
    assert close(A.average_ticket(mart).first().avg_ticket, 225)


def test_route_summary_and_late_rate(mart):
    got = [tuple(r) for r in A.route_summary(mart).orderBy("route").collect()]
    rows_close(got, [("interstate", 440, 2, -1, 13.5, None), ("intrastate", 710, 4, 8.3333, 10.5, 2.3333),
                     ("metro", 200, 2, 3, 8, 5)])
    got = [tuple(r) for r in A.late_rate(mart).orderBy("route").collect()]
    rows_close(got, [("interstate", 0, 0, 0), ("intrastate", 4, 1, 25), ("metro", 2, 0, 0)])


def test_mart_rankings(mart):
    rows_close([tuple(r) for r in MM.seller_hub_ranking(mart).orderBy("rank").collect()],
               [(1, "Salvador", 850, 5, 1, 170), (2, "Dias D'Avila", 440, 2, 1, 220), (3, "Ilheus", 60, 1, 1, 60)])
    rows_close([tuple(r) for r in MM.top_mart_categories(mart).orderBy("rank").collect()],
               [(1, "Pcs", 1000), (2, "Cama Mesa Banho", 240), (3, "Não Informado", 110)])
    rows_close([tuple(r) for r in MM.top_destination_cities(mart).orderBy("rank").collect()],
               [(1, "Salvador", "BA", 5), (2, "Sao Paulo", "SP", 1), (3, "Xique-Xique", "BA", 1)])


def test_national_position(fact):
    assert A.total_revenue(fact).first().revenue == 1550
    rows_close([tuple(A.market_share(fact, "BA", SELL).first())], [(1350, 87.0968)])
    rows_close([tuple(A.market_share(fact, "BA", BUY).first())], [(1110, 71.6129)])
    assert close(A.average_ticket(in_state(fact, "BA", SELL)).first().avg_ticket, 225)
    assert close(A.average_ticket(in_state(fact, "BA", BUY)).first().avg_ticket, 185)
    assert close(A.lead_time(in_state(fact, "BA", SELL)).first().avg_delivery_days, 5)
    rows_close([tuple(A.trade_balance(fact, "BA").first())], [(1350, 1110, 240)])
    assert close(A.average_ticket(fact).first().avg_ticket, 193.75)


def test_route_lead_time(fact):
    from regiomart.operators.derive import with_route
    got = A.lead_time(with_route(in_state(fact, "BA", SELL), "BA"), ["route"]).orderBy("route").collect()
    rows_close([tuple(r) for r in got], [("interstate", -1), ("intrastate", 8.3333), ("metro", 3)])


def test_state_rankings(fact):
    def top(df):
        return [tuple(r) for r in df.orderBy("rank").collect()]
    rows_close(top(SM.top_cities_by_revenue(fact, "BA", SELL)),
               [(1, "Salvador", 850), (2, "Dias D'Avila", 440), (3, "Ilheus", 60)])
    rows_close(top(SM.top_cities_by_revenue(fact, "BA", BUY)), [(1, "Salvador", 1050), (2, "Xique-Xique", 60)])
    rows_close(top(SM.top_cities_by_ticket(fact, "BA", SELL)), [(1, "Salvador", 283.3333), (2, "Dias D'Avila", 220)])
    rows_close(top(SM.top_cities_by_ticket(fact, "BA", BUY)), [(1, "Salvador", 210)])
    rows_close(top(SM.top_categories(fact, "BA", SELL)),
               [(1, "Pcs", 1000), (2, "Cama Mesa Banho", 240), (3, "Não Informado", 50)])
    rows_close(top(SM.top_categories(fact, "BA", BUY)),
               [(1, "Pcs", 720), (2, "Cama Mesa Banho", 280), (3, "Não Informado", 50)])


def test_reports_agree_with_single_queries(mart, fact):
    report = {(r.section, r.label, r.metric): (r.rank, r.value) for r in MM.mart_diagnostics(mart).collect()}
    assert close(report[("overview", None, "revenue")][1], 1350)
    assert close(report[("route", "intrastate", "late_pct")][1], 25)
    assert report[("hub", "Ilheus", "revenue")] == (3, 60.0)
    assert report[("destination", "Xique-Xique / BA", "line_count")] == (3, 1.0)
    state = {(r.section, r.label, r.metric): (r.rank, r.value) for r in SM.state_diagnostics(fact, "BA").collect()}
    assert close(state[("share", "sell", "share_pct")][1], 87.0968)
    assert close(state[("share", "buy", "avg_ticket")][1], 185)
    assert state[("top_buy_ticket_city", "Salvador", "avg_ticket")] == (1, 210.0)
    assert close(state[("lead_time", "intrastate", "avg_delivery_days")][1], 8.3333)
    assert ("top_buy_ticket_city", "Xique-Xique", "avg_ticket") not in state


def test_state_without_sellers(tables):
    mart = build_mart(tables, "XX")
    assert mart.count() == 0
    assert A.total_revenue(mart).first().revenue == 0
    assert A.average_ticket(mart).first().avg_ticket is None
    fact = build_fact(tables)
    assert tuple(A.market_share(fact, "XX", SELL).first()) == (0, 0.0)


def test_empty_fact_gives_null_shares(spark, tables):
    fact = build_fact(tables).where(F.lit(False))
    assert tuple(A.market_share(fact, "BA", SELL).first()) == (0, None)


def test_all_null_prices_count_with_total_zero(spark, tables):
    items = tables.order_items.withColumn("price", F.when(F.col("order_id") != "o4", F.col("price")))
    from dataclasses import replace
    fact = build_fact(replace(tables, order_items=items))
    # Sell side now: o1 200, o2 600, o3 50, o4 (all null) 0, o5 60, o6 40 over 6 orders.
    assert close(A.average_ticket(in_state(fact, "BA", SELL)).first().avg_ticket, 950 / 6)


def test_table_steps(tables):
    from regiomart.operators.derive import with_clean_city, with_day_counts, with_deadline_status
    orders = with_deadline_status(with_day_counts(tables.order_headers))
    got = {r.order_id: (r.delivery_days, r.promised_days, r.deadline_status) for r in orders.collect()}
    assert got["o3"] == (9, 8, "late") and got["o5"] == (None, 18, "on_time")
    assert got["o6"] == (-1, 9, "not_delivered") and got["o8"] == (None, 18, "not_delivered")
    cities = {r.seller_id: r.seller_city for r in with_clean_city(tables.sellers, "seller_city").collect()}
    assert cities["s2"] == "Dias D'Avila"
