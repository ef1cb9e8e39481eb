"""Hubs, stored lane summaries and category sets against plain counts."""

import os
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations
from math import ceil, prod

import pytest
from pyspark.sql import functions as F

from regiomart import jobs
from regiomart.plans.lanes import LANE_PERIOD_SQL, add_lane_summaries, lane_summaries
from regiomart.plans.misspellings import misspelt_city_names
from regiomart.sources import read_stored, read_tables
from tests.oracle import duck_connection


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_each_hub_adds_the_most_demand(spark, folder):
    demand, days = Counter(), defaultdict(list)
    for r in jobs.national_fact(spark, folder).collect():
        buyer, seller = (r.customer_state, r.customer_city), (r.seller_state, r.seller_city)
        if None in buyer:
            continue
        demand[buyer] += r.price or 0
        if None not in seller and r.delivery_days is not None:
            days[seller, buyer].append(r.delivery_days)
    near = defaultdict(set)
    for (seller, buyer), d in days.items():
        if sum(d) / len(d) <= 7:
            near[seller].add(buyer)
    reached, want = set(), []
    for position in range(1, 6):
        added, seller = min((-sum(demand[b] for b in buyers - reached), s) for s, buyers in near.items())
        if not added:
            break
        reached |= near[seller]
        want.append((position, *seller, -added, pytest.approx(float(100 * sum(demand[b] for b in reached) / sum(demand.values())))))
    assert [tuple(r) for r in jobs.hub_choice(spark, folder, hubs=5).orderBy("position").collect()] == want


def test_lane_summaries_answer_any_period(spark, folder, work):
    want = {tuple(r[:2]): r[2:] for r in duck_connection(folder).sql(LANE_PERIOD_SQL).fetchall()}
    got = {(r.seller_state, r.customer_state): r for r in jobs.lane_summaries_store(spark, folder, root=work).collect()}
    assert got.keys() == want.keys()
    for lane, (orders, buyers, shared, days) in want.items():
        r = got[lane]
        assert (r.order_count, r.buyers, r.shared_buyers) == (orders, buyers, shared)
        for found, q in ((r.p50_days, 0.5), (r.p90_days, 0.9)):
            at = lambda q: days[min(len(days), max(1, ceil(q * len(days)))) - 1]
            assert (found is None) == (not days) and (not days or at(q - 0.01) <= found <= at(q + 0.01))


def test_a_new_month_leaves_earlier_ones_alone(spark, folder, work):
    tables = read_tables(spark, folder)
    early = tables.order_headers.where("order_purchase_timestamp < timestamp_ntz '2017-12-01'")
    add_lane_summaries(spark, replace(tables, order_headers=early), root=work)
    before = {r.month: r.folder for r in read_stored(spark, "lane_summaries", root=work).collect()}
    to_december = replace(tables, order_headers=tables.order_headers.where("order_purchase_timestamp < timestamp_ntz '2018-01-01'"))
    assert add_lane_summaries(spark, to_december, root=work) == ["2017-12"]
    assert add_lane_summaries(spark, to_december, root=work) == []
    after = {r.month: r.folder for r in read_stored(spark, "lane_summaries", root=work).collect()}
    assert before.items() < after.items() and after.keys() - before.keys() == {"2017-12"}
    assert lane_summaries(spark, "2017-12", "2017-12", work).agg(F.sum("order_count")).first()[0] > 0
    assert lane_summaries(spark, "2030-01", "2030-02", work).count() == 0
    assert add_lane_summaries(spark, to_december, ["2017-12"], work) == ["2017-12"]


def test_category_sets_of_any_size(spark, folder):
    t = read_tables(spark, folder)
    categories = {r.product_id: r.product_category_name for r in jobs.clean_categories(spark, folder).join(t.products.where("product_category_name is not null").select("product_id"), "product_id").collect()}
    orders = defaultdict(set)
    for r in t.order_items.select("order_id", "product_id").collect():
        if r.product_id in categories:
            orders[r.order_id].add(categories[r.product_id])
    counts = Counter(s for b in orders.values() for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    for share in (0.0001, 0.003):
        want = {" + ".join(s): (len(s), n, pytest.approx(n / len(orders) / prod(counts[c,] / len(orders) for c in s)))
                for s, n in counts.items() if len(s) > 1 and n >= share * len(orders)}
        got = {r.categories: tuple(r)[1:] for r in jobs.categories_bought_together(spark, folder, share).collect()}
        assert got == want and want


def test_slips_of_slips_stand_for_the_last_name(spark):
    rows = {"salvador": 1000, "salvadr": 100, "salvdr": 10, "slavdr": 1, "ilheus": 5, "ilhéus": 6, "ilhesu": 1, "ihleu": 1, "bahia": 9, "baía": 90, "aaaa": 1, "aaaaa": 10, "aaaab": 10, "aaaac": 1}
    table = spark.createDataFrame([("BA", n) for n, k in rows.items() for _ in range(k)] + [("SP", "salvadr"), (None, "x"), ("BA", None), ("BA", " ")], "state string, city string")
    got = {(r.state, r.name): (r.row_count, r.correct_name) for r in misspelt_city_names([table, table.limit(0)]).collect()}
    assert got == {("SP", "salvadr"): (1, "salvadr")} | {("BA", n): (k, right) for n, k, right in [
        ("salvador", 1000, "salvador"), ("salvadr", 100, "salvador"), ("salvdr", 10, "salvador"), ("slavdr", 1, "salvador"), ("ilheus", 11, "ilheus"), ("ilhesu", 1, "ilheus"), ("ihleu", 1, "ihleu"),
        ("bahia", 9, "baia"), ("baia", 90, "baia"), ("aaaa", 1, "aaaa"), ("aaaaa", 10, "aaaaa"), ("aaaab", 10, "aaaab"), ("aaaac", 1, "aaaaa")]}
