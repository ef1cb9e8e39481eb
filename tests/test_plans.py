"""Physical plans: no Python evaluation, no Cartesian products, filters and
column pruning reach the scans."""

from __future__ import annotations

import os

import pytest

from regiomart import jobs

CORE = ["dashboard_mart_build", "state_diagnostics", "mart_diagnostics", "all_state_scorecard", "seller_scorecard",
        "route_summary", "raw_data_audit", "category_supply_gap", "monthly_state_trade", "all_state_top_cities"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_no_cartesian(spark, data_root, name):
    folder = os.path.join(data_root, "sf0.001")
    job = jobs.build_mart if name == "dashboard_mart_build" else getattr(jobs, name)
    df = job(jobs._tables(spark, folder), "BA") if name == "dashboard_mart_build" else job(spark, folder)
    plan = plan_of(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, (name, node)


def test_state_filter_reaches_the_sellers_scan(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    df = jobs.route_summary(spark, folder)
    df.collect()
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(seller_state), EqualTo(seller_state,BA)" in plan
    # The order-lines scan reads only the four columns the mart needs.
    assert "ReadSchema: struct<order_id:string,product_id:string,seller_id:string,price:decimal(12,2)>" in plan


@pytest.mark.parametrize("name,node", [("all_state_top_cities", "WindowGroupLimit"),
                                       ("all_state_city_tickets", "WindowGroupLimit"),
                                       ("top_selling_cities", "TakeOrderedAndProject")])
def test_top_k_limits_before_the_exchange(spark, data_root, name, node):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert node in plan


def test_lines_are_not_shuffled_on_customer(spark, data_root):
    """Buyers join the orders, not the lines, even without any broadcast."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(jobs.national_fact(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(customer_id#") <= 2


def test_audit_shuffles_order_lines_once(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(jobs.raw_data_audit(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "price#" in line]
    assert not shuffles  # none on all columns, only the one on order_id
    assert plan.count("REPARTITION_BY_COL") == 3


@pytest.mark.parametrize("name", ["city_ticket", "min_orders_filter", "seller_recruitment_targets"])
def test_order_lines_are_scanned_at_most_once(spark, data_root, name):
    plan = plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    # Of the six tables only the order lines have a price. Checkpointed rows are not read from the tables again.
    assert plan.count("price:decimal(12,2)") == (1 if name == "city_ticket" else 0)
