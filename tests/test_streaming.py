"""Streaming jobs: two arrival waves with a stop in between equal the batch result."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from regiomart import jobs
from regiomart.operators import aggregates as A
from regiomart.sources import read_stored, read_tables
from regiomart.streaming import jobs as S
from regiomart.streaming import queries as Q
from regiomart.streaming.queries import daily_order_rows
from regiomart.streaming.sinks import run_snapshots
from regiomart.streaming.sources import read_stream


def land_in_two_waves(spark, folder, table, landing, run):
    """Write the table's rows in two waves and run the job after each."""
    rows = spark.read.parquet(os.path.join(folder, f"{table}.parquet"))
    first = rows.where(F.xxhash64(*rows.columns) % 2 == 0)
    second = rows.where(F.xxhash64(*rows.columns) % 2 != 0)
    first.repartition(3).write.mode("append").parquet(landing)
    run()
    second.repartition(3).write.mode("append").parquet(landing)
    return run()


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_route_late_rate_resumes_without_loss_or_doubles(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "work")
    got = land_in_two_waves(spark, folder, "order_items", landing, lambda: S.streaming_route_late_rate(
        spark, landing, folder, root=root, max_files_per_trigger=2))
    want = A.late_rate(jobs._mart(spark, folder, "BA"))
    assert rows(got) == rows(want.select(*got.columns))


def test_mart_append_equals_batch_mart(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "work")
    got = land_in_two_waves(spark, folder, "order_items", landing, lambda: S.streaming_mart_append(
        spark, landing, folder, root=root))
    assert rows(got) == rows(jobs._mart(spark, folder, "BA"))


def test_daily_orders_count_late_rows(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "work")
    got = land_in_two_waves(spark, folder, "order_headers", landing, lambda: S.streaming_daily_orders(
        spark, landing, root=root, max_files_per_trigger=1))
    assert rows(S.daily_orders(spark, root)) == rows(got)
    orders = jobs._tables(spark, folder).order_headers.where(F.col("order_purchase_timestamp").isNotNull())
    want = orders.groupBy(F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("order_rows"), F.count_distinct("order_id").alias("order_count"),
        F.count_if(F.col("order_status") == "delivered").alias("delivered_rows"))
    assert rows(got) == rows(want)


def test_state_revenue_and_review_scores(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    landing, root = str(tmp_path / "items"), str(tmp_path / "work")
    revenue = land_in_two_waves(spark, folder, "order_items", landing, lambda: S.streaming_state_revenue(
        spark, landing, folder, root=root))
    score = {r.state: r for r in revenue.collect()}
    # Lines joined with orders, customers and sellers; reviews play no part.
    t = jobs._tables(spark, folder)
    lines = (t.order_items.join(t.order_headers.select("order_id", "customer_id"), "order_id")
             .join(t.customers.select("customer_id", "customer_state"), "customer_id", "left")
             .join(t.sellers.select("seller_id", "seller_state"), "seller_id", "left"))
    for side, column in (("sell", "seller_state"), ("buy", "customer_state")):
        want = lines.where(F.col(column).isNotNull()).groupBy(column).agg(A.revenue().alias("rev"), F.count(F.lit(1)).alias("n"))
        found = {state: (r[f"{side}_revenue"], r[f"{side}_lines"]) for state, r in score.items() if r[f"{side}_lines"]}
        assert found == {r[column]: (r.rev, r.n) for r in want.collect()}
    reviews_landing = str(tmp_path / "reviews")
    scores = land_in_two_waves(spark, folder, "order_reviews", reviews_landing,
                               lambda: S.streaming_seller_review_scores(spark, reviews_landing, folder, root=root))
    pairs = t.order_reviews.where(F.col("review_score").isNotNull()).join(t.order_items, "order_id")
    want = pairs.groupBy("seller_id").agg(F.count(F.lit(1)).alias("scored_lines"),
                                          F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))
    got = {r.seller_id: r for r in scores.collect()}
    for r in want.collect():
        assert got[r.seller_id].scored_lines == r.scored_lines
        assert abs(got[r.seller_id].avg_review_score - r.avg_review_score) < 1e-12


def test_a_run_keeps_its_newest_snapshots_and_those_of_others(spark, data_root, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "work")
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_headers.parquet"))
    orders.repartition(4).write.parquet(landing)
    for run in (1, 2):
        stream = daily_order_rows(read_stream(spark, landing, "order_headers", 1))
        run_snapshots(stream, "daily", str(tmp_path / f"checkpoint-{run}"), root, keep=2).awaitTermination()
        assert len(os.listdir(f"{root}/tables/daily")) == 2 * run
    assert read_stored(spark, "daily", root=root).agg(F.sum("order_rows")).first()[0] == orders.where(
        F.col("order_purchase_timestamp").isNotNull()).count()


def test_csv_landing_files(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    landing, root = str(tmp_path / "landing"), str(tmp_path / "work")
    rows_ = spark.read.parquet(os.path.join(folder, "order_headers.parquet"))
    (rows_.repartition(2).write.option("header", True).option("escape", '"')
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(landing))
    stream = daily_order_rows(read_stream(spark, landing, "order_headers", fmt="csv"))
    run_snapshots(stream, "csv_daily", str(tmp_path / "ck"), root).awaitTermination()
    got = read_stored(spark, "csv_daily", root=root)
    assert got.agg(F.sum("order_rows")).first()[0] == rows_.where(
        F.col("order_purchase_timestamp").isNotNull()).count()


def test_state_revenue_batches_shuffle_only_the_arriving_lines(spark, data_root, tmp_path):
    tables = read_tables(spark, f"{data_root}/sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        buyers = S._arranged(Q.order_buyers(tables), "buyers", "order_id", str(tmp_path))
        plan = Q.seller_sales(tables.order_items, buyers)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("Exchange hashpartitioning(order_id") == 1 and "customer_id" not in plan
