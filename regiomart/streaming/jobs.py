"""Runnable streaming jobs.

Each job streams the files landing in ``landing_dir`` (order lines, orders or
reviews), joins the fixed lookups read from ``tables_dir``, and keeps its
result table current under the work folder. With ``available_now=True`` (the
default) it processes what has landed, stops, and returns the current table;
run it again later and it resumes from its checkpoint. With
``available_now=False`` it keeps running on a processing-time trigger and the
started queries are returned instead.
"""

from __future__ import annotations

from dataclasses import replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiomart.schemas import DEFAULT_STATE, MART_SCHEMA
from regiomart.sources import read_stored, read_tables, work_root
from regiomart.sources.arranged import read_arranged, store_arranged
from regiomart.streaming import queries as Q
from regiomart.streaming.lateness import lateness, latest_deliveries, order_sellers, seller_deliveries
from regiomart.streaming.sinks import appended, run_append, run_merged, run_snapshots
from regiomart.streaming.sources import read_stream


def _checkpoint(spark: SparkSession, name: str, root: str | None) -> str:
    return f"{work_root(spark, root)}/streams/{name}/_checkpoint"


def _finish(queries, spark: SparkSession, available_now: bool, read):
    if not available_now:
        return queries
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return read()


def _snapshot_job(spark, stream, name, root, available_now, processing_time, finish=None):
    q = run_snapshots(stream, name, _checkpoint(spark, name, root), root, available_now, processing_time, finish)
    return _finish([q], spark, available_now, lambda: read_stored(spark, name, root=root))


def _arranged(lookup: DataFrame, name: str, key: str, root: str | None) -> DataFrame:
    """A fixed lookup in buckets of its key: shuffled once at the start instead of in every micro-batch."""
    store_arranged(lookup, f"lookups/{name}", key, root=root)
    return read_arranged(lookup.sparkSession, f"lookups/{name}", key, root)


def streaming_state_revenue(spark: SparkSession, landing_dir: str, tables_dir: str, root: str | None = None,
                            available_now: bool = True, max_files_per_trigger: int | None = None,
                            processing_time: str | None = None):
    """Running sell-side and buy-side revenue and lines per state as order lines arrive."""
    items = read_stream(spark, landing_dir, "order_items", max_files_per_trigger)
    tables = read_tables(spark, tables_dir)
    buyers = _arranged(Q.order_buyers(tables), "streaming_state_revenue/buyers", "order_id", root)
    return _snapshot_job(spark, Q.seller_sales(items, buyers), "streaming_state_revenue", root, available_now,
                         processing_time, lambda sales: Q.state_revenue(sales, tables.sellers))


def streaming_route_late_rate(spark: SparkSession, landing_dir: str, tables_dir: str,
                              state: str = DEFAULT_STATE, root: str | None = None, available_now: bool = True,
                              max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Late-delivery percentage per route of the state's mart, as order lines arrive."""
    items = read_stream(spark, landing_dir, "order_items", max_files_per_trigger)
    stream = Q.route_late_rate(items, read_tables(spark, tables_dir), state)
    name = f"streaming_route_late_rate/state={quote(state, safe='')}"
    return _snapshot_job(spark, stream, name, root, available_now, processing_time)


def streaming_seller_review_scores(spark: SparkSession, landing_dir: str, tables_dir: str,
                                   root: str | None = None, available_now: bool = True,
                                   max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Running mean review score per seller as reviews arrive."""
    reviews = read_stream(spark, landing_dir, "order_reviews", max_files_per_trigger)
    stream = Q.seller_review_scores(reviews, read_tables(spark, tables_dir).order_items)
    return _snapshot_job(spark, stream, "streaming_seller_review_scores", root, available_now, processing_time)


LATEST_DELIVERIES = "streaming_seller_lateness"


def current_seller_lateness(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The current table of ``streaming_seller_lateness``, also while the job keeps running."""
    return lateness(read_stored(spark, LATEST_DELIVERIES, root=root))


def streaming_seller_lateness(spark: SparkSession, landing_dir: str, tables_dir: str, root: str | None = None,
                              available_now: bool = True, max_files_per_trigger: int | None = None,
                              processing_time: str | None = None):
    """Each seller's late deliveries among their ten latest, as orders arrive."""
    orders = read_stream(spark, landing_dir, "order_headers", max_files_per_trigger)
    sellers = _arranged(order_sellers(read_tables(spark, tables_dir).order_items), f"{LATEST_DELIVERIES}/sellers", "order_id", root)
    query = run_merged(seller_deliveries(orders, sellers), LATEST_DELIVERIES, latest_deliveries,
                       _checkpoint(spark, LATEST_DELIVERIES, root), root, available_now, processing_time)
    return _finish([query], spark, available_now, lambda: current_seller_lateness(spark, root))


DAILY_ROWS, DAILY_DISTINCT = "streaming_daily_orders/rows", "streaming_daily_orders/distinct"


def daily_orders(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The current table of ``streaming_daily_orders``, also while the job keeps running."""
    rows, distinct = (read_stored(spark, name, root=root) for name in (DAILY_ROWS, DAILY_DISTINCT))
    return rows.join(distinct, "day", "full").select(
        "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("order_rows", "order_count", "delivered_rows")])


def streaming_daily_orders(spark: SparkSession, landing_dir: str, root: str | None = None,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           processing_time: str | None = None):
    """Orders per purchase day as order records arrive, late ones included.

    Two running aggregates share the stream: row counts per day, and distinct
    orders per day after de-duplicating (day, order id); ``daily_orders`` joins
    the two current tables on the day.
    """
    queries = [
        run_snapshots(Q.daily_order_rows(read_stream(spark, landing_dir, "order_headers", max_files_per_trigger)),
                      DAILY_ROWS, _checkpoint(spark, DAILY_ROWS, root), root, available_now, processing_time),
        run_snapshots(Q.daily_distinct_orders(read_stream(spark, landing_dir, "order_headers",
                                                          max_files_per_trigger)),
                      DAILY_DISTINCT, _checkpoint(spark, DAILY_DISTINCT, root), root, available_now,
                      processing_time),
    ]
    return _finish(queries, spark, available_now, lambda: daily_orders(spark, root))


def mart_stream_path(spark: SparkSession, state: str, root: str | None = None) -> str:
    return f"{work_root(spark, root)}/streams/streaming_mart/state={quote(state, safe='')}"


def streaming_mart_append(spark: SparkSession, landing_dir: str, tables_dir: str, state: str = DEFAULT_STATE,
                          root: str | None = None, available_now: bool = True,
                          max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Append the state's mart rows as order lines arrive; returns the appended table."""
    items = read_stream(spark, landing_dir, "order_items", max_files_per_trigger)
    path = mart_stream_path(spark, state, root)
    name = f"streaming_mart/state={quote(state, safe='')}"
    tables = read_tables(spark, tables_dir)
    tables = replace(tables, order_headers=_arranged(tables.order_headers, f"{name}/orders", "order_id", root),
                     order_reviews=_arranged(tables.order_reviews.select("order_id", "review_score"), f"{name}/reviews", "order_id", root),
                     customers=_arranged(tables.customers.drop("customer_unique_id"), f"{name}/customers", "customer_id", root))
    stream = Q.mart_rows(items, tables, state)
    q = run_append(stream, path, _checkpoint(spark, name, root), available_now, processing_time)
    return _finish([q], spark, available_now, lambda: appended(spark, path).select(
        *[F.col(f.name).cast(f.dataType) for f in MART_SCHEMA]))
