"""Stored tables that a data team keeps: clean raw tables, a fact refreshed by month, and published reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regiomart.functions import revenue
from regiomart.plans import national as N
from regiomart.plans.fact import build_fact
from regiomart.plans.restatement import restate_revenue
from regiomart.schemas import FACT_COLUMNS, RAW_SCHEMAS, TABLE_NAMES
from regiomart.sources import MarketplaceTables, fs, read_stored, read_tables, store_table, work_root
from regiomart.sources.store import new_version

NEED_AN_ORDER = ("order_items", "order_reviews")
#: The published reports and the key of each.
REPORTS: dict[str, tuple[Callable[[DataFrame], DataFrame], tuple[str, ...]]] = {
    "all_state_scorecard": (N.all_state_scorecard, ("state",)),
    "state_trade_flows": (N.state_trade_flows, ("seller_state", "customer_state")),
    "category_supply_gap": (N.category_supply_gap, ("state", "product_category_name")),
    "monthly_state_trade": (N.monthly_state_trade, ("month", "state")),
    "lane_late_rate": (N.lane_late_rate, ("seller_state", "customer_state")),
}
FILE_LINES = 1_000_000  # of a month of the stored fact
MONTHS = "month string, folder string, line_count bigint, revenue decimal(22,2), total decimal(38,0), parity bigint"


def clean_tables_build(spark: SparkSession, tables_dir: str, names: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Store the raw tables without repeated rows, as ``clean/<table>``, and report what was dropped.

    ``names`` maps tables to their files or folders under ``tables_dir``. Order
    lines and reviews of unknown orders go to ``set_aside/<table>``, unchanged.
    """
    tables = read_tables(spark, tables_dir, names=names)
    known = tables.order_headers.select("order_id").distinct().withColumn("_known", F.lit(True))
    counts = []
    for name in TABLE_NAMES:
        rows, aside = tables.get(name), F.lit(0).cast("bigint")
        if name in NEED_AN_ORDER:
            columns = RAW_SCHEMAS[name].fieldNames()
            # Repeats are found once; both parts are written from the result.
            checked = store_table(rows.distinct().join(known, "order_id", "left"), f"checked/{name}", root)
            single = spark.read.parquet(checked)
            store_table(single.where("_known is null").select(*columns), f"set_aside/{name}", root)
            store_table(single.where("_known").select(*columns), f"clean/{name}", root)
            fs.delete_folder(spark, checked)
            aside = F.col("set_aside_rows")
        else:
            store_table(rows.distinct(), f"clean/{name}", root)
        count = lambda df, label: df.agg(F.count(F.lit(1)).alias(label), F.lit(name).alias("table_name"))
        row = count(rows, "rows_read").join(count(read_stored(spark, f"clean/{name}", root=root), "kept_rows"), "table_name")
        if name in NEED_AN_ORDER:
            row = row.join(count(read_stored(spark, f"set_aside/{name}", root=root), "set_aside_rows"), "table_name")
        counts.append(row.select("table_name", "rows_read", (F.col("rows_read") - F.col("kept_rows") - aside).alias("repeated_rows"),
                                 aside.alias("set_aside_rows"), "kept_rows"))
    return reduce(DataFrame.unionByName, counts)


def read_clean_tables(spark: SparkSession, root: str | None = None) -> MarketplaceTables:
    """The tables that ``clean_tables_build`` has stored, for any job; raises if one is missing."""
    return MarketplaceTables(**{name: read_stored(spark, f"clean/{name}", root=root) for name in TABLE_NAMES})


def revenue_restatement(spark: SparkSession, tables_dir: str, names: dict[str, str] | None = None, root: str | None = None) -> DataFrame:
    """Store clean tables, then every state's revenue and share with each order line counted once, beside the reported figures."""
    clean_tables_build(spark, tables_dir, names, root)
    store_table(restate_revenue(read_tables(spark, tables_dir, names=names), read_clean_tables(spark, root)), "restated_revenue", root)
    return read_stored(spark, "restated_revenue", root=root)


def read_monthly_fact(spark: SparkSession, root: str | None = None) -> DataFrame:
    """The fact that ``refresh_fact`` keeps; raises if there is none yet."""
    folders = [r.folder for r in read_stored(spark, "monthly_fact", root=root).select("folder").collect()]
    types = {f.name: f.dataType for schema in RAW_SCHEMAS.values() for f in schema} | {"delivery_days": T.LongType()}
    schema = T.StructType([T.StructField(c, types[c]) for c in FACT_COLUMNS])
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def refresh_fact(spark: SparkSession, tables: MarketplaceTables, root: str | None = None) -> DataFrame:
    """Bring the stored fact up to date and return, per purchase month, ``line_count``, ``revenue`` and ``rewritten``.

    A small table lists the folder and a digest of each month's rows. Months
    whose digest changes are written to new folders, the others stay as they
    are. The list is replaced last, so that readers see the fact either before
    or after a refresh, also when one is stopped half way. The digest takes in
    the number of rows, the sum and the parity of their hashes.
    """
    month = F.coalesce(F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7), F.lit("undated"))
    # The raw tables are joined once; both the digests and the months are made from the result.
    joined = store_table(build_fact(tables).withColumn("month", month), "joined_fact", root)
    fact = spark.read.parquet(joined)
    marked = [F.col(c) for c in FACT_COLUMNS] + [F.col(c).isNull() for c in FACT_COLUMNS]
    now = {r.month: r for r in fact.groupBy("month").agg(
        F.count(F.lit(1)).alias("line_count"), revenue().alias("revenue"),
        F.sum(F.xxhash64(*marked).cast("decimal(38,0)")).cast("decimal(38,0)").alias("total"), F.bit_xor(F.xxhash64(F.lit(1), *marked)).alias("parity")).collect()}
    try:
        before = {r.month: r for r in read_stored(spark, "monthly_fact", root=root).collect()}
    except FileNotFoundError:
        before = None
    digest = lambda r: r and (r.line_count, r.total, r.parity)
    changed = [m for m in now if digest(now[m]) != digest((before or {}).get(m))]
    folder = f"{work_root(spark, root)}/tables/monthly_fact_rows/{new_version()}"
    if changed:
        parts = F.create_map(*[F.lit(x) for m in changed for x in (m, -(-now[m].line_count // FILE_LINES))])
        fact.where(F.col("month").isin(changed)).repartition("month", F.pmod(F.xxhash64("order_id"), parts[F.col("month")])).write.partitionBy("month").parquet(folder)
    if changed or before is None or before.keys() != now.keys():
        rows = [(m, f"{folder}/month={m}" if m in changed else before[m].folder, r.line_count, r.revenue, r.total, r.parity) for m, r in now.items()]
        store_table(spark.createDataFrame(rows, MONTHS).coalesce(1), "monthly_fact", root)
    fs.delete_folder(spark, joined)
    report = [(f"{m}-01", r.line_count, r.revenue, m in changed) for m, r in now.items() if m != "undated"]
    return spark.createDataFrame(report, "month string, line_count bigint, revenue decimal(22,2), rewritten boolean").withColumn("month", F.to_date("month"))


def publish_reports(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Make the all-state reports from the stored fact alone, store each as ``reports/<name>`` and list all their values.

    Raises when no fact is stored.
    """
    fact = read_stored(spark, "national_fact", root=root)
    listed = []
    for name, (report, key) in REPORTS.items():
        store_table(report(fact), f"reports/{name}", root)
        rows = read_stored(spark, f"reports/{name}", root=root)
        keys = [F.col(k).cast("string") for k in key] + [F.lit("")]
        values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in rows.columns if c not in key])
        listed.append(rows.select(F.lit(name).alias("report"), keys[0].alias("key_1"), keys[1].alias("key_2"), F.inline(values)))
    return reduce(DataFrame.unionByName, listed)


def national_reports_publish(spark: SparkSession, tables_dir: str | MarketplaceTables, root: str | None = None) -> DataFrame:
    """Store the national fact, then publish the reports made from it."""
    tables = tables_dir if isinstance(tables_dir, MarketplaceTables) else read_tables(spark, tables_dir)
    store_table(build_fact(tables), "national_fact", root)
    return publish_reports(spark, root)


def _clean_sql(name: str) -> str:
    known = "order_id IN (SELECT order_id FROM order_headers)" if name in NEED_AN_ORDER else "true"
    columns = ", ".join(RAW_SCHEMAS[name].fieldNames())
    return f"""
SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read, (SELECT count(*) FROM {name}) - count(*) AS repeated_rows,
  count(*) FILTER (NOT coalesce({known}, false)) AS set_aside_rows, count(*) FILTER ({known}) AS kept_rows
FROM (SELECT DISTINCT {columns} FROM {name})"""


CLEAN_TABLES_SQL = " UNION ALL ".join(map(_clean_sql, TABLE_NAMES))


def _listed_sql(name: str, key: tuple[str, ...], measures: str, sql: str) -> str:
    keys = [f"CAST({k} AS VARCHAR)" for k in key] + ["''"]
    return " UNION ALL ".join(f"SELECT '{name}' AS report, {keys[0]} AS key_1, {keys[1]} AS key_2, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({sql})"
                              for m in measures.split())


#: Over the fact with its deadline status.
PUBLISHED_REPORTS_SQL = " UNION ALL ".join([
    _listed_sql("all_state_scorecard", ("state",), "sell_revenue buy_revenue sell_share_pct buy_share_pct sell_ticket buy_ticket balance", N.ALL_STATE_SCORECARD_SQL),
    _listed_sql("state_trade_flows", ("seller_state", "customer_state"), "revenue line_count order_count", N.STATE_TRADE_FLOWS_SQL),
    _listed_sql("category_supply_gap", ("state", "product_category_name"), "bought sold gap", N.CATEGORY_SUPPLY_GAP_SQL),
    _listed_sql("monthly_state_trade", ("month", "state"), "sell_revenue buy_revenue sell_orders buy_orders", N.MONTHLY_STATE_TRADE_SQL),
    _listed_sql("lane_late_rate", ("seller_state", "customer_state"), "delivered_count late_count late_pct", N.LANE_LATE_RATE_SQL),
])
