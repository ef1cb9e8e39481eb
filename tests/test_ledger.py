"""The order ledger and the tables arranged by order."""

import os

import pytest

from regiomart.jobs import order_ledger_build
from regiomart.plans.ledger import ORDER_LEDGER_SQL, order_ledger
from regiomart.sources.arranged import read_arranged
from tests.oracle import compare, duck_connection


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_ledger_matches_duckdb_and_needs_no_shuffle(spark, data_root, work, sample):
    folder = os.path.join(data_root, sample)
    for _ in range(2):  # a second build replaces the first
        problems = compare(order_ledger_build(spark, folder, root=work), duck_connection(folder), ORDER_LEDGER_SQL)
        assert not problems, problems
    ledger = order_ledger(spark, work)
    assert "Exchange hashpartitioning" not in ledger._jdf.queryExecution().executedPlan().toString()
    # A session that doesn't know the tables yet finds their buckets as well.
    other = spark.newSession()
    for table in other.catalog.listTables():
        if table.name.startswith("regiomart_v"):
            other.sql(f"DROP TABLE {table.name}")
    again = order_ledger(other, work)
    assert "Exchange hashpartitioning" not in again._jdf.queryExecution().executedPlan().toString()
    assert again.count() == ledger.count()


def test_unknown_table_raises(spark, work):
    with pytest.raises(FileNotFoundError):
        read_arranged(spark, "by_order/order_items", "order_id", work)
