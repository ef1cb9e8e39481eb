"""Reading raw tables, CSV exchange of the mart, and stored table versions."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regiomart import jobs
from regiomart.plans.mart import build_mart
from regiomart.schemas import MART_COLUMNS
from regiomart.sources import read_mart_csv, read_stored, read_tables, store_table, write_mart_csv
from regiomart.sources.store import latest_version, table_dir
from regiomart.sources.tables import ingest_counts, read_table
from tests.fixture_tables import golden_tables

CSV_TABLES = {
    # Made up for the test: extra columns, shuffled order, a quoted line break,
    # doubled quotes and NA tokens.
    "sellers": 'seller_state,extra,seller_city,seller_id,seller_zip_code_prefix\n'
               'BA,x,salvador,s1,40010\nSP,y,"sao ""paulo""",s2,1310\nBA,z,NA,s3,\n',
    "customers": 'customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state\n'
                 'c1,u1,40020,salvador,BA\nc2,u2,NULL,"xique,xique",BA\n',
    "products": "product_id,product_category_name\np1,pcs\np2,nan\n",
    "order_headers": "order_id,customer_id,order_status,order_purchase_timestamp,order_delivered_customer_date,"
                     "order_estimated_delivery_date\n"
                     "o1,c1,delivered,2018-01-01 10:00:00,2018-01-05 09:00:00,2018-01-10 00:00:00\n"
                     "o2,c2,shipped,2018-01-02 10:00:00,,2018-01-20 00:00:00\n",
    "order_items": "order_id,order_item_id,product_id,seller_id,price,freight_value\n"
                   "o1,1,p1,s1,100.00,10.00\no2,1,p2,s3,NA,5.00\n",
    "order_reviews": 'review_id,order_id,review_score,review_comment_message\n'
                     'r1,o1,5,"great, ""fast""\nsecond line"\nr2,o2,NA,\n',
}


def write_csv_tables(folder, overrides=None):
    os.makedirs(folder, exist_ok=True)
    for name, text in {**CSV_TABLES, **(overrides or {})}.items():
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(text)


def test_csv_tables_bind_by_name_and_keep_rows_whole(spark, tmp_path):
    write_csv_tables(str(tmp_path))
    t = read_tables(spark, str(tmp_path))
    counts = {r.table: r.row_count for r in ingest_counts(t).collect()}
    assert counts == {"sellers": 3, "customers": 2, "products": 2, "order_headers": 2, "order_items": 2,
                      "order_reviews": 2}
    sellers = {r.seller_id: r for r in t.sellers.collect()}
    assert sellers["s2"].seller_city == 'sao "paulo"' and sellers["s2"].seller_zip_code_prefix == "1310"
    assert sellers["s3"].seller_city is None and sellers["s3"].seller_zip_code_prefix is None
    assert t.products.where("product_id = 'p2'").first().product_category_name is None
    review = t.order_reviews.where("review_id = 'r1'").first()
    assert review.review_comment_message == 'great, "fast"\nsecond line' and review.review_score == 5
    assert t.order_items.where("order_id = 'o2'").first().price is None
    assert t.order_items.where("order_id = 'o1'").first().price == Decimal("100.00")


def test_malformed_timestamp_raises(spark, tmp_path):
    bad = CSV_TABLES["order_headers"].replace("2018-01-05 09:00:00", "not a time")
    write_csv_tables(str(tmp_path), {"order_headers": bad})
    with pytest.raises(Exception, match="malformed"):
        ingest_counts(read_tables(spark, str(tmp_path))).collect()


def test_missing_table_raises(spark, tmp_path):
    write_csv_tables(str(tmp_path))
    os.remove(os.path.join(str(tmp_path), "products.csv"))
    with pytest.raises(FileNotFoundError):
        read_tables(spark, str(tmp_path))


def test_mart_csv_round_trip(spark, tmp_path):
    mart = build_mart(golden_tables(spark), "BA")
    # Awkward texts made up for the test: commas, quotes, a line break, accents, padding, empty.
    odd = mart.orderBy(*mart.columns).limit(5).withColumn("seller_city", F.element_at(F.array(
        F.lit('a, "b"'), F.lit("linha\nquebrada"), F.lit("  São  "), F.lit(""), F.lit(None).cast("string")),
        (F.abs(F.hash("order_id", "price")) % 5 + 1).cast("int")))
    data = mart.unionByName(odd)
    folder = str(tmp_path / "mart_csv")
    write_mart_csv(data, folder)
    back = read_mart_csv(spark, folder)
    assert tuple(back.columns) == MART_COLUMNS
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, data.collect()), key=repr)
    write_mart_csv(mart, folder)  # replaces the previous contents
    assert read_mart_csv(spark, folder).count() == mart.count()
    assert not [name for name in os.listdir(folder) if os.path.isdir(os.path.join(folder, name))]
    # Any other reader of the folder sees one mart as well.
    for deep in ("false", "true"):
        plain = spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("recursiveFileLookup", deep)
        assert plain.csv(folder).count() == mart.count()


def test_parquet_columns_are_typed_by_name(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001")
    items = spark.read.parquet(f"{source}/order_items.parquet")
    loose = items.selectExpr("'x' extra", "cast(price as double) price", "cast(shipping_limit_date as string) shipping_limit_date",
                             "* except (price, shipping_limit_date)")
    loose.write.parquet(str(tmp_path / "exported_items.parquet"))
    back = read_table(spark, str(tmp_path), "order_items", stored_as="exported_items")
    want = read_table(spark, source, "order_items")
    assert back.schema == want.schema
    assert back.exceptAll(want).count() == want.exceptAll(back).count() == 0
    items.drop("price").write.parquet(str(tmp_path / "order_items.parquet"))
    with pytest.raises(ValueError, match="price"):
        read_table(spark, str(tmp_path), "order_items")


def test_line_break_in_a_city_splits_no_row(spark, tmp_path):
    # A seller table made up for the test.
    (tmp_path / "sellers.csv").write_text('seller_id,seller_zip_code_prefix,seller_city,seller_state\na,1,"two\nlines",BA\nb,2,null,SP\n')
    rows = read_table(spark, str(tmp_path), "sellers").collect()
    assert [(r.seller_id, r.seller_city) for r in rows] == [("a", "two\nlines"), ("b", "null")]


def test_line_break_in_an_unused_column_splits_no_order(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_headers.parquet")).limit(50)
    # A remark made up for the test.
    orders.withColumn("remark", F.lit('first "line"\nsecond, line')).coalesce(1).write.option("header", True).option("escape", '"').csv(str(tmp_path / "order_headers.csv"))
    assert read_table(spark, str(tmp_path), "order_headers").count() == 50


def test_malformed_timestamp_in_parquet_raises(spark, data_root, tmp_path):
    orders = spark.read.parquet(os.path.join(data_root, "sf0.001", "order_headers.parquet"))
    orders.withColumn("order_purchase_timestamp", F.lit("not a time")).write.parquet(str(tmp_path / "order_headers.parquet"))
    with pytest.raises(Exception, match="malformed"):
        read_table(spark, str(tmp_path), "order_headers").count()


def test_missing_stored_mart_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_mart_csv(spark, str(tmp_path / "nothing"))
    with pytest.raises(FileNotFoundError):
        read_stored(spark, "never_built", root=str(tmp_path))


def test_store_keeps_one_complete_version(spark, tmp_path):
    root = str(tmp_path)
    first = spark.range(3)
    store_table(first, "t", root)
    # A build that stopped half way leaves a version folder without its commit marker.
    os.makedirs(os.path.join(table_dir(spark, "t", root), "v99999999999999999999-partial"))
    assert read_stored(spark, "t", root=root).count() == 3
    store_table(spark.range(5), "t", root)
    assert read_stored(spark, "t", root=root).count() == 5
    assert latest_version(spark, table_dir(spark, "t", root)).split("/")[-1].startswith("v")


def test_mart_build_tells_its_row_count(spark, data_root, tmp_path, capsys):
    mart = jobs.dashboard_mart_build(spark, os.path.join(data_root, "sf0.001"), root=str(tmp_path))
    assert f"dashboard mart for BA: {mart.count()} rows stored" in capsys.readouterr().err


def test_build_jobs_store_and_read_back(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    root = str(tmp_path)
    mart = jobs.dashboard_mart_build(spark, folder, root=root)
    assert mart.count() == build_mart(jobs._tables(spark, folder), "BA").count()
    again = jobs.dashboard_mart_build(spark, folder, root=root)
    assert again.count() == mart.count()  # a rerun replaces, never doubles
    fact = jobs.national_fact_build(spark, folder, root=root)
    assert fact.count() == jobs._fact(spark, folder).count()
    exported = jobs.mart_csv_export(spark, folder, root=root)
    loaded = jobs.mart_csv_load(spark, folder, root=root)
    assert exported.count() == loaded.count() == mart.count()


def test_tables_as_folders(spark, data_root, tmp_path):
    from regiomart.schemas import TABLE_NAMES
    source = os.path.join(data_root, "sf0.001")
    for name in TABLE_NAMES:
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(3).write.parquet(
            str(tmp_path / name))
    as_files = {r.table: r.row_count for r in ingest_counts(read_tables(spark, source)).collect()}
    as_folders = {r.table: r.row_count for r in ingest_counts(read_tables(spark, str(tmp_path))).collect()}
    assert as_files == as_folders
