"""Column functions: title case, white space, elapsed days, postal zones."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regiomart.functions import clean_category, clean_city, floored_days, postal_zone, strip_space, title_case
from regiomart.functions.text import title_case_by_runs


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"c {dtype}").select(expr(F.col("c")).alias("r")).first().r


def test_title_case_restarts_after_any_non_letter(spark):
    cases = {
        "dias d'avila": "Dias D'Avila", "xique-xique": "Xique-Xique", "3d": "3D",
        "SÃO JOÃO": "São João", "sao paulo": "Sao Paulo", "  two  spaces ": "  Two  Spaces ",
        "a.b_c": "A.B_C", "": "",
    }
    for raw, want in cases.items():
        assert _one(spark, title_case, raw) == want, raw
    assert _one(spark, title_case, None) is None


def test_clean_city_strips_unicode_white_space(spark):
    assert _one(spark, clean_city, "\t  salvador \n") == "Salvador"
    assert _one(spark, clean_city, " DIAS D'AVILA ") == "Dias D'Avila"
    assert _one(spark, clean_city, "santa  rita") == "Santa  Rita"
    assert _one(spark, clean_city, None) is None


def test_clean_category_fills_and_title_cases(spark):
    assert _one(spark, clean_category, "cama_mesa_banho") == "Cama Mesa Banho"
    assert _one(spark, clean_category, None) == "Não Informado"
    assert _one(spark, clean_category, "pcs") == "Pcs"


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("aZéÇ ' -_3\t 日ßǆ")), max_size=12),
                min_size=1, max_size=40))
def test_fast_title_case_equals_run_splitting(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    rows = df.select(title_case(F.col("c")).alias("a"), title_case_by_runs(F.col("c")).alias("b")).collect()
    assert all(r.a == r.b for r in rows)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t\n\xa0\u2003\u3000\u200b\x1c-")), max_size=8),
                min_size=1, max_size=40))
def test_strip_equals_unguarded_expression(spark, texts):
    from regiomart.functions.text import WHITE_SPACE_CLASS
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    full = F.regexp_replace(F.col("c"), rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")
    rows = df.select(strip_space(F.col("c")).alias("a"), full.alias("b")).collect()
    assert all(r.a == r.b for r in rows)


def test_floored_days(spark):
    base = dt.datetime(2018, 1, 1, 10)
    cases = [(base, base + dt.timedelta(days=3, hours=23), 3), (base, base - dt.timedelta(hours=2), -1),
             (base, base + dt.timedelta(days=8), 8), (base, base + dt.timedelta(days=8, microseconds=-1), 7),
             (base, None, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a timestamp_ntz, b timestamp_ntz")
    got = [r.d for r in df.select(floored_days(F.col("a"), F.col("b")).alias("d")).collect()]
    assert got == [w for _, _, w in cases]


def test_postal_zone(spark):
    df = spark.createDataFrame([("1310",), ("01310",), ("40010",), (None,)], "p string")
    assert [r.z for r in df.select(postal_zone(F.col("p")).alias("z")).collect()] == ["01", "01", "40", None]


def test_numbered_in_order_matches_a_single_sort(spark):
    from pyspark.sql import Window
    from regiomart.operators.rankings import numbered_in_order
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 37).alias("m"))
    order = [F.col("m").desc_nulls_last(), F.col("k").asc_nulls_last()]
    got = {r.k: r.rank for r in numbered_in_order(df.repartition(9), order).collect()}
    want = {r.k: r.r for r in df.select("k", F.row_number().over(Window.orderBy(*order)).alias("r")).collect()}
    assert got == want
