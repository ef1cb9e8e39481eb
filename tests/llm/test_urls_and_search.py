import numpy as np
import pytest

from regiomart.llm import topk
from regiomart.llm.topk import top_k
from regiomart.llm.url_filter import filter_urls


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = {"https://Example.com/en/x?q": "block", "http://www.example.com/en/": "allow", "http://a.example.com/en/b/c": "block", "http://example.com/EN/": "allow",
            "http://notcom/": "other", "http://com": "other", "example.com/en/": "other", None: "other", "": "other", "x://com/#/": "allow", "http://" + "a." * 500 + "com/" + "d/" * 500: "allow"}
    pages = spark.createDataFrame([(1, u, "x", None) for u in urls] * 2, "page_id bigint, url string, row string, verdict string")
    rows = filter_urls(pages, rules, "other").collect()
    assert sorted(r.verdict for r in rows) == sorted([*urls.values()] * 2)
    assert {r.rule for r in rows if r.path == "/en/x"} == {"example.com/en/"}
    assert filter_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(pages, rules.limit(0), "other").collect()} == {"other"}


@pytest.mark.parametrize("block", [2, 4096])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(topk, "QUERY_BLOCK", block)
    random = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in random.normal(0, 3, 6).round(1)]) for i in range(200)]
    vectors += [(i, vectors[3][1]) for i in range(300, 340)]  # ties
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 6), (503, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id bigint, embedding array<double>, score string").repartition(3)
    got = sorted(tuple(r) for r in top_k(table, table.where("vec_id % 50 = 0 or vec_id = 3"), 7).collect())
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors}
    want = []
    for q in (0, 3, 50, 100, 150, 300):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == sorted(want)


def test_top_k_with_few_or_no_rows(spark):
    three = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id bigint, embedding array<double>")
    assert [(r.rank, r.vec_id) for r in top_k(three, three.where("vec_id = 0"), 5).orderBy("rank").collect()] == [(1, 1), (2, 2)]
    assert top_k(three, three.limit(0)).count() == top_k(three.limit(0), three).count() == 0


def test_rows_sharing_an_id_are_candidates_each(spark):
    rows = spark.createDataFrame([(0, [2.0]), (0, [1.0]), (1, [3.0]), (1, [4.0])], "vec_id bigint, embedding array<double>")
    assert sorted((r["rank"], r.vec_id, r.score) for r in top_k(rows, rows.where("vec_id = 0")).collect()) == [(1, 1, 4 * 256 ** 2), (2, 1, 3 * 256 ** 2)]
