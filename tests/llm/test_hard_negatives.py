import numpy as np
import pytest

from regiomart.llm import hard_negatives as mining

ROWS = "vec_id bigint, label int, embedding array<double>, score string"


def brute_force(rows, anchors):
    """Every anchor against every row."""
    whole = [(i, label, np.floor(256 * np.array(v))) for i, label, v in rows]
    out = []
    for a in anchors:
        own, mine = next((label, v) for i, label, v in whole if i == a)
        ranked = sorted((-int(mine @ v), i, label) for i, label, v in whole if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == own][:5]:
            fitting = [r for r in ranked if r[2] != own and 30 * -score <= 100 * -r[0] <= 90 * -score][:10]
            out += [(a, positive, n, i, -score, -s) for n, (s, i, _) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("block, step", [(4096, 1024), (7, 16)])
def test_equals_brute_force(spark, monkeypatch, block, step):
    monkeypatch.setattr(mining, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(mining, "STEP", step)
    monkeypatch.setattr(mining, "SHARD", 20 * step)
    random = np.random.default_rng(5)
    middles = random.normal(0, 1, (6, 8))
    rows = [(i, int(random.integers(4)), (middles[i % 6] + random.normal(0, 0.7, 8)).round(1).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 4, rows[10][2]) for i in range(60)]  # ties
    rows += [(2000, 9, [1.0] * 8), (2010, 1, [0.0] * 8)]  # no other row of the label; no direction
    odd = [(3000, None, [1.0] * 8), (3010, 1, None), (3020, 1, [1.0, None]), (3030, 1, [float("nan")] * 8), (3040, 1, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], ROWS).repartition(3)
    got = mining.hard_negatives(table, table.where("vec_id % 10 = 0"))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, [i for i, _, _ in rows if i % 10 == 0])


def test_few_or_no_rows(spark):
    two = spark.createDataFrame([(0, 1, [1.0], "x"), (1, 1, [1.0], "x"), (1, 1, [1.0], "x"), (2, 2, [0.5, 3.0], "x"), (0, 2, [9.0], "x")], ROWS)
    rows = [tuple(r) for r in mining.hard_negatives(two, two.where("vec_id = 0")).collect()]
    assert rows == [(0, 1, 1, 2, 65536, 32768)] * 2
    assert mining.hard_negatives(two, two.limit(0)).count() == mining.hard_negatives(two.limit(0), two).count() == 0
    assert mining.hard_negatives(two.limit(0), two.limit(0)).count() == 0
