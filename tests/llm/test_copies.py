import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from regiomart.llm import exact_dedup, golomb, simhash
from regiomart.llm.components import components
from regiomart.llm.exact_dedup import find_copies
from regiomart.llm.membership import keep_chosen


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("bits", [1, 20, 57])
def test_golomb_round_trip(bits):
    numbers = np.unique(np.random.default_rng(1).integers(0, 2 ** min(63, bits + 8), 500).astype(np.uint64))
    assert (golomb.decode(golomb.encode(numbers, bits), len(numbers), bits) == numbers).all()
    assert len(golomb.decode(golomb.encode(numbers[:0], bits), 0, bits)) == 0


def test_copies_equal_grouping_by_text(odd_docs, odd_rows, no_docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        groups[fold(text)].append(doc_id)
    rows = find_copies(odd_docs).collect()
    want = sorted(str((i, max((x for x in g if x is not None), default=None), len(g))) for g in groups.values() for i in g)
    assert sorted(str((r.doc_id, r.keep_id, r.group_size)) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    assert find_copies(no_docs).count() == 0


def test_copies_meet_through_many_relays_and_lists(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "OWNER_DOCUMENTS", 5)
    monkeypatch.setattr(exact_dedup, "SENDER_DOCUMENTS", 40)
    # Text n % 700 occurs up to three times, and every fourth document is a copy of one text.
    docs = spark.range(0, 1600, 1, 6).selectExpr("id doc_id", "if(id % 4 = 0, 'Hot', concat('text ', id % 700)) text")
    groups = defaultdict(list)
    for r in docs.collect():
        groups[fold(r.text)].append(r.doc_id)
    rows = find_copies(docs).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == sorted((i, max(g), len(g), i == max(g)) for g in groups.values() for i in g)
    assert {r.text_sha256 for r in rows} == {hashlib.sha256(t.encode()).hexdigest() for t in groups}


def test_one_row_of_each_group_stays_whole(odd_docs, odd_rows, no_docs):
    left = keep_chosen(odd_docs, find_copies(odd_docs))
    assert left.columns == odd_docs.columns
    assert sorted(fold(r.text) for r in left.collect()) == sorted({fold(r[1]) for r in odd_rows})
    assert keep_chosen(no_docs, find_copies(no_docs)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (2, 3)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 10 for i in range(11, 41)} | {i: 100 for i in range(101, 140)} | {3: 2}


@pytest.mark.parametrize("crowd", [0, 64])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, crowd):
    """With pairs alone and with common neighbours alone."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2 ** 64 - 1, 2 ** 63}
    for p in list(prints):
        for _ in range(rng.randint(0, 4)):
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(p)
    signed = [p - 2 ** 64 if p >> 63 else p for p in prints]
    roots = {r.node: r.root for r in components(simhash.links(spark.createDataFrame([(p,) for p in signed], "print bigint"))).collect()}
    group = {p: {p} for p in signed}
    for a in signed:
        for b in signed:
            if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2 and group[a] is not group[b]:
                merged = group[a] | group[b]
                group |= dict.fromkeys(merged, merged)
    assert {p: roots.get(p, p) for p in signed} == {p: min(group[p]) for p in signed}


def test_near_copies_of_odd_rows(odd_docs, odd_rows, no_docs):
    rows = simhash.near_copies(odd_docs).collect()
    assert len(rows) == len(odd_rows)
    assert {r.component_id for r in rows if r.doc_id in (1, 2, -5)} == {-5}
    assert {(r.fingerprint, r.component_id) for r in rows if r.doc_id in (3, 4, 5)} == {("0" * 16, 3)}
    assert simhash.near_copies(no_docs).count() == 0
