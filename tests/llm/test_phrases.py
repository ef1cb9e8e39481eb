import random
import re
from collections import Counter, defaultdict

import pytest

from regiomart.llm import phrases
from regiomart.llm.phrases import collocations, count_phrases


def brute_force(rows, depth, least, first):
    """Every phrase counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for i in range(len(found)):
                for j in range(i + 1, min(len(found), i + depth) + 1):
                    counts[lang][tuple(found[i:j])] += 1
    out = []
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in common.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and f[p[i:j]] <= a}
        rows = []
        for p, a in common.items():
            if p not in inside:
                score, k = min((1000 * a * words[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, n, p.decode(), -a, left, right, words[lang], -score) for n, (score, a, p, left, right) in enumerate(sorted(rows)[:first], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    random.seed(3)
    some = "the The of a new york city é über 3 x-y THE\tof in . , ; \n \r ! ? : \x0b".split(" ")
    rows = [(random.choice(["en", "en", "en", "de", None]), " ".join(random.choices(some, k=random.randint(0, 60)))) for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, None), ("fr", "a b"), ("en", "one two three four five six " * 30), ("en", "x " * 5000)] + [rows[0]] * 5


@pytest.mark.parametrize("group_suffixes, coded", [(1_000_000, 65_000), (200, 4), (20, 0)])
def test_equals_brute_force_however_small_the_groups(spark, texts, monkeypatch, group_suffixes, coded):
    monkeypatch.setattr(phrases, "CODED_WORDS", coded)
    monkeypatch.setattr(phrases, "PAGE_SLOTS", 16)
    docs = spark.createDataFrame([(*t, "x", 1) for t in texts], "lang string, text string, phrase string, n int").repartition(3)
    got = collocations(docs, 5, 12, 40, group_suffixes)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(texts, 5, 12, 40)


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "PORTION", 40)
    text = "one two three four. Five six, " * 50 + "a b c d e f g h i j k l m n o p q r s t u v w x y z " * 20
    portions = list(phrases._portions([text.encode(), None, b"", b"a b"]))
    pieces = [p.decode().split() for part in portions for p in b" ".join(part).split(b"\n") if p.strip()]
    assert len(portions) > 20
    assert pieces == [p.split() for p in [*re.split("[.,]", text.lower()), "a b"] if p.strip()]


def test_no_rows(spark, no_docs, odd_docs):
    assert collocations(no_docs).count() == 0
    assert collocations(odd_docs).count() == 0
    assert count_phrases(no_docs)[0].count() == 0
