import random
import re

from pyspark.sql import functions as F

from regiomart.llm.jobs import license_scan
from regiomart.llm.licenses import NOTICES, PHRASES, scan_licenses
from tests.llm.conftest import SCHEMA, made_up_text


def places(text):
    """Where each phrase stands, by comparing words one by one."""
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    found = []
    for t in PHRASES:
        phrase = t.text.split()
        found += [(i, i + len(phrase), t.label) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
    return len(words), sorted(found)


def test_phrases_equal_brute_force(spark, odd_docs):
    random.seed(4)
    some = "GNU general Public license Apache CC by MIT é x2 - ,".split()
    made = [(i, " ".join(random.choices(some, k=random.randint(0, 80)))) for i in range(100, 300)]
    made += [made[0], (100, "the MIT-License"), (None, "cc by"), (900, "cc_by CC\tBY\ncc\x7fby ccby ccé by"), (901, "mit license " * 3000)]
    docs = odd_docs.unionByName(spark.createDataFrame([(i, t, None, None, "x", None, "k", 1) for i, t in made], SCHEMA))
    texts = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = [(r.doc_id, r.n_words, [(s.start, s.stop, s.label) for s in r.licenses if s.phrase]) for r in scan_licenses(docs).collect()]
    order = lambda rows: sorted(rows, key=repr)
    assert order(got) == order([(i, *places(t)) for i, t in texts])


def test_changed_notices_are_found_and_other_texts_left_alone(spark):
    random.seed(5)
    texts = {}
    for n, t in enumerate(NOTICES):
        words = t.text.split()
        gone = random.randrange(3, len(words) - 3)
        changed = words[:gone] + ["truly", "new"] * (len(words) > 20) + words[gone + (len(words) > 12):]
        texts[n] = (made_up_text(n) + " " + " ".join(changed).upper() + " " + made_up_text(n + 50), [t.label])
    texts[50] = (NOTICES[0].text + ". " + made_up_text(1) + " " + NOTICES[1].text, ["apache", "bsd"])
    texts[51] = ("This work is licensed to nobody. You may obtain a copy of the book, and modify the terms of the use.", [])
    texts[52] = (made_up_text(3, 3000), [])
    docs = spark.createDataFrame([(i, t) for i, (t, _) in texts.items()], "doc_id bigint, text string")
    got = {r.doc_id: sorted({s.label for s in r.licenses if not s.phrase}) for r in scan_licenses(docs).collect()}
    assert got == {i: labels for i, (_, labels) in texts.items()}


def test_no_rows(spark, no_docs):
    assert scan_licenses(no_docs).count() == 0


def test_digest(spark, tmp_path):
    text = "Under the MIT license or the Apache License, or the mit license. " + NOTICES[1].text
    spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    first, second = license_scan(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert tuple(first)[:7] == (1, len(re.findall(r"\w+", text)), 3, 2, 10, "apache,mit", "apache,bsd,mit") and first.score == 1
    assert tuple(second) == (2, 0, 0, None, None, "", "", 0.0)
