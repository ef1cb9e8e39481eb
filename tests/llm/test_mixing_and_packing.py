import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regiomart.llm.mixing import mix_sources
from regiomart.llm.packing import Corpus, LexicalIndex, _chunk_ids, _counted, _shards, _tokenized, pack_documents
from tests.llm.conftest import made_up_text


def test_mix_reaches_target_weights(spark):
    docs = spark.range(6000).selectExpr("id doc_id", "'t' text", "case when id < 4000 then 'a' when id < 5500 then 'b' else 'c' end source", "id row")
    mixed = mix_sources(docs, {"a": 1, "b": 1, "c": 2}, seed=1)
    rows = mixed.collect()
    counts = Counter(r.source for r in rows)
    assert mixed.columns == docs.columns
    assert abs(counts["a"] - 1500) < 150 and abs(counts["b"] - 1500) < 150 and abs(counts["c"] - 3000) < 200
    copies = Counter(r.doc_id for r in rows if r.source == "c")
    # With a mean of six, Poisson's variance is six as well.
    assert 4.5 < np.var([copies[i] for i in range(5500, 6000)]) < 7.5
    assert sorted(r.doc_id for r in mix_sources(docs, {"a": 1, "b": 1, "c": 2}, seed=1).collect()) == sorted(r.doc_id for r in rows)


def test_mix_of_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs, size=20.0)
    assert mixed.columns == odd_docs.columns
    assert {r.source for r in mixed.collect()} == {"s0", "s1", "s2", None}
    assert mix_sources(odd_docs, {}).count() == mix_sources(no_docs).count() == 0


@pytest.mark.parametrize("name", ["odd_docs", "no_docs"])
def test_pieces_put_together_give_the_documents(request, name):
    docs = request.getfixturevalue(name)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in pack_documents(docs).collect():
        assert len(p.ids) == 4 * p.length
        pieces[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
        length = sum(p.length for p in own)
        assert length <= 2048 and length & (length - 1) == 0
    texts = defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
    for doc_id, want in texts.items():
        assert sum(p.length for p in pieces[doc_id]) * 4 == sum(map(len, want))
        if len(want) == 1:
            assert b"".join(p.ids for p in sorted(pieces[doc_id], key=lambda p: p.start)) == want[0]


def windows_of(packed) -> dict[int, set[int]]:
    found = defaultdict(set)
    for p in packed.select("doc_id", "sequence_id").collect():
        found[p.doc_id].add(p.sequence_id)
    return found


def test_related_documents_share_windows_in_a_large_corpus(spark):
    rows = []
    for subject in range(1500):  # two texts each, of words made up for the subject
        words = made_up_text(subject, 40).split()
        rows += [(2 * subject + i, " ".join(np.random.default_rng(2 * subject + i).choice(words, 200))) for i in range(2)]
    found = windows_of(pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert len(found) == 3000
    assert np.mean([bool(found[i] & found[i + 1]) for i in range(0, 3000, 2)]) > 0.5


def test_every_shared_term_counts_for_a_neighbour():
    random = np.random.default_rng(1)
    docs = [random.integers(0, 400, random.integers(1, 300)) for _ in range(80)]
    docs += [np.r_[1000:1040, 1000:1040, 900], np.r_[2000:2100, 900]]  # one common term, and many that no other document holds
    held = np.bincount(np.concatenate([np.unique(d) for d in docs]), minlength=2100)
    corpus = Corpus(len(docs), float(np.mean([len(d) for d in docs])), held)
    index = LexicalIndex(docs, corpus)
    for seed in (0, 7, 80):
        want = [sum(corpus.weights(t, (d == t).sum(), len(d)) for t in np.intersect1d(docs[seed], d) if held[t] > 1) for d in docs]
        assert np.allclose(index.scores(seed), want, rtol=1e-4, atol=1e-4)
    assert index.scores(80)[81] > 0


def test_shards_are_bounded_and_keep_every_row():
    batches = pa.table({"ids": [bytes(i % 50) for i in range(2345)], "row": range(2345)}).to_batches(max_chunksize=170)
    shards = list(_shards(iter(batches), 100, 2000))
    assert [r for s in shards for r in s["row"].to_pylist()] == list(range(2345))
    assert max(s.num_rows for s in shards) <= 100 and max(sum(map(len, s["ids"].to_pylist())) for s in shards) <= 2000


def test_long_documents_are_packed_before_more_are_read():
    most, read, packed = 100_000, 0, 0

    def batches():
        nonlocal read
        for i in range(1000):
            long = [bytes(20_000 + 100 * (i % 7))] * 3 + [bytes(250_000)] * (i % 50 == 0)
            read += sum(map(len, long))
            yield pa.RecordBatch.from_pydict({"ids": long})

    for shard in _shards(batches(), most=most):
        sizes = [len(x) for x in shard["ids"].to_pylist()]
        assert sum(sizes) <= most or len(sizes) == 1
        assert read - packed < 2 * most + 350_000
        packed += sum(sizes)
    assert packed == read


def test_chunks_are_remembered_until_all_texts_are_tokenised():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenize = _tokenized(file.read(), "<u2")
    texts = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["a few words"]})
    for _ in range(2):
        (tokens,) = tokenize([texts])
    assert _chunk_ids.cache_info().currsize == 1 and _chunk_ids.cache_info().hits
    (counts,) = _counted("<u2", 1 << 16)([tokens.select(["ids"])])
    assert _chunk_ids.cache_info().currsize == 0 and counts.column(1)[-1].as_py() == len(tokens.column(1)[0].as_py()) // 2


def test_texts_are_tokenised_as_by_the_whole_tokenizer():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    random = np.random.default_rng(1)
    signs = [*"abTsS '\u2019.,<|>-_09\u00b2\u03a3\u03c3\u0391\u0130\u0131\u1e9e\u00c9\u01c5\u0307\u0331H\n\t\x1c\x85\u3000\ud55c\u65e5", "<|endoftext|>", "'LL", "don't", " ", " "]
    texts = ["".join(random.choice(signs, random.integers(0, 25))) for _ in range(20_000)] + ["\u0130.", "", None]  # made up for this test
    with open(file, encoding="utf-8") as definition:
        (tokens,) = _tokenized(definition.read(), "<u2")([pa.RecordBatch.from_pydict({"doc_id": range(len(texts)), "text": texts})])
    for text, ids in zip(texts, tokens.column(1).to_pylist(), strict=True):
        assert np.frombuffer(ids, "<u2").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text


def test_a_word_is_tokenised_once_whatever_marks_follow():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    _chunk_ids.cache_clear()
    list(_tokenized(definition, "<u2")([pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["harbour, Harbour! harbour", "Harbour, harbour..."]})]))
    assert set(_chunk_ids(definition)) == {"", "harbour", ",", "!", "..."}
    _chunk_ids.cache_clear()
