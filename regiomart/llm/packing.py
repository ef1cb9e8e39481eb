"""Packing documents into training sequences with lexically related neighbours.

Documents are tokenised, ordered by content and cut into shards of bounded
size. The order comes from a tree that halves a sample of the documents again
and again between two clusters, so that related documents mostly end up side by
side; those that it parts are not found as neighbours. Each shard has a BM25
index of its documents, with term rarity and mean length taken from the whole
corpus. A seed document opens a window; the index returns its best-matching
unused neighbours, which fill the window in that order. The document that
reaches the window's end is cut, and its rest seeds the next window, so that
only a shard's last window can be short. That one is cut into lengths that are
powers of two, which need no padding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regiomart.llm.storage import stored

WINDOW = 2048
SHARD_DOCUMENTS = 1000
SHARD_BYTES = 4 << 20  # of token ids: about a thousand windows
COMMON = 1 / 16  # share of a shard's documents from which a term is scored by matrix product
TERMS_AT_ONCE = 1024
K1, B = 1.2, 0.75
KNOWN_CHUNKS = 600_000
ROWS_AT_ONCE = 1000
TEXT_AT_ONCE = 8 << 20  # bytes of text that are tokenised together
END_ID = 1
SLOTS = 512
SAMPLE = 8000
LEAST_IN_LEAF = 8  # documents of the sample
TURNS = 8
TIES = 1 << 20  # places for documents that the order doesn't tell apart


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else the next free one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return {b: chr(b if b in printable else next(free)) for b in range(256)}


class ChunkIds(dict):
    """Token ids (as bytes) of chunks without white space, each tokenised once while it is remembered.

    Valid for byte-level tokenizers that lower-case, drop white space and split
    letters from punctuation. Words of Latin letters then go straight to the
    vocabulary, which is several times as fast as the whole tokenizer.
    """

    LETTERS = _byte_letters()

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({"": b""})
        self.tokenizer, self.tokenize = tokenizer, tokenizer.model.tokenize
        self.id_bytes = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= KNOWN_CHUNKS:
            self.clear()
            self[""] = b""
        if chunk.isalpha() and (chunk.isascii() or max(chunk) < "\u0250") and (word := chunk.lower()).isalpha():
            if word != chunk:
                return self[word]
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.LETTERS)
            known = self.id_bytes
            ids = b"".join([known[t.id] for t in self.tokenize(letters)])
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        self[chunk] = ids
        return ids

    def each(self, chunks: pa.Array) -> pa.Array:
        """The ids of each chunk; words are looked up in lower case and without the marks after them, so that fewer have to be known."""
        chunks = chunks.cast(pa.large_string())
        words = pc.ascii_rtrim(chunks, characters=punctuation)
        plain = pc.and_not(pc.utf8_is_alpha(words), pc.ends_with(words, "\u0130"))  # in lower case this letter ends in a mark
        chunks = pc.if_else(plain, pc.ascii_lower(chunks), chunks)
        starts = np.frombuffer(chunks.buffers()[1], np.int64, len(chunks) + 1)
        cuts = np.repeat(starts, 2)[:-1]
        cuts[1::2] = np.where(plain, starts[:-1] + pc.binary_length(words).to_numpy(), starts[1:])
        parts = pa.Array.from_buffers(pa.large_string(), 2 * len(chunks), [None, pa.py_buffer(cuts), chunks.buffers()[2]]).dictionary_encode()
        texts = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        for new in [t for t in texts if t not in self]:  # in a row they take half the time that they take between look-ups
            self[new]
        ids = pa.array([self[t] for t in texts], pa.large_binary()).take(parts.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1)[::2].copy()
        return pa.Array.from_buffers(pa.large_binary(), len(chunks), [None, pa.py_buffer(ends), ids.buffers()[2]])


@lru_cache(maxsize=1)
def _chunk_ids(definition: str) -> ChunkIds:
    """The chunks that this Python process knows: they outlive a task, since most texts share their words, until ``_counted`` forgets them."""
    return ChunkIds(Tokenizer.from_str(definition))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of doc_id and text, cut where they hold more than about ``TEXT_AT_ONCE`` bytes."""
    for batch in batches:
        block = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64) // TEXT_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(at, end - at) for at, end in zip(cuts, cuts[1:]) if end > at)


def _tokenized(definition: str, kind: str):
    """Batches of doc_id and text become doc_id and token ids (numbers of type ``kind``, end id included).

    A chunk that texts of a batch repeat is looked up once.
    """
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _chunk_ids(definition)
        for batch in _texts(batches):
            texts = pc.ascii_split_whitespace(pc.fill_null(batch.column(1), ""))
            chunks = texts.flatten().dictionary_encode()
            ids = known.each(chunks.dictionary)
            sizes = pc.binary_length(ids).to_numpy() // 4
            ends = np.append(0, np.cumsum(sizes[chunks.indices.to_numpy()]))[texts.offsets.to_numpy()]
            tokens = np.frombuffer(ids.take(chunks.indices).buffers()[2] or b"", "<u4", ends[-1])
            tokens = np.insert(tokens.astype(kind), ends[1:], END_ID)
            ends = ((ends + np.arange(len(ends))) * tokens.itemsize).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(tokens)])], ["doc_id", "ids"])
    return tokenize


@dataclass
class Corpus:
    """What BM25 needs to know of all documents: their number, mean length, and how many hold each term."""

    documents: int
    mean_length: float
    held: np.ndarray

    def __post_init__(self):
        self.rarity = np.log(1 + (self.documents - self.held + 0.5) / (self.held + 0.5))

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """BM25 weights of terms that occur ``counts`` times in documents of the given lengths."""
        return self.rarity[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / self.mean_length))


def postings(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count for each term of each document, in this order, and the documents' lengths."""
    lengths = np.array([len(d) for d in docs], np.int64)
    terms = np.concatenate([np.zeros(0, np.uint16), *docs])
    # Both numbers fit in 32 bits if the ids take 16, which halves the memory.
    pair, bits = (np.uint32, 16) if terms.dtype == np.uint16 and len(docs) <= 1 << 16 else (np.uint64, 32)
    pairs = np.repeat(np.arange(len(docs), dtype=pair) << pair(bits), lengths) | terms.astype(pair)
    pairs.sort()  # one sort is several times as fast as one for each document
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    return (pairs[first] >> pair(bits)).astype(np.int64), (pairs[first] & pair((1 << bits) - 1)).astype(np.int64), np.diff(first, append=len(pairs)), lengths


def _few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ROWS_AT_ONCE))


def _counted(kind: str, terms: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _chunk_ids.cache_clear()  # all texts are tokenised by now, and Spark keeps its Python processes for other work
        held = np.zeros(terms + 2, np.int64)  # the last two count documents and tokens
        for batch in _few(batches):
            _, term, _, lengths = postings([np.frombuffer(b, kind) for b in batch.column(0).to_pylist()])
            held[:terms] += np.bincount(term, minlength=terms)
            held[terms:] += len(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms + 2)), pa.array(held)], ["term", "n"])
    return count


def survey(tokens: DataFrame, kind: str, terms: int) -> Corpus:
    """Document frequencies and mean length over all rows of token ids below ``terms``."""
    sums = tokens.select("ids").mapInArrow(_counted(kind, terms), "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(terms + 2, np.int64)
    held[sums["term"]] = sums["n"]
    return Corpus(int(held[terms]), held[terms + 1] / max(1, held[terms]), held[:terms])


def _vectors(docs: list[np.ndarray], corpus: Corpus) -> np.ndarray:
    """Vectors of length one: BM25 weights of the terms that documents share, added up in hashed slots with hashed signs."""
    doc, term, count, lengths = postings(docs)
    code = term.astype(np.uint32) * np.uint32(2654435761)
    weight = corpus.weights(term, count, lengths[doc]) * (corpus.held[term] > 1)
    slot = doc * SLOTS + (code >> np.uint32(23))
    out = np.bincount(slot, np.where(code & np.uint32(1 << 22), weight, -weight), len(docs) * SLOTS).reshape(-1, SLOTS).astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class ContentOrder:
    """A balanced tree of planes, each between two clusters of the sampled vectors on its side of the planes above."""

    def __init__(self, vectors: np.ndarray, depth: int):
        self.depth = depth
        self.planes, self.cuts = np.zeros((1 << depth, SLOTS), np.float32), np.zeros(1 << depth, np.float32)
        leaf = np.ones(len(vectors), np.int64)
        for node in range(1, 1 << depth):
            own = np.flatnonzero(leaf == node)
            if len(own):
                self.planes[node], self.cuts[node] = self._halved(vectors[own])
                leaf[own] = 2 * node + (vectors[own] @ self.planes[node] > self.cuts[node])

    @staticmethod
    def _halved(vectors: np.ndarray) -> tuple[np.ndarray, float]:
        first, second = vectors[np.random.default_rng(1).choice(len(vectors), 2)]
        for _ in range(TURNS):
            along = vectors @ (second - first)
            upper = along > np.median(along)
            if not upper.any():
                break
            first, second = vectors[~upper].mean(0), vectors[upper].mean(0)
        return second - first, float(np.median(vectors @ (second - first)))

    def places(self, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Numbers to order documents by: their leaf, then their heaviest slot, then a hash of the row's number."""
        node = np.ones(len(vectors), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (np.einsum("ij,ij->i", vectors, self.planes[node]) > self.cuts[node])
        ties = (rows.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)
        return (node * SLOTS + np.abs(vectors).argmax(1)) * TIES + ties


def _sampled(kind: str, corpus: Corpus):
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            found = _vectors([np.frombuffer(b, kind) for b in batch.column(1).to_pylist()], corpus)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([v.tobytes() for v in found], pa.binary())], ["row", "vector"])
    return vectors


def _placed(kind: str, corpus: Corpus, order: ContentOrder, bounds: np.ndarray):
    """Adds each document's place in the order, and the number of the part between two bounds that it falls in."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few(batches):
            vectors = _vectors([np.frombuffer(b, kind) for b in batch.column(1).to_pylist()], corpus)
            places = order.places(vectors, batch.column(2).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places), pa.array(np.searchsorted(bounds, places, "right").astype(np.int32))], ["doc_id", "ids", "row", "place", "part"])
    return place


def by_content(tokens: DataFrame, kind: str, corpus: Corpus) -> DataFrame:
    """``doc_id`` and ``ids`` in an order that puts related documents side by side, within and across partitions."""
    spark = tokens.sparkSession
    shards = max(1, -(-corpus.documents // SHARD_DOCUMENTS))
    drawn = F.pmod(F.xxhash64("row"), F.lit(1 << 30)) / F.lit(1 << 30) * F.lit(corpus.documents) < SAMPLE
    sample = tokens.where(drawn).select("row", "ids").mapInArrow(_sampled(kind, corpus), "row bigint, vector binary").orderBy("row").toPandas()
    vectors = np.frombuffer(b"".join(sample["vector"]), np.float32).reshape(-1, SLOTS)
    depth = min((shards - 1).bit_length(), max(1, len(vectors) // LEAST_IN_LEAF).bit_length() - 1)
    order = ContentOrder(vectors, depth)
    parts = min(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    places = np.sort(order.places(vectors, sample["row"].to_numpy(np.int64)))
    bounds = places[np.arange(1, parts) * len(places) // parts] if len(places) else places
    placed = tokens.select("doc_id", "ids", "row").mapInArrow(_placed(kind, corpus, order, bounds), "doc_id bigint, ids binary, row bigint, place bigint, part int")
    return placed.repartitionById(parts, F.col("part")).sortWithinPartitions("place", "row").select("doc_id", "ids")


class LexicalIndex:
    """BM25 scores between token-id arrays from a larger corpus, each taken whole as the query.

    Terms that many of the documents hold are scored for all pairs at once by
    matrix products, the others through an inverted index. Terms of a single
    document change no other's score and are left out.
    """

    def __init__(self, docs: list[np.ndarray], corpus: Corpus):
        doc, term, count, lengths = postings(docs)
        weight = corpus.weights(term, count, lengths[doc])
        _, number, held = np.unique(term, return_inverse=True, return_counts=True)
        common = held > max(1, len(docs) * COMMON)
        self.pairs = self._products(len(docs), (np.cumsum(common) - 1)[number][common[number]], doc[common[number]], weight[common[number]])
        rare = (~common & (held > 1))[number]
        order = np.argsort(number[rare], kind="stable")
        self.doc, self.weight = doc[rare][order], weight[rare][order]
        sizes = np.where(common | (held == 1), 0, held)
        self.first, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.own = np.split(number[rare], np.searchsorted(doc[rare], np.arange(1, len(docs))))

    @staticmethod
    def _products(docs: int, number: np.ndarray, doc: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """For each document (row) the scores of all documents, by terms numbered from 0."""
        out = np.zeros((docs, docs), np.float32)
        for at in range(0, int(number.max(initial=-1)) + 1, TERMS_AT_ONCE):
            now = (number >= at) & (number < at + TERMS_AT_ONCE)
            weights, holds = np.zeros((2, docs, min(TERMS_AT_ONCE, int(number.max()) + 1 - at)), np.float32)
            weights[doc[now], number[now] - at], holds[doc[now], number[now] - at] = weight[now], 1
            out += holds @ weights.T
        return out

    def scores(self, doc: int) -> np.ndarray:
        """BM25 scores of all documents for all terms of one of them."""
        sizes = self.sizes[self.own[doc]]
        ends = np.cumsum(sizes)
        at = np.repeat(self.first[self.own[doc]] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.pairs[doc] + np.bincount(self.doc[at], self.weight[at], len(self.pairs))


def _copies_last(order: np.ndarray, seed: int, text: np.ndarray) -> np.ndarray:
    """The documents of ``order``, with those whose text came before, or is the seed's, moved to the end."""
    found, places = text[order], np.arange(len(order))
    first = np.zeros(len(text), np.int64)
    first[found[::-1]] = places[::-1]  # of several places for a text the last one written stays
    first[text[seed]] = -1
    new = first[found] == places
    return np.concatenate([order[new], order[~new]])


def fill_windows(docs: list[np.ndarray], corpus: Corpus, window: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that cover every token once.

    Copies of a text are its nearest neighbours but teach nothing new, so a
    window takes them only after all other documents.
    """
    index, unused = LexicalIndex(docs, corpus), np.ones(len(docs), bool)
    numbers: dict[bytes, int] = {}
    text = np.array([numbers.setdefault(d.tobytes(), len(numbers)) for d in docs])
    next_seed, sequence, space, pieces = 0, 0, window, []
    doc, start, queue = None, 0, iter(())
    while True:
        if doc is None:
            doc = next((d for d in queue if unused[d]), None)
            if doc is None:
                while next_seed < len(docs) and not unused[next_seed]:
                    next_seed += 1
                if next_seed == len(docs):
                    break
                doc = next_seed
            unused[doc], start = False, 0
        if space == window and len(docs[doc]) - start < window:
            # This piece seeds the window: its neighbours come next.
            free = np.flatnonzero(unused)
            order = free[np.argsort(-index.scores(doc)[free], kind="stable")]
            queue = iter((order if len(numbers) == len(docs) else _copies_last(order, doc, text)).tolist())
        length = min(space, len(docs[doc]) - start)
        pieces.append((doc, start, length, sequence, window - space))
        start, space = start + length, space - length
        if start == len(docs[doc]):
            doc = None
        if not space:
            yield from pieces
            sequence, space, pieces = sequence + 1, window, []
    # The last window: one sequence for each power of two in its length.
    left = window - space
    for power in (1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1):
        offset = 0
        while offset < power:
            d, s, n, _, _ = pieces.pop(0)
            part = min(n, power - offset)
            yield d, s, part, sequence, offset
            offset += part
            if part < n:
                pieces.insert(0, (d, s + part, n - part, 0, 0))
        sequence += 1


def _shards(batches: Iterator[pa.RecordBatch], size: int = SHARD_DOCUMENTS, most: int = SHARD_BYTES) -> Iterator[pa.Table]:
    """Rows in their order, cut into tables of ``size`` rows, or fewer where they hold more than ``most`` bytes.

    What is left at the end is cut evenly. A row of more than ``most`` bytes is a table of its own.
    """
    held, rows, held_bytes = [], 0, 0
    for batch in batches:
        sizes = pc.binary_length(batch.column("ids")).to_numpy(zero_copy_only=False)
        at = 0
        for end in range(1, batch.num_rows + 1):
            held_bytes += int(sizes[end - 1])
            full = held_bytes > most
            if not full and rows + end - at < 2 * size:
                continue
            table = pa.Table.from_batches([*held, batch.slice(at, end - at)])
            # By bytes, all but the newest row fit; by rows, the first half is complete.
            cut = max(1, table.num_rows - 1) if full else size
            for start in range(0, cut, size):
                yield table.slice(start, min(size, cut - start))
            rest = table.slice(cut)
            held, rows, held_bytes, at = rest.to_batches(), rest.num_rows, sum(pc.binary_length(rest["ids"]).to_pylist()), end
        held.append(batch.slice(at))
        rows += batch.num_rows - at
    if rows:
        table, parts = pa.Table.from_batches(held), -(-rows // size)
        for i in range(parts):
            yield table.slice(rows * i // parts, rows * (i + 1) // parts - rows * i // parts)


def _packed(kind: str, corpus: Corpus):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = TaskContext.get().partitionId() << 32
        for shard in _shards(batches):
            docs = [np.frombuffer(b, kind) for b in shard.column("ids").to_pylist()]
            d, start, length, sequence, offset = map(np.array, zip(*fill_windows(docs, corpus), strict=True))
            ids = pa.array([docs[i][s:s + n].astype("<u4").tobytes() for i, s, n in zip(d, start, length, strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays([shard.column("doc_id").combine_chunks().take(pa.array(d)), *map(pa.array, (start, length)), ids, pa.array(np.array([len(t) for t in docs])[d]), pa.array(sequences + sequence), pa.array(offset)],
                                             ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            sequences += int(sequence.max()) + 1
    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start``, ``length``, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers; each document ends with the id 1, so a null or empty text is that
    id alone. Within a sequence the pieces follow each other without gaps.
    Repeated rows are packed as often as they occur. The tokenizer is a JSON
    file of the ``tokenizers`` library that drops white space, by default the
    word tokenizer in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    terms = max(END_ID, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    kind = "<u2" if terms <= 1 << 16 else "<u4"
    tokens = docs.select("doc_id", "text").mapInArrow(_tokenized(definition, kind), "doc_id bigint, ids binary")
    tokens = stored(tokens.withColumn("row", F.monotonically_increasing_id()), "token-ids")
    corpus = survey(tokens, kind, terms)
    return by_content(tokens, kind, corpus).mapInArrow(_packed(kind, corpus), "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")
