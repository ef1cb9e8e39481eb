"""Mining collocations: phrases whose words stand together far more often than chance has it.

All phrases are counted through suffix subtrees. The words that follow each
other from some place in a text on, five at most, are a suffix; every phrase
there is a beginning of it. Suffixes that begin alike are dealt to one group.
A beginning with more suffixes than fit in memory is lengthened word by word
until each longer one fits, and small ones share a group. Each group then
builds its subtree by itself, one word deeper at a time, and reads how often a
phrase occurs from the totals of the leaves below it.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.llm.storage import stored

DEPTH = 5
LEAST = 100
FIRST = 2000
GROUP_SUFFIXES = 400_000
ROWS_AT_ONCE = 1000
PORTION = 1 << 20  # bytes of text that are split into words at once
KNOWN_WORDS = 200_000  # that a task remembers at a time
CODED_WORDS = 65_000  # the most frequent, which are nearly all words of a text
PAGE_SLOTS = 1024
PAGE_BITS = 32_768  # bits that bitmap_construct_agg packs into one value
HASH_SEED = 42  # that of Spark's xxhash64
MIX = np.uint64(0x9E3779B97F4A7C15)

#: A to Z in lower case, a line feed for everything that ends a piece, a space for a tab.
LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def _portions(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The words of some texts at a time, with a line feed where a piece ends and empty words between spaces."""
    held, size = [], 0
    for text in texts:
        text, at = (text or b"").translate(LETTERS), 0
        while at < len(text):
            # A text is only cut where a piece ends.
            end = len(text)
            if end - at > PORTION:
                end = text.rfind(b"\n", at, at + PORTION) + 1 or text.find(b"\n", at + PORTION) + 1 or end
            held.append(text[at:end])
            size, at = size + end - at, end
            if size >= PORTION:
                yield b"\n".join(held).replace(b"\n", b" \n ").split(b" ")
                held, size = [], 0
    if held:
        yield b"\n".join(held).replace(b"\n", b" \n ").split(b" ")


def _by_language(whole: pa.RecordBatch) -> Iterator[tuple[str, list[bytes | None]]]:
    for at in range(0, whole.num_rows, ROWS_AT_ONCE):
        batch = whole.slice(at, ROWS_AT_ONCE)
        langs = batch.column(0)
        for lang in pc.unique(langs).to_pylist():
            yield lang, batch.column(1).filter(pc.equal(langs, lang)).cast(pa.binary()).to_pylist()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}

    def counted():
        for lang, words in counts.items():
            for mark in (b"", b"\n"):
                words.pop(mark, None)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string()), pa.array(list(words.values()), pa.int64())], ["lang", "phrase", "n"])
        counts.clear()

    for batch in batches:
        for lang, texts in _by_language(batch):
            for words in _portions(texts):
                counts.setdefault(lang, Counter()).update(words)
                if sum(map(len, counts.values())) > KNOWN_WORDS:
                    yield from counted()
    yield from counted()


class Vocabulary(dict):
    """Numbers the words of a language as they come up: -1 stands for nothing, 0 for a break.

    A word that is too rare for any phrase is a break as well. ``codes`` gives
    the words that have a short code, ``coded`` the code of each number or 0.
    """

    def __init__(self, lang: str, common: np.ndarray, codes: dict[bytes, int]):
        super().__init__({b"": -1, b"\n": 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), HASH_SEED)
        self.common, self.words, self.hashes = common, [b""], array("Q", [0])
        self.codes, self.coded = codes, array("I", [0])

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed)
        at = code & (8 * len(self.common) - 1)
        number = 0
        if self.common[at >> 3] >> (at & 7) & 1:
            number = len(self.words)
            self.words.append(word)
            self.hashes.append(code)
            self.coded.append(self.codes.get(word, 0))
        self[word] = number
        return number


@dataclass
class Groups:
    """What tells the group of a suffix, and how suffixes are written.

    The hash of a suffix's beginning gives a slot. ``full`` holds, for
    beginnings of one word, of two and so on, the slots with more suffixes than
    fit in a group; their beginnings are a word longer. ``group_of_slot`` packs
    the slots into groups. ``spelled`` are the most frequent words: each is
    written as its place in this list, any other word is spelled out once for
    every group that some text's suffixes go to.
    """

    common: np.ndarray
    full: list[np.ndarray]
    group_of_slot: np.ndarray
    spelled: list[bytes]

    def beginnings(self, columns: list[np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For suffixes given as columns of word numbers: the slot, and the number of words that decide it."""
        code, words = hashes[columns[0]], np.ones(len(columns[0]), np.int64)
        last = np.uint64(len(self.group_of_slot) - 1)
        for depth, full in enumerate(self.full, 1):
            more = np.flatnonzero(full[code & last] & (words == depth))
            code[more] = (code[more] ^ code[more] >> np.uint64(29)) * MIX + hashes[columns[depth][more]]
            code[more] ^= code[more] >> np.uint64(32)
            words[more] += 1
        return (code & last).astype(np.int64), words


def _suffixes(groups: Groups, depth: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Vocabulary, list[np.ndarray]]]:
    """Columns of word numbers for the suffixes of two words and more in some texts at a time, with the vocabulary."""
    known: dict[str, Vocabulary] = {}
    codes = {word: code for code, word in enumerate(groups.spelled, 1)}
    for batch in batches:
        for lang, texts in _by_language(batch):
            for words in _portions(texts):
                if sum(map(len, known.values())) > KNOWN_WORDS:
                    known.clear()
                if lang not in known:
                    known[lang] = Vocabulary(lang, groups.common, codes)
                numbers = np.fromiter(map(known[lang].__getitem__, words), np.int64, len(words))
                numbers = np.append(numbers[numbers >= 0], np.zeros(depth, np.int64))
                start = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
                columns = [numbers[start]]
                for step in range(1, depth):
                    columns.append(np.where(columns[-1] > 0, numbers[start + step], 0))
                yield lang, known[lang], columns


def _count_slots(groups, depth: int):
    """How many suffixes fall into each slot whose beginnings are a word longer than the last of ``full``, a page of slots in a row."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = groups.value
        loads = np.zeros(len(shared.group_of_slot), np.int64)
        for _, vocabulary, columns in _suffixes(shared, depth, batches):
            slot, words = shared.beginnings(columns, np.array(vocabulary.hashes, np.uint64))
            loads += np.bincount(slot[words == len(shared.full) + 1], minlength=len(loads))
        pages = loads.reshape(-1, PAGE_SLOTS)
        used = np.flatnonzero(pages.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([pages[p].tobytes() for p in used], pa.binary())], ["page", "loads"])
    return count


def _add_pages(pages: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(p, np.int64) for p in pages["loads"].to_pylist())
    return pa.table({"page": pages["page"].slice(0, 1), "loads": pa.array([total.tobytes()], pa.binary())})


def _deal(groups, depth: int):
    """The suffixes of some texts in one row for each group they belong to.

    ``words`` holds ``depth`` 32-bit codes for each distinct suffix, 0 after its
    end; codes beyond those of frequent words count through ``others``.
    ``totals`` tells how many such suffixes there are, times 8, plus the number
    of words that decide the group.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = groups.value
        for lang, vocabulary, columns in _suffixes(shared, depth, batches):
            if not len(columns[0]):
                continue
            bits = len(vocabulary.words).bit_length()
            fit = 63 // bits  # word numbers in one key
            keys = [reduce(lambda key, column: key << bits | column, columns[at:at + fit]) for at in range(0, depth, fit)]
            slot, decisive = shared.beginnings(columns, np.array(vocabulary.hashes, np.uint64))
            group = shared.group_of_slot[slot]
            order = np.lexsort([*keys[::-1], group])
            new = np.zeros(len(order), bool)
            new[0] = True
            for key in keys:
                new[1:] |= np.diff(key[order]) != 0
            first = np.flatnonzero(new)
            totals = np.diff(first, append=len(order)) * 8 + decisive[order[first]]
            numbers, group = np.stack([c[order[first]] for c in columns], 1), group[order[first]]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            ends = np.append(starts, len(group))
            # Words without a code are numbered within their row.
            codes = np.array(vocabulary.coded, np.uint32)[numbers]
            at, word = np.nonzero((codes == 0) & (numbers > 0))
            row = np.searchsorted(starts, at, "right") - 1
            other, place = np.unique(row << 32 | numbers[at, word], return_inverse=True)
            begins = np.searchsorted(other >> 32, np.arange(len(starts) + 1))
            codes[at, word] = len(shared.spelled) + 1 + place - begins[row]
            others = pa.array([vocabulary.words[i] for i in (other & 0xFFFFFFFF).tolist()], pa.binary())
            blob = lambda values, width: pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((ends * width).astype(np.int32)), pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(group[starts]), pa.array([lang] * len(starts), pa.string()), blob(np.ascontiguousarray(codes), 4 * depth), blob(totals.astype(np.uint32), 4),
                 pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), others)], ["group", "lang", "words", "totals", "others"])
    return deal


def _subtree(groups, depth: int, least: int):
    """Phrases of two words and more in one group, with the totals of their leaves.

    Where a group holds only part of a beginning's suffixes, the totals of the
    phrases above the decisive word are partial and are returned however small.
    """
    def build(group: pa.Table) -> pa.Table:
        spelled = groups.value.spelled
        group = group.combine_chunks()
        totals = np.frombuffer(b"".join(group["totals"].to_pylist()), np.uint32).astype(np.int64)
        totals, decisive = totals >> 3, totals & 7
        words = np.frombuffer(b"".join(group["words"].to_pylist()), np.uint32).reshape(-1, depth).astype(np.int64)
        row = np.repeat(np.arange(len(group)), pc.binary_length(group["totals"]).to_numpy() // 4)
        # Words that were spelled out get codes for the whole group.
        lists = group["others"].to_pylist()
        codes: dict[bytes, int] = {}
        others = np.array([codes.setdefault(w, len(spelled) + 1 + len(codes)) for part in lists for w in part], np.int64)
        begins = np.cumsum([0, *map(len, lists)])
        at, word = np.nonzero(words > len(spelled))
        words[at, word] = others[begins[row[at]] + words[at, word] - len(spelled) - 1] if len(at) else 0
        more = list(codes)
        spell = lambda code: spelled[code - 1] if code <= len(spelled) else more[code - len(spelled) - 1]
        langs = group["lang"].combine_chunks().dictionary_encode()
        names, lang = langs.dictionary.to_pylist(), langs.indices.to_numpy()[row]
        node, leaf = lang.astype(np.int64), np.arange(len(words))
        found = []
        for level in range(depth):
            deeper = words[leaf, level] > 0
            leaf, node = leaf[deeper], node[deeper]
            _, first, node = np.unique(node << 32 | words[leaf, level], return_index=True, return_inverse=True)
            total = np.bincount(node, totals[leaf], len(first)).astype(np.int64)
            kept = (total >= least) | (decisive[leaf[first]] > level + 1)
            if level:
                found += [(names[lang[i]], b" ".join(map(spell, words[i, :level + 1].tolist())), n) for i, n in zip(leaf[first[kept]], total[kept].tolist(), strict=True)]
            # Whatever follows a rare phrase is as rare.
            leaf, node = leaf[kept[node]], node[kept[node]]
        columns = list(zip(*found, strict=True)) or [(), (), ()]
        return pa.table([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()), pa.array(columns[2], pa.int64())], ["lang", "phrase", "n"])
    return build


def _bitmap(words: DataFrame) -> np.ndarray:
    """A bit for the hash of each word, 16 bits for every word; the few others that share one only cost time."""
    size = max(PAGE_BITS, min(1 << 29, 1 << (16 * words.count()).bit_length()))
    slot = F.pmod(F.xxhash64("lang", "phrase"), F.lit(size))
    pages = words.groupBy(F.floor(slot / PAGE_BITS).alias("page")).agg(F.bitmap_construct_agg(F.pmod(slot, F.lit(PAGE_BITS))).alias("bits")).toArrow()
    bitmap = np.zeros((size // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, bits in zip(pages["page"].to_pylist(), pages["bits"].to_pylist(), strict=True):
        bitmap[page] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _pack(loads: np.ndarray, most: int) -> np.ndarray:
    """Group numbers of slots, so that the slots of a group hold ``most`` suffixes together, or are one slot."""
    groups, group, held = np.zeros(len(loads), np.int32), 0, 0
    for slot, load in enumerate(loads.tolist()):
        if held and held + load > most:
            group, held = group + 1, 0
        groups[slot], held = group, held + load
    return groups


def count_phrases(docs: DataFrame, depth: int = DEPTH, least: int = LEAST, group_suffixes: int = GROUP_SUFFIXES) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``depth`` words that occurs ``least`` times in its language, and each language's number of words.

    The tables have the columns ``lang``, ``phrase``, ``n`` and ``lang``, ``n``.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = stored(texts.mapInArrow(_count_words, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n")), "word-counts")
    words = every.where(F.col("n") >= least)
    spelled = [r.phrase.encode() for r in words.groupBy("phrase").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "phrase").limit(CODED_WORDS).select("phrase").collect()]
    slots = max(PAGE_SLOTS, 1 << (16 * (words.agg(F.sum("n")).first()[0] or 0) // group_suffixes).bit_length())
    send = docs.sparkSession.sparkContext.broadcast
    groups = Groups(_bitmap(words), [], np.zeros(slots, np.int32), spelled)
    loads, now = np.zeros(slots, np.int64), np.zeros(slots, np.int64)
    for slot, n in words.groupBy(F.pmod(F.xxhash64("lang", "phrase"), F.lit(slots))).agg(F.sum("n")).collect():
        now[slot] = n
    while (now > group_suffixes).any() and len(groups.full) < depth - 1:
        # The beginnings in slots that are too full become a word longer and are counted again.
        loads += np.where(now > group_suffixes, 0, now)
        groups.full.append(now > group_suffixes)
        pages = texts.mapInArrow(_count_slots(send(groups), depth), "page bigint, loads binary").groupBy("page").applyInArrow(_add_pages, "page bigint, loads binary").toArrow()
        now = np.zeros((slots // PAGE_SLOTS, PAGE_SLOTS), np.int64)
        for page, counts in zip(pages["page"].to_pylist(), pages["loads"].to_pylist(), strict=True):
            now[page] = np.frombuffer(counts, np.int64)
        now = now.ravel()
    groups.group_of_slot = _pack(loads + now, group_suffixes)
    shared = send(groups)
    suffixes = texts.mapInArrow(_deal(shared, depth), "group int, lang string, words binary, totals binary, others array<binary>")
    phrases = (suffixes.groupBy("group").applyInArrow(_subtree(shared, depth, least), "lang string, phrase string, n bigint")
               .groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return stored(words.unionByName(phrases), "phrase-counts"), every.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, depth: int = DEPTH, least: int = LEAST, first: int = FIRST, group_suffixes: int = GROUP_SUFFIXES) -> DataFrame:
    """Each language's ``first`` phrases by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts (``text``, ``lang``) are split into pieces at ``. , ; : ! ?`` and line
    ends and into words at spaces and tabs, with A to Z in lower case. ``a``
    counts a phrase of two to ``depth`` words within pieces and is at least
    ``least``. Cut in two, its parts occur ``l`` and ``r`` times; with ``n``
    words in the language, the score is floor(1000 a n / (l r)) for the cut where
    that is smallest, the first among equals. Phrases that only occur inside one
    longer phrase are left out. Ties in the ranking go to the more frequent, then
    to the first in byte order. Repeated rows count as often as they occur; a
    null language is ``und``, a null text is empty, and tables without a
    phrase that is frequent enough give no rows.
    """
    counts, words = count_phrases(docs, depth, least, group_suffixes)
    length = F.size(F.split("phrase", " "))
    candidates = counts.withColumn("length", length).where("length > 1").withColumnRenamed("n", "a")
    part = lambda k: F.expr(f"substring_index(phrase, ' ', {k})")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumn("left", part("k")).withColumn("right", part("k - length"))
    named = lambda side, n: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(n))
    exact = lambda c: F.col(c).cast("decimal(18,0)")
    scored = (cuts.join(named("left", "l"), ["lang", "left"]).join(named("right", "r"), ["lang", "right"]).join(words, "lang")
              .withColumn("top", exact("a") * exact("n")).withColumn("bottom", exact("l") * exact("r"))
              .withColumn("score", F.expr("cast(top * 1000 as decimal(38,0)) div bottom")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase inside a longer one that is as frequent is also inside one that is a single word longer.
    inner = (candidates.where("length > 2").select("lang", "a", F.explode(F.array(part("length - 1"), part("1 - length"))).alias("phrase"))
             .groupBy("lang", "phrase").agg(F.max("a").alias("within")))
    free = lowest.join(inner, ["lang", "phrase"], "left").where("within is null or within < a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    return free.withColumn("rank", rank).where(F.col("rank") <= first).select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
