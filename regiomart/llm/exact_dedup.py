"""Exact deduplication by a compressed exchange of fingerprints.

Each task sorts the fingerprints of its texts, codes them with Golomb codes
and sends each range of fingerprints to a relay. A relay merges the lists of
many senders and passes each owner in its range one list, so that messages
stay long however many senders and owners there are. Owners answer with a
bitmap that marks the fingerprints seen more than once, which relays translate
for each sender. Only rows so marked are suspects: their texts, and no others,
are shuffled and grouped by their bytes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiomart.llm import golomb
from regiomart.llm.membership import bit_is_set, mark_members
from regiomart.llm.storage import stored

OWNER_DOCUMENTS = 1_000_000  # fingerprints that one owner, or one relay, compares
RANGES = 64  # parts of a sender's list
SENDER_DOCUMENTS = 1 << 17  # a task with more texts sends several lists
MESSAGE = "count int, bits int, code binary, repeated binary"
SENT = f"sender bigint, range int, {MESSAGE}, doc_ids array<bigint>, digests array<binary>, places array<int>"


def _fold(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.fill_null(text, ""))


def _folded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        yield pa.RecordBatch.from_arrays([b.column(0), _fold(b.column(1))], ["doc_id", "folded"])


def _share(prints: np.ndarray, shares: int) -> np.ndarray:
    """Which of ``shares`` equal ranges each fingerprint lies in, by its upper half."""
    return ((prints >> np.uint64(32)) * np.uint64(shares)) >> np.uint64(32)


def _message(prints: np.ndarray, repeated: np.ndarray, shares: int) -> dict:
    """Ascending distinct fingerprints of one share, coded, and a bitmap of those known to occur more than once."""
    bits = max(1, int(math.log2(2 ** 64 / shares / len(prints))))
    return {"count": len(prints), "bits": bits, "code": golomb.encode(prints - _first(int(_share(prints[:1], shares)[0]), shares), bits),
            "repeated": np.packbits(repeated, bitorder="little").tobytes()}


def _first(share: int, shares: int) -> np.uint64:
    return np.uint64(-(-(share << 32) // shares) << 32)


def _flags(bitmap: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")[:count].astype(bool)


def _merged(messages: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Each message's numbers, all distinct ones in order, and which of these occur more than once."""
    lists = [golomb.decode(*x) for x in zip(messages["code"], messages["count"], messages["bits"], strict=True)]
    repeated = np.concatenate([_flags(*x) for x in zip(messages["repeated"], messages["count"], strict=True)])
    numbers, which, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    return lists, numbers, (counts > 1) | (np.bincount(which, repeated) > 0)


def _marks(lists: list[np.ndarray], numbers: np.ndarray, twice: np.ndarray) -> list[bytes]:
    """For each list a bitmap of its numbers that occur more than once."""
    return [np.packbits(twice[np.searchsorted(numbers, x)], bitorder="little").tobytes() for x in lists]


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, digests, lists = [], [], 0
    for b in batches:
        ids.append(b.column(0).to_numpy(zero_copy_only=False) if not b.column(0).null_count else np.array(b.column(0).to_pylist(), object))
        digests.append(b"".join(hashlib.sha256(t.as_buffer()).digest() for t in _fold(b.column(1)).cast(pa.large_binary())))
        if sum(map(len, ids)) >= SENDER_DOCUMENTS:
            yield _list(ids, digests, lists)
            ids, digests, lists = [], [], lists + 1
    if sum(map(len, ids)):
        yield _list(ids, digests, lists)


def _list(ids: list[np.ndarray], digests: list[bytes], number: int) -> pa.RecordBatch:
    """The messages of one list, a row per range, with the documents that they stand for."""
    ids, digests = np.concatenate(ids), np.frombuffer(b"".join(digests), "V32")
    prints = np.frombuffer(digests.tobytes(), ">u8")[::4].astype(np.uint64)
    order = np.argsort(prints, kind="stable")
    share = _share(prints[order], RANGES)
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(share)) + 1):
        own, places, counts = np.unique(prints[part], return_inverse=True, return_counts=True)
        rows.append({"sender": (TaskContext.get().partitionId() << 32) + number, "range": int(_share(own[:1], RANGES)[0]), **_message(own, counts > 1, RANGES),
                     "doc_ids": ids[part].tolist(), "digests": [d.tobytes() for d in digests[part]], "places": places.tolist()})
    return pa.RecordBatch.from_pylist(rows, SENT_ARROW)


SENT_ARROW = pa.schema([("sender", pa.int64()), ("range", pa.int32()), ("count", pa.int32()), ("bits", pa.int32()), ("code", pa.binary()), ("repeated", pa.binary()),
                        ("doc_ids", pa.list_(pa.int64())), ("digests", pa.list_(pa.binary())), ("places", pa.list_(pa.int32()))])


def _relay(owners: int):
    def relay(key: tuple, sent: pd.DataFrame) -> pd.DataFrame:
        """One list for each owner, merged from all senders of this relay."""
        _, numbers, twice = _merged(sent)
        prints = numbers + _first(int(key[0]), RANGES)
        owner = _share(prints, owners)
        cuts = np.flatnonzero(np.diff(owner)) + 1
        return pd.DataFrame([{"range": key[0], "relay": key[1], "owner": int(_share(p[:1], owners)[0]), **_message(p, t, owners)}
                             for p, t in zip(np.split(prints, cuts), np.split(twice, cuts), strict=True)])
    return relay


def _answer(lists: pd.DataFrame) -> pd.DataFrame:
    """An owner's reply to each relay: which of its fingerprints occur more than once anywhere."""
    return lists[["range", "relay", "owner", "count"]].assign(copies=_marks(*_merged(lists)))


def _deliver(sent: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
    """The owners' replies to a relay, translated for each of its senders."""
    lists, numbers, _ = _merged(sent)
    replies = replies.sort_values("owner")
    twice = np.concatenate([_flags(*x) for x in zip(replies["copies"], replies["count"], strict=True)])
    return sent[["sender", "range"]].assign(copies=_marks(lists, numbers, twice))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the folded text).

    Texts are equal when they are identical after lower-casing A to Z; null
    counts as empty. Of equal texts the row with the largest doc_id stays, a
    null one last, and exactly one if rows repeat. The digest is lower-case
    hexadecimal.
    """
    texts = docs.select("doc_id", "text")
    relays = max(1, -(-docs.count() // (OWNER_DOCUMENTS * RANGES)))  # for each range; there are as many owners
    sent = stored(texts.mapInArrow(_send, SENT), "fingerprints")
    messages = sent.select("sender", "range", F.pmod(F.xxhash64("sender"), F.lit(relays)).alias("relay"), "count", "bits", "code", "repeated")
    replies = (messages.groupBy("range", "relay").applyInPandas(_relay(relays * RANGES), f"range int, relay bigint, owner int, {MESSAGE}")
               .groupBy("owner").applyInPandas(_answer, "range int, relay bigint, owner int, count int, copies binary"))
    delivered = (messages.groupBy("range", "relay").cogroup(replies.groupBy("range", "relay"))
                 .applyInPandas(_deliver, "sender bigint, range int, copies binary"))
    members = F.arrays_zip("doc_ids", "digests", "places")
    rows = stored(sent.select("sender", "range", members.alias("members")).join(delivered, ["sender", "range"])
                  .select("sender", "range", "copies", F.posexplode("members").alias("place", "m"))
                  .select(F.col("m.doc_ids").alias("doc_id"), F.lower(F.hex("m.digests")).alias("text_sha256"), F.struct("sender", "range", "place").alias("row"),
                          bit_is_set(F.col("copies"), F.col("m.places")).alias("suspect")), "copy-suspects")
    suspects = rows.where("suspect")
    wanted = suspects.select(F.col("doc_id").alias("wanted_id"))
    fetched = (mark_members(texts, F.col("doc_id"), wanted, F.col("wanted_id"), "wanted").where("wanted").drop("wanted")
               .join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi"))
    # Grouping compares whole texts; copies within a partition merge before the shuffle.
    same = (fetched.mapInArrow(_folded, "doc_id bigint, folded string").groupBy("folded").agg(F.count(F.lit(1)).alias("group_size"))
            .select(F.sha2("folded", 256).alias("text_sha256"), "group_size"))
    first = suspects.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("first"))
    groups = stored(same.join(first, "text_sha256"), "copy-groups")
    found = suspects.join(groups, "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    alone = rows.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return alone.unionByName(found)
