"""Near duplicates by SimHash: fingerprints that differ in few bits, found with tables of pivot distances.

Every distinct fingerprint carries its Hamming distances to a set of reference
fingerprints, the pivots. Two fingerprints ``d`` bits apart can't differ by
more than ``d`` in any of these distances, so most pairs fall to a comparison
of small numbers, and only the rest are verified bit by bit.

Pairs are proposed where two of four 16-bit quarters agree, which holds for
any pair at most two bits apart. Where very many fingerprints share two
quarters, their members are linked through common neighbours one bit away
instead: that is exact as well, and grows with the members, not their pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.llm.components import components
from regiomart.llm.storage import stored

MAX_BITS = 2  # the quarters and the common neighbours both rest on this distance
PIVOTS = 12
CROWD = 64  # members of a bucket that are still compared pair by pair
HASH_SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """The SimHash of all ``words``-word shingles, repeats included; bits 0 to 63 as an unsigned number."""
    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    joined, ends = b" ".join(parts), np.cumsum([len(p) + 1 for p in parts])
    starts, n = [0, *ends[:-1].tolist()], max(1, len(parts) - words + 1)
    stops = (ends[-n:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, stops, strict=False)], np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(n, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(docs: DataFrame, words: int) -> DataFrame:
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", of("text").alias("print"))


def _distance(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of the distinct fingerprints ``print`` at most two bits apart."""
    pivots = np.random.default_rng(64).integers(-2**63, 2**63, PIVOTS).tolist()
    table = prints.select("print", *[_distance(F.col("print"), F.lit(p)).cast("tinyint").alias(f"to_{i}") for i, p in enumerate(pivots)])
    quarter = lambda i: F.shiftrightunsigned("print", 16 * i).bitwiseAND(F.lit(0xFFFF))
    # The key holds two quarters and, above them, which two they are.
    keys = [F.lit(n << 32) + quarter(i) * 65536 + quarter(j) for n, (i, j) in enumerate(combinations(range(4), 2))]
    members = table.withColumn("bucket", F.explode(F.array(*keys)))
    sizes = stored(members.groupBy("bucket").count().where("count > 1"), "fingerprint-buckets")
    shared = stored(members.join(sizes, "bucket"), "fingerprint-members")
    few = shared.where(F.col("count") <= CROWD)
    a, b = few.alias("a"), few.alias("b")
    near_pivots = [F.abs(F.col(f"a.to_{i}") - F.col(f"b.to_{i}")) <= MAX_BITS for i in range(PIVOTS)]
    pairs = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.print") < F.col("b.print")))
    for near in near_pivots:
        pairs = pairs.where(near)
    close = pairs.where(_distance(F.col("a.print"), F.col("b.print")) <= MAX_BITS).select(F.col("a.print").alias("a"), F.col("b.print").alias("b"))
    around = F.array(F.col("print"), *[F.col("print").bitwiseXOR(F.lit(1 << i if i < 63 else -2**63)) for i in range(64)])
    # At most 65 fingerprints lie within one bit of a common neighbour.
    crowds = (shared.where(F.col("count") > CROWD).select("print").distinct().select("print", F.explode(around).alias("middle"))
              .groupBy("middle").agg(F.collect_set("print").alias("near")).where(F.size("near") > 1)
              .select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b"))
    return close.unionByName(crowds).distinct()


def near_copies(docs: DataFrame, words: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Words are runs of anything but ASCII white space, with A to Z in lower
    case; a text of fewer than ``words`` words is one shingle, and one without
    words has the fingerprint zero. Documents link when their fingerprints
    differ in at most two bits. ``component_id`` is the smallest doc_id within
    reach, null only if no document there has an id. Repeated rows get a row each.
    """
    prints = stored(_fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    rooted = distinct.join(components(links(distinct)), F.col("print") == F.col("node"), "left").select("print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    ids = stored(rooted.join(named, "root").select("print", "component_id"), "fingerprint-components")
    return prints.join(ids, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
