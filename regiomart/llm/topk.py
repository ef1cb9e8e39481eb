"""Exact top-k search by inner product: histograms of all scores narrow down each query's k-th value.

All vectors are scored against a block of queries at a time. Each pass counts
scores in equal bins per query; the bin that holds the k-th highest score
becomes the range of the next pass, until a bin is a single value. A last pass
returns the scores from that value up, and of the ties the smallest ids.
Nothing but counts and results is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.llm.storage import stored, stored_parts

QUERY_BLOCK = 4096  # queries that are broadcast and scored at once
BINS = 512
ROWS_AT_ONCE = 512


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, as doubles: they and their products stay exact up to 2**53."""
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _scored(block, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores (a column per query) of some vectors at a time; a query's own row scores minus infinity."""
    ids, queries = block
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            own = part.column(0).to_numpy(zero_copy_only=False)
            scores = _matrix(part.column(1), queries.shape[1]) @ queries.T
            place = np.minimum(np.searchsorted(ids, own), len(ids) - 1)
            same = np.flatnonzero(ids[place] == own)
            scores[same, place[same]] = -np.inf
            yield own, scores


def _counter(block, low: np.ndarray, width: int, missing: np.ndarray) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = block.value
        n = len(shared[0])
        counts = np.zeros(n * (BINS + 2), np.int64)
        offset = np.arange(n) * (BINS + 2)
        for _, scores in _scored(shared, batches):
            bins = np.clip(np.floor((scores - low) / width), -1, BINS).astype(np.int64) + 1 + offset
            counts += np.bincount(bins.ravel(), minlength=len(counts))
        # Below the bin where this partition alone has enough, nothing can matter.
        down = counts.reshape(n, -1)[:, BINS:0:-1]
        query, back = np.nonzero((down > 0) & (down.cumsum(1) - down < missing[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(BINS - 1 - back), pa.array(down[query, back]), pa.array(missing[query])], ["query", "bin", "n", "missing"])
    return count


def _finder(block, least: np.ndarray, ties: np.ndarray) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = block.value
        for own, scores in _scored(shared, batches):
            row, query = np.nonzero((scores >= least) & np.isfinite(scores))
            score, vec = scores[row, query], own[row]
            order = np.lexsort((vec, -score, query))
            query, score, vec = query[order], score[order], vec[order]
            # Ties at the k-th value follow the higher scores: as many as are missing are enough.
            tied = score == least[query]
            rank = np.cumsum(tied) - 1
            start = np.concatenate([[0], np.cumsum(np.bincount(query[tied], minlength=len(least)))])[:-1]
            keep = ~tied | (rank - start[query] < ties[query])
            yield pa.RecordBatch.from_arrays([pa.array(shared[0][query[keep]]), pa.array(vec[keep]), pa.array(score[keep].astype(np.int64))], ["query_id", "vec_id", "score"])
    return find


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, largest: float, k: int) -> DataFrame:
    """The rows of one block of queries that may rank among the first k."""
    block = vectors.sparkSession.sparkContext.broadcast((ids, queries))
    n = len(ids)
    bound = np.ceil(np.linalg.norm(queries, axis=1) * largest) + 1
    low, width, missing = -bound, 1, np.full(n, k)
    while width * BINS < 2 * bound.max():
        width *= BINS
    while True:
        counts = (vectors.mapInArrow(_counter(block, low, width, missing), "query bigint, bin bigint, n bigint, missing bigint")
                  .groupBy("query", "bin").agg(F.sum("n").alias("n"), F.first("missing").alias("missing")))
        above = F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))) - F.col("n")
        # One row per query: the bin with its k-th score, or the lowest if there are fewer.
        kth = (counts.withColumn("above", above).where("above < missing")
               .groupBy("query").agg(F.min(F.struct("bin", "above")).alias("kth")).select("query", "kth.*").toPandas())
        q = kth["query"].to_numpy(np.int64)
        low[q] += kth["bin"].to_numpy(np.int64) * width
        missing[q] -= kth["above"].to_numpy(np.int64)
        if width == 1:
            return vectors.mapInArrow(_finder(block, low, missing), "query_id bigint, vec_id bigint, score bigint")
        width //= BINS


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Each query's ``k`` highest scores: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``. Components become
    floor(scale * x); the score is their inner product, where a shorter vector
    counts as filled up with zeros. Rows with the query's own id are left out,
    ties go to the smaller vec_id, and with fewer than ``k`` others all are
    returned. Rows with a null id, a null vector, or null or non-finite
    components take no part. Rows that share a vec_id are candidates each; as a
    query, the least of their vectors counts.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("whole")
    usable = lambda rows: rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", sound)).select("vec_id", whole)
    vectors, queries = stored(usable(vectors), "vectors"), usable(queries)
    size = vectors.agg(F.max(F.sqrt(F.aggregate("whole", F.lit(0.0), lambda s, x: s + x * x))).alias("norm"), F.max(F.size("whole")).alias("width")).first()
    blocks = -(-queries.count() // QUERY_BLOCK)

    def found() -> Iterator[DataFrame]:
        yield vectors.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score bigint")
        for n in range(blocks if size.width else 0):
            part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).groupBy("vec_id").agg(F.min("whole").alias("whole")).orderBy("vec_id").toArrow()
            if part.num_rows:
                width = max(size.width, max(part.column(1).combine_chunks().value_lengths().to_pylist()))
                yield _search(vectors, part.column(0).to_numpy(), _matrix(part.column(1).combine_chunks(), width), size.norm, k)

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return stored_parts(found(), "best-scores").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
