"""Mining hard negatives: rows of another label that score almost as high as an anchor's own kind.

Anchors are taken in blocks and clustered by direction. No member of a cluster
can score higher with a candidate than the candidate's length times the cosine
of its angle to the cluster's centre, less the widest angle of a member. Each
cluster sorts the candidates by this bound once, a shard of them at a time, and
all its members walk the same list until the bound tells that nothing further
down can count. Scores with the other anchors of the block show from the start
how high that is. The first walk finds each anchor's positives, the second the
negatives that score within their margins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiomart.llm.storage import stored

ANCHOR_BLOCK = 4096  # anchors that are broadcast at once
CLUSTERS = 32
TURNS = 10
SHARD = 32_768  # candidates that are sorted at once
STEP = 1024  # candidates that are scored at once
SLACK = 1e-6  # more than the rounding of bounds, relative to the lengths


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(_lengths(vectors), 1e-300)[:, None]


@dataclass
class Anchors:
    """One block of anchors, its clusters, and what the first walk has found."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        directions = _directions(self.vectors)
        centres = directions[np.random.default_rng(1).permutation(len(directions))[:CLUSTERS]]
        for _ in range(TURNS):
            self.cluster = np.argmax(directions @ centres.T, 1)
            for c in np.unique(self.cluster):
                centres[c] = _directions(directions[self.cluster == c].sum(0, keepdims=True))[0]
        self.centres = centres
        self.widest = np.zeros(len(centres))
        np.maximum.at(self.widest, self.cluster, np.arccos(np.clip(np.einsum("ij,ij->i", directions, centres[self.cluster]), -1, 1)))

    def bounds(self, cluster: int, candidates: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The most that any member's direction can score with each candidate."""
        angle = np.arccos(np.clip(candidates @ self.centres[cluster] / np.maximum(lengths, 1e-300), -1, 1))
        return lengths * (np.cos(np.maximum(0, angle - self.widest[cluster])) + SLACK)


@dataclass
class Wanted:
    """The ``k`` best scores that each anchor still looks for: of which kind, how high at most, and how high at least.

    ``most`` and ``least`` have a row per anchor and a column per search. The
    conditions are on whole numbers, 100 times the score.
    """

    same_label: bool
    k: int
    most: np.ndarray
    least: np.ndarray

    def raised(self, least: np.ndarray, scores: np.ndarray, fits: np.ndarray, rows: slice | np.ndarray = slice(None)) -> np.ndarray:
        """The lower limits after seeing some scores (a row per anchor): what is below the ``k``-th best can't count."""
        least = least.copy()
        if scores.shape[1] >= self.k:
            for search in range(least.shape[1]):
                here = np.where(fits & (100 * scores <= self.most[rows, search, None]), scores, -np.inf)
                kth = np.partition(here, -self.k, axis=1)[:, -self.k]
                least[:, search] = np.maximum(least[:, search], 100 * kth)
        return least


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held = []
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD):
            held.append(batch.slice(at, SHARD))
            if sum(b.num_rows for b in held) >= SHARD:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def _matrix(lists: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers as doubles, which keep them and their products exact up to 2**53; short rows end in zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lists.value_lengths().to_numpy(zero_copy_only=False)[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _walk(shared):
    """Each anchor's best scores within a shard, for every search: ``anchor``, ``search``, ``vec_id``, ``score``."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, wanted = shared.value
        lengths = _lengths(anchors.vectors)
        for shard in _shards(batches):
            ids, labels, vectors = shard["vec_id"].to_numpy(), shard["label"].to_numpy(), _matrix(shard["whole"], anchors.vectors.shape[1])
            sizes = _lengths(vectors)
            found = []
            for cluster in np.unique(anchors.cluster):
                bounds = anchors.bounds(cluster, vectors, sizes)
                order = np.argsort(-bounds, kind="stable")
                members = np.flatnonzero(anchors.cluster == cluster)
                least = wanted.least[members]
                for at in range(0, len(order), STEP):
                    # A member leaves the list for good once the bound is below all it looks for.
                    on = (100 * lengths[members] * bounds[order[at]] >= least.min(1))
                    members, least = members[on], least[on]
                    if not len(members):
                        break
                    part = order[at:at + STEP]
                    scores = anchors.vectors[members] @ vectors[part].T
                    fits = ((labels[part] == anchors.labels[members, None]) == wanted.same_label) & (ids[part] != anchors.ids[members, None])
                    least = wanted.raised(least, scores, fits, members)
                    for search in range(least.shape[1]):
                        member, place = np.nonzero(fits & (100 * scores <= wanted.most[members, search, None]) & (100 * scores >= least[:, search, None]))
                        found.append((members[member], np.full(len(member), search), ids[part[place]], scores[member, place]))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0)] * 4
            # Of what each step let through, the first k of the shard are enough.
            anchor, search, vec, score = columns
            order = np.lexsort((vec, -score, search, anchor))
            anchor, search, vec, score = (c[order].astype(np.int64) for c in columns)
            first = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(search, prepend=-1) != 0))
            kept = np.arange(len(anchor)) - np.repeat(first, np.diff(first, append=len(anchor))) < wanted.k
            yield pa.RecordBatch.from_arrays([pa.array(c[kept]) for c in (anchor, search, vec, score)], ["anchor", "search", "vec_id", "score"])
    return walk


def _best(vectors: DataFrame, anchors: Anchors, wanted: Wanted) -> DataFrame:
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, wanted))
    rank = F.row_number().over(Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "vec_id"))
    return vectors.mapInArrow(_walk(shared), "anchor bigint, search bigint, vec_id bigint, score bigint").withColumn("rank", rank).where(F.col("rank") <= wanted.k)


def _mine(vectors: DataFrame, anchors: Anchors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    n = len(anchors.ids)
    scores = anchors.vectors @ anchors.vectors.T
    same, other = anchors.labels == anchors.labels[:, None], anchors.ids != anchors.ids[:, None]
    wanted = Wanted(True, positives, np.full((n, 1), np.inf), np.full((n, 1), -np.inf))
    wanted.least = wanted.raised(wanted.least, scores, same & other)
    near = _best(vectors, anchors, wanted).toPandas()
    # At most ``positives`` rows for each anchor of the block: their scores set the margins of the second walk.
    ids, score = np.zeros((n, positives), np.int64), np.full((n, positives), np.nan)
    at = near["anchor"].to_numpy(np.int64), near["rank"].to_numpy(np.int64) - 1
    ids[at], score[at] = near["vec_id"], near["score"]
    wanted = Wanted(False, negatives, np.where(np.isnan(score), -np.inf, high * score), np.where(np.isnan(score), np.inf, low * score))
    wanted.least = wanted.raised(wanted.least, scores, ~same)
    spark = vectors.sparkSession
    anchor, place = np.nonzero(~np.isnan(score))
    links = spark.createDataFrame(pa.table([anchor, place, anchors.ids[anchor], ids[anchor, place], score[anchor, place].astype(np.int64)],
                                           ["anchor", "search", "anchor_id", "positive_id", "positive_score"]))
    return _best(vectors, anchors, wanted).join(links, ["anchor", "search"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the first ``negatives`` rows of other labels that score within a margin.

    Both tables have ``vec_id``, ``label`` and ``embedding``. Components become
    floor(scale * x); a score is the inner product with the anchor, where a
    shorter vector counts as filled up with zeros. Higher scores come first,
    ties by smaller vec_id. An anchor's positives are its first ``positives``
    other rows of its label. Their negatives score at least ``low`` and at most
    ``high`` percent of what the positive scores. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``; fewer rows where there are fewer, none for a positive
    that scores below zero.

    Rows with a null id, label or vector, or null or non-finite components take
    no part. Of anchors that share an id the first counts, by label and vector;
    repeated rows are candidates as often as they occur, except to an anchor
    with their id.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("whole")
    usable = lambda rows: rows.where("vec_id is not null and label is not null and embedding is not null").where(F.forall("embedding", sound)).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), whole)
    spark = vectors.sparkSession
    vectors = stored(usable(vectors), "candidates")
    firsts = stored(usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "whole")).alias("first")).select("vec_id", "first.*"), "anchors")
    width = max(t.agg(F.max(F.size("whole"))).first()[0] or 0 for t in (vectors, firsts))
    blocks = -(-firsts.count() // ANCHOR_BLOCK)
    found = []
    for n in range(blocks):
        block = firsts.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == n).orderBy("vec_id").toArrow()
        if block.num_rows:
            part = Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(), _matrix(block["whole"], width))
            found += stored(_mine(vectors, part, positives, negatives, low, high), "hard-negatives").inputFiles()
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return spark.read.schema(columns).parquet(*found) if found else spark.createDataFrame([], columns)
