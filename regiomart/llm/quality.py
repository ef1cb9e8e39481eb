"""Quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features turn a vector of text statistics into one whose inner
products approximate a Gaussian kernel. Each partition sums its part of the
normal equations, Spark adds them up, and only the finished sums reach the
driver, which solves for the ridge scores. Isotonic regression on rows that
took no part in the fit maps scores to probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiomart.llm.labelled import labelled_texts, one_each
from regiomart.llm.storage import stored

FEATURES = 256
RIDGE = 1.0
TRAINING_ROWS = 30_000
CALIBRATION_FOLD = 1
COUNTED = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b".,;:", b"!?", b"#$%&*@^~+=", b"|<>{}[]\\/_", b"\n", b"'\"()-", bytes(range(128, 256))]


def statistics(text: str | None) -> list[float]:
    """What a text looks like, whatever its length and language: shares of character kinds, words and lines."""
    raw = (text or "").encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = len(raw) or 1
    shares = [float(counts[np.frombuffer(kind, np.uint8)].sum()) / size for kind in COUNTED]
    words = (text or "").split()
    n = len(words) or 1
    lines = Counter((text or "").split("\n"))
    capital = shares[0] / (shares[0] + shares[1] + 1e-9)
    return [np.log1p(size), *[np.sqrt(s) for s in shares], capital, np.log1p(sum(map(len, words)) / n), len(set(words)) / n ** 0.8,
            np.log1p(max(map(len, words), default=0)), len(lines) / max(1, lines.total())]


def _matrix(texts: pd.Series) -> np.ndarray:
    return np.array([statistics(t) for t in texts]).reshape(len(texts), -1)


@dataclass
class QualityModel:
    """Everything a score needs: scaling, random features, ridge weights and the calibration curve."""

    mean: np.ndarray
    deviation: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None
    curve: tuple[np.ndarray, np.ndarray] | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        scaled = np.clip((stats - self.mean) / self.deviation, -8, 8)
        return np.hstack([np.sqrt(2 / len(self.phases)) * np.cos(scaled @ self.directions + self.phases), np.ones((len(stats), 1))])

    def scores(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def probabilities(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.scores(stats), *self.curve)


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that fits the labels best: neighbours in the wrong order are pooled.

    Each pool is a flat stretch from its lowest to its highest score, tilted a
    little so that scores keep their order.
    """
    order = np.argsort(scores, kind="stable")
    pools: list[tuple[float, float, float, int]] = []  # lowest and highest score, sum of labels, rows
    for s, y in zip(scores[order], labels[order], strict=True):
        pools.append((s, s, y, 1))
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            low, high = pools[-2:]
            pools[-2:] = [(low[0], high[1], low[2] + high[2], low[3] + high[3])]
    first, last, y, n = np.array(pools).T
    share = (y + 0.5 * y.sum() / n.sum()) / (n + 0.5)
    return np.column_stack([first, last]).ravel(), np.maximum.accumulate(np.column_stack([share * 0.998, share * 0.998 + 0.001]).ravel())


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS, seed: int = 11) -> QualityModel | None:
    """A model from at most ``most`` labelled rows, or None without any."""
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_matrix(texts)))

    known = labelled_texts(docs, labels, "quality", most).select("doc_id", "label", "fold", described("text").alias("stats"))
    rows = stored(one_each(known, "stats"), "quality-statistics")
    width = len(statistics(""))
    moments = rows.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop) for i in range(width)]).first()
    if moments[0] is None:
        return None
    random = np.random.default_rng(seed)
    mean, deviation = np.array(moments, float).reshape(2, -1)
    model = QualityModel(mean, np.maximum(deviation, 1e-3), random.normal(0, 1 / np.sqrt(width), (width, FEATURES)), random.uniform(0, 2 * np.pi, FEATURES))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for b in batches:
            x = model.features(np.array(b.column(1).to_pylist()))
            total += x.T @ np.column_stack([x, b.column(0).to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "part"])

    fit = rows.where(F.col("fold") != CALIBRATION_FOLD).select("label", "stats")
    sums = fit.mapInArrow(equations, "cell bigint, part double").groupBy("cell").agg(F.sum("part").alias("part")).toPandas()
    total = np.zeros((FEATURES + 1) * (FEATURES + 2))
    total[sums["cell"]] = sums["part"]
    total = total.reshape(FEATURES + 1, -1)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * np.eye(FEATURES + 1), total[:, -1])
    rest = rows.where(F.col("fold") == CALIBRATION_FOLD).select("label", "stats").toPandas()
    if rest.empty:
        model.curve = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    else:
        model.curve = isotonic(model.scores(np.array(rest["stats"].tolist())), rest["label"].to_numpy(float))
    return model


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability, 0 to 1, that a text is good; null and empty texts get one too. Without a model it is 0.5."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(_matrix(texts)))

    return F.lit(0.5) if model is None else score(text)
