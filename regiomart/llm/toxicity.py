"""Toxicity classifier: a small convolutional network over whole texts.

A word's embedding adds up from hashed tables, one for whole words and two for
their beginnings, so that inflected forms of a word are recognised and two
words are confused only if all their hashes meet. Filters of several
widths slide over the text and each keeps its highest response (max pooling);
a logistic layer turns these into a score. All labelled rows train it: in each
round every task goes through its share of them with a copy of the network, and
Spark averages the copies. Afterwards the decision threshold is set for each
language on labelled rows that took no part in training, and scores are bent so
that it lies at one half. A text's language comes from the text alone, by the
centroids that ``regiomart.llm.language`` learns, so each language it has met
is calibrated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from regiomart.llm.labelled import labelled_texts, one_each
from regiomart.llm.language import UNKNOWN, LanguageModel, fit_languages
from regiomart.llm.storage import stored
from regiomart.llm.words import PREFIXES, TABLE, WordRows

TABLES = len(PREFIXES)
SIZE = 12
WIDTHS = (1, 2, 3)
OFFSETS = np.cumsum([0, *WIDTHS])[:-1]
OVERLAP = max(WIDTHS) - 1
FILTERS = 6
SHARE_ROWS = 6_000  # that a copy of the network needs to learn on its own
SHARE_CHARACTERS = 50_000_000
ROUNDS = 2
SURPRISE = 2.5  # standard errors by which a word must favour toxic texts to start with a weight
BATCH = 32
LEARNT = 0.01  # error of a score below which its text changes nothing
BLOCK = 1 << 13  # words of a long text at a time
CELLS_AT_ONCE = 1 << 13  # in a batch that a task sends back: they hold 200 bytes each
CALIBRATION_FOLD = 1
PARAMETERS = ("tables", "filters", "bias", "output", "level")


@dataclass
class ToxicityModel:
    """Embeddings, filters, output layer and a threshold for each language (``pooled`` for texts of no other)."""

    tables: np.ndarray  # [TABLES, TABLE, SIZE]
    filters: np.ndarray  # [SIZE, sum of widths, FILTERS]
    bias: np.ndarray  # [widths, FILTERS]
    output: np.ndarray  # [widths * FILTERS]
    level: np.ndarray  # a single number
    languages: LanguageModel | None = None
    thresholds: dict[str, float] = field(default_factory=dict)
    pooled: float = 0.5

    def taps(self, rows: np.ndarray) -> np.ndarray:
        """What words, given by their table rows, add to each position of each filter."""
        return sum(self.tables[i, rows[:, i]] for i in range(TABLES)) @ self.filters.reshape(SIZE, -1)

    def pool(self, taps: np.ndarray) -> np.ndarray:
        """Highest response of each filter to words given by their taps."""
        return _pool(taps, self.bias)[0]

    def find(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Highest response of each filter to a text given by its words' table rows, and at which word."""
        best, at = _pool(self.taps(rows[:BLOCK + OVERLAP]), self.bias)
        for start in range(BLOCK, len(rows) - OVERLAP, BLOCK):
            part, where = _pool(self.taps(rows[start:start + BLOCK + OVERLAP]), self.bias)
            best, at = np.maximum(best, part), np.where(part > best, where + start, at)
        return best, at

    def answer(self, pooled: np.ndarray) -> float:
        """The network's score of a text, given the highest response of each filter."""
        return float(_logistic(pooled.ravel() @ self.output + self.level))


def _pool(taps: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest response of each filter over all positions, and where; texts are padded by empty words."""
    taps = (taps if len(taps) else np.zeros((1, taps.shape[1]), np.float32)).reshape(-1, sum(WIDTHS), FILTERS)
    best, at, first = np.empty((len(WIDTHS), FILTERS), np.float32), np.empty((len(WIDTHS), FILTERS), np.int64), 0
    for i, width in enumerate(WIDTHS):
        n = max(1, len(taps) - width + 1)
        total = np.zeros((n, FILTERS), np.float32)
        for j in range(width):
            part = taps[j:j + n, first + j]
            total[:len(part)] += part
        at[i] = total.argmax(0)
        best[i] = total[at[i], np.arange(FILTERS)] + bias[i]
        first += width
    return np.maximum(best, 0), at


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@F.arrow_udf(BinaryType())
def _word_rows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The table rows of each text's words, so that texts are split into words once and not in every round."""
    words = WordRows()
    for part in texts:
        yield pa.array([words.rows[n].tobytes() for at in range(0, len(part), 100) for n in words.number(part[at:at + 100].to_pylist())], pa.binary())


def _unpacked(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint16).reshape(-1, TABLES)


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each table row how many clean and how many toxic texts hold a word of it; one cell more counts the texts."""
    held = np.zeros((2, TABLES * TABLE + 1), np.int64)
    for batch in batches:
        for words, label in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            rows = _unpacked(words.as_py())
            for i in range(TABLES):
                held[int(label == 1), rows[:, i].astype(np.int64) + i * TABLE] += 1  # once for each row, however often it comes
            held[int(label == 1), -1] += 1
    met = np.flatnonzero(held.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(held[0, met]), pa.array(held[1, met])], ["cell", "clean", "toxic"])


def _evidence(held: np.ndarray) -> np.ndarray:
    """0 to 1 for each table row: how surely its words favour toxic texts, given the sums of ``_holders``."""
    texts, held = held[:, -1:], held[:, :-1] + 0.5
    odds = np.log(held[1] / (texts[1] + 1)) - np.log(held[0] / (texts[0] + 1))
    return np.clip(odds / np.sqrt(1 / held[0] + 1 / held[1]) - SURPRISE, 0, 1).reshape(TABLES, TABLE)


def _untrained(evidence: np.ndarray, seed: int = 5) -> ToxicityModel:
    """The network before training. Words never met in training stay neutral.

    Max pooling passes errors back to one position per filter, so a network
    that starts at random rarely looks at the words that matter. Hence one
    filter of each width starts on the words that favour toxic texts.
    """
    random, n = np.random.default_rng(seed), len(WIDTHS)
    model = ToxicityModel(np.zeros((TABLES, TABLE, SIZE), np.float32), random.normal(0, 0.5, (SIZE, sum(WIDTHS), FILTERS)).astype(np.float32),
                          np.full((n, FILTERS), 0.1, np.float32), random.normal(0, 0.5, n * FILTERS).astype(np.float32), np.array(-2, np.float32))
    model.tables[:, :, 0] = evidence
    model.filters[0] = 0
    model.filters[:, OFFSETS, 0] = np.eye(SIZE, 1) * 2
    model.bias[:, 0], model.output[::FILTERS] = -1.5, 3 / n
    return model


def _cells(model: ToxicityModel) -> np.ndarray:
    """All parameters as rows of ``SIZE`` numbers, the tables' rows first."""
    flat = np.concatenate([getattr(model, name).ravel() for name in PARAMETERS])
    return np.pad(flat, (0, -len(flat) % SIZE)).reshape(-1, SIZE)


def _from_cells(cells: np.ndarray, like: ToxicityModel) -> ToxicityModel:
    shapes = [getattr(like, name).shape for name in PARAMETERS]
    ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
    return ToxicityModel(*[part.reshape(shape).astype(np.float32) for part, shape in zip(np.split(cells.ravel(), ends), shapes, strict=False)])


def _learn(model: ToxicityModel, past: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, toxic_weight: float) -> None:
    """One step of gradient descent on a few texts. ``past`` holds the squared gradients so far, which set each parameter's step."""
    slope = {name: np.zeros_like(getattr(model, name)) for name in ("filters", "bias", "output")}
    rows, parts, level = [], [], 0.0
    for words, label in zip(texts, labels, strict=True):
        best, at = model.find(words)
        error = model.answer(best) - label
        if abs(error) < LEARNT:
            continue
        error *= (toxic_weight if label else 1.0) / len(texts)
        slope["output"] += error * best.ravel()
        level += error
        back = (error * model.output).reshape(best.shape) * (best > 0)
        slope["bias"] += back
        for k, width in enumerate(WIDTHS):
            for j in range(width):
                inside = np.flatnonzero((at[k] + j < len(words)) & (back[k] != 0))
                own = words[at[k, inside] + j]
                slope["filters"][:, OFFSETS[k] + j, inside] += sum(model.tables[t, own[:, t]] for t in range(TABLES)).T * back[k, inside]
                rows.append(own)
                parts.append(back[k, inside, None] * model.filters[:, OFFSETS[k] + j, inside].T)
    if not rows:
        return
    model.level -= np.float32(0.1 * level)
    for name, g in slope.items():
        getattr(past, name)[...] += g * g
        getattr(model, name)[...] -= 0.02 * g / np.sqrt(getattr(past, name))
    own, part = np.concatenate(rows), np.concatenate(parts)
    for t in range(TABLES):
        touched, which = np.unique(own[:, t], return_inverse=True)
        g = np.zeros((len(touched), SIZE), np.float32)
        np.add.at(g, which, part)
        past.tables[t, touched] += g * g
        model.tables[t, touched] -= 0.05 * g / np.sqrt(past.tables[t, touched])


def train(rows: DataFrame, shares: int) -> ToxicityModel:
    """Fit the network to ``words`` (see ``_word_rows``) and ``label`` of all rows, dealt to at most ``shares`` tasks.

    A parameter's new value is the mean over the tasks that changed it,
    weighted by their texts, so that a word which few of them meet counts fully.
    """
    sums = rows.select("words", "label").mapInArrow(_holders, "cell bigint, clean bigint, toxic bigint").groupBy("cell").agg(F.sum("clean"), F.sum("toxic")).toArrow()
    held = np.zeros((2, TABLES * TABLE + 1))
    held[:, sums.column(0).to_numpy()] = [sums.column(i).to_numpy() for i in (1, 2)]
    toxic_weight = min(8.0, held[:, -1].sum() / max(1, 2 * held[1, -1]))
    model = _untrained(_evidence(held))
    past = _from_cells(np.full_like(_cells(model), 1e-4), model)
    values = [f"v{i}" for i in range(2 * SIZE)]

    def learnt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, steps = _from_cells(_cells(model), model), _from_cells(_cells(past), past)
        texts = 0
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                known = [_unpacked(words.as_py()) for words in part.column(0)]
                _learn(own, steps, known, np.array(part.column(1).to_pylist()) == 1, toxic_weight)
                texts += len(part)
        change, change_of_steps = _cells(own), _cells(steps)
        change -= _cells(model)
        change_of_steps -= _cells(past)
        changed = np.flatnonzero(change_of_steps.any(1) | change.any(1))
        for at in range(0, len(changed), CELLS_AT_ONCE):
            cells = changed[at:at + CELLS_AT_ONCE]
            columns = [pa.array(part[cells, i].astype(float) * texts) for part in (change, change_of_steps) for i in range(SIZE)]
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.full(len(cells), texts)), *columns], ["cell", "texts", *values])

    for _ in range(ROUNDS):
        copies = rows.select("words", "label").coalesce(shares).mapInArrow(learnt, f"cell bigint, texts bigint, {', '.join(f'{v} double' for v in values)}")
        mean = copies.groupBy("cell").agg(*[(F.sum(v) / F.sum("texts")).cast("float").alias(v) for v in values]).toArrow()
        cells = np.hstack([_cells(model), _cells(past)])
        cells[mean["cell"].to_numpy()] += np.column_stack([mean[v].to_numpy() for v in values])
        model, past = _from_cells(cells[:, :SIZE], model), _from_cells(cells[:, SIZE:], past)
    return model


class Scorer(WordRows):
    """Scores texts with a trained model; it remembers what each word adds to the filters."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        super().__init__()

    def forget(self) -> None:
        super().forget()
        self.taps = self.model.taps(self.rows)

    def learn(self, words: list[str]) -> None:
        known = len(self.rows)
        super().learn(words)
        self.taps = np.concatenate([self.taps, self.model.taps(self.rows[known:])])

    def raw(self, texts: list[str | None]) -> np.ndarray:
        """The network's scores."""
        return np.array([self.model.answer(np.max([self.model.pool(self.taps[n[at:at + BLOCK + OVERLAP]]) for at in range(0, max(1, len(n) - OVERLAP), BLOCK)], 0))
                         for n in self.number(texts)])

    def languages(self, texts: list[str | None]) -> np.ndarray:
        """The language each text seems to be in, or ``und`` if it is far from all that are known."""
        if self.model.languages is None:
            return np.full(len(texts), UNKNOWN, object)
        nearest, cosine = self.model.languages.nearest(texts)
        return np.where((cosine > 0) & (cosine >= self.model.languages.least), nearest, UNKNOWN)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Scores bent so that each language's threshold lies at one half."""
        raw = self.raw(texts)
        threshold = np.array([self.model.thresholds.get(name, self.model.pooled) for name in self.languages(texts)])
        return np.where(raw < threshold, raw * 0.5 / threshold, 0.5 + 0.5 * (raw - threshold) / (1 - threshold))


def _threshold(scores: pd.DataFrame) -> float:
    """The middle between two scores where the fewest rows fall on the wrong side; 0.5 if a label is missing.

    Rows of about the same score come as one: ``lowest``, ``highest``, ``clean`` and ``toxic`` (numbers of rows).
    """
    if not scores["clean"].sum() or not scores["toxic"].sum():
        return 0.5
    s = scores.sort_values("lowest")
    wrong = np.concatenate([[0], np.cumsum(s["toxic"])]) + np.concatenate([np.cumsum(s["clean"].to_numpy()[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    below, above = np.array([0, *s["highest"]]), np.array([*s["lowest"], 1])
    widest = best[np.argmax((above - below)[best])]
    return float(np.clip((below[widest] + above[widest]) / 2, 0.05, 0.95))


def _set_thresholds(model: ToxicityModel, rows: DataFrame) -> None:
    """Find the threshold of each language, and of all together, from ``text`` and ``label`` of all rows."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(model)
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                texts = part.column(0).to_pylist()
                yield pa.RecordBatch.from_arrays([pa.array(scorer.languages(texts), pa.string()), pa.array(scorer.raw(texts)), part.column(1)], ["language", "raw", "label"])

    known = rows.select("text", "label").mapInArrow(judge, "language string, raw double, label int").groupBy("language", F.round("raw", 4).alias("about")).agg(
        F.min("raw").alias("lowest"), F.max("raw").alias("highest"), F.count_if(F.col("label") != 1).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).toPandas()
    model.pooled = _threshold(known.groupby("about").agg({"lowest": "min", "highest": "max", "clean": "sum", "toxic": "sum"}))
    for name, own in known[known["language"] != UNKNOWN].groupby("language"):
        if own["clean"].sum() and own["toxic"].sum():
            model.thresholds[name] = _threshold(own)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = SHARE_ROWS, most_characters: int = SHARE_CHARACTERS) -> ToxicityModel | None:
    """A model from all labelled rows outside the held-out fold, or None without any.

    Copies of the network train side by side, one for about every ``most`` rows
    or ``most_characters`` characters.
    """
    texts = one_each(labelled_texts(docs, labels, "toxic"), "text").sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
    held_back = F.col("fold") == CALIBRATION_FOLD
    rows = stored(texts.select("label", "fold", F.length("text").cast("bigint").alias("size"), _word_rows("text").alias("words"), F.when(held_back, F.col("text")).alias("text")), "labelled-texts")
    lesson, held = rows.where(~held_back), rows.where(held_back)
    n, size = lesson.agg(F.count(F.lit(1)), F.sum("size")).first()
    if not n:
        return None
    model = train(lesson, math.ceil(max(n / most, size / most_characters)))
    if not held.isEmpty():
        model.languages = fit_languages(docs)
        _set_thresholds(model, held)
    return model


def toxicity_score(text: Column, model: ToxicityModel | None) -> Column:
    """How likely a text is toxic, 0 to 1, with the decision at 0.5; null and empty texts get a score too. Without a model it is 0."""
    @F.arrow_udf("double")
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for part in texts:
            yield pa.array(np.concatenate([scorer.scores(part[i:i + 100].to_pylist()) for i in range(0, len(part), 100)] or [np.zeros(0)]))

    return F.lit(0.0) if model is None else score(text)
