"""A quality classifier: a generalised additive model with pair interactions.

Each text is described by a few figures about its characters and words.
Training boosts shallow trees in a fixed cycle over the features, then over
pairs of them; every tree only adds to the lookup table of its feature or
pair, so a score is a sum of table entries, one per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import nlargest
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from arribo.llm.batches import add_columns, utf8

TRAINING_ROWS = 20_000
BINS = 32
PAIR_BINS = 8
ROUNDS = 150
PAIR_ROUNDS = 40
PAIRS = 8
LEARNING_RATE = 0.15
RIDGE = 5.0

_CLASSES = np.zeros(256, np.int64)
for _number, _bytes in enumerate((b" \t\n\r\v\f", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:?", b"!", b"-'\"()"), 1):
    _CLASSES[list(_bytes)] = _number
_CLASSES[[byte for byte in range(33, 127) if not _CLASSES[byte] and not chr(byte).isalnum()]] = 7
_CLASSES[128:] = 8


def features(text: bytes) -> list[float]:
    """Figures about a text, finite for every input."""
    size = max(len(text), 1)
    shares = np.bincount(_CLASSES[np.frombuffer(text, np.uint8)], minlength=9) / size
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_words, n_lines = max(len(words), 1), max(len(lines), 1)
    return [
        float(np.log1p(len(words))),
        len(text) / n_words,
        *shares[1:].tolist(),
        len(set(words)) / n_words,
        len(set(lines)) / n_lines,
        float(np.log1p(len(words) / n_lines)),
        sum(nlargest(5, map(len, words))) / 5,
    ]


@dataclass
class AdditiveModel:
    """Bin borders, one table per feature and one per pair of features."""

    intercept: float
    borders: list[np.ndarray]
    tables: list[np.ndarray]
    pair_borders: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        total = np.full(len(rows), self.intercept)
        for feature, table in enumerate(self.tables):
            total += table[np.searchsorted(self.borders[feature], rows[:, feature])]
        bins = [np.searchsorted(borders, rows[:, i]) for i, borders in enumerate(self.pair_borders)]
        for (a, b), table in self.pairs.items():
            total += table[bins[a], bins[b]]
        return 1 / (1 + np.exp(-total))


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values of the best tree with up to three leaves over ordered bins."""
    cuts = {0, len(gradient)}
    for _ in range(2):
        best, cut = 1e-9, None
        for low, high in zip(sorted(cuts), sorted(cuts)[1:]):
            g, h = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            whole = g[-1] ** 2 / (h[-1] + RIDGE)
            gain = g**2 / (h + RIDGE) + (g[-1] - g) ** 2 / (h[-1] - h + RIDGE) - whole
            if len(gain) > 1 and gain[:-1].max() > best:
                best, cut = gain[:-1].max(), low + int(gain[:-1].argmax()) + 1
        if cut is None:
            break
        cuts.add(cut)
    values = np.zeros(len(gradient))
    for low, high in zip(sorted(cuts), sorted(cuts)[1:]):
        values[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + RIDGE)
    return values


def fit(rows: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Boost the tables on labelled rows (labels 0 or 1, one at least)."""
    def cut(n):
        return [np.unique(np.quantile(column, np.linspace(0, 1, n + 1)[1:-1])) for column in rows.T]

    share = np.clip(labels.mean(), 0.001, 0.999)
    model = AdditiveModel(float(np.log(share / (1 - share))), cut(BINS), [], cut(PAIR_BINS), {})
    bins = [np.searchsorted(borders, column) for borders, column in zip(model.borders, rows.T)]
    model.tables = [np.zeros(len(borders) + 1) for borders in model.borders]
    total = np.full(len(rows), model.intercept)

    def slopes():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, chance * (1 - chance)

    for _ in range(ROUNDS):
        for own, table in zip(bins, model.tables):
            gradient, weight = slopes()
            step = LEARNING_RATE * _tree(np.bincount(own, gradient, len(table)), np.bincount(own, weight, len(table)))
            table += step
            total += step[own]

    coarse = [np.searchsorted(borders, column) for borders, column in zip(model.pair_borders, rows.T)]
    shape = {pair: tuple(len(model.pair_borders[i]) + 1 for i in pair) for pair in combinations(range(rows.shape[1]), 2)}
    cells = {(a, b): coarse[a] * shape[a, b][1] + coarse[b] for a, b in shape}

    def cell_sums(pair):
        n = shape[pair][0] * shape[pair][1]
        return [np.bincount(cells[pair], values, n) for values in slopes()]

    def gain(pair):
        gradient, weight = cell_sums(pair)
        return float((gradient**2 / (weight + RIDGE)).sum())

    for pair in sorted(shape, key=gain, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros(shape[pair])
    for _ in range(PAIR_ROUNDS):
        for pair, table in model.pairs.items():
            gradient, weight = (sums.reshape(shape[pair]) for sums in cell_sums(pair))
            # A tree over the first feature, then one over the second in each half.
            first = _tree(gradient.sum(axis=1), weight.sum(axis=1))
            step = np.zeros(shape[pair])
            for leaf in np.unique(first):
                inside = first == leaf
                step[inside] = _tree(gradient[inside].sum(axis=0), weight[inside].sum(axis=0))
            table += LEARNING_RATE * step
            total += LEARNING_RATE * step.ravel()[cells[pair]]
    return model


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", text_col: str = "text") -> AdditiveModel:
    """Fit the model on up to TRAINING_ROWS labelled documents.

    The rows with the smallest hashes of their ids are taken, so the sample
    is the same on every run.  Rows without a label or id are left out; with
    no labelled row at all every text scores one half.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64(id_col), id_col, "label").limit(TRAINING_ROWS)
    # At most TRAINING_ROWS ids and labels, so the texts stay where they are.
    sample = docs.select(id_col, text_col).join(F.broadcast(known), id_col)
    described = add_columns(sample, [StructField("features", ArrayType(DoubleType()))], lambda batch: [_described(batch, text_col)])
    rows = described.orderBy(id_col, "features").select("features", "label").limit(2 * TRAINING_ROWS).toArrow()
    if not rows.num_rows:
        return AdditiveModel(0.0, [], [], [], {})
    return fit(np.array(rows["features"].to_pylist()), rows["label"].to_numpy())


def _described(batch: pa.RecordBatch, text_col: str) -> pa.Array:
    texts = utf8(batch.column(batch.schema.get_field_index(text_col)))
    return pa.array([features(text) for text in texts], pa.list_(pa.float64()))


def score_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text") -> DataFrame:
    """Add ``score``, the probability that a text is of good quality.

    A null text scores like an empty one.  All rows and other columns stay; a
    column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch):
        texts = utf8(batch.column(batch.schema.get_field_index(text_col)))
        return [pa.array(shared.value.score(np.array([features(text) for text in texts])), pa.float64())]

    return add_columns(docs, [StructField("score", DoubleType())], compute)
