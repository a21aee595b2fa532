"""Scoring document quality with random-indexing word vectors and a small neural network.

Every word has a fixed sparse random vector.  Adding up those of its neighbours
over the whole corpus gives its context vector, so words used alike lie close
together.  A document is pooled from its words' vectors, and a two-layer
network, with a temperature that makes its outputs probabilities, scores it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.arrow_text import Pieces, per_row, text_slices, word_hashes, words_of
from lexiscope.llm.quality_rules import every_fourth, labelled_sample, sigmoid

#: Words are hashed into 2**WORD_BITS rows of vectors with DIMENSIONS components.
WORD_BITS, DIMENSIONS, SIGNS = 14, 32, 2


def word_rows(words: Pieces) -> np.ndarray:
    """The vector row of each word of a column's texts."""
    return (word_hashes(words.distinct) >> np.uint64(64 - WORD_BITS)).astype(np.int64)[words.codes]


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Dimensions and signs of the SIGNS non-zero components of each word row's random vector."""
    random = np.random.default_rng(7)
    shape = (1 << WORD_BITS, SIGNS)
    return random.integers(0, DIMENSIONS, shape), random.choice([-1.0, 1.0], shape)


def context_vectors(docs: DataFrame, text_col: str) -> np.ndarray:
    """The context vector of each word row, from the words next to it in all documents, at length 1.

    Each task adds up its own table of fixed size, and Spark adds up the tasks'
    tables by row; the result has the same size for any corpus.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, sign = index_vectors()
        total = np.zeros((1 << WORD_BITS) * DIMENSIONS)
        for batch in batches:
            for part in text_slices(batch, text_col):
                words = words_of(part.column(text_col))
                row = word_rows(words)
                near = words.rows[1:] == words.rows[:-1]
                left, right = row[:-1][near], row[1:][near]
                for own, other in ((left, right), (right, left)):
                    for k in range(SIGNS):
                        total += np.bincount(own * DIMENSIONS + at[other, k], weights=sign[other, k], minlength=len(total))
        table = total.reshape(-1, DIMENSIONS)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(table[used, d].astype(np.float32)) for d in range(DIMENSIONS)]], names)

    names = ["word", *[f"v{d}" for d in range(DIMENSIONS)]]
    sums = docs.select(text_col).mapInArrow(gather, "word long, " + ", ".join(f"{n} float" for n in names[1:]))
    rows = sums.groupBy("word").agg(*[F.sum(n).alias(n) for n in names[1:]]).toArrow()
    table = np.zeros((1 << WORD_BITS, DIMENSIONS), np.float32)
    if rows.num_rows:
        table[rows["word"].to_numpy()] = np.stack([rows[n].to_numpy() for n in names[1:]], axis=1)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean and mean square of each component over a text's words; zeros for texts without words."""
    words, n = words_of(texts), len(texts)
    row, sizes = word_rows(words), np.maximum(1, per_row(words.rows, n))
    out = np.empty((n, 2 * DIMENSIONS))
    for d in range(DIMENSIONS):
        value = vectors[:, d][row]
        out[:, d] = per_row(words.rows, n, value) / sizes
        out[:, DIMENSIONS + d] = per_row(words.rows, n, value * value) / sizes
    return out


def pooled_sample(sample: DataFrame, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pooled vectors and labels of labelled documents; their texts stay on the executors."""

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text"):
                x = pooled(part.column("_text"), vectors)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("_id"), part.column("_label"), lists], ["_id", "_label", "_x"])

    kind = dict(sample.dtypes)["_id"]
    found = sample.mapInArrow(pool, f"_id {kind}, _label int, _x array<double>").toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")])
    x = found["_x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return x.reshape(-1, 2 * DIMENSIONS), found["_label"].to_numpy()


class Network(NamedTuple):
    """Two layers on standardised inputs; the temperature divides the last output."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    inner_bias: np.ndarray
    outer: np.ndarray
    outer_bias: float
    temperature: float

    def output(self, x: np.ndarray) -> np.ndarray:
        return np.tanh((x - self.mean) / self.scale @ self.inner + self.inner_bias) @ self.outer + self.outer_bias

    def probability(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.output(x) / self.temperature)


def train(x: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 600, rate: float = 0.01, decay: float = 1e-3) -> Network:
    """Fits the layers on three quarters of the rows and the temperature on the rest.

    With fewer than 8 rows, or rows of one label only, every text gets the share of label 1.
    """
    random = np.random.default_rng(11)
    share = (labels.sum() + 1) / (len(labels) + 2)
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(x.shape[1]), np.ones(x.shape[1]))
    weights = [random.normal(0, 0.1, (x.shape[1], hidden)), np.zeros(hidden), np.zeros(hidden), np.array(np.log(share / (1 - share)))]
    if len(labels) < 8 or labels.min() == labels.max():
        return Network(mean, scale, *weights[:3], float(weights[3]), 1.0)
    held = every_fourth(labels)
    z, y = ((x - mean) / scale)[~held], labels[~held]
    first, second = [0.0] * 4, [0.0] * 4
    for step in range(1, steps + 1):
        layer = np.tanh(z @ weights[0] + weights[1])
        error = (sigmoid(layer @ weights[2] + weights[3]) - y) / len(y)
        back = error[:, None] * weights[2] * (1 - layer**2)
        slopes = [z.T @ back + decay * weights[0] / hidden, back.sum(axis=0), layer.T @ error + decay * weights[2], error.sum()]
        for i, slope in enumerate(slopes):
            first[i], second[i] = 0.9 * first[i] + 0.1 * slope, 0.999 * second[i] + 0.001 * slope**2
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, *weights[:3], float(weights[3]), 1.0)
    output, seen = network.output(x[held]), labels[held]
    choices = np.geomspace(0.25, 8, 61)
    loss = [np.mean(np.logaddexp(0, np.where(seen == 1, -output, output) / t)) for t in choices]
    return network._replace(temperature=float(choices[int(np.argmin(loss))]))


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = 6000
) -> DataFrame:
    """One row per row of ``docs``: its id and ``score``, the probability of label 1.

    The word vectors come from all documents, the network from at most ``most``
    rows of ``labels``.  Null and empty texts are scored as texts without words.
    Repeated rows get equal scores, and further columns are ignored.
    """
    vectors = context_vectors(docs, text_col)
    network = train(*pooled_sample(labelled_sample(docs, labels, id_col, text_col, label_col, most), vectors))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                found = network.probability(pooled(part.column(text_col), vectors))
                yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(found)], [id_col, "score"])

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {dict(docs.dtypes)[id_col]}, score double")
