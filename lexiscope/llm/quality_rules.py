"""Quality rules: counted text statistics, and a logistic regression on hashed n-grams.

The regression sees words, word pairs and runs of four bytes, hashed into one
table of weights.  It is fitted on a bounded sample of labelled documents, its
scores are turned into probabilities on documents it was not fitted on, and
every document is then scored in Arrow batches against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.llm.arrow_text import (
    lines_of, per_row, repeated_window_words, text_bytes, text_slices, word_hashes, words_of,
)
from lexiscope.sources.storage import stored

#: Bits of the hash, for each kind of n-gram; the kinds lie behind one another in the table.
TABLE_BITS = 17
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """For each text (null: no words):

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words inside a window of eight words that the
    text holds twice or more).
    """
    n, words, lines = len(texts), words_of(texts), lines_of(texts)
    raw, rows = text_bytes(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False)
    full = pc.binary_length(pc.ascii_trim_whitespace(lines.distinct)).to_numpy(zero_copy_only=False) > 0
    worded = full[lines.codes]
    once = np.unique(lines.rows[worded] * max(1, len(full)) + lines.codes[worded]) // max(1, len(full))
    return {
        "n_words": per_row(words.rows, n),
        "word_chars": per_row(words.rows, n, lengths[words.codes]).astype(np.int64),
        "n_symbols": per_row(rows[SYMBOLS[raw]], n),
        "n_dup_lines": per_row(lines.rows[worded], n) - per_row(once, n),
        "n_repeat_words": repeated_window_words(words, n),
    }


def ngrams(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(row, place in the table) of every word, word pair and run of four bytes."""
    words = words_of(texts)
    hashes = word_hashes(words.distinct)[words.codes]
    raw, byte_rows = text_bytes(texts)
    kinds = [(words.rows, hashes)]
    same = words.rows[1:] == words.rows[:-1]
    kinds.append((words.rows[1:][same], (hashes[:-1] * np.uint64(3) + hashes[1:])[same]))
    if len(raw) > 3:
        b = raw.astype(np.uint32)
        runs = b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24
        same = byte_rows[3:] == byte_rows[:-3]
        kinds.append((byte_rows[3:][same], runs[same]))
    out = []
    for kind, (rows, values) in enumerate(kinds):
        if values.dtype == np.uint32:
            places = (values * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS)
        else:
            places = (values * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)
        out.append((rows, places.astype(np.int32) + (kind << TABLE_BITS)))
    return out


class NgramModel(NamedTuple):
    """Weights by n-gram; a text's score is the sum of their means over each kind of n-gram."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, texts: pa.Array) -> np.ndarray:
        score = np.zeros(len(texts))
        for rows, places in ngrams(texts):
            score += per_row(rows, len(texts), self.weights[places]) / np.maximum(1, per_row(rows, len(texts)))
        return sigmoid(self.slope * score + self.shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 150, rate: float = 1.0, decay: float = 1e-5) -> NgramModel:
    """Fits the weights on three quarters of the texts and the probabilities on the rest.

    With fewer than 8 texts, or texts of one label only, nothing can be learnt and held
    out: every text gets the same probability, that of label 1 among them (one half
    if there are none).
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    constant = NgramModel(np.zeros(3 << TABLE_BITS, np.float32), 1.0, float(np.log(share / (1 - share))))
    if len(labels) < 8 or labels.min() == labels.max():
        return constant
    held = every_fourth(labels)
    parts, base = [], 0
    # Parts in narrow types: the sample's n-grams are by far the largest thing in memory here.
    for part in text_slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        of = slice(base, base := base + part.num_rows)
        for rows, places in ngrams(part.column(0)):
            keys, counts = np.unique(rows.astype(np.int64) << 32 | places, return_counts=True)
            rows = (keys >> 32).astype(np.int32)
            parts.append((of, rows, keys.astype(np.int32), (counts / per_row(rows, part.num_rows, counts)[rows]).astype(np.float32)))
    weights, mean, square, bias = np.zeros(3 << TABLE_BITS), 0.0, 0.0, 0.0
    balance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) * ~held / (~held).sum()

    def scores() -> np.ndarray:
        out = np.zeros(len(labels))
        for of, rows, places, values in parts:
            out[of] += per_row(rows, of.stop - of.start, weights[places] * values)
        return out

    for step in range(1, steps + 1):
        error = (sigmoid(scores() + bias) - labels) * balance
        slope = decay * weights / len(labels)
        for of, rows, places, values in parts:
            slope += np.bincount(places, weights=error[of][rows] * values, minlength=len(weights))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        bias -= error.sum()
    score = scores()
    return NgramModel(weights.astype(np.float32), *calibrate(score[held], labels[held]))


def every_fourth(labels: np.ndarray) -> np.ndarray:
    """Marks a quarter of the rows of each label."""
    held = np.zeros(len(labels), bool)
    held[np.argsort(labels, kind="stable")[3::4]] = True
    return held


def calibrate(score: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """The slope and shift that make sigmoid(slope * score + shift) a probability (Platt scaling)."""
    ones = labels.sum()
    target = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (len(labels) - ones + 2))
    scale = score.std() or 1.0
    x = np.stack([score / scale, np.ones(len(score))], axis=1)
    w = np.zeros(2)
    for _ in range(50):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w)
    return float(w[0] / scale), float(w[1])


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """(_id, _text, _label) of at most ``most`` labelled documents, picked by a hash of their ids.

    A document whose rows repeat counts once.
    """
    chosen = (
        labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
        .orderBy(F.xxhash64(F.col("_id").cast("string")), "_label")
        .limit(most)
    )
    found = docs.select(F.col(id_col).alias("_key"), F.col(text_col).alias("_text")).join(F.broadcast(chosen.distinct()), F.col("_key") == F.col("_id"))
    return found.groupBy("_id", "_label").agg(F.min("_text").alias("_text"))


def texts_to_fit(sample: DataFrame, most_bytes: int) -> tuple[pa.Array, np.ndarray]:
    """Whole texts and labels of the first documents of ``sample`` that hold at most ``most_bytes`` together.

    Documents come in the order of a hash of their ids.  Texts of more than a
    hundredth of ``most_bytes`` are left out, so that none of them fills the sample.
    """
    sample = stored(sample.withColumn("_bytes", F.coalesce(F.octet_length("_text"), F.lit(0)).cast("long")), "labelled-texts")
    # The sample has a bounded number of rows, so one task can sort their sizes.
    upto = Window.orderBy(F.xxhash64(F.col("_id").cast("string")), "_label").rowsBetween(Window.unboundedPreceding, 0)
    fitting = sample.filter(F.col("_bytes") <= most_bytes // 100).select("_id", "_label", F.sum("_bytes").over(upto).alias("_upto")).filter(F.col("_upto") <= most_bytes)
    found = sample.join(F.broadcast(fitting), ["_id", "_label"]).select("_id", "_text", "_label").toArrow().sort_by([("_id", "ascending"), ("_label", "ascending")])
    return found["_text"].combine_chunks().cast(pa.string()), found["_label"].to_numpy()


def judged(docs: DataFrame, model: NgramModel, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: its id, the statistics, ``base_failed``, ``kept`` and ``quality``.

    A text fails the base rules with fewer than 20 words, or with more than 30 %
    of its words in repeated windows.  ``quality`` is the model's probability;
    texts that pass the base rules are kept from ``least`` on.  Repeated rows are
    judged alike, and further columns are ignored.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts = part.column(text_col)
                found = text_statistics(texts)
                failed = base_failed(found)
                quality = model.probability(texts)
                columns = [part.column(id_col), *found.values(), failed, ~failed & (quality >= least), quality]
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names)

    names = [id_col, *STATISTICS, "base_failed", "kept", "quality"]
    schema = [f"`{id_col}` {dict(docs.dtypes)[id_col]}", *[f"{s} long" for s in STATISTICS], "base_failed boolean, kept boolean, quality double"]
    return docs.select(id_col, text_col).mapInArrow(judge, ", ".join(schema))


def quality_report(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = 3000, most_bytes: int = 1 << 29) -> DataFrame:
    """Fits the model on at most ``most`` labelled documents of ``most_bytes`` together and judges all of ``docs`` by it."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, most)
    return judged(docs, fit(*texts_to_fit(sample, most_bytes)), id_col, text_col)


def kept_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = 3000, most_bytes: int = 1 << 29, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with all their columns; nothing is shuffled."""
    model = fit(*texts_to_fit(labelled_sample(docs, labels, id_col, text_col, label_col, most), most_bytes))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                texts = part.column(text_col)
                yield part.filter(pa.array(~base_failed(text_statistics(texts)) & (model.probability(texts) >= least)))

    return docs.mapInArrow(keep, docs.schema)


def base_failed(found: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 20 words, or more than 30 % of them in repeated windows."""
    return (found["n_words"] < 20) | (100 * found["n_repeat_words"] > 30 * found["n_words"])
