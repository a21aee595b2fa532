"""Whole-batch text handling on Arrow columns: words, lines and word windows as numpy arrays.

A word is a run of characters other than space and the ASCII controls
U+0009 to U+000D.  All helpers work on a slice of a batch at a time
(:func:`text_slices`), so memory follows a few megabytes of text and not the
number of rows Spark puts into one Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


class Pieces(NamedTuple):
    """Parts of a column's texts, in order: dictionary codes, their rows and the dictionary."""

    codes: np.ndarray
    rows: np.ndarray
    distinct: pa.Array


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices with at most ``limit`` bytes of text, or a single longer row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield batch.slice(start, end - start)
        start = end


def _encoded(parts: pa.Array, drop: bool) -> Pieces:
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    encoded = parts.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    rows = np.repeat(np.arange(len(parts), dtype=np.int64), lengths)
    if drop:
        empty = pc.index(encoded.dictionary, pa.scalar("", encoded.dictionary.type)).as_py()
        if empty >= 0:
            codes, rows = codes[codes != empty], rows[codes != empty]
    return Pieces(codes, rows, encoded.dictionary)


def words_of(texts: pa.Array) -> Pieces:
    """The words of each text; a null text has none."""
    return _encoded(pc.ascii_split_whitespace(pc.fill_null(texts, "")), drop=True)


def lines_of(texts: pa.Array) -> Pieces:
    """The lines of each text, split at U+000A."""
    return _encoded(pc.split_pattern(pc.fill_null(texts, ""), "\n"), drop=False)


def word_hashes(distinct: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    if not len(distinct):
        return np.empty(0, np.uint64)
    return pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts behind one another, and the row of each byte."""
    full = pc.fill_null(texts, "").cast(pa.large_string())
    sizes = pc.binary_length(full).to_numpy(zero_copy_only=False)
    offsets = np.frombuffer(full.buffers()[1], np.int64)[full.offset : full.offset + len(full) + 1]
    data = full.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None and len(full) else np.empty(0, np.uint8)
    return raw, np.repeat(np.arange(len(full), dtype=np.int32), sizes)


def per_row(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Counts, or sums of ``weights``, for rows 0 to n - 1."""
    return np.bincount(rows, weights=weights, minlength=n)[:n]


def repeated_window_words(words: Pieces, n: int, size_log2: int = 3) -> np.ndarray:
    """Words of each text inside a window of 2**size_log2 words that the text holds twice or more.

    Windows are named exactly by doubling: a window's name stands for the pair
    of names of its two halves.
    """
    names, rows, width = words.codes, words.rows, 1
    for _ in range(size_log2):
        if len(names) <= width:
            return np.zeros(n, np.int64)
        left, right = names[:-width], names[width:]
        names = pd.factorize(left * (int(names.max()) + 1) + right)[0].astype(np.int64)
        width *= 2
    inside = rows[: len(names)] == rows[width - 1 :]
    starts = np.flatnonzero(inside)
    if not len(starts):
        return np.zeros(n, np.int64)
    keys = pd.factorize(rows[starts] * (int(names.max()) + 1) + names[starts])[0]
    found = starts[np.bincount(keys)[keys] > 1]
    edges = np.zeros(len(rows) + 1, np.int64)
    np.add.at(edges, found, 1)
    np.add.at(edges, found + width, -1)
    return per_row(rows[np.cumsum(edges[:-1]) > 0], n)
