"""Cleaning operators: lines to tokens.

Each step is a row-wise projection or generator with no shuffle.  ``tokenize``
fuses the whole chain into one projection and one ``explode``; the separate
steps exist to inspect and test each rule on its own, and chaining them gives
the same tokens as ``tokenize`` on line rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions import text as T

LINE_KEY = ("file_name", "line_no")


def lowercase_lines(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Lower-cases the ``line`` column."""
    return lines.select(*key, T.lowercase("line").alias("line"))


def replace_em_dashes(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Turns each em dash of ``line`` into a space."""
    return lines.select(*key, T.replace_em_dash("line").alias("line"))


def split_line_chunks(lines: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Adds ``chunks``: the line cut at every single space, empties kept."""
    return lines.select(*key, T.split_chunks("line").alias("chunks"))


def explode_chunks(chunked: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """One row per chunk, with its 0-based position ``pos``."""
    return chunked.select(*key, F.posexplode("chunks").alias("pos", "chunk"))


def _map_chunk(chunks: DataFrame, fn, key: Sequence[str]) -> DataFrame:
    return chunks.select(*key, "pos", fn(F.col("chunk")).alias("chunk"))


def strip_punctuation(chunks: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """ASCII punctuation in ``chunk`` becomes spaces."""
    return _map_chunk(chunks, T.strip_punctuation, key)


def strip_digits(chunks: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Runs of decimal digits in ``chunk`` become one space each."""
    return _map_chunk(chunks, T.strip_digits, key)


def strip_urls(chunks: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """http(s) links in ``chunk`` become one space each."""
    return _map_chunk(chunks, T.strip_urls, key)


def scrub_chunks(chunks: DataFrame, key: Sequence[str] = LINE_KEY) -> DataFrame:
    """Punctuation, digits, then links, as one step."""
    return _map_chunk(chunks, T.scrub, key)


def remove_stopwords(
    chunks: DataFrame, stop_words: Iterable[str] | None = None, key: Sequence[str] = LINE_KEY
) -> DataFrame:
    """Reduces each scrubbed chunk to its last non-stop fragment ('' if none)."""
    return chunks.select(
        *key, "pos", T.last_content_fragment(F.col("chunk"), stop_words).alias("word")
    )


def drop_empty(words: DataFrame) -> DataFrame:
    """Keeps the rows whose word is not empty: the token rows."""
    return words.where(F.col("word") != "")


def tokenize(
    lines: DataFrame,
    keys: Sequence[str] = ("file_name",),
    stop_words: Iterable[str] | None = None,
    text_col: str = "line",
    keep: Sequence[str] = (),
    fragments: str = T.KEEP_LAST,
    links_first: bool = False,
) -> DataFrame:
    """One row per token of each line: ``keys``, ``keep`` and ``word``.

    ``lines`` holds one row per line (or per whole text: line breaks end
    chunks too).  NULL text yields no tokens.  ``fragments="all"`` and
    ``links_first=True`` are the corrections described in ``line_tokens``;
    the defaults keep the project's rules.
    """
    words = T.line_tokens(F.col(text_col), stop_words, fragments, links_first)
    return lines.select(*keys, *keep, F.explode(words).alias("word"))
