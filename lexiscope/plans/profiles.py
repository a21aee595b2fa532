"""End-to-end profiles: lines or texts in, one row of statistics per corpus out.

Plan shape for ``corpus_profile``: scan (only the needed columns), one
shuffle keyed by the whole row to drop copied lines, a split into raw chunks
counted per (corpus, chunk) with a map-side partial aggregate, a shuffle of
those chunk counts, the cleaning rules once per distinct chunk inside the
JVM, a shuffle keyed by (corpus, word) for the frequency table, and a tiny
shuffle keyed by corpus for the measures.  No Python worker and no
driver-side data.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import frequency as freq
from lexiscope.operators import readability as R
from lexiscope.operators.tokens import tokenize
from lexiscope.sources.tables import distinct_books, distinct_lines
from lexiscope.sources.texts import read_text_folder

FILE_KEY = ("file_name",)


def file_tokens(book_lines: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """Tokens of the distinct mirrored lines: (file_name, line_no, word)."""
    return tokenize(distinct_lines(book_lines), FILE_KEY, stop_words, keep=("line_no",))


def file_word_counts(book_lines: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """(file_name, word, count) over the distinct mirrored lines."""
    return freq.line_word_counts(distinct_lines(book_lines), FILE_KEY, stop_words)


def corpus_profile(book_lines: DataFrame, stop_words: Iterable[str] | None = None) -> DataFrame:
    """One profile row per mirrored file with at least one token."""
    return R.profile(file_word_counts(book_lines, stop_words), FILE_KEY)


def author_of_book(catalog: DataFrame) -> DataFrame:
    """(book_id, author): the trimmed name of the book's first listed author.

    Books without authors or with a NULL or empty first name have no row.
    Names are kept as stored apart from outer white space, so names that
    differ in case or inner spacing stay different authors.
    """
    name = T.trim_white_space(F.get(F.col("authors"), 0).getField("name"))
    return (
        distinct_books(catalog)
        .select("book_id", name.alias("author"))
        .where(F.col("author").isNotNull() & (F.col("author") != ""))
    )


def author_word_counts(
    book_lines: DataFrame, catalog: DataFrame, stop_words: Iterable[str] | None = None
) -> DataFrame:
    """(author, word, count) over all mirrored files of each author.

    Words are counted per book first, and only that frequency table is
    joined to the authors.  One book may hold a large share of all lines;
    joining lines by book_id would send all of them to one task, while the
    per-book table holds each book's vocabulary once.  The join itself is a
    broadcast when the (book_id, author) table is under Spark's broadcast
    threshold, and otherwise a shuffle join that adaptive execution splits
    if one book is still skewed.
    """
    lines = distinct_lines(book_lines, with_book=True).where(F.col("book_id").isNotNull())
    per_book = freq.line_word_counts(lines, ("book_id",), stop_words)
    authored = per_book.join(author_of_book(catalog), "book_id")
    return authored.groupBy("author", "word").agg(F.sum("count").cast("long").alias("count"))


def author_profile(
    book_lines: DataFrame, catalog: DataFrame, stop_words: Iterable[str] | None = None
) -> DataFrame:
    """One profile row per catalogue author with at least one token."""
    return R.profile(author_word_counts(book_lines, catalog, stop_words), ("author",))


def text_word_counts(
    texts: DataFrame, keys: Sequence[str], stop_words: Iterable[str] | None = None, text_col: str = "text"
) -> DataFrame:
    """(keys, word, count) of whole texts, cut into lines first."""
    lines = texts.select(*keys, F.explode(T.text_lines(F.col(text_col))).alias("line"))
    return freq.line_word_counts(lines, keys, stop_words)


def text_profile(
    texts: DataFrame, keys: Sequence[str], stop_words: Iterable[str] | None = None, text_col: str = "text"
) -> DataFrame:
    """One profile row per text (keyed by ``keys``) with at least one token."""
    return R.profile(text_word_counts(texts, keys, stop_words, text_col), keys)


def text_folder_profile(
    spark: SparkSession, paths: str | list[str], stop_words: Iterable[str] | None = None
) -> DataFrame:
    """One profile row per text file, with at least one token, of any folder or list of files.

    Files of the same name in different folders have a row each.  Every counted word
    carries its file, so a number stands for the long path, and words are counted at
    once: most files are read by one task, which then leaves one row per word.
    """
    keys = ("_path", "file_name")
    lines = read_text_folder(spark, paths).withColumn("_path", F.xxhash64("file_path"))
    return R.profile(freq.word_counts(tokenize(lines, keys, stop_words), keys), keys).drop("_path")
