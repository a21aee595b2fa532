"""Grouping spelling variants: words that differ by one edit, each led to its more frequent form.

Near words are found by asymmetric chunks.  The shorter word of a pair (either, if
both are equally long) gives its two halves; the other gives its grams of the same
length from the places where a half can stand.  One inserted, deleted or replaced
character leaves one half as it is and moves it by one place at most.  The other
half is cut in two once more, and one of its parts is left as it is too.  So every
near pair meets in three quarters of a word, few others do, and the edit distance
of those that meet is then checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.sources.storage import reliable_checkpoint

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS, MIN_COUNT = 5, 3


def word_runs(text: Column | str, min_chars: int = MIN_CHARS) -> Column:
    """The maximal runs of Latin letters (U+00C0 to U+00FF included) of a text that have ``min_chars`` or more, A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(rf"[a-zÀ-ÿ]{{{min_chars},}}"), 0)


def vocabulary(words: DataFrame, word_col: str = "word", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of at least ``min_chars`` characters and ``min_count`` rows."""
    return (
        words.filter(F.length(word_col) >= min_chars).groupBy(F.col(word_col).alias("word"))
        .agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)
    )


def near_pairs(counts: DataFrame) -> DataFrame:
    """Every two of the distinct words ``word`` that are one edit apart, once: ``word``, ``n``, ``other``, ``other_n``."""
    size = F.length("word")

    def edges(length: Column) -> list[Column]:
        """Where the four quarters of a word of ``length`` characters begin, and its end."""
        half = F.floor(length / 2)
        return [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]

    def rest(word: Column | str, length: Column, start: Column, end: Column) -> Column:
        """``word`` but for the quarter from ``start`` to ``end``, by places from the front before it and from the back behind it."""
        return F.xxhash64(length, start, F.substring(word, F.lit(1), start.cast("int")), F.right(word, length - end))

    def chunks(length: Column) -> Column:
        at = edges(length)
        return F.array(*[F.struct(length.alias("_size"), F.lit(i).alias("_quarter"), rest("word", length, at[i], at[i + 1]).alias("_rest")) for i in range(4)])

    own = counts.select("word", "n", F.inline(chunks(size)))
    longer = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.inline(F.concat(chunks(size), chunks(size - 1))))
    once = (F.length("other") > F.col("_size")) | (F.col("word") < F.col("other"))
    # A letter inserted between equal ones fits two quarters; the first one counts.
    behind = F.col("_size") - F.get(F.array(*edges(F.col("_size"))), F.col("_quarter"))
    first = (F.col("_quarter") == 0) | (F.right("word", behind) != F.right("other", behind))
    near = F.levenshtein("word", "other", 1) == 1
    return own.join(longer, ["_size", "_quarter", "_rest"]).filter(once & near & first).select("word", "n", "other", "other_n")


def grouped_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Each distinct ``word`` of a vocabulary with the more frequent word it is a variant of.

    ``form`` is the most frequent near word (ties: the first in code-point order), if
    it is at least ``times`` as frequent, else null; ``root`` follows the forms to the
    last, and is the word itself if it has none.  ``n_near`` counts near words and
    ``form_n`` is the form's ``n``.  An empty vocabulary gives no rows.  Words are
    at least two characters long and ``times`` is more than 1, so forms never
    lead back.
    """
    counts = reliable_checkpoint(counts.select("word", "n"))
    pairs = near_pairs(counts)
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    best = F.min(F.struct(-F.col("other_n"), F.col("other").alias("form")))
    near = reliable_checkpoint(pairs.select(F.inline(both)).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("_best")).select(
        "word", "n_near", F.when(-F.col("_best.col1") >= times * F.col("n"), F.struct("_best.form", (-F.col("_best.col1")).alias("form_n"))).alias("_form")
    ))
    roots = _last_forms(near.filter("_form is not null").select("word", F.col("_form.form").alias("root")))
    return counts.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "_form.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "_form.form_n"
    )


def _last_forms(links: DataFrame) -> DataFrame:
    """Follows ``root`` to the end of its chain; every round doubles the links covered."""
    while True:
        links = reliable_checkpoint(links)
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = links.join(onward, "root", "left")
        if moved.filter("_next is not null").isEmpty():
            return links
        links = moved.select("word", F.coalesce("_next", "root").alias("root"))
