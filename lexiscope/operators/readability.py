"""Corpus measures and the project's three readability scores.

The scores are the project's own variants, not school grade levels: the number
of distinct words V stands where the published formulas use sentences, and a
"complex" word is one of seven or more characters (wlen > 7), not one of
three or more syllables.  The arithmetic keeps one fixed order of
operations, so results match earlier reports to the last digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.functions import patterns as P
from lexiscope.functions import text as T

FILE_KEY = ("file_name",)

MEASURE_COLUMNS = (
    "total_words",
    "vocabulary_size",
    "total_letters",
    "complex_words",
    "small_words",
    "medium_words",
    "large_words",
)
SCORE_COLUMNS = ("fog_index", "coleman_liau", "smog_grade")
PROFILE_COLUMNS = MEASURE_COLUMNS + SCORE_COLUMNS


def measures(counts: DataFrame, keys: Sequence[str] = FILE_KEY, pad: int = P.LENGTH_PAD) -> DataFrame:
    """N, V, L, C and the three class totals in one aggregate per corpus.

    ``counts`` is a frequency table (keys, word, count).  Empty sums are 0.
    """
    wlen = T.measured_length("word", pad)
    cnt = F.col("count")
    zero = F.lit(0).cast("long")

    def total(expr: Column) -> Column:
        return F.coalesce(F.sum(expr), zero).cast("long")

    def tokens_where(cond: Column) -> Column:
        return total(F.when(cond, cnt).otherwise(zero))

    return counts.groupBy(*keys).agg(
        total(cnt).alias("total_words"),
        F.count("word").alias("vocabulary_size"),
        total(wlen * cnt).alias("total_letters"),
        tokens_where(wlen > P.SMALL_MAX_WLEN).alias("complex_words"),
        tokens_where(wlen <= P.SMALL_MAX_WLEN).alias("small_words"),
        tokens_where((wlen > P.SMALL_MAX_WLEN) & (wlen <= P.MEDIUM_MAX_WLEN)).alias("medium_words"),
        tokens_where(wlen > P.MEDIUM_MAX_WLEN).alias("large_words"),
    )


def _ratio(a: str | Column, b: str | Column) -> Column:
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(a.cast("double"), b.cast("double"))


def fog_index(n: str = "total_words", v: str = "vocabulary_size", c: str = "complex_words") -> Column:
    """0.4 * (N/V + (C/N) * 100)."""
    return F.lit(0.4) * (_ratio(n, v) + _ratio(c, n) * F.lit(100.0))


def coleman_liau(n: str = "total_words", v: str = "vocabulary_size", l: str = "total_letters") -> Column:
    """0.058 * ((L/N) * 100) - 0.296 * ((N/V) * 100) - 16."""
    return (
        F.lit(0.058) * (_ratio(l, n) * F.lit(100.0))
        - F.lit(0.296) * (_ratio(n, v) * F.lit(100.0))
        - F.lit(16.0)
    )


def smog_grade(v: str = "vocabulary_size", c: str = "complex_words") -> Column:
    """sqrt(C * (30 / V)) + 3."""
    return F.sqrt(F.col(c).cast("double") * F.try_divide(F.lit(30.0), F.col(v).cast("double"))) + F.lit(3.0)


def complex_percent(n: str = "total_words", c: str = "complex_words") -> Column:
    """100 * C / N, 0 for a corpus without tokens."""
    return F.coalesce(_ratio(F.lit(100.0) * F.col(c), n), F.lit(0.0))


def mean_word_length(n: str = "total_words", l: str = "total_letters") -> Column:
    """L / N."""
    return _ratio(l, n)


def with_scores(m: DataFrame) -> DataFrame:
    """Adds fog_index, coleman_liau and smog_grade to a measures table."""
    return m.select(
        "*",
        fog_index().alias("fog_index"),
        coleman_liau().alias("coleman_liau"),
        smog_grade().alias("smog_grade"),
    )


def profile(counts: DataFrame, keys: Sequence[str] = FILE_KEY, pad: int = P.LENGTH_PAD) -> DataFrame:
    """One row per corpus: keys, the seven measures and the three scores."""
    return with_scores(measures(counts, keys, pad)).select(*keys, *PROFILE_COLUMNS)
