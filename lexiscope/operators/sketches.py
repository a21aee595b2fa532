"""Estimates for corpora too large for exact answers: bounded-memory sketches.

* ``approx_vocabulary_size``: HyperLogLog++ (Spark's ``approx_count_distinct``).
  The sketch ignores repeats, so it may read lines without removing copies
  first and so skips the de-duplication shuffle.
* ``approx_length_quantiles``: Spark's ``percentile_approx`` (a Greenwald-
  Khanna summary), whose answers are values that occur in the data; for
  word lengths, ``length_quantiles_from_histogram`` is exact and cheaper.
* ``approx_top_words``: frequent-item sketches (Spark's ``approx_top_k``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE_KEY = ("file_name",)


def approx_vocabulary_size(
    tokens: DataFrame, keys: Sequence[str] = FILE_KEY, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct words per corpus (relative standard deviation ``rsd``)."""
    return tokens.groupBy(*keys).agg(
        F.approx_count_distinct("word", rsd).cast("long").alias("vocabulary_estimate")
    )


def approx_length_quantiles(
    tokens: DataFrame,
    keys: Sequence[str] = FILE_KEY,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Word-length quantiles per corpus; rank error at most 1 / accuracy."""
    q = F.percentile_approx(F.length("word"), list(probabilities), accuracy)
    names = [f"p{round(p * 100)}" for p in probabilities]
    return tokens.groupBy(*keys).agg(q.alias("_q")).select(
        *keys, *(F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names))
    )


def length_quantiles_from_histogram(
    histogram: DataFrame,
    keys: Sequence[str] = FILE_KEY,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
) -> DataFrame:
    """Word-length quantiles per corpus from (keys, word_length, tokens) rows.

    Word lengths take few distinct values, so the histogram has few rows per
    corpus and the quantiles come out exact: for probability p, the smallest
    length whose cumulative token count reaches p * N.  The window runs over
    one corpus's histogram, never over its tokens.
    """
    upto = Window.partitionBy(*keys).orderBy("word_length").rowsBetween(Window.unboundedPreceding, 0)
    cum = histogram.select(
        *keys,
        "word_length",
        F.sum("tokens").over(upto).alias("_cum"),
        F.sum("tokens").over(Window.partitionBy(*keys)).alias("_n"),
    )
    names = [f"p{round(p * 100)}" for p in probabilities]
    return cum.groupBy(*keys).agg(
        *(
            F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_n"), F.col("word_length"))).cast("int").alias(n)
            for p, n in zip(probabilities, names)
        )
    )


def approx_top_words(
    tokens: DataFrame, keys: Sequence[str] = FILE_KEY, k: int = 20, tracked: int = 10_000
) -> DataFrame:
    """The k most frequent words per corpus with estimated counts.

    Each corpus keeps at most ``tracked`` counters, in the map-side step as in
    the final one.  A corpus with no more distinct words than that gets exact
    counts; otherwise a count is off by at most about 3 / ``tracked`` of the
    corpus's tokens.
    """
    found = tokens.groupBy(*keys).agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("_top"))
    return found.select(*keys, F.explode("_top").alias("_t")).select(
        *keys, F.col("_t.item").alias("word"), F.col("_t.count").alias("estimated_count")
    )


def vocabulary_summaries(tokens: DataFrame, key: str = "book_id", log2_buckets: int = 14) -> DataFrame:
    """(key, total_words, vocabulary): one summary per book that can be merged with others.

    The sketch has a standard error of about 0.8% with 2**14 buckets, however many
    summaries are merged, and takes 16 KB at most.
    """
    return tokens.groupBy(key).agg(F.count("*").alias("total_words"), F.hll_sketch_agg("word", F.lit(log2_buckets)).alias("vocabulary"))


def vocabulary_by_group(summaries: DataFrame, books: DataFrame) -> DataFrame:
    """Tokens and estimated distinct words of every subject and language, of each alone, and of all books.

    ``books`` holds book_id once, with its ``subjects`` and ``languages``.  NULL in the result
    stands for all; NULL elements don't count.  A book counts once in each group.
    """
    names = lambda c: F.array_distinct(F.array_compact(F.coalesce(c, F.array().cast("array<string>"))))
    pair = lambda subject, language: F.struct(subject.alias("subject"), language.alias("language"))
    every = F.lit(None).cast("string")
    with_all = lambda c: F.concat(names(c), F.array(every))
    groups = F.flatten(F.transform(with_all("subjects"), lambda s: F.transform(with_all("languages"), lambda l: pair(s, l))))
    return (
        summaries.join(books.select("book_id", groups.alias("_groups")), "book_id")
        .select("total_words", "vocabulary", F.inline("_groups"))
        .groupBy("subject", "language")
        .agg(F.sum("total_words").alias("total_words"), F.hll_sketch_estimate(F.hll_union_agg("vocabulary")).alias("vocabulary_estimate"))
    )
