"""Word frequencies, length classes, rankings and top-k lists.

All operators take ``keys``: the columns that name a corpus (a file, an
author, a download).  Any number of corpora are handled in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions import patterns as P
from lexiscope.functions import text as T
from lexiscope.sources.storage import reliable_checkpoint

FILE_KEY = ("file_name",)
CLASS_ORDER = ("small", "medium", "large")


def word_counts(tokens: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """One row per (keys, word) with ``count``, the number of its tokens.

    A hash aggregate with a map-side partial step: a frequent word, or one
    very large corpus, is combined before the shuffle.
    """
    return tokens.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def line_word_counts(
    lines: DataFrame,
    keys: Sequence[str] = FILE_KEY,
    stop_words=None,
    text_col: str = "line",
    fragments: str = T.KEEP_LAST,
    links_first: bool = False,
) -> DataFrame:
    """(keys, word, count) of lines, cleaning each distinct chunk once.

    A chunk's token depends only on the chunk, and text repeats chunks
    heavily, so raw chunks are counted first (a cheap split and a map-side
    partial aggregate), the cleaning rules run once per distinct
    (corpus, chunk), and the counts are summed per word.  The result equals
    ``word_counts(tokenize(lines, keys))``; the regular expressions, the
    costly part, run on a small fraction of the chunks.
    """
    words = chunk_counted_words(lines, keys, stop_words, text_col, fragments, links_first)
    return words.groupBy(*keys, "word").agg(F.sum("n").cast("long").alias("count"))


def chunk_counted_words(
    lines: DataFrame,
    keys: Sequence[str] = FILE_KEY,
    stop_words=None,
    text_col: str = "line",
    fragments: str = T.KEEP_LAST,
    links_first: bool = False,
) -> DataFrame:
    """(keys, word, n): the tokens of each distinct (corpus, chunk), n times.

    A word may appear on several rows (``king,`` and ``king.`` both give
    ``king``); summing n per word gives the word counts.
    """
    chunks = lines.select(*keys, F.explode(T.line_chunks(F.col(text_col))).alias("chunk"))
    per_chunk = chunks.groupBy(*keys, "chunk").agg(F.count(F.lit(1)).alias("n"))
    return per_chunk.select(
        *keys, "n", F.explode(T.chunk_words(F.col("chunk"), stop_words, fragments, links_first)).alias("word")
    )


def _wlen(pad: int) -> F.Column:
    return T.measured_length("word", pad)


def small_words(counts: DataFrame, pad: int = P.LENGTH_PAD) -> DataFrame:
    """Rows whose word has wlen <= 7 (1 to 6 characters with the default pad)."""
    return counts.where(_wlen(pad) <= P.SMALL_MAX_WLEN)


def medium_words(counts: DataFrame, pad: int = P.LENGTH_PAD) -> DataFrame:
    """Rows whose word has 7 < wlen <= 14 (7 to 13 characters)."""
    wlen = _wlen(pad)
    return counts.where((wlen > P.SMALL_MAX_WLEN) & (wlen <= P.MEDIUM_MAX_WLEN))


def large_words(counts: DataFrame, pad: int = P.LENGTH_PAD) -> DataFrame:
    """Rows whose word has wlen > 14 (14 or more characters)."""
    return counts.where(_wlen(pad) > P.MEDIUM_MAX_WLEN)


def with_length_class(counts: DataFrame, pad: int = P.LENGTH_PAD) -> DataFrame:
    """Adds ``length_class``: small, medium or large."""
    return counts.withColumn("length_class", T.length_class(_wlen(pad)))


def length_class_totals(
    counts: DataFrame, keys: Sequence[str] = FILE_KEY, pad: int = P.LENGTH_PAD
) -> DataFrame:
    """Tokens (not distinct words) per length class, one row per corpus."""
    wlen = _wlen(pad)
    zero = F.lit(0).cast("long")

    def tokens_where(cond):
        return F.sum(F.when(cond, F.col("count")).otherwise(zero)).cast("long")

    return counts.groupBy(*keys).agg(
        tokens_where(wlen <= P.SMALL_MAX_WLEN).alias("small_words"),
        tokens_where((wlen > P.SMALL_MAX_WLEN) & (wlen <= P.MEDIUM_MAX_WLEN)).alias("medium_words"),
        tokens_where(wlen > P.MEDIUM_MAX_WLEN).alias("large_words"),
    )


def length_distribution(totals: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """The three class totals as labelled rows: (keys, length_class, tokens)."""
    return totals.unpivot(
        list(keys),
        [F.col(f"{c}_words").alias(c) for c in CLASS_ORDER],
        "length_class",
        "tokens",
    )


def length_class_shares(totals: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """Each class's tokens and share of the corpus's tokens (pie-chart data)."""
    total = F.col("small_words") + F.col("medium_words") + F.col("large_words")
    stacked = length_distribution(totals.withColumn("_total", total), [*keys, "_total"])
    return stacked.select(
        *keys,
        "length_class",
        "tokens",
        F.try_divide(F.col("tokens").cast("double"), F.col("_total")).alias("share"),
    )


def _frequency_order() -> list:
    return [F.col("count").desc(), F.col("word").asc()]


def top_words(
    counts: DataFrame, keys: Sequence[str] = FILE_KEY, k: int = 20, extra: Sequence[str] = ()
) -> DataFrame:
    """The k most frequent words per corpus, with ``rank`` 1..k.

    Ties are broken by word in code-point order.  ``row_number`` under a
    ``rank <= k`` filter is planned as a window group limit: each map task
    keeps only its own top k per corpus before the shuffle, so a huge corpus
    sends at most k rows per task.
    """
    w = Window.partitionBy(*keys, *extra).orderBy(*_frequency_order())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_words_by_class(
    counts: DataFrame, keys: Sequence[str] = FILE_KEY, k: int = 20, pad: int = P.LENGTH_PAD
) -> DataFrame:
    """The k most frequent words of each length class of each corpus."""
    ranked = top_words(with_length_class(counts, pad), keys, k, extra=("length_class",))
    return ranked.select(*keys, "length_class", "word", "count", "rank")


def word_cloud_weights(counts: DataFrame, keys: Sequence[str] = FILE_KEY, k: int = 200) -> DataFrame:
    """The k most frequent words per corpus and weight = count / largest count."""
    top = top_words(counts, keys, k)
    biggest = F.max("count").over(Window.partitionBy(*keys))
    return top.select(
        *keys, "word", "count", "rank", (F.col("count") / biggest).alias("weight")
    )


def word_length_histogram(counts: DataFrame, keys: Sequence[str] = FILE_KEY) -> DataFrame:
    """Tokens and distinct words per (keys, word_length in characters)."""
    return counts.groupBy(*keys, F.length("word").alias("word_length")).agg(
        F.sum("count").cast("long").alias("tokens"),
        F.count(F.lit(1)).alias("distinct_words"),
    )


def rank_words(
    counts: DataFrame, keys: Sequence[str] = FILE_KEY, num_partitions: int | None = None
) -> DataFrame:
    """Every word of each corpus with its 1-based ``rank`` by frequency.

    A window per corpus would sort a whole vocabulary in one task, and one
    corpus may hold a third of all words.  Instead the table is range-
    partitioned on (keys, count desc, word), which splits a large corpus over
    many partitions, and numbered within each partition.  A small table with
    one row per (partition, corpus) gives each block the number of the
    corpus's rows in earlier partitions; rank = that offset + position in the
    block.  The numbered table is checkpointed so that the ids stay fixed if
    tasks are re-run.
    """
    spark = counts.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [*(F.col(k) for k in keys), *_frequency_order()]
    numbered = reliable_checkpoint(
        counts.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", 33))
    )
    renamed = [f"_key{i}" for i in range(len(keys))]
    blocks = numbered.groupBy(
        F.col("_part").alias("_bpart"), *(F.col(k).alias(r) for k, r in zip(keys, renamed))
    ).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*renamed).orderBy("_bpart").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    cond = [F.col("_part") == F.col("_bpart")] + [
        F.col(k).eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)
    ]
    rank = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return numbered.join(blocks, cond).select(*keys, "word", "count", rank.cast("int").alias("rank"))


def keywords(counts: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The k words of each corpus that are most over-used against all other corpora.

    ``counts`` is (key, word, count).  Words rank by their log-likelihood ratio,
    ties in word order; only words with a larger share of this corpus than of the
    others qualify.  Returns (key, word, count, other_count, score, rank), and no
    rows when there is only one corpus.
    """
    own = counts.groupBy(key).agg(F.sum("count").alias("_own"))
    everywhere = counts.groupBy("word").agg(F.sum("count").alias("_all"))
    # Doubles, as products of two counts of a large corpus exceed whole numbers of 64 bits.
    a, n = F.col("count").cast("double"), F.col("_own").cast("double")
    b, m = F.col("other_count").cast("double"), (F.col("_total") - F.col("_own")).cast("double")
    expected = (a + b) / F.col("_total")
    term = lambda x, of: F.when(x > 0, x * F.log(x / (of * expected))).otherwise(0.0)
    scored = (
        counts.join(own, key).join(everywhere, "word")
        .withColumns({"other_count": F.col("_all") - a, "_total": counts.agg(F.sum("count")).scalar()})
        .where((m > 0) & (a * m > b * n))
        .withColumn("score", 2 * (term(a, n) + term(b, m)))
    )
    best = Window.partitionBy(key).orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        key, "word", "count", "other_count", "score", "rank"
    )
