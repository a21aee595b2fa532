"""Queries over the mirrored text files (``book_lines``), one corpus per file.

Each function takes a SparkSession and the folder that holds the tables
(``{base}/{table}.parquet``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import frequency as freq
from lexiscope.operators import passages, phrases, reading_order, sentences, similarity, trends
from lexiscope.operators import readability as R
from lexiscope.operators import sketches
from lexiscope.operators import tokens as tok
from lexiscope.plans import profiles
from lexiscope.sources.storage import reliable_checkpoint, scratch_path, stored
from lexiscope.sources.tables import distinct_books, distinct_lines, read_table

FILE = ("file_name",)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "book_lines")


def _counts(spark: SparkSession, base: str) -> DataFrame:
    return profiles.file_word_counts(_lines(spark, base))


# Cleaning steps, one query per step.


def lowercase(spark: SparkSession, base: str) -> DataFrame:
    """Distinct lines, leading U+FEFF removed, lower-cased."""
    return tok.lowercase_lines(distinct_lines(_lines(spark, base)))


def replace_em_dash(spark: SparkSession, base: str) -> DataFrame:
    """Lower-cased lines with each em dash turned into a space."""
    return tok.replace_em_dashes(lowercase(spark, base))


def split_chunks(spark: SparkSession, base: str) -> DataFrame:
    """Each cleaned line cut into chunks at single spaces."""
    return tok.split_line_chunks(replace_em_dash(spark, base))


def explode_chunks(spark: SparkSession, base: str) -> DataFrame:
    """One row per chunk, with its position in the line."""
    return tok.explode_chunks(split_chunks(spark, base))


def strip_punctuation(spark: SparkSession, base: str) -> DataFrame:
    """Chunks with ASCII punctuation replaced by spaces."""
    return tok.strip_punctuation(explode_chunks(spark, base))


def strip_digits(spark: SparkSession, base: str) -> DataFrame:
    """Chunks with runs of decimal digits replaced by one space."""
    return tok.strip_digits(explode_chunks(spark, base))


def strip_urls(spark: SparkSession, base: str) -> DataFrame:
    """Chunks with http(s) links replaced by one space."""
    return tok.strip_urls(explode_chunks(spark, base))


def scrub_text(spark: SparkSession, base: str) -> DataFrame:
    """Chunks after punctuation, digit and link removal."""
    return tok.scrub_chunks(explode_chunks(spark, base))


def remove_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Each scrubbed chunk reduced to its last non-stop fragment."""
    return tok.remove_stopwords(scrub_text(spark, base))


def drop_empty(spark: SparkSession, base: str) -> DataFrame:
    """Token rows: chunks that left a word."""
    return tok.drop_empty(remove_stopwords(spark, base))


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """All tokens of the distinct mirrored lines, fused in one projection."""
    return profiles.file_tokens(_lines(spark, base))


# Frequencies and length classes.


def word_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each word occurs in each file."""
    return _counts(spark, base)


def small_words(spark: SparkSession, base: str) -> DataFrame:
    """Frequency rows of words with 1 to 6 characters."""
    return freq.small_words(_counts(spark, base))


def medium_words(spark: SparkSession, base: str) -> DataFrame:
    """Frequency rows of words with 7 to 13 characters."""
    return freq.medium_words(_counts(spark, base))


def large_words(spark: SparkSession, base: str) -> DataFrame:
    """Frequency rows of words with 14 or more characters."""
    return freq.large_words(_counts(spark, base))


def length_class_totals(spark: SparkSession, base: str) -> DataFrame:
    """Tokens per length class, one row per file."""
    return freq.length_class_totals(_counts(spark, base))


def length_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Length-class totals as three labelled rows per file."""
    return freq.length_distribution(length_class_totals(spark, base))


def length_class_shares(spark: SparkSession, base: str) -> DataFrame:
    """Each length class's share of a file's tokens."""
    return freq.length_class_shares(length_class_totals(spark, base))


def word_length_histogram(spark: SparkSession, base: str) -> DataFrame:
    """Tokens and distinct words per word length per file."""
    return freq.word_length_histogram(_counts(spark, base))


def rank_words(spark: SparkSession, base: str) -> DataFrame:
    """Every word of each file ranked by frequency, ties by word."""
    return freq.rank_words(_counts(spark, base))


def top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each file."""
    return freq.top_words(_counts(spark, base), FILE, k).select(
        "file_name", "word", "count", "rank"
    )


def top_words_by_class(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k most frequent words of each length class of each file."""
    return freq.top_words_by_class(_counts(spark, base), FILE, k)


def word_cloud_weights(spark: SparkSession, base: str, k: int = 200) -> DataFrame:
    """The k most frequent words of each file with relative weights."""
    return freq.word_cloud_weights(_counts(spark, base), FILE, k)


# Measures and scores.


def _measures(spark: SparkSession, base: str) -> DataFrame:
    return R.measures(_counts(spark, base))


def total_words(spark: SparkSession, base: str) -> DataFrame:
    """N: tokens per file."""
    return _measures(spark, base).select("file_name", "total_words")


def vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    """V: exact distinct words per file."""
    return _measures(spark, base).select("file_name", "vocabulary_size")


def total_letters(spark: SparkSession, base: str) -> DataFrame:
    """L: sum of measured word lengths per file, and the mean."""
    return _measures(spark, base).select(
        "file_name", "total_letters", R.mean_word_length().alias("mean_word_length")
    )


def complex_words(spark: SparkSession, base: str) -> DataFrame:
    """C: tokens of seven or more characters per file, and their percentage."""
    return _measures(spark, base).select(
        "file_name", "complex_words", R.complex_percent().alias("complex_percent")
    )


def fog_index(spark: SparkSession, base: str) -> DataFrame:
    """The project's fog-index variant per file."""
    return _measures(spark, base).select("file_name", R.fog_index().alias("fog_index"))


def coleman_liau(spark: SparkSession, base: str) -> DataFrame:
    """The project's Coleman-Liau variant per file."""
    return _measures(spark, base).select("file_name", R.coleman_liau().alias("coleman_liau"))


def smog_grade(spark: SparkSession, base: str) -> DataFrame:
    """The project's SMOG variant per file."""
    return _measures(spark, base).select("file_name", R.smog_grade().alias("smog_grade"))


def corpus_profile(spark: SparkSession, base: str) -> DataFrame:
    """All measures and scores of every mirrored file."""
    return profiles.corpus_profile(_lines(spark, base))


def author_profile(spark: SparkSession, base: str) -> DataFrame:
    """All measures and scores of every catalogue author's files together."""
    return profiles.author_profile(_lines(spark, base), read_table(spark, base, "catalog"))


def author_keywords(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k words that most set each author apart from all other authors together."""
    counts = profiles.author_word_counts(_lines(spark, base), read_table(spark, base, "catalog"))
    return freq.keywords(reliable_checkpoint(counts), "author", k)


def similar_authors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k other authors whose choice of words is most like each author's."""
    counts = profiles.author_word_counts(_lines(spark, base), read_table(spark, base, "catalog"))
    return similarity.similar_authors(reliable_checkpoint(counts), "author", k)


def author_phrases(spark: SparkSession, base: str, min_count: int = 5) -> DataFrame:
    """Refrains, set phrases and formulas: the word sequences that each author repeats."""
    authors = stored(profiles.author_of_book(read_table(spark, base, "catalog")), "authors")
    lines = distinct_lines(_lines(spark, base), with_book=True).join(authors, "book_id")
    return phrases.author_phrases(reading_order.placed_tokens(lines, ("author", "file_name")), min_count)


def keyword_passages(spark: SparkSession, base: str, k: int = 20, span: int = 8) -> DataFrame:
    """Every place where an author uses one of their keywords, with the words around it."""
    authors = stored(profiles.author_of_book(read_table(spark, base, "catalog")), "authors")
    lines = distinct_lines(_lines(spark, base), with_book=True).join(authors, "book_id", "left")
    return passages.keyword_passages(lines, author_keywords(spark, base, k), span)


def word_trends(spark: SparkSession, base: str, span: int = 20) -> DataFrame:
    """How the use of every word rises and falls with the authors' decade of birth."""
    lines = distinct_lines(_lines(spark, base), with_book=True).where(F.col("book_id").isNotNull())
    per_book = freq.line_word_counts(lines, ("book_id",)).join(stored(trends.decade_of_book(read_table(spark, base, "catalog")), "decades"), "book_id")
    return trends.word_trends(stored(per_book.groupBy("word", "decade").agg(F.sum("count").alias("count")), "decade-words"), span)


# Estimates for very large corpora.


def approx_vocabulary_size(spark: SparkSession, base: str) -> DataFrame:
    """Distinct words per file estimated with a HyperLogLog++ sketch.

    Copied lines hold the same words, so lines are read as stored, without
    the de-duplication shuffle; only the sketches are shuffled.
    """
    lines = _lines(spark, base).select("file_name", T.strip_bom("line").alias("line"))
    return sketches.approx_vocabulary_size(tok.tokenize(lines, FILE))


def approx_top_words(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Most frequent words per file from sketches of a fixed number of counters."""
    return sketches.approx_top_words(profiles.file_tokens(_lines(spark, base)), FILE, k)


def approx_word_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile word length per file.

    Tokens are counted per length, never per word, so the answer is exact and
    each file keeps one counter for each length that occurs in it.
    """
    lengths = profiles.file_tokens(_lines(spark, base)).groupBy("file_name", F.length("word").alias("word_length"))
    return sketches.length_quantiles_from_histogram(lengths.agg(F.count("*").alias("tokens")))


# Reading order: how texts develop, and sentences.


def scores_by_length(spark: SparkSession, base: str, step: int = 1000) -> DataFrame:
    """Each file's vocabulary and scores over its first 1000, 2000, ... tokens."""
    return reading_order.scores_by_length(distinct_lines(_lines(spark, base)), step)


def published_readability(spark: SparkSession, base: str) -> DataFrame:
    """The published fog, Coleman-Liau and SMOG grades of every file."""
    return sentences.published_readability(distinct_lines(_lines(spark, base)))


# Groups of books, from stored summaries.


def store_vocabulary_summaries(book_lines: DataFrame, folder: str) -> None:
    """Adds one vocabulary summary per book of ``book_lines`` to ``folder``; books already there must not come again."""
    lines = distinct_lines(book_lines, with_book=True).where(F.col("book_id").isNotNull())
    sketches.vocabulary_summaries(tok.tokenize(lines, ("book_id",))).write.mode("append").parquet(folder)


def vocabulary_by_subject(spark: SparkSession, base: str) -> DataFrame:
    """How rich the vocabulary of every subject and language is, from one stored summary per book."""
    folder = scratch_path(spark, "vocabulary-summaries")
    store_vocabulary_summaries(_lines(spark, base), folder)
    return sketches.vocabulary_by_group(spark.read.parquet(folder), distinct_books(read_table(spark, base, "catalog")))
