"""Queries over book_lines compared with their reference SQL, plus laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscope.plans import corpus_queries as Q
from lexiscope.plans.corpus_sql import REFERENCE_SQL

from .oracle import assert_same_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf01, name):
    n = assert_same_rows(getattr(Q, name)(spark, sf01), sf01, REFERENCE_SQL[name])
    assert n > 0


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(Q, name)(spark, odd), odd, REFERENCE_SQL[name])


def test_profile_laws(spark, sf01):
    p = Q.corpus_profile(spark, sf01)
    bad = p.where(
        (F.col("small_words") + F.col("medium_words") + F.col("large_words") != F.col("total_words"))
        | (F.col("complex_words") != F.col("medium_words") + F.col("large_words"))
        | (F.col("vocabulary_size") > F.col("total_words"))
        | (F.col("fog_index") < 0.4)
        | (F.col("smog_grade") < 3)
    )
    assert bad.count() == 0


def test_author_total_is_sum_of_files(spark, sf01):
    from lexiscope.plans.profiles import author_of_book

    lines = spark.read.parquet(f"{sf01}/book_lines.parquet").select("file_name", "book_id").distinct()
    per_file = Q.corpus_profile(spark, sf01).join(lines, "file_name")
    authors = author_of_book(spark.read.parquet(f"{sf01}/catalog.parquet"))
    expected = per_file.join(authors, "book_id").groupBy("author").agg(F.sum("total_words").alias("n"))
    got = Q.author_profile(spark, sf01).select("author", F.col("total_words").alias("n"))
    assert sorted(expected.collect()) == sorted(got.collect())


def test_rank_words_independent_of_partitioning(spark, sf01):
    from lexiscope.operators.frequency import rank_words
    from lexiscope.plans.profiles import file_word_counts

    counts = file_word_counts(spark.read.parquet(f"{sf01}/book_lines.parquet"))
    a = sorted(rank_words(counts, num_partitions=3).collect())
    b = sorted(rank_words(counts.repartition(17), num_partitions=29).collect())
    assert a == b


@pytest.mark.parametrize("options", [{}, {"fragments": "all"}, {"links_first": True}])
def test_chunk_first_counts_equal_token_counts(spark, odd, options):
    from lexiscope.operators.frequency import line_word_counts, word_counts
    from lexiscope.operators.tokens import tokenize
    from lexiscope.sources.tables import distinct_lines

    lines = distinct_lines(spark.read.parquet(f"{odd}/book_lines.parquet"))
    expected = word_counts(tokenize(lines, ("file_name",), **options))
    got = line_word_counts(lines, ("file_name",), **options)
    assert sorted(got.collect()) == sorted(expected.collect())


def test_profile_independent_of_partitioning(spark, odd):
    from lexiscope.plans.profiles import corpus_profile

    lines = spark.read.parquet(f"{odd}/book_lines.parquet")
    a = sorted(corpus_profile(lines).collect())
    b = sorted(corpus_profile(lines.repartition(13, "line_no")).collect())
    c = sorted(corpus_profile(lines.union(lines).coalesce(1)).collect())
    assert a == b == c
