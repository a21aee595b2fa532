"""Keywords in context, word trends and the significance of comparisons, against plain versions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiscope.operators import passages, significance, trends
from lexiscope.plans import catalog_queries as CQ
from lexiscope.plans import corpus_queries as Q


def test_passages_run_on_across_lines(spark):
    lines = [("f", 1, "The Sea,  was \t calm—", "x"), ("f", 2, "", "x"), ("f", 5, "a SEA of 12 ships\r", "x"), ("g", 1, "sea", "y"), ("g", 2, "hill", None)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string, author string")
    keywords = spark.createDataFrame([("x", "sea"), ("x", "ships"), ("y", "hill")], "author string, word string")
    got = passages.keyword_passages(table, keywords, span=2).collect()
    assert sorted(map(tuple, got)) == [
        ("x", "sea", "f", 1, "The Sea, was calm"),
        ("x", "sea", "f", 3, "calm a SEA of 12"),
        ("x", "ships", "f", 4, "of 12 ships"),
    ]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_passages_do_not_depend_on_blocks(spark, block):
    r = np.random.default_rng(3)
    lines = [(f, int(n), " ".join(r.choice(["Sea", "hill.", "12", "the", "oak"], r.integers(0, 9)))) for f in "ab" for n in range(1, 40)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string").withColumn("author", F.lit("x"))
    got = passages.keyword_passages(table, spark.createDataFrame([("x", "sea")], "author string, word string"), 4, block=block).collect()
    want = []
    for f in "ab":
        chunks = [c for name, _, line in lines if name == f for c in line.split()]
        places = [i for i, c in enumerate(chunks) if c not in ("12", "the")]
        want += [("x", "sea", f, no, " ".join(chunks[max(0, i - 4):i + 5])) for no, i in enumerate(places, 1) if chunks[i] == "Sea"]
    assert want and sorted(map(tuple, got)) == sorted(want)


def test_as_many_passages_as_the_keyword_counts(spark, odd):
    got = Q.keyword_passages(spark, odd).collect()
    assert Counter((x.author, x.word) for x in got) == {(x.author, x.word): x["count"] for x in Q.author_keywords(spark, odd).collect()}
    assert len({(x.file_name, x.word_no) for x in got}) == len(got)
    assert all(x.word in re.sub("Σ", "σ", x.passage).lower() for x in got)


def test_trends_by_hand(spark):
    counts = [("sea", -50, 1), ("hill", -50, 3), ("sea", -40, 2), ("hill", 0, 5), ("sea", 10, 1), ("hill", 10, 1)]
    table = spark.createDataFrame(counts, "word string, decade int, count long")
    got = {(x.word, x.decade): (x.share, x.smoothed_share) for x in trends.word_trends(table, span=10).collect()}
    assert got == {
        ("sea", -50): (0.25, 0.625), ("sea", -40): (1.0, 0.625), ("sea", 10): (0.5, 0.25),
        ("hill", -50): (0.75, 0.375), ("hill", 0): (1.0, 0.75), ("hill", 10): (0.5, 0.75),
    }
    assert all(x.share == x.smoothed_share for x in trends.word_trends(table, span=0).collect())


def test_decades_round_down(spark):
    books = [(1, [("a", -43)]), (1, [("a", -43)]), (2, [("b", 1809), ("c", 1700)]), (3, [("d", None)]), (4, []), (5, None), (6, [("e", -40)]), (7, [(None, 7)])]
    table = spark.createDataFrame(books, "book_id long, authors array<struct<name string, birth_year int>>")
    assert {tuple(x) for x in trends.decade_of_book(table).collect()} == {(1, -50), (2, 1800), (6, -40), (7, 0)}


def test_shares_of_a_decade_sum_to_one(spark, odd):
    shares = defaultdict(float)
    for x in Q.word_trends(spark, odd).collect():
        shares[x.decade] += x.share
    assert shares and all(total == pytest.approx(1) for total in shares.values())


def test_chance_equals_trying_every_split():
    r = np.random.default_rng(2)
    first, second = r.normal(0, 1, (9, 3)), r.normal([0, 0.5, 2], 1, (7, 3))
    rows, want = np.concatenate([first, second]), np.zeros(3)
    observed = abs(first.mean(axis=0) - second.mean(axis=0))
    splits = list(combinations(range(16), 9))
    for chosen in splits:
        inside = np.isin(np.arange(16), chosen)
        want += abs(rows[inside].mean(axis=0) - rows[~inside].mean(axis=0)) >= observed - 1e-9
    want /= len(splits)
    assert significance.chance_of_difference(first, second) == pytest.approx(want)
    assert significance.chance_of_difference(first, second, splits=10_000) == pytest.approx(want, abs=0.02)
    assert significance.chance_of_difference(first, first).tolist() == [1, 1, 1]


def test_only_full_passages_are_scored(spark):
    texts = spark.createDataFrame([(1, "﻿sea hill sea\nelephants oak"), (2, "sea"), (3, None)], "fetch_id long, text string")
    (row,) = significance.passage_scores(texts, "fetch_id", 2).collect()
    fog = lambda n, v, c: 0.4 * (n / v + c / n * 100)
    assert row.fetch_id == 1 and [x[0] for x in row._scores] == pytest.approx([fog(2, 2, 0), fog(2, 2, 1)])


def test_every_comparison_with_passages_is_tested(spark, sf01):
    got = CQ.comparison_significance(spark, sf01).collect()
    books = defaultdict(set)
    for x in CQ.compare_authors(spark, sf01).collect():
        books[x.request_id].add((x.uri, x.total_words >= 200))
    full = {request for request, texts in books.items() if all(enough for _, enough in texts)}
    assert full and Counter(x.request_id for x in got) == dict.fromkeys(full, 3)
    assert all(0 < x.p_value <= 1 for x in got)
    assert all(x.p_value == 1 for x in got if len(books[x.request_id]) == 1)
