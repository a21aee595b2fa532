"""Small inputs whose results were worked out by hand, operator by operator."""

from __future__ import annotations

import datetime as dt
import glob
import os
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from lexiscope.operators import frequency as freq
from lexiscope.plans import catalog_queries as CQ
from lexiscope.sources import texts as X

#: A made-up shelf: (book_id, title, first author, plain-text URL, downloads).
BOOKS = [
    (1, "The Complete Works of Mina Harrow", "Harrow, Mina", "u1", 5),
    (2, "Complete Works of Harrow and friends, by Mina", "Other, Someone", "u2", 4),
    (3, "Letters", "Harrow, Mina", "u3", 900),
    (4, "Essays", "Bellman, Theo", None, 10),
    (5, "Poems", "Bellman, Theo", "u5", 10),
    (6, "More poems", "Bellman, Theo", "u6", None),
]
#: Made-up lines as typed: a good pair, capitals, too few names, nothing.
TYPED = [(1, "mina harrow, theo bellman"), (2, "MINA  harrow , theo bellman"), (3, "Mina harrow, nobody here"), (4, "mina harrow"), (5, None)]
NOW = dt.datetime(2026, 5, 1)


@pytest.fixture(scope="module")
def shelf(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shelf"))
    write = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    books = [(i, t, [(a, None, None)], [], ["en"], {"text/plain": u} if u else {"text/plain; charset=utf-8": "x"}, n, False, "Text") for i, t, a, u, n in BOOKS]
    write("catalog", books + books[:2], "book_id long, title string, authors array<struct<name string, birth_year int, death_year int>>, subjects array<string>, languages array<string>, formats map<string, string>, download_count long, copyright boolean, media_type string")
    write("author_requests", [(i, i, NOW, line) for i, line in TYPED], "request_id long, session_id long, submitted_at timestamp, line string")
    bodies = [(1, "u1", 0, 200, "text/plain", "old"), (2, "u1", 1, 200, "text/plain; charset=utf-8", "new\r\n"), (3, "u1", 2, 404, "text/html", "gone"), (4, "u5", 0, 200, "text/plain", "rhymes")]
    write("book_texts", [(f, u, NOW + dt.timedelta(days=d), s, c, b) for f, u, d, s, c, b in bodies], "fetch_id long, uri string, fetched_at timestamp, http_status int, content_type string, body string")
    return folder


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_typed_lines_give_two_names_each(spark, shelf):
    assert rows(CQ.parse_author_pairs(spark, shelf)) == [
        (1, 0, "mina", "harrow"), (1, 1, "theo", "bellman"),
        (3, 0, "Mina", "harrow"), (3, 1, "nobody", "here"),
    ]  # the second line has five tokens, as its comma stands alone


def test_searches_need_every_name(spark, shelf):
    assert rows(CQ.search_complete_works(spark, shelf), "request_id", "slot", "book_id") == [(1, 0, 1), (1, 0, 2), (3, 0, 1), (3, 0, 2)]
    assert rows(CQ.search_any_works(spark, shelf), "request_id", "slot", "book_id") == [
        (1, 0, 1), (1, 0, 2), (1, 0, 3), (1, 1, 4), (1, 1, 5), (1, 1, 6), (3, 0, 1), (3, 0, 2), (3, 0, 3)]


def test_first_hit_has_most_downloads_then_smallest_id(spark, shelf):
    assert rows(CQ.top_hit(spark, shelf), "request_id", "slot", "tier", "book_id") == [(1, 0, 1, 1), (1, 0, 2, 3), (1, 1, 2, 4), (3, 0, 1, 1), (3, 0, 2, 3)]


def test_chosen_books_and_their_texts(spark, shelf):
    # A typed capital never validates, and the fourth book has no format under exactly text/plain.
    assert rows(CQ.plain_text_uri(spark, shelf).na.fill("-")) == [(1, 0, 1, "u1"), (1, 1, 4, "-")]
    assert rows(CQ.attach_text(spark, shelf)) == [(1, 0, "u1", 2, "new\r\n")]


def words(spark, counts):
    return spark.createDataFrame([(f, w, n) for f, w, n in counts], "file_name string, word string, count long")


def test_length_classes_of_raw_tokens(spark):
    """Six, seven, thirteen and fourteen characters are the edges; tokens need no counts."""
    tokens = spark.createDataFrame([(w,) for w in ["a", "sixsix", "sixsix", "sevenss", "thirteenchars", "fourteenletter", "élégie"]], "word string")
    assert rows(freq.small_words(tokens)) == [("a",), ("sixsix",), ("sixsix",), ("élégie",)]
    assert rows(freq.medium_words(tokens)) == [("sevenss",), ("thirteenchars",)]
    assert rows(freq.large_words(tokens)) == [("fourteenletter",)]


COUNTS = [("f", "oak", 6), ("f", "elm", 6), ("f", "ash", 2), ("f", "chestnut", 4), ("f", "understandingly", 2), ("g", "yew", 1)]


def test_class_totals_as_rows_and_shares(spark):
    totals = freq.length_class_totals(words(spark, COUNTS))
    assert rows(freq.length_distribution(totals)) == [("f", "large", 2), ("f", "medium", 4), ("f", "small", 14), ("g", "large", 0), ("g", "medium", 0), ("g", "small", 1)]
    assert rows(freq.length_class_shares(totals)) == [
        ("f", "large", 2, 0.1), ("f", "medium", 4, 0.2), ("f", "small", 14, 0.7), ("g", "large", 0, 0.0), ("g", "medium", 0, 0.0), ("g", "small", 1, 1.0)]


def test_top_words_and_weights(spark):
    counts = words(spark, COUNTS)
    assert rows(freq.top_words(counts, k=3), "file_name", "rank", "word", "count") == [("f", 1, "elm", 6), ("f", 2, "oak", 6), ("f", 3, "chestnut", 4), ("g", 1, "yew", 1)]
    assert rows(freq.word_cloud_weights(counts, k=4), "file_name", "rank", "word", "weight") == [
        ("f", 1, "elm", 1.0), ("f", 2, "oak", 1.0), ("f", 3, "chestnut", 4 / 6), ("f", 4, "ash", 2 / 6), ("g", 1, "yew", 1.0)]
    assert rows(freq.top_words_by_class(counts, k=2)) == [
        ("f", "large", "understandingly", 2, 1), ("f", "medium", "chestnut", 4, 1), ("f", "small", "elm", 6, 1), ("f", "small", "oak", 6, 2), ("g", "small", "yew", 1, 1)]


def test_keywords_of_very_large_corpora(spark):
    n = 10**13
    counts = words(spark, [("a", "sea", 3 * n), ("a", "the", n), ("b", "the", n), ("b", "land", 2 * n)])
    found = rows(freq.keywords(counts, "file_name"), "file_name", "rank", "word", "other_count")
    assert found == [("a", 1, "sea", 0), ("b", 1, "land", 0), ("b", 2, "the", n)]


def test_text_files_hold_the_exact_texts(spark, scratch_dir):
    texts = {"a": "one\ntwo\r\n", "b/c": "no break", "d": "\n", "e": "﻿marked\r", "f": "", "g": "café\n\n", "h": "ends with é"}
    X.write_text_files(spark.createDataFrame(list(texts.items()), "uri string, text string"), f"{scratch_dir}/files")
    files = {}
    for path in glob.glob(f"{scratch_dir}/files/*/*.txt"):
        with open(path, "rb") as file:
            files[unquote(os.path.basename(os.path.dirname(path)).removeprefix("uri="))] = file.read()
    assert files == {k: v.encode() for k, v in texts.items() if v}
    assert rows(X.read_text_files(spark, f"{scratch_dir}/files").filter(F.col("uri") == "a")) == [("a", "one"), ("a", "two")]
