"""The search for typed authors: exact, and without comparing look-alike names with every book."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from lexiscope.operators import catalog as C
from lexiscope.plans import catalog_queries as cq
from lexiscope.sources.storage import stored
from lexiscope.streaming import request_outcomes

BOOKS = "book_id long, title string, authors array<struct<name string>>, formats map<string,string>, download_count long"
QUERIES = "tier int, first string, last string, terms array<string>"
SYLLABLES = ("tor", "ren", "gal", "mor", "ist", "vel", "dun", "kay")


def catalogue(spark, rows):
    return C.searchable_books(spark.createDataFrame([(i, title, [(name,) for name in names], None, 1) for i, (title, names) in enumerate(rows)], BOOKS))


def test_matches_equal_a_search_of_every_book(spark):
    long = "x" * 20 + "longest"
    rows = [
        ("The Complete Works of Ann Lee", ["Lee, Ann"]), (None, ["Leeward, Joanna"]), ("annleeann", []), ("Ann Lee\tOf", [None]),
        (long.upper(), ["ΟΔΥΣΣΕΥΣ Ann"]), ("", []), ("x" * 20 + "other", ["longest"]), ("lee-ann, ,a", ["Ann"]),
    ]
    names = [("ann", "lee"), ("a", "lee"), ("ann", ""), (long, "ann"), ("x" * 17, "longest"), ("οδυσσευς", "ann"), (",", "a"), ("no", "ann")]
    terms = [(tier, a, b, (["complete", "works"] if tier == 1 else []) + [a, b]) for tier in (1, 2) for a, b in names]
    books = catalogue(spark, rows)
    found = C.match_books(spark.createDataFrame(terms, QUERIES), books)
    fields = {r.book_id: r.fields for r in books.collect()}
    wanted = {(t, a, b, i) for t, a, b, all_ in terms for i, f in fields.items() if all(any(x in y for y in f) for x in all_)}
    got = [(r.tier, r.first, r.last, r.book_id) for r in found.collect()]
    assert sorted(got) == sorted(wanted)


def test_only_books_with_both_names_are_candidates(spark):
    # Every first name meets every last name once, so that each single name is in six books.
    names = list(itertools.product(("anna", "bert", "carl", "dora", "emil", "fred"), ("hill", "iron", "jump", "king", "lamb", "moss")))
    books = catalogue(spark, [(None, [f"{last}, {first}"]) for first, last in names])
    queries = stored(C.author_queries(spark.createDataFrame(names, "first string, last string")), "queries")
    found = C.candidate_books(queries, books, C.word_index(books))
    assert sorted((r.tier, r.first, r.last, r.book_id) for r in found.collect()) == [(C.TIER_ANY, *name, i) for i, name in enumerate(names)]


def test_stream_index_is_stored_with_its_true_size(spark, scratch_dir):
    resolver = request_outcomes._Resolver(catalogue(spark, [("A Title", ["Lee, Ann"])]).drop("fields"), scratch_dir)
    assert all(table.inputFiles() for table in (resolver.books, *resolver.index))


@pytest.fixture(scope="module")
def alike(spark, tmp_path_factory):
    """512 books by authors whose names share all their syllables, and a request for each author."""
    folder = str(tmp_path_factory.mktemp("alike"))
    names = ["".join(x) for x in itertools.product(SYLLABLES, repeat=3)]
    pairs = list(zip(names, names[100:] + names[:100]))
    uri = lambda i: f"https://texts.example/{i}.txt"
    tables = {
        "catalog": ([(i, f"Book {i}", [(f"{b}, {a}",)], {"text/plain": uri(i)}, 1) for i, (a, b) in enumerate(pairs)], BOOKS),
        "author_requests": ([(i, i, f"{a} {b}, {a} {b}") for i, (a, b) in enumerate(pairs)], "request_id long, session_id long, line string"),
        "book_texts": ([(i, uri(i), 200, "text/plain", "garden") for i in range(len(pairs))], "fetch_id long, uri string, http_status int, content_type string, body string"),
        "search_responses": ([], "response_id long, request_id long, slot int, tier int, query_url string, fetched_at timestamp, http_status int, payload string"),
    }
    for name, (rows, schema) in tables.items():
        frame = spark.createDataFrame(rows, schema)
        if name in ("author_requests", "book_texts"):
            frame = frame.selectExpr("*", f"timestamp'2024-01-01' as {'submitted_at' if name == 'author_requests' else 'fetched_at'}")
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


#: Queries that search the catalogue for typed authors, and their rows for 512 requests of the same author twice.
SEARCHES = {
    "resolve_books": 1024,
    "complete_pairs": 512,
    "search_any_works": 1024,
    "search_complete_works": 0,
    "request_rejections": 0,
    "compare_authors": 1024,
    "top_hit": 1024,
    "first_complete_request": 512,
    "download_queue": 0,
    "validate_author": 1024,
    "compare_top_words": 1024,
    "compare_length_shares": 3072,
    "resolution_summary": 2,
    "suggest_authors": 0,
    "catalog_at_request": 1024,
}


@pytest.mark.parametrize("name", SEARCHES)
def test_names_alike_meet_few_books(spark, alike, monkeypatch, name):
    met, tasks = [], []

    def counted(*args, search=C.candidate_books):
        found = stored(search(*args).withColumn("_task", F.spark_partition_id()), "candidates")
        met.append(found.count())
        tasks.append(found.select("_task").distinct().count())
        return found.drop("_task")

    monkeypatch.setattr(C, "candidate_books", counted)
    assert getattr(cq, name)(spark, alike).count() == SEARCHES[name]
    # Both searches of 512 authors: each meets the one book that has the whole name, or none.
    assert len(met) == 1 and met[0] <= 2 * 512
    # Small tables have many candidates, so that all tasks take part, and not one for each small file.
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]
