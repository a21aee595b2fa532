"""Inputs at the edge of the parsing and cleaning rules, with results worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import catalog
from lexiscope.sources.responses import parse_catalog


def test_text_after_the_json_object_makes_a_response_invalid(spark):
    good = '{"count": 1, "results": [{"id": 5, "title": "t"}]}'
    rows = [(1, 200, good), (2, 200, good + " trailing"), (3, 200, good[:-1]), (4, 200, None), (5, 200, good + ", {}")]
    parsed = parse_catalog(spark.createDataFrame(rows, "response_id long, http_status int, payload string"))
    assert [(r["response_id"], r["book_id"]) for r in parsed.collect()] == [(1, 5)]


def test_capital_sigma_ends_no_word(spark):
    assert spark.range(1).select(T.lowercase(F.lit("\u039f\u0394\u039f\u03a3"))).first()[0] == "\u03bf\u03b4\u03bf\u03c3"


def test_lowest_valid_tier_wins(spark):
    pairs = spark.createDataFrame([(1, 0, "a", "b"), (1, 1, "c", "d"), (2, 0, "a", "b"), (2, 1, "e", "")], "request_id long, slot int, first string, last string")
    hits = [(1, "a", "b", True, 7, "one"), (2, "a", "b", True, 8, "two"), (1, "c", "d", False, 9, "wrong"), (2, "c", "d", True, 10, "right")]
    checked = spark.createDataFrame([(t, f, l, v, b, n) for t, f, l, v, b, n in hits], "tier int, first string, last string, valid boolean, book_id long, title string")
    found = catalog.resolve(pairs, checked)
    want = {(1, 0, catalog.STATUS_COMPLETE, 7), (1, 1, catalog.STATUS_PARTIAL, 10), (2, 0, catalog.STATUS_COMPLETE, 7), (2, 1, catalog.STATUS_NOT_FOUND, None)}
    assert {(r["request_id"], r["slot"], r["status"], r["book_id"]) for r in found.collect()} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1


def test_word_pattern_runs_once_per_chunk(spark):
    words = spark.createDataFrame([("well-known the",)], "line string").select(F.explode(T.chunk_words(F.col("line"))).alias("w"))
    assert words._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert [r["w"] for r in words.collect()] == ["known"]
