"""Catalogue records at the time of a request, vocabularies of groups, and visits, against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest

from lexiscope.operators import catalog as C
from lexiscope.operators import sketches
from lexiscope.plans import catalog_queries as CQ
from lexiscope.plans import corpus_queries as Q
from lexiscope.sources import responses as S
from lexiscope.sources.tables import distinct_books, read_table
from lexiscope.streaming import retry_visits
from lexiscope.streaming.request_outcomes import REQUESTS_SCHEMA

START = dt.datetime(2026, 1, 1)
RECORDS = "book_id long, fetched_at timestamp, response_id long, position int, title string, formats map<string,string>, download_count long"


def known_before(records, book, time):
    """The latest record of a book at a time."""
    seen = [r for r in records if r["book_id"] == book and r["fetched_at"] <= time]
    best = max(seen, key=lambda r: (r["fetched_at"], r["response_id"], -r["position"]), default=None)
    return (None,) * 5 if best is None else (best["fetched_at"], best["response_id"], best["title"], (best["formats"] or {}).get("text/plain"), best["download_count"])


def test_records_at_request_equal_a_search(spark):
    r = random.Random(1)
    at = lambda: START + dt.timedelta(minutes=r.randrange(300))
    popular = lambda: 1 if r.random() < 0.6 else r.randrange(2, 9)
    records = [(popular(), at(), r.randrange(40), n % 3, f"t{n}" if n % 5 else None, {"text/plain": f"u{n}"} if n % 3 else {"text/html": "h"}, n) for n in range(200)]
    records += [(1, START, 7, 2, "second", None, 1), (1, START, 7, 0, "first", None, None)]
    asked = [(n, n % 2, popular() if n % 9 else 99, at()) for n in range(300)] + [(300, 0, 1, START)]
    table = spark.createDataFrame(records, RECORDS)
    chosen = spark.createDataFrame(asked, "request_id long, slot int, book_id long, submitted_at timestamp")
    found = C.catalog_at_request(chosen, table)
    known = table.collect()
    assert {tuple(x) for x in found.collect()} == {(i, s, b, *known_before(known, b, t)) for i, s, b, t in asked}
    assert found.columns == ["request_id", "slot", "book_id", "seen_at", "response_id", "title", "uri", "download_count"]


def test_records_at_request_of_the_tables(spark, sf01):
    resolved = {(r["request_id"], r["slot"]): r["book_id"] for r in CQ.resolve_books(spark, sf01).collect() if r["book_id"] is not None}
    times = {r["request_id"]: r["submitted_at"] for r in read_table(spark, sf01, "author_requests").collect()}
    records = S.parse_catalog(read_table(spark, sf01, "search_responses"), keep=("fetched_at",)).collect()
    rows = CQ.catalog_at_request(spark, sf01).collect()
    assert {tuple(x) for x in rows} == {(i, s, b, *known_before(records, b, times[i])) for (i, s), b in resolved.items()}
    assert len(rows) == len(resolved)


def test_popular_author_is_split_over_tasks(spark):
    """A third of all requests name one author; the join that brings the hits back may split them."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        typed = spark.range(60000).repartition(8).selectExpr("id as request_id", "0 as slot", "if(id % 3 = 0, 'orrin', cast(id as string)) as first", "'x' as last")
        hits = spark.createDataFrame([(1, "orrin", "x", True, 5, "Works")], "tier int, first string, last string, valid boolean, book_id long, title string")
        resolved = C.resolve(typed, hits)
        assert len(resolved.collect()) == 60000
        assert "skew=true" in resolved._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_estimates_are_close_for_every_group(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    lines = Q.distinct_lines(read_table(spark, base, "book_lines"), with_book=True)
    tokens = defaultdict(list)
    for book, word in Q.tok.tokenize(lines, ("book_id",)).collect():
        tokens[book].append(word)
    words, totals = defaultdict(set), defaultdict(int)
    for book in distinct_books(read_table(spark, base, "catalog")).collect():
        own = tokens.get(book["book_id"])
        if own:
            for group in {(s, l) for s in [*(book["subjects"] or []), None] for l in [*(book["languages"] or []), None]}:
                words[group] |= set(own)
                totals[group] += len(own)
    rows = Q.vocabulary_by_subject(spark, base).collect()
    assert {(r["subject"], r["language"]): r["total_words"] for r in rows} == totals and len(rows) == len(totals)
    assert all(abs(r["vocabulary_estimate"] / len(words[r["subject"], r["language"]]) - 1) <= 0.05 for r in rows)


def test_summaries_of_new_books_are_only_added(spark, sf001, scratch_dir):
    lines = read_table(spark, sf001, "book_lines")
    first = lines.filter("book_id % 2 = 0")
    Q.store_vocabulary_summaries(first, f"{scratch_dir}/s")
    Q.store_vocabulary_summaries(lines.filter("book_id % 2 <> 0"), f"{scratch_dir}/s")
    books = distinct_books(read_table(spark, sf001, "catalog"))
    grown = sketches.vocabulary_by_group(spark.read.parquet(f"{scratch_dir}/s"), books)
    once = {tuple(r)[:3]: r["vocabulary_estimate"] for r in Q.vocabulary_by_subject(spark, sf001).collect()}
    twice = {tuple(r)[:3]: r["vocabulary_estimate"] for r in grown.collect()}
    assert once.keys() == twice.keys()
    assert all(n == pytest.approx(once[group], rel=0.03) for group, n in twice.items())


def plain_visits(rows, gap=600):
    """Visits of sorted (session, time, line) rows."""
    found = []
    for session, time, line in sorted(rows, key=lambda x: x[:2]):
        if not found or found[-1][0] != session or time - found[-1][2] > dt.timedelta(seconds=gap):
            found.append([session, time, time, 0, 0])
        found[-1][2] = time
        found[-1][3] += 1
        found[-1][4] += len(re.findall(r"\S+", line or "")) != 4
    return {tuple(v) for v in found}


#: Made-up requests: (session, seconds, line).
TYPED = [
    (1, 0, "a b, c d"), (1, 600, None), (1, 1200, "a b c"), (1, 1801, "a b, c d"),  # pauses of exactly ten minutes, then a second more
    (2, 100, ""), (3, 5000, "x y, z w"), (3, 5000, "x y, z w"), (2, 9000, "a b, c d"), (1, 9600, "a\tb,  c d"),
]


def requests(spark, typed, first=0):
    rows = [(first + i, s, START + dt.timedelta(seconds=t), line) for i, (s, t, line) in enumerate(typed)]
    return spark.createDataFrame(rows, REQUESTS_SCHEMA)


def test_visits_survive_late_rows_repeats_and_restarts(spark, scratch_dir):
    want = plain_visits([(s, START + dt.timedelta(seconds=t), line) for s, t, line in TYPED])
    table = requests(spark, TYPED)
    assert {tuple(x) for x in retry_visits.visits(table.union(table)).collect()} == want

    source, out, state = (f"{scratch_dir}/{x}" for x in ("in", "out", "state"))
    # Ids in order of arrival: the second comes after the fourth, and the first comes twice.
    arrivals = [[0, 3], [1, 4, 0], [2, 3], [5, 6], [7], [8]]
    over = spark.createDataFrame([(99, None, START + dt.timedelta(days=2), None)], REQUESTS_SCHEMA)
    for batch in [*arrivals, None]:
        rows = over if batch is None else table.filter(table.request_id.isin(batch))
        rows.coalesce(1).write.mode("append").parquet(source)
        query = retry_visits.start_visit_stream(spark, source, out, state, max_files_per_trigger=1)
        query.processAllAvailable()
        query.stop()
    rows = retry_visits.finished_visits(spark, out).collect()
    assert {tuple(x) for x in rows} == want and len(rows) == len(want)
