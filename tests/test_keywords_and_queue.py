"""Words that set authors apart, and the texts that requests still wait for."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log

from lexiscope.operators import frequency as freq
from lexiscope.plans import catalog_queries as CQ


def test_keywords_by_log_likelihood(spark):
    # Made-up counts: "sea" and "ship" tie, "the" is as common everywhere.
    counts = [("x", "sea", 5), ("x", "ship", 5), ("x", "the", 10), ("y", "sea", 1), ("y", "ship", 1), ("y", "the", 10), ("y", "hill", 8)]
    got = freq.keywords(spark.createDataFrame(counts, "author string, word string, count long"), "author", k=2).collect()
    score = lambda a, b: 2 * (a * log(a / (20 * (a + b) / 40)) + (b * log(b / (20 * (a + b) / 40)) if b else 0))
    assert sorted((r.author, r.rank, r.word, r["count"], r.other_count, round(r.score, 9)) for r in got) == [
        ("x", 1, "sea", 5, 1, round(score(5, 1), 9)),
        ("x", 2, "ship", 5, 1, round(score(5, 1), 9)),
        ("y", 1, "hill", 8, 0, round(score(8, 0), 9)),
    ]


def test_a_single_author_has_no_keywords(spark):
    assert freq.keywords(spark.createDataFrame([("x", "sea", 5)], "author string, word string, count long"), "author").count() == 0


def test_download_queue_lists_what_waiting_requests_lack(spark, sf01):
    there = {r.uri for r in CQ.latest_text_per_uri(spark, sf01).select("uri").collect()}
    chosen = defaultdict(list)
    for r in CQ.plain_text_uri(spark, sf01).where("uri is not null").collect():
        chosen[r.request_id].append(r.uri)
    lacking = Counter(uri for uris in chosen.values() if len(uris) == 2 for uri in set(uris) - there)
    queue = CQ.download_queue(spark, sf01).collect()
    assert lacking and {r.uri: r.waiting_requests for r in queue} == lacking
    assert len(queue) == len(lacking)
    assert all((r.failed_downloads == 0) == (r.last_tried_at is None) for r in queue)
