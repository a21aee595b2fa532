"""Repeated phrases against plain counting of all sequences."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from lexiscope.operators import phrases
from lexiscope.operators.reading_order import placed_tokens
from lexiscope.plans import corpus_queries as Q
from lexiscope.plans import profiles
from lexiscope.sources.tables import distinct_lines, read_table


def plain_phrases(files, least):
    """(author, phrase, words, count) of {(author, file): words}."""
    found = set()
    for author in {a for a, _ in files}:
        texts = [words for (a, _), words in files.items() if a == author]
        size, now = 2, True
        counts = {}
        while now:
            now = Counter(tuple(t[i : i + size]) for t in texts for i in range(len(t) - size + 1))
            now = {g: n for g, n in now.items() if n >= least}
            counts |= now
            size += 1
        same = {part for g, n in counts.items() for part in (g[1:], g[:-1]) if counts.get(part) == n}
        found |= {(author, " ".join(g), len(g), n) for g, n in counts.items() if g not in same}
    return found


def test_phrases_equal_plain_counting(spark):
    r = random.Random(1)
    refrain = [f"r{i}" for i in range(60)]
    texts = {}
    for n in range(8):
        words = [r.choice("abcdef") for _ in range(60)]
        words[30:30] = refrain if n < 6 else refrain[:30]
        words += ["ha"] * min(n, 3) + refrain[10:14]
        texts["ann" if n < 7 else "bob", f"f{n}"] = words
    texts["bob", "g"] = refrain + refrain
    rows = [(a, f, i, w) for (a, f), words in texts.items() for i, w in enumerate(words)]
    table = spark.createDataFrame(r.sample(rows, len(rows)), "author string, file_name string, place long, word string")
    for least in (2, 5):
        got = phrases.author_phrases(table, least).collect()
        assert {tuple(x) for x in got} == plain_phrases(texts, least) and len(got) == len(set(got))
    assert phrases.author_phrases(table.limit(0)).count() == 0


def test_sequences_grow_without_a_join_and_across_blocks(spark):
    places = spark.range(9_990, 10_010).selectExpr("1L as _file", "id as place", "id as _id")
    longer = phrases._joined(places)
    plan = longer._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange") == 1
    assert sorted(r.place for r in longer.collect()) == list(range(9_990, 10_009))


def test_phrases_of_the_tables(spark, odd):
    authors = {r["book_id"]: r["author"] for r in profiles.author_of_book(read_table(spark, odd, "catalog")).collect()}
    lines = distinct_lines(read_table(spark, odd, "book_lines"), with_book=True)
    texts = defaultdict(list)
    for row in placed_tokens(lines, ("book_id", "file_name")).orderBy("file_name", "place").collect():
        if row["book_id"] in authors:
            texts[authors[row["book_id"]], row["file_name"]].append(row["word"])
    got = Q.author_phrases(spark, odd).collect()
    assert {tuple(x) for x in got} == plain_phrases(texts, 5) and len(got) == len(set(got)) > 0
