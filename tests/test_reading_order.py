"""Scores along the reading order and published readability, against plain versions."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from lexiscope.operators import reading_order, sentences
from lexiscope.plans import corpus_queries as Q

LINES = "file_name string, line_no long, line string"


def test_last_row_of_each_file_is_its_profile(spark, odd):
    grown = Q.scores_by_length(spark, odd, 500).collect()
    profile = {r["file_name"]: r for r in Q.corpus_profile(spark, odd).collect()}
    last = {}
    for row in sorted(grown, key=lambda r: (r["file_name"], r["first_words"])):
        before = last.get(row["file_name"])
        if before:
            assert before["first_words"] % 500 == 0
            assert all(row[c] >= before[c] for c in ("vocabulary_size", "total_letters", "complex_words"))
        last[row["file_name"]] = row
    assert last.keys() == profile.keys()
    for name, row in last.items():
        assert row["first_words"] == profile[name]["total_words"]
        for column in ("vocabulary_size", "total_letters", "complex_words", "fog_index", "coleman_liau", "smog_grade"):
            assert row[column] == pytest.approx(profile[name][column])


def test_every_length_equals_counting_that_many_tokens(spark):
    r = random.Random(1)
    lines = [("a", n, " ".join(f"{r.choice('abcdefgh')}word{'s' * r.randrange(4)}" for _ in range(r.randrange(6)))) for n in range(1, 60)]
    lines += [("b", 7, "one"), ("c", 1, "the"), ("d", 10**12, "far"), ("d", 3, "near near")]
    table = spark.createDataFrame(r.sample(lines, len(lines)), LINES)
    got = {(x["file_name"], x["first_words"]): tuple(x)[2:5] for x in reading_order.scores_by_length(table, 10).collect()}
    want = {}
    for name in "abd":
        words = [w for f, n, line in sorted(lines, key=lambda x: x[1]) if f == name for w in line.split()]
        for n in {*range(10, len(words) + 1, 10), len(words)}:
            first = words[:n]
            want[name, n] = (len(set(first)), sum(len(w) + 1 for w in first), sum(len(w) > 6 for w in first))
    assert got == want


def test_blocks_carry_totals_and_values_on(spark):
    rows = [(k, i, i if i % 7 == 3 else None) for k in "xy" for i in range(100)]
    table = spark.createDataFrame(rows, "k string, i long, v long")
    sums = reading_order.running_totals(table.withColumn("n", F.lit(1)), ["k"], "i", ["n"], size=9).collect()
    assert all(x["n"] == x["i"] + 1 for x in sums) and len(sums) == 200
    before = reading_order.with_previous(table, ["k"], reading_order.block_of("i", 9), ["i"], "v", "last").collect()
    assert all(x["last"] == max((j for j in range(x["i"]) if j % 7 == 3), default=None) for x in before) and len(before) == 200


@pytest.mark.parametrize(
    ("lines", "words", "count", "polysyllables"),
    [
        (["The cat sat. It", "purred!"], 5, 2, 0),
        (["A title", "", "and a text"], 5, 2, 0),
        (["It goes", "on and on", "until the end."], 8, 1, 0),
        (["He said (\"Stop.\")", "then left"], 5, 2, 0),
        (["Wait...", "* * *", "what?! e.g. this"], 5, 4, 0),
        (["first", "...", "second"], 2, 2, 0),
        (["first", "- 12 -", "second"], 2, 1, 0),
        (["3.5 metres. ", " . Next"], 2, 2, 0),
        (["Don’t, o'clock 'quoted' rock''n"], 5, 1, 0),
        (["ends here.\r", " \t", "Again\r"], 3, 2, 0),
        (["Readable ÉLÉPHANTE beautiful made idea serene cafe"], 7, 1, 2),
        (["...", "42", ""], 0, 0, 0),
    ],
)
def test_sentences_and_syllables(spark, lines, words, count, polysyllables):
    table = spark.createDataFrame([("f", i, x) for i, x in enumerate(lines)], LINES)
    got = [tuple(x)[1:5] for x in sentences.published_readability(table).collect()]
    letters = len(re.sub(r"[\W\d_]", "", "".join(lines)))
    assert got == ([(words, count, letters, polysyllables)] if words else [])


def plain_sentences(lines):
    """Sentences of a whole text, cut as one string."""
    space = r"[\t-\r\x1c-\x20\x85   -     　]"
    text = "\n".join("\0" if re.fullmatch(f"{space}*", line) else line for line in lines)
    parts = re.split(rf"""\0|(?:(?<=[.!?])|(?<=[.!?][)\]"'”’»])|(?<=[.!?][)\]"'”’»][)\]"'”’»])){space}""", text)
    return sum(bool(re.search(r"[^\W\d_]", part)) for part in parts)


def test_sentences_equal_cutting_the_whole_text(spark, odd):
    rows = Q.distinct_lines(Q.read_table(spark, odd, "book_lines")).orderBy("file_name", "line_no").collect()
    texts = {}
    for row in rows:
        texts.setdefault(row["file_name"], []).append(row["line"])
    got = {x["file_name"]: x["sentences"] for x in Q.published_readability(spark, odd).collect()}
    assert got == {name: n for name, lines in texts.items() if (n := plain_sentences(lines))}
