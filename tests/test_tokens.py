"""Tokeniser rules on small hand-built lines, and the step-by-step chain."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import tokens as tok

# (input line, expected tokens in order); the lines are made up for the test.
CASES = [
    ("The King, the KING!", ["king", "king"]),
    ("love—hate", ["love", "hate"]),
    ("red–blue", ["red–blue"]),
    ("well-known", ["known"]),
    ("snake_case", ["case"]),
    ("passer-by", ["passer"]),
    ("king's", ["king"]),
    ("we'll", []),
    ("Heaven’s", ["heaven’s"]),
    ("“The", ["“the"]),
    ("abc123def 1599", ["def"]),
    ("x٣z z²", ["z", "z²"]),
    ("https://www.example.com/path", ["path"]),
    ("red\nblue", ["red", "blue"]),
    ("red\r\nblue", ["red", "blue"]),
    ("red\tblue", ["blue"]),
    ("red\xa0blue", ["blue"]),
    ("red\x1fblue", ["blue"]),
    ("ÉTÉ Straße", ["été", "straße"]),
    ("would let", ["would", "let"]),
    ("of the ... 42", []),
    ("", []),
    (None, []),
    ("a  b", ["b"]),
    ("trailing space ", ["trailing", "space"]),
    ("x\u2003y", ["x"]),
]


@pytest.fixture(scope="module")
def cases(spark):
    rows = [(i, text) for i, text in enumerate(t for t, _ in CASES)]
    return spark.createDataFrame(rows, "id int, line string")


def test_fused_tokeniser_matches_hand_derived_cases(cases):
    got = {
        r["id"]: list(r["tokens"]) if r["tokens"] is not None else []
        for r in cases.select("id", T.line_tokens("line").alias("tokens")).collect()
    }
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, (text, got[i])


def test_step_chain_equals_fused_tokeniser(cases):
    lines = cases.where(F.col("line").isNotNull())
    key = ("id",)
    chain = tok.drop_empty(
        tok.remove_stopwords(
            tok.scrub_chunks(
                tok.explode_chunks(
                    tok.split_line_chunks(tok.replace_em_dashes(tok.lowercase_lines(lines, key), key), key), key
                ),
                key,
            ),
            key=key,
        )
    )
    fused = tok.tokenize(lines, key)
    # Chunks cut only at spaces keep line breaks inside; these cases have one
    # line per row except the explicit line-break cases, left out here.
    breaks = [i for i, (t, _) in enumerate(CASES) if t and ("\n" in t or "\r" in t)]
    chain_rows = sorted((r["id"], r["word"]) for r in chain.collect() if r["id"] not in breaks)
    fused_rows = sorted((r["id"], r["word"]) for r in fused.collect() if r["id"] not in breaks)
    assert chain_rows == fused_rows


def test_strip_urls_alone_removes_links(spark):
    # Links made up for the test.
    df = spark.createDataFrame(
        [("http://ththre.example.com/fr/825?page=2&ref=x",), ("https://a.b.c/x",), ("see www.x.com",)],
        "chunk string",
    )
    got = [r[0] for r in df.select(T.strip_urls("chunk")).collect()]
    assert got == [" .com/fr/825?page=2&ref=x", " .c/x", "see www.x.com"]


def test_split_chunks_keeps_empty_pieces(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), ("a\tb",)], "line string")
    got = [list(r[0]) for r in df.select(T.split_chunks("line")).collect()]
    assert got == [["", "a", "", "b", ""], [""], ["a\tb"]]


def test_text_lines_breaks_and_bom(spark):
    df = spark.createDataFrame(
        [(1, "\ufeffone\r\ntwo\rthree\n"), (2, ""), (3, "\n"), (4, "a\n\nb"), (5, "\ufeff\ufeffx")],
        "id int, text string",
    )
    got = {r["id"]: list(r["lines"]) for r in df.select("id", T.text_lines("text").alias("lines")).collect()}
    assert got == {1: ["one", "two", "three"], 2: [], 3: [""], 4: ["a", "", "b"], 5: ["\ufeffx"]}
