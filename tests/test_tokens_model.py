"""The Spark tokeniser against a plain-Python model of the same rules.

The lines are random and made up for the test, drawn from an alphabet of
characters where the rules are easy to get wrong.
"""

from __future__ import annotations

import random
import re
import string

from lexiscope.functions import patterns as P
from lexiscope.functions import text as T

STOPS = set(P.DEFAULT_STOP_WORDS)
PUNCT = re.compile("[" + re.escape(string.punctuation) + "]")
DIGITS = re.compile(r"\d+")  # Python's \d is Unicode category Nd
CHUNK = re.compile("[ \r\n\u2014]")

PIECES = (
    list("abcxyzABCÉéßöÖñ")
    + ["the", "of", "would", "let", "s", "ll", "king", "Heaven", "passer", "by"]
    + list(" " * 6)
    + ["\t", "\r", "\n", "\r\n", "\xa0", "\x1f", "\x85", "\u2003", "\u2028", "\u3000"]
    + ["\u2014", "\u2013", "-", "'", "\u2019", "\u201c", "\u201d", ",", ".", "!", "_", "/", ":"]
    + ["1", "42", "\u0663", "\u00b2", "\u2167"]
    + ["http://a.example/x", "https://www.b.org/p/q"]
)


def model_tokens(line: str) -> list[str]:
    """The rules, written directly: chunks, then the last non-stop fragment."""
    out = []
    for chunk in CHUNK.split(line.lower()):
        scrubbed = DIGITS.sub(" ", PUNCT.sub(" ", chunk))
        kept = [f for f in scrubbed.split() if f not in STOPS]
        if kept:
            out.append(kept[-1])
    return out


def test_tokeniser_equals_python_model(spark):
    rng = random.Random(20260110)
    lines = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(lines)), "id int, line string")
    got = {r.id: list(r.t) for r in df.select("id", T.line_tokens("line").alias("t")).collect()}
    mismatches = [(lines[i], got[i], model_tokens(lines[i])) for i in range(len(lines)) if got[i] != model_tokens(lines[i])]
    assert not mismatches, mismatches[:5]
