"""The published readability formulas, with real sentences and syllables.

A sentence may run over many lines, which lie in different partitions.  Each line is
therefore reduced to a few numbers first: how many of its parts between sentence ends
hold a word, and whether a sentence can run into it or out of it.  A line whose first
word continues a sentence of an earlier line counts one sentence less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.functions import patterns as P
from lexiscope.operators.frequency import FILE_KEY
from lexiscope.operators.reading_order import block_of, with_previous
from lexiscope.sources.storage import reliable_checkpoint

#: A word: letters, continued across a single apostrophe between letters.
WORD = r"\p{L}+(?:['’]\p{L}+)*"

#: A full stop, question or exclamation mark and closing marks, at white space or the line's end.
SENTENCE_END = rf"""[.!?][)\]"'”’»]*(?:[{P.WHITE_SPACE}]+|\z)"""

#: The letters whose runs are taken for syllables, in either case.
SYLLABLE_LETTERS = "aeiouyàáâãäåèéêëìíîïòóôõöùúûüýÿ"
SYLLABLE = f"[{SYLLABLE_LETTERS}{SYLLABLE_LETTERS.upper()}]+"

#: A silent e: the last run of a word that has other runs.
FINAL_E = f"[^{SYLLABLE_LETTERS}{SYLLABLE_LETTERS.upper()}][eE]$"


def syllables(word: Column) -> Column:
    """Runs of syllable letters, without a final lone e if there are others; at least 1."""
    runs = F.regexp_count(word, F.lit(SYLLABLE))
    return F.greatest(runs - word.rlike(FINAL_E).cast("int"), F.lit(1))


def line_measures(lines: DataFrame) -> DataFrame:
    """Per line: words, letters, polysyllables and parts, and how sentences run across its edges.

    ``_ended`` says whether a sentence that begins or goes on here is over after the
    line; it is null where a line without words leaves that open.  ``_starts`` says
    whether the line's first word begins a sentence by itself.
    """
    parts = F.split("line", SENTENCE_END, -1)
    has_word = lambda part: part.rlike(r"\p{L}")
    words = F.regexp_extract_all("line", F.lit(WORD), 0)
    measured = lines.select(*FILE_KEY, "line_no", "line", words.alias("_w"), F.transform(parts, has_word).alias("_p"))
    blank = ~F.col("line").rlike(f"[^{P.WHITE_SPACE}]")
    return measured.select(
        *FILE_KEY, "line_no",
        F.size("_w").alias("words"),
        F.length(F.regexp_replace("line", r"\P{L}+", "")).alias("letters"),
        F.size(F.filter("_w", lambda w: syllables(w) >= 3)).alias("polysyllables"),
        F.size(F.filter("_p", lambda p: p)).alias("parts"),
        (~F.get("_p", F.lit(0))).alias("_starts"),
        F.when((F.size("_w") > 0) | blank | (F.size("_p") > 1), ~F.element_at("_p", -1)).alias("_ended"),
    )


def published_readability(lines: DataFrame) -> DataFrame:
    """Fog, Coleman-Liau and SMOG of every file with a word; ``lines`` are distinct (file_name, line_no, line) rows."""
    measured = reliable_checkpoint(line_measures(lines))
    joined = with_previous(measured, FILE_KEY, block_of("line_no"), ["line_no"], "_ended", "_over")
    goes_on = (F.col("words") > 0) & ~F.col("_starts") & ~F.coalesce("_over", F.lit(True))
    total = lambda c: F.sum(c).cast("long")
    totals = joined.groupBy(*FILE_KEY).agg(
        total("words").alias("words"), total(F.col("parts") - goes_on.cast("int")).alias("sentences"),
        total("letters").alias("letters"), total("polysyllables").alias("polysyllables"),
    )
    w, s, l, p = (F.col(c).cast("double") for c in ("words", "sentences", "letters", "polysyllables"))
    return totals.filter("words > 0").select(
        "*",
        (0.4 * (w / s + 100 * p / w)).alias("fog_index"),
        (0.0588 * (100 * l / w) - 0.296 * (100 * s / w) - 15.8).alias("coleman_liau"),
        (3 + F.sqrt(30 * p / s)).alias("smog_grade"),
    )
