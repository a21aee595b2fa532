"""Catalogue authors whose names are nearly what was typed: a join by edit distance.

If two names are at most d edits apart and one is cut into d + 1 pieces, one piece
stands unchanged in the other, moved by d places at most.  Names therefore join on
such pieces, and only those that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.sources.storage import reliable_checkpoint
from lexiscope.sources.tables import distinct_books

TYPED = ("first", "last")
SUGGESTED = ("suggested_first", "suggested_last")


def catalogue_names(catalog: DataFrame) -> DataFrame:
    """Distinct lower-cased (suggested_first, suggested_last) of the books' first authors named "Family, Given"."""
    tokens = T.whitespace_tokens(F.get(F.col("authors"), 0).getField("name"))
    family, given = F.get("_t", F.lit(0)), F.get("_t", F.lit(1))
    return (
        distinct_books(catalog).select(tokens.alias("_t")).filter((F.size("_t") >= 2) & family.endswith(","))
        .select(T.lowercase(given).alias(SUGGESTED[0]), T.lowercase(F.left(family, F.length(family) - 1)).alias(SUGGESTED[1])).distinct()
    )


def _piece(text: Column, length: Column, number: Column, pieces: int, shift: Column) -> Column:
    """The name's part where piece ``number`` of a name of ``length`` characters stands, moved by ``shift``."""
    start, end = F.floor(length * number / pieces), F.floor(length * (number + 1) / pieces)
    at = start + shift
    inside = (at >= 0) & (end + shift <= F.length(text))
    return F.when(inside, F.struct(length.cast("int").alias("_length"), number.alias("_number"), F.substring(text, (at + 1).cast("int"), (end - start).cast("int")).alias("_piece")))


def names_within(typed: DataFrame, names: DataFrame, max_distance: int = 2) -> DataFrame:
    """Every row of ``typed`` with each row of ``names`` at most ``max_distance`` edits away, and ``distance``.

    Both hold the name to compare in ``_name``; that of ``names`` comes back as ``_other``.
    Every close pair is found, whatever the length of the names.
    """
    d, pieces = max_distance, max_distance + 1
    numbers = F.sequence(F.lit(0), F.lit(pieces - 1))
    own = F.transform(numbers, lambda i: _piece(F.col("_name"), F.length("_name"), i, pieces, F.lit(0)))
    around = lambda low, high, f: F.flatten(F.transform(F.sequence(low, high), f))
    size = F.length("_other")
    others = around(F.greatest(size - d, F.lit(0)), size + d, lambda length: around(F.lit(-d), F.lit(d), lambda shift: F.transform(numbers, lambda i: _piece(F.col("_other"), length, i, pieces, shift))))
    left = typed.select("*", F.inline(own))
    right = names.withColumnRenamed("_name", "_other").select("*", F.inline(F.array_distinct(F.array_compact(others))))
    distance = F.levenshtein("_name", "_other", d)
    near = left.join(right, ["_length", "_number", "_piece"]).filter(distance >= 0)
    return near.withColumn("distance", distance).drop("_length", "_number", "_piece").distinct()


def suggest_authors(resolved: DataFrame, catalog: DataFrame, max_distance: int = 2) -> DataFrame:
    """Close catalogue names for every (request_id, slot) of ``resolved`` whose author was not found.

    Each distinct typed name is searched once.  A candidate that equals the typed
    name exactly has failed already and is left out.
    """
    lost = resolved.filter("status = 'not_found'").select("request_id", "slot", *TYPED)
    full = lambda first, last: F.concat(first, F.lit(" "), last)
    typed = lost.select(*TYPED).distinct().withColumn("_name", full(*(T.lowercase(c) for c in TYPED)))
    names = catalogue_names(catalog)
    near = names_within(typed, names.withColumn("_name", full(*SUGGESTED)), max_distance)
    # Stored before it meets the requests, so that a name typed very often can be split over tasks.
    near = reliable_checkpoint(near.filter((F.col("first") != F.col(SUGGESTED[0])) | (F.col("last") != F.col(SUGGESTED[1]))))
    return lost.join(near, list(TYPED)).select("request_id", "slot", *SUGGESTED, "distance")
