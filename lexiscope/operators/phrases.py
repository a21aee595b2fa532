"""Word sequences of any length that an author uses again and again.

Sequences grow a word at a time, and only from those that are frequent already.  This
would take as many rounds as the longest repeated passage has words.  But as soon as
every frequent sequence has one frequent continuation at most, always the same in
both directions, nothing new can begin: what is left are chains of sequences that
overlap, and each chain is one long phrase.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.operators.reading_order import block_of, with_previous
from lexiscope.sources.storage import stored

#: A file of an author, as a number, and a place in its reading order.
PLACE = ("_file", "place")


def author_phrases(tokens: DataFrame, min_count: int = 5) -> DataFrame:
    """(author, phrase, words, count) of all phrases of two or more tokens that occur ``min_count`` times or more.

    ``tokens`` holds author, file_name, place (consecutive numbers in reading order) and
    word.  Overlapping places count.  A phrase is left out if a longer one contains it
    and occurs as often.  Sequences are numbers that tell authors apart, so only numbers
    are moved between tasks, and a long file or a popular author is spread over many.
    """
    tokens = stored(tokens.select("author", "file_name", "place", "word"), "phrase-tokens").withColumn("_file", F.xxhash64("author", "file_name"))
    places = _frequent(_joined(tokens.select(*PLACE, F.xxhash64("author", "word").alias("_id"))), min_count)
    size, found = 2, []
    while True:
        longer = _frequent(_joined(places), min_count)
        kinds, continued = _kinds(places), _kinds(longer)
        if continued.filter("_n < _left_n or _n < _right_n").isEmpty():
            found.append(_chains(kinds, continued, size))
            break
        inside = continued.filter("_n = _left_n").select(F.col("_left").alias("_id")).union(
            continued.filter("_n = _right_n").select(F.col("_right").alias("_id")))
        found.append(kinds.join(inside, "_id", "left_anti").select("_first", F.lit(size).cast("long").alias("_size"), "_n"))
        places, size = longer, size + 1
    phrases = found[0]
    for more in found[1:]:
        phrases = phrases.union(more)
    return _spelt(phrases, tokens)


def _joined(places: DataFrame) -> DataFrame:
    """Sequences a word longer, from two that overlap in all but a word.

    Files are cut into blocks, and the first place of a block also ends the block before.
    """
    block = block_of("place")
    blocks = F.when(block_of(F.col("place") - 1) < block, F.array(block, block - 1)).otherwise(F.array(block))
    order = Window.partitionBy("_file", "_block").orderBy("place")
    after = {f"_next{c}": F.lead(c).over(order) for c in places.columns if c != "_file"}
    pairs = places.withColumn("_block", F.explode(blocks)).withColumns(after).filter("_nextplace = place + 1")
    parts = [F.col("_id").alias("_left"), F.col("_next_id").alias("_right"), F.col("_n").alias("_left_n"), F.col("_next_n").alias("_right_n")] if "_n" in places.columns else []
    return pairs.select(*PLACE, F.xxhash64("_id", "_next_id").alias("_id"), *parts)


def _frequent(sequences: DataFrame, min_count: int) -> DataFrame:
    """The places of frequent sequences, with their count ``_n`` and whether a place is the ``_first``."""
    same = Window.partitionBy("_id")
    counted = sequences.withColumns({"_n": F.count("*").over(same), "_first": F.min(F.struct(*PLACE)).over(same)})
    return stored(counted.filter(F.col("_n") >= min_count).withColumn("_first", F.col("_first") == F.struct(*PLACE)), "phrase-places")


def _kinds(places: DataFrame) -> DataFrame:
    """One row per sequence, with its first place."""
    return places.filter("_first").withColumn("_first", F.struct(*PLACE))


def _chains(kinds: DataFrame, links: DataFrame, size: int) -> DataFrame:
    """Joins sequences of ``size`` words that always follow one another to the longest phrases.

    Their first places follow one another too, so a chain is a run of places.
    """
    onwards = links.select(F.col("_left").alias("_id"), F.lit(True).alias("_goes_on"))
    back = links.select(F.col("_right").alias("_id"), F.lit(True).alias("_went_on"))
    marked = kinds.join(onwards, "_id", "left").join(back, "_id", "left")
    rows = stored(marked.select("_n", *PLACE, "_goes_on", F.when(F.col("_went_on").isNull(), F.col("place")).alias("_start")), "phrase-chains")
    started = with_previous(rows, ["_file"], block_of("place"), ["place"], "_start", "_earlier").filter("_goes_on is null")
    start = F.coalesce("_start", "_earlier")
    return started.select(F.struct("_file", start.alias("place")).alias("_first"), (F.col("place") - start + size).alias("_size"), "_n")


def _spelt(phrases: DataFrame, tokens: DataFrame) -> DataFrame:
    """The phrases' words, read at their first places."""
    each = stored(phrases.select("_n", "_size", "_first._file", F.col("_first.place").alias("_start")), "phrases")
    words = each.withColumn("place", F.explode(F.sequence("_start", F.col("_start") + F.col("_size") - 1))).join(tokens.drop("file_name"), list(PLACE))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"])
    return words.groupBy("author", "_file", "_start", "_size", "_n").agg(F.array_join(ordered, " ").alias("phrase")).select(
        "author", "phrase", F.col("_size").cast("int").alias("words"), F.col("_n").alias("count")
    )
