"""Values that follow an order, such as the lines of a file, for groups of any size.

A window over a whole file sorts it in one task, and one file may hold a third of
all lines.  Here a group is cut into blocks along its order: windows run within
blocks, and a small table with one row per block carries values from one block to
the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import readability as R
from lexiscope.operators.frequency import FILE_KEY
from lexiscope.sources.storage import reliable_checkpoint, stored

#: Line numbers, or other places along an order, that share a block.
BLOCK = 10_000


def block_of(place: Column | str, size: int = BLOCK) -> Column:
    """The block of a whole-numbered place."""
    return F.floor(F.col(place) / size if isinstance(place, str) else place / size)


def running_totals(rows: DataFrame, keys: Sequence[str], place: str, columns: Sequence[str], size: int = BLOCK) -> DataFrame:
    """``rows`` with each of ``columns`` summed over all rows of the group up to ``place``, which is unique in a group.

    ``rows`` is read twice, so it should be stored.
    """
    blocked = rows.withColumn("_block", block_of(place, size))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocked.groupBy(*keys, "_block").agg(*[F.sum(c).alias(f"_{c}") for c in columns]).select(
        *keys, "_block", *[F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns]
    )
    upto = Window.partitionBy(*keys, "_block").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    within = blocked.select(*[(F.sum(c).over(upto) if c in columns else F.col(c)).alias(c) for c in blocked.columns])
    return within.join(before, [*keys, "_block"]).select(*[(F.col(c) + F.col(f"_{c}") if c in columns else F.col(c)).alias(c) for c in rows.columns])


def with_previous(rows: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str | Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the last ``value`` that is not null in earlier rows of the group.

    ``block`` must not fall along ``order``.  ``rows`` is read twice, so it should be stored.
    """
    blocked = rows.withColumn("_block", block)
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    lasts = blocked.groupBy(*keys, "_block").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    carried = lasts.select(*keys, "_block", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    above = Window.partitionBy(*keys, "_block").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn(name, F.last(value, ignorenulls=True).over(above))
    return within.join(carried, [*keys, "_block"]).withColumn(name, F.coalesce(name, "_carried")).select(*rows.columns, name)


def placed_tokens(lines: DataFrame, keys: Sequence[str] = FILE_KEY, stop_words=None) -> DataFrame:
    """(keys, place, word): every token with its place in the file's reading order, from 0.

    ``lines`` are distinct rows of ``keys``, line_no and line.
    """
    words = T.line_tokens(F.col("line"), stop_words)
    # Joined to one text, as words hold no spaces and arrays of them take far more room.
    tokens = stored(
        lines.select(*keys, "line_no", words.alias("_words")).filter(F.size("_words") > 0)
        .select(*keys, "line_no", F.array_join("_words", " ").alias("_words"), F.size("_words").cast("long").alias("_n")), "line-words",
    )
    upto = running_totals(tokens, keys, "line_no", ["_n"]).withColumn("_words", F.split("_words", " "))
    return upto.select(*keys, (F.col("_n") - F.size("_words")).alias("_before"), F.posexplode("_words").alias("_at", "word")).select(*keys, (F.col("_before") + F.col("_at")).alias("place"), "word")


def scores_by_length(lines: DataFrame, step: int = 1000, stop_words=None) -> DataFrame:
    """Each file's measures and scores over its first ``step``, 2 * ``step``, ... tokens, and over all.

    ``lines`` are distinct (file_name, line_no, line) rows.  Tokens count in reading
    order.  A word adds to the vocabulary in the step where it occurs first, which
    an aggregate finds without sorting any file.
    """
    in_step = placed_tokens(lines, FILE_KEY, stop_words).withColumn("_step", F.floor(F.col("place") / step))
    counts = reliable_checkpoint(in_step.groupBy(*FILE_KEY, "_step", "word").agg(F.count("*").alias("count")))
    new = counts.groupBy(*FILE_KEY, "word").agg(F.min("_step").alias("_step")).groupBy(*FILE_KEY, "_step").agg(F.count("*").alias("_new"))
    own = R.measures(counts, [*FILE_KEY, "_step"]).drop("vocabulary_size")
    steps = reliable_checkpoint(own.join(new, [*FILE_KEY, "_step"], "left").withColumn("vocabulary_size", F.coalesce("_new", F.lit(0))).drop("_new"))
    columns = ["total_words", "vocabulary_size", "total_letters", "complex_words"]
    return R.with_scores(running_totals(steps, FILE_KEY, "_step", columns)).select(*FILE_KEY, F.col("total_words").alias("first_words"), *columns[1:], *R.SCORE_COLUMNS)
