"""How the use of words changes from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.sources.tables import distinct_books


def decade_of_book(catalog: DataFrame) -> DataFrame:
    """(book_id, decade): the decade of birth of each book's first author, rounded down (-43 gives -50).

    Books without authors or without the first author's year have no row.
    """
    year = F.get("authors", 0).getField("birth_year")
    return distinct_books(catalog).select("book_id", (F.floor(year / 10) * 10).cast("int").alias("decade")).where("decade is not null")


def word_trends(counts: DataFrame, span: int = 20) -> DataFrame:
    """Each word's share of every decade's tokens, as it is and smoothed.

    ``counts`` is (word, decade, count) and is read twice, so it should be stored.
    The smoothed share is the word's mean share over all decades with tokens that
    are at most ``span`` years away; a decade without the word counts as 0.
    """
    near = Window.orderBy("decade").rangeBetween(-span, span)
    # One row per decade, so this window stays small however many tokens there are.
    decades = counts.groupBy("decade").agg(F.sum("count").alias("_all")).withColumn("_decades", F.count("*").over(near))
    shares = counts.join(decades, "decade").withColumn("share", F.col("count") / F.col("_all"))
    around = Window.partitionBy("word").orderBy("decade").rangeBetween(-span, span)
    smoothed = F.sum("share").over(around) / F.col("_decades")
    return shares.select("word", "decade", "count", "share", smoothed.alias("smoothed_share"))
