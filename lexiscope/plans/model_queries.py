"""Queries that learn from the mirrored texts of catalogue authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.operators import models as M
from lexiscope.plans import profiles
from lexiscope.sources.storage import reliable_checkpoint, stored
from lexiscope.sources.tables import distinct_lines, read_table


def authored_passages(spark: SparkSession, base: str) -> DataFrame:
    """(file_name, passage, author, words) for files of catalogue authors.

    Lines are grouped into passages before the join with the authors, so
    the join moves one row per 50 lines, whatever share of lines one book
    holds.  Passages are stored, as learning reads them several times.
    """
    lines = distinct_lines(read_table(spark, base, "book_lines"), with_book=True)
    docs = M.passage_documents(M.passage_tokens(lines.where(F.col("book_id").isNotNull())))
    authors = profiles.author_of_book(read_table(spark, base, "catalog"))
    return stored(docs.join(authors, "book_id").select("file_name", "passage", "author", "words"), "passages")


def author_attribution(spark: SparkSession, base: str) -> DataFrame:
    """Held-out passages (passage number = 4 mod 5) with true and predicted author."""
    train, test = M.split_by_passage(authored_passages(spark, base))
    return M.attribute_passages(train, test)


def attribution_job(spark: SparkSession, base: str, out: str) -> str:
    """Writes the predictions table to ``out`` (which must not exist)."""
    author_attribution(spark, base).write.mode("errorifexists").parquet(out)
    return out


def author_style_clusters(spark: SparkSession, base: str, k: int | None = None) -> DataFrame:
    """Each author's style cluster from profile and word-use vectors.

    The number of clusters is chosen by silhouette unless ``k`` is given.
    """
    counts = profiles.author_word_counts(
        read_table(spark, base, "book_lines"), read_table(spark, base, "catalog")
    )
    features = reliable_checkpoint(M.author_style_features(counts))
    return M.cluster_authors(features, k=k)
