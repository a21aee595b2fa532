"""Reading the project's tables and removing the copies they are known to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.functions import text as T


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``{base}/{name}.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads one Parquet table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def distinct_lines(book_lines: DataFrame, with_book: bool = False) -> DataFrame:
    """One row per (file_name, line_no), with one leading U+FEFF removed.

    Repeated (file_name, line_no) rows are whole-row copies (files loaded
    twice), so a plain ``distinct`` over the needed columns keeps exactly one
    of them.  ``distinct`` runs as a hash aggregate with a map-side partial
    step: copies inside one input split never reach the shuffle, and the
    shuffle is keyed by the whole row, so one very large file still spreads
    over all partitions.
    """
    cols = ["file_name", "line_no", "line"] + (["book_id"] if with_book else [])
    return book_lines.select(*cols).distinct().withColumn("line", T.strip_bom("line"))


def distinct_books(catalog: DataFrame) -> DataFrame:
    """One row per book_id: catalogue rows with the same id are copies."""
    return catalog.dropDuplicates(["book_id"])

