"""Turns a folder of raw documents into packed training sequences, stage by stage.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm import line_runs, near_duplicates, quality_rules, queries, sequence_packing, source_mixing
from lexiscope.sources.storage import scratch_path
from lexiscope.sources.tables import read_table

#: Documents that are packed together; fewer keep the training order more closely, but leave more gaps.
ORDERED_ROWS = 1024


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    labels = read_table(spark, sf_dir, "labels")
    return quality_rules.kept_documents(docs, labels)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without line runs that an earlier place holds; documents that lose all their text go."""
    cut = line_runs.without_repeated_runs(docs)
    return cut.filter((F.col("_deleted") == 0) | F.col("text").rlike(line_runs.WORD)).withColumn("n_chars", F.when(F.col("_deleted") == 0, F.col("n_chars")).otherwise(F.length("text"))).select(*docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, repeated as the sources' target weights ask."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in training sequences of 2048 tokens, one row per piece of a document.

    ``docs`` must come straight from files, as their places there are the training
    order: Spark itself reads the largest files first.  ``sequence_id`` ascends in
    this order, from one range of ``ORDERED_ROWS`` documents to the next.  Files that
    Spark did not number count as the first.
    """
    file = F.coalesce(F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).try_cast("long"), F.lit(0))
    place = file * (1 << 20) + F.floor(F.col("_metadata.row_index") / ORDERED_ROWS)
    return sequence_packing.pack_in_order(docs, queries.tokenizer_file(), place)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``; stages' outputs go to the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = scratch_path(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
