"""The corpus-preparation jobs over a folder of tables, one function per job.

Each takes ``(spark, sf_dir)``, reads whole tables from that folder and returns a
lazy DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiscope.llm import (
    knn_join, language_id, line_runs, multi_index, near_duplicates, quality_network, quality_rules, sequence_packing,
    source_mixing,
)
from lexiscope.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def top_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors most like each hundredth vector, by exact inner product."""
    return knn_join.top_matches(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens, with a checksum of its ids."""
    packed = sequence_packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by target weights takes, and when."""
    return source_mixing.mix_report(read_table(spark, sf_dir, "documents"))


def quality_rules_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document, whether it fails the base rules, and whether it is kept."""
    return quality_rules.quality_report(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicate documents that each document belongs to."""
    return near_duplicates.duplicate_classes(read_table(spark, sf_dir, "documents"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learnt without the quarter of the documents that is held out."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    scores = quality_network.quality_scores(docs, labels.filter(remainder != 2))
    return scores.select("doc_id", (remainder == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without runs of lines that an earlier place of the corpus holds."""
    cut = line_runs.without_repeated_runs(read_table(spark, sf_dir, "documents"))
    return cut.select("doc_id", "text", F.col("_deleted").cast("long").alias("deleted_lines"))


def page_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every web page, from its text, its markup and its host."""
    return language_id.identified(read_table(spark, sf_dir, "pages"), read_table(spark, sf_dir, "documents"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About the ten vectors at the smallest distance from each hundredth vector."""
    return multi_index.nearest_rows(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
