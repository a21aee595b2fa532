"""Streaming jobs run over a folder of tables until every row has arrived.

Each function starts its stream over ``{base}/{table}.parquet``, processes
all available rows, stops, and returns the resulting table.  State, sink
tables and checkpoints live in a fresh folder under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.sources.storage import scratch_path
from lexiscope.sources.tables import read_table, table_path
from lexiscope.streaming import catalog_mirror, request_outcomes, text_profiles, word_counts


def _run(query) -> None:
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def streaming_word_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word counts per file maintained from a stream of mirrored lines."""
    root = scratch_path(spark, "stream-word-counts")
    _run(word_counts.start_word_count_stream(
        spark, table_path(base, "book_lines"), f"{root}/table", f"{root}/checkpoint"
    ))
    return word_counts.word_count_table(f"{root}/table").current(spark)


def streaming_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Author-request outcomes maintained from a stream of typed requests."""
    root = scratch_path(spark, "stream-requests")
    _run(request_outcomes.start_request_outcome_stream(
        spark, table_path(base, "author_requests"), read_table(spark, base, "catalog"),
        f"{root}/out", f"{root}/checkpoint",
    ))
    return request_outcomes.current_outcomes(spark, f"{root}/out")


def streaming_text_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-uri profiles maintained from a stream of downloads."""
    root = scratch_path(spark, "stream-texts")
    _run(text_profiles.start_text_profile_stream(
        spark, table_path(base, "book_texts"), f"{root}/out", f"{root}/checkpoint"
    ))
    return text_profiles.current_profiles(spark, f"{root}/out")


def streaming_catalog_mirror(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue mirror maintained from a stream of stored search responses."""
    root = scratch_path(spark, "stream-mirror")
    schema = read_table(spark, base, "search_responses").schema
    _run(catalog_mirror.start_mirror_stream(
        spark, table_path(base, "search_responses"), f"{root}/mirror", f"{root}/checkpoint", schema
    ))
    return catalog_mirror.current_mirror(spark, f"{root}/mirror")
