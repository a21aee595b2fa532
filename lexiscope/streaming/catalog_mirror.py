"""A catalogue mirror keyed by book id, merged from stored search responses.

Each batch of responses is decoded (``parse_catalog``), reduced to the
newest record per book within the batch, and upserted into an
``UpsertTable`` ordered by (fetched_at, response_id, -position): the newest
fetch wins whatever order the batches arrive in, and a batch applied twice
changes nothing.  The table is created by its first batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiscope.sources import responses as S
from lexiscope.streaming.upsert_table import UpsertTable, stream_path

MIRROR_COLUMNS = ("book_id", "title", "authors", "languages", "formats", "download_count", "last_seen_at")
_ORDER = ("last_seen_at", "_response_id", "_neg_position")


def mirror_table(path: str) -> UpsertTable:
    return UpsertTable(path, ("book_id",), order=_ORDER)


def newest_in_batch(responses: DataFrame) -> DataFrame:
    """Per book_id in a batch of responses: its newest record and ordering keys."""
    parsed = S.parse_catalog(responses, keep=("fetched_at",)).where(F.col("book_id").isNotNull())
    record = F.struct(
        "title", "authors", "languages", "formats", "download_count",
        F.col("fetched_at").alias("last_seen_at"),
        F.col("response_id").alias("_response_id"),
        (-F.col("position")).alias("_neg_position"),
    )
    order = F.struct("fetched_at", "response_id", -F.col("position"))
    return parsed.groupBy("book_id").agg(F.max_by(record, order).alias("_r")).select("book_id", "_r.*")


def merge_batch(responses: DataFrame, path: str, batch_id: int) -> bool:
    """Merges one batch of stored responses into the mirror at ``path``."""
    return mirror_table(path).write_batch(newest_in_batch(responses), batch_id)


def current_mirror(spark: SparkSession, path: str) -> DataFrame:
    """The mirror: one row per book_id, newest fetch winning."""
    return mirror_table(path).current(spark).select(*MIRROR_COLUMNS)


def start_mirror_stream(
    spark: SparkSession,
    source: str,
    path: str,
    checkpoint: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps the mirror at ``path`` current from a stream of stored responses."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(stream_path(source))
        .writeStream.foreachBatch(lambda batch, batch_id: merge_batch(batch, path, batch_id))
        .option("checkpointLocation", checkpoint)
        .start()
    )
