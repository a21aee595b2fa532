"""Per-file word counts kept current while mirrored lines arrive as a stream.

Plan: file stream of ``book_lines`` with a declared schema -> streaming
de-duplication on (file_name, line_no), whose state remembers every line
seen, so a copy arriving in a later batch is dropped -> for each micro-batch
of new lines, a batch job counts its words (raw chunks first, each distinct
chunk cleaned once) -> the batch's counts are added into an ``UpsertTable``
of increments.  The only streaming state is the set of seen lines; the
checkpoint holds it and the source offsets, so a stopped job resumes where
it left off, and the idempotent batch writes make the sink exactly-once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as Ty
from pyspark.sql.streaming import StreamingQuery

from lexiscope.functions import text as T
from lexiscope.operators.frequency import line_word_counts
from lexiscope.streaming.upsert_table import SUM, UpsertTable, stream_path

BOOK_LINES_SCHEMA = Ty.StructType(
    [
        Ty.StructField("file_name", Ty.StringType()),
        Ty.StructField("line_no", Ty.LongType()),
        Ty.StructField("line", Ty.StringType()),
        Ty.StructField("book_id", Ty.LongType()),
    ]
)
KEYS = ("file_name", "word")


def word_count_table(path: str) -> UpsertTable:
    """The word-count table: per (file_name, word), the sum of batch counts."""
    return UpsertTable(path, KEYS, combine=SUM)


def start_word_count_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    stop_words=None,
) -> StreamingQuery:
    """Starts the stream from ``source`` (a folder or one Parquet file)."""
    reader = spark.readStream.schema(BOOK_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = (
        reader.parquet(stream_path(source))
        .select("file_name", "line_no", T.strip_bom("line").alias("line"))
        .dropDuplicates(["file_name", "line_no"])
    )
    table = word_count_table(table_path)

    def add_batch(batch, batch_id):
        table.write_batch(line_word_counts(batch, ("file_name",), stop_words), batch_id)

    return (
        lines.writeStream.outputMode("append")
        .foreachBatch(add_batch)
        .option("checkpointLocation", checkpoint)
        .start()
    )
