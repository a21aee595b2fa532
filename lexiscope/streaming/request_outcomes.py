"""Author requests resolved as they are typed, against a static catalogue.

``author_requests`` is read as a stream in storage order; rows that arrive
late (earlier ``submitted_at`` than rows already seen) are processed like any
other, since nothing here waits on event time.  Each micro-batch is resolved
with the batch operators of ``lexiscope.operators.catalog`` against a word
index of the catalogue that is built once, stored, and reused by every
batch.  Outcomes are appended to an ``UpsertTable`` keyed by
(request_id, slot); lines that are not four tokens go to a quarantine table.
Request ids are unique, so each outcome row is written by exactly one batch,
and a batch replayed after a restart replaces its earlier rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty
from pyspark.sql.streaming import StreamingQuery

from lexiscope.operators import catalog as C
from lexiscope.sources.storage import stored
from lexiscope.streaming.upsert_table import UpsertTable, stream_path

REQUESTS_SCHEMA = Ty.StructType(
    [
        Ty.StructField("request_id", Ty.LongType()),
        Ty.StructField("session_id", Ty.LongType()),
        Ty.StructField("submitted_at", Ty.TimestampType()),
        Ty.StructField("line", Ty.StringType()),
    ]
)


def outcome_table(path: str) -> UpsertTable:
    return UpsertTable(f"{path}/outcomes", C.PAIR_KEY)


def rejected_table(path: str) -> UpsertTable:
    return UpsertTable(f"{path}/rejected_lines", ("request_id",))


class _Resolver:
    """Resolves one micro-batch of requests against the prebuilt index."""

    def __init__(self, catalog: DataFrame, out: str):
        self.books = stored(C.searchable_books(catalog), "books")
        self.index = C.word_index(self.books)
        self.outcomes = outcome_table(out)
        self.rejected = rejected_table(out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        toks = C.request_tokens(batch)
        bad = toks.where(F.col("n_tokens") != 4).join(batch.select("request_id", "line"), "request_id")
        self.rejected.write_batch(bad.select("request_id", "line", "n_tokens"), batch_id)
        pairs = C.parse_author_pairs(batch)
        matches = C.match_books(C.author_queries(pairs), self.books, self.index)
        resolved = C.resolve(pairs, C.validate_top_hits(C.top_hits(matches)))
        self.outcomes.write_batch(resolved, batch_id)


def start_request_outcome_stream(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts resolving requests from ``source`` (a folder or one Parquet file)."""
    reader = spark.readStream.schema(REQUESTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    requests = reader.parquet(stream_path(source))
    return (
        requests.writeStream.foreachBatch(_Resolver(catalog, out))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def current_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """The outcome table: one row per (request_id, slot) seen so far."""
    return outcome_table(out).current(spark).select(
        "request_id", "slot", "first", "last", "status", "book_id", "title"
    )
