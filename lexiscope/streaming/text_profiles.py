"""A profile per downloaded text, kept current as downloads arrive.

``book_texts`` is read as a stream; arrival order need not follow
``fetched_at`` and replayed rows may repeat.  Per micro-batch:

1. unusable downloads go to a quarantine table keyed by fetch_id;
2. the latest usable download per uri within the batch is profiled;
3. profiles are upserted by uri, ordered by (fetched_at, fetch_id), so an old
   download arriving late never replaces a newer profile.

A newer text with no tokens is stored as a row without statistics, so that
it still replaces the older profile and the uri drops out of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty
from pyspark.sql.streaming import StreamingQuery

from lexiscope.operators import readability as R
from lexiscope.plans.profiles import text_profile
from lexiscope.sources import texts as X
from lexiscope.sources.storage import reliable_checkpoint
from lexiscope.streaming.upsert_table import UpsertTable, stream_path

BOOK_TEXTS_SCHEMA = Ty.StructType(
    [
        Ty.StructField("fetch_id", Ty.LongType()),
        Ty.StructField("uri", Ty.StringType()),
        Ty.StructField("fetched_at", Ty.TimestampType()),
        Ty.StructField("http_status", Ty.IntegerType()),
        Ty.StructField("content_type", Ty.StringType()),
        Ty.StructField("body", Ty.StringType()),
    ]
)


def profile_table(path: str) -> UpsertTable:
    return UpsertTable(f"{path}/profiles", ("uri",), order=("fetched_at", "fetch_id"))


def quarantine_table(path: str) -> UpsertTable:
    return UpsertTable(f"{path}/quarantine", ("fetch_id",))


class _Profiler:
    def __init__(self, out: str):
        self.profiles = profile_table(out)
        self.quarantine = quarantine_table(out)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.write_batch(X.download_quarantine(batch), batch_id)
        winners = reliable_checkpoint(X.latest_text_per_uri(batch))
        stats = text_profile(winners, ("uri",))
        rows = winners.select("uri", "fetched_at", "fetch_id").join(stats, "uri", "left")
        self.profiles.write_batch(rows.select("uri", "fetched_at", "fetch_id", *R.PROFILE_COLUMNS), batch_id)


def start_text_profile_stream(
    spark: SparkSession,
    source: str,
    out: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts profiling downloads from ``source`` (a folder or one Parquet file)."""
    reader = spark.readStream.schema(BOOK_TEXTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(stream_path(source))
        .writeStream.foreachBatch(_Profiler(out))
        .option("checkpointLocation", checkpoint)
        .start()
    )


def current_profiles(spark: SparkSession, out: str) -> DataFrame:
    """One row per uri whose latest usable download has tokens."""
    return (
        profile_table(out)
        .current(spark)
        .where(F.col("total_words").isNotNull())
        .select("uri", *R.PROFILE_COLUMNS)
    )
