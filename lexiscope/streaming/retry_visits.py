"""Visits of people who keep retrying, reported once each from a live stream of requests.

A visit is a run of one session's requests without a pause longer than ``gap``.
Requests may arrive behind newer ones, by up to ``max_delay``, and may arrive twice.
Spark's watermark holds a visit back until no such request can change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexiscope.operators import catalog as C
from lexiscope.streaming.request_outcomes import REQUESTS_SCHEMA

VISITS = "session_id long, started_at timestamp, ended_at timestamp, attempts long, malformed long"


def visits(requests: DataFrame, gap: str = "10 minutes", max_delay: str = "1 hour") -> DataFrame:
    """One row per visit of a stream (or a table) of requests.

    A pause of exactly ``gap`` does not end a visit.  Each request_id counts once.  Rows
    without a session_id belong to no visit; on a stream they only tell that time has
    passed, which ends visits that nothing else follows.
    """
    # A second more, as the watermark drops rows that are exactly as late as it allows.
    timed = requests.withWatermark("submitted_at", str(_seconds(max_delay) + 1) + " seconds")
    once = timed.dropDuplicatesWithinWatermark(["request_id"]) if requests.isStreaming else timed.dropDuplicates(["request_id"])
    malformed = F.size(C.request_words("line")) != C.PAIR_TOKENS
    return (
        once.select("session_id", "submitted_at", malformed.alias("_bad"))
        .groupBy("session_id", F.session_window("submitted_at", gap).alias("_visit"))
        .agg(F.min("submitted_at").alias("started_at"), F.max("submitted_at").alias("ended_at"), F.count("*").alias("attempts"), F.count_if("_bad").alias("malformed"))
        .filter("session_id is not null").drop("_visit")
    )


def _seconds(length: str) -> int:
    number, unit = length.split()
    return int(number) * {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]


def start_visit_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    gap: str = "10 minutes", max_delay: str = "1 hour", max_files_per_trigger: int = 1000,
) -> StreamingQuery:
    """Starts writing visits of the requests in the folder ``source`` to ``out``, each once, when it is over."""
    requests = spark.readStream.schema(REQUESTS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    return visits(requests, gap, max_delay).writeStream.outputMode("append").format("parquet").option("path", out).option("checkpointLocation", checkpoint).start()


def finished_visits(spark: SparkSession, out: str) -> DataFrame:
    """The visits written so far."""
    return spark.read.schema(VISITS).parquet(out)
