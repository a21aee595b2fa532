"""Stored raw catalogue search responses: decoding, quarantine, latest per search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

AUTHOR_TYPE = Ty.StructType(
    [
        Ty.StructField("name", Ty.StringType()),
        Ty.StructField("birth_year", Ty.IntegerType()),
        Ty.StructField("death_year", Ty.IntegerType()),
    ]
)

# The fields of a search response that are read; others are ignored.
BOOK_RESULT_TYPE = Ty.StructType(
    [
        Ty.StructField("id", Ty.LongType()),
        Ty.StructField("title", Ty.StringType()),
        Ty.StructField("authors", Ty.ArrayType(AUTHOR_TYPE)),
        Ty.StructField("languages", Ty.ArrayType(Ty.StringType())),
        Ty.StructField("formats", Ty.MapType(Ty.StringType(), Ty.StringType())),
        Ty.StructField("download_count", Ty.LongType()),
    ]
)
RESPONSE_SCHEMA = Ty.StructType(
    [
        Ty.StructField("count", Ty.LongType()),
        Ty.StructField("results", Ty.ArrayType(BOOK_RESULT_TYPE)),
    ]
)


def _decoded(responses: DataFrame) -> DataFrame:
    """Adds ``_doc``: the payload decoded with the declared schema, or NULL.

    FAILFAST is not usable per row, so a payload counts as valid JSON when
    it is a JSON object (``json_object_keys`` is NULL otherwise, also for
    cut-short text) with nothing after it, and as usable when its ``results`` is an array.
    """
    alone = F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    keys = F.when(alone, F.json_object_keys("payload"))
    return responses.withColumn("_keys", keys).withColumn(
        "_doc", F.from_json("payload", RESPONSE_SCHEMA, {"mode": "PERMISSIVE"})
    )


def _usable() -> F.Column:
    return (
        (F.col("http_status") == 200)
        & F.col("_keys").isNotNull()
        & F.col("_doc.results").isNotNull()
    )


def response_quarantine(responses: DataFrame) -> DataFrame:
    """(response_id, reason) of every response that gives no book rows by fault.

    Reasons, first that applies: http_status, no_payload, invalid_json,
    no_results.  An empty but valid results array is not a fault.
    """
    d = _decoded(responses)
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("payload").isNull(), F.lit("no_payload"))
        .when(F.col("_keys").isNull(), F.lit("invalid_json"))
        .otherwise(F.lit("no_results"))
    )
    return d.where(~F.coalesce(_usable(), F.lit(False))).select("response_id", reason.alias("reason"))


def usable_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200 and a JSON payload whose results is an array."""
    return _decoded(responses).where(_usable())


def parse_catalog(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per result of each usable response, in the service's order.

    (response_id, position, book_id, title, authors, languages, formats,
    download_count, total_hits) plus the ``keep`` columns of the response.
    """
    exploded = usable_responses(responses).select(
        "response_id", *keep, F.col("_doc.count").alias("total_hits"),
        F.posexplode("_doc.results").alias("position", "r"),
    )
    return exploded.select(
        "response_id",
        F.col("position").cast("int").alias("position"),
        F.col("r.id").alias("book_id"),
        F.col("r.title").alias("title"),
        F.col("r.authors").alias("authors"),
        F.col("r.languages").alias("languages"),
        F.col("r.formats").alias("formats"),
        F.col("r.download_count").alias("download_count"),
        "total_hits",
        *keep,
    )


def latest_usable_response(responses: DataFrame) -> DataFrame:
    """Per (request_id, slot, tier), the usable response with the latest
    fetched_at (ties by larger response_id): its id and first result."""
    usable = usable_responses(responses)
    best = F.max_by(
        F.struct("response_id", F.get(F.col("_doc.results"), 0).alias("first_result")),
        F.struct("fetched_at", "response_id"),
    )
    return usable.groupBy("request_id", "slot", "tier").agg(best.alias("_b")).select(
        "request_id", "slot", "tier", "_b.response_id", "_b.first_result"
    )


def newest_book_records(parsed: DataFrame) -> DataFrame:
    """One row per book_id from parsed results carrying ``fetched_at``.

    The record of the newest fetch wins (ties by larger response_id, then
    smaller position); ``last_seen_at`` is that fetch time.  The result does
    not depend on the order rows arrive in or on rows seen twice.
    """
    record = F.struct("title", "authors", "languages", "formats", "download_count", "fetched_at")
    order = F.struct("fetched_at", "response_id", (-F.col("position")).alias("p"))
    return parsed.groupBy("book_id").agg(F.max_by(record, order).alias("_r")).select(
        "book_id",
        "_r.title",
        "_r.authors",
        "_r.languages",
        "_r.formats",
        "_r.download_count",
        F.col("_r.fetched_at").alias("last_seen_at"),
    )
