"""Downloaded book texts: choosing one text per URL, cutting texts into lines,
and staging texts as files that Spark reads back one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as Ty

from lexiscope.functions import text as T
from lexiscope.sources.storage import stored


def _usable() -> F.Column:
    return (
        (F.col("http_status") == 200)
        & F.col("body").isNotNull()
        & F.lower(F.col("content_type")).startswith("text/plain")
    )


def usable_downloads(book_texts: DataFrame) -> DataFrame:
    """The successful downloads that hold a plain text."""
    return book_texts.where(_usable())


def download_quarantine(book_texts: DataFrame) -> DataFrame:
    """(fetch_id, uri, reason) of each download that cannot be used.

    Reasons, first that applies: http_status, no_body, content_type.
    Replayed copies of a download appear once.
    """
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(F.col("body").isNull(), F.lit("no_body"))
        .otherwise(F.lit("content_type"))
    )
    return (
        book_texts.where(~F.coalesce(_usable(), F.lit(False)))
        .select("fetch_id", "uri", reason.alias("reason"))
        .dropDuplicates(["fetch_id"])
    )


def latest_text_per_uri(book_texts: DataFrame) -> DataFrame:
    """Per uri, its latest usable download: (uri, fetch_id, fetched_at, n_chars, text).

    Latest by fetched_at, ties by larger fetch_id; replayed copies are one
    download.  The winner is picked from the small columns alone.  Bodies are
    then semi-joined to the winning ids (one per uri) before replayed copies
    are dropped, so a losing download's body is never aggregated, and is not
    shuffled at all when the winners are small enough to broadcast.
    """
    usable = usable_downloads(book_texts)
    winners = (
        usable.groupBy("uri")
        .agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_w"))
        .select("uri", F.col("_w.fetch_id").alias("fetch_id"), F.col("_w.fetched_at").alias("fetched_at"))
    )
    bodies = (
        usable.select("fetch_id", "body")
        .join(winners.select("fetch_id"), "fetch_id", "left_semi")
        .dropDuplicates(["fetch_id"])
    )
    return winners.join(bodies, "fetch_id").select(
        "uri",
        "fetch_id",
        "fetched_at",
        F.char_length("body").cast("long").alias("n_chars"),
        F.col("body").alias("text"),
    )


def text_to_lines(texts: DataFrame, key: str = "uri", text_col: str = "text") -> DataFrame:
    """One row per line of each text: (key, line_no starting at 1, line)."""
    return texts.select(
        key, F.posexplode(T.text_lines(F.col(text_col))).alias("line_no", "line")
    ).select(key, (F.col("line_no") + 1).cast("long").alias("line_no"), "line")


LINE_SCHEMA = Ty.StructType([Ty.StructField("line", Ty.StringType(), True)])


def write_text_files(texts: DataFrame, folder: str, key: str = "uri", text_col: str = "text") -> None:
    """Writes each text unchanged as one UTF-8 file under the new folder ``folder/{key}=<value>/``.

    The text writer ends every row with a separator, which cannot be empty.  So texts
    are written in turn by their last character, which serves as the separator of those
    that end with it.  An empty text has no lines and gets no file.  Rows are spread by
    key, so each text's file is written by one task.
    """
    last = F.right(text_col, F.lit(1))
    rows = stored(texts.where(F.col(text_col) != "").select(key, last.alias("_last"), F.left(text_col, F.length(text_col) - 1).alias("value")), "text-files")
    mode = "errorifexists"
    for (end,) in rows.select("_last").distinct().orderBy("_last").collect():
        (
            rows.where(F.col("_last") == end).select(key, "value").repartition(key)
            .write.mode(mode).option("encoding", "UTF-8").option("lineSep", end).partitionBy(key).text(folder)
        )
        mode = "append"


def read_text_files(spark: SparkSession, folder: str, key: str = "uri") -> DataFrame:
    """Reads a folder of text files one line per row: (key, line).

    The data schema is declared (one string column); the corpus key is the
    folder each file sits in.  Spark's line reader ends lines at LF, CR or
    CRLF and drops a byte-order mark at the start of a file.
    """
    schema = Ty.StructType(LINE_SCHEMA.fields + [Ty.StructField(key, Ty.StringType(), True)])
    return spark.read.schema(schema).text(folder).select(key, "line")


def read_text_folder(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of ordinary UTF-8 text files: (file_path, file_name, line).

    ``paths`` are files or folders, read with all folders below them.  Lines end
    at LF, CR or CRLF, and a byte-order mark at the start of a file is dropped.
    Large files are read by several tasks.  As in all of Spark's file sources,
    files whose names start with ``_`` or ``.`` are skipped.
    """
    lines = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", True).text(paths)
    # Names arrive encoded as in URLs, where a plus sign stands for itself.
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return lines.select("_metadata.file_path", name.alias("file_name"), "line")
