"""Words shown in the text around them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions import patterns as P
from lexiscope.functions import text as T
from lexiscope.operators.reading_order import block_of, running_totals
from lexiscope.sources.storage import stored

#: Chunks of a file that are gathered in one row to cut passages from.
CHUNKS_PER_BLOCK = 1000


def keyword_passages(lines: DataFrame, keywords: DataFrame, span: int = 8, stop_words=None, block: int = CHUNKS_PER_BLOCK) -> DataFrame:
    """Every place where an author uses one of their keywords: (author, word, file_name, word_no, passage).

    ``lines`` are distinct (file_name, line_no, line, author) rows; lines without an
    author still count for places and passages.  ``keywords`` is (author, word).
    ``word_no`` is the token's place among all tokens of its file, from 1.  The
    passage is its chunk with the ``span`` chunks before and after it, as written.

    A file is cut into blocks of chunks, each with the ``span`` chunks around it, so
    no task ever holds a whole file.
    """
    written = F.filter(F.split("line", P.CHUNK_BREAK, -1), lambda c: c.rlike(P.NON_SPACE_RUN))
    token = lambda c, at: F.struct(at.alias("at"), T.chunk_token(T.lowercase(c), stop_words).alias("word"))
    cut = lines.select("author", "file_name", "line_no", written.alias("_chunks")).where(F.size("_chunks") > 0).withColumn(
        "_tokens", F.filter(F.transform("_chunks", token), lambda t: t.getField("word").isNotNull())
    )
    sized = stored(cut.withColumns({"_n": F.size("_chunks").cast("long"), "_m": F.size("_tokens").cast("long")}), "chunks")
    placed = stored(
        running_totals(sized, ["file_name"], "line_no", ["_n", "_m"])
        .withColumns({"_n": F.col("_n") - F.size("_chunks"), "_m": F.col("_m") - F.size("_tokens")}),
        "placed-chunks",
    )

    found = placed.select("author", "file_name", "_n", "_m", F.posexplode("_tokens").alias("_i", "_token")).select(
        "author", "file_name", F.col("_token.word").alias("word"),
        (F.col("_m") + F.col("_i") + 1).alias("word_no"), (F.col("_n") + F.col("_token.at")).alias("_at"),
    ).join(stored(keywords.select("author", "word"), "keywords"), ["author", "word"]).withColumn("_block", block_of("_at", block))

    # A line goes to every block that holds one of its chunks or lies within the span of one.
    first, last = F.col("_n"), F.col("_n") + F.size("_chunks") - 1
    start = F.greatest(first, F.col("_block") * block - span)
    end = F.least(last, (F.col("_block") + 1) * block - 1 + span)
    piece = F.struct(start.alias("start"), F.slice("_chunks", (start - first + 1).cast("int"), (end - start + 1).cast("int")).alias("chunks"))
    blocks = (
        placed.select("file_name", "_n", "_chunks", F.explode(F.sequence(block_of(first - span, block), block_of(last + span, block))).alias("_block"))
        .groupBy("file_name", "_block").agg(F.sort_array(F.collect_list(piece)).alias("_pieces"))
        .select("file_name", "_block", F.get("_pieces", 0).getField("start").alias("_start"), F.flatten(F.col("_pieces.chunks")).alias("_text"))
    )
    at = F.col("_at") - F.col("_start") + 1
    begin = F.greatest(F.lit(1), at - span)
    passage = F.array_join(F.slice("_text", begin.cast("int"), (at + span - begin + 1).cast("int")), " ")
    return found.join(blocks, ["file_name", "_block"]).select("author", "word", "file_name", "word_no", passage.alias("passage"))
