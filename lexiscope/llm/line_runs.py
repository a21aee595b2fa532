"""Deleting runs of lines that an earlier place of the corpus already holds.

A document is a sequence of line ids.  Suffixes of these sequences are named by
prefix doubling: the name of 2n lines is made of the names of its two halves,
so a few doublings name any run.  Suffixes whose common prefix is long enough
form an interval of the suffix array; the interval's first suffix stays and the
runs at all others are later copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.sources.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def line_ids(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line with a word: ``_doc``, ``_at`` (among these lines), ``_line`` (among all), ``_id``, ``_mark``, ``_words``.

    ``_mark`` is a second hash of the line, which guards against ids that collide.
    """
    lines = F.transform(
        F.split(F.col(text_col), "\n", -1),
        lambda line, i: F.struct(i.alias("line"), F.xxhash64(line).alias("id"), F.hash(line).cast("long").alias("mark"), F.regexp_count(line, F.lit(WORD)).alias("words")),
    )
    return docs.select(F.col(id_col).alias("_doc"), F.posexplode(F.filter(lines, lambda x: x["words"] > 0)).alias("_at", "_l")).select(
        "_doc", "_at", F.col("_l.line").alias("_line"), F.col("_l.id").alias("_id"), F.col("_l.mark").alias("_mark"), F.col("_l.words").alias("_words")
    )


def doubled(levels: int) -> list[tuple[str, F.Column]]:
    """Names of the next 1, 2, 4, ... lines from each place of the array ``s`` (null where the run ends before)."""
    place = lambda i: F.get("s", i)["_at"]
    steps = [("r0", F.transform("s", lambda x: x["_id"]))]
    for k in range(levels):
        whole = lambda i: place(i + (2 << k) - 1) == place(i) + (2 << k) - 1
        steps.append((f"r{k + 1}", F.transform(f"r{k}", lambda name, i: F.when(whole(i), F.xxhash64(name, F.get(f"r{k}", i + (1 << k)))))))
    return steps


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """Runs of lines to delete: ``_doc``, ``_from`` and ``_to`` (line numbers from 0, both included).

    A run is deleted if it has ``min_words`` words or more and an earlier place
    (a smaller id, or an earlier line of the same document) holds it too.  Longer
    runs are found as chains of shortest ones: from every line, and back from
    every line, the fewest lines with ``min_words`` words.  As each line has a word,
    these are ``min_words`` lines at most, which bounds the doublings.  Lines that
    occur only once end every run, so just the others are looked at.
    """
    lines = line_ids(docs, id_col, text_col)
    # Tables by line or run are stored before they are joined back, so that Spark can split a very common one.
    common = stored(lines.groupBy("_id").agg(F.count("*").alias("_n")).filter("_n > 1").select("_id"), "common-lines")
    order = Window.partitionBy("_doc").orderBy("_at")
    sequences = (
        lines.join(common, "_id")
        # Repeated rows of a document hold every line again.
        .withColumn("_before", F.lag("_at").over(order)).filter("_before is null or _before <> _at")
        .withColumns({"_upto": F.sum("_words").over(order), "_marks": F.sum("_mark").over(order)})
        .groupBy("_doc")
        .agg(F.array_sort(F.collect_list(F.struct("_at", "_line", "_id", "_words", "_upto", "_mark", "_marks"))).alias("s"))
        .filter(F.element_at("s", -1)["_upto"] >= min_words)
    )
    levels = (min_words - 1).bit_length()
    for name, column in doubled(levels):
        sequences = sequences.withColumn(name, column)
    at = lambda i: F.get("s", i)

    def run(first: F.Column, last: F.Column) -> F.Column:
        """The run between two places, named by the two longest doubled names that cover it."""
        size = last - first + 1
        cover = F.coalesce(*[
            F.when(size >= (1 << k), F.xxhash64(size, F.get(f"r{k}", first), F.get(f"r{k}", last - (1 << k) + 1), F.lit(k)))
            for k in range(levels, -1, -1)
        ])
        check = at(last)["_marks"] - at(first)["_marks"] + at(first)["_mark"]
        return F.struct(cover.alias("name"), check.alias("check"), at(first)["_line"].alias("from"), at(last)["_line"].alias("to"))

    steps = F.sequence(F.lit(0), F.lit(min_words - 1))
    onwards = lambda i: F.filter(steps, lambda d: (at(i + d)["_at"] == at(i)["_at"] + d) & (at(i + d)["_upto"] - at(i)["_upto"] + at(i)["_words"] >= min_words))
    back = lambda i: F.filter(steps, lambda d: (i >= d) & (at(i - d)["_at"] == at(i)["_at"] - d) & (at(i)["_upto"] - at(i - d)["_upto"] + at(i - d)["_words"] >= min_words))
    shortest = F.concat(
        F.transform("s", lambda x, i: F.transform(F.slice(onwards(i), 1, 1), lambda d: run(i, i + d))),
        F.transform("s", lambda x, i: F.transform(F.slice(back(i), 1, 1), lambda d: run(i - d, i))),
    )
    runs = stored(sequences.select("_doc", F.explode(F.array_distinct(F.flatten(shortest))).alias("_r")).select(
        "_doc", F.col("_r.name").alias("_name"), F.col("_r.check").alias("_check"), F.col("_r.from").alias("_from"), F.col("_r.to").alias("_to")
    ), "line-runs")
    intervals = stored(runs.groupBy("_name", "_check").agg(F.min(F.struct("_doc", "_from", "_to")).alias("_first"), F.count("*").alias("_n")).filter("_n > 1"), "run-intervals")
    # A copy that begins inside the first one, as in a refrain, leaves its lines alone.
    behind = F.when(F.col("_doc") == F.col("_first._doc"), F.greatest("_from", F.col("_first._to") + 1)).otherwise(F.col("_from"))
    copies = (
        runs.join(intervals, ["_name", "_check"]).filter(F.struct("_doc", "_from", "_to") > F.col("_first"))
        .withColumn("_from", behind).filter("_from <= _to")
    )
    reach = Window.partitionBy("_doc").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("_doc").orderBy("_from", "_to")
    return (
        copies.select("_doc", "_from", "_to").distinct()
        .withColumn("_new", F.coalesce(F.col("_from") > F.max("_to").over(reach) + 1, F.lit(True)).cast("int"))
        .withColumn("_run", F.sum("_new").over(so_far))
        .groupBy("_doc", "_run")
        .agg(F.min("_from").alias("_from"), F.max("_to").alias("_to"))
        .drop("_run")
    )


def without_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of line runs cut out of the texts, and ``_deleted``, the number of lines cut.

    Runs are those of :func:`repeated_runs`.  Null and empty texts stay as they
    are.  Rows that share an id are taken for copies of one row.  ``docs`` may have
    columns of any names but ``_deleted``.
    """
    runs = repeated_runs(docs.select(id_col, text_col), id_col, text_col, min_words).groupBy("_doc").agg(F.collect_list(F.struct("_from", "_to")).alias("_runs"))
    text, cuts = F.col(f"d.`{text_col}`"), F.col("r._runs")
    kept = F.filter(F.split(text, "\n", -1), lambda line, i: ~F.exists(cuts, lambda r: (i >= r["_from"]) & (i <= r["_to"])))
    deleted = F.aggregate(cuts, F.lit(0), lambda n, r: n + r["_to"] - r["_from"] + 1)
    columns = [F.when(cuts.isNull(), text).otherwise(F.array_join(kept, "\n")).alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns]
    joined = docs.alias("d").join(runs.alias("r"), F.col(f"d.`{id_col}`") == F.col("r._doc"), "left")
    return joined.select(*columns, F.coalesce(deleted, F.lit(0)).alias("_deleted"))
