"""Language of web pages, from their text, their markup and the hosts they come from.

Bayes' rule fuses three kinds of evidence: how likely each language makes the
page's text, how often pages in a language declare what this page declares, and
how common the language is on the page's host.  Host shares are smoothed level by
level: a host's towards its domain's, a domain's towards its address suffix's, and
a suffix's towards those of all pages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.llm.arrow_text import per_row, text_bytes, text_slices
from lexiscope.sources.storage import reliable_checkpoint, stored

#: Runs of three bytes are hashed into 2**RUN_BITS counts per language.
RUN_BITS = 15
MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"


def byte_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hashed place) of each run of three bytes."""
    raw, rows = text_bytes(texts)
    if len(raw) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    b = raw.astype(np.uint32)
    places = ((b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761)) >> np.uint32(32 - RUN_BITS)
    same = rows[2:] == rows[:-2]
    return rows[2:][same], places[same].astype(np.int64)


def text_model(docs: DataFrame, text_col: str, lang_col: str) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` and, for each, the logarithms of its byte runs' shares.

    All documents with a language count.  Every task adds up one table of fixed
    size per language, and Spark adds up the tasks' tables.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in text_slices(batch, text_col):
                langs = part.column(lang_col).dictionary_encode()
                rows, places = byte_runs(part.column(text_col))
                of = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)[rows]
                for k, lang in enumerate(langs.dictionary.to_pylist()):
                    tables[lang] = tables.get(lang, 0) + np.bincount(places[of == k], minlength=1 << RUN_BITS)
        for lang, table in tables.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(table[used])], ["lang", "run", "n"])

    known = docs.select(text_col, lang_col).filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    found = known.mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(found["lang"].to_pylist()))
    table = np.full((len(langs), 1 << RUN_BITS), 0.5)
    table[[langs.index(x) for x in found["lang"].to_pylist()], found["run"].to_numpy()] += found["n"].to_numpy()
    return langs, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def identified(
    pages: DataFrame,
    docs: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    text_col: str = "text",
    lang_col: str = "lang",
    weight: float = 20.0,
) -> DataFrame:
    """One row per row of ``pages``: its id, ``lang``, ``probability``, and what the text and the markup say alone.

    ``docs`` are texts with known languages, from which the text model is learnt.
    ``weight`` is how many pages a level's parent counts for.  A page without text,
    markup or address is judged by the evidence that it has.  Without any known
    language, ``lang`` is null.  Repeated rows are judged like others, and further
    columns are ignored.
    """
    langs, model = text_model(docs, text_col, lang_col)
    kind = dict(pages.dtypes)[id_col]
    if not langs:
        return pages.select(id_col, *[F.lit(None).cast(t).alias(n) for n, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared", "string"))])

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbouring runs say much the same, so a text counts as the square root of their number."""
        for batch in batches:
            for part in text_slices(batch, "_text"):
                n = part.num_rows
                rows, places = byte_runs(part.column("_text"))
                sizes = np.sqrt(np.maximum(1, per_row(rows, n)))
                scores = np.stack([per_row(rows, n, table[places]) / sizes for table in model], axis=1)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * len(langs)), pa.array(scores.ravel().astype(float)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), part.column(2), lists], ["_id", "_host", "_declared", "_score"])

    names = F.array(*[F.lit(x) for x in langs])
    declared = F.lower(F.regexp_extract(html_col, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    scored = pages.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.lower(F.regexp_extract(url_col, r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit("")).alias("_host"),
        F.coalesce(F.when(declared.isin(langs), declared).when(declared != "", "other"), F.lit("")).alias("_declared"),
        F.regexp_replace(html_col, MARKUP, " ").alias("_text"),
    ).mapInArrow(likelihood, f"_id {kind}, _host string, _declared string, _score array<double>")
    scored = reliable_checkpoint(scored)
    at = F.array_position("_score", F.array_max("_score")).cast("int")
    labels = F.split("_host", r"\.")
    scored = scored.withColumns({
        "_says": at,
        "_domain": F.array_join(F.slice(labels, F.greatest(F.lit(1), F.size(labels) - 1), 2), "."),
        "_suffix": F.element_at(labels, -1),
    })

    # How pages whose text is in a language declare themselves: one row per language and declaration.
    seen = {(r["_says"], r["_declared"]): r["count"] for r in scored.groupBy("_says", "_declared").count().collect()}
    kinds = ["", "other", *langs]
    share = lambda k, d: (seen.get((k, d), 0) + 1) / (sum(seen.get((k, x), 0) for x in kinds) + len(kinds))
    by_declaration = F.create_map(*[x for d in kinds for x in (F.lit(d), F.array(*[F.lit(float(np.log(share(k + 1, d)))) for k in range(len(langs))]))])
    everywhere = [sum(seen.get((k + 1, d), 0) for d in kinds) + 1 for k in range(len(langs))]
    prior = F.array(*[F.lit(n / sum(everywhere)) for n in everywhere])

    for level in ("_suffix", "_domain", "_host"):
        votes = scored.groupBy(F.col(level).alias("_at")).agg(F.array(*[F.count_if(F.col("_says") == k + 1) for k in range(len(langs))]).alias(f"{level}_votes"))
        # Stored, as Spark can split a popular host over tasks only if the join's sides are not already grouped by it.
        votes = stored(votes, "host-votes")
        scored = scored.join(votes, F.col(level) == F.col("_at")).drop("_at")
        total = F.aggregate(f"{level}_votes", F.lit(0).cast("long"), lambda a, x: a + x)
        prior = F.zip_with(F.transform(f"{level}_votes", lambda n: n / (total + weight)), F.transform(prior, lambda p: p * weight / (total + weight)), lambda a, b: a + b)
    evidence = F.zip_with(F.zip_with("_score", F.element_at(by_declaration, F.col("_declared")), lambda a, b: a + b), prior, lambda a, p: a + F.log(p))
    chance = F.transform("_all", lambda x: F.exp(x - F.array_max("_all")))
    return scored.withColumn("_all", evidence).select(
        F.col("_id").alias(id_col),
        F.element_at(names, F.array_position("_all", F.array_max("_all")).cast("int")).alias("lang"),
        (1 / F.aggregate(chance, F.lit(0.0), lambda a, x: a + x)).alias("probability"),
        F.element_at(names, F.col("_says")).alias("text_lang"),
        F.nullif("_declared", F.lit("")).alias("declared"),
    )
