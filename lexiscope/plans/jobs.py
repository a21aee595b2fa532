"""Batch jobs that write their results and quarantine tables.

Every job reads the tables of ``base`` and writes Parquet under ``out``,
a folder that must not exist yet: jobs never overwrite or delete a path
they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiscope.operators import catalog as C
from lexiscope.plans import catalog_queries as CQ
from lexiscope.sources import responses as S
from lexiscope.sources import texts as X
from lexiscope.sources.storage import scratch_path
from lexiscope.sources.tables import read_table


def _write(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def download_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Chosen text per uri (``texts``) and unusable downloads (``quarantine``)."""
    book_texts = read_table(spark, base, "book_texts")
    return {
        "texts": _write(X.latest_text_per_uri(book_texts), f"{out}/texts"),
        "quarantine": _write(X.download_quarantine(book_texts), f"{out}/quarantine"),
    }


def catalog_parse_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Parsed book rows (``books``) and unusable responses (``quarantine``).

    Payloads are read with the declared response schema, never inferred.
    """
    responses = read_table(spark, base, "search_responses")
    return {
        "books": _write(S.parse_catalog(responses), f"{out}/books"),
        "quarantine": _write(S.response_quarantine(responses), f"{out}/quarantine"),
    }


def comparison_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Per-author profiles of accepted requests and the rejected requests.

    Both outputs share one resolution, whose intermediate tables are
    checkpointed once (see ``Resolution``).
    """
    r = CQ.Resolution(spark, base)
    profiles = _write(CQ.compare_authors_of(r), f"{out}/profiles")
    rejections = _write(C.request_rejections(r.requests, r.resolved, r.accepted), f"{out}/rejections")
    return {"profiles": profiles, "rejections": rejections}


def stored_resolution_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Outcomes resolved from stored search responses (``outcomes``)."""
    return {"outcomes": _write(CQ.resolve_stored_responses(spark, base), f"{out}/outcomes")}


def stage_corpus_files(spark: SparkSession, base: str, folder: str) -> DataFrame:
    """Writes each chosen download as one UTF-8 file and reads the folder back."""
    X.write_text_files(X.latest_text_per_uri(read_table(spark, base, "book_texts")), folder)
    return X.read_text_files(spark, folder)


def read_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Line rows (uri, line) of the downloads, staged as files in a fresh folder."""
    return stage_corpus_files(spark, base, scratch_path(spark, "corpus-files"))
