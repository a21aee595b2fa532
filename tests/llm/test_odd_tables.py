"""Empty tables, repeated rows, clashing column names and very long labelled texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscope.llm import (
    language_id, license_scan, line_runs, near_duplicates, quality_network, quality_rules, queries, sequence_packing, source_mixing,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int"


def labels(spark, n=40):
    return spark.createDataFrame([(i, i % 2) for i in range(n)], LABELS)


def texts(spark, n=60):
    """Made-up texts: even documents are about rivers, odd ones about sales."""
    return spark.createDataFrame([(i, ("river stone light ", "buy now cheap ")[i % 2] * (20 + i), "en", "a", 1) for i in range(n)], DOCS)


OPERATORS = {
    "line runs": lambda s, d: line_runs.without_repeated_runs(d),
    "quality rules": lambda s, d: quality_rules.quality_report(d, labels(s)),
    "kept documents": lambda s, d: quality_rules.kept_documents(d, labels(s)),
    "packing": lambda s, d: sequence_packing.pack_documents(d, queries.tokenizer_file()),
    "licences": lambda s, d: license_scan.license_report(d, "source", "text"),
    "near duplicates": lambda s, d: near_duplicates.duplicate_classes(d),
    "page languages": lambda s, d: language_id.identified(d, texts(s), "doc_id", "source", "text"),
    "quality network": lambda s, d: quality_network.quality_scores(d, labels(s)),
    "source mix": lambda s, d: source_mixing.mix_report(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(spark, name):
    assert OPERATORS[name](spark, texts(spark).limit(0)).collect() == []


@pytest.mark.parametrize("name", ["quality rules", "quality network", "page languages"])
def test_repeated_rows_and_clashing_names(spark, name):
    docs = texts(spark)
    extra = {c: F.lit("x") for c in ("_id", "_text", "_label", "_host", "_at", "quality", "score", "word")}
    plain = {tuple(r) for r in OPERATORS[name](spark, docs).collect()}
    doubled = OPERATORS[name](spark, docs.union(docs).withColumns(extra)).collect()
    assert len(doubled) == 120 and len({tuple(r) for r in doubled}) == len(plain) == 60


def test_labelled_texts_have_a_bounded_size(spark):
    docs = texts(spark).union(spark.createDataFrame([(60, "long " * 5000, "en", "a", 1), (61, None, "en", "a", 1)], DOCS))
    sample = quality_rules.labelled_sample(docs.union(docs), labels(spark, 62), "doc_id", "text", "quality", 1000)
    whole = {r.text for r in docs.collect()}
    for most in (3_000, 20_000, 200_000):
        found, known = quality_rules.texts_to_fit(sample, most)
        sizes = [len(t or "") for t in found.to_pylist()]
        assert sum(sizes) <= most and max(sizes, default=0) <= most // 100
        assert set(found.to_pylist()) <= whole and len(known) == len(found)
    everything, known = quality_rules.texts_to_fit(sample, 1 << 29)
    assert len(everything) == 62 and sorted(known.tolist()) == [0] * 31 + [1] * 31


@pytest.fixture()
def splits_early(spark):
    """Settings under which Spark splits even small hot keys, and broadcasts nothing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_a_popular_host_is_split_over_tasks(spark, splits_early):
    """A join whose votes are stored leaves Spark free to split the pages of one host."""
    pages = spark.range(0, 30_000, 1, 12).select(
        F.col("id").alias("page_id"), F.when(F.col("id") % 3 == 0, "http://one.example/").otherwise(F.concat(F.lit("http://h"), "id", F.lit(".example"), "id", F.lit("/"))).alias("url"),
        F.lit("<p>river stone light</p>").alias("html"),
    )
    found = language_id.identified(pages, texts(spark))
    assert len(found.collect()) == 30_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def test_a_document_with_very_many_copies_is_split_over_tasks(spark, splits_early):
    edges = spark.range(0, 60_000, 1, 12).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") + 10).alias("_x"), (F.col("id") + 5).alias("_y"))
    found = near_duplicates.with_smallest(edges)
    assert {r["_least"] for r in found.filter("_x = 7").collect()} == {5}
    assert len(found.collect()) == 60_000
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
