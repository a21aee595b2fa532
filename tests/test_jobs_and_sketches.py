"""Jobs that write outputs, the text-file round trip, and the sketches' error bounds."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexiscope.plans import catalog_queries as CQ
from lexiscope.plans import corpus_queries as Q
from lexiscope.plans import jobs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_read_corpus_equals_text_to_lines(spark, which, request, scratch_dir):
    base = request.getfixturevalue(which)
    got = jobs.stage_corpus_files(spark, base, os.path.join(scratch_dir, "files"))
    expected = CQ.text_to_lines(spark, base).select("uri", "line")
    assert _rows(got) == _rows(expected)


def test_download_job_outputs(spark, odd, scratch_dir):
    out = jobs.download_job(spark, odd, os.path.join(scratch_dir, "dl"))
    texts = spark.read.parquet(out["texts"])
    quarantine = spark.read.parquet(out["quarantine"])
    raw = spark.read.parquet(f"{odd}/book_texts.parquet")
    # Every download is either usable or quarantined, once.
    assert quarantine.select("fetch_id").distinct().count() == quarantine.count()
    usable = raw.join(quarantine, "fetch_id", "left_anti")
    later = usable.join(texts.select("uri", F.col("fetched_at").alias("chosen_at")), "uri").where(
        F.col("fetched_at") > F.col("chosen_at")
    )
    assert later.count() == 0
    assert texts.where(F.col("text").isNull()).count() == 0


def test_catalog_parse_job_laws(spark, odd, scratch_dir):
    out = jobs.catalog_parse_job(spark, odd, os.path.join(scratch_dir, "cat"))
    books = spark.read.parquet(out["books"])
    stats = books.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("k"), F.max("position").alias("last"), F.min("total_hits").alias("hits")
    )
    assert stats.where((F.col("last") != F.col("k") - 1) | (F.col("hits") < F.col("k"))).count() == 0
    quarantine = spark.read.parquet(out["quarantine"])
    assert quarantine.join(books, "response_id").count() == 0
    assert set(r[0] for r in quarantine.select("reason").distinct().collect()) <= {
        "http_status", "no_payload", "invalid_json", "no_results"
    }


def test_comparison_job_writes_profiles_and_rejections(spark, sf01, scratch_dir):
    out = jobs.comparison_job(spark, sf01, os.path.join(scratch_dir, "cmp"))
    profiles = spark.read.parquet(out["profiles"])
    rejections = spark.read.parquet(out["rejections"])
    assert _rows(profiles) == _rows(CQ.compare_authors(spark, sf01))
    assert profiles.select("request_id").join(rejections, "request_id").count() == 0


def _exact(spark, base):
    return Q.rank_words(spark, base)


def test_approx_vocabulary_within_five_percent(spark, sf01):
    est = Q.approx_vocabulary_size(spark, sf01)
    exact = Q.vocabulary_size(spark, sf01)
    joined = exact.join(est, "file_name", "full")
    assert joined.where(
        F.col("vocabulary_estimate").isNull()
        | (F.abs(F.col("vocabulary_estimate") - F.col("vocabulary_size")) > 0.05 * F.col("vocabulary_size"))
    ).count() == 0


def test_approx_top_words_bounds(spark, sf01):
    k = 20
    ranked = _exact(spark, sf01)
    n = Q.total_words(spark, sf01)
    kth = ranked.withColumn(
        "_m", F.max("rank").over(Window.partitionBy("file_name"))
    ).where(F.col("rank") == F.least(F.lit(k), F.col("_m"))).select("file_name", F.col("count").alias("c20"))
    est = Q.approx_top_words(spark, sf01, k)
    j = est.join(ranked.select("file_name", "word", "count"), ["file_name", "word"]).join(n, "file_name").join(kth, "file_name")
    e = 0.001 * F.col("total_words")
    assert j.where(F.abs(F.col("estimated_count") - F.col("count")) > e).count() == 0
    assert j.where(F.col("count") < F.col("c20") - 2 * e).count() == 0
    must = ranked.join(n, "file_name").join(kth, "file_name").where(F.col("count") > F.col("c20") + 2 * e)
    assert must.join(est, ["file_name", "word"], "left_anti").count() == 0
    assert est.groupBy("file_name").count().where(F.col("count") > k).count() == 0


def test_approximate_queries_count_no_words_or_chunks(spark, sf01):
    for query in (Q.approx_vocabulary_size, Q.approx_top_words, Q.approx_word_length_quantiles):
        plan = query(spark, sf01)._jdf.queryExecution().optimizedPlan().toString()
        groups = re.findall(r"Aggregate \[([^\]]*)\]", plan)
        assert groups and not [g for g in groups if "word#" in g or "chunk#" in g]


def test_approx_top_words_with_few_counters(spark):
    from lexiscope.operators import sketches

    # Made-up corpora: two frequent words among many that occur once, and one with a single word.
    rows = [("a", "the")] * 300 + [("a", "of")] * 200 + [("a", f"w{i}") for i in range(300)] + [("b", "x")]
    tokens = spark.createDataFrame(rows, "file_name string, word string").repartition(5)
    got = sketches.approx_top_words(tokens, k=2, tracked=100).collect()
    assert [r.word for r in sorted(got, key=lambda r: -r.estimated_count) if r.file_name == "a"] == ["the", "of"]
    assert [tuple(r) for r in got if r.file_name == "b"] == [("b", "x", 1)]


@pytest.mark.parametrize("method", ["histogram", "sketch"])
def test_approx_length_quantiles_bounds(spark, sf01, method):
    from lexiscope.operators import sketches
    from lexiscope.plans.profiles import file_tokens

    raw = file_tokens(spark.read.parquet(f"{sf01}/book_lines.parquet"))
    if method == "histogram":
        q = Q.approx_word_length_quantiles(spark, sf01)
    else:
        q = sketches.approx_length_quantiles(raw.repartition(6))
    tokens = raw.select("file_name", F.length("word").alias("len"))
    for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        j = tokens.join(q.select("file_name", F.col(col).alias("q")), "file_name")
        agg = j.groupBy("file_name").agg(
            F.sum((F.col("len") < F.col("q")).cast("long")).alias("below"),
            F.sum((F.col("len") <= F.col("q")).cast("long")).alias("upto"),
            F.count(F.lit(1)).alias("n"),
            F.max((F.col("len") == F.col("q")).cast("int")).alias("occurs"),
        )
        bad = agg.where(
            (F.col("below") > (p + 0.01) * F.col("n"))
            | (F.col("upto") < (p - 0.01) * F.col("n"))
            | (F.col("occurs") == 0)
        )
        assert bad.count() == 0, col
    assert q.where((F.col("p50") > F.col("p90")) | (F.col("p90") > F.col("p99"))).count() == 0


def test_attribution_and_stored_resolution_jobs_write_tables(spark, sf01, scratch_dir):
    from lexiscope.plans import model_queries as MQ

    out = MQ.attribution_job(spark, sf01, os.path.join(scratch_dir, "pred"))
    pred = spark.read.parquet(out)
    assert pred.columns == ["file_name", "passage", "author", "predicted"]
    assert pred.count() > 0
    stored = jobs.stored_resolution_job(spark, sf01, os.path.join(scratch_dir, "stored"))
    assert _rows(spark.read.parquet(stored["outcomes"])) == _rows(CQ.resolve_stored_responses(spark, sf01))
    # Outputs are never overwritten.
    with pytest.raises(Exception):
        MQ.attribution_job(spark, sf01, out)
