"""Author resolution and download queries compared with their reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscope.plans import catalog_queries as Q
from lexiscope.plans.catalog_sql import REFERENCE_SQL

from .oracle import assert_same_rows

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf01, name):
    assert_same_rows(getattr(Q, name)(spark, sf01), sf01, REFERENCE_SQL[name])


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(getattr(Q, name)(spark, odd), odd, REFERENCE_SQL[name])


def test_rejections_and_accepted_partition_requests(spark, sf01):
    ids = spark.read.parquet(f"{sf01}/author_requests.parquet").select("request_id")
    acc = Q.complete_pairs(spark, sf01)
    rej = Q.request_rejections(spark, sf01).select("request_id")
    assert acc.join(rej, "request_id").count() == 0
    assert sorted(acc.unionByName(rej).collect()) == sorted(ids.collect())


def test_resolution_summary_counts_every_accepted_pair(spark, sf01):
    total = Q.resolution_summary(spark, sf01).agg(F.sum("authors")).first()[0]
    assert total == 2 * Q.parse_author_pairs(spark, sf01).select("request_id").distinct().count()


def test_compare_authors_laws(spark, sf01):
    df = Q.compare_authors(spark, sf01)
    assert df.count() > 0
    bad = df.where(
        (F.col("small_words") + F.col("medium_words") + F.col("large_words") != F.col("total_words"))
        | (F.col("complex_words") != F.col("medium_words") + F.col("large_words"))
    )
    assert bad.count() == 0
    accepted = Q.complete_pairs(spark, sf01)
    assert df.join(accepted, "request_id", "left_anti").count() == 0


def test_ignore_case_resolves_at_least_as_many(spark, sf01):
    strict = Q.Resolution(spark, sf01).resolved
    relaxed = Q.Resolution(spark, sf01, ignore_case=True).resolved
    def found(df):
        return df.where(F.col("status") != "not_found").count()

    assert found(relaxed) >= found(strict)
    assert relaxed.count() == strict.count()
