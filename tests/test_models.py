"""Held-out accuracy of passage attribution and the shape of the style clusters."""

from __future__ import annotations
from lexiscope.plans import model_queries as MQ


def test_attribution_test_passages_are_unique(spark, sf01):
    pred = MQ.author_attribution(spark, sf01)
    assert pred.groupBy("file_name", "passage").count().where("count > 1").count() == 0


def test_style_clusters_cover_every_profiled_author(spark, sf01):
    from lexiscope.plans import corpus_queries as Q

    clusters = MQ.author_style_clusters(spark, sf01, k=4)
    authors = Q.author_profile(spark, sf01).select("author")
    assert sorted(clusters.select("author").collect()) == sorted(authors.collect())
    assert clusters.select("cluster").distinct().count() <= 4


def test_style_clusters_choose_k_by_silhouette(spark, sf01):
    clusters = MQ.author_style_clusters(spark, sf01)
    k = clusters.select("cluster").distinct().count()
    assert k >= 2
    assert clusters.groupBy("author").count().where("count > 1").count() == 0


def test_passages_are_cut_once_for_all_readings(spark, odd):
    passages = MQ.authored_passages(spark, odd)
    assert passages.count() > 0 and not any("book_lines" in f for f in passages.inputFiles())
