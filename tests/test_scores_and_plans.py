"""Score formulas, a hand-worked mini corpus, correction options and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import catalog as C
from lexiscope.operators import frequency as freq
from lexiscope.operators import readability as R
from lexiscope.operators.tokens import tokenize
from lexiscope.plans import corpus_queries as Q


def test_scores_match_known_values(spark):
    # Totals of two complete books and their known scores.
    rows = [("a", 516062, 29003, 3320976, 135553), ("b", 47271, 9302, 316421, 14194)]
    m = spark.createDataFrame(
        rows, "k string, total_words long, vocabulary_size long, total_letters long, complex_words long"
    )
    got = {r["k"]: r for r in R.with_scores(m).collect()}
    assert got["a"]["fog_index"] == pytest.approx(17.62408233360281, abs=1e-9)
    assert got["a"]["coleman_liau"] == pytest.approx(-505.3603449121157, abs=1e-9)
    assert got["a"]["smog_grade"] == pytest.approx(14.841145916399045, abs=1e-9)
    assert got["b"]["fog_index"] == pytest.approx(14.043470691853518, abs=1e-9)
    assert got["b"]["coleman_liau"] == pytest.approx(-127.59774549979824, abs=1e-9)
    assert got["b"]["smog_grade"] == pytest.approx(9.765888870194892, abs=1e-9)


@pytest.fixture(scope="module")
def mini(spark):
    # A mini corpus made up for the test, with hand-worked statistics.
    lines = [
        ("a", "The King—the king!"),
        ("a", "Richard of Northumberland, well-known knight."),
        ("b", "Thou art 42; thou art."),
        ("c", "of the"),
    ]
    df = spark.createDataFrame(lines, "corpus string, line string")
    return freq.word_counts(tokenize(df, ("corpus",)), ("corpus",))


def test_mini_corpus_profile(mini):
    got = {r["corpus"]: r for r in R.profile(mini, ("corpus",)).collect()}
    assert set(got) == {"a", "b"}
    a, b = got["a"], got["b"]
    assert (a.total_words, a.vocabulary_size, a.total_letters, a.complex_words) == (6, 5, 46, 2)
    assert (a.small_words, a.medium_words, a.large_words) == (4, 1, 1)
    assert a.fog_index == pytest.approx(13.813333, abs=1e-6)
    assert a.coleman_liau == pytest.approx(-7.053333, abs=1e-6)
    assert a.smog_grade == pytest.approx(6.464102, abs=1e-6)
    assert (b.total_words, b.vocabulary_size, b.total_letters, b.complex_words) == (4, 2, 18, 0)
    assert (b.fog_index, b.coleman_liau, b.smog_grade) == pytest.approx((0.8, -49.1, 3.0))


def test_mini_corpus_ranking_breaks_ties_by_word(mini):
    ranked = freq.rank_words(mini, ("corpus",)).where("corpus = 'a'").orderBy("rank")
    assert [r.word for r in ranked.collect()] == ["king", "knight", "known", "northumberland", "richard"]


def test_length_pad_option(mini):
    # Without the pad, seven-letter "richard" is small and "northumberland" medium.
    totals = {r.corpus: r for r in freq.length_class_totals(mini, ("corpus",), pad=0).collect()}
    assert (totals["a"].small_words, totals["a"].medium_words, totals["a"].large_words) == (5, 1, 0)


def test_keep_all_fragments_and_links_first(spark):
    df = spark.createDataFrame([("well-known see https://www.example.com/path",)], "line string")
    default = df.select(T.line_tokens("line").alias("t")).first().t
    every = df.select(T.line_tokens("line", keep="all").alias("t")).first().t
    links = df.select(T.line_tokens("line", links_first=True).alias("t")).first().t
    assert default == ["known", "see", "path"]
    assert every == ["well", "known", "see", "https", "www", "example", "com", "path"]
    assert links == ["known", "see"]


def test_ignore_case_option(spark):
    # A catalogue author record made up for the test.
    df = spark.createDataFrame(
        [("Orrin", "Valemont", [("Valemont, Orrin", 1801, 1870)])],
        "first string, last string, authors array<struct<name:string,birth_year:int,death_year:int>>",
    )
    strict = df.select(C.author_matches(F.col("first"), F.col("last"), F.col("authors"))).first()[0]
    relaxed = df.select(C.author_matches(F.col("first"), F.col("last"), F.col("authors"), True)).first()[0]
    assert (strict, relaxed) == (False, True)


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["corpus_profile", "author_profile", "top_words", "word_cloud_weights", "tokenize"])
def test_no_python_evaluation_and_pruned_scan(spark, sf01, name):
    plan = _plan(getattr(Q, name)(spark, sf01))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The scans read only the columns they use.
    assert "book_id" not in plan or name == "author_profile"


def test_windows_are_partitioned(spark, sf01):
    for df in (Q.top_words(spark, sf01), Q.word_cloud_weights(spark, sf01), Q.top_words_by_class(spark, sf01)):
        plan = _plan(df)
        assert "WindowGroupLimit" in plan
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(file_name" in line


def test_no_cartesian_join_in_author_search(spark, sf01):
    from lexiscope.plans import catalog_queries as CQ

    plan = _plan(CQ.search_any_works(spark, sf01))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_empty_input_has_no_rows(spark):
    empty = spark.createDataFrame([], "file_name string, line string")
    assert R.profile(freq.word_counts(tokenize(empty))).count() == 0


def test_comparison_plan_stays_small(spark, sf01):
    from lexiscope.plans import catalog_queries as CQ

    plan = CQ.compare_authors(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    # Shared intermediate tables are read back from checkpoints, not re-planned
    # at every use.
    assert plan.count("author_requests.parquet") <= 1
    assert plan.count("catalog.parquet") <= 1
    assert len(plan.splitlines()) < 200
