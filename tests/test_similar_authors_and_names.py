"""Similar authors and suggested names against comparing everything."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from lexiscope.operators import name_suggestions, similarity
from lexiscope.plans import catalog_queries as CQ
from lexiscope.plans import corpus_queries as Q
from lexiscope.plans import profiles
from lexiscope.sources.storage import stored
from lexiscope.sources.tables import read_table


def cosines(counts):
    """The cosine of every two authors' weights."""
    users = Counter(word for words in counts.values() for word in words)
    weights = {a: {w: n * math.log(len(counts) / users[w]) for w, n in words.items()} for a, words in counts.items()}
    lengths = {a: math.sqrt(sum(x * x for x in w.values())) for a, w in weights.items()}
    dot = lambda a, b: sum(x * weights[b].get(w, 0) for w, x in weights[a].items())
    return {(a, b): dot(a, b) / (lengths[a] * lengths[b]) if lengths[a] * lengths[b] else 0.0 for a in counts for b in counts if a != b}


def share_of_best(rows, truth, k):
    """The returned similarities' sum against that of every author's true k best."""
    by_author = defaultdict(list)
    for (a, _), value in truth.items():
        by_author[a].append(value)
    return sum(r["similarity"] for r in rows) / sum(sum(sorted(v)[-k:]) for v in by_author.values())


def check(rows, truth, k):
    assert len({(r[0], r[1]) for r in rows}) == len(rows)
    assert max(Counter(r[0] for r in rows).values()) <= k
    found = {(r[0], r[1]): r[2] for r in rows}
    assert all(value == pytest.approx(truth[pair]) for pair, value in found.items())
    assert all(found.get((b, a), value) == value for (a, b), value in found.items())
    assert share_of_best(rows, truth, k) >= 0.9


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_similar_authors_of_the_tables(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    counts = defaultdict(dict)
    for a, w, n in profiles.author_word_counts(read_table(spark, base, "book_lines"), read_table(spark, base, "catalog")).collect():
        counts[a][w] = n
    check(Q.similar_authors(spark, base).collect(), cosines(counts), 10)


def test_bounded_lists_keep_most_of_the_similarity(spark):
    r = random.Random(2)
    topics = [[f"t{t}w{i}" for i in range(60)] for t in range(25)]
    counts = {f"author {a}": Counter(r.choices(topics[a % 25], k=80) + r.choices([f"w{i}" for i in range(300)], k=120)) for a in range(400)}
    counts["only common words"] = Counter({"w1": 3})
    table = spark.createDataFrame([(a, w, n) for a, words in counts.items() for w, n in words.items()], "author string, word string, count long")
    check(similarity.similar_authors(table, heavy_words=30, users=20, compared=15).collect(), cosines(counts), 10)


@pytest.mark.parametrize("longest", [3, 50_000])
def test_pairs_are_compared_without_a_row_for_every_word(spark, monkeypatch, longest):
    monkeypatch.setattr(similarity, "LIST", longest)
    r = random.Random(5)
    counts = {a: Counter(r.choices(range(40), k=r.randrange(1, 60))) for a in "abcdefgh"} | {"x": Counter({99: 1})}
    table = spark.createDataFrame([(a, str(w), n) for a, words in counts.items() for w, n in words.items()], "a string, word string, count long")
    pairs = spark.createDataFrame([(a, b) for a in counts for b in counts if a != b], "a string, b string")
    found = similarity.pair_similarity(pairs, stored(similarity.word_weights(table, "a"), "weights"))
    joins = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joins and not any("word" in line for line in joins)
    rows = found.collect()
    truth = cosines(counts)
    assert len(rows) == len({frozenset(r[:2]) for r in rows}) == sum(v > 0 for v in truth.values()) / 2
    assert all(r.similarity == pytest.approx(truth[r.a, r.b]) for r in rows)


def test_one_author_alone_is_like_nobody(spark):
    assert similarity.similar_authors(spark.createDataFrame([("a", "x", 2)], "author string, word string, count long")).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [0, 1, 2, 3])
def test_names_within_equal_all_pairs(spark, most):
    r = random.Random(most)
    names = sorted({"".join(r.choice("aé ") for _ in range(r.randrange(9))) for _ in range(120)})
    left, right = names[::2] + names[:5], names[1::2] + names[:9]
    frame = lambda rows: spark.createDataFrame([(x,) for x in set(rows)], "_name string")
    got = Counter(tuple(x) for x in name_suggestions.names_within(frame(left), frame(right), most).collect())
    assert got == Counter((a, b, d) for a in set(left) for b in set(right) if (d := edit_distance(a, b)) <= most)


def test_suggestions_for_names_not_found(spark):
    people = ["Austen, Jane", "Austin, Jan", "AUSTEN, JANE X.", "Plato", "Doe , John", None, "Ng, Al"]  # made-up catalogue
    book = lambda i, name: (i, None, [(name, None, None)], [], [], {}, 1, None, "Text")
    schema = "book_id long, title string, authors array<struct<name string, birth_year int, death_year int>>, subjects array<string>, languages array<string>, formats map<string, string>, download_count long, copyright boolean, media_type string"
    catalog = spark.createDataFrame([book(i, n) for i, n in enumerate(people)], schema)
    typed = [(1, 0, "jane", "austen", "not_found"), (1, 1, "JANE", "AUSTEN", "not_found"), (2, 0, "jnae", "austen", "not_found"), (2, 1, "jane", "austen", "partial"), (3, 0, "b", "ng", "not_found")]
    resolved = spark.createDataFrame(typed, "request_id long, slot int, first string, last string, status string")
    got = {tuple(x) for x in name_suggestions.suggest_authors(resolved, catalog).collect()}
    assert got == {(1, 0, "jan", "austin", 2), (1, 1, "jane", "austen", 0), (1, 1, "jan", "austin", 2), (2, 0, "jane", "austen", 2), (3, 0, "al", "ng", 2)}


def test_suggestions_of_the_tables_equal_all_pairs(spark, sf01):
    resolved = [r for r in CQ.resolve_books(spark, sf01).collect() if r["status"] == "not_found"]
    names = {tuple(n) for n in name_suggestions.catalogue_names(read_table(spark, sf01, "catalog")).collect()}
    lower = lambda s: "".join(c.lower() for c in s)
    want = {
        (r["request_id"], r["slot"], *name, d) for r in resolved for name in names
        if (d := edit_distance(f"{lower(r['first'])} {lower(r['last'])}", " ".join(name))) <= 2 and name != (r["first"], r["last"])
    }
    rows = CQ.suggest_authors(spark, sf01).collect()
    assert {tuple(x) for x in rows} == want and len(rows) == len(want) > 0
