"""Nearest vectors, spelling variants and shared conversation openings against plain versions, on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lexiscope.llm import multi_index, prefix_trie, spelling_variants


def nearest(rows, queries, k=10):
    """(query, rank, id, distance) by comparing everything."""
    out = set()
    for q in queries:
        far = sorted((math.dist(rows[q], v), i) for i, v in rows.items() if i != q)[:k]
        out |= {(q, rank, i, round(d, 9)) for rank, (d, i) in enumerate(far, 1)}
    return out


def test_nearest_rows_are_ranked_by_true_distance(spark):
    r = random.Random(3)
    rows = {i: [r.gauss(0, 1) for _ in range(3)] for i in range(200)}
    rows |= {i: rows[40] for i in range(200, 240)}  # more equal vectors than results
    odd = [(900, None), (901, [0.0] * 3), (902, [1.0, None, 0.0]), (903, [float("inf"), 0.0, 0.0]), (904, [])]
    table = spark.createDataFrame([(i, v, i) for i, v in [*rows.items(), *rows.items(), *odd]], "vec_id long, embedding array<double>, _block long")
    found = multi_index.nearest_rows(table, F.col("vec_id") % 20 == 0)
    assert {(*x[:3], round(x[3], 9)) for x in found.collect()} == nearest(rows, range(0, 240, 20))
    few = multi_index.nearest_rows(table.filter("vec_id < 4"), F.lit(True)).collect()
    assert Counter(x["query_id"] for x in few) == {i: 3 for i in range(4)}
    assert multi_index.nearest_rows(table.limit(0), F.lit(True)).columns == found.columns


def test_search_of_a_part_of_the_cells_keeps_the_recall(spark):
    r = random.Random(4)
    centres = [[r.gauss(0, 3) for _ in range(8)] for _ in range(40)]
    rows = {i: [x + r.gauss(0, 1) for x in centres[i % 40]] for i in range(3000)}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    found = {tuple(x)[::2] for x in multi_index.nearest_rows(table, F.col("vec_id") % 50 == 0, block_rows=64).select("query_id", "rank", "vec_id").collect()}
    want = {(q, i) for q, _, i, _ in nearest(rows, range(0, 3000, 50))}
    assert len(found & want) >= 0.9 * len(want)


def test_cells_are_visited_by_summed_distance():
    r = random.Random(5)
    first, second = multi_index.np.array([r.random() for _ in range(6)]), multi_index.np.array([r.random() for _ in range(5)])
    sizes = multi_index.np.array([i % 3 for i in range(30)])
    order = [c for c in sorted(range(30), key=lambda c: first[c // 5] + second[c % 5]) if sizes[c]]
    assert multi_index.nearest_cells(first, second, sizes, 10**9) == order
    visited = multi_index.nearest_cells(first, second, sizes, 9)
    assert visited == order[: len(visited)] and sum(sizes[visited]) >= 9 > sum(sizes[visited[:-1]])


def edits(word, letters):
    """All strings one inserted, deleted or replaced character away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def test_spelling_variants_equal_all_edits(spark):
    r = random.Random(6)
    counts = {"".join(r.choice("abé") for _ in range(r.randint(5, 8))): r.choice((3, 5, 9, 40, 200)) for _ in range(400)}
    counts |= {"lonely" * 3: 7, "aaaaa": 900, "aaaaaa": 400, "aaaaaaa": 100}
    want = {}
    near = {w: [o for o in edits(w, "abé") if o in counts] for w in counts}
    form = {w: min(near[w], key=lambda o: (-counts[o], o), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        want[w] = (form[w], root, n, len(near[w]), form[w] and counts[form[w]])
    table = spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string")
    assert {x[0]: tuple(x)[1:] for x in spelling_variants.grouped_variants(table).collect()} == want
    assert spelling_variants.grouped_variants(table.limit(0)).count() == 0


def test_words_are_letter_runs_in_lower_case(spark):
    texts = [("Ünder the WATERfall, water-fall ab1cdef",), (None,), ("",), ("waterfall " * 5000,)]
    words = spark.createDataFrame(texts, "text string").select(F.explode(spelling_variants.word_runs("text")).alias("word"))
    assert Counter(x[0] for x in words.collect()) == {"Ünder": 1, "waterfall": 5001, "water": 1}
    assert [tuple(x) for x in spelling_variants.vocabulary(words).collect()] == [("waterfall", 5001)]


def plain_trie(talks):
    """(smallest member, depth, parent's, members, children, leaves, saved words) of every prefix."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        rows.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below), leaves[node], saved[node]))
    return Counter(rows)


def test_prefix_trie_equals_plain_version(spark):
    r = random.Random(7)
    talks = {i: tuple((r.choice("ua"), "w " * r.randint(0, 2) + "x") for _ in range(r.randint(1, 5))) for i in range(300)}
    talks |= {i: (("u", "hello there"),) * 3 for i in range(300, 400)}  # many equal ones
    talks |= {500: (("", ""),), 501: tuple(("u", str(i)) for i in range(400)), 502: (("u", "long " * 50000),)}
    rows = [(c, i, role, text, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns) if c != 500]
    r.shuffle(rows)
    table = spark.createDataFrame([*rows, (500, None, None, None, "x")], "conv_id long, turn int, role string, text string, node string")
    sequences = prefix_trie.turn_sequences(table)
    for partitions in (1, 7, 60):  # from one tree to trees cut in many places
        nodes = prefix_trie.prefix_trie(sequences, partitions)
        got = Counter(tuple(x) for x in nodes.select("conv_id", "depth", "parent_conv_id", *prefix_trie.COUNTS).collect())
        assert got == plain_trie(talks)
    assert nodes.select("node").distinct().count() == nodes.count()
    assert prefix_trie.last_nodes(sequences).join(nodes, "node").count() == len(talks)
    assert prefix_trie.prefix_trie(sequences.limit(0)).count() == 0


def test_conversations_without_turns_belong_to_the_root(spark):
    table = spark.createDataFrame([(1, []), (2, [(bytes(16), 3)])], "conv_id long, turns array<struct<mark binary, words long>>")
    got = {tuple(x) for x in prefix_trie.prefix_trie(table).select("conv_id", "depth", "parent_conv_id", *prefix_trie.COUNTS).collect()}
    assert got == {(1, 0, None, 2, 1, 1, 0), (2, 1, 1, 1, 0, 1, 0)}
