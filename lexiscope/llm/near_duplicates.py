"""Near-duplicate documents by weighted-Jaccard signatures of their word shingles.

A document is the multiset of its five-word shingles.  Its signature comes from
Poisson processes over the shingles' weights (BagMinHash): the chance that two
documents agree in a place of it equals their weighted Jaccard similarity.
Documents that agree in a whole band of places are candidates, the similarity
of candidates is computed exactly, and connected documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.llm.arrow_text import per_row, text_slices, word_hashes, words_of
from lexiscope.sources.storage import reliable_checkpoint, stored

SHINGLE, BANDS, BAND_PLACES = 5, 20, 4
#: Bytes of text worked on at a time; shingles and their random numbers take many times as much.
PART_BYTES = 1 << 19


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that each is a new random number (splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle hash, count) of each distinct shingle of each text, ordered by row and hash.

    Texts of one to four words are one shingle each; texts without words have none.
    """
    words, n = words_of(texts), len(texts)
    hashes, sizes = word_hashes(words.distinct)[words.codes], per_row(words.rows, n)
    starts = np.cumsum(sizes) - sizes
    at = np.arange(len(hashes)) - starts[words.rows]
    first = np.flatnonzero((at + SHINGLE <= sizes[words.rows]) | (at == 0))
    value = np.zeros(len(first), np.uint64)
    for k in range(SHINGLE):
        there = at[first] + k < sizes[words.rows[first]]
        value = np.where(there, _mixed(value ^ hashes[np.minimum(first + k, len(hashes) - 1)]), value)
    rows = words.rows[first]
    order = np.lexsort((value, rows))
    rows, value = rows[order], value[order]
    new = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]) | (value[1:] != value[:-1])]) if len(rows) else order
    return rows[new], value[new], np.diff(np.r_[new, len(rows)])


def signatures(rows: np.ndarray, shingles: np.ndarray, counts: np.ndarray, n: int, places: int) -> np.ndarray:
    """BagMinHash signatures: an ``n`` x ``places`` array of 64-bit values; all zero for rows without shingles.

    Each shingle owns a Poisson process over weight and time, cut into the
    weight levels [0, 1), [1, 2), [2, 4), [4, 8) and so on.  A row sees the
    points below the shingle's count in it.  Every point falls into one place of
    the signature, and a place keeps its earliest point.  Points are drawn in
    order of time up to a limit by which all places are likely to have one; rows
    with empty places are done again with twice the limit.
    """
    out = np.zeros((n, places), np.uint64)
    total = per_row(rows, n, counts)
    limit = np.divide(places * (np.log(places) + 3), total, out=np.zeros(n), where=total > 0)
    unit = 1.0 / (1 << 53)
    even = lambda x: ((x >> np.uint64(11)).astype(float) + 0.5) * unit
    todo = np.arange(len(rows))
    while len(todo):
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        low, high, level = 0, 1, 0
        part = todo
        while len(part):
            state = _mixed(shingles[part] ^ np.uint64(level << 56))
            at, room = part, limit[rows[part]] * (high - low)
            time = np.zeros(len(part))
            while len(at):
                draw = even(state)
                near = draw >= np.exp(time - room)
                at, state, room = at[near], state[near], room[near]
                time = time[near] - np.log(draw[near])
                point = _mixed(state)
                seen = slice(None) if level == 0 else low + even(_mixed(~point)) * (high - low) < counts[at]
                chosen = point[seen]
                found.append((rows[at[seen]] * places + (chosen >> np.uint64(20)).astype(np.int64) % places, time[seen] / (high - low), chosen))
                state = _mixed(~state)
            low, high, level = high, 2 * high, level + 1
            part = part[counts[part] > low]
        place, time, point = (np.concatenate(x) for x in zip(*found))
        earliest = np.full(n * places, np.inf)
        np.minimum.at(earliest, place, time)
        first = time == earliest[place]
        out.reshape(-1)[place[first]] = point[first] | np.uint64(1)
        empty = (out[rows[todo]] == 0).any(axis=1)
        todo = todo[empty]
        again = np.unique(rows[todo])
        limit[again] *= 2
        out[again] = 0
    return out


def _sums(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit ``values`` by row, modulo 2**64; ``rows`` must ascend."""
    totals = np.r_[np.uint64(0), np.cumsum(values, dtype=np.uint64)]
    ends = np.cumsum(per_row(rows, n))
    return totals[ends] - totals[np.r_[0, ends[:-1]]]


def signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``_id``, a 128-bit hash of the shingles with their counts (``_a``, ``_b``), and a key per band.

    Texts without words are left out.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col, PART_BYTES):
                n = part.num_rows
                rows, shingles, counts = shingle_counts(part.column(text_col))
                weight = counts.astype(np.uint64)
                whole = [_sums(rows, _mixed(shingles ^ np.uint64(k)) * weight, n).view(np.int64) for k in (1, 2)]
                keys = signatures(rows, shingles, counts, n, BANDS * BAND_PLACES).reshape(n, BANDS, BAND_PLACES)
                band = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], n, axis=0)
                for k in range(BAND_PLACES):
                    band = _mixed(band ^ keys[:, :, k])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), pa.array(band.ravel().view(np.int64)))
                all_rows = pa.RecordBatch.from_arrays([part.column(id_col), *map(pa.array, whole), lists], ["_id", "_a", "_b", "_bands"])
                yield all_rows.filter(pa.array(per_row(rows, n) > 0))

    kind = dict(docs.dtypes)[id_col]
    return docs.select(id_col, text_col).mapInArrow(sign, f"_id {kind}, _a long, _b long, _bands array<long>")


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``_id``, ``_key`` and ``_members`` for every band key that ``_id`` shares with other documents."""
    keyed = texts.select("_id", F.explode("_bands").alias("_key"))
    # Stored before the join, so that Spark can split a bucket with many members.
    shared = stored(keyed.groupBy("_key").agg(F.count("*").alias("_members")).filter("_members > 1"), "buckets")
    return reliable_checkpoint(keyed.join(shared, "_key"))


def central_pairs(members: DataFrame, centres: int) -> DataFrame:
    """Pairs (``_x`` < ``_y``) of every member of a bucket with the bucket's ``centres`` most connected members.

    A document that shares its buckets with many others is at the centre of a
    group of copies, such as the original among its edited copies.  So these
    pairs, in proportion to the members, connect most groups.
    """
    ties = members.groupBy("_id").agg(F.sum("_members").alias("_ties"))
    ranked = Window.partitionBy("_key").orderBy(F.desc("_ties"), "_id")
    central = stored(
        members.select("_id", "_key").join(ties, "_id").withColumn("_rank", F.row_number().over(ranked)).filter(F.col("_rank") <= centres)
        .select("_key", F.col("_id").alias("_b")),
        "bucket-centres",
    )
    return _ordered(members.select("_key", F.col("_id").alias("_a")).join(central, "_key").filter("_a <> _b"))


def with_classes(members: DataFrame, found: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``members`` with ``_class`` from ``found``, and the ``_main`` class of each ``_key`` whose members have several."""
    classed = reliable_checkpoint(members.join(found, "_id", "left").withColumn("_class", F.coalesce("_class", "_id")))
    mixed = (
        classed.groupBy("_key", "_class").agg(F.count("*").alias("_n"))
        .groupBy("_key").agg(F.max(F.struct("_n", "_class")).alias("_most"), F.count("*").alias("_classes"))
        .filter("_classes > 1").select("_key", F.col("_most._class").alias("_main"))
    )
    return classed, stored(mixed, "mixed-buckets")


def unconnected_pairs(docs: DataFrame, members: DataFrame, found: DataFrame, id_col: str, text_col: str, similarity: float) -> DataFrame:
    """All pairs across the classes of ``found`` that can be similar, among documents in buckets of several classes.

    With every document's shingles in one order, rarest first, two similar
    documents must meet in the first few of them, and early enough in both for
    the rest to make up the overlap.  This loses no similar pair, and an edited
    copy that is too far from a large group meets none of it.  One side of each
    pair is outside the shingle's largest class, so members of that class are
    never paired with one another.
    """

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", PART_BYTES):
                rows, shingles, counts = shingle_counts(part.column("_text"))
                sizes = per_row(rows, part.num_rows, counts).astype(np.int64)
                again = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                rows, keys = np.repeat(rows, counts), _mixed(np.repeat(shingles, counts) + again.astype(np.uint64))
                yield pa.RecordBatch.from_arrays([part.column("_id").take(pa.array(rows)), pa.array(keys.view(np.int64)), pa.array(sizes[rows])], ["_id", "_key", "_size"])

    classed, mixed = with_classes(members.select("_id", "_key"), found)
    among = classed.join(mixed, "_key").select("_id").distinct()
    spelt = reliable_checkpoint(
        docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(among, "_id")
        .mapInArrow(spell, f"_id {dict(docs.dtypes)[id_col]}, _key long, _size long").distinct()
    )
    shared = stored(spelt.groupBy("_key").agg(F.count("*").alias("_often")).filter("_often > 1"), "shared-shingles")
    rarest = Window.partitionBy("_id").orderBy("_often", "_key")
    early = (
        spelt.join(shared, "_key", "left").withColumn("_often", F.coalesce("_often", F.lit(1)))
        .withColumn("_left", F.col("_size") + 1 - F.row_number().over(rarest))
        .filter((F.col("_often") > 1) & (F.col("_left") >= F.col("_size") * similarity - 1e-6))
    )
    classed, mixed = with_classes(early.drop("_often"), found)
    side = lambda df, name: df.select("_key", F.col("_id").alias(name), *[F.col(c).alias(name + c) for c in ("_class", "_size", "_left")])
    overlap = (F.col("_a_size") + F.col("_b_size")) * (similarity / (1 + similarity)) - 1e-6
    return _ordered(
        side(classed.join(mixed, "_key").filter("_class <> _main"), "_a").join(side(classed, "_b"), "_key")
        .filter((F.col("_a_class") != F.col("_b_class")) & (F.least("_a_left", "_b_left") >= overlap))
    )


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("_a", "_b").alias("_x"), F.greatest("_a", "_b").alias("_y")).distinct()


def pair_similarity(pairs: DataFrame, left: str, right: str) -> DataFrame:
    """``pairs`` with ``similarity``: the weighted Jaccard similarity of two text columns' shingles."""
    schema = pairs.drop(left, right).schema.add("similarity", "double")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for half in text_slices(batch, left, PART_BYTES):
                for part in text_slices(half, right, PART_BYTES):
                    n = part.num_rows
                    sides = [shingle_counts(part.column(c)) for c in (left, right)]
                    rows, shingles = (np.concatenate([s[i] for s in sides]) for i in (0, 1))
                    counts = np.concatenate([sides[0][2], sides[1][2]])
                    order = np.lexsort((shingles, rows))
                    rows, shingles, counts = rows[order], shingles[order], counts[order]
                    both = np.flatnonzero((rows[1:] == rows[:-1]) & (shingles[1:] == shingles[:-1]))
                    common = per_row(rows[both], n, np.minimum(counts[both], counts[both + 1]))
                    union = per_row(rows, n, counts) - common
                    rest = part.drop_columns([left, right])
                    yield rest.append_column("similarity", pa.array(np.divide(common, union, out=np.zeros(n), where=union > 0)))

    return pairs.mapInArrow(measure, schema)


def with_smallest(edges: DataFrame) -> DataFrame:
    """``edges`` (``_x``, ``_y``) with ``_least``, the smallest of ``_x`` and all its neighbours.

    These are stored before the join, so that Spark can split a node with very many neighbours.
    """
    return edges.join(stored(edges.groupBy("_x").agg(F.least(F.min("_y"), F.first("_x")).alias("_least")), "smallest-neighbours"), "_x")


def components(links: DataFrame) -> DataFrame:
    """``_id`` and ``_class``, the smallest id that it is linked with over any number of ``links`` (``_x``, ``_y``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller ones.  The number of rounds
    follows the logarithm of the longest chain.  Neighbours are never gathered in
    one place; each round is written to the shared checkpoint folder.
    """
    edge = lambda df, a, b: df.select(F.col(a).alias("_x"), F.col(b).alias("_y"))

    now, state = reliable_checkpoint(links.select("_x", "_y")), None
    while True:
        both_ways = with_smallest(edge(now, "_x", "_y").union(edge(now, "_y", "_x")))
        large = stored(edge(both_ways.filter("_y > _x and _y <> _least"), "_y", "_least").distinct(), "links")
        small = with_smallest(large)
        now = reliable_checkpoint(edge(small, "_x", "_least").union(edge(small.filter("_y <> _least"), "_y", "_least")).distinct())
        new = now.agg(F.count("*"), F.sum(F.xxhash64("_x", "_y").cast("decimal(38,0)"))).first()
        if new == state:
            return now.select(F.col("_x").alias("_id"), F.col("_y").alias("_class"))
        state = new


def duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8, centres: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id and ``class_id``, the smallest id of its class.

    Documents of a class are connected by pairs whose shingles have a weighted
    Jaccard similarity of ``similarity`` or more.  Documents that have all
    shingles in common count as one text throughout, so large groups of exact
    copies cost no comparisons.  Candidates are first compared with ``centres``
    members of each bucket, and then with all others that can be similar.  Null and empty texts, and texts of white space
    only, are classes of their own.  Rows that share an id count as one document.
    """
    marks = reliable_checkpoint(signed(docs, id_col, text_col))
    texts = reliable_checkpoint(marks.groupBy("_a", "_b").agg(F.min(F.struct("_id", "_bands")).alias("_t")).select("_a", "_b", "_t._id", "_t._bands"))
    members = shared_buckets(texts)
    # All later steps look at texts that share a bucket, so only these are moved again.
    docs_of_pairs = stored(docs.select(id_col, text_col).join(members.select(F.col("_id").alias(id_col)).distinct(), id_col), "shared-texts")
    text = lambda side: docs_of_pairs.select(F.col(id_col).alias(side), F.col(text_col).alias(f"{side}_text"))

    def similar(pairs: DataFrame) -> DataFrame:
        compared = pair_similarity(pairs.join(text("_x"), "_x").join(text("_y"), "_y"), "_x_text", "_y_text")
        return compared.filter(F.col("similarity") >= similarity).select("_x", "_y").distinct()

    tried = reliable_checkpoint(central_pairs(members, centres))
    found = components(similar(tried))
    rest = unconnected_pairs(docs_of_pairs, members, found, id_col, text_col, similarity).join(tried, ["_x", "_y"], "left_anti")
    found = components(found.select(F.col("_id").alias("_x"), F.col("_class").alias("_y")).union(similar(rest)))
    classes = texts.join(found, "_id", "left").select("_a", "_b", F.coalesce("_class", "_id").alias("_class"))
    by_id = marks.join(classes, ["_a", "_b"]).groupBy("_id").agg(F.min("_class").alias("_class"))
    ids = docs.select(F.col(id_col))
    return ids.join(by_id, F.col(id_col) == F.col("_id"), "left").select(id_col, F.coalesce("_class", id_col).alias("class_id"))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class, the document with the smallest id."""
    kept = duplicate_classes(docs, id_col=id_col, **options).filter(F.col("class_id").eqNullSafe(F.col(id_col)))
    return docs.join(kept.select(F.col(id_col).alias("_kept")).distinct(), F.col(id_col).eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates([id_col])
