"""Authors who choose their words alike: a similarity join that never compares all authors.

An author is a sparse vector of word weights.  Two authors can only be much alike if
they share words that weigh much for one of them, so candidates come from each
author's heaviest words and the authors for whom these weigh most.  Both lists are
bounded, so the work grows with the number of authors and not with its square.
The best candidates are then compared over all their words.  For that, the words of
the author who has fewer go to the other one, as numbers packed into lists: a row for
every word of every pair would be most of what the whole comparison moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.sources.storage import reliable_checkpoint, stored

#: Longer lists of an author's words are cut, so that a row stays below a megabyte.
LIST = 50_000


def word_weights(counts: DataFrame, key: str) -> DataFrame:
    """(key, word, weight): count * ln(authors / authors who use the word), scaled to length 1 per author.

    Words that all authors use weigh nothing and have no row, nor has an author without others.
    Each row also has the word's number ``_word`` and what the weight is made of: ``count``,
    the word's ``_rarity`` and the author's ``_length``.
    """
    # Stored, as a number must not change once it is given.
    users = stored(counts.groupBy("word").agg(F.count("*").alias("_users")).withColumn("_word", F.monotonically_increasing_id()), "word-users")
    total = counts.select(F.count_distinct(key)).scalar()
    weighed = counts.join(users, "word").withColumn("_rarity", F.log(total / F.col("_users"))).withColumn("_w", F.col("count") * F.col("_rarity")).filter("_w > 0")
    lengths = reliable_checkpoint(weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_length")))
    return weighed.join(lengths, key).select(key, "word", (F.col("_w") / F.col("_length")).alias("weight"), "_word", "count", "_rarity", "_length")


def pair_similarity(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """(a, b, similarity): the cosine over all words of each distinct pair (a, b) that shares a word.

    ``weights`` are stored :func:`word_weights` of the key ``a``.  A pair comes back
    with the author of fewer words first.
    """
    sizes = stored(weights.groupBy("a").agg(F.count("*").alias("_size")), "author-sizes")
    cuts = (sizes.agg(F.max("_size")).first()[0] or 0) // LIST + 1
    size = lambda name: sizes.select(F.col("a").alias(name), F.struct("_size", F.col("a").alias("_name")).alias(f"_{name}"))
    sized = pairs.join(size("a"), "a").join(size("b"), "b")
    ordered = stored(sized.select(F.least("_a", "_b")["_name"].alias("a"), F.greatest("_a", "_b")["_name"].alias("b")).distinct(), "author-pairs")

    part = F.pmod("_word", F.lit(cuts)).alias("_part")
    packed = lambda value: F.array_sort(F.collect_list(F.struct("_word", value.alias("_x"))))
    own = weights.groupBy("a", "_length", part).agg(packed(F.col("count")).alias("_p")).select("a", "_part", "_length", F.col("_p._word").alias("_own"), F.col("_p._x").alias("_count"))
    value = F.col("weight") * F.col("_rarity")
    other = weights.groupBy(F.col("a").alias("b"), part).agg(packed(value).alias("_p")).select("b", "_part", F.col("_p._word").alias("_others"), F.col("_p._x").alias("_value"))

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per row, the sum of ``_count`` * ``_value`` / ``_length`` over the numbers in both ``_own`` and the sorted ``_others``."""
        def lists(column):
            ends = column.offsets.to_numpy()
            return np.split(column.flatten().to_numpy(), ends[1:-1] - ends[0])

        for batch in batches:
            sums, found = np.zeros(batch.num_rows), np.zeros(batch.num_rows, dtype=bool)
            if batch.num_rows:
                for i, (own, count, others, value) in enumerate(zip(*(lists(batch.column(c)) for c in ("_own", "_count", "_others", "_value")))):
                    at = np.minimum(np.searchsorted(others, own), len(others) - 1)
                    same = others[at] == own
                    sums[i], found[i] = count[same] @ value[at[same]], same.any()
                sums /= batch.column("_length").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(sums), pa.array(found)], ["a", "b", "_sum", "_shared"])

    met = ordered.join(own, "a").join(other, ["b", "_part"])
    types = dict(weights.dtypes)
    sums = met.select("a", "b", "_length", "_own", "_count", "_others", "_value").mapInArrow(shared, f"a {types['a']}, b {types['a']}, _sum double, _shared boolean")
    return sums.filter("_shared").groupBy("a", "b").agg(F.sum("_sum").alias("similarity"))


def similar_authors(counts: DataFrame, key: str = "author", k: int = 10, heavy_words: int = 100, users: int = 100, compared: int = 40) -> DataFrame:
    """Up to ``k`` others most like each author: (``key``, ``neighbour``, ``similarity``).

    ``counts`` is (key, word, count).  The similarity is the exact cosine of both
    authors' weights over all words.  Which others are found is approximate: an
    author meets those who have one of their ``heavy_words`` heaviest words and are
    among the ``users`` for whom it weighs most, and is compared fully with the
    ``compared`` best of these.  Pairs with nothing in common have no row.
    """
    weights = stored(word_weights(counts, key).withColumnRenamed(key, "a"), "word-weights")
    best = lambda rows, by, order, n: rows.withColumn("_n", F.row_number().over(Window.partitionBy(by).orderBy(F.desc(order), "a", "word"))).filter(F.col("_n") <= n).drop("_n")
    rows = weights.select("a", "word", "weight")
    heavy = best(rows, "a", "weight", heavy_words)
    foremost = best(rows, "word", "weight", users).select("word", F.col("a").alias("b"), F.col("weight").alias("_other"))
    partial = heavy.join(foremost, "word").filter("a <> b").groupBy("a", "b").agg(F.sum(F.col("weight") * F.col("_other")).alias("_score"))
    ranked = Window.partitionBy("a").orderBy(F.desc("_score"), "b")
    promising = partial.withColumn("_n", F.row_number().over(ranked)).filter(F.col("_n") <= compared)
    # Stored, as both directions of a pair must have the very same value.
    exact = reliable_checkpoint(pair_similarity(promising.select("a", "b"), weights))
    both = exact.select(F.inline(F.array(F.struct(F.col("a").alias(key), F.col("b").alias("neighbour"), "similarity"), F.struct(F.col("b").alias(key), F.col("a").alias("neighbour"), "similarity"))))
    nearest = Window.partitionBy(key).orderBy(F.desc("similarity"), "neighbour")
    return both.withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= k).drop("_n")
