"""Whether two texts' scores differ by more than chance, by a permutation test on passages."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiscope.functions import text as T
from lexiscope.operators import readability as R

#: Ways to split the passages that are tried: all, if there are no more, else this many at random.
#: The share's standard error is then at most 0.0036.
SPLITS = 20_000
#: Numbers that a task holds at a time while it tries splits.
HELD = 4_000_000


def passage_scores(texts: DataFrame, key: str, passage_words: int = 200, stop_words=None) -> DataFrame:
    """(key, _scores): the scores of each full passage of ``passage_words`` tokens, in text order.

    Texts without a full passage have no row.
    """
    words = T.line_tokens(T.strip_bom("text"), stop_words)
    tokens = texts.select(key, F.posexplode(words).alias("_at", "word"))
    counts = tokens.groupBy(key, F.floor(F.col("_at") / passage_words).alias("_passage"), "word").agg(F.count("*").alias("count"))
    scored = R.profile(counts, [key, "_passage"]).where(F.col("total_words") == passage_words)
    rows = F.sort_array(F.collect_list(F.struct("_passage", F.array(*R.SCORE_COLUMNS).alias("scores"))))
    return scored.groupBy(key).agg(rows.alias("_rows")).select(key, F.col("_rows.scores").alias("_scores"))


def chance_of_difference(first: np.ndarray, second: np.ndarray, splits: int = SPLITS) -> np.ndarray:
    """For each column, the share of splits of all rows whose means differ at least as much as these two sets'.

    Splits have the same sizes as the sets.  Differences within 1e-9 are equal.
    """
    rows = np.concatenate([first, second])
    rows = rows - rows.mean(axis=0)
    n, small = len(rows), min(len(first), len(second))
    # Rows are centred, so the sum of the smaller set alone gives the difference of the means.
    scale = 1 / small + 1 / (n - small)
    least = np.abs(first.mean(axis=0) - second.mean(axis=0)) - 1e-9
    if comb(n, small) <= splits:
        sums = np.array([rows[list(chosen)].sum(axis=0) for chosen in combinations(range(n), small)])
        return (np.abs(sums) * scale >= least).mean(axis=0)
    random, reached, done = np.random.default_rng(5), np.zeros(rows.shape[1]), 0
    while done < splits:
        some = min(splits - done, max(1, HELD // n))
        chosen = np.argpartition(random.random((some, n), dtype=np.float32), small - 1, axis=1)[:, :small]
        sums = np.stack([column[chosen].sum(axis=1) for column in rows.T], axis=1)
        reached += (np.abs(sums) * scale >= least).sum(axis=0)
        done += some
    # The sets themselves are one of the splits, so the share is never 0.
    return (reached + 1) / (splits + 1)


def significance(pairs: DataFrame, scores: DataFrame, key: str) -> DataFrame:
    """(key_0, key_1, score, mean_0, mean_1, p_value) for each pair of texts that both have a passage.

    ``pairs`` holds distinct (key_0, key_1) rows, ``scores`` comes from :func:`passage_scores`.
    """
    side = lambda i: scores.select(F.col(key).alias(f"{key}_{i}"), F.col("_scores").alias(f"_scores_{i}"))
    names = [f"{key}_0", f"{key}_1"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b, x, y in batch.itertuples(index=False, name=None):
                x, y = np.stack(x), np.stack(y)
                yield pd.DataFrame({
                    names[0]: a, names[1]: b, "score": R.SCORE_COLUMNS,
                    "mean_0": x.mean(axis=0), "mean_1": y.mean(axis=0), "p_value": chance_of_difference(x, y),
                })

    both = pairs.join(side(0), names[0]).join(side(1), names[1]).select(*names, "_scores_0", "_scores_1")
    kind = dict(scores.dtypes)[key]
    # Each pair takes much work and little data, so pairs are spread by number.
    return both.repartition(F.xxhash64(*names)).mapInPandas(
        compare, f"{names[0]} {kind}, {names[1]} {kind}, score string, mean_0 double, mean_1 double, p_value double"
    )
