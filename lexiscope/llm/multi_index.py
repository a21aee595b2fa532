"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut in two halves and each half has its own centroids, so a few
hundred centroids name many thousand cells: pairs of one centroid for each half.
A query visits cells in order of summed centroid distance, which a heap gives
without sorting all pairs, and the rows of the visited cells are ranked by their
true distance.

How far queries have to go depends on the data: clustered vectors need a few
cells, vectors without any structure a large share of all.  It is therefore
measured: some rows are searched exactly first, and queries then visit as many
rows as those needed to meet the wanted recall.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiscope.sources.storage import reliable_checkpoint

VECTOR = "_vector array<double>"
NEIGHBOURS = "query_id long, rank int, vec_id long, score double"


def centroids(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """K-means centres of ``points``, started from evenly spaced rows."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(rounds):
        nearest = distances(points, centres).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all centres."""
    return (points * points).sum(axis=1)[:, None] + (centres * centres).sum(axis=1) - 2 * points @ centres.T


def nearest_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: int) -> list[int]:
    """Cells that hold rows, by summed distance of their two centroids, until they hold ``wanted`` rows.

    ``first`` and ``second`` are a query's distances to the centroids of each half;
    cell ``i * len(second) + j`` is the pair of centroids i and j.
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    x, y, rows, columns = first[a].tolist(), second[b].tolist(), (a * len(b)).tolist(), b.tolist()
    heap, found, held = [(x[0] + y[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = rows[i] + columns[j]
        if sizes[cell]:
            found.append(cell)
            held += int(sizes[cell])
        if j + 1 < len(y):
            heapq.heappush(heap, (x[i] + y[j + 1], i, j + 1))
        if not j and i + 1 < len(x):
            heapq.heappush(heap, (x[i + 1] + y[0], i + 1, 0))
    return found


def usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    """``vectors`` with ``_vector`` as doubles, without null and zero ones and those with a null or non-finite component."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0)).withColumn(
        "_vector", F.transform(vector_col, lambda x: x.cast("double"))
    )


def nearest_rows(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = 0.97,
    cell_rows: int = 8,
    most_centroids: int = 1024,
    sample_rows: int = 16384,
    trials: int = 100,
    block_rows: int = 4096,
) -> DataFrame:
    """About the ``k`` rows at the smallest Euclidean distance from each row where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the exact
    distance; equal distances go to the smaller id.  Every row but those with the
    query's own id is a candidate, and queries with fewer candidates get them all.
    Null and zero vectors and those with a null or non-finite component take no
    part; shorter vectors count as filled up with zeros; repeated rows count once;
    an empty table gives no rows; other columns are ignored.

    The centroids, at most ``most_centroids`` for each half, are fitted on
    ``sample_rows`` vectors, and ``trials`` vectors are searched exactly to meet
    ``recall``; every row is indexed.  The driver holds these and a count for each
    cell.  Cells are searched in blocks of about ``block_rows`` rows, which queries
    stream past, so a task's memory depends neither on the number of queries nor on
    the size of a cell.  Equal vectors are one entry with its ``k + 1`` smallest
    ids, as no others can be among the results.
    """
    spark = vectors.sparkSession
    rows = usable(vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_v"), is_query.alias("_query")), "_v").drop("_v")
    width, queries = rows.agg(F.max(F.size("_vector")), F.count_if("_query")).first()
    if not queries:
        return spark.createDataFrame([], NEIGHBOURS)
    rows = rows.withColumn("_vector", F.concat("_vector", F.array_repeat(F.lit(0.0), width - F.size("_vector"))))
    by_id = Window.partitionBy("_vector").orderBy("_id")
    entries = (
        rows.withColumn("_place", F.dense_rank().over(by_id)).filter(F.col("_place") <= k + 1)
        .groupBy("_vector").agg(F.array_sort(F.collect_set("_id")).alias("_ids"))
    )
    entries = reliable_checkpoint(entries)
    count, half = entries.count(), (width + 1) // 2
    sample = np.stack(entries.orderBy(F.xxhash64("_vector"), "_vector").limit(max(sample_rows, trials)).select("_vector").toPandas()["_vector"])
    per_half = int(np.clip(round((count / cell_rows) ** 0.5), 1, most_centroids))
    left, right = centroids(sample[:, :half], per_half), centroids(sample[:, half:], per_half)
    tried = sample[:trials]

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Adds each entry's cell."""
        for batch in batches:
            if len(batch):
                v = np.stack(batch["_vector"])
                cell = distances(v[:, :half], left).argmin(axis=1) * len(right) + distances(v[:, half:], right).argmin(axis=1)
                yield batch.assign(_cell=cell.astype(np.int32))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The entries nearest to each trial vector, itself excluded."""
        for batch in batches:
            if len(batch):
                far = distances(np.stack(batch["_vector"]), tried).T
                far[far < 1e-9] = np.inf
                at = np.argsort(far, axis=1, kind="stable")[:, :k]
                yield pd.DataFrame({
                    "trial": np.repeat(np.arange(len(tried)), at.shape[1]),
                    "far": np.take_along_axis(far, at, axis=1).ravel(), "cell": batch["_cell"].to_numpy()[at].ravel(),
                })

    index = reliable_checkpoint(entries.mapInPandas(locate, f"{VECTOR}, _ids array<long>, _cell int"))
    sizes = np.zeros(len(left) * len(right), np.int64)
    cells = index.groupBy("_cell").count().toPandas()
    sizes[cells["_cell"]] = cells["count"]
    nearest = Window.partitionBy("trial").orderBy("far", "cell")
    exact = index.select("_vector", "_cell").mapInPandas(compare, "trial int, far double, cell int")
    exact = exact.withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= k).toPandas()
    wanted = max(block_rows, _rows_needed(tried, exact, left, right, half, sizes, recall))

    # Consecutive cells share a block; a cell larger than a block is spread over several.
    before = np.cumsum(sizes) - sizes
    spread = np.maximum(1, -(-sizes // block_rows))
    block = before // block_rows + np.cumsum(spread - 1) - (spread - 1)
    placed = pd.DataFrame({"_cell": np.flatnonzero(sizes).astype(np.int32)})
    placed["_first"], placed["_spread"] = block[placed["_cell"]], spread[placed["_cell"]]

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query once for every block that holds visited cells, with those cells."""
        for batch in batches:
            for v in batch["_vector"]:
                near = np.asarray(nearest_cells(distances(v[None, :half], left)[0], distances(v[None, half:], right)[0], sizes, wanted))
                copies = spread[near]
                cell = np.repeat(near, copies)
                at = np.repeat(block[near], copies) + np.arange(len(cell)) - np.repeat(np.cumsum(copies) - copies, copies)
                order = np.argsort(at, kind="stable")
                blocks, starts = np.unique(at[order], return_index=True)
                yield pd.DataFrame({"_block": blocks, "_asks": True, "_vector": [v] * len(blocks), "_list": np.split(cell[order], starts[1:])})

    located = f"_block long, _asks boolean, {VECTOR}, _list array<long>"
    part = F.pmod(F.xxhash64("_vector"), F.col("_spread"))
    stored = index.join(spark.createDataFrame(placed), "_cell").select(
        (F.col("_first") + part).alias("_block"), F.lit(False).alias("_asks"), "_vector", F.concat(F.array(F.col("_cell").cast("long")), "_ids").alias("_list")
    )
    asked = rows.filter("_query").select("_vector").distinct().mapInPandas(send, located)
    found = (
        stored.union(asked)
        .repartition("_block").sortWithinPartitions("_block", "_asks")
        .mapInPandas(lambda batches: _search(batches, k), f"{VECTOR}, vec_id long, score double")
        .withColumn("_n", F.row_number().over(Window.partitionBy("_vector").orderBy("score", "vec_id")))
        .filter(F.col("_n") <= k + 1)
        .groupBy("_vector").agg(F.array_sort(F.collect_list(F.struct("score", "vec_id"))).alias("_found"))
    )
    own = rows.filter("_query").select("_id", "_vector").distinct()
    best = F.slice(F.filter("_found", lambda x: x["vec_id"] != F.col("_id")), 1, k)
    return own.join(found, "_vector").select(F.col("_id").alias("query_id"), F.posexplode(best).alias("_at", "_f")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), "_f.vec_id", "_f.score"
    )


def _rows_needed(tried: np.ndarray, exact: pd.DataFrame, left: np.ndarray, right: np.ndarray, half: int, sizes: np.ndarray, recall: float) -> int:
    """How many rows the trials had to visit until the share ``recall`` of their true neighbours was among them."""
    needed = []
    for trial, own in exact.groupby("trial"):
        v = tried[trial]
        far = (distances(v[None, :half], left)[0][:, None] + distances(v[None, half:], right)[0]).ravel()
        order = np.argsort(far, kind="stable")
        visited = np.empty(len(order), np.int64)
        visited[order] = np.cumsum(sizes[order])
        needed.append(visited[own["cell"].to_numpy()])
    return int(np.quantile(np.concatenate(needed), recall)) if needed else 0


def _search(batches: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Ranks the rows of visited cells for each query of a block.

    Rows come block by block, stored entries (whose list starts with their cell)
    before queries (whose list has the cells to look at).
    """
    current, entries, ready = None, [], None
    for batch in batches:
        start_of = batch["_block"].ne(batch["_block"].shift()) | batch["_asks"].ne(batch["_asks"].shift())
        for _, part in batch.groupby(start_of.cumsum(), sort=False):
            block, asks = part["_block"].iloc[0], part["_asks"].iloc[0]
            if block != current:
                current, entries, ready = block, [], None
            if not asks:
                entries.append(part[["_vector", "_list"]])
                continue
            if ready is None:
                held = pd.concat(entries)
                ready = np.stack(held["_vector"]), np.array([x[0] for x in held["_list"]]), [x[1:] for x in held["_list"]]
            vectors, cells, ids = ready
            for v, visited in zip(part["_vector"], part["_list"]):
                rows = np.flatnonzero(np.isin(cells, visited))
                gap = vectors[rows] - v
                score = np.sqrt(np.einsum("ij,ij->i", gap, gap))
                if len(rows) > k + 1:
                    close = score <= np.partition(score, k)[k]
                    rows, score = rows[close], score[close]
                own = [ids[r] for r in rows]
                vec_id, score = np.concatenate(own), np.repeat(score, [len(x) for x in own])
                best = np.lexsort((vec_id, score))[: k + 1]
                yield pd.DataFrame({"_vector": [v] * len(best), "vec_id": vec_id[best], "score": score[best]})
