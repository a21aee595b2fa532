"""Exact top-k search by inner product, as a Voronoi join of queries and data.

Pivots cut the data into cells, and each cell is summarised by how far its
members reach along the pivot's direction and across it.  A sample of data rows
around the pivots gives each query a score that its k-th best result is sure to
reach.  From the two follows which cells can hold results of a query: it is
sent to those only, as queries are the smaller side.  Every cell is stored in blocks
of bounded size, and its queries stream past them, so no data row is ever copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MATCHES = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """Vectors as floor(``scale`` * x); those that are null or hold a null or non-finite component are left out."""
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col(vector_col).isNotNull() & finite).withColumn("_vector", whole)


def matrix(vectors, width: int) -> np.ndarray:
    """Rows of whole numbers, shorter ones filled with zeros (which add nothing to an inner product)."""
    out = np.zeros((len(vectors), width), np.int64)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def distinct(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` without those that repeat another's ``_id`` and ``_vector``."""
    if rows["_id"].is_unique:
        return rows
    return rows[~pd.DataFrame({"id": rows["_id"], "vector": rows["_vector"].map(tuple)}).duplicated()]


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` and ``b``, in floating point where that is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a @ b.T


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each row's ``k`` highest scores, ties to smaller ids; ``ids`` must ascend."""
    if scores.shape[1] <= k:
        return np.argsort(-scores, axis=1, kind="stable")
    edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
    out = np.empty((len(scores), k), np.int64)
    for i, row in enumerate(scores):
        above = np.flatnonzero(row > edge[i])
        equal = np.flatnonzero(row == edge[i])[: k - len(above)]
        found = np.concatenate([above, equal])
        out[i] = found[np.lexsort((found, -row[found]))]
    return out


def _parts(vectors: np.ndarray, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's length along each unit vector, and across it."""
    along = vectors @ units.T
    return along, np.sqrt(np.maximum((vectors * vectors).sum(axis=1)[:, None] - along * along, 0))


def top_matches(
    vectors: DataFrame,
    is_query: F.Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 1024,
    pivots: int | None = None,
    block_rows: int = 20000,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``is_query`` holds.

    Components count as floor(``scale`` * x).  Every row but the query's own id
    is a candidate; equal scores go to the smaller id; queries with fewer
    candidates get them all.  Rows with the same id and vector count as one.  Returns ``query_id``, ``rank`` (from 1), ``vec_id``
    and ``score``.  Rows without a usable vector take no part; an empty table
    gives no rows; other columns are ignored.

    The driver holds ``pivots * (k + 2)`` sampled rows and one summary per
    pivot; by default there are 32 to 1024 pivots, as many as an eighth of the square
    root of the rows.  A task holds about ``block_rows`` data rows at a time, however
    large a cell is and however many queries it has.
    """
    rows = quantised(vectors.select(F.col(id_col).cast("long").alias("_id"), F.col(vector_col).alias("_v"), is_query.alias("_query")), "_v", scale).drop("_v")
    width, queries, count = rows.agg(F.max(F.size("_vector")), F.count_if("_query"), F.count("*")).first()
    if not queries or not width:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    pivots = pivots or int(np.clip(count**0.5 / 8, 32, 1024))
    sample = rows.orderBy(F.xxhash64("_id", F.lit("pivot")), "_id").limit(pivots * (k + 2)).toPandas().pipe(distinct)
    sampled, sampled_ids = matrix(sample["_vector"], width).astype(float), sample["_id"].to_numpy()
    lengths = np.linalg.norm(sampled, axis=1, keepdims=True)
    units = np.divide(sampled, lengths, out=np.zeros_like(sampled), where=lengths > 0)[:pivots]

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            v = matrix(batch["_vector"], width).astype(float)
            if len(v):
                along, across = _parts(v, units)
                cell = along.argmax(axis=1)
                at = np.arange(len(v))
                yield pd.DataFrame({"cell": cell, "along": along[at, cell], "across": across[at, cell]})

    cells = (
        rows.select("_vector")
        .mapInPandas(summarise, "cell int, along double, across double")
        .groupBy("cell")
        .agg(F.min("along"), F.max("along"), F.max("across"), F.count("*"))
        .toPandas()
    )
    cell_ids, low, high, across, sizes = (cells.iloc[:, i].to_numpy() for i in range(5))
    blocks = np.ones(len(units), int)
    blocks[cell_ids] = np.maximum(1, np.round(sizes / block_rows)).astype(int)
    located = "cell int, _id long, _vector array<long>"

    def placed(batch: pa.RecordBatch, row: np.ndarray, cell: np.ndarray) -> pa.RecordBatch:
        got = batch.select(["_id", "_vector"]).take(pa.array(row))
        return pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *got.columns], ["cell", "_id", "_vector"])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each data row with its cell."""
        for batch in batches:
            v = matrix(batch.column("_vector").to_pylist(), width).astype(float)
            yield placed(batch, np.arange(len(v)), (v @ units.T).argmax(axis=1))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query once for every cell that can hold results."""
        for batch in batches:
            v = matrix(batch.column("_vector").to_pylist(), width).astype(float)
            scores = v @ sampled.T
            scores[np.asarray(batch.column("_id"))[:, None] == sampled_ids] = -np.inf
            reached = np.sort(scores, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(v), -np.inf)
            along, aside = _parts(v, units[cell_ids])
            most = np.maximum(along * low, along * high) + aside * across
            row, cell = np.nonzero(most + 1e-6 * (1 + np.abs(most)) >= reached[:, None])
            yield placed(batch, row, cell_ids[cell])

    of_cell = F.element_at(F.array(*[F.lit(int(b)) for b in blocks]), F.col("cell") + 1)
    data = rows.drop("_query").mapInArrow(locate, located).withColumn("block", F.pmod(F.xxhash64("_id"), of_cell).cast("int"))
    search = rows.filter("_query").drop("_query").distinct().mapInArrow(send, located).withColumn("block", F.explode(F.sequence(F.lit(0), of_cell - 1)))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best matches of each query in each block; a block's data rows come before its queries."""
        current, held, ready = None, [], None
        for batch in batches:
            for key, part in batch.groupby(["cell", "block", "asks"]):
                if key[:2] != current:
                    current, held, ready = key[:2], [], None
                if not key[2]:
                    held.append(part[["_id", "_vector"]])
                elif held:
                    if ready is None:
                        # Equal rows always meet here, as cell and block follow from vector and id.
                        block = distinct(pd.concat(held, ignore_index=True)).sort_values("_id")
                        ready = block["_id"].to_numpy(), matrix(block["_vector"], width)
                    for start in range(0, len(part), 256):
                        yield matches(part.iloc[start : start + 256], *ready)

    def matches(some: pd.DataFrame, ids: np.ndarray, candidates: np.ndarray) -> pd.DataFrame:
        scores = products(matrix(some["_vector"], width), candidates)
        scores[some["_id"].to_numpy()[:, None] == ids] = -np.iinfo(np.int64).max
        at = best(scores, ids, k)
        own = np.repeat(some["_id"].to_numpy(), at.shape[1])
        out = pd.DataFrame({"query_id": own, "vec_id": ids[at].ravel(), "score": np.take_along_axis(scores, at, axis=1).ravel()})
        return out[out["query_id"] != out["vec_id"]]

    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        data.withColumn("asks", F.lit(False)).unionByName(search.withColumn("asks", F.lit(True)))
        .repartition("cell", "block").sortWithinPartitions("cell", "block", "asks")
        .mapInPandas(solve, MATCHES)
        .withColumn("rank", F.row_number().over(ranked))
        .filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
