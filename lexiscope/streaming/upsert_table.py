"""A keyed table kept current by streaming micro-batches, in plain Parquet files.

Each micro-batch adds its rows to the folder, with its number and the time of
writing.  The current table is found when it is read: per key, the row that ranks
highest by ``order`` (then by the latest batch), or the sum of all rows.  A batch
that is run again after a restart is written again, and its latest write counts, so
every batch has effect exactly once.  Nothing is ever deleted.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch"
WRITTEN_COLUMN = "written_at"
LATEST = "latest"
SUM = "sum"


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a folder or a single file.

    The source needs a folder unless the path is a pattern; bracketing the
    last character gives a pattern that matches exactly the same name.
    """
    path = path.rstrip("/")
    return path[:-1] + "[" + path[-1] + "]"


class UpsertTable:
    """A folder of micro-batches' rows, resolved by key when read.

    ``combine="latest"`` keeps, per key, the row ranking highest by ``order``
    and then by batch; ``combine="sum"`` adds the value columns of all rows
    of a key, for tables whose batches hold increments.
    """

    def __init__(self, path: str, keys: Sequence[str], order: Sequence[str] = (), combine: str = LATEST):
        if combine not in (LATEST, SUM):
            raise ValueError(f"combine must be {LATEST!r} or {SUM!r}")
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order = list(order)
        self.combine = combine

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        """Adds one batch's rows, in place of those of an earlier try."""
        marks = {BATCH_COLUMN: F.lit(batch_id).cast("long"), WRITTEN_COLUMN: F.lit(time.time_ns())}
        rows.withColumns(marks).write.mode("append").parquet(self.path)

    def history(self, spark: SparkSession) -> DataFrame:
        """Every row of every batch, with its ``batch`` number.

        The latest writes, one row per batch, are broadcast: joined by a shuffle, all
        rows of a batch would go to one task.
        """
        rows = spark.read.parquet(self.path)
        latest = rows.groupBy(BATCH_COLUMN).agg(F.max(WRITTEN_COLUMN).alias(WRITTEN_COLUMN))
        return rows.join(F.broadcast(latest), [BATCH_COLUMN, WRITTEN_COLUMN]).select(*[c for c in rows.columns if c != WRITTEN_COLUMN])

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as of the last batch: one row per key.

        Rows are dealt out by key first.  A batch holds each key once, so combining the
        rows of a file before that would only fill memory: a small file has many rows.
        """
        rows = self.history(spark).repartition(*self.keys)
        values = [c for c in rows.columns if c not in (*self.keys, BATCH_COLUMN)]
        if self.combine == SUM:
            return rows.groupBy(*self.keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in values])
        latest = F.max_by(F.struct(*values), F.struct(*self.order, BATCH_COLUMN))
        return rows.groupBy(*self.keys).agg(latest.alias("_v")).select(*self.keys, "_v.*")
