"""Where jobs keep state: the cluster's shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The SparkContext's checkpoint folder is set from it when unset.  On a
    cluster, jobs never fall back to a machine-local folder: without the
    setting they stop with an error, because executors elsewhere could not
    read the files.  Only a local-mode session, where driver and executors
    share one machine, gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir is not set; point it at a folder every executor can read"
                )
            configured = tempfile.mkdtemp(prefix="lexiscope-checkpoints-")
            spark.conf.set("spark.checkpoint.dir", configured)
        sc.setCheckpointDir(configured)
    return (configured or sc.getCheckpointDir()).rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/lexiscope/{purpose}-{uuid.uuid4().hex}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and cuts its lineage.

    Used where later steps must see one fixed copy of rows whose order or
    partition ids matter, even if executors are lost and tasks re-run.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as a compressed table to the shared checkpoint folder and read back.

    Takes less disk than a checkpoint, and Spark knows the table's true size when it
    chooses how to join it.  The order of rows is not kept.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
