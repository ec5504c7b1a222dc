"""Session-level helpers: where jobs keep checkpoints and the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir``. A local session without the
    setting gets a fresh temporary folder; a cluster session without it is an
    error, because a machine-local folder would not survive a lost executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder on this cluster")
        root = tempfile.mkdtemp(prefix="weft-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder under the work folder for one run's output."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df):
    """Materialise ``df`` to the reliable checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back.

    Like a checkpoint it cuts the lineage and survives a lost executor. Unlike one, the
    table's size is known to the planner, so small results can be broadcast.
    """
    path = new_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of a few fixed-width columns for broadcast if it has at most
    ``max_rows`` rows; a larger one is returned as it is and joined by a shuffle."""
    return F.broadcast(df) if df.count() <= max_rows else df
