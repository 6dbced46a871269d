"""Intermediate results in a folder every executor can reach.

The folder is the session's ``spark.checkpoint.dir``; where that is unset, a
folder under ``spark.sql.warehouse.dir``, which the session shares already. A
materialised frame survives the loss of the executors that computed it, unlike
a cached or locally checkpointed one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; registers it with the SparkContext if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the written copy."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint folder and read it back.

    Smaller than a checkpoint, read by column, and its size is known to the
    planner, which therefore broadcasts it only when it is small.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/written-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows up to which a lookup side is broadcast after counting it.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast of ``df`` only after checking it has at most ``max_rows`` rows.

    A larger side is returned without a hint, so the planner falls back to a
    shuffle join (or, for a non-equi condition, a nested-loop join it sizes
    itself) instead of shipping an unbounded table to every executor.
    """
    from pyspark.sql import functions as F

    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
