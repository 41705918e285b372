"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="moodline-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return posixpath.join(shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate the DataFrame eagerly, once, and return it backed by a reliable checkpoint."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_partitioned(df: DataFrame, partition_col: str) -> DataFrame:
    """Materialize the DataFrame as partitioned Parquet so that filters on ``partition_col`` prune partitions."""
    path = scratch_folder(df.sparkSession, "split")
    df.write.parquet(path, partitionBy=partition_col)
    return df.sparkSession.read.schema(df.schema).parquet(path)
