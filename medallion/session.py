"""Session-level helpers: where a job may write scratch tables, and how tables are loaded."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Staged tables and streaming checkpoints must live on storage every
    executor can reach, so the folder comes from the session. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="medallion-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/medallion/{purpose}/{uuid.uuid4().hex}"


def sent_if_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """A statistics table for a join with a feed: broadcast if it has at most ``most_rows`` rows, else shuffled.

    The table is checkpointed first, so counting it does not compute it twice.
    """
    shared_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= most_rows else df


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Load one lake table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or no rows if no run has written it yet."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
