"""Shared pieces of the streaming jobs: running to completion and epoch-keyed outputs.

``foreachBatch`` may replay a micro-batch after a failure. Every batch
writer here overwrites a folder named after the batch's epoch, so a replay
replaces its own earlier attempt instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def files_listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark looks up a batch's files with two tasks a core at most, not with one task for each file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, 2 * spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def run_until_drained(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Start with an available-now trigger and wait until all landed input is processed."""
    with files_listed_in_few_tasks(SparkSession.active()):
        query = writer.trigger(availableNow=True).start(path) if path else writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def epoch_folder(root: str, epoch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{root.rstrip('/')}/epoch={epoch_id}"


def write_epoch(df: DataFrame, root: str, epoch_id: int) -> None:
    """Idempotent per-batch output: the epoch's folder is replaced, never appended to."""
    df.write.mode("overwrite").parquet(epoch_folder(root, epoch_id))


def list_epochs(spark: SparkSession, root: str) -> list[int]:
    """Epochs with a completed output folder (the writer's success marker present)."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return []
    epochs = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if name.startswith("epoch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            epochs.append(int(name.split("=", 1)[1]))
    return sorted(epochs)


def read_epochs(spark: SparkSession, root: str, schema) -> DataFrame:
    """All completed epoch folders, with the epoch (from the folder name) as a column."""
    epochs = list_epochs(spark, root)
    if not epochs:
        return spark.createDataFrame([], schema).withColumn("epoch", F.lit(None).cast("int"))
    paths = [epoch_folder(root, e) for e in epochs]
    found = spark.read.option("basePath", root).parquet(*paths)
    return found.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields],
                        F.col("epoch").cast("int").alias("epoch"))


def latest_per_key(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The value a key was last updated to: its row from the greatest epoch."""
    values = [c for c in updates.columns if c not in (*keys, "epoch")]
    best = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
