"""Writers for silver and gold tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def write_partitioned_parquet(df: DataFrame, path: str, partition_columns: Sequence[str] = (),
                              mode: str = "overwrite", compression: str = "snappy",
                              dynamic: bool = False, balance: bool = True) -> None:
    """Write Parquet partitioned by ``partition_columns``.

    ``dynamic=True`` replaces only the partitions present in ``df`` and keeps
    every other partition; the default overwrite replaces the whole table.
    Rows are rebalanced on the partition columns first so each partition
    folder gets a few large files rather than one small file per task.
    ``balance=False`` saves that shuffle of all rows where they all go to one folder anyway.
    """
    out = df
    if partition_columns and balance:
        out = df.hint("rebalance", *partition_columns)
    writer = out.write.mode(mode).option("compression", compression)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    write_partitioned_parquet(df, path, partition_columns, mode="overwrite", dynamic=True)


def write_json_line(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the rows of a small (one-row) frame as JSON Lines."""
    (df.coalesce(1).write.mode("overwrite")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .json(path))


def publish_table(df: DataFrame, name: str, partition_columns: Sequence[str] = (),
                  location: str | None = None) -> None:
    """Create the database if missing and (re)publish ``df`` as a partitioned table.

    Publishing again replaces the table's contents rather than appending.
    ``location`` places the files on shared storage (an external table);
    without it the table lives in the session's warehouse folder.
    """
    spark = df.sparkSession
    if "." in name:
        database = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = df.write.mode("overwrite").format("parquet")
    if partition_columns:
        writer = writer.partitionBy(*partition_columns)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging), through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)
