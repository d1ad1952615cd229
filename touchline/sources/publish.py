"""Paths in shared storage, and rows that several outputs of a job read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """A path as Hadoop knows it, and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    found, system = hadoop_path(spark, path)
    return system.exists(found)


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and authority, as Spark's file sources report it."""
    found, system = hadoop_path(spark, path)
    return system.makeQualified(found).toString()


def stager(spark: SparkSession, folder: str):
    """A function ``(df, name) -> df`` that writes ``df`` below ``folder`` and returns it read back.

    Used for intermediates that several outputs of one job read (flattened feed
    rows, per-file outcomes): they are computed once, stored in the shared
    folder so a lost executor never forces the raw feeds to be parsed again,
    and every later plan starts from the stored rows.
    """
    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return stage
