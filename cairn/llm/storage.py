"""Intermediate tables of long jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.session import materialize


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder, read it back, and let go of the shuffle files behind it.

    Executors delete the shuffle files of a finished job only once the driver's
    JVM has collected the objects that stand for them.  Between the steps of a
    job that moves whole texts, waiting for that to happen by itself would keep
    several copies of the corpus on disk.
    """
    table = materialize(df, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder, on any file system that Spark reads."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
