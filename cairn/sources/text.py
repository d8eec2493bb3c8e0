"""Plain-text readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text files at ``path``, blank lines included.

    Large files are split across tasks; line order is not a column, so jobs
    that depend on order should read whole files or numbered tables instead.
    """
    return spark.read.text(path)


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One ``path, content`` row per file: the unit for formats whose records span lines."""
    return spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("path"),
                                                        F.col("value").alias("content"))
