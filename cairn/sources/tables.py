"""Table access: every job reads its inputs as parquet tables from one folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a parquet file or folder) inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_version(spark: SparkSession, data_dir: str, name: str) -> tuple[str, int]:
    """A digest that changes whenever a file of table ``name`` does, and the table's size in bytes."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    listing = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    files, size = [], 0
    while listing.hasNext():
        file = listing.next()
        files.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        size += file.getLen()
    return hashlib.sha256("\n".join(sorted(files)).encode()).hexdigest()[:16], size
