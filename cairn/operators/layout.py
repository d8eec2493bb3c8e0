"""Data layout: co-locating rows by key or by host bucket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import remove_scratch, scratch_root, session_settings


def partition_by_key(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Hash-partition and sort by ``keys`` once, keeping that layout for later joins and aggregations.

    The table is checkpointed to the shared checkpoint folder.  Adaptive
    execution is switched off only while that checkpoint is planned: a plan
    built adaptively reports no partitioning, and Spark would then shuffle the
    table again for every join.  Planned statically, the checkpoint carries
    its hash partitioning and sort order, so a later sort-merge join on the
    same keys (with ``num_partitions`` partitions) moves only the other side.
    Being on shared storage, the table also survives the loss of executors.
    """
    spark = df.sparkSession
    scratch_root(spark)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys).checkpoint(eager=True)


def remove_layout(table: DataFrame) -> None:
    """Delete the checkpoint behind a table made by :func:`partition_by_key`, which can't be read afterwards."""
    file = table._jdf.queryExecution().analyzed().rdd().getCheckpointFile()
    if file.isDefined():
        remove_scratch(table.sparkSession, file.get())


def write_by_bucket(df: DataFrame, bucket: str, buckets: int, path: str) -> None:
    """Write one folder per bucket value, each bucket held by exactly one task.

    ``repartitionById`` sends the rows of bucket *b* to partition *b* (no
    re-hashing), so every bucket folder receives a single file.  A bucket's
    rows are one task's work by design; that is the layout's purpose.
    """
    df.repartitionById(buckets, F.col(bucket)).write.partitionBy(bucket).parquet(path)
