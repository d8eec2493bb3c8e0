"""Streaming sources with explicit schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from cairn.session import listing_settings, session_settings

VISITS_SCHEMA = ("visit_id bigint, user_id string, topic string, url string, ts timestamp, "
                 "received_at timestamp, dwell_ms int")
LINES_SCHEMA = "line_id bigint, line string"
CONTACTS_SCHEMA = "contact_id bigint, sign string, count int, logged_at timestamp"

# Full-size read splits per core that one micro-batch reads when no file count is given.
SPLITS_PER_CORE_PER_BATCH = 4

_SIZE_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
               "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def _size_in_bytes(text: str) -> int:
    """Bytes of a Spark size setting such as ``134217728``, ``128m`` or ``128MB``."""
    match = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]*)\s*", text)
    if not match or match.group(2).lower() not in _SIZE_UNITS:
        raise ValueError(f"not a size: {text!r}")
    return int(match.group(1)) * _SIZE_UNITS[match.group(2).lower()]


def micro_batch_bytes(spark: SparkSession) -> int:
    """Input bytes per micro-batch: a few waves of full-size read splits over all cores.

    A stream started on a large backlog then works it off in bounded
    micro-batches, each a unit of retry and of state commit, instead of one
    batch holding the whole backlog.
    """
    split = _size_in_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes", "128m"))
    return split * spark.sparkContext.defaultParallelism * SPLITS_PER_CORE_PER_BATCH


def _limit_batches(spark: SparkSession, reader: DataStreamReader,
                   max_files_per_trigger: int | None) -> DataStreamReader:
    """Cap each micro-batch at ``max_files_per_trigger`` files, else at :func:`micro_batch_bytes`."""
    if max_files_per_trigger:
        return reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxBytesPerTrigger", micro_batch_bytes(spark))


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_parquet_stream(spark: SparkSession, path: str, schema: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the parquet files of a table folder (or one parquet file), in file order.

    New files landing in the folder are picked up by later micro-batches; the
    checkpoint of the consuming query records which files were processed.
    """
    reader = _limit_batches(spark, spark.readStream.schema(schema), max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path)


def read_whole_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                           glob: str | None = None) -> DataFrame:
    """Stream new files of ``folder`` (recursively) as whole texts: ``path, content``."""
    reader = _limit_batches(spark, spark.readStream.option("recursiveFileLookup", "true"), max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    with session_settings(spark, listing_settings(spark)):
        df = reader.text(folder, wholetext=True)
    return df.selectExpr("_metadata.file_path AS path", "value AS content")
