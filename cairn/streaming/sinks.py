"""Exactly-once streaming outputs built on checkpoints and idempotent micro-batch writes.

Each micro-batch is written to its own ``batch_id=N`` folder with overwrite, so
a batch replayed after a failure replaces its earlier attempt instead of
duplicating it.  *Merged tables* hold one partial result per micro-batch, such
as counts or first times; the current table is what they come to together.
*Append tables* use Spark's file sink, whose metadata log commits each batch once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cairn.session import folder_names, listing_settings, path_exists, session_settings


# State store that keeps state in RocksDB on executor disks (snapshots go to the
# checkpoint), so exact streams whose state grows with their keys do not need it in memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Keeping the total row count up to date would take another lookup for every row written.  Each state partition has
# write buffers of its own; 16 MB instead of RocksDB's 64 keep their memory low at the same CPU time.
STATE_WRITES = {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
                "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": 16}


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str,
                        state_partitions: int | None = None, state_store: str = ROCKSDB_STATE_STORE) -> None:
    """Process everything available now, then stop; a later run resumes from the checkpoint.

    A new query keeps its state in ``state_partitions`` partitions (default:
    one per core of the cluster) using ``state_store``; a restarted query
    keeps what its checkpoint recorded.  Progress reports tell the state rows
    that a micro-batch wrote, but not their total.
    """
    partitions = state_partitions or spark.sparkContext.defaultParallelism
    settings = {"spark.sql.shuffle.partitions": partitions,
                "spark.sql.streaming.stateStore.providerClass": state_store, **STATE_WRITES, **listing_settings(spark)}
    with session_settings(spark, settings):
        query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
        query.awaitTermination()


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The parquet table at ``path``; empty as long as no micro-batch has written it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def batch_folder_writer(output_dir: str, write: Callable[[DataFrame, str], None] | None = None):
    """``foreachBatch`` function writing each micro-batch to ``output_dir/batch_id=N`` (overwrite)."""
    def run(batch: DataFrame, batch_id: int) -> None:
        target = f"{output_dir}/batch_id={batch_id}"
        if write is None:
            batch.write.mode("overwrite").parquet(target)
        else:
            write(batch, target)
    return run


# So many micro-batches after the latest snapshot of a merged table make a run write a new one.
BATCHES_PER_SNAPSHOT = 20


def sum_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Merge partial results by adding up all columns but ``keys``."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in keys])


def _latest_snapshot(spark: SparkSession, output_dir: str) -> tuple[int, str | None]:
    """Last micro-batch held by the newest complete snapshot, and its folder; ``(-1, None)`` before the first."""
    names = [name for name in folder_names(spark, output_dir) if name.startswith("snapshot-")]
    for name in sorted(names, key=lambda name: int(name.split("-")[1]), reverse=True):
        if path_exists(spark, f"{output_dir}/{name}/_SUCCESS"):
            return int(name.split("-")[1]), f"{output_dir}/{name}"
    return -1, None


def read_merged_table(spark: SparkSession, output_dir: str, schema: str,
                      merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Current rows of a merged table: its newest snapshot and the partial results written since."""
    last, snapshot = _latest_snapshot(spark, output_dir)
    tail = f"{output_dir}/after-{last}"
    folders = [folder for folder in (snapshot, tail) if folder and path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)
    return merge(rows).select(*rows.columns)


def merge_stream(stream: DataFrame, output_dir: str, checkpoint_dir: str, schema: str,
                 partial: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                 batches_per_snapshot: int = BATCHES_PER_SNAPSHOT) -> DataFrame:
    """Run a stream into a merged table until caught up and return the table's rows.

    ``partial`` turns the rows of one micro-batch into results with the columns
    of ``schema``; ``merge`` combines any number of such results into one.  A
    micro-batch writes only its own results and reads none of the earlier ones.
    A run that leaves ``batches_per_snapshot`` micro-batches or more since the
    latest snapshot merges them into a new one, from which later readers start.
    Nothing is deleted, so readers of an older snapshot aren't disturbed.
    """
    spark = stream.sparkSession
    tail = f"{output_dir}/after-{_latest_snapshot(spark, output_dir)[0]}"
    write = batch_folder_writer(tail)
    run_until_caught_up(spark, stream.writeStream.foreachBatch(lambda batch, i: write(partial(batch), i)), checkpoint_dir)
    batches = [int(name.removeprefix("batch_id=")) for name in folder_names(spark, tail)]
    if len(batches) >= batches_per_snapshot:
        merged = read_merged_table(spark, output_dir, schema, merge)
        merged.write.parquet(f"{output_dir}/snapshot-{max(batches)}-{uuid.uuid4().hex[:12]}")
    return read_merged_table(spark, output_dir, schema, merge)


def append_table(stream: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Append a stream to a parquet table with the file sink's exactly-once commit log."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", output_dir)
    run_until_caught_up(stream.sparkSession, writer, checkpoint_dir)
