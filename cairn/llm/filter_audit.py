"""Audit of how corpus filters interact: what each removes first, alone, or only because it runs early.

Documents arrive file by file.  Four filters look at a text alone; the fifth
drops texts that a smaller document id holds too, so its verdict on a document
can change when another file arrives.  The stream keeps, per text, the document
with the smallest id so far.  A smaller one takes its place: the old one is
taken back from the counters under its earlier verdict and counted again as a
copy.  Only counters per part and set of failed filters leave the stream; the
report for every order of the filters is worked out from them.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cairn.llm.storage import folder_bytes
from cairn.session import scratch_path, session_settings
from cairn.sources.tables import read_table, table_path
from cairn.streaming.sinks import batch_folder_writer, read_output, run_until_caught_up
from cairn.streaming.sources import read_parquet_stream

# Failed filters are bits of a number, A being 1: few words, few different words, many capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
COUNTERS_SCHEMA = "part string, good boolean, toxic boolean, failed int, documents bigint"

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SYMBOLS = b"#$%&*|"

# Bytes of document files for each slice of the state.
BYTES_PER_SLICE = 1 << 20

# State stores are many and small here, so none reserves disk space in advance.
SMALL_STORES = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}

# A row without an id counts as the last one.
LAST_ID = 2**63 - 1


def failed_text_filters(text: str) -> int:
    """Bits of the filters A to D that a text fails."""
    data = text.encode()
    words = data.split()
    failures = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                100 * (len(data) - len(data.translate(None, CAPITALS))) > 2 * len(text), len(data.translate(None, SYMBOLS)) < len(data))
    return sum(1 << bit for bit, failed in enumerate(failures) if failed)


def _judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest and failed filters in the place of each text."""
    for batch in batches:
        texts = [text or "" for text in batch.pop("text")]
        yield batch.assign(digest=[sha256(text.encode()).digest() for text in texts], failed=[failed_text_filters(text) for text in texts])


def _combine_copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per text, part and label within a task, with the smallest id and the number of documents."""
    parts = list(batches)
    if parts:
        keys = ["slice", "digest", "part", "good", "toxic", "failed"]
        yield pd.concat(parts, ignore_index=True).groupby(keys, sort=False, as_index=False).agg(id=("id", "min"), documents=("id", "size"))


def _count_texts(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters caused by new documents whose texts fall into one slice."""
    originals = pickle.loads(state.get[0]) if state.exists else {}
    changes: Counter = Counter()
    for batch in batches:
        columns = [batch[name].tolist() for name in ("digest", "id", "part", "good", "toxic", "failed", "documents")]
        for digest, id_, part, good, toxic, failed, documents in zip(*columns):
            changes[part, good, toxic, failed | COPY] += documents
            before, row = originals.get(digest), (id_, part, good, toxic, failed)
            if before is None or row[:2] < before[:2]:
                originals[digest] = row
                for original, sign in ((before, -1), (row, 1)):
                    if original:
                        changes[original[1:]] += sign
                        changes[*original[1:4], original[4] | COPY] -= sign
    state.update((pickle.dumps(originals),))
    yield pd.DataFrame([(*group, number) for group, number in changes.items() if number],
                       columns=["part", "good", "toxic", "failed", "documents"])


def failure_counters(spark: SparkSession, documents_path: str, labels: DataFrame, output_dir: str, checkpoint_dir: str,
                     slices: int, max_files_per_trigger: int | None = None) -> DataFrame:
    """Documents per part (source), label and set of failed filters, brought up to date with all files at ``documents_path``.

    Run again with the same folders, only new files are read.  The state is
    kept in ``slices`` by the digest of the text; their number must stay the
    same for a checkpoint, and some thousand texts a slice suit best.  A null
    text is empty, a null source the empty string.  Of several rows with the
    smallest id and the same text, one is the original.  ``labels`` may name a
    document several times; one good or toxic label is enough.
    """
    docs = read_parquet_stream(spark, documents_path, DOCUMENTS_SCHEMA, max_files_per_trigger)
    judged = docs.mapInPandas(_judge, "doc_id bigint, source string, digest binary, failed int")
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = judged.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        F.pmod(F.xxhash64("digest"), F.lit(slices)).alias("slice"), "digest", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"),
        F.coalesce("source", F.lit("")).alias("part"), F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"), "failed")
    combined = rows.mapInPandas(_combine_copies, "slice bigint, digest binary, part string, good boolean, toxic boolean, "
                                                 "failed int, id bigint, documents bigint")
    changes = combined.groupBy("slice").applyInPandasWithState(
        _count_texts, COUNTERS_SCHEMA, "originals binary", "update", GroupStateTimeout.NoTimeout)
    counters = ["part", "good", "toxic", "failed"]
    write = batch_folder_writer(output_dir)
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch, i: write(batch.groupBy(*counters).agg(F.sum("documents").alias("documents")), i))
    with session_settings(spark, SMALL_STORES):
        run_until_caught_up(spark, writer, checkpoint_dir, state_partitions=min(slices, spark.sparkContext.defaultParallelism))
    totals = read_output(spark, output_dir, COUNTERS_SCHEMA).groupBy(*counters).agg(F.sum("documents").alias("documents"))
    return totals.filter("documents > 0")


def filter_interactions(counters: DataFrame) -> DataFrame:
    """What each filter does at each step of each order of all filters, per part.

    ``kept`` documents remain after the step, ``removed`` ones go in it (of
    these ``good_lost`` and ``toxic_lost`` are labelled so), ``redundant`` ones
    fail the filter but went earlier and ``unique_fails`` fail no other filter.
    ``shapley`` is the filter's ``removed`` summed over all orders.
    """
    orders = list(permutations(FILTERS))
    steps = [(i + 1, "".join(order), 1 << FILTERS.index(name), sum(1 << FILTERS.index(other) for other in order[:i]))
             for order in orders for i, name in enumerate(order)]
    plan = F.from_json(F.lit(pd.DataFrame(steps, columns=["step", "filter_order", "own", "earlier"]).to_json(orient="records")),
                       "array<struct<step:int,filter_order:string,own:int,earlier:int>>")
    sets = F.collect_list(F.struct("failed", "documents", "good", "toxic"))
    parts = counters.groupBy("part").agg(sets.alias("sets")).select("part", "sets", F.explode(plan).alias("s"))
    own, earlier = F.col("s.own"), F.col("s.earlier")

    def total(counts: Column, number=lambda row: row["documents"]) -> Column:
        chosen = F.filter("sets", counts)
        return F.aggregate(chosen, F.lit(0).cast("bigint"), lambda sum_, row: sum_ + number(row))

    fails = lambda row: row["failed"].bitwiseAND(own) != 0
    gone = lambda row: row["failed"].bitwiseAND(earlier) != 0
    removed = lambda row: fails(row) & ~gone(row)
    # A filter comes before the others that a document fails in an equal share of all orders.
    share = lambda row: row["documents"] * F.floor(F.lit(len(orders)) / F.bit_count(row["failed"]))
    return parts.select(
        "part", "s.filter_order", "s.step",
        total(lambda row: ~fails(row) & ~gone(row)).alias("kept"), total(removed).alias("removed"),
        total(lambda row: fails(row) & gone(row)).alias("redundant"), total(lambda row: row["failed"] == own).alias("unique_fails"),
        total(lambda row: removed(row) & row["good"]).alias("good_lost"), total(lambda row: removed(row) & row["toxic"]).alias("toxic_lost"),
        total(fails, share).alias("shapley"))


def document_filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interactions of all filters over the table of documents, in every order."""
    folder, documents = scratch_path(spark, "filter-audit"), table_path(data_dir, "documents")
    slices = 1 + folder_bytes(spark, documents) // BYTES_PER_SLICE
    counters = failure_counters(spark, documents, read_table(spark, data_dir, "labels"), f"{folder}/counters", f"{folder}/checkpoint", slices)
    return filter_interactions(counters)
