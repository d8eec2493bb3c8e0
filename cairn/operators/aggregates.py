"""Keyed aggregates: mergeable mean states, ordered concatenation, frequent items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# ---------------------------------------------------------------- mean states
def mean_state(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Build ``(total, num)`` states of ``value`` per key: 64-bit sum and count of non-nulls.

    A group without any non-null value gets ``(0, 0)``.  States are plain
    columns, so partial states from different tables or runs merge with
    :func:`merge_mean_states`.
    """
    return df.groupBy(*keys).agg(
        F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias("total"),
        F.count(F.col(value)).alias("num"),
    )


def merge_mean_states(states: DataFrame, keys: list[str]) -> DataFrame:
    """Merge several states per key by adding totals and counts."""
    return states.groupBy(*keys).agg(F.sum("total").alias("total"), F.sum("num").alias("num"))


def finish_mean_state(states: DataFrame) -> DataFrame:
    """Add ``mean = total / num`` as a double; null when ``num`` is 0."""
    return states.withColumn("mean", F.try_divide(F.col("total").cast("double"), F.col("num")))


def mean_of(df: DataFrame, value: str) -> DataFrame:
    """Whole-table mean of an integer column without 32-bit overflow: ``n, total, mean``."""
    state = df.agg(F.count(F.col(value)).alias("n"),
                   F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias("total"))
    return state.withColumn("mean", F.try_divide(F.col("total").cast("double"), F.col("n")))


# ------------------------------------------------------ ordered concatenation
def _join_sorted(pairs: Column, sep: str) -> Column:
    """Tab-join the ``v`` fields of an array of ``(o, v)`` structs in ``o`` order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["v"]), sep)


def concat_by_key(df: DataFrame, key: str, value: str, order: list[str], sep: str = "\t",
                  spread: str | None = None) -> DataFrame:
    """Join all values of each key with ``sep`` in the order of ``order`` columns.

    With ``spread`` (a column that is a prefix of ``order``, e.g. the source
    file), values are first joined per ``(key, spread)`` and then the pieces
    per key.  That spreads the sorting work of a very common key over many
    tasks instead of collecting all its raw rows in one.
    """
    if spread is None:
        pairs = F.collect_list(F.struct(F.struct(*order).alias("o"), F.col(value).alias("v")))
        return df.groupBy(key).agg(_join_sorted(pairs, sep).alias(value))
    rest = [c for c in order if c != spread]
    first = df.groupBy(key, spread).agg(
        _join_sorted(F.collect_list(F.struct(F.struct(*rest).alias("o"), F.col(value).alias("v"))), sep).alias("_piece"))
    pieces = F.collect_list(F.struct(F.col(spread).alias("o"), F.col("_piece").alias("v")))
    return first.groupBy(key).agg(_join_sorted(pieces, sep).alias(value))


def concat_distinct_tokens_by_key(df: DataFrame, key: str, value: str, order: list[str],
                                  sep: str = "\t") -> DataFrame:
    """Per key, each distinct ``sep``-separated token once, in first-seen order, ``sep``-joined.

    Tokens are ordered by the ``order`` columns and then by their position in
    the value.  Empty tokens are dropped; a key without tokens gets ``''``.
    The first occurrence is found by a ``(key, token)`` aggregation, so the
    final per-key collection holds only distinct tokens.
    """
    exploded = df.select(key, *order, F.posexplode(F.split(F.col(value), sep)).alias("_pos", "_tok"))
    first = (exploded.filter(F.col("_tok") != "")
             .groupBy(key, "_tok")
             .agg(F.min(F.struct(*order, "_pos")).alias("_first")))
    joined = first.groupBy(key).agg(
        _join_sorted(F.collect_list(F.struct(F.col("_first").alias("o"), F.col("_tok").alias("v"))), sep).alias(value))
    keys = df.select(F.col(key).alias("_k")).distinct()
    # Null-safe, so a null key keeps its tokens like any other key.
    matched = keys.join(joined, keys["_k"].eqNullSafe(joined[key]), "left")
    return matched.select(F.col("_k").alias(key), F.coalesce(F.col(value), F.lit("")).alias(value))
