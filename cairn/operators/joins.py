"""Lookup joins against dimension tables; Spark picks the join from the tables' measured sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import strip_control


def parse_lookup_lines(lines: DataFrame, order_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Parse ``KEY, Label`` lines into a ``key, label`` table, one row per key.

    Lines without a comma are skipped; fields past the second are ignored;
    key and label lose characters up to U+0020 at both ends (inner tabs stay);
    for a repeated key the line that comes first wins.
    """
    parts = F.split(F.col(line_col), ",", -1)
    fields = (lines.filter(F.col(line_col).contains(","))
              .select(F.col(order_col).alias("_ord"),
                      strip_control(parts.getItem(0)).alias("key"),
                      strip_control(parts.getItem(1)).alias("label")))
    return fields.groupBy("key").agg(F.min_by("label", "_ord").alias("label"))


def exact_lookup(facts: DataFrame, fact_key: str, dim: DataFrame, out: str, miss: str = "") -> DataFrame:
    """Add column ``out``: the label whose key equals ``fact_key`` exactly, else ``miss``.

    ``dim`` must have unique keys, so every fact row stays exactly once.
    """
    table = dim.select(F.col("key").alias("_key"), F.col("label").alias("_label"))
    joined = facts.join(table, F.col(fact_key) == F.col("_key"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_label"), F.lit(miss))).drop("_key", "_label")


def range_blocks(dim: DataFrame) -> DataFrame:
    """Turn upper-bound keys into blocks ``(_first, _lo, _hi, _label)``.

    Keys that share a first character are sorted by code point; each key is
    the inclusive upper end of a block that starts just above the previous key.
    """
    first = F.substring("key", 1, 1)
    w = Window.partitionBy(first).orderBy("key")
    return dim.select(first.alias("_first"), F.lag("key").over(w).alias("_lo"),
                      F.col("key").alias("_hi"), F.col("label").alias("_label"))


def range_lookup(facts: DataFrame, sign_col: str, dim: DataFrame, out: str,
                 prefix_len: int = 3, miss: str = "") -> DataFrame:
    """Add column ``out``: the label of the block holding the first ``prefix_len`` characters of the sign.

    The block is the smallest key at least the prefix with the same first
    character (code-point order); a sign with no such key, or a null or empty
    sign, gets ``miss``.  Blocks never overlap, so each fact matches at most one.

    The distinct prefixes of the facts, a small table, are resolved against the
    blocks once; the facts then join that mapping on the exact prefix.
    """
    prefix = F.substring(F.col(sign_col), 1, prefix_len)
    prefixes = facts.select(prefix.alias("_p")).filter("_p != ''").distinct()
    p = F.col("_p")
    in_block = ((F.substring(p, 1, 1) == F.col("_first")) & (F.col("_lo").isNull() | (p > F.col("_lo")))
                & (p <= F.col("_hi")))
    mapping = prefixes.join(range_blocks(dim), in_block).select("_p", "_label")
    joined = facts.withColumn("_p", prefix).join(mapping, "_p", "left")
    return joined.withColumn(out, F.coalesce(F.col("_label"), F.lit(miss))).drop("_p", "_label")


def _one_shorter(text: str) -> Column:
    """Hashes of a text and of everything it becomes by deleting one character."""
    shorter = F.transform(F.sequence(F.lit(0), F.char_length(text)), lambda i: F.xxhash64(
        F.concat(F.substring(F.col(text), F.lit(1), i), F.substring(F.col(text), i + 2, F.char_length(text)))))
    return F.explode(F.array_distinct(shorter))


def one_edit_matches(words: DataFrame, keys: DataFrame) -> DataFrame:
    """``(word, key)`` for each distinct word exactly one of whose ``keys`` is one edit away.

    An edit inserts, deletes or replaces one character.  Texts one edit apart
    agree after deleting at most one character from each, so an equality join
    on these shorter forms finds every candidate; the edit distance then decides.
    """
    near = (words.select("word", _one_shorter("word").alias("form"))
            .join(keys.select("key", _one_shorter("key").alias("form")), "form")
            .filter(F.levenshtein("word", "key", 1) == 1))
    return (near.groupBy("word").agg(F.min("key").alias("key"), F.max("key").alias("_last"))
            .filter(F.col("key") == F.col("_last")).select("word", "key"))


def corrected_lookup(facts: DataFrame, fact_key: str, dim: DataFrame, out: str, miss: str = "") -> DataFrame:
    """Like :func:`exact_lookup`, also for values one edit away from exactly one key.

    Adds ``matched_key`` (null if there is none), ``out`` and ``corrected``, which
    is true if the key was found by an edit.  Only the distinct values that equal
    no key are compared with the keys.
    """
    keys = dim.select("key")
    unknown = facts.select(F.col(fact_key).alias("word")).filter("word is not null").distinct().join(
        keys.withColumnRenamed("key", "word"), "word", "left_anti")
    edited = one_edit_matches(unknown, keys).select(F.col("word").alias("_word"), F.col("key").alias("_edited"))
    exact = dim.select(F.col("key").alias("_exact"))
    matched = (facts.join(exact, F.col(fact_key) == F.col("_exact"), "left").join(edited, F.col(fact_key) == F.col("_word"), "left")
               .withColumn("matched_key", F.coalesce("_exact", "_edited")))
    return (exact_lookup(matched, "matched_key", dim, out, miss).withColumn("corrected", F.col("_edited").isNotNull())
            .drop("_exact", "_word", "_edited"))
