"""Word counting: exact counts and bounded-memory frequent words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.text import single_space_tokens


def tokens(df: DataFrame, line_col: str) -> DataFrame:
    """One ``word`` row per single-space token of each line."""
    return df.select(F.explode(single_space_tokens(F.col(line_col))).alias("word"))


def word_counts(df: DataFrame, line_col: str, drop_empty: bool = False) -> DataFrame:
    """Exact token frequencies ``word, count``; counting is combined map-side before the shuffle."""
    words = tokens(df, line_col)
    if drop_empty:
        words = words.filter(F.col("word") != "")
    return words.groupBy("word").agg(F.count("*").alias("count"))


def frequent_words(words: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Words whose share of all tokens may reach ``support``, with counts within ``error`` * N.

    Guarantees, with N the number of tokens: every word with count >= support*N
    is reported; no word below (support - error)*N is; every estimate is within
    error*N/2 of the exact count.  Tasks keep a summary of fixed size and merge
    them, whatever the vocabulary.
    """
    # A summary that tracks m items is off by at most 3.5 * 0.75 * N / m.
    tracked = math.ceil(2 * 3.5 * 0.75 / error)
    top = F.expr(f"approx_top_k(word, {min(tracked, math.ceil(1 / (support - error)))}, {tracked})")
    summary = words.select(F.col("word").cast("string")).agg(top.alias("top"), F.count("*").alias("n"))
    return (summary.select("n", F.explode("top").alias("t")).filter(F.col("t.count") >= (support - error / 2) * F.col("n"))
            .select(F.col("t.item").alias("word"), F.col("t.count").alias("est_count")))
