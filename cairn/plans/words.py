"""Word-frequency jobs over raw text lines (each ``status_lines`` line read as plain text)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cairn.operators.text import frequent_words, tokens, word_counts
from cairn.session import materialize, scratch_path
from cairn.sinks.files import write_pair_lines
from cairn.sources.tables import read_table


def count_and_write_words(lines: DataFrame, line_col: str, output_dir: str) -> DataFrame:
    """Count tokens, write ``(word,count)`` text lines to ``output_dir`` and return the counts."""
    counts = materialize(word_counts(lines, line_col), "word-counts")
    write_pair_lines(counts, "word", "count", output_dir)
    return counts


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies of the raw lines, also written as ``(word,count)`` text."""
    lines = read_table(spark, data_dir, "status_lines").select("line")
    return count_and_write_words(lines, "line", scratch_path(spark, "word-count"))


def word_count_drop_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token frequencies without the empty tokens that repeated spaces produce."""
    lines = read_table(spark, data_dir, "status_lines").select("line")
    return word_counts(lines, "line", drop_empty=True)


def approx_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words (share >= 0.1 %) with counts within 0.05 % of all tokens."""
    lines = read_table(spark, data_dir, "status_lines").select("line")
    return frequent_words(tokens(lines, "line"), support=0.001, error=0.0005)


# Single-space tokens in SQL: '' -> one empty token, only spaces -> none, trailing empties dropped.
_TOKENS_SQL = """
CASE WHEN {c} = '' THEN ['']
     WHEN rtrim({c}, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim({c}, ' '), ' ') END"""

WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_TOKENS_SQL.format(c='line')}) AS word FROM status_lines)
GROUP BY word
"""

WORD_COUNT_DROP_EMPTY_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({_TOKENS_SQL.format(c='line')}) AS word FROM status_lines)
WHERE word <> '' GROUP BY word
"""
