"""Writers for plain-text, JSON-lines, CSV and key/value outputs.

All writers use Spark's default save mode, so they refuse to overwrite an
existing folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_line(key: Column, value: Column) -> Column:
    """``(key,value)`` text, the way a tuple of two values prints; nulls print as ``null``."""
    return F.concat(F.lit("("), F.coalesce(key.cast("string"), F.lit("null")), F.lit(","),
                    F.coalesce(value.cast("string"), F.lit("null")), F.lit(")"))


def write_text_lines(df: DataFrame, line: Column, path: str) -> None:
    """One text line per row."""
    df.select(line.alias("value")).write.text(path)


def write_pair_lines(df: DataFrame, key: str, value: str, path: str) -> None:
    """One ``(key,value)`` line per row."""
    write_text_lines(df, pair_line(F.col(key), F.col(value)), path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """One JSON object per line; null fields are omitted."""
    df.write.option("ignoreNullFields", "true").json(path)


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Headerless CSV with every field quoted, inner quotes doubled and white space kept."""
    (df.write.option("quoteAll", "true").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("header", "false").csv(path))


def key_value_line(key: Column, value: Column) -> Column:
    """``key<TAB>value`` text."""
    return F.concat_ws("\t", F.coalesce(key.cast("string"), F.lit("")), F.coalesce(value, F.lit("")))
