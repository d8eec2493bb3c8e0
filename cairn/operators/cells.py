"""Wide-column cell tables: one row per cell version (row key, family, qualifier, version, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.binary import utf8_text


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest version of every cell with its value, version and number of versions.

    Grouping keeps only one row per cell, and the partial aggregation runs
    before the shuffle, so a cell with many versions costs no extra traffic.
    """
    return cells.groupBy("row_key", "family", "qualifier").agg(
        F.max("version").alias("version"),
        F.max_by("value", "version").alias("value"),
        F.count("*").alias("versions"))


def cell_rows(cells: DataFrame, columns: dict[str, tuple[str, str]], key: str = "key") -> DataFrame:
    """One row per row key with the newest value of chosen cells decoded as UTF-8 text.

    ``columns`` maps an output name to ``(family, qualifier)``.  No cell is
    filtered out before grouping, so a row key without any chosen cell still
    appears, with nulls.  Invalid UTF-8 decodes to U+FFFD.
    """
    picks = []
    for name, (family, qualifier) in columns.items():
        hit = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        picks.append(F.max_by(F.when(hit, F.col("value")), F.when(hit, F.col("version"))).alias(name))
    grouped = cells.groupBy("row_key").agg(*picks)
    return grouped.select(utf8_text(F.col("row_key")).alias(key), *[utf8_text(F.col(n)).alias(n) for n in columns])
