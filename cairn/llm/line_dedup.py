"""Removal of repeated runs of lines, found by winnowing over line hashes.

Every window of consecutive lines is filed under its smallest line hash, its
fingerprint.  Two equal windows have the same fingerprint, wherever they stand,
so only windows whose fingerprint occurs in several places need a comparison.
Comparing all windows around a shared line extends the match both ways.
Single lines are a run of their own if they are long or stand in many documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

# Shortest run, in non-blank lines, whose repetitions are removed.
MIN_RUN = 2

# A single line is removed too if it has this many characters, or letters or digits and a place in this many documents.
LONE_CHARS = 50
LONE_DOCUMENTS = 100


def _lone_lines(docs: DataFrame, place: list[str]) -> DataFrame:
    """``(*place, numbers)``: the later places of single lines that are long or common."""
    lines = docs.select(*place, F.explode("l").alias("l")).select(*place, "l.*").filter("long or worded")
    spot = F.struct(*place, "line")
    again = (lines.groupBy("hash").agg(F.min(spot).alias("first"), F.max(spot).alias("last"), F.max("long").alias("enough"), F.count("*").alias("times"))
             .filter((F.col("first") != F.col("last")) & (F.col("enough") | (F.col("times") >= LONE_DOCUMENTS))))
    found = lines.select(*place, "line", "hash").join(again.select("hash", "first", "enough"), "hash")
    common = (found.filter(~F.col("enough")).select("hash", *place).distinct().groupBy("hash").count()
              .filter(F.col("count") >= LONE_DOCUMENTS).select("hash", F.lit(True).alias("common")))
    later = found.filter(spot > F.col("first")).join(common, "hash", "left").filter("enough or common")
    return later.select(*place, F.array("line").alias("numbers"))


def repeated_lines(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """``(id, text_hash, lines)``: per document, the numbers of its lines within a run seen earlier.

    ``docs`` has columns ``id``, ``text_hash`` and ``lines``; documents are
    ordered by the first two and rows equal in both count as one document.
    """
    place = ["id", "text_hash"]
    trimmed = F.transform("lines", lambda line, i: F.struct(i.alias("line"), F.trim(F.regexp_replace(line, "[\t\r]", " ")).alias("text")))
    hashed = F.transform(F.filter(trimmed, lambda x: x["text"] != ""),
                         lambda x: F.struct(x["line"].alias("line"), F.xxhash64(x["text"]).alias("hash"),
                                            (F.char_length(x["text"]) >= LONE_CHARS).alias("long"),
                                            x["text"].rlike(r"[\p{L}\p{N}]").alias("worded")))
    filled = docs.select(*place, hashed.alias("l"))
    full = filled.filter(F.size("l") >= min_run)
    shifted = [F.slice("l", F.lit(i + 1), F.size("l") - (min_run - 1)).alias(f"l{i}") for i in range(min_run)]
    steps = [F.col(f"w.l{i}") for i in range(min_run)]
    windows = (full.select(*place, *shifted)
               .select(*place, F.explode(F.arrays_zip(*[f"l{i}" for i in range(min_run)])).alias("w"))
               .select(*place, F.array(*[s["hash"] for s in steps]).alias("run"),
                       F.array(*[s["line"] for s in steps]).alias("numbers"),
                       F.array_min(F.array(*[F.struct(s["hash"].alias("hash"), s["line"].alias("line"))
                                             for s in steps])).alias("mark")))
    spots = F.struct(*place, "mark.line")
    shared = (windows.groupBy(F.col("mark.hash").alias("fingerprint"))
              .agg(F.min(spots).alias("low"), F.max(spots).alias("high"))
              .filter("low != high").select("fingerprint"))
    candidates = windows.join(shared, F.col("mark.hash") == F.col("fingerprint"), "left_semi")
    spot = F.struct(*place, F.col("numbers")[0].alias("line"))
    first = candidates.groupBy("run").agg(F.min(spot).alias("first"), F.max(spot).alias("last")).filter("first != last")
    later = candidates.join(first.select("run", "first"), "run").filter(spot > F.col("first"))
    later = later.select(*place, "numbers").unionByName(_lone_lines(filled, place))
    return later.groupBy(*place).agg(F.array_distinct(F.flatten(F.collect_list("numbers"))).alias("repeated"))


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_run: int = MIN_RUN) -> DataFrame:
    """``docs`` without the lines of any run of ``min_run`` lines that occurs earlier, plus ``lines_removed``.

    A single line counts as a run if it has ``LONE_CHARS`` characters or stands
    in ``LONE_DOCUMENTS`` documents.
    Earlier means in a document with a smaller id, or further up in the same
    one.  Lines are compared without the white space around them; blank lines
    neither count nor go.  A null text stays null with 0 lines removed.  Rows
    equal in id and text count as one document and get the same result.
    """
    others = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)]
    keyed = docs.select(*others, F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        F.split(text_col, "\n").alias("lines"))
    text_at = f"c{docs.columns.index(text_col)}"
    marked = repeated_lines(keyed.select("id", "text_hash", "lines"), min_run)
    marked = marked.select(F.col("id").alias("marked_id"), F.col("text_hash").alias("marked_hash"), "repeated")
    joined = keyed.drop(text_at).join(marked, F.col("id").eqNullSafe(F.col("marked_id"))
                                      & (F.col("text_hash") == F.col("marked_hash")), "left")
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("repeated"))
    cleaned = F.when(F.col("repeated").isNull(), F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform(stay, lambda i: F.col("lines")[i]), "\n"))
    columns = [(cleaned if f"c{i}" == text_at else F.col(f"c{i}")).alias(c) for i, c in enumerate(docs.columns)]
    return joined.select(*columns, F.coalesce(F.size("repeated"), F.lit(0)).alias("lines_removed"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the runs of lines that occur earlier, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_runs(docs).select("doc_id", "lines_removed", "text")
