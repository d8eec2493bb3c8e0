"""Licence notices in documents, retrieved by MinHash bands and verified by shingle containment.

Any passage that holds enough of a notice's five-word shingles holds one of a
few of its words.  Overlapping windows, sized to the notices, are laid over the
text around those words only.  A window and a notice that share a minimum hash
are compared shingle by shingle.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.license_texts import LICENSE_TEXTS
from cairn.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8

# A window that holds 0.8 of a notice's shingles is at most 2.2 times as large as the notice and what it lacks: the two
# share each minimum with probability 0.8 / 2.2 at least, and one of forty with 1 - 1.4e-8.
BANDS = 40

# Notices are shorter than this many words.
_SIZES = 100_000


def words_of(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five consecutive words."""
    return F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1),
                       lambda i: F.xxhash64(F.slice(words, i, F.lit(SHINGLE_WORDS))))


def minimum_hashes(rows: DataFrame) -> DataFrame:
    """One row per band with the minimum of the ``shingles`` under the band's hash order."""
    return (rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("band"))
            .select("*", F.array_min(F.transform("shingles", lambda s: F.xxhash64(s, "band"))).alias("minimum")))


def telling_words(text: str, containment: float = CONTAINMENT) -> list[str]:
    """Words of which any passage with ``containment`` of the notice's shingles must hold one.

    They are taken longest first until the shingles without any of them are too
    few to reach the containment.
    """
    words = re.findall(r"[^\W_]+", text.lower())
    shingles = {tuple(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}
    needed, chosen = math.ceil(containment * len(shingles) - 1e-9), []
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if len(shingles) < needed:
            break
        chosen.append(word)
        shingles = {s for s in shingles if word not in s}
    return chosen


def license_mentions(docs: DataFrame, notices: dict[str, str] = LICENSE_TEXTS, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(id, license, containment, first_word)`` for every notice a document holds at least 0.8 of.

    ``containment`` is the best share of the notice's shingles in one window,
    ``first_word`` the number of that window's first word.  Notices need five
    words or more.  Null texts hold nothing; rows that share an id are merged.
    """
    spark = docs.sparkSession
    sizes = {name: len(re.findall(r"[^\W_]+", text)) for name, text in notices.items()}
    clues = sorted({(word, sizes[name]) for name, text in notices.items() for word in telling_words(text)})
    listed = spark.createDataFrame(list(notices.items()), "license string, notice string")
    templates = minimum_hashes(listed.select("license", words_of(F.col("notice")).alias("words")).select(
        "license", F.size("words").alias("size"), F.array_distinct(shingles_of(F.col("words"))).alias("shingles")))
    templates = templates.select("license", "size", F.col("shingles").alias("template"), "band", "minimum")

    pattern = "|".join(sorted({re.escape(word) for word, _ in clues}))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(F.lower("text").rlike(pattern))
    words = texts.select("id", words_of(F.col("text")).alias("words"))
    sizes_of = F.create_map(*[F.lit(x) for word in sorted({word for word, _ in clues})
                              for x in (word, [size for other, size in clues if other == word])])
    clue_words = [word for word, _ in clues]
    spots = F.filter(F.transform("words", lambda word, i: F.struct(word.alias("word"), i.alias("at"))),
                     lambda spot: spot["word"].isin(clue_words))
    # Windows of twice a notice's length start at multiples of that length, so each passage lies within one of them.
    # A window is numbered by its start in such lengths, and the length, in one integer.
    around = F.flatten(F.transform(spots, lambda spot: F.flatten(F.transform(
        F.element_at(sizes_of, spot["word"]), lambda size: F.array(*[
            (F.floor(spot["at"] / size) - back) * _SIZES + size for back in (0, 1)])))))
    placed = words.select("id", "words", F.filter(F.array_distinct(around), lambda window: window >= 0).alias("windows"))
    size, first = (lambda w: (w % _SIZES).cast("int")), (lambda w: (F.floor(w / _SIZES) * (w % _SIZES)).cast("int"))
    windows = (placed.select("id", F.explode(F.transform("windows", lambda w: F.struct(
        size(w).alias("size"), first(w).alias("first_word"), F.slice("words", first(w) + 1, size(w) * 2).alias("window")))).alias("w"))
        .select("id", "w.*").filter(F.size("window") >= SHINGLE_WORDS))
    hashed = minimum_hashes(windows.select("id", "size", "first_word", shingles_of(F.col("window")).alias("shingles")))
    shared = hashed.join(F.broadcast(templates), ["size", "band", "minimum"])
    contained = F.size(F.array_intersect("template", "shingles")) / F.size("template")
    return (shared.select("id", "license", contained.alias("containment"), "first_word").filter(F.col("containment") >= CONTAINMENT)
            .groupBy("id", "license").agg(F.max(F.struct("containment", (-F.col("first_word")).alias("before"))).alias("best"))
            .select("id", "license", "best.containment", (-F.col("best.before")).alias("first_word")))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice found in a document."""
    return license_mentions(read_table(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
