"""Removal of documents with exactly equal texts, found by comparing recipes of chunks.

A text is cut where its own content says so: at the first line break or
sentence end after some length.  Equal texts are thus cut alike, and texts that
differ in one place still share most chunks.  A document's recipe is the list
of its chunk identifiers, a thousandth of its size, and only recipes are
grouped and joined.  Chunk texts move once, reduced to one copy per task, to
verify that an identifier stands for a single chunk.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.storage import settle
from cairn.sources.tables import read_table

# A chunk ends at a line break or sentence end once it has the first number of characters, at the second one anywhere.
CHUNK_CHARS = (1024, 8192)


def text_chunks(text: Column) -> Column:
    """The chunks of a text, in order; together they are the text."""
    least, most = CHUNK_CHARS
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{{least},{most}}}?(?<=[\n.!?。])|.{{1,{most}}}"), F.lit(0))


def chunk_identifier(chunk: Column, attempt: int) -> list[Column]:
    """Two 64-bit numbers that name a chunk; every attempt names chunks anew."""
    return [F.xxhash64(F.lit(2 * attempt + half), chunk) for half in (0, 1)]


def _unverified(repeated: DataFrame, attempt: int) -> bool:
    """Whether two different chunks of the given texts share an identifier."""
    chunks = repeated.select(F.explode(text_chunks(F.col("text"))).alias("chunk"))
    first, second = chunk_identifier(F.col("chunk"), attempt)
    stored = chunks.groupBy(first.alias("first"), second.alias("second")).agg(F.min("chunk").alias("low"), F.max("chunk").alias("high"))
    return not stored.filter("low != high").isEmpty()


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           normalize: Callable[[Column], Column] = lambda text: text) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Rows whose texts are equal after ``normalize`` (by default: as they are)
    form a group, of which the row with the largest id stays.  A null text
    counts as empty.  A null id is smaller than any other.  Rows of one group
    that share the largest id are one document stored twice: all are marked as
    kept, and each counts in ``group_size``.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(normalize(F.col(text_col)), F.lit("")).alias("text"))
    for attempt in count():
        recipe = F.flatten(F.transform(text_chunks(F.col("text")), lambda chunk: F.array(*chunk_identifier(chunk, attempt))))
        recipes = settle(texts.select("id", F.sha2("text", 256).alias("text_sha256"), recipe.alias("recipe")), "recipes")
        groups = settle(recipes.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                        .filter("group_size > 1"), "groups")
        members = recipes.join(groups.select("recipe"), "recipe", "left_semi").select(F.col("id").alias("member")).distinct()
        if not _unverified(texts.join(members, F.col("id").eqNullSafe(F.col("member")), "left_semi"), attempt):
            break
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return recipes.join(groups, "recipe", "left").select(
        "id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document that stands for all with the same text."""
    groups = exact_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("id", "doc_id")


# The same result in plain SQL.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
