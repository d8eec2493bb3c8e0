"""Records of CSV files too long for one task, read in blocks.

A quoted field can hold line breaks, so a task that starts in the middle of a
file can't tell whether its first line begins a record.  There are only two
cases, though: the block starts inside a quoted field or outside.  Every block
works out where it would end in both cases.  Chained up in file order, these
answers give the true state at every block's start, and all blocks are then
parsed at once.  Only a record that crosses a block's end is put together from
its fragments.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.session import materialize
from cairn.sources.csv_files import RECORDS_AT_ONCE, parse_csv_text

# A quote opens a field only where the field starts; two quotes in a quoted field are one character of it.
_OPENING = re.compile(r'(?:\A|[,\r\n])"')
_REST_OF_FIELD = re.compile(r'(?:[^"]|"")*+"')
_LINE_BREAK = re.compile(r"\r\n|\r|\n")


def scan_block(text: str, inside: bool) -> tuple[int | None, int | None, bool]:
    """``(first_end, last_start, ends_inside)`` of a block that starts inside a quoted field or outside.

    ``first_end`` is where the first record ends, ``last_start`` where the last
    one starts that ends beyond the block.  Both are null if there is none.
    """
    first_end, last_end, at = None, None if inside else 0, 0
    while True:
        if inside:
            field = _REST_OF_FIELD.match(text, at)
            if not field:
                return first_end, last_end, True
            at, inside = field.end(), False
        opening = _OPENING.search(text, at)
        until = opening.end() - 1 if opening else len(text)
        if first_end is None and (line_break := _LINE_BREAK.search(text, at, until)):
            first_end = line_break.end()
        last_break = max(text.rfind("\n", at, until), text.rfind("\r", at, until))
        last_end = last_break + 1 if last_break >= 0 else last_end
        if not opening:
            return first_end, None, False
        at, inside = opening.end(), True


def _ends_inside(texts: pd.Series) -> pd.DataFrame:
    """Whether a block ends inside a quoted field, having started outside or inside one."""
    return pd.DataFrame({"outside": [scan_block(text, False)[2] for text in texts],
                         "inside": [scan_block(text, True)[2] for text in texts]})


def _starts_inside(blocks: DataFrame) -> DataFrame:
    """``(path, block, starts_inside)``, from one small row per block.

    Most blocks that hold a quote end in the same state whatever they started
    in, or else in the opposite one.  The state at a block's start is the last
    certain one before it, turned round once for every opposite since.
    """
    ends_inside = F.pandas_udf(_ends_inside, "struct<outside:boolean,inside:boolean>")
    ends = materialize(blocks.select("path", "block", ends_inside("content").alias("end")), "block-ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("path").orderBy("block")
    turns = ends.withColumn("turns", F.count_if(F.col("end.outside") & ~F.col("end.inside")).over(so_far))
    certain = F.when(F.col("end.outside") == F.col("end.inside"), F.struct("end.outside", "turns"))
    known = turns.select("path", "block", F.last(certain, ignorenulls=True).over(earlier).alias("known"),
                         F.coalesce(F.max("turns").over(earlier), F.lit(0)).alias("turned"))
    odd = (F.col("turned") - F.coalesce("known.turns", F.lit(0))) % 2 == 1
    return known.select("path", "block", (F.coalesce("known.outside", F.lit(False)) != odd).alias("starts_inside"))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Whole records of each block (part 0), the end of an earlier record (part -1) and the start of a later one (part 1)."""
    for batch in batches:
        rows = []
        for path, block, text, inside in zip(batch["path"], batch["block"], batch["content"], batch["starts_inside"]):
            first_end, last_start, _ = scan_block(text, inside)
            start = (len(text) if first_end is None else first_end) if inside else 0
            end = len(text) if last_start is None else last_start
            parts = ((-1, text[:start]), (0, text[start:end]), (1, text[max(start, end):]))
            rows += [(path, block, part, piece) for part, piece in parts if piece]
        yield pd.DataFrame(rows, columns=["path", "block", "part", "content"])


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "block", "part", "number", "fields"]
    for batch in batches:
        rows = []
        for path, block, part, text in zip(batch["path"], batch["block"], batch["part"], batch["content"]):
            rows += [(path, block, part, number, fields) for number, fields in enumerate(parse_csv_text(text))]
            if len(rows) >= RECORDS_AT_ONCE:
                yield pd.DataFrame(rows, columns=columns)
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def block_records(blocks: DataFrame) -> DataFrame:
    """``(path, record_no, fields)`` of files given as ``(path, block, content)``.

    A file's blocks in the order of ``block`` make up its text, and each but the
    last ends with a line feed.  The records are those of the whole text.
    """
    cut = materialize(blocks.filter("content != ''").join(_starts_inside(blocks), ["path", "block"])
                      .mapInPandas(_cut, "path string, block long, part int, content string"), "block-parts")
    order = Window.partitionBy("path").orderBy("block", "part")
    fragments = cut.filter("part != 0").withColumn("first", F.max(F.when(F.col("part") == 1, F.col("block"))).over(order))
    texts = F.transform(F.array_sort(F.collect_list(F.struct("block", "content"))), lambda fragment: fragment["content"])
    crossing = fragments.groupBy("path", F.col("first").alias("block")).agg(F.array_join(texts, "").alias("content"))
    whole = cut.filter("part = 0").unionByName(crossing.withColumn("part", F.lit(1)))
    parsed = materialize(whole.mapInPandas(_parse, "path string, block long, part int, number long, fields array<string>"), "block-records")
    before = F.sum("records").over(order.rowsBetween(Window.unboundedPreceding, -1))
    offsets = (parsed.groupBy("path", "block", "part").agg(F.count("*").alias("records"))
               .select("path", "block", "part", F.coalesce(before, F.lit(0)).alias("before")))
    return parsed.join(offsets, ["path", "block", "part"]).select("path", (F.col("before") + F.col("number")).alias("record_no"), "fields")


def _join_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines of each read split as one text; a task reads the lines of a split in order."""
    place, lines = None, []

    def block() -> tuple[str, int, str]:
        return *place, "\n".join([*lines, ""])

    for batch in batches:
        blocks = []
        for here, group in batch.groupby(["path", "block"], sort=False):
            if here != place and lines:
                blocks.append(block())
                lines = []
            place = here
            lines += group["value"].tolist()
        if blocks:
            yield pd.DataFrame(blocks, columns=["path", "block", "content"])
    if lines:
        yield pd.DataFrame([block()], columns=["path", "block", "content"])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """``(path, block, content)`` of the text files at ``path``, a block being what Spark gives to one task.

    ``spark.sql.files.maxPartitionBytes`` bounds a block.  Every line ends with
    a line feed in the result, the last one of a file too.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), "value")
    return lines.mapInPandas(_join_lines, "path string, block long, content string")


def split_blocks(files: DataFrame, chars: int, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """``(path, block, content)`` of whole files in a column, cut at the first line feed after every ``chars`` characters."""
    pieces: Column = F.regexp_extract_all(F.col(content_col), F.lit(rf"(?s).{{{chars}}}[^\n]*\n|.+"), F.lit(0))
    return files.select(F.col(path_col).alias("path"), F.posexplode(pieces).alias("block", "content")).withColumn("block", F.col("block").cast("long"))
