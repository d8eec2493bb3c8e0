"""CSV readers: whole files parsed quote-aware, single lines parsed alone, and record repair.

Parsing a record is a small per-file (or per-line) helper run inside Arrow
batches; numbering, repair and grouping are DataFrame window and aggregate
operations.  A whole file is parsed in one task because a quoted field may
span lines; parallelism comes from the many files.  ``csv_blocks`` reads files
that are too long for that.
"""

from __future__ import annotations

import csv
import io
import sys

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cairn.functions.text import strip_control

RECORD_SCHEMA = "path string, record_no int, fields array<string>"


def parse_csv_text(text: str) -> list[list[str]]:
    """Records of a CSV text: comma separator, double-quote quoting with doubled quotes.

    Records end at LF, CRLF or CR outside quotes; an empty line is a record
    with one empty field; a final line break adds no record; an unclosed
    quote runs to the end of the text.  Fields may have any length.
    """
    csv.field_size_limit(sys.maxsize)
    return [row if row else [""] for row in csv.reader(io.StringIO(text, newline=""))]


# Parsed fields take many times the memory of their text, so records leave a task in groups of about this many.
RECORDS_AT_ONCE = 10_000


def _records(batches):
    def table() -> pd.DataFrame:
        return pd.DataFrame({"path": paths, "record_no": pd.Series(numbers, dtype="int32"), "fields": fields})

    for batch in batches:
        paths, numbers, fields = [], [], []
        for path, content in zip(batch["path"], batch["content"]):
            for i, row in enumerate(parse_csv_text(content or "")):
                paths.append(path)
                numbers.append(i)
                fields.append(row)
                if len(paths) >= RECORDS_AT_ONCE:
                    yield table()
                    paths, numbers, fields = [], [], []
        if paths:
            yield table()


def csv_records(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per CSV record of each whole file: ``path, record_no, fields``."""
    return (files.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
            .mapInPandas(_records, RECORD_SCHEMA))


# Records that one task looks through when a long file is repaired.
RECORDS_PER_CHUNK = 1_000_000


def _running_max(records: DataFrame, value: Column, name: str, chunked: bool) -> DataFrame:
    """``records`` with the greatest ``value`` of each file so far, the record itself included.

    With ``chunked``, a file's records are looked through in chunks at once, and
    one row per chunk tells the later ones what came before.
    """
    if not chunked:
        so_far = Window.partitionBy("path").orderBy("record_no")
        return records.withColumn(name, F.max(value).over(so_far))
    chunk = F.floor(F.col("record_no") / RECORDS_PER_CHUNK)
    parts = records.withColumn("_value", value).withColumn("_chunk", chunk)
    earlier = Window.partitionBy("path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = (parts.groupBy("path", "_chunk").agg(F.max("_value").alias("_top"))
              .select("path", "_chunk", F.max("_top").over(earlier).alias("_before")))
    so_far = F.max("_value").over(Window.partitionBy("path", "_chunk").orderBy("record_no"))
    return (parts.withColumn("_so_far", so_far).join(before, ["path", "_chunk"])
            .withColumn(name, F.greatest("_so_far", "_before")).drop("_value", "_chunk", "_so_far", "_before"))


def repair_records(records: DataFrame, expected_width: int | None = None, chunked: bool = False) -> DataFrame:
    """Fold records broken across lines back into the record they belong to.

    In record order per file, a record is a *head* when it has at least as
    many fields as the latest head (by default; with ``expected_width``, when
    it has at least that many).  Record 0 is always a head.  A head gives
    ``name`` (field 1) and the first piece of ``favorite_animal`` (field 2,
    empty if absent); any other record appends its field 1 to the latest head.
    Pieces are stripped of characters up to U+0020 and the non-empty ones are
    tab-joined.  Returns ``path, record_no, name, favorite_animal`` per head.
    ``chunked`` spreads the records of each file over several tasks.
    """
    width = F.size("fields")
    if expected_width is None:
        sized = _running_max(records, width, "_width", chunked)
        head = width >= F.col("_width")
    else:
        sized, head = records, width >= F.lit(expected_width)
    marked = sized.withColumn("_head", head | (F.col("record_no") == 0))
    marked = _running_max(marked, F.when(F.col("_head"), F.col("record_no")), "_owner", chunked)
    piece = strip_control(F.when(F.col("_head"), F.get(F.col("fields"), 1)).otherwise(F.col("fields")[0]))
    pieces = marked.select("path", F.col("_owner").alias("head_no"), "record_no", "_head",
                           F.when(F.col("_head"), strip_control(F.col("fields")[0])).alias("name"),
                           F.coalesce(piece, F.lit("")).alias("piece"))
    ordered = F.array_sort(F.collect_list(F.when(F.col("piece") != "", F.struct("record_no", "piece"))))
    return (pieces.groupBy("path", "head_no")
            .agg(F.max("name").alias("name"), ordered.alias("_p"))
            .select("path", F.col("head_no").alias("record_no"), "name",
                    F.array_join(F.transform("_p", lambda x: x["piece"]), "\t").alias("favorite_animal")))


def _split_line(lines: pd.Series) -> pd.Series:
    return lines.map(lambda s: parse_csv_text(s)[0] if s else [""])


def csv_line_records(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """Each non-empty line parsed alone as one CSV record: ``path, line_no, fields``.

    Lines are cut at LF, CRLF or CR with quotes ignored, numbered from 0 and
    counting every line; quotes are honoured only within a line.
    """
    lines = files.select(F.col(path_col).alias("path"),
                         F.posexplode(F.split(F.col(content_col), "\r\n|\r|\n", -1)).alias("line_no", "line"))
    split = F.pandas_udf(_split_line, "array<string>")
    return (lines.filter(F.col("line") != "")
            .select("path", F.col("line_no").cast("int").alias("line_no"), split(F.col("line")).alias("fields")))
