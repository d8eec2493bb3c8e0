"""Sinks checked on the raw text they write."""

import glob
import json
import os

from pyspark.sql import functions as F

from cairn.sinks.files import key_value_line, write_json_lines, write_pair_lines, write_quoted_csv, write_text_lines


def raw(folder, pattern="part-*"):
    text = ""
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8", newline="") as fh:
            text += fh.read()
    return text


def test_pair_lines(spark, tmp_path):
    df = spark.createDataFrame([("", 3), ("a,b", 2), ("x", None)], "word string, count bigint").coalesce(1)
    write_pair_lines(df, "word", "count", str(tmp_path / "out"))
    assert sorted(raw(str(tmp_path / "out")).splitlines()) == ["(,3)", "(a,b,2)", "(x,null)"]


def test_quoted_csv(spark, tmp_path):
    df = spark.createDataFrame([("ann", "cat\tdog"), ("  bo ", 'say "hi"'), ("cy", "a\nb"), ("di", "")],
                               "name string, favorite_animal string").coalesce(1)
    write_quoted_csv(df, str(tmp_path / "csv"))
    text = raw(str(tmp_path / "csv"))
    assert '"ann","cat\tdog"\n' in text
    assert '"  bo ","say ""hi"""\n' in text
    assert '"cy","a\nb"\n' in text
    assert '"di",""\n' in text


def test_key_value_lines(spark, tmp_path):
    df = spark.createDataFrame([(1, '{"a":1}'), (2, None)], "k bigint, v string").coalesce(1)
    write_text_lines(df, key_value_line(F.col("k"), F.col("v")), str(tmp_path / "kv"))
    assert sorted(raw(str(tmp_path / "kv")).splitlines()) == ['1\t{"a":1}', "2\t"]


def test_json_lines_omit_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None, True), (2, "Zoë", False)], "line_id long, name string, flag boolean")
    write_json_lines(df.coalesce(1), str(tmp_path / "js"))
    rows = [json.loads(line) for line in raw(str(tmp_path / "js")).splitlines()]
    assert sorted(rows, key=lambda r: r["line_id"]) == [{"line_id": 1, "flag": True},
                                                        {"line_id": 2, "name": "Zoë", "flag": False}]
