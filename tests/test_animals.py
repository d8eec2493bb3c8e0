"""CSV repair and per-person animal lists, checked against a plain-Python version of the rules."""

import csv
import io
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from cairn.operators.aggregates import concat_by_key, concat_distinct_tokens_by_key
from cairn.plans import animals
from cairn.sources import csv_files
from cairn.sources.csv_files import csv_line_records, csv_records, repair_records
from oracle import data_dir

STRIP = re.compile(r"^[\x00-\x20]+|[\x00-\x20]+$")


def strip(s):
    return STRIP.sub("", s)


def brute_repair(files):
    out = {}
    for path, content in files:
        recs = [r if r else [""] for r in csv.reader(io.StringIO(content, newline=""))]
        width, head = -1, None
        for i, r in enumerate(recs):
            if i == 0 or len(r) >= width:
                width, head = len(r), i
                out[(path, i)] = [strip(r[0]), [strip(r[1])] if len(r) > 1 else []]
            else:
                out[(path, head)][1].append(strip(r[0]))
    return {k: (n, "\t".join(p for p in pieces if p)) for k, (n, pieces) in out.items()}


def table_files(scale):
    t = pq.read_table(f"{data_dir(scale)}/animal_files.parquet").to_pylist()
    return [(r["path"], r["content"]) for r in t]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_repair_matches_rules_on_table(spark, scale):
    files = table_files(scale)
    got = {(r.path, r.record_no): (r.name, r.favorite_animal)
           for r in animals.csv_repair(spark, data_dir(scale)).collect()}
    assert got == brute_repair(files)


def test_repair_small_cases(spark):
    # Made-up CSV files with records broken across lines.
    files = [("f1", "ann, cat\ndog\n\nbob,\nowl\n"),
             ("f2", "cy,elk,extra\ndi,fox\n"),
             ("f3", 'ed,"cat\nand dog"\r\nfay,"say ""hi"""\r\n'),
             ("f4", "solo\nzed,yak\n"),
             ("f5", "")]
    df = spark.createDataFrame(files, "path string, content string")
    rows = {(r.path, r.record_no): (r.name, r.favorite_animal)
            for r in repair_records(csv_records(df)).collect()}
    assert rows[("f1", 0)] == ("ann", "cat\tdog")
    assert rows[("f1", 3)] == ("bob", "owl")
    assert rows[("f2", 0)] == ("cy", "elk\tdi")
    assert rows[("f3", 0)] == ("ed", "cat\nand dog")
    assert rows[("f3", 1)] == ("fay", 'say "hi"')
    assert rows[("f4", 0)] == ("solo", "")
    assert rows[("f4", 1)] == ("zed", "yak")
    assert len(rows) == 7
    fixed = {(r.path, r.record_no): (r.name, r.favorite_animal)
             for r in repair_records(csv_records(df.filter("path = 'f2'")), expected_width=2).collect()}
    assert fixed == {("f2", 0): ("cy", "elk"), ("f2", 1): ("di", "fox")}


def test_scan_csv_lines(spark):
    df = spark.createDataFrame([("p", 'a,"b,c"\r\n\nx,"un closed\r"q""w",z\n')], "path string, content string")
    got = [(r.line_no, list(r.fields)) for r in csv_line_records(df).orderBy("line_no").collect()]
    assert got == [(0, ["a", "b,c"]), (2, ["x", "un closed"]), (3, ['q"w', "z"])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_concat_by_key_orders_by_file_and_record(spark, scale):
    rows = brute_repair(table_files(scale))
    by_name = {}
    for (path, no), (name, animal) in sorted(rows.items()):
        by_name.setdefault(name, []).append(animal)
    got = {r.name: r.animals for r in animals.concat_animals_by_name(spark, data_dir(scale)).collect()}
    assert got == {k: "\t".join(v) for k, v in by_name.items()}
    distinct = {}
    for name, values in by_name.items():
        seen = []
        for v in values:
            for tok in v.split("\t"):
                if tok and tok not in seen:
                    seen.append(tok)
        distinct[name] = "\t".join(seen)
    got = {r.name: r.animals for r in animals.concat_distinct_animals_by_name(spark, data_dir(scale)).collect()}
    assert got == distinct


def test_favorite_animal_counts(spark):
    scale = "sf0.01"
    rows = brute_repair(table_files(scale))
    recs, people = {}, {}
    for (path, no), (name, animal) in rows.items():
        for tok in set(t for t in animal.split("\t") if t):
            recs[tok] = recs.get(tok, 0) + 1
            people.setdefault(tok, set()).add(name)
    got = {r.animal: (r.records, r.people) for r in animals.favorite_animal_counts(spark, data_dir(scale)).collect()}
    assert got == {k: (recs[k], len(people[k])) for k in recs}


def test_concat_operators_keep_null_and_empty_keys(spark):
    df = spark.createDataFrame([(None, "f", 1, "cat\tcat"), ("", "f", 2, ""), ("a", "f", 3, "owl"), (None, "g", 0, "dog")],
                               "name string, path string, record_no int, favorite_animal string")
    plain = {r.name: r.favorite_animal for r in concat_by_key(df, "name", "favorite_animal", ["path", "record_no"],
                                                               spread="path").collect()}
    assert plain == {None: "cat\tcat\tdog", "": "", "a": "owl"}
    distinct = {r.name: r.favorite_animal
                for r in concat_distinct_tokens_by_key(df, "name", "favorite_animal", ["path", "record_no"]).collect()}
    assert distinct == {None: "cat\tdog", "": "", "a": "owl"}


def test_long_fields_and_unclosed_quotes_are_read_whole(spark):
    # Made-up files: one field of a million characters, and a quote that never closes.
    files = [("a", 'ann,"' + "x" * 1_000_000 + '"\nbob,cat\n'), ("b", 'ann,dog\nbob,"' + "y\n" * 100_000)]
    rows = {(r.path, r.name): r.favorite_animal
            for r in animals.repaired(spark.createDataFrame(files, "path string, content string")).collect()}
    assert len(rows[("a", "ann")]) == 1_000_000 and rows[("a", "bob")] == "cat"
    assert rows[("b", "ann")] == "dog" and len(rows[("b", "bob")]) == 199_999


def test_records_of_many_files_leave_a_task_in_groups():
    files = pd.DataFrame({"path": ["a", "b", "c"], "content": ["x,y\n" * 9000, None, "x,z\n" * 9000]})
    tables = list(csv_files._records(iter([files])))
    assert max(len(table) for table in tables) <= 10_000
    whole = pd.concat(tables)
    assert list(zip(whole["path"], whole["record_no"])) == [("a", i) for i in range(9000)] + [("c", i) for i in range(9000)]
