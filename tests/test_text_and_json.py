"""Tokenising, frequent words, strict JSON classification and status parsing on small built rows."""

import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from cairn.operators.text import frequent_words, tokens, word_counts
from cairn.plans import people, words
from cairn.sources.json_lines import classify_people, parse_statuses
from cairn.sources.text import scan_text_lines, scan_whole_files
from oracle import data_dir


def py_tokens(line):
    if line == "":
        return [""]
    t = line.rstrip(" ")
    return [] if t == "" else t.split(" ")


def test_single_space_tokens(spark):
    lines = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("A a",), ("tab\there, too",), (None,)], "line string")
    got = {r.word: r["count"] for r in word_counts(lines, "line").collect()}
    assert got == {"": 3, "a": 2, "b": 1, "A": 1, "tab\there,": 1, "too": 1}
    got = {r.word: r["count"] for r in word_counts(lines, "line", drop_empty=True).collect()}
    assert got == {"a": 2, "b": 1, "A": 1, "tab\there,": 1, "too": 1}


def test_frequent_words_guarantees(spark):
    # Skewed made-up text: a few very common words and a long tail.
    rows = []
    for i in range(4000):
        rows.append(("the cat " + ("sat " if i % 3 == 0 else "") + f"w{i % 700} x{i}",))
    lines = spark.createDataFrame(rows, "line string").repartition(7)
    exact = Counter(t for (line,) in rows for t in py_tokens(line))
    n = sum(exact.values())
    got = {r.word: r.est_count for r in frequent_words(tokens(lines, "line"), 0.01, 0.005).collect()}
    for w, c in exact.items():
        if c >= 0.01 * n:
            assert w in got
        if c < 0.005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.005 * n


def test_approx_word_frequency_on_table(spark):
    lines = pq.read_table(f"{data_dir('sf0.01')}/status_lines.parquet").column("line").to_pylist()
    exact = Counter(t for line in lines for t in py_tokens(line))
    n = sum(exact.values())
    got = {r.word: r.est_count for r in words.approx_word_frequency(spark, data_dir("sf0.01")).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * n} <= set(got)
    assert all(exact[w] >= 0.0005 * n and abs(e - exact[w]) <= 0.0005 * n for w, e in got.items())


UNQUOTED = re.compile(r"([{,]\s*)([A-Za-z_$][A-Za-z0-9_$]*)(\s*:)")


def py_status(line):
    """Plain-Python statement of the people-line rules."""
    if line.strip() in ("", "null"):
        return "blank", None, False
    obj = None
    for text in (line, UNQUOTED.sub(r'\1"\2"\3', line)):
        try:
            obj = json.loads(text)
            break
        except ValueError:
            continue
    if not isinstance(obj, dict):
        return "malformed", None, False
    flag = obj.get("lovesPandas")
    loves = flag is True or (isinstance(flag, str) and flag.lower() == "true")
    name = obj.get("name")
    if name is None:
        return "missing_required", None, loves
    return "valid", name if isinstance(name, str) else json.dumps(name), loves


def test_people_small_cases(spark):
    # Made-up people lines covering each status.
    lines = ['{"name":"a","lovesPandas":true}', '{"name":"b"}', '{"lovesPandas":true}', "", "null",
             '{"name":', '{name: "c", lovesPandas: "TRUE"}', '{"name": d}', '[{"name": "e"}]',
             '{"name": "f"} tail', '  {"name": "g", "x": {"y": [1]}}  ', "\t"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: (r.status, r.name, r.loves_pandas) for r in classify_people(df).collect()}
    assert [got[i][0] for i in range(len(lines))] == [
        "valid", "valid", "missing_required", "blank", "blank", "malformed", "valid", "malformed",
        "malformed", "malformed", "valid", "blank"]
    assert got[0] == ("valid", "a", True) and got[6] == ("valid", "c", True) and got[1][2] is False


def test_people_lines_that_lenient_parsers_misread(spark):
    # Made-up lines: a name that looks like a field, a repeated field, and text that closes a bracket it never opened.
    lines = ['{name: "Smith, aka: Joe"}', '{"name":"a","name":"b"}', '{"name":"a"}] }', '{"name":"a"},{"name":"b"}',
             '{"name":"a","x":[{"y":1}]}', '{"name":"a"}}']
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = [(r.status, r.name) for r in classify_people(df).orderBy("line_id").collect()]
    assert got == [("valid", "Smith, aka: Joe"), ("valid", "b"), ("malformed", None), ("malformed", None),
                   ("valid", "a"), ("malformed", None)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_people_table_matches_python_rules(spark, scale):
    folder = data_dir(scale)
    rows = pq.read_table(f"{folder}/people_lines.parquet").to_pylist()
    lines = spark.read.parquet(f"{folder}/people_lines.parquet")
    got = {r.line_id: (r.status, r.name, r.loves_pandas) for r in classify_people(lines).collect()}
    want = {r["line_id"]: py_status(r["line"]) for r in rows}
    assert got == want
    audit = {r.line_id: (r.status, r.name, r.loves_pandas) for r in people.json_audit(spark, folder).collect()}
    assert audit == {k: v for k, v in want.items() if v[0] in ("valid", "missing_required")}
    flagged = {r.line_id for r in people.json_flag_filter(spark, folder).collect()}
    assert flagged == {k for k, v in audit.items() if v[2]}


def test_audit_counts_come_from_the_writing_pass(spark, tmp_path):
    df = spark.createDataFrame([(1, '{"name":"a"}'), (2, "oops"), (3, ""), (4, '{"x":1}')], "line_id long, line string")
    report = people.audit_people(df, str(tmp_path / "out"))
    assert report["lines"] == 4 and report["invalid_lines"] == 3
    written = spark.read.json(str(tmp_path / "out"))
    assert written.count() == 2 and "name" in written.columns


def test_status_parsing(spark):
    # A made-up status message, plus a cut-off copy and a blank line.
    line = json.dumps({"createdAt": "Mar 4, 2026 4:56:59 PM", "id": 7, "text": "hi <b>", "inReplyToStatusId": -1,
                       "hashtagEntities": [{"text": "A", "start": 0, "end": 1}, {"text": "b"}],
                       "user": {"id": 3, "name": "n", "createdAt": "bad date"}})
    df = spark.createDataFrame([(1, line), (2, line[:40]), (3, "")], "line_id long, line string")
    rows = parse_statuses(df).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.status_id == 7 and r.in_reply_to_status_id == -1 and r.hashtags == ["A", "b"]
    assert r.created_at.isoformat() == "2026-03-04T16:56:59" and r.user_created_at is None
    assert r.text == "hi <b>" and r.retweet_count is None and r.user_id == 3
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == "UTC"


def test_text_scans(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\n\ny\n")
    (tmp_path / "b.txt").write_text("q")
    assert sorted(r.value for r in scan_text_lines(spark, str(tmp_path)).collect()) == ["", "q", "x", "y"]
    files = {r.path.rsplit("/", 1)[1]: r.content for r in scan_whole_files(spark, str(tmp_path)).collect()}
    assert files == {"a.txt": "x\n\ny\n", "b.txt": "q"}


def test_validate_and_count_records(spark):
    folder = data_dir("odd")
    rows = pq.read_table(f"{folder}/people_lines.parquet").to_pylist()
    want = Counter(py_status(r["line"])[0] for r in rows)
    got = {r.status: (r.lines, r.invalid) for r in people.invalid_record_count(spark, folder).collect()}
    assert got == {s: (n, s != "valid") for s, n in want.items()}
    assert people.validate_records(spark, folder).count() == len(rows)
