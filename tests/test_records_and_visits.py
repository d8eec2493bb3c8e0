"""Wide-column cells, key/value lines, scores, sequence files and the off-topic rules on small built rows."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cairn.operators.activity import is_off_topic, off_topic_totals, visit_summary, with_subscription
from cairn.operators.affinity import affinity_features, held_out_auc
from cairn.operators.cells import cell_rows, latest_cells
from cairn.plans import activity, records
from cairn.plans.records import CELL_SCHEMA, SEQUENCE_FILE_STORE, stored_cells
from cairn.session import session_settings
from cairn.sources.hadoop import read_hadoop_input, read_sequence_file, write_sequence_file
from oracle import canonical_rows, data_dir

CELLS = "row_key binary, family string, qualifier string, version bigint, value binary"


def test_wide_column_rows(spark):
    # Made-up cells, including deliberately invalid UTF-8 bytes.
    cells = spark.createDataFrame([(b"r1", "user", "name", 1, b"old"), (b"r1", "user", "name", 2, b"new"),
                                   (b"r1", "user", "age", 5, b"30"), (b"r2", "misc", "x", 1, b"?"),
                                   (b"r\xff3", "user", "name", 1, b"\xe2\x28\xa1"), (b"r4", "user", "age", 1, b"")],
                                  CELLS)
    got = {r.key: (r.name, r.age) for r in cell_rows(cells, {"name": ("user", "name"), "age": ("user", "age")}).collect()}
    assert got == {"r1": ("new", "30"), "r2": (None, None), "r�3": ("�(�", None), "r4": (None, "")}
    latest = {(bytes(r.row_key), r.qualifier): (r.version, bytes(r.value), r.versions)
              for r in latest_cells(cells).collect()}
    assert latest[(b"r1", "name")] == (2, b"new", 2)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_wide_column_table_matches_python(spark, scale):
    folder = data_dir(scale)
    rows = pq.read_table(f"{folder}/user_cells.parquet").to_pylist()
    best = {}
    for r in rows:
        key = bytes(r["row_key"])
        best.setdefault(key, {})
        if r["family"] == "user" and r["qualifier"] in ("name", "age"):
            cur = best[key].get(r["qualifier"])
            if cur is None or r["version"] > cur[0]:
                best[key][r["qualifier"]] = (r["version"], bytes(r["value"]))

    def dec(b):
        return None if b is None else b[1].decode("utf-8", "replace")

    want = sorted((k.decode("utf-8", "replace"), dec(v.get("name")), dec(v.get("age"))) for k, v in best.items())
    got = sorted(tuple(r) for r in records.wide_column_user_rows(spark, folder).collect())
    assert got == want


def test_key_value_split(spark):
    lines = spark.createDataFrame([(1, "k\tv"), (2, "k\tv\tw"), (3, "no tab"), (4, ""), (5, "\t")],
                                  "line_id long, line string")
    got = {r.line_id: (r.key, r.value) for r in records.key_values(lines).collect()}
    assert got == {1: ("k", "v"), 2: ("k", "v\tw"), 3: ("no tab", ""), 4: ("", ""), 5: ("", "")}


def test_score_values(spark):
    # Made-up score values, one readable per kind of check.
    values = ['{"name": "a", "faceValue": 3}', '{"name": "a", "faceValue": 4} x', '{"name": 5, "faceValue": 1}',
              '{"name": "b", "faceValue": 1.5}', '{"name": "b"}', "", '{"name": "b", "faceValue": -2}',
              '{name: "c", "faceValue": 1}', '[{"name": "d", "faceValue": 1}]']
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = sorted(tuple(r) for r in records.scores(df).collect())
    assert got == [("a", 3), ("b", -2)]


def test_sequence_file_round_trip(spark, tmp_path):
    pairs = [("ann", 1), ("ann", 2), ("Zoë", -7), ("", 2147483647)]
    write_sequence_file(spark.createDataFrame(pairs, "key string, value int"), str(tmp_path / "seq"))
    got = sorted(tuple(r) for r in read_sequence_file(spark, str(tmp_path / "seq")).collect())
    assert got == sorted(pairs)


def profiles(spark):
    return spark.createDataFrame([("u1", ["A", "B"]), ("u2", ["C"]), ("u3", None), ("u4", ["A", None])],
                                 "user_id string, topics array<string>")


def test_off_topic_rules(spark):
    t0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    visits = spark.createDataFrame(
        [(1, "u1", "A"), (2, "u1", "C"), (3, "u1", "C"), (4, "u2", "A"), (5, "u9", "A"), (3, "u1", "C"),
         (6, None, "A"), (7, "u1", None), (8, "u3", "A"), (9, "u4", "B"), (10, "u1", "a")],
        "visit_id long, user_id string, topic string").withColumn("ts", F.lit(t0))
    flagged = with_subscription(visits, profiles(spark))
    flags = {r.visit_id: r.subscribed for r in flagged.collect()}
    assert flags == {1: True, 2: False, 3: False, 4: False, 5: None, 6: None, 7: None, 8: False, 9: False,
                     10: False}
    row = off_topic_totals(with_subscription(visit_summary(visits), profiles(spark))).first()
    assert (row.off_topic_pairs, row.off_topic_visits) == (5, 6)
    assert flagged.filter(is_off_topic()).select("visit_id").distinct().count() == 6


def test_windows_keep_zero_rows(spark):
    def at(h, m, s):
        return dt.datetime(2026, 3, 2, h, m, s, tzinfo=dt.timezone.utc)
    visits = spark.createDataFrame([(1, "u1", "C", at(0, 4, 59)), (2, "u1", "C", at(0, 5, 0)),
                                    (3, "u1", "A", at(0, 10, 0))],
                                   "visit_id long, user_id string, topic string, ts timestamp")
    got = sorted((r.window_start.minute, r.off_topic_pairs, r.off_topic_visits)
                 for r in activity.off_topic_by_window_length(visits, profiles(spark), "5 minutes").collect())
    assert got == [(0, 1, 1), (5, 1, 1), (10, 0, 0)]


def test_arrival_batches_resume(spark, tmp_path):
    folder = data_dir("sf0.001")
    visits = spark.read.parquet(f"{folder}/visits.parquet")
    profiles = spark.read.parquet(f"{folder}/profiles.parquet")
    out = str(tmp_path / "batches")
    middle = visits.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    first = activity.run_arrival_batches(visits, profiles, out, until=middle).count()
    assert first > 0
    again = activity.run_arrival_batches(visits, profiles, out, until=middle).count()
    assert again == first
    final = activity.run_arrival_batches(visits, profiles, out)
    full = activity.off_topic_by_window_length(visits, profiles, "5 minutes", time_col="received_at")
    got = sorted(tuple(r) for r in final.collect())
    assert got == sorted(tuple(r) for r in full.collect())
    assert len({r[0] for r in got}) == len(got)


def test_open_arrival_batch_is_completed_by_the_next_run(spark, tmp_path):
    # Made-up visits at 00:01, 00:03 and 00:07: two runs must report what one run does.
    profiles = spark.createDataFrame([("u", [])], "user_id string, topics array<string>")
    times = ["2026-03-02 00:01:00", "2026-03-02 00:03:00", "2026-03-02 00:07:00"]
    visits = spark.createDataFrame([(i, "u", f"t{i}", t) for i, t in enumerate(times)],
                                   "visit_id long, user_id string, topic string, at string")
    visits = visits.select("visit_id", "user_id", "topic", F.to_timestamp("at").alias("received_at"))
    once = activity.run_arrival_batches(visits, profiles, str(tmp_path / "once"))
    activity.run_arrival_batches(visits.filter("visit_id = 0"), profiles, str(tmp_path / "twice"))
    twice = activity.run_arrival_batches(visits, profiles, str(tmp_path / "twice"))
    rows = sorted(once.collect())
    assert [r.off_topic_pairs for r in rows] == [2, 1] and sorted(twice.collect()) == rows


def test_affinity_model_held_out_accuracy(spark):
    folder = data_dir("sf0.01")
    features = affinity_features(spark.read.parquet(f"{folder}/visits.parquet"),
                                 spark.read.parquet(f"{folder}/profiles.parquet")).cache()
    assert held_out_auc(features) > 0.75
    scored = activity.topic_affinity_model(spark, folder)
    rows = scored.collect()
    assert rows and all(0.0 <= r.score <= 1.0 and r.visits > 0 for r in rows)
    off = {(r.user_id, r.topic) for r in activity.off_topic_pairs(spark, folder).collect()}
    assert {(r.user_id, r.topic) for r in rows} == off
    features.unpersist()


def test_hadoop_input_format_reader(spark, tmp_path):
    (tmp_path / "in.txt").write_text("first\n\nthird line\n")
    df = read_hadoop_input(spark, str(tmp_path / "in.txt"), "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
                           "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.Text",
                           "offset bigint, line string")
    assert sorted(tuple(r) for r in df.collect()) == [(0, "first"), (6, ""), (7, "third line")]


def test_cell_store_is_read_whole_in_any_splits(spark, tmp_path):
    """Made-up cells with odd bytes come back unchanged, however the store is split for reading."""
    odd = [b"", b"\x00", b"\xff\xfe", b"a\nb\r\n", "é😀".encode()]
    cells = [(odd[i % 5] + bytes([i % 7]), f" F{i % 3}", "q\u0301\"\\" if i % 2 else "", i - 50, odd[(i // 5) % 5]) for i in range(20_000)]
    table = spark.createDataFrame(cells, f"row_key binary, {CELL_SCHEMA}").repartition(2)
    path = str(tmp_path / "store")
    (table.select("row_key", F.to_json(F.array(F.struct("family", "qualifier", "version", "value")))).rdd
     .map(lambda r: (bytearray(r[0]), r[1])).saveAsNewAPIHadoopFile(
         path, "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat",
         SEQUENCE_FILE_STORE["key_class"], SEQUENCE_FILE_STORE["value_class"]))
    for split in (100_000, 128 << 20):
        store = SEQUENCE_FILE_STORE | {"conf": {"mapreduce.input.fileinputformat.split.maxsize": str(split)}}
        found = stored_cells(spark, path, store)
        assert canonical_rows(map(tuple, found.collect())) == canonical_rows(cells)
        assert found.rdd.getNumPartitions() >= (10 if split == 100_000 else 2)


def test_more_visits_are_cut_into_sessions_by_more_tasks(spark, tmp_path, monkeypatch):
    at = dt.datetime(2026, 3, 2, 10)
    visits = [(i, f"u{i % 50}", "sports", at + dt.timedelta(minutes=i)) for i in range(500)]
    twice = visits + visits[::7] + [(900, "u1", None, at), (901, "u1", None, at), (900, "u1", None, at)]
    spark.createDataFrame(twice, "visit_id bigint, user_id string, topic string, ts timestamp").write.parquet(f"{tmp_path}/visits.parquet")
    spark.createDataFrame([("u1", ["music"])], "user_id string, topics array<string>").write.parquet(f"{tmp_path}/profiles.parquet")
    monkeypatch.setattr(activity, "SESSION_TASK_BYTES", 200, raising=False)
    found = activity.visit_sessions(spark, str(tmp_path))
    assert sum(r.visits for r in found.collect()) == 502
    tasks = re.findall(r"REPARTITION_BY_NUM|hashpartitioning\(user_id#\d+, block#\d+L?, (\d+)\)", found._jdf.queryExecution().toString())
    assert max(int(n or 0) for n in tasks) > 8


def test_visits_move_twice_to_be_cut_into_sessions(spark):
    """Made-up visits: one shuffle cuts them within blocks, one joins them up by user, and the profiles move once."""
    def at(text):
        return dt.datetime.fromisoformat(f"2026-03-02 {text}")

    rows = [(1, "u", "a", at("05:50")), (2, "u", "b", at("06:10")), (2, "u", "b", at("06:10")), (3, "u", "a", at("06:40")),
            (4, "u", None, at("07:11")), (5, "u", "c", at("11:59")), (6, "u", "b", at("12:29")), (7, "u", "c", at("12:29")),
            (8, "timeless", "a", None), (9, "timeless", "a", at("10:00")), (10, "timeless", "b", at("11:00")), (11, None, "a", at("10:00"))]
    visits = spark.createDataFrame(rows, "visit_id bigint, user_id string, topic string, ts timestamp")
    profiles = spark.createDataFrame([("u", ["a", None])], "user_id string, topics array<string>")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        found = activity.sessions(visits, profiles, partitions=3)
        got = {(r.user_id, r.session_start, r.session_end, *r[3:]) for r in found.collect()}
        plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert got == {("u", at("05:50"), at("06:40"), 3, 2, 1), ("u", at("07:11"), at("07:11"), 1, 0, 0),
                   ("u", at("11:59"), at("12:29"), 3, 2, 3),
                   # A visit without a time belongs to no session.
                   ("timeless", at("10:00"), at("10:00"), 1, 1, 0), ("timeless", at("11:00"), at("11:00"), 1, 1, 0)}
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3
