"""Streaming jobs: fed in several files and micro-batches, stopped and restarted,
their final tables must equal the batch jobs over the same rows."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cairn.operators.joins import parse_lookup_lines
from cairn.operators.text import tokens
from cairn.plans import activity, animals, contacts, words
from cairn.session import session_settings
from cairn.sources.json_lines import classify_people
from cairn.streaming import jobs
from cairn.streaming.sinks import merge_stream, read_merged_table, run_until_caught_up, sum_by
from cairn.streaming.sources import LINES_SCHEMA, micro_batch_bytes, read_parquet_stream, read_whole_file_stream
from oracle import canonical_rows, close, data_dir

SCALE = "sf0.001"


def split_table(src, folder, parts):
    """Write a table as ``parts`` files in stored order; return the list of file paths."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def staged(tmp_path, name, parts=4):
    """Input folder receiving the first files now and the rest later."""
    src = os.path.join(data_dir(SCALE), f"{name}.parquet")
    staging = split_table(src, str(tmp_path / "staging"), parts)
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def deliver(k):
        for p in staging[:k]:
            target = inbox / os.path.basename(p)
            if not target.exists():
                target.write_bytes(open(p, "rb").read())
    return str(inbox), deliver


def same(a, b):
    ra, rb = canonical_rows(tuple(r) for r in a.collect()), canonical_rows(tuple(r) for r in b.collect())
    assert len(ra) == len(rb)
    assert all(close(x, y) for x, y in zip(ra, rb))


def linked_tables(tmp_path, inbox):
    """A table folder whose status lines are the files delivered so far."""
    (tmp_path / "tables").mkdir()
    os.symlink(inbox, tmp_path / "tables" / "status_lines.parquet")
    return str(tmp_path / "tables")


def run_twice(tmp_path, name, job, *args):
    inbox, deliver = staged(tmp_path, name)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    deliver(2)
    job(inbox, *args, out, ck)
    deliver(4)
    return job(inbox, *args, out, ck)


def test_visit_ingest_restart(spark, tmp_path):
    got = run_twice(tmp_path, "visits", lambda i, o, c: jobs.visit_ingest_stream_job(spark, i, o, c, 1))
    same(got, activity.visits_dedup(spark, data_dir(SCALE)))


def test_off_topic_stream_restart(spark, tmp_path):
    profiles = spark.read.parquet(os.path.join(data_dir(SCALE), "profiles.parquet"))
    got = run_twice(tmp_path, "visits", lambda i, o, c: jobs.off_topic_stream_job(spark, i, profiles, o, c, 1))
    want = activity.off_topic_by_window(spark, data_dir(SCALE)).drop("off_topic_visits")
    same(got, want)


def test_first_seen_stream_restart(spark, tmp_path):
    profiles = spark.read.parquet(os.path.join(data_dir(SCALE), "profiles.parquet"))
    got = run_twice(tmp_path, "visits",
                    lambda i, o, c: jobs.off_topic_first_seen_stream_job(spark, i, profiles, o, c, 1))
    pairs = activity.off_topic_pairs(spark, data_dir(SCALE)).select("user_id", "topic", "first_ts")
    same(got.drop("first_visit_id"), pairs)


def test_visits_per_topic_restart(spark, tmp_path):
    got = run_twice(tmp_path, "visits", lambda i, o, c: jobs.visits_per_topic_stream_job(spark, i, o, c, 1))
    visits = spark.read.parquet(os.path.join(data_dir(SCALE), "visits.parquet"))
    w = F.window("ts", "5 minutes")
    want = (visits.filter(F.col("topic").isNotNull()).groupBy(w.alias("w"), "topic")
            .agg(F.count_distinct("visit_id").alias("visits"), F.count_distinct("user_id").alias("users"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "topic", "visits", "users"))
    same(got, want)


def test_word_count_stream_restart(spark, tmp_path):
    got = run_twice(tmp_path, "status_lines", lambda i, o, c: jobs.word_count_stream_job(spark, i, o, c, 1))
    same(got, words.word_count(spark, data_dir(SCALE)))


def test_lookup_totals_stream_restart(spark, tmp_path):
    lookup = parse_lookup_lines(spark.read.parquet(os.path.join(data_dir(SCALE), "callsign_lines.parquet")))
    got = run_twice(tmp_path, "contacts", lambda i, o, c: jobs.lookup_totals_stream_job(spark, i, lookup, o, c, 1))
    same(got, contacts.lookup_totals(spark, data_dir(SCALE)))


def test_json_audit_stream_restart(spark, tmp_path):
    got = run_twice(tmp_path, "people_lines", lambda i, o, c: jobs.json_audit_stream_job(spark, i, o, c, 1))
    lines = spark.read.parquet(os.path.join(data_dir(SCALE), "people_lines.parquet"))
    want = {r.status: r["count"] for r in classify_people(lines).groupBy("status").count().collect()}
    counts = {r.status: r.lines for r in got.collect()}
    assert counts == {s: want.get(s, 0) for s in ("valid", "missing_required", "blank", "malformed")}
    records = spark.read.json(str(tmp_path / "out" / "records"))
    assert records.count() == want.get("valid", 0) + want.get("missing_required", 0)
    assert records.select("line_id").distinct().count() == records.count()


def test_watermarked_stream_bounds_lateness(spark, tmp_path):
    profiles = spark.read.parquet(os.path.join(data_dir(SCALE), "profiles.parquet"))
    got = run_twice(tmp_path, "visits",
                    lambda i, o, c: jobs.off_topic_watermarked_stream_job(spark, i, profiles, o, c, "30 minutes", 1))
    exact = {r.window_start: r.off_topic_pairs
             for r in activity.off_topic_by_window(spark, data_dir(SCALE)).collect()}
    rows = got.collect()
    assert rows and all(r.window_start in exact and r.off_topic_pairs <= exact[r.window_start] for r in rows)
    assert len({r.window_start for r in rows}) == len(rows)


def test_csv_landing_stream(spark, tmp_path):
    files = pq.read_table(os.path.join(data_dir(SCALE), "animal_files.parquet")).to_pylist()
    landing = tmp_path / "landing"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    half = len(files) // 2
    for k, batch in enumerate((files[:half], files[half:])):
        for f in batch:
            target = landing / f["path"].lstrip("/")
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_text(f["content"], encoding="utf-8", newline="")
        got = jobs.csv_repair_stream_job(spark, str(landing), out, ck, max_files_per_trigger=3)
    strip = F.regexp_replace("path", "^file:(//)?" + str(landing), "")
    got = got.select(strip.alias("path"), "record_no", "name", "favorite_animal")
    table = spark.createDataFrame(pa.Table.from_pylist(files).to_pandas())
    same(got, animals.repaired(table))


def test_many_short_csv_files_share_few_tasks(spark, tmp_path, monkeypatch):
    """Made-up files of one line or none: a core's worth of them goes to one task, and none is lost."""
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(320):
        (landing / f"{i}.csv").write_text(f"ann {i},cat\n" if i % 40 else "")
    tasks = []

    def repaired(batch):
        tasks.append(batch.rdd.getNumPartitions())
        return animals.repaired(batch)

    monkeypatch.setattr(jobs, "repaired", repaired)
    got = jobs.csv_repair_stream_job(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert sorted(r.name for r in got.collect()) == sorted(f"ann {i}" for i in range(320) if i % 40)
    assert len(tasks) == 1 and tasks[0] <= spark.sparkContext.defaultParallelism + 1


def test_many_folders_are_listed_by_few_tasks(spark, tmp_path):
    """Files that lie in a folder each: the number of listing tasks follows the cores, not the folders."""
    cores = spark.sparkContext.defaultParallelism
    for i in range(4 * cores + 40):
        (tmp_path / f"file={i}").mkdir()
        (tmp_path / f"file={i}" / "part.csv").write_text("ann,cat\n")
    spark.sparkContext.setJobGroup("listing", "list folders")
    read_whole_file_stream(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setJobGroup("", "")
    assert stages and max(tracker.getStageInfo(stage).numTasks for stage in stages) <= 4 * cores


def test_snapshots_bound_what_readers_read(spark, tmp_path):
    """Later readers start at the newest complete snapshot; micro-batches and readers leave earlier files alone."""
    inbox, deliver = staged(tmp_path, "status_lines", parts=9)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    schema, add = "word string, count bigint", sum_by("word")

    def run():
        lines = read_parquet_stream(spark, inbox, LINES_SCHEMA, 1)
        return merge_stream(lines, out, ck, schema, lambda batch: tokens(batch, "line").groupBy("word").count(), add, 3)

    deliver(4)
    run()
    before = {str(p) for p in (tmp_path / "out").rglob("*.parquet")}
    # A snapshot whose writing was cut off doesn't count.
    (tmp_path / "out" / "snapshot-90-cut").mkdir()
    deliver(6)
    same(run(), words.word_count(spark, linked_tables(tmp_path, inbox)))
    assert before <= {str(p) for p in (tmp_path / "out").rglob("*.parquet")}
    read = read_merged_table(spark, out, schema, add).inputFiles()
    assert {os.path.relpath(f.removeprefix("file://"), out).split("/")[0][:8] for f in read} == {"snapshot", "after-3"}
    deliver(9)
    run()
    same(read_merged_table(spark, out, schema, add), words.word_count(spark, data_dir(SCALE)))
    assert len(list((tmp_path / "out").glob("snapshot-8-*"))) == 1


def test_backlog_read_in_bounded_micro_batches(spark, tmp_path):
    """Without a file count, a backlog larger than the byte budget spans several micro-batches, same result."""
    inbox, deliver = staged(tmp_path, "visits", parts=6)
    deliver(6)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    file_bytes = max(os.path.getsize(os.path.join(inbox, f)) for f in os.listdir(inbox))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        assert micro_batch_bytes(spark) < 2 * file_bytes
        got = jobs.visit_ingest_stream_job(spark, inbox, out, ck)
    batches = [f for f in os.listdir(os.path.join(ck, "commits")) if f.isdigit()]
    assert len(batches) >= 3
    same(got, activity.dedup_visits(spark.read.parquet(inbox)))


def test_stream_started_before_its_first_file(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    def folders(name):
        return str(tmp_path / name), str(tmp_path / (name + "-ck"))
    assert jobs.word_count_stream_job(spark, str(inbox), *folders("words")).count() == 0
    assert jobs.visits_per_topic_stream_job(spark, str(inbox), *folders("topics")).count() == 0
    counts = jobs.json_audit_stream_job(spark, str(inbox), *folders("people")).collect()
    assert {r.status: r.lines for r in counts} == {"valid": 0, "missing_required": 0, "blank": 0, "malformed": 0}


def test_hot_group_of_copies_ingested_once(spark, tmp_path):
    """Made-up visit log in which one visit is redelivered many times across files."""
    visits = spark.read.parquet(os.path.join(data_dir(SCALE), "visits.parquet"))
    hot = visits.limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(30000)))).drop("n").repartition(3)
    inbox = str(tmp_path / "inbox")
    visits.unionByName(hot).write.parquet(inbox)
    got = jobs.visit_ingest_stream_job(spark, inbox, str(tmp_path / "out"), str(tmp_path / "ck"))
    same(got, activity.dedup_visits(visits))


def test_state_is_written_without_counting_it(spark, tmp_path):
    """Made-up lines, "b" twice in a file and once more in the next: each is handed on once, and no total is kept."""
    inbox, states, new = tmp_path / "inbox", [], []
    inbox.mkdir()
    for i, lines in enumerate((["a", "b", "b"], ["b", None], ["c", None])):
        pq.write_table(pa.table({"line_id": pa.array(range(len(lines)), pa.int64()), "line": pa.array(lines, pa.string())}), inbox / f"{i}.parquet")

    def batch(rows, i):
        new.extend(r.line for r in rows.collect())
        states.extend(s for q in spark.streams.active if q.lastProgress for s in q.lastProgress["stateOperators"])

    stream = read_parquet_stream(spark, str(inbox), LINES_SCHEMA, 1).select("line").dropDuplicates()
    run_until_caught_up(spark, stream.writeStream.foreachBatch(batch), str(tmp_path / "ck"))
    assert sorted(new, key=str) == [None, "a", "b", "c"]
    assert states[-1]["numRowsUpdated"] > 0 and states[-1]["numRowsTotal"] == 0
