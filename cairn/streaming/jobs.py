"""Streaming jobs.  Each runs until it has caught up with its input and can be
started again with the same output and checkpoint folders: it then resumes
where the previous run stopped, without loss or repetition.

Functions named ``*_stream_job`` take input paths and the output and
checkpoint folders; the ``(spark, data_dir)`` functions run them over the
tables of ``data_dir`` with fresh folders and return the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.activity import is_off_topic, with_subscription
from cairn.operators.joins import exact_lookup, parse_lookup_lines
from cairn.operators.text import tokens
from cairn.plans.activity import VISIT_COLUMNS
from cairn.plans.animals import repaired
from cairn.plans.contacts import totals_by_country
from cairn.session import materialize_at, remove_scratch, scratch_path, session_settings
from cairn.sources.json_lines import PEOPLE_STATUSES, classify_people
from cairn.sources.tables import table_path
from cairn.streaming.sinks import (append_table, batch_folder_writer, merge_stream, read_output, run_until_caught_up,
                                   sum_by)
from cairn.streaming.sources import (CONTACTS_SCHEMA, LINES_SCHEMA, VISITS_SCHEMA, read_parquet_stream,
                                     read_whole_file_stream)


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return base + "/output", base + "/checkpoint"


def _five_minutes(ts: str = "ts"):
    return F.window(F.col(ts), "5 minutes")


# -------------------------------------------------------------- visit ingest
def visit_ingest_stream_job(spark: SparkSession, visits_path: str, output_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each visit once to a parquet table, dropping redelivered visit ids.

    The seen visit ids are kept in the streaming state (no watermark: no
    visit is dropped for arriving late), so copies are dropped across
    micro-batches and restarts.
    """
    visits = read_parquet_stream(spark, visits_path, VISITS_SCHEMA, max_files_per_trigger)
    append_table(visits.dropDuplicates(["visit_id"]), output_dir, checkpoint_dir)
    return read_output(spark, output_dir, VISITS_SCHEMA).select(*VISIT_COLUMNS)


def visit_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "visit-ingest")
    return visit_ingest_stream_job(spark, table_path(data_dir, "visits"), out, ck)


# ------------------------------------------------------- off-topic by window
WINDOW_PAIRS_SCHEMA = "window_start timestamp, window_end timestamp, off_topic_pairs bigint"


def _visited_pairs(visits: DataFrame) -> DataFrame:
    """Distinct (window, user, topic) rows of a visit stream, combined map-side, with their number of deliveries."""
    pairs = visits.groupBy(_five_minutes().alias("w"), "user_id", "topic").agg(F.count("*").alias("deliveries"))
    return pairs.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id", "topic",
                        "deliveries")


def _off_topic_pairs(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Off-topic pairs per window; a window without any has a row with 0."""
    return (with_subscription(pairs, profiles, how="left").groupBy("window_start", "window_end")
            .agg(F.count_if(is_off_topic()).alias("off_topic_pairs")))


def off_topic_stream_job(spark: SparkSession, visits_path: str, profiles: DataFrame, output_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct off-topic pairs per five-minute window, updated as visits arrive.

    The state holds the window, user and topic of every visit so far and hands on
    only new ones, so redelivered copies never count twice.  These meet the
    static profiles and are counted per micro-batch; the counts add up.  No
    watermark: late visits always count.
    """
    visits = read_parquet_stream(spark, visits_path, VISITS_SCHEMA, max_files_per_trigger)
    pairs = (visits.select(_five_minutes().alias("w"), "user_id", "topic")
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id", "topic")
             .dropDuplicates())
    return merge_stream(pairs, output_dir, checkpoint_dir, WINDOW_PAIRS_SCHEMA,
                        lambda batch: _off_topic_pairs(batch, profiles), sum_by("window_start", "window_end"))


def off_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "off-topic-stream")
    profiles = spark.read.parquet(table_path(data_dir, "profiles"))
    return off_topic_stream_job(spark, table_path(data_dir, "visits"), profiles, out, ck)


def off_topic_watermarked_stream_job(spark: SparkSession, visits_path: str, profiles: DataFrame,
                                     output_dir: str, checkpoint_dir: str, lateness: str = "30 minutes",
                                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Off-topic pairs per five-minute window with state bounded by an event-time watermark.

    Visits older than ``lateness`` behind the latest event time seen are
    dropped; a window's row is appended once the watermark passes its end, and
    its state is then removed, so memory stays proportional to the open
    windows.  Windows still open when the input ends are emitted by a later run.
    """
    visits = read_parquet_stream(spark, visits_path, VISITS_SCHEMA, max_files_per_trigger)
    closed = _visited_pairs(visits.withWatermark("ts", lateness))
    write = batch_folder_writer(output_dir)
    # All rows of a window close together, so one batch holds them all.
    writer = closed.writeStream.outputMode("append").foreachBatch(
        lambda batch, i: write(_off_topic_pairs(batch, profiles), i))
    run_until_caught_up(spark, writer, checkpoint_dir)
    return read_output(spark, output_dir, WINDOW_PAIRS_SCHEMA)


def off_topic_stream_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "off-topic-watermarked")
    profiles = spark.read.parquet(table_path(data_dir, "profiles"))
    return off_topic_watermarked_stream_job(spark, table_path(data_dir, "visits"), profiles, out, ck)


# ------------------------------------------------------ first off-topic visit
def off_topic_first_seen_stream_job(spark: SparkSession, visits_path: str, profiles: DataFrame,
                                    output_dir: str, checkpoint_dir: str,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    """One row per off-topic pair with its earliest visit (smallest ts, then smallest visit id).

    Each micro-batch is reduced to the earliest visit per user and topic before
    it meets the static profiles; the earliest of these are the result, so the
    stream needs no state.
    """
    visits = read_parquet_stream(spark, visits_path, VISITS_SCHEMA, max_files_per_trigger)

    def earliest(rows: DataFrame) -> DataFrame:
        first = F.min(F.struct("first_ts", "first_visit_id")).alias("f")
        return rows.groupBy("user_id", "topic").agg(first).select("user_id", "topic", "f.*")

    def partial(batch: DataFrame) -> DataFrame:
        visited = batch.filter(F.col("user_id").isNotNull() & F.col("topic").isNotNull()).select(
            "user_id", "topic", F.col("ts").alias("first_ts"), F.col("visit_id").alias("first_visit_id"))
        return (with_subscription(earliest(visited), profiles, how="inner").filter(is_off_topic())
                .select("user_id", "topic", "first_ts", "first_visit_id"))

    return merge_stream(visits, output_dir, checkpoint_dir,
                        "user_id string, topic string, first_ts timestamp, first_visit_id bigint", partial, earliest)


def off_topic_first_seen_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "off-topic-first-seen")
    profiles = spark.read.parquet(table_path(data_dir, "profiles"))
    return off_topic_first_seen_stream_job(spark, table_path(data_dir, "visits"), profiles, out, ck)


# ---------------------------------------------------- visits per topic window
def visits_per_topic_stream_job(spark: SparkSession, visits_path: str, output_dir: str, checkpoint_dir: str,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct visits and visitors per (five-minute window, topic).

    Every visit is looked at twice: as a visit and as a sign of its user.  The
    state hands on each visit id and each user of a window and topic once, so a
    micro-batch only counts what is new and the counts add up.
    """
    visits = read_parquet_stream(spark, visits_path, VISITS_SCHEMA, max_files_per_trigger).filter(F.col("topic").isNotNull())
    seen = F.array(F.struct("visit_id", F.lit(None).cast("string").alias("user_id")),
                   F.struct(F.lit(None).cast("bigint").alias("visit_id"), "user_id"))
    new = (visits.select(_five_minutes().alias("w"), "topic", F.inline(seen))
           .filter(F.col("visit_id").isNotNull() | F.col("user_id").isNotNull())
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic", "visit_id", "user_id")
           .dropDuplicates())
    keys = ["window_start", "window_end", "topic"]
    return merge_stream(
        new, output_dir, checkpoint_dir,
        "window_start timestamp, window_end timestamp, topic string, visits bigint, users bigint",
        lambda batch: batch.groupBy(*keys).agg(F.count("visit_id").alias("visits"), F.count("user_id").alias("users")),
        sum_by(*keys))


def visits_per_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "visits-per-topic")
    return visits_per_topic_stream_job(spark, table_path(data_dir, "visits"), out, ck)


# ------------------------------------------------------------------ words
def word_count_stream_job(spark: SparkSession, lines_path: str, output_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running single-space token counts of streamed text lines."""
    lines = read_parquet_stream(spark, lines_path, LINES_SCHEMA, max_files_per_trigger)
    return merge_stream(lines, output_dir, checkpoint_dir, "word string, count bigint",
                        lambda batch: tokens(batch, "line").groupBy("word").agg(F.count("*").alias("count")), sum_by("word"))


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "word-count-stream")
    return word_count_stream_job(spark, table_path(data_dir, "status_lines"), out, ck)


# ------------------------------------------------------------- contacts
def lookup_totals_stream_job(spark: SparkSession, contacts_path: str, lookup: DataFrame, output_dir: str,
                             checkpoint_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running contact totals per country, looked up against a static ``key, label`` table."""
    contacts = read_parquet_stream(spark, contacts_path, CONTACTS_SCHEMA, max_files_per_trigger)
    # Stored once: every micro-batch reads it, and Spark knows its size when it picks the join.
    table, table_dir = materialize_at(lookup, "lookup")
    totals = merge_stream(contacts.select("sign", "count"), output_dir, checkpoint_dir,
                          "country string, total bigint, contacts bigint",
                          lambda batch: totals_by_country(exact_lookup(batch, "sign", table, "country")), sum_by("country"))
    remove_scratch(spark, table_dir)
    return totals


def lookup_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "lookup-totals-stream")
    lookup = parse_lookup_lines(spark.read.parquet(table_path(data_dir, "callsign_lines")))
    return lookup_totals_stream_job(spark, table_path(data_dir, "contacts"), lookup, out, ck)


# ---------------------------------------------------------------- people
def json_audit_stream_job(spark: SparkSession, lines_path: str, output_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify streamed people lines; write usable records once and keep per-status line counts.

    Each micro-batch writes its records (JSON lines) and its status counts to
    folders named by batch id, replacing any earlier attempt of the same
    batch; the current counts are the sums over all batch folders.
    """
    lines = read_parquet_stream(spark, lines_path, LINES_SCHEMA, max_files_per_trigger)
    records_dir, counts_dir = output_dir + "/records", output_dir + "/counts"
    write_records = batch_folder_writer(
        records_dir, lambda df, path: df.write.mode("overwrite").option("ignoreNullFields", "true").json(path))
    write_counts = batch_folder_writer(counts_dir)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_people(batch).persist()
        write_records(classified.filter(F.col("status").isin("valid", "missing_required")), batch_id)
        write_counts(classified.groupBy("status").agg(F.count("*").alias("lines")), batch_id)
        classified.unpersist()

    run_until_caught_up(spark, lines.writeStream.foreachBatch(per_batch), checkpoint_dir)
    statuses = spark.createDataFrame([(s,) for s in PEOPLE_STATUSES], "status string")
    counts = read_output(spark, counts_dir, "status string, lines bigint").groupBy("status").agg(
        F.sum("lines").alias("lines"))
    return statuses.join(counts, "status", "left").select("status", F.coalesce("lines", F.lit(0)).alias("lines"))


def json_audit_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _folders(spark, "people-audit-stream")
    return json_audit_stream_job(spark, table_path(data_dir, "people_lines"), out, ck)


# ----------------------------------------------------------------- CSV files
# By default Spark counts every file as 4 MB more to read, which leaves a task a few short files and makes starting it
# cost more than parsing them.  As a task then gets more files, they reach Python in smaller batches.
SHORT_FILES = {"spark.sql.files.openCostInBytes": 256 << 10, "spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}


def csv_repair_stream_job(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Repair each CSV file landing in ``landing_dir`` once, appending its rows to ``output_dir``.

    The file source's checkpoint remembers which files were processed, and
    each micro-batch's rows go to a folder named by batch id (overwritten on
    replay), so every file's rows appear exactly once across restarts.
    """
    files = read_whole_file_stream(spark, landing_dir, max_files_per_trigger)
    write = batch_folder_writer(output_dir)
    with session_settings(spark, SHORT_FILES):
        run_until_caught_up(spark, files.writeStream.foreachBatch(lambda batch, i: write(repaired(batch), i)),
                            checkpoint_dir)
    return read_output(spark, output_dir, "path string, record_no int, name string, favorite_animal string")
