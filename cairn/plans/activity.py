"""Visit-log reports: who reads topics they do not subscribe to, and topic totals.

Every function taking ``(spark, data_dir)`` reads the ``visits`` and
``profiles`` tables from ``data_dir`` and returns the report as a DataFrame.
The ``*_SQL`` constants state the same reports in plain SQL over tables named
``visits`` and ``profiles``; tests run them on DuckDB and compare.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.activity import (is_off_topic, off_topic_totals, tumbling_window, visit_summary,
                                      with_subscription)
from cairn.operators.affinity import affinity_features, score, train_affinity
from cairn.operators.aggregates import finish_mean_state, mean_state
from cairn.session import materialize, path_exists, scratch_path, scratch_root
from cairn.sources.tables import read_table, table_version

VISIT_COLUMNS = ["visit_id", "user_id", "topic", "url", "ts", "received_at", "dwell_ms"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "visits"), read_table(spark, data_dir, "profiles")


# Off-topic rows in SQL, shared by the oracles below.
_OFF_TOPIC_ROWS_SQL = """
off AS (
  SELECT v.visit_id, v.user_id, v.topic, v.ts
  FROM visits v JOIN profiles p ON v.user_id = p.user_id
  WHERE v.topic IS NOT NULL
    AND NOT list_contains(coalesce(p.topics, []::VARCHAR[]), v.topic)
)"""


# ------------------------------------------------------------------ whole log
def off_topic_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: distinct off-topic (user, topic) pairs and distinct off-topic visits."""
    visits, profiles = _inputs(spark, data_dir)
    flagged = with_subscription(visit_summary(visits), profiles, how="inner")
    return off_topic_totals(flagged)


OFF_TOPIC_VISITS_SQL = f"""
WITH {_OFF_TOPIC_ROWS_SQL}
SELECT (SELECT count(*) FROM (SELECT DISTINCT user_id, topic FROM off)) AS off_topic_pairs,
       (SELECT count(DISTINCT visit_id) FROM off) AS off_topic_visits
"""


def off_topic_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every off-topic (user, topic) pair with its distinct visits and first / last visit time."""
    visits, profiles = _inputs(spark, data_dir)
    flagged = with_subscription(visit_summary(visits, times=True), profiles, how="inner")
    return flagged.filter(is_off_topic()).select("user_id", "topic", "visits", "first_ts", "last_ts")


OFF_TOPIC_PAIRS_SQL = f"""
WITH {_OFF_TOPIC_ROWS_SQL}
SELECT user_id, topic, count(DISTINCT visit_id) AS visits, min(ts) AS first_ts, max(ts) AS last_ts
FROM off GROUP BY user_id, topic
"""


def off_topic_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user with an off-topic visit: off-topic topics, off-topic visits and all visits."""
    visits, profiles = _inputs(spark, data_dir)
    summary = visit_summary(visits.filter(F.col("user_id").isNotNull()))
    flagged = with_subscription(summary, profiles, how="left")
    off = is_off_topic()
    report = flagged.groupBy("user_id").agg(
        F.count_if(off).alias("off_topic_topics"),
        F.coalesce(F.sum(F.when(off, F.col("visits"))), F.lit(0)).cast("bigint").alias("off_topic_visits"),
        F.sum("visits").alias("visits"))
    return report.filter(F.col("off_topic_visits") > 0)


OFF_TOPIC_BY_USER_SQL = f"""
WITH {_OFF_TOPIC_ROWS_SQL},
per_user AS (
  SELECT user_id, count(DISTINCT topic) AS off_topic_topics, count(DISTINCT visit_id) AS off_topic_visits
  FROM off GROUP BY user_id
)
SELECT u.user_id, u.off_topic_topics, u.off_topic_visits,
       (SELECT count(DISTINCT visit_id) FROM visits v WHERE v.user_id = u.user_id) AS visits
FROM per_user u
"""


def off_topic_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic string: users who visited it without subscribing, and such visits."""
    visits, profiles = _inputs(spark, data_dir)
    flagged = with_subscription(visit_summary(visits), profiles, how="inner")
    return (flagged.filter(is_off_topic()).groupBy("topic")
            .agg(F.count("*").alias("users"), F.sum("visits").alias("visits")))


OFF_TOPIC_BY_TOPIC_SQL = f"""
WITH {_OFF_TOPIC_ROWS_SQL}
SELECT topic, count(DISTINCT user_id) AS users, count(DISTINCT visit_id) AS visits
FROM off GROUP BY topic
"""


# -------------------------------------------------------------- time windows
def off_topic_by_window_length(visits: DataFrame, profiles: DataFrame, length: str,
                               time_col: str = "ts") -> DataFrame:
    """Off-topic pairs and visits per tumbling window of ``length`` on ``time_col``.

    Visits are first summarised per (window, user, topic); every summary row
    takes part in the (left) profile join, so every window holding any visit
    has a row, with zeros where nothing is off-topic.
    """
    summary = visit_summary(visits, tumbling_window(time_col, length).alias("w"))
    flagged = with_subscription(summary, profiles, how="left")
    counts = off_topic_totals(flagged, "w")
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "off_topic_pairs", "off_topic_visits")


def off_topic_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-minute event-time window: off-topic pairs and visits."""
    visits, profiles = _inputs(spark, data_dir)
    return off_topic_by_window_length(visits, profiles, "5 minutes")


def off_topic_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: off-topic pairs and visits."""
    visits, profiles = _inputs(spark, data_dir)
    return off_topic_by_window_length(visits, profiles, "1 day")


def _window_sql(seconds: int, time_col: str = "ts", start: str = "window_start",
                end: str = "window_end") -> str:
    return f"""
WITH w AS (
  SELECT v.*, to_timestamp(floor(epoch_us(v.{time_col}) / {seconds * 1_000_000}) * {seconds}) AS ws,
         (p.user_id IS NOT NULL AND v.topic IS NOT NULL
          AND NOT list_contains(coalesce(p.topics, []::VARCHAR[]), v.topic)) AS is_off
  FROM visits v LEFT JOIN profiles p ON v.user_id = p.user_id
)
SELECT ws AS {start}, ws + INTERVAL {seconds} SECOND AS {end},
       count(DISTINCT CASE WHEN is_off THEN user_id || chr(1) || topic END) AS off_topic_pairs,
       count(DISTINCT CASE WHEN is_off THEN visit_id END) AS off_topic_visits
FROM w GROUP BY ws
"""


OFF_TOPIC_BY_WINDOW_SQL = _window_sql(300)
OFF_TOPIC_BY_DAY_SQL = _window_sql(86400)
OFF_TOPIC_BY_ARRIVAL_BATCH_SQL = _window_sql(300, "received_at", "batch_start", "batch_end")
OFF_TOPIC_STREAM_SQL = f"SELECT window_start, window_end, off_topic_pairs FROM ({OFF_TOPIC_BY_WINDOW_SQL})"

OFF_TOPIC_FIRST_SEEN_SQL = f"""
WITH {_OFF_TOPIC_ROWS_SQL}
SELECT user_id, topic, min(ts) AS first_ts, arg_min(visit_id, (ts, visit_id)) AS first_visit_id
FROM off GROUP BY user_id, topic
"""

VISITS_PER_TOPIC_WINDOW_SQL = """
WITH d AS (SELECT DISTINCT visit_id, user_id, topic, ts FROM visits WHERE topic IS NOT NULL),
w AS (SELECT *, to_timestamp(floor(epoch_us(ts) / 300000000) * 300) AS ws FROM d)
SELECT ws AS window_start, ws + INTERVAL 300 SECOND AS window_end, topic,
       count(*) AS visits, count(DISTINCT user_id) AS users
FROM w GROUP BY ws, topic
"""


# ------------------------------------------------------------ arrival batches
ARRIVAL_BATCH_COLUMNS = ["batch_start", "batch_end", "off_topic_pairs", "off_topic_visits"]


def run_arrival_batches(visits: DataFrame, profiles: DataFrame, output_dir: str,
                        length: str = "5 minutes", until=None) -> DataFrame:
    """Write one result row per arrival batch to the table at ``output_dir`` and return the table.

    Batches are tumbling intervals of ``received_at``; each is judged on its
    own rows only.  The newest batch of a run may still be filling up, so the
    next run starts with it again and replaces its row.  ``until`` (a timestamp)
    limits the run to batches that have closed by then.

    The table has one folder per day, replaced as a whole.  How far a run got
    is noted beside the table once all its days are written: after a failure
    the next run starts where the last complete one ended.
    """
    spark = visits.sparkSession
    progress = output_dir.rstrip("/") + "-progress"
    pending = visits
    if path_exists(spark, progress):
        newest_day = spark.read.parquet(progress).agg(F.max("newest_day")).first()[0]
        pending = pending.filter(F.col("received_at") >= F.timestamp_seconds(F.lit(newest_day * 86_400)))
    if until is not None:
        pending = pending.filter(F.col("received_at") < F.lit(until))
    report = off_topic_by_window_length(pending, profiles, length, time_col="received_at")
    report = report.select(F.col("window_start").alias("batch_start"), F.col("window_end").alias("batch_end"),
                           "off_topic_pairs", "off_topic_visits",
                           F.expr("div(unix_seconds(window_start), 86400)").alias("day"))
    if until is not None:
        report = report.filter(F.col("batch_end") <= F.lit(until))
    newest = Observation()
    (report.observe(newest, F.max("day").alias("day")).repartition("day").sortWithinPartitions("batch_start")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(output_dir))
    if newest.get["day"] is not None:
        spark.range(1).select(F.lit(newest.get["day"]).cast("bigint").alias("newest_day")).write.mode("append").parquet(progress)
    stored = spark.read.schema("batch_start timestamp, batch_end timestamp, off_topic_pairs bigint, off_topic_visits bigint")
    return stored.parquet(output_dir).select(*ARRIVAL_BATCH_COLUMNS)


def off_topic_by_arrival_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute arrival batches (by ``received_at``) with their off-topic pairs and visits."""
    visits, profiles = _inputs(spark, data_dir)
    return run_arrival_batches(visits, profiles, scratch_path(spark, "arrival-batches"))


# ----------------------------------------------------------- visit log tables
def dedup_visits(visits: DataFrame) -> DataFrame:
    """One row per visit id; redelivered copies are equal in every column."""
    return visits.distinct()


def visits_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visit log without redelivered copies as a table and return it."""
    visits = read_table(spark, data_dir, "visits")
    path = scratch_path(spark, "visits-dedup")
    dedup_visits(visits).write.parquet(path)
    return spark.read.parquet(path).select(*VISIT_COLUMNS)


VISITS_DEDUP_SQL = "SELECT DISTINCT visit_id, user_id, topic, url, ts, received_at, dwell_ms FROM visits"


def visit_subscription_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct visit with ``subscribed``: true, false, or null for unknown users / null keys."""
    visits, profiles = _inputs(spark, data_dir)
    distinct = dedup_visits(visits.select("visit_id", "user_id", "topic", "ts"))
    return with_subscription(distinct, profiles, how="left").select(
        "visit_id", "user_id", "topic", "ts", "subscribed")


VISIT_SUBSCRIPTION_FLAGS_SQL = """
SELECT DISTINCT v.visit_id, v.user_id, v.topic, v.ts,
       CASE WHEN v.topic IS NULL OR p.user_id IS NULL THEN NULL
            ELSE list_contains(coalesce(p.topics, []::VARCHAR[]), v.topic) END AS subscribed
FROM visits v LEFT JOIN profiles p ON v.user_id = p.user_id
"""


def topic_visit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic (null topic as one group): distinct visits, distinct users, total dwell time."""
    visits = read_table(spark, data_dir, "visits")
    distinct = dedup_visits(visits.select("visit_id", "user_id", "topic", "dwell_ms"))
    return distinct.groupBy("topic").agg(
        F.count("*").alias("visits"),
        F.count_distinct("user_id").alias("users"),
        F.sum(F.col("dwell_ms").cast("bigint")).alias("total_dwell_ms"))


TOPIC_VISIT_TOTALS_SQL = """
WITH d AS (SELECT DISTINCT visit_id, user_id, topic, dwell_ms FROM visits)
SELECT topic, count(*) AS visits, count(DISTINCT user_id) AS users,
       CAST(sum(dwell_ms) AS BIGINT) AS total_dwell_ms
FROM d GROUP BY topic
"""


def mean_state_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: mergeable (total, num) state of dwell time over distinct visits, and its mean."""
    visits = read_table(spark, data_dir, "visits")
    distinct = dedup_visits(visits.select("visit_id", "topic", "dwell_ms"))
    return finish_mean_state(mean_state(distinct, ["topic"], "dwell_ms"))


MEAN_STATE_BY_TOPIC_SQL = """
WITH d AS (SELECT DISTINCT visit_id, topic, dwell_ms FROM visits)
SELECT topic, CAST(coalesce(sum(dwell_ms), 0) AS BIGINT) AS total, count(dwell_ms) AS num,
       CASE WHEN count(dwell_ms) = 0 THEN NULL ELSE sum(dwell_ms)::DOUBLE / count(dwell_ms) END AS mean
FROM d GROUP BY topic
"""


def subscribers_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic string: how many profiles list it (each list read as a set)."""
    profiles = read_table(spark, data_dir, "profiles")
    topics = F.explode(F.array_distinct(F.array_compact(F.col("topics"))))
    return (profiles.select("user_id", topics.alias("topic"))
            .groupBy("topic").agg(F.count("*").alias("subscribers")))


SUBSCRIBERS_PER_TOPIC_SQL = """
WITH t AS (SELECT DISTINCT user_id, unnest(topics) AS topic FROM profiles)
SELECT topic, count(*) AS subscribers FROM t WHERE topic IS NOT NULL GROUP BY topic
"""


def approx_distinct_visitors_by_topic(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct visitors per non-null topic from mergeable HLL sketches.

    ``lg_k=16`` gives a relative standard error near 0.4 %, and small counts
    are kept exactly by the sketch's list mode.  Sketch size per topic is
    bounded regardless of the number of visits.
    """
    visits = read_table(spark, data_dir, "visits").select("user_id", "topic")
    return (visits.filter(F.col("topic").isNotNull()).groupBy("topic")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("users_est")))


def approx_off_topic_pairs_by_window(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated off-topic pairs per five-minute window from per-window HLL sketches.

    Tasks sketch the visits they read, so only sketches of fixed size are
    shuffled by window, not the pairs.
    """
    visits, profiles = _inputs(spark, data_dir)
    flagged = with_subscription(visits.select("user_id", "topic", "ts"), profiles, how="left")
    pair = F.when(is_off_topic(), F.xxhash64("user_id", "topic"))
    counts = flagged.groupBy(tumbling_window("ts", "5 minutes").alias("w")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("off_topic_pairs_est"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "off_topic_pairs_est")


def topic_affinity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each visited but unsubscribed topic of each profiled user by modelled subscription likelihood.

    The model is trained on all profiled users' current subscriptions; the
    result holds ``user_id, topic, visits, score`` for the unsubscribed pairs.
    """
    visits, profiles = _inputs(spark, data_dir)
    features = materialize(affinity_features(visits, profiles), "affinity-features")
    model = train_affinity(features)
    candidates = features.filter((F.col("label") == 0.0) & (F.col("visits") > 0))
    return score(model, candidates).select("user_id", "topic", "visits", "score")


# ------------------------------------------------------------- mean dwell time
def store_daily_states(visits: DataFrame, states_dir: str) -> None:
    """Store one mergeable dwell-time state per UTC arrival day and topic; days written before are replaced."""
    day = F.expr("date_from_unix_date(int(div(unix_seconds(received_at), 86400)))")
    distinct = dedup_visits(visits.select("visit_id", "topic", "received_at", "dwell_ms"))
    states = mean_state(distinct.withColumn("day", day), ["day", "topic"], "dwell_ms")
    (states.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(states_dir))


def running_means(states: DataFrame) -> DataFrame:
    """Merge stored daily states into each topic's state and mean up to every day."""
    so_far = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = states.select("day", "topic", "total", "num", F.sum("total").over(so_far).alias("total_to_date"),
                           F.sum("num").over(so_far).alias("num_to_date"))
    return merged.withColumn("mean_to_date", F.when(F.col("num_to_date") > 0, F.col("total_to_date") / F.col("num_to_date")))


def daily_mean_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily dwell-time states per topic, and the running means merged from them without reading visits again."""
    states_dir = scratch_path(spark, "daily-states")
    store_daily_states(read_table(spark, data_dir, "visits"), states_dir)
    return running_means(spark.read.schema("topic string, total bigint, num bigint, day date").parquet(states_dir))


DAILY_MEAN_STATES_SQL = """
WITH d AS (SELECT DISTINCT visit_id, topic, received_at, dwell_ms FROM visits),
s AS (SELECT CAST(received_at AS DATE) AS day, topic, CAST(coalesce(sum(dwell_ms), 0) AS BIGINT) AS total,
             count(dwell_ms) AS num FROM d GROUP BY 1, 2),
r AS (SELECT *, CAST(sum(total) OVER w AS BIGINT) AS total_to_date, CAST(sum(num) OVER w AS BIGINT) AS num_to_date
      FROM s WINDOW w AS (PARTITION BY topic ORDER BY day))
SELECT *, CASE WHEN num_to_date > 0 THEN total_to_date::DOUBLE / num_to_date END AS mean_to_date FROM r
"""


# ------------------------------------------------------ stored profile layout
PROFILE_BUCKETS = 64
# Bytes of stored profiles per bucket, beyond the buckets above.
BUCKET_BYTES = 64 << 20


def stored_profiles(spark: SparkSession, profiles: DataFrame, store_dir: str, buckets: int = PROFILE_BUCKETS) -> DataFrame:
    """The subscription profiles as a table bucketed by user, written on first use and only read afterwards.

    Joins on ``user_id`` leave a bucketed table where it is and move the other side only.
    """
    name = "profiles_" + hashlib.sha256(store_dir.encode()).hexdigest()[:16]
    if not path_exists(spark, store_dir + "/_SUCCESS"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        (profiles.select("user_id", "topics").repartition(buckets, "user_id").write.mode("overwrite")
         .bucketBy(buckets, "user_id").sortBy("user_id").option("path", store_dir).saveAsTable(name))
    elif not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} (user_id STRING, topics ARRAY<STRING>) USING parquet "
                  f"CLUSTERED BY (user_id) SORTED BY (user_id) INTO {buckets} BUCKETS LOCATION '{store_dir}'")
    return spark.table(name)


def off_topic_arrivals(visits: DataFrame, profiles: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Distinct visits of every off-topic pair per arrival batch."""
    summary = visit_summary(visits, tumbling_window("received_at", length).alias("w"))
    flagged = with_subscription(summary, profiles, how="inner").filter(is_off_topic())
    return flagged.select(F.col("w.start").alias("batch_start"), "user_id", "topic", "visits")


def stored_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Off-topic pairs per five-minute arrival batch, against profiles laid out by user once.

    The layout stays in the shared scratch folder.  Later runs find it there
    and lay out the profiles again only when their table has changed.
    """
    visits, profiles = _inputs(spark, data_dir)
    version, size = table_version(spark, data_dir, "profiles")
    store_dir = f"{scratch_root(spark)}/profile-store-{version}"
    return off_topic_arrivals(visits, stored_profiles(spark, profiles, store_dir, max(PROFILE_BUCKETS, -(-size // BUCKET_BYTES))))


STORED_PROFILE_REPORT_SQL = """
SELECT to_timestamp(floor(epoch_us(v.received_at) / 300000000) * 300) AS batch_start, v.user_id, v.topic,
       count(DISTINCT v.visit_id) AS visits
FROM visits v JOIN profiles p ON v.user_id = p.user_id
WHERE v.topic IS NOT NULL AND NOT list_contains(coalesce(p.topics, []::VARCHAR[]), v.topic)
GROUP BY ALL
"""


# ------------------------------------------------------------------- sessions
# Stored bytes of visits that one task cuts into sessions, about 300,000 rows.
SESSION_TASK_BYTES = 8 << 20


def sessions(visits: DataFrame, profiles: DataFrame, pause: str = "30 minutes", partitions: int | None = None) -> DataFrame:
    """Sessions per user, cut at pauses longer than ``pause``, with their visits, topics and off-topic visits.

    Visits are first cut into sessions within six-hour blocks, which spreads
    even a very active user over many tasks.  What is left of a user, a row per
    topic of each such part, then moves once, to be joined up where sessions go
    on across blocks and to meet the user's subscriptions.
    ``partitions`` says into how many tasks the visits go; by default Spark decides.
    """
    known = visits.filter("user_id is not null and ts is not null").select("visit_id", "user_id", "topic", "ts")
    gap = F.expr(f"interval {pause}")
    blocked = known.withColumn("block", F.expr("div(unix_seconds(ts), 21600)"))
    if partitions:
        blocked = blocked.repartition(partitions, "user_id", "block")
    # Redelivered copies stand next to each other in this order, so they need no table of all visits to be found.
    within = Window.partitionBy("user_id", "block").orderBy("ts", "visit_id", "topic")
    visit = F.struct("ts", "visit_id", "topic")
    begins = F.when(F.col("ts") > F.lag("ts").over(within) + gap, 1).otherwise(0)
    parts = (blocked.withColumn("copy", visit.eqNullSafe(F.lag(visit).over(within))).withColumn("begins", begins)
             .withColumn("part", F.sum("begins").over(within)).filter("not copy")
             .groupBy("user_id", "block", "part", "topic")
             .agg(F.min("ts").alias("start"), F.max("ts").alias("end"), F.count("*").alias("visits")))
    if partitions:
        parts = parts.repartition(partitions, "user_id")
    # A session goes on as long as some row so far, of any topic, ends within a pause of the next one's start.
    per_user = Window.partitionBy("user_id").orderBy("start")
    latest = F.max("end").over(per_user.rowsBetween(Window.unboundedPreceding, -1))
    joined = parts.withColumn("fresh", F.when(F.col("start") > latest + gap, 1).otherwise(0))
    numbered = joined.withColumn("session", F.sum("fresh").over(per_user))
    # The rows are still in the order of users that this join needs.
    flagged = with_subscription(numbered, profiles, how="left")
    return (flagged.groupBy("user_id", "session")
            .agg(F.min("start").alias("session_start"), F.max("end").alias("session_end"), F.sum("visits").alias("visits"),
                 F.count_distinct("topic").alias("topics"),
                 F.coalesce(F.sum(F.when(is_off_topic(), F.col("visits"))), F.lit(0)).alias("off_topic_visits"))
            .drop("session"))


def visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's sessions and how far they stray from the user's subscriptions."""
    tasks = max(spark.sparkContext.defaultParallelism, -(-table_version(spark, data_dir, "visits")[1] // SESSION_TASK_BYTES))
    return sessions(*_inputs(spark, data_dir), partitions=tasks)


VISIT_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT visit_id, user_id, topic, ts FROM visits WHERE user_id IS NOT NULL),
b AS (SELECT *, CASE WHEN ts > lag(ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, visit_id)),
s AS (SELECT *, sum(fresh) OVER (PARTITION BY user_id ORDER BY ts, visit_id ROWS UNBOUNDED PRECEDING) AS session FROM b)
SELECT s.user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS visits, count(DISTINCT topic) AS topics,
       count(*) FILTER (p.user_id IS NOT NULL AND topic IS NOT NULL
                        AND NOT list_contains(coalesce(p.topics, []::VARCHAR[]), topic)) AS off_topic_visits
FROM s LEFT JOIN profiles p ON s.user_id = p.user_id GROUP BY s.user_id, session
"""
