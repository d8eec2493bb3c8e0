"""Laws the reports must satisfy, and results that must not depend on how rows are split."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cairn.operators.aggregates import finish_mean_state, mean_state, merge_mean_states
from cairn.operators.text import word_counts
from cairn.plans import activity, links, statuses
from cairn.sources.json_lines import classify_people
from oracle import data_dir

SCALE = "sf0.01"


@settings(max_examples=15, deadline=None)
@given(values=st.lists(st.one_of(st.none(), st.integers(-2**31, 2**31 - 1)), max_size=30),
       cut=st.integers(0, 30), parts=st.integers(1, 5))
def test_mean_state_is_mergeable(spark, values, cut, parts):
    df = spark.createDataFrame([("k", v) for v in values], "k string, v int")
    direct = finish_mean_state(mean_state(df, ["k"], "v")).collect()
    rows = [("k", v) for v in values]
    a = spark.createDataFrame(rows[:cut], "k string, v int").repartition(parts)
    b = spark.createDataFrame(rows[cut:], "k string, v int")
    merged = finish_mean_state(merge_mean_states(mean_state(a, ["k"], "v").union(mean_state(b, ["k"], "v")), ["k"]))
    if values:
        d, m = direct[0], merged.collect()[0]
        assert (d.total, d.num) == (m.total, m.num)
        assert d.mean == m.mean or abs(d.mean - m.mean) <= 1e-9 * abs(d.mean)


def test_word_counts_ignore_partitioning(spark):
    lines = spark.read.parquet(f"{data_dir(SCALE)}/status_lines.parquet")
    one = {r.word: r["count"] for r in word_counts(lines.coalesce(1), "line").collect()}
    many = {r.word: r["count"] for r in word_counts(lines.repartition(13), "line").collect()}
    assert one == many


def test_status_counts_add_up(spark):
    lines = spark.read.parquet(f"{data_dir(SCALE)}/people_lines.parquet")
    counts = classify_people(lines).groupBy("status").count().collect()
    assert sum(r["count"] for r in counts) == lines.count()


def test_window_laws(spark):
    folder = data_dir(SCALE)
    total = activity.off_topic_visits(spark, folder).first()
    windows = activity.off_topic_by_window(spark, folder)
    assert windows.agg(F.sum("off_topic_visits")).first()[0] == total.off_topic_visits
    days = {r.window_start: r.off_topic_pairs for r in activity.off_topic_by_day(spark, folder).collect()}
    per_day = (windows.groupBy(F.date_trunc("day", "window_start").alias("d"))
               .agg(F.sum("off_topic_pairs").alias("s")).collect())
    assert all(days[r.d] <= r.s for r in per_day)
    pairs = activity.off_topic_pairs(spark, folder)
    assert pairs.count() == total.off_topic_pairs
    assert pairs.agg(F.sum("visits")).first()[0] == total.off_topic_visits
    by_topic = activity.off_topic_by_topic(spark, folder)
    assert by_topic.agg(F.sum("users")).first()[0] == total.off_topic_pairs


def test_link_laws(spark):
    folder = data_dir(SCALE)
    assert links.page_rank_keep_all(spark, folder).agg(F.min("rank")).first()[0] >= 0.15
    hosts = links.links_per_host(spark, folder)
    buckets = links.url_host_buckets(spark, folder)
    distinct_links = spark.read.parquet(f"{folder}/page_links.parquet").select("src_url", "dst_url").distinct()
    with_host = distinct_links.join(buckets.filter(F.col("host").isNotNull()), F.col("src_url") == F.col("url"))
    assert hosts.agg(F.sum("out_links")).first()[0] == with_host.count()


def test_hashtag_law(spark):
    rows = statuses.hashtag_counts(spark, data_dir(SCALE)).collect()
    assert rows and all(r.uses >= r.statuses for r in rows)


def test_approximate_counts_within_tolerance(spark):
    folder = data_dir(SCALE)
    visits = spark.read.parquet(f"{folder}/visits.parquet")
    exact = {r.topic: r.users for r in visits.filter(F.col("topic").isNotNull()).groupBy("topic")
             .agg(F.count_distinct("user_id").alias("users")).collect()}
    est = {r.topic: r.users_est for r in activity.approx_distinct_visitors_by_topic(spark, folder).collect()}
    assert set(est) == set(exact)
    for topic, n in exact.items():
        assert abs(est[topic] - n) <= (1 if n < 50 else 0.02 * n)
    pairs = {r.window_start: r.off_topic_pairs for r in activity.off_topic_by_window(spark, folder).collect()}
    approx = {r.window_start: r.off_topic_pairs_est
              for r in activity.approx_off_topic_pairs_by_window(spark, folder).collect()}
    assert set(approx) == set(pairs)
    for w, n in pairs.items():
        if n == 0:
            assert approx[w] == 0
        else:
            assert abs(approx[w] - n) <= (1 if n < 20 else 0.05 * n)
