"""Which topic readers turn to next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.operators.activity import is_off_topic, with_subscription
from cairn.plans.activity import dedup_visits
from cairn.sources.tables import read_table


def moves(visits: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """``(user_id, from_topic, to_topic, moves)``: visits of a user that follow each other within ``pause_minutes``.

    A user's visits are cut into blocks of an hour, so that even a very active
    user is spread over many tasks.  Only the first visit of a block can follow
    one of another block: with a short pause, the last one of the hour before.
    """
    distinct = dedup_visits(visits.filter("user_id is not null and topic is not null").select("visit_id", "user_id", "topic", "ts"))
    blocked = distinct.withColumn("block", F.expr(f"div(unix_seconds(ts), {max(60, pause_minutes) * 60})"))
    order = Window.partitionBy("user_id", "block").orderBy("ts", "visit_id")
    visit = F.struct("ts", "visit_id", "topic")
    within = blocked.select("user_id", visit.alias("to"), F.lag(visit).over(order).alias("from"))
    ends = blocked.groupBy("user_id", "block").agg(F.min(visit).alias("first"), F.max(visit).alias("last"))
    across = ends.select("user_id", "block", F.col("first").alias("to")).join(
        ends.select("user_id", (F.col("block") + 1).alias("block"), F.col("last").alias("from")), ["user_id", "block"])
    near = F.col("to.ts") <= F.col("from.ts") + F.expr(f"interval {pause_minutes} minutes")
    return (within.unionByName(across.drop("block")).filter(near)
            .groupBy("user_id", F.col("from.topic").alias("from_topic"), F.col("to.topic").alias("to_topic"))
            .agg(F.count("*").alias("moves")))


def topic_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of topics: moves from one to the other, users making them, and moves that leave the user's subscriptions."""
    per_user = moves(read_table(spark, data_dir, "visits")).withColumnRenamed("to_topic", "topic")
    flagged = with_subscription(per_user, read_table(spark, data_dir, "profiles"), how="left")
    return flagged.groupBy("from_topic", F.col("topic").alias("to_topic")).agg(
        F.sum("moves").alias("moves"), F.count("*").alias("users"),
        F.sum(F.when(is_off_topic(), F.col("moves")).otherwise(0)).alias("off_topic_moves"))


TOPIC_MOVES_SQL = """
WITH d AS (SELECT DISTINCT visit_id, user_id, topic, ts FROM visits WHERE user_id IS NOT NULL AND topic IS NOT NULL),
m AS (SELECT user_id, lag(topic) OVER w AS from_topic, topic AS to_topic, ts, lag(ts) OVER w AS before
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY ts, visit_id))
SELECT from_topic, to_topic, count(*) AS moves, count(DISTINCT m.user_id) AS users,
       count(*) FILTER (p.user_id IS NOT NULL AND NOT list_contains(coalesce(p.topics, []::VARCHAR[]), to_topic)) AS off_topic_moves
FROM m LEFT JOIN profiles p ON m.user_id = p.user_id
WHERE ts <= before + INTERVAL 30 MINUTE GROUP BY from_topic, to_topic
"""
