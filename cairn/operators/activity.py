"""Operators for visit logs checked against subscription profiles.

A visit is *off-topic* when its user has a profile and the visited topic is not
one of the profile's topics.  Strings compare exactly; a null topics list is an
empty subscription; null list elements match nothing.  Visits of unknown users,
and visits with a null user or topic, are never off-topic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def subscription_sets(profiles: DataFrame, user_col: str = "user_id",
                      topics_col: str = "topics") -> DataFrame:
    """Profiles reduced to ``user_id, _topics`` with null lists and null elements removed."""
    topics = F.array_compact(F.coalesce(F.col(topics_col), F.array().cast("array<string>")))
    return profiles.select(F.col(user_col).alias("user_id"), topics.alias("_topics"))


def with_subscription(visits: DataFrame, profiles: DataFrame, how: str = "left") -> DataFrame:
    """Add ``subscribed``: true / false for users with a profile, null otherwise.

    The join is on ``user_id`` only, so each visit meets at most one profile
    (user ids are unique in the profile table).  With ``how='inner'`` rows of
    unknown or null users are dropped before the shuffle, which is what every
    report that only counts off-topic rows wants.  Skew on a very active user
    is split at run time by adaptive execution's skew-join handling, and a
    small profile table is turned into a broadcast join by the same machinery.
    """
    subs = subscription_sets(profiles)
    if how == "inner":
        visits = visits.filter(F.col("user_id").isNotNull() & F.col("topic").isNotNull())
    joined = visits.join(subs, "user_id", how)
    subscribed = (F.when(F.col("topic").isNull() | F.col("_topics").isNull(), F.lit(None))
                  .otherwise(F.array_contains(F.col("_topics"), F.col("topic"))))
    return joined.withColumn("subscribed", subscribed).drop("_topics")


def is_off_topic() -> Column:
    """Predicate for rows flagged by :func:`with_subscription` as off-topic (null counts as no)."""
    return F.coalesce(~F.col("subscribed"), F.lit(False))


def visit_summary(visits: DataFrame, *group_cols: Column | str, times: bool = False) -> DataFrame:
    """Distinct visits per ``(group..., user_id, topic)``; with ``times``, also first and last ``ts``.

    Summarising before the profile join is what keeps a very active user from
    becoming one huge join partition: their rows collapse to one row per
    topic (and window) first.  The distinct count shuffles on the visit id as
    well, which spreads even the busiest (user, topic) evenly.  Redelivered
    copies share a visit id and count once.
    """
    aggs = [F.count_distinct("visit_id").alias("visits")]
    if times:
        aggs += [F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    return visits.groupBy(*group_cols, "user_id", "topic").agg(*aggs)


def off_topic_totals(flagged_summary: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Off-topic pairs and visits per group from a flagged :func:`visit_summary`.

    Every group holding any summary row gets a result row (0 when nothing is
    off-topic); each summary row is one (user, topic) pair, and its visits are
    distinct from every other row's.
    """
    off = is_off_topic()
    return flagged_summary.groupBy(*group_cols).agg(
        F.count_if(off).alias("off_topic_pairs"),
        F.coalesce(F.sum(F.when(off, F.col("visits"))), F.lit(0)).cast("bigint").alias("off_topic_visits"))


def tumbling_window(ts: str, length: str) -> Column:
    """Tumbling event-time window aligned to 1970-01-01 00:00 UTC."""
    return F.window(F.col(ts), length)
