"""Status-message jobs: flatten nested JSON, author activity, hashtags and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.text import word_counts
from cairn.plans.words import _TOKENS_SQL
from cairn.session import scratch_path
from cairn.sources.json_lines import parse_statuses
from cairn.sources.tables import read_table


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed status messages (lines that are one JSON object)."""
    return parse_statuses(read_table(spark, data_dir, "status_lines"))


def scan_nested_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flattened status table and return it."""
    path = scratch_path(spark, "statuses")
    statuses(spark, data_dir).write.parquet(path)
    return spark.read.parquet(path)


def status_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: distinct statuses, distinct replies and latest message time."""
    s = statuses(spark, data_dir).filter(F.col("user_id").isNotNull())
    is_reply = F.col("in_reply_to_status_id").isNotNull() & (F.col("in_reply_to_status_id") != -1)
    return s.groupBy("user_id").agg(
        F.count_distinct("status_id").alias("statuses"),
        F.count_distinct(F.when(is_reply, F.col("status_id"))).alias("replies"),
        F.max("created_at").alias("last_created_at"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag: statuses carrying it and total uses."""
    tags = (statuses(spark, data_dir)
            .select("status_id", F.explode(F.array_compact("hashtags")).alias("hashtag")))
    return tags.groupBy("hashtag").agg(F.count_distinct("status_id").alias("statuses"),
                                       F.count("*").alias("uses"))


def status_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-space token frequencies of status texts (null texts skipped)."""
    return word_counts(statuses(spark, data_dir).select("text"), "text")


# Valid status lines in SQL: exactly one JSON object per line.
_STATUS_SQL = """
s AS (
  SELECT line_id, line::JSON AS j FROM status_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT'
)"""

STATUS_USER_ACTIVITY_SQL = f"""
WITH {_STATUS_SQL},
f AS (SELECT (j->>'$.user.id')::BIGINT AS user_id, (j->>'$.id')::BIGINT AS status_id,
             (j->>'$.inReplyToStatusId')::BIGINT AS reply_to,
             strptime((j->>'$.createdAt') || ' +0000', '%b %-d, %Y %-I:%M:%S %p %z') AS created_at FROM s)
SELECT user_id, count(DISTINCT status_id) AS statuses,
       count(DISTINCT CASE WHEN reply_to IS NOT NULL AND reply_to <> -1 THEN status_id END) AS replies,
       max(created_at) AS last_created_at
FROM f WHERE user_id IS NOT NULL GROUP BY user_id
"""

HASHTAG_COUNTS_SQL = f"""
WITH {_STATUS_SQL},
t AS (SELECT (j->>'$.id')::BIGINT AS status_id, unnest(from_json(j->'$.hashtagEntities', '["JSON"]')) ->> '$.text' AS hashtag FROM s)
SELECT hashtag, count(DISTINCT status_id) AS statuses, count(*) AS uses
FROM t WHERE hashtag IS NOT NULL GROUP BY hashtag
"""

STATUS_WORD_COUNT_SQL = f"""
WITH {_STATUS_SQL}
SELECT word, count(*) AS count
FROM (SELECT unnest({_TOKENS_SQL.format(c="(j->>'$.text')")}) AS word FROM s WHERE j->>'$.text' IS NOT NULL)
GROUP BY word
"""
