"""JSON-lines readers: tolerant classification of people records and nested status messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.functions.json import is_blank_json, value, with_json_object

PEOPLE_STATUSES = ["valid", "missing_required", "blank", "malformed"]


def classify_people(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Give every line of a people JSON-lines file a status, name and pandas flag.

    ``blank``: empty, white space or the literal ``null``.  ``malformed``: not
    exactly one JSON object.  ``missing_required``: an object whose ``name`` is
    absent or null.  ``valid``: any other object; unknown fields are ignored.
    ``loves_pandas`` is true for JSON ``true`` or the string ``true`` in any
    case, otherwise false.  Nothing here can fail the job.
    """
    base = lines.select(F.col(id_col).alias("line_id"), F.col(line_col).alias("_line"))
    parsed = with_json_object(base, "_line", "_obj", "name string, lovesPandas string")
    name = F.col("_obj.name")
    flag = F.coalesce(F.lower("_obj.lovesPandas") == "true", F.lit(False))
    status = (F.when(is_blank_json(F.col("_line")), "blank")
              .when(F.col("_obj").isNull(), "malformed")
              .when(name.isNull(), "missing_required")
              .otherwise("valid"))
    return parsed.select("line_id", name.alias("name"), flag.alias("loves_pandas"), status.alias("status"))


STATUS_SCHEMA = ("line_id bigint, status_id bigint, created_at timestamp, text string, source string, "
                 "in_reply_to_status_id bigint, retweet_count bigint, is_favorited boolean, "
                 "hashtags array<string>, user_id bigint, user_name string, screen_name string, "
                 "location string, lang string, followers bigint, user_created_at timestamp")

# Status timestamps look like "Mar 4, 2026 4:56:59 PM": English, 12-hour clock, no zone (read as UTC).
STATUS_TIME_PATTERN = "MMM d, yyyy h:mm:ss a Z"


def status_time(text) -> F.Column:
    """Parse a status timestamp as UTC; unreadable text gives null."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(STATUS_TIME_PATTERN))


# The fields read from a status message; single values are cast leniently afterwards.
_STATUS_FIELDS = (
    "id variant, createdAt variant, text variant, source variant, inReplyToStatusId variant, retweetCount variant, "
    "isFavorited variant, hashtagEntities array<struct<text:string>>, user struct<id:variant, name:variant, "
    "screenName:variant, location:variant, lang:variant, followersCount:variant, createdAt:variant>")


def parse_statuses(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Flatten nested JSON status messages; lines that are not exactly one standard JSON object are dropped."""
    base = lines.select(F.col(id_col).alias("line_id"), F.col(line_col).alias("_line"))
    parsed = with_json_object(base, "_line", "o", _STATUS_FIELDS, unquoted_names=False).filter(F.col("o").isNotNull())
    return parsed.select(
        "line_id",
        value(F.col("o.id"), "bigint").alias("status_id"),
        status_time(value(F.col("o.createdAt"), "string")).alias("created_at"),
        value(F.col("o.text"), "string").alias("text"),
        value(F.col("o.source"), "string").alias("source"),
        value(F.col("o.inReplyToStatusId"), "bigint").alias("in_reply_to_status_id"),
        value(F.col("o.retweetCount"), "bigint").alias("retweet_count"),
        value(F.col("o.isFavorited"), "boolean").alias("is_favorited"),
        F.transform("o.hashtagEntities", lambda t: t["text"]).alias("hashtags"),
        value(F.col("o.user.id"), "bigint").alias("user_id"),
        value(F.col("o.user.name"), "string").alias("user_name"),
        value(F.col("o.user.screenName"), "string").alias("screen_name"),
        value(F.col("o.user.location"), "string").alias("location"),
        value(F.col("o.user.lang"), "string").alias("lang"),
        value(F.col("o.user.followersCount"), "bigint").alias("followers"),
        status_time(value(F.col("o.user.createdAt"), "string")).alias("user_created_at"),
    )
