"""Dwell-time quantiles per day and topic, kept as small mergeable summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.plans.activity import dedup_visits
from cairn.session import scratch_path
from cairn.sources.tables import read_table

# Size of a quantile sketch.  Ranks are off by about 0.2 % of the values, in rare cases by twice that.
SKETCH_SIZE = 2000

SUMMARY_SCHEMA = "topic string, num bigint, sketch binary, day date"


def store_daily_summaries(visits: DataFrame, store_dir: str, sketch_size: int = SKETCH_SIZE) -> None:
    """Store one quantile sketch of dwell times per UTC arrival day and topic; days written before are replaced."""
    day = F.expr("date_from_unix_date(int(div(unix_seconds(received_at), 86400)))")
    distinct = dedup_visits(visits.select("visit_id", "topic", "received_at", "dwell_ms"))
    summaries = distinct.groupBy(day.alias("day"), "topic").agg(
        F.count("dwell_ms").alias("num"), F.kll_sketch_agg_bigint(F.col("dwell_ms").cast("bigint"), sketch_size).alias("sketch"))
    (summaries.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(store_dir))


def _quantile(sketch: str, num: str, q: float) -> Column:
    return F.when(F.col(num) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(q)).cast("int"))


def quantiles_to_date(summaries: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Median and 95th percentile of each stored day and topic, and of all days up to it, from the sketches alone."""
    so_far = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = summaries.withColumn("num_to_date", F.sum("num").over(so_far)).withColumn(
        "merged", F.kll_merge_agg_bigint("sketch", sketch_size).over(so_far))
    return merged.select(
        "day", "topic", "num", _quantile("sketch", "num", 0.5).alias("median"), _quantile("sketch", "num", 0.95).alias("p95"),
        "num_to_date", _quantile("merged", "num_to_date", 0.5).alias("median_to_date"),
        _quantile("merged", "num_to_date", 0.95).alias("p95_to_date"))


def daily_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell-time quantiles per day and topic and to date; later days need only the stored sketches of earlier ones."""
    store_dir = scratch_path(spark, "daily-dwell-times")
    store_daily_summaries(read_table(spark, data_dir, "visits"), store_dir)
    return quantiles_to_date(spark.read.schema(SUMMARY_SCHEMA).parquet(store_dir))
