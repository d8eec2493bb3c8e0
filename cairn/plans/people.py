"""People JSON-lines jobs: audit every line, and keep the people who love pandas."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cairn.session import scratch_path
from cairn.sinks.files import write_json_lines
from cairn.sources.json_lines import classify_people
from cairn.sources.tables import read_table

AUDIT_SCHEMA = "line_id bigint, name string, loves_pandas boolean, status string"
FLAG_SCHEMA = "line_id bigint, name string, loves_pandas boolean"


def audit_people(lines: DataFrame, output_dir: str) -> dict:
    """Classify every line, write usable records as JSON lines and report the line counts.

    ``valid`` and ``missing_required`` records are written (the latter are
    still counted as invalid).  The counts come from an observation on the
    same pass that writes the records, so the input is read once and a
    retried task never double-counts.
    """
    classified = classify_people(lines)
    observation = Observation("people_audit")
    observed = classified.observe(
        observation,
        F.count("*").alias("lines"),
        F.count_if(F.col("status") != "valid").alias("invalid_lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("valid", "missing_required", "blank", "malformed")])
    usable = observed.filter(F.col("status").isin("valid", "missing_required"))
    write_json_lines(usable, output_dir)
    return dict(observation.get)


def json_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the people file; returns the written records (the counts go to a report folder)."""
    out = scratch_path(spark, "people-audit")
    report = audit_people(read_table(spark, data_dir, "people_lines"), out)
    spark.createDataFrame([report]).write.json(out + "-report")
    return spark.read.schema(AUDIT_SCHEMA).json(out)


def pandas_lovers(lines: DataFrame) -> DataFrame:
    """Readable people records (valid or missing a name) whose pandas flag is true."""
    return (classify_people(lines)
            .filter(F.col("status").isin("valid", "missing_required") & F.col("loves_pandas"))
            .select("line_id", "name", "loves_pandas"))


def json_flag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the people who love pandas as JSON lines and return them."""
    out = scratch_path(spark, "pandas-lovers")
    write_json_lines(pandas_lovers(read_table(spark, data_dir, "people_lines")), out)
    return spark.read.schema(FLAG_SCHEMA).json(out)


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every people line with its status, name and pandas flag (blank and malformed lines included)."""
    return classify_people(read_table(spark, data_dir, "people_lines"))


def invalid_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per status, with a flag for the statuses counted as invalid (all but ``valid``)."""
    counts = validate_records(spark, data_dir).groupBy("status").agg(F.count("*").alias("lines"))
    return counts.withColumn("invalid", F.col("status") != "valid")
