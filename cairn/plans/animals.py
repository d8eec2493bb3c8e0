"""Favourite-animal CSV jobs: repair broken records, per-person lists and animal counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.aggregates import concat_by_key, concat_distinct_tokens_by_key
from cairn.session import listing_settings, materialize, scratch_path, session_settings
from cairn.sinks.files import write_quoted_csv
from cairn.sources.csv_blocks import block_records, read_blocks
from cairn.sources.csv_files import csv_line_records, csv_records, repair_records
from cairn.sources.tables import read_table


def repaired(files: DataFrame) -> DataFrame:
    """Repaired ``path, record_no, name, favorite_animal`` rows of whole CSV files."""
    return repair_records(csv_records(files))


def repair_long_files(spark: SparkSession, path: str, block_bytes: int | None = None) -> DataFrame:
    """Like :func:`repaired` for the CSV files at ``path``, of any length: each is read, parsed and repaired by many tasks.

    A task reads ``block_bytes`` at a time (default: the session's split size),
    be it part of a long file or many short files together.
    """
    settings = {"spark.sql.files.maxPartitionBytes": block_bytes, "spark.sql.files.openCostInBytes": 0} if block_bytes else {}
    with session_settings(spark, settings | listing_settings(spark)):
        blocks = materialize(read_blocks(spark, path), "blocks")
    return repair_records(materialize(block_records(blocks), "records"), chunked=True)


def repair_and_write(files: DataFrame, output_dir: str) -> DataFrame:
    """Repair the files, write headerless fully quoted CSV to ``output_dir``, return the rows."""
    rows = materialize(repaired(files), "repaired-animals")
    write_quoted_csv(rows.select("name", "favorite_animal"), output_dir)
    return rows


def csv_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "animal_files")
    return repair_and_write(files, scratch_path(spark, "animals-csv"))


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-empty line as one CSV record, with no repair."""
    return csv_line_records(read_table(spark, data_dir, "animal_files"))


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repaired(read_table(spark, data_dir, "animal_files"))


def concat_animals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: all favourite-animal values tab-joined in file and record order."""
    joined = concat_by_key(_rows(spark, data_dir), "name", "favorite_animal", ["path", "record_no"], spread="path")
    return joined.withColumnRenamed("favorite_animal", "animals")


def concat_distinct_animals_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: each animal once, tab-joined in first-seen order."""
    joined = concat_distinct_tokens_by_key(_rows(spark, data_dir), "name", "favorite_animal", ["path", "record_no"])
    return joined.withColumnRenamed("favorite_animal", "animals")


def favorite_animal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per animal token: repaired records naming it and distinct people who chose it."""
    rows = _rows(spark, data_dir)
    tokens = F.array_distinct(F.filter(F.split("favorite_animal", "\t"), lambda t: t != ""))
    return (rows.select("name", F.explode(tokens).alias("animal"))
            .groupBy("animal").agg(F.count("*").alias("records"), F.count_distinct("name").alias("people")))
