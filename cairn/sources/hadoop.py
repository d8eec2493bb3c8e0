"""Hadoop file formats and relational databases as DataFrames.

These readers go through Spark's Hadoop input-format and JDBC support, so the
data is read in parallel splits; only the key/value records cross into
Python for the sequence-file and generic input-format readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_WRITABLES = {"string": "org.apache.hadoop.io.Text", "int": "org.apache.hadoop.io.IntWritable",
              "bigint": "org.apache.hadoop.io.LongWritable"}


def write_sequence_file(df: DataFrame, path: str) -> None:
    """Write a two-column DataFrame as a sequence file (text keys, integer values)."""
    df.rdd.map(lambda r: (r[0], r[1])).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, key_type: str = "string",
                       value_type: str = "int") -> DataFrame:
    """Read ``(key, value)`` pairs of a sequence file with Writable key and value classes."""
    rdd = spark.sparkContext.sequenceFile(path, _WRITABLES[key_type], _WRITABLES[value_type])
    return spark.createDataFrame(rdd, f"key {key_type}, value {value_type}")


def read_hadoop_input(spark: SparkSession, path: str, input_format: str, key_class: str, value_class: str,
                      schema: str, conf: dict | None = None, key_converter: str | None = None,
                      value_converter: str | None = None) -> DataFrame:
    """Read any new-API Hadoop input format (chosen by class name and configuration) as a DataFrame."""
    rdd = spark.sparkContext.newAPIHadoopFile(path, input_format, key_class, value_class,
                                             keyConverter=key_converter, valueConverter=value_converter,
                                             conf=conf)
    return spark.createDataFrame(rdd, schema)


def read_jdbc_table(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                    num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` parallel range queries on numeric ``column``.

    The bounds only set the split points: the first and last ranges are open,
    so rows outside ``[lower, upper]`` (and null keys) are still read.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
