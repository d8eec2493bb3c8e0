"""Strict parsing of lines that hold one JSON object.

A line is accepted when it is exactly one JSON object: surrounding white
space is allowed, trailing text is not.  Field names without quotes are
accepted (a lenient reader's habit), string values without quotes are not.
Of a repeated field, the last value counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json_object(df: DataFrame, line_col: str, out_col: str, fields: str, unquoted_names: bool = True) -> DataFrame:
    """Add ``out_col``: a struct of ``fields`` when ``line_col`` is exactly one JSON object, else null.

    ``fields`` is a schema such as ``name string, age variant``; other fields
    are ignored.  Within brackets, text after the object is a syntax error or a
    second element, where a bare parse would skip it.  Only a line that closes
    the added bracket itself gets past that, so lines with a ``]`` after a
    ``}`` must also parse as the value of a field.

    The result carries named metrics (``json_objects_*``: lines read, objects
    parsed) for query listeners.  They also keep later filters above the
    parse: Catalyst pushes a filter below plain projections by inlining them,
    which would repeat the parse inside the filter for every line.
    """
    options = {"allowUnquotedFieldNames": str(unquoted_names).lower(), "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "false"}
    line, parsed = F.col(line_col), F.col("_listed")
    listed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<struct<{fields}>>", options)
    as_value = F.from_json(F.concat(F.lit('{"value":'), line, F.lit("}")), f"value struct<{fields}>", options)
    closes_bracket = line.rlike(r"\}\s*\]")
    df = df.withColumn("_listed", listed).withColumn(
        out_col, F.when((F.size(parsed) == 1) & (~closes_bracket | as_value["value"].isNotNull()), parsed[0])).drop("_listed")
    return df.observe(f"json_objects_{uuid.uuid4().hex[:12]}", F.count("*").alias("lines"),
                      F.count(out_col).alias("objects"))


def value(variant: Column, type_name: str) -> Column:
    """A VARIANT cast to ``type_name``; null when absent or not castable."""
    return F.try_variant_get(variant, "$", type_name)


def is_blank_json(line: Column) -> Column:
    """Empty, white-space-only, or the literal ``null``."""
    return line.rlike(r"^\s*$") | (F.trim(line, F.lit(" \t\r\n")) == "null")
