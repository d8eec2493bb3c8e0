"""Jobs over key/value text files, wide-column exports and the employee table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.functions.json import value, with_json_object
from cairn.functions.text import split_first_tab
from cairn.operators.cells import cell_rows, latest_cells
from cairn.sources.hadoop import read_hadoop_input
from cairn.sources.tables import read_table


# ------------------------------------------------------------- key/value text
def key_values(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """Split each line at its first tab: ``line_id, key, value`` (no tab: value ``''``)."""
    key, value = split_first_tab(F.col(line_col))
    return lines.select(F.col(id_col).alias("line_id"), key.alias("key"), value.alias("value"))


def scan_key_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_values(read_table(spark, data_dir, "score_lines"))


def scores(values: DataFrame, value_col: str = "value") -> DataFrame:
    """``name, face_value`` of values that are one JSON object with a string name and an integer faceValue."""
    parsed = with_json_object(values.select(F.col(value_col).alias("_v")), "_v", "o",
                              "name variant, faceValue variant", unquoted_names=False)
    ok = (F.schema_of_variant("o.name") == "STRING") & (F.schema_of_variant("o.faceValue") == "BIGINT")
    return parsed.filter(ok).select(value(F.col("o.name"), "string").alias("name"),
                                    value(F.col("o.faceValue"), "bigint").alias("face_value"))


def score_mean_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name: number of readable scores and their mean face value."""
    s = scores(key_values(read_table(spark, data_dir, "score_lines")))
    return s.groupBy("name").agg(F.count("*").alias("n"), F.avg("face_value").alias("mean_face_value"))


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key, value`` pairs (name, 32-bit face value) of the readable scores."""
    s = scores(key_values(read_table(spark, data_dir, "score_lines")))
    fits = F.col("face_value").between(-(1 << 31), (1 << 31) - 1)
    return s.filter(fits).select(F.col("name").alias("key"), F.col("face_value").cast("int").alias("value"))


# ------------------------------------------------------------- wide-column store
CELL_SCHEMA = "family string, qualifier string, version bigint, value binary"

# How a store written as sequence files is read; another store needs only other names here.
SEQUENCE_FILE_STORE = {
    "input_format": "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
    "key_class": "org.apache.hadoop.io.BytesWritable",
    "value_class": "org.apache.hadoop.io.Text",
    "conf": {"mapreduce.input.fileinputformat.split.maxsize": str(128 << 20)},
}


def stored_cells(spark: SparkSession, path: str, store: dict = SEQUENCE_FILE_STORE) -> DataFrame:
    """Every version of every cell of a wide-column store, read in splits by the input format that ``store`` names.

    A record's key is the row key, its value a JSON array of cells whose values
    are base64 text.  Bytes stay as they are; nothing is decoded as text.
    """
    records = read_hadoop_input(spark, path, schema="row_key binary, cells string", **store)
    return records.select("row_key", F.inline(F.from_json("cells", f"array<struct<{CELL_SCHEMA}>>")))


SCAN_KEY_VALUE_TEXT_SQL = """
SELECT line_id,
       CASE WHEN strpos(line, chr(9)) > 0 THEN left(line, strpos(line, chr(9)) - 1) ELSE line END AS key,
       CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) ELSE '' END AS value
FROM score_lines
"""

SCORE_MEAN_BY_NAME_SQL = f"""
WITH kv AS ({SCAN_KEY_VALUE_TEXT_SQL}),
ok AS (SELECT value::JSON AS j FROM kv
       WHERE json_valid(value) AND json_type(value) = 'OBJECT'
         AND json_type(value, '$.name') = 'VARCHAR' AND json_type(value, '$.faceValue') IN ('BIGINT', 'UBIGINT'))
SELECT j->>'$.name' AS name, count(*) AS n, avg((j->>'$.faceValue')::DOUBLE) AS mean_face_value
FROM ok GROUP BY 1
"""


# --------------------------------------------------------------- wide columns
def wide_column_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row key: newest ``user:name`` and ``user:age`` cells as text (whole table, no filter)."""
    cells = read_table(spark, data_dir, "user_cells")
    return cell_rows(cells, {"name": ("user", "name"), "age": ("user", "age")})


def cell_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value and version of every cell with its number of versions."""
    return latest_cells(read_table(spark, data_dir, "user_cells")).select(
        "row_key", "family", "qualifier", "version", "value", "versions")


CELL_LATEST_VALUES_SQL = """
SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value, count(*) AS versions
FROM user_cells GROUP BY row_key, family, qualifier
"""


# ---------------------------------------------------------------- employees
def salary_by_department(staff: DataFrame) -> DataFrame:
    """Per department (null as one group): employees, salary total and mean over non-null salaries."""
    return staff.groupBy("dept").agg(F.count("*").alias("employees"), F.sum("salary").alias("salary_total"),
                                     F.avg("salary").alias("mean_salary"))


def staff_mean_salary_by_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_by_department(read_table(spark, data_dir, "staff"))


STAFF_MEAN_SALARY_BY_DEPT_SQL = """
SELECT dept, count(*) AS employees, sum(salary) AS salary_total, avg(salary) AS mean_salary
FROM staff GROUP BY dept
"""
