"""Radio-contact jobs: country totals by call-sign lookup, exports and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.operators.aggregates import mean_of
from cairn.operators.joins import corrected_lookup, exact_lookup, parse_lookup_lines, range_lookup
from cairn.session import materialize, scratch_path
from cairn.sinks.files import key_value_line, write_pair_lines, write_text_lines
from cairn.sources.tables import read_table


def call_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call-sign file parsed into a ``key, label`` table."""
    return parse_lookup_lines(read_table(spark, data_dir, "callsign_lines"))


def scan_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The call-sign file as a ``key, label`` dimension (first line wins for a repeated key)."""
    return call_signs(spark, data_dir)


def totals_by_country(labelled: DataFrame) -> DataFrame:
    """Per country: 64-bit total of non-null counts (null when none) and number of contacts."""
    return labelled.groupBy("country").agg(F.sum(F.col("count").cast("bigint")).alias("total"),
                                           F.count("*").alias("contacts"))


def lookup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact totals per country by exact call-sign key; also written as ``(country,total)`` lines."""
    contacts = read_table(spark, data_dir, "contacts").select("sign", "count")
    labelled = exact_lookup(contacts, "sign", call_signs(spark, data_dir), "country")
    totals = materialize(totals_by_country(labelled), "country-totals")
    write_pair_lines(totals, "country", "total", scratch_path(spark, "country-totals-text"))
    return totals


def join_range_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact labelled with the country of the call-sign block that holds its sign."""
    contacts = read_table(spark, data_dir, "contacts").select("contact_id", "sign")
    return range_lookup(contacts, "sign", call_signs(spark, data_dir), "country")


def mistyped_sign_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contact labelled with the country of its call sign, or of the only key that one typing error could have made it."""
    contacts = read_table(spark, data_dir, "contacts").select("contact_id", "sign")
    return corrected_lookup(contacts, "sign", call_signs(spark, data_dir), "country").select(
        "contact_id", "sign", "matched_key", "country", "corrected")


def range_lookup_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact totals per country with countries found by call-sign block."""
    contacts = read_table(spark, data_dir, "contacts").select("sign", "count")
    return totals_by_country(range_lookup(contacts, "sign", call_signs(spark, data_dir), "country"))


def contact_json_lines(contacts: DataFrame) -> DataFrame:
    """``contact_id, line`` with line = epoch millis, a tab, and ``{"sign":..,"count":..}`` (nulls omitted)."""
    millis = F.expr("div(unix_micros(logged_at) - pmod(unix_micros(logged_at), 1000), 1000)")
    record = F.to_json(F.struct("sign", "count"))
    return contacts.select("contact_id", key_value_line(millis, record).alias("line"))


def timestamped_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export contacts as key/value text lines and return them."""
    lines = materialize(contact_json_lines(read_table(spark, data_dir, "contacts")), "contact-lines")
    write_text_lines(lines, F.col("line"), scratch_path(spark, "contact-lines-text"))
    return lines


def mean_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean contact count without 32-bit overflow: ``n, total, mean``."""
    return mean_of(read_table(spark, data_dir, "contacts"), "count")


_LOOKUP_SQL = r"""
dim AS (
  SELECT key, arg_min(label, line_no) AS label FROM (
    SELECT line_no,
           regexp_replace(split_part(line, ',', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS key,
           regexp_replace(split_part(line, ',', 2), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS label
    FROM callsign_lines WHERE contains(line, ','))
  GROUP BY key
)"""

SCAN_LOOKUP_TABLE_SQL = f"""
WITH {_LOOKUP_SQL}
SELECT key, label FROM dim
"""

LOOKUP_TOTALS_SQL = f"""
WITH {_LOOKUP_SQL}
SELECT coalesce(d.label, '') AS country, CAST(sum(c.count) AS BIGINT) AS total, count(*) AS contacts
FROM contacts c LEFT JOIN dim d ON c.sign = d.key GROUP BY 1
"""

MISTYPED_SIGN_LOOKUP_SQL = f"""
WITH {_LOOKUP_SQL},
chars AS (SELECT key, label, string_split(key, '') AS k FROM dim),
signs AS (SELECT DISTINCT sign, string_split(sign, '') AS s FROM contacts
          WHERE sign IS NOT NULL AND sign NOT IN (SELECT key FROM dim)),
near AS (SELECT sign, key, label FROM signs, chars WHERE abs(length(sign) - length(key)) <= 1 AND (
  (length(sign) = length(key) AND length(list_filter(range(1, length(sign) + 1), lambda i: s[i] <> k[i])) = 1)
  OR (length(sign) = length(key) + 1
      AND len(list_filter(range(0, length(sign)), lambda i: left(sign, i) || substr(sign, i + 2) = key)) > 0)
  OR (length(key) = length(sign) + 1
      AND len(list_filter(range(0, length(key)), lambda i: left(key, i) || substr(key, i + 2) = sign)) > 0))),
once AS (SELECT sign, any_value(key) AS key, any_value(label) AS label FROM near GROUP BY sign HAVING count(*) = 1)
SELECT c.contact_id, c.sign, coalesce(d.key, o.key) AS matched_key, coalesce(d.label, o.label, '') AS country,
       o.key IS NOT NULL AS corrected
FROM contacts c LEFT JOIN dim d ON c.sign = d.key LEFT JOIN once o ON c.sign = o.sign
"""

JOIN_RANGE_LOOKUP_SQL = f"""
WITH {_LOOKUP_SQL},
c AS (SELECT contact_id, sign, left(sign, 3) AS p FROM contacts)
SELECT contact_id, sign,
       coalesce((SELECT label FROM dim WHERE dim.key >= c.p AND left(dim.key, 1) = left(c.p, 1)
                 ORDER BY dim.key LIMIT 1), '') AS country
FROM c
"""

RANGE_LOOKUP_TOTALS_SQL = f"""
WITH r AS ({JOIN_RANGE_LOOKUP_SQL})
SELECT r.country, CAST(sum(c.count) AS BIGINT) AS total, count(*) AS contacts
FROM r JOIN contacts c USING (contact_id) GROUP BY r.country
"""

MEAN_VALUE_SQL = """
SELECT count(count) AS n, CAST(coalesce(sum(count), 0) AS BIGINT) AS total,
       CASE WHEN count(count) = 0 THEN NULL ELSE sum(count)::DOUBLE / count(count) END AS mean
FROM contacts
"""

TIMESTAMPED_JSON_EXPORT_SQL = """
SELECT contact_id,
       CAST(floor(epoch_us(logged_at) / 1000) AS BIGINT)::VARCHAR || chr(9) ||
       CASE WHEN sign IS NULL AND count IS NULL THEN '{}'
            WHEN sign IS NULL THEN '{"count":' || count || '}'
            WHEN count IS NULL THEN '{"sign":' || to_json(sign) || '}'
            ELSE '{"sign":' || to_json(sign) || ',"count":' || count || '}' END AS line
FROM contacts
"""
