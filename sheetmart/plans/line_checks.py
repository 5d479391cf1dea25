"""Jobs over the raw line tables: parsing, filters, audits and quarantine.

Each job reads ``enrollment_raw`` and/or ``teacher_raw`` from a data folder
with the declared all-text schema and returns one row per distinct line
(``source_table, source_path, row_num``) or per distinct value.  The SQL
constants state the same results for DuckDB over views named after the input
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.functions.text import normalize_text
from sheetmart.operators import lines as L
from sheetmart.plans.inputs import all_lines, enrollment_lines
from sheetmart.sources.raw import ENROLLMENT, read_lines
from sheetmart.plans.inputs import table_path

# Distinct lines of both raw tables in one uniform shape (DuckDB dialect).
DISTINCT_LINES_SQL = """
SELECT DISTINCT 'enrollment_raw' AS source_table, source_path, row_num, year_text,
       institution_code AS code, institution_name AS name, program_city AS city,
       enrolled AS count_text
FROM enrollment_raw
UNION ALL
SELECT DISTINCT 'teacher_raw' AS source_table, source_path, row_num, year_text,
       institution_code AS code, institution_name AS name, seat_city AS city,
       teachers AS count_text
FROM teacher_raw
"""

# Year parsing: optional sign then ASCII digits, trimmed, fitting INT.
PARSED_LINES_SQL = f"""
SELECT *,
  TRY_CAST(NULLIF(regexp_extract(year_text, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER) AS year,
  CASE WHEN count_text IS NULL OR regexp_matches(count_text, '^\\s*$') THEN 'blank'
       WHEN TRY_CAST(NULLIF(regexp_extract(count_text, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) IS NOT NULL THEN 'ok'
       ELSE 'malformed' END AS count_state,
  TRY_CAST(NULLIF(regexp_extract(count_text, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS BIGINT) AS count
FROM ({DISTINCT_LINES_SQL}) d
"""

CAST_YEAR_SQL = f"""
SELECT source_table, source_path, row_num, year_text, year IS NOT NULL AS valid, year
FROM ({PARSED_LINES_SQL}) p
"""

YEAR_CHECK_SQL = f"""
SELECT source_table, source_path, row_num, year_text
FROM ({PARSED_LINES_SQL}) p WHERE year IS NULL
"""

PARSE_COUNTS_SQL = f"""
SELECT source_table, source_path, row_num, count_text, count_state AS state,
       CASE WHEN count_state = 'ok' THEN count END AS count
FROM ({PARSED_LINES_SQL}) p
"""

FILTER_YEARS_SQL = f"""
SELECT source_table, source_path, row_num, year
FROM ({PARSED_LINES_SQL}) p WHERE year IN (2022, 2023, 2024)
"""

FILTER_CITY_SQL = f"""
SELECT source_table, source_path, row_num, city
FROM ({DISTINCT_LINES_SQL}) d WHERE contains(strip_accents(lower(city)), 'bogota')
"""

FILTER_CITY_LITERAL_SQL = f"""
SELECT source_table, source_path, row_num, city
FROM ({DISTINCT_LINES_SQL}) d WHERE contains(lower(city), 'bogota')
"""

QUARANTINE_ROWS_SQL = f"""
SELECT source_table, source_path, row_num,
       CASE WHEN year IS NULL THEN 'year' ELSE 'count' END AS reason,
       CASE WHEN year IS NULL THEN year_text ELSE count_text END AS value
FROM ({PARSED_LINES_SQL}) p
WHERE year IS NULL OR count_state = 'malformed'
"""

QUARANTINE_SUMMARY_SQL = f"""
SELECT source_table, source_path, reason, count(*)::BIGINT AS lines,
       count(DISTINCT value)::BIGINT AS distinct_values, min(value) AS example
FROM ({QUARANTINE_ROWS_SQL}) q GROUP BY ALL
"""

CITY_MATCH_AUDIT_SQL = f"""
SELECT city, count(*)::BIGINT AS lines,
       contains(strip_accents(lower(city)), 'bogota') AS accent_insensitive,
       contains(lower(city), 'bogota') AS literal
FROM ({DISTINCT_LINES_SQL}) d WHERE city IS NOT NULL GROUP BY city
"""


def cast_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year text of every distinct raw line parsed to INT, with a validity flag."""
    return L.cast_year(all_lines(spark, data_dir))


def year_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw lines whose year text is not an integer (footers, blanks, '2022.0')."""
    return L.year_check(all_lines(spark, data_dir))


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count text of every distinct raw line as 'blank', 'ok' (with value) or 'malformed'."""
    return L.parse_counts(all_lines(spark, data_dir))


def filter_years(spark: SparkSession, data_dir: str, years=L.DEFAULT_YEARS) -> DataFrame:
    """Distinct raw lines whose parsed year is requested."""
    return L.filter_years(all_lines(spark, data_dir), years)


def filter_city(spark: SparkSession, data_dir: str, needle: str = L.CITY_NEEDLE) -> DataFrame:
    """Distinct raw lines whose city contains the needle, ignoring case and accents."""
    return L.filter_city(all_lines(spark, data_dir), needle, ignore_accents=True)


def filter_city_literal(spark: SparkSession, data_dir: str, needle: str = L.CITY_NEEDLE) -> DataFrame:
    """Distinct raw lines whose lower-cased city contains the needle, accents compared as written."""
    return L.filter_city(all_lines(spark, data_dir), needle, ignore_accents=False)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw lines left out of staging for an unreadable year or count."""
    return L.quarantine(all_lines(spark, data_dir))


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-out lines per file and reason: how many, how many distinct offending
    texts, and the smallest one as an example (null when every text is null).

    The report a data steward reads after a lenient run to find the files to fix.
    """
    return L.quarantine_summary(L.quarantine(all_lines(spark, data_dir)))


def city_match_audit(spark: SparkSession, data_dir: str, needle: str = L.CITY_NEEDLE) -> DataFrame:
    """Per distinct city spelling: lines carrying it and both city filter verdicts."""
    return L.city_match_audit(all_lines(spark, data_dir), needle)


def normalize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct city and institution name of the enrollment lines, normalized.

    The distinct runs first (a partial aggregation, then one shuffle), so the
    Python normalization sees each value once.
    """
    raw = read_lines(spark, table_path(data_dir, ENROLLMENT.table), ENROLLMENT)
    values = (
        raw.select(F.col("program_city").alias("value"))
        .unionByName(raw.select(F.col("institution_name").alias("value")))
        .where(F.col("value").isNotNull())
        .distinct()
    )
    return values.select("value", normalize_text("value").alias("normalized"))


__all__ = [
    "cast_year",
    "year_check",
    "parse_counts",
    "filter_years",
    "filter_city",
    "filter_city_literal",
    "quarantine_rows",
    "city_match_audit",
    "normalize_text_values",
    "enrollment_lines",
]
