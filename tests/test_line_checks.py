"""Line-level jobs against their SQL statement, on the small and odd folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql
from sheetmart.functions.text import normalize_name
from sheetmart.operators import lines as L
from sheetmart.plans import line_checks as Q

CASES = [
    (Q.cast_year, Q.CAST_YEAR_SQL),
    (Q.year_check, Q.YEAR_CHECK_SQL),
    (Q.parse_counts, Q.PARSE_COUNTS_SQL),
    (Q.filter_years, Q.FILTER_YEARS_SQL),
    (Q.filter_city, Q.FILTER_CITY_SQL),
    (Q.filter_city_literal, Q.FILTER_CITY_LITERAL_SQL),
    (Q.quarantine_rows, Q.QUARANTINE_ROWS_SQL),
    (Q.quarantine_summary, Q.QUARANTINE_SUMMARY_SQL),
    (Q.city_match_audit, Q.CITY_MATCH_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_line_jobs_match_sql(spark, small_dir, job, sql):
    assert_same_as_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_line_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_normalize_text_values(spark, small_dir):
    rows = Q.normalize_text_values(spark, small_dir).collect()
    assert len({r.value for r in rows}) == len(rows)
    for r in rows:
        assert r.normalized == normalize_name(r.value)


def _lines(spark, rows):
    return spark.createDataFrame(
        rows,
        "source_table string, source_path string, row_num int, year_text string, code string, "
        "name string, city string, count_text string",
    )


def test_quarantine_and_copies(spark):
    # Made-up lines with deliberately malformed years and counts.
    rows = [
        ("enrollment_raw", "p/a.xlsx", 2, "2022", "1", "U", "Bogotá", "10"),
        ("enrollment_raw", "p/a.xlsx", 2, "2022", "1", "U", "Bogotá", "10"),  # read twice
        ("enrollment_raw", "p/a.xlsx", 3, "2022.0", "1", "U", "Bogotá", "10"),
        ("enrollment_raw", "p/a.xlsx", 4, "2022", "1", "U", "Cali", "1.234"),
        ("enrollment_raw", "p/a.xlsx", 5, "2022", "1", "U", "Cali", ""),
        ("enrollment_raw", "p/a.xlsx", 6, None, "1", "U", None, "s.d."),
    ]
    q = {(r.row_num, r.reason, r.value) for r in L.quarantine(_lines(spark, rows)).collect()}
    assert q == {(3, "year", "2022.0"), (4, "count", "1.234"), (6, "year", None)}
    counts = {r["row_num"]: (r["state"], r["count"]) for r in L.parse_counts(_lines(spark, rows)).collect()}
    assert counts == {2: ("ok", 10), 3: ("ok", 10), 4: ("malformed", None), 5: ("blank", None), 6: ("malformed", None)}
    kept = L.filter_city(_lines(spark, rows)).select("row_num").collect()
    assert sorted(r.row_num for r in kept) == [2, 3]
    assert L.cast_year(_lines(spark, rows)).count() == 5
    assert L.cast_year(_lines(spark, rows)).where(~F.col("valid")).count() == 2
