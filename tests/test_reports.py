"""Reports on the mart against their SQL, and on lines made up to hold what they look for."""

from __future__ import annotations

from datetime import datetime

import pytest

from sheetmart.plans import acquisition, reports
from sheetmart.sources.raw import ENROLLMENT_SCHEMA, TEACHER_SCHEMA
from conftest import assert_same_as_sql


@pytest.fixture(scope="module")
def lines(spark, tmp_path_factory):
    """(path, row, year, code, name, count) per side; every city is Bogotá."""
    students = [("1/a.xlsx", 2, "2022", "7", "Zeta", "30"), ("1/b.xlsx", 2, "2022", "7", "Alfa", "10"), ("1/b.xlsx", 3, "2022", "7", "Alfa", None),
                ("2/a.xlsx", 2, "2022", "8", None, "5"), ("3/a.xlsx", 2, "2022", "8", None, "5"), ("1/b.xlsx", 4, "2023", "7", "Zeta", "60"),
                ("top.xlsx", 2, "2022", None, "x", "1"), ("other.xlsx", 2, "2022", None, "x", None), ("1/b.xlsx", 5, "2024", "8", None, "9")]
    teachers = [("1/d.xlsx", 2, "2022", "7", "", "4"), ("1/d.xlsx", 3, "2023", "7", "", "5"), ("1/d.xlsx", 4, "2022", "8", "", "2"), ("1/d.xlsx", 5, "2024", "8", "", "3")]
    folder = tmp_path_factory.mktemp("lines")
    for name, schema, city, count, rows in (("enrollment_raw", ENROLLMENT_SCHEMA, "program_city", "enrolled", students),
                                            ("teacher_raw", TEACHER_SCHEMA, "seat_city", "teachers", teachers)):
        keys = ["source_path", "row_num", "year_text", "institution_code", "institution_name", count]
        full = [{**dict.fromkeys(schema.fieldNames()), **dict(zip(keys, r)), city: "Bogotá"} for r in rows + rows[:1]]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_trend_compares_with_the_calendar_year_before(spark, lines):
    assert {tuple(r) for r in reports.ratio_trend(spark, lines).collect()} == {
        (2022, "7", "Alfa", 40, 4, 10.0, None, None), (2023, "7", "Alfa", 60, 5, 12.0, 10.0, 2.0),
        (2022, "8", None, 10, 2, 5.0, None, None), (2024, "8", None, 9, 3, 3.0, None, None)}


def test_double_counts_need_two_files_of_one_folder(spark, lines):
    assert {tuple(r) for r in reports.double_count_check(spark, lines).collect()} == {
        ("students", 2022, "7", "1/a.xlsx", 2, 1, 30), ("students", 2022, "7", "1/b.xlsx", 2, 2, 10),
        ("students", 2022, None, "top.xlsx", 2, 1, 1), ("students", 2022, None, "other.xlsx", 2, 1, None)}


def test_reports_equal_their_sql(spark, mid_dir):
    assert_same_as_sql(reports.ratio_trend(spark, mid_dir), reports.RATIO_TREND_SQL, mid_dir)
    assert_same_as_sql(reports.double_count_check(spark, mid_dir), reports.DOUBLE_COUNT_CHECK_SQL, mid_dir)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_totals_and_terms_equal_their_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_as_sql(reports.ratio_totals(spark, data_dir), reports.RATIO_TOTALS_SQL, data_dir)
    assert_same_as_sql(reports.term_mismatch(spark, data_dir), reports.TERM_MISMATCH_SQL, data_dir)


@pytest.fixture(scope="module")
def details(spark, tmp_path_factory):
    """(row, year, term, code, sector, count) per side, with one line read twice; every city is Bogotá."""
    students = [(2, "2022", "1", "7", "Oficial", "30"), (3, "2022", " 02 ", "7", None, "30"), (4, "2022", "x", "7", "Oficial", "4"),
                (5, "2022", "1", "8", "Privada", None), (6, "2023", "1", "9", "Privada", "50"), (7, "2022", "1", None, "Oficial", "9")]
    teachers = [(2, "2022", "01", "7", "Oficial", "5"), (3, "2022", "1", "8", "Mixta", "3"), (4, "2022", "1", None, "Oficial", "9")]
    folder = tmp_path_factory.mktemp("details")
    for name, schema, city, count, rows in (("enrollment_raw", ENROLLMENT_SCHEMA, "program_city", "enrolled", students),
                                            ("teacher_raw", TEACHER_SCHEMA, "seat_city", "teachers", teachers)):
        keys = ["row_num", "year_text", "term", "institution_code", "sector", count]
        full = [{**dict.fromkeys(schema.fieldNames()), **dict(zip(keys, r)), "source_path": "1/a.xlsx", city: "Bogotá"} for r in rows + rows[:1]]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_totals_count_every_line_once(spark, details):
    assert {tuple(r) for r in reports.ratio_totals(spark, details).collect()} == {
        ("sector", 2022, "Oficial", 1, 34, 5, 6.8), ("sector", 2022, None, 1, 30, None, None), ("sector", 2022, "Privada", 1, None, None, None),
        ("sector", 2022, "Mixta", 1, None, 3, None), ("year", 2022, None, 2, 64, 8, 8.0), ("all", None, None, 2, 64, 8, 8.0)}


def test_terms_are_compared_as_numbers(spark, details):
    assert [tuple(r) for r in reports.term_mismatch(spark, details).collect()] == [(2022, "7", 2, 1, 1, 64 / 5, 6.0)]


def test_no_lines_give_no_totals(spark, tmp_path):
    for name, schema in (("enrollment_raw", ENROLLMENT_SCHEMA), ("teacher_raw", TEACHER_SCHEMA)):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert reports.ratio_totals(spark, str(tmp_path)).collect() == []
    assert reports.term_mismatch(spark, str(tmp_path)).collect() == []


def test_missing_datasets_are_explained(spark, tmp_path):
    """Pages made up for the test, with one request of each cause."""
    html = """<a href="d.xlsx">Docentes 2022</a> <a href="x.xlsx">DOCENTES_2023</a> <a href="y.pdf">docentes 2023</a>
              <a href="z.xlsx?v=2">docentes 2024</a> <a href="m.csv">Estudiantes-Matriculádos 2022</a>"""
    when = datetime(2025, 1, 1)
    pages = [(1, 1, "http://a.example/", when, 200, html), (2, 2, "http://b.example/", when, 500, "error"), (3, 3, None, when, 200, "")]
    schema = "page_id bigint, portal_id bigint, url string, fetched_at timestamp, http_status int, html string"
    spark.createDataFrame(pages, schema).write.parquet(f"{tmp_path}/portal_pages.parquet")
    found = {tuple(r) for r in reports.explain_missing(spark, str(tmp_path)).collect()}
    nothing = (0, None, None, None)
    grid = [(t, y) for t in ("docentes", "matriculados") for y in (2022, 2023, 2024)]
    assert found == {
        (1, "docentes", 2023, "text", 2, 2, "DOCENTES_2023", "x.xlsx"), (1, "docentes", 2024, "href", 1, 4, "docentes 2024", "z.xlsx?v=2"),
        (1, "matriculados", 2022, "both", 1, 5, "Estudiantes-Matriculádos 2022", "m.csv"),
        (1, "matriculados", 2023, "not_listed", *nothing), (1, "matriculados", 2024, "not_listed", *nothing),
        *[(2, t, y, "no_page", *nothing) for t, y in grid], *[(3, t, y, "not_listed", *nothing) for t, y in grid]}


def test_every_request_without_a_link_is_explained(spark, mid_dir):
    missing = {tuple(r) for r in acquisition.match_links(spark, mid_dir).where("url IS NULL").select("portal_id", "type", "year").collect()}
    explained = reports.explain_missing(spark, mid_dir).collect()
    assert len(explained) == len(missing) and {(r.portal_id, r.type, r.year) for r in explained} == missing
