"""Each step from portal page to mart on two small portals, against rows written out by hand.

The portals, pages, workbooks and institutions are made up for these tests.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timezone

import pytest

from sheetmart.operators.workbooks import header_names, sheet_rows, union_by_name
from sheetmart.plans import acquisition as Q
from sheetmart.plans import mart, reports

HEAD = "AÑO,CÓDIGO DE LA INSTITUCIÓN,INSTITUCIÓN DE EDUCACIÓN SUPERIOR (IES)"
STUDENTS = HEAD + ",MUNICIPIO DE OFERTA DEL PROGRAMA,MATRICULADOS"
TEACHERS = HEAD + ",MUNICIPIO DE DOMICILIO DE LA IES,No. DE DOCENTES"

PAGE = """<a href="d22-old.xlsx">Docentes 2022</a> <a href="/m22.XLSX">Estudiantes Matriculados 2022</a>
<a href="d22.xlsx">Docentes 2022</a> <a href="d23.xlsx">DOCENTES 2023 (datos)</a> <a href="d24.pdf">Docentes 2024</a>"""
D22, M22, D23 = "http://one.test/p/d22.xlsx", "http://one.test/m22.XLSX", "http://one.test/p/d23.xlsx"
B23, B24 = "http://backup.test/d23.xlsx", "http://backup.test/m24.xlsx"


def workbook(*lines: str) -> bytes:
    """A workbook whose first sheet holds comma-separated cells as inline strings."""
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    rows = "".join(f"<row>{''.join(cell.format(v) for v in line.split(','))}</row>" for line in lines)
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    office = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package = "http://schemas.openxmlformats.org/package/2006/relationships"
    link = f'<Relationships xmlns="{package}"><Relationship Id="r1" Type="{office}/{{}}" Target="{{}}"/></Relationships>'
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("_rels/.rels", link.format("officeDocument", "xl/workbook.xml"))
        z.writestr("xl/_rels/workbook.xml.rels", link.format("worksheet", "worksheets/sheet1.xml"))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{office}"><sheets><sheet name="a" sheetId="1" r:id="r1"/></sheets></workbook>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{main}"><sheetData>{rows}</sheetData></worksheet>')
    return out.getvalue()


TEACHER_BOOK = workbook(TEACHERS, "2022,10,Uno,Bogotá,5", "2023,10,Uno,BOGOTA,4")
OLD_STUDENTS = workbook(STUDENTS, "2022,10,Uno,Bogotá,90", "2022,11,Dos,Cali,7")
NEW_STUDENTS = workbook(STUDENTS, "2022,10,Uno,Bogotá,100", "2023,10,Uno,Bogotá,s.d.", "2023,10,Uno,Bogotá,60")


@pytest.fixture(scope="module")
def portals(spark, tmp_path_factory):
    def at(year, month=1):
        return datetime(year, month, 1, tzinfo=timezone.utc)

    tables = {
        "portal_pages": (
            [(1, 1, "http://one.test/p/old.html", at(2025), 200, "<a href='gone.xlsx'>Docentes 2024</a>"),
             (2, 1, "http://one.test/p/index.html", at(2025, 6), 200, PAGE),
             (3, 2, "http://two.test/", at(2025), 200, PAGE), (4, 2, "http://two.test/", at(2025, 2), 503, "busy")],
            "page_id bigint, portal_id bigint, url string, fetched_at timestamp, http_status int, html string"),
        "fallback_urls": (
            [(1, "docentes", 2023, B23), (1, "docentes", 2023, ""), (2, "matriculados", 2024, B24), (2, "Docentes", 2022, D22)],
            "portal_id bigint, dataset_type string, year int, url string"),
        "file_fetches": (
            [(1, D22, at(2025, 7), 200, None, TEACHER_BOOK), (2, M22, at(2025, 7), 200, None, OLD_STUDENTS),
             (3, M22, at(2026, 2), 200, None, NEW_STUDENTS), (4, D23, at(2025, 7), 200, None, b"<html>not a workbook</html>"),
             (5, B23, at(2025, 7), 200, None, TEACHER_BOOK), (6, B24, at(2025, 7), 200, None, b""), (7, B24, at(2025, 6), None, None, None)],
            "fetch_id bigint, url string, fetched_at timestamp, http_status int, content_type string, body binary"),
    }
    folder = tmp_path_factory.mktemp("portals")
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def found(df, *columns, where="true") -> set[tuple]:
    return {tuple(r) for r in df.where(where).select(*columns).collect()}


def test_links_are_found_and_matched(spark, portals):
    assert found(Q.fetch_pages(spark, portals), "portal_id", "page_id", "html") == {(1, 2, PAGE), (2, 4, None)}
    assert found(Q.dedupe_links(spark, portals), "text", "pos", "url") == {
        ("Docentes 2022", 1, D22), ("Estudiantes Matriculados 2022", 2, M22), ("DOCENTES 2023 (datos)", 4, D23)}
    matched = Q.match_links(spark, portals)
    assert matched.count() == 12
    assert found(matched, "portal_id", "type", "year", "url", where="url IS NOT NULL") == {
        (1, "docentes", 2022, D22), (1, "matriculados", 2022, M22), (1, "docentes", 2023, D23)}


def test_backups_are_chosen_where_no_link_is_found(spark, portals):
    assert found(Q.apply_fallback(spark, portals), "portal_id", "type", "year", "fallback_url", where="fallback_url IS NOT NULL") == {
        (1, "docentes", 2023, B23), (2, "matriculados", 2024, B24)}
    assert found(Q.choose_urls(spark, portals), "portal_id", "year", "url", "source", where="url IS NOT NULL") == {
        (1, 2022, D22, "discovered"), (1, 2022, M22, "discovered"), (1, 2023, D23, "discovered"), (2, 2024, B24, "fallback")}


def test_responses_are_stored_and_validated(spark, portals, tmp_path):
    assert found(Q.fetch_files(spark, portals, raw_zone=str(tmp_path)), "dest", "fetch_id", "ok") == {
        ("1/docentes_2022.xlsx", 1, True), ("1/matriculados_2022.xlsx", 3, True), ("1/docentes_2023.xlsx", 4, True), ("2/matriculados_2024.xlsx", 6, True)}
    assert (tmp_path / "1/matriculados_2022.xlsx").read_bytes() == NEW_STUDENTS
    assert found(Q.validate_workbooks(spark, portals), "fetch_id", "is_valid") == {(1, True), (2, True), (3, True), (4, False), (5, True), (6, False)}


def test_a_failed_link_is_retried_from_its_backup(spark, portals):
    once = found(Q.build_manifest(spark, portals), "portal_id", "type", "year", "url", "status", "size", where="status <> 'missing'")
    same = {(1, "docentes", 2022, D22, "validated", len(TEACHER_BOOK)), (1, "matriculados", 2022, M22, "validated", len(NEW_STUDENTS)),
            (2, "matriculados", 2024, B24, "empty_file", 0)}
    assert once == same | {(1, "docentes", 2023, D23, "invalid_format", 27)}
    again = found(Q.fallback_second_pass(spark, portals), "portal_id", "type", "year", "url", "status", "size", where="status <> 'missing'")
    assert again == same | {(1, "docentes", 2023, B23, "validated", len(TEACHER_BOOK))}
    assert found(Q.route_validated(spark, portals), "path", "side") == {
        ("1/docentes_2022.xlsx", "teachers"), ("1/docentes_2023.xlsx", "teachers"), ("1/matriculados_2022.xlsx", "students")}


# The teacher workbook serves two requests, so its lines count twice.
MART = {(2022, "10", "Uno", "Bogotá", 100, 10, 10.0), (2023, "10", "Uno", "Bogotá", 60, 8, 7.5)}


def test_the_mart_is_rebuilt_from_stored_files(spark, portals, tmp_path):
    raw, manifest = f"{tmp_path}/raw", f"{tmp_path}/manifest"
    assert found(Q.rerun_from_manifest(spark, portals, raw, manifest), "*") == MART
    records = Q.MF.read_manifest(spark, manifest)
    with pytest.raises(Exception, match="No such file|FileNotFound"):
        Q.build_from_zone(spark, records, f"{tmp_path}/elsewhere")
    assert found(spark.table(mart.FACT_TABLE), "*") == MART


def test_revisions_lead_from_the_earlier_mart_to_the_later_one(spark, portals):
    rows = reports.mart_revisions(spark, portals)
    assert found(rows, "year", "change", "students_before", "students_after", "teachers_before", "teachers_after", "ratio_before", "ratio_after") == {
        (2022, "revised", 90, 100, 10, 10, 9.0, 10.0), (2023, "added", None, 60, None, 8, None, 7.5)}


def test_column_profiles_count_cells_of_every_workbook(spark, portals):
    rows = found(reports.profile_columns(spark, portals), "type", "name", "workbooks", "headers", "cells", "filled", "distinct_values", "integers")
    assert ("matriculados", "matriculados", 1, 1, 3, 3, 3, 2) in rows
    assert ("docentes", "municipio_de_domicilio_de_la_ies", 2, 1, 4, 4, 2, 0) in rows
    assert len(rows) == 10


def test_stacked_workbooks_name_their_response_and_keep_clashing_headers(spark):
    bodies = spark.createDataFrame([(5, workbook("Type,b", "x,y"))], "fetch_id bigint, body binary")
    books = spark.createDataFrame([(5, 70, 1, "docentes", 2022)], "fetch_id bigint, response_id bigint, portal_id bigint, type string, year int")
    rows = sheet_rows(bodies)
    stacked = union_by_name(rows, header_names(rows), books)
    assert stacked.columns == ["portal_id", "type", "year", "fetch_id", "row_num", "b", "sheet_type"]
    assert found(stacked, "*") == {(1, "docentes", 2022, 70, 2, "y", "x")}


def test_the_exported_table_holds_one_copy_after_a_rerun(spark, small_dir, tmp_path):
    url = f"jdbc:derby:{tmp_path}/db;create=true"
    first = found(mart.export_mart_jdbc(spark, small_dir, url), "*")
    again = mart.export_mart_jdbc(spark, small_dir, url)
    assert found(again, "*") == first and again.count() == len(first) > 0
