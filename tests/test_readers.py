"""The anchor reader and the workbook reader on small hand-built inputs."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pytest

from sheetmart.functions.html import anchors
from sheetmart.functions.workbook import WorkbookError, is_workbook, read_first_sheet, stream_first_sheet, unique_headers
from sheetmart.operators.links import _resolve


def test_anchor_text_and_href():
    # A made-up page with malformed markup on purpose (unclosed and nested anchors).
    html = (
        '<p><A HREF="x.xlsx">Docentes <b>2022</b></A>'
        '<a name="s1">no href</a>'
        '<a href="a&amp;b.XLSX"> Estudiantes&nbsp;Matriculados 2022 </a>'
        '<a href="q.xlsx?v=2">open <a href="r.xlsx">second</a> tail'
        '<a href>empty</a></p>'
    )
    assert anchors(html) == [
        ("Docentes2022", "x.xlsx"),
        ("Estudiantes Matriculados 2022", "a&b.XLSX"),
        ("open", "q.xlsx?v=2"),
        ("second", "r.xlsx"),
        ("empty", ""),
    ]


def test_relative_urls():
    base = "https://datos.example/portal/sub/index.html"
    assert _resolve(base, "b.xlsx") == "https://datos.example/portal/sub/b.xlsx"
    assert _resolve(base, "../b.xlsx") == "https://datos.example/portal/b.xlsx"
    assert _resolve(base, "/a/b.xlsx") == "https://datos.example/a/b.xlsx"
    assert _resolve(base, "ftp://other/x.xlsx") == "ftp://other/x.xlsx"
    assert _resolve(base, "http-like.xlsx") == "http-like.xlsx"


def _xlsx(rows_xml: str, shared: list[str], second_sheet_first_part: bool = True) -> bytes:
    """A minimal workbook whose first listed sheet lives in a part named sheet2.xml."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("_rels/.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/'
                   'relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        z.writestr("xl/workbook.xml",
                   f'<workbook {ns} {rns}><sheets><sheet name="Datos" sheetId="2" r:id="rId2"/>'
                   f'<sheet name="Otra" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="x/worksheet" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Type="x/worksheet" Target="worksheets/sheet2.xml"/>'
                   '<Relationship Id="rId3" Type="x/sharedStrings" Target="sharedStrings.xml"/>'
                   '<Relationship Id="rId4" Type="x/styles" Target="styles.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared)
                   + '<si><r><t>Ri</t></r><r><t>ch</t></r></si></sst>')
        z.writestr("xl/styles.xml",
                   f'<styleSheet {ns}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/></numFmts>'
                   '<cellXfs><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData><row r="1"><c r="A1"><v>9</v></c></row></sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def test_first_sheet_cells():
    rows = (
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>0</v></c><c r="D1" t="inlineStr"><is><t>n</t></is></c></row>'
        '<row r="2"><c r="A2"><v>2022</v></c><c r="B2"><v>2.5</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" t="s"><v>1</v></c></row>'
        '<row r="4"><c r="A4" s="1"><v>45000.5</v></c><c r="B4" t="e"><v>#N/A</v></c><c r="C4" t="str"><f>A1</f><v>x</v></c>'
        '<c r="D4" t="s"><v>2</v></c><c r="E4" t="inlineStr"><is><t>NA</t></is></c></row>'
        '<row r="5"><c r="A5" s="2"/></row>'
    )
    body = _xlsx(rows, ["AÑO", "Bogotá"])
    assert is_workbook(body)
    headers, data = read_first_sheet(body)
    assert headers == ["AÑO", "Unnamed: 1", "AÑO.1", "n", "Unnamed: 4"]
    assert data == [
        (2, ["2022", "2.5", "True", "Bogotá", None]),
        (3, [None, None, None, None, None]),
        (4, ["2023-03-15 12:00:00", None, "x", "Rich", None]),
    ]


def test_not_workbooks():
    # Made up for the test: an HTML error page, a truncated archive, a legacy
    # binary header and a ZIP without a workbook, all deliberately broken.
    good = _xlsx('<row r="1"><c r="A1" t="s"><v>0</v></c></row>', ["h"])
    assert is_workbook(good)
    assert not is_workbook(b"")
    assert not is_workbook(None)
    assert not is_workbook(b"<html><body>error</body></html>")
    assert not is_workbook(good[: len(good) // 2])
    assert not is_workbook(b"\xd0\xcf\x11\xe0\xa1\xb1\x1a\xe1" + b"\0" * 512)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("readme.txt", "no workbook here")
    assert not is_workbook(buf.getvalue())


def test_unique_headers():
    assert unique_headers(["a", "a", None, "a", "a.1", ""]) == ["a", "a.1", "Unnamed: 2", "a.2", "a.1.1", "Unnamed: 5"]


def _cell(place: str, value: str) -> str:
    return f'<c r="{place}" t="str"><v>{value}</v></c>'


def test_a_stray_cell_far_out_takes_little_memory():
    rows = f'<row r="1">{_cell("A1", "a")}</row><row r="20000">{_cell("XFD20000", "x")}</row>'
    tracemalloc.start()
    headers, data = stream_first_sheet(_xlsx(rows, []))
    filled = [(r, cells) for r, cells in data if cells]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(headers) == 16_384 and [r for r, _ in filled] == [20_000] and filled[0][1][-1] == "x"
    assert peak < 20_000_000


@pytest.mark.parametrize("row", ['<row r="99999999">{}</row>', '<row r="2">{}<c r="XFE2"><v>1</v></c></row>'])
def test_places_beyond_a_sheet_are_unreadable(row):
    with pytest.raises(WorkbookError, match="beyond"):
        stream_first_sheet(_xlsx(row.format(_cell("A2", "x")), []))


def test_rows_out_of_order_and_repeated_rows_are_put_together():
    rows = "".join(f'<row r="{r}">{_cell(f"{c}{r}", f"{c}{r}")}</row>' for c, r in [("A", 1), ("B", 5), ("A", 3), ("C", 5), ("B", 1)])
    headers, data = read_first_sheet(_xlsx(rows, []))
    assert headers == ["A1", "B1", "Unnamed: 2"]
    assert data == [(2, [None] * 3), (3, ["A3", None, None]), (4, [None] * 3), (5, [None, "B5", "C5"])]


def test_many_rows_are_packed_and_come_back_whole():
    rows = "".join(f'<row r="{r}">{_cell(f"A{r}", str(r))}{_cell(f"B{r}", "b")}</row>' for r in range(1, 30_001))
    _, data = stream_first_sheet(_xlsx(rows, []))
    assert all(row == (i, [str(i), "b"]) for i, row in enumerate(data, 2))
