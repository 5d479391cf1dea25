"""Spreadsheet workbook bodies (Office Open XML, ``.xlsx``) as text cells.

A body is a ZIP package; its workbook part lists the sheets in workbook
order, and the first listed sheet is read whatever its part name.  Cells come
out as text the way a data-frame reader with every column typed as text
shows them: shared, inline and rich strings as their text, whole numbers
without '.0', other numbers in shortest decimal form, booleans 'True' or
'False', formulas by their cached value, date-styled numbers as
'YYYY-MM-DD HH:MM:SS', and the usual missing-value markers as null.

These are per-body helpers run inside Spark tasks (``mapInPandas`` / pandas
UDFs); one call sees one workbook.
"""

from __future__ import annotations

import io
import marshal
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
OFFICE_DOCUMENT = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument"

# Text values read as missing: the default missing-value markers of common
# data-frame readers.
MISSING_TEXTS = frozenset([
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-nan", "-NaN", "None", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
])

# Built-in number formats that show dates or times (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

EXCEL_EPOCH = datetime(1899, 12, 30)
# Last row and column of a sheet (ECMA-376 part 1, 18.3.1).
LAST_ROW, LAST_COLUMN = 1_048_576, 16_384
_PACK_CELLS = 20_000
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]*)$")


class WorkbookError(ValueError):
    """The body is not a readable workbook."""


# What a truncated, corrupt or encrypted part raises while it is read.
_UNREADABLE = (ET.ParseError, zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, RuntimeError, OSError, EOFError, ValueError)


def _open(body: bytes) -> zipfile.ZipFile:
    if not body:
        raise WorkbookError("empty body")
    try:
        return zipfile.ZipFile(io.BytesIO(body))
    except (zipfile.BadZipFile, OSError, ValueError) as e:
        raise WorkbookError(f"not a ZIP package: {e}") from e


def _xml(zf: zipfile.ZipFile, name: str) -> ET.Element:
    try:
        return ET.fromstring(zf.read(name))
    except KeyError as e:
        raise WorkbookError(f"missing part {name}") from e
    except _UNREADABLE as e:
        raise WorkbookError(f"unreadable part {name}: {e}") from e


def _rels(zf: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    """Relationship id -> (type, target part name) of one part."""
    folder, base = posixpath.split(part)
    name = posixpath.join(folder, "_rels", base + ".rels")
    if name not in zf.namelist():
        return {}
    out = {}
    for rel in _xml(zf, name).iter(PKG_REL + "Relationship"):
        target = rel.get("Target", "")
        if rel.get("TargetMode") == "External":
            continue
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = (rel.get("Type", ""), path)
    return out


def _workbook_part(zf: zipfile.ZipFile) -> str:
    for rel_type, target in _rels(zf, "").values():
        if rel_type == OFFICE_DOCUMENT and target in zf.namelist():
            return target
    if "xl/workbook.xml" in zf.namelist():
        return "xl/workbook.xml"
    raise WorkbookError("no workbook part")


def _sheets(zf: zipfile.ZipFile, workbook: str) -> list[ET.Element]:
    root = _xml(zf, workbook)
    return [s for s in root.iter(MAIN + "sheet")]


def is_workbook(body: bytes | None) -> bool:
    """True when the body is a ZIP package whose workbook part lists a sheet."""
    if body is None:
        return False
    try:
        zf = _open(bytes(body))
        return len(_sheets(zf, _workbook_part(zf))) > 0
    except WorkbookError:
        return False


def _text_of(node: ET.Element) -> str:
    """Text of a string item: its runs' texts (phonetic runs left out)."""
    parts = []
    for child in node:
        if child.tag == MAIN + "t":
            parts.append(child.text or "")
        elif child.tag == MAIN + "r":
            parts.extend(t.text or "" for t in child.iter(MAIN + "t"))
    return "".join(parts)


def _shared_strings(zf: zipfile.ZipFile, rels: dict[str, tuple[str, str]]) -> list[str]:
    names = [t for ty, t in rels.values() if ty.endswith("/sharedStrings")]
    name = names[0] if names else "xl/sharedStrings.xml"
    if name not in zf.namelist():
        return []
    return [_text_of(item) for item in _elements(zf, name, MAIN + "si")]


def _is_date_code(code: str) -> bool:
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.|_.|\*.', "", code)
    return bool(re.search(r"[dmyhs]", plain, re.IGNORECASE))


def _date_styles(zf: zipfile.ZipFile, rels: dict[str, tuple[str, str]]) -> set[int]:
    """Indexes of cell formats (the ``s`` attribute) that show dates."""
    names = [t for ty, t in rels.values() if ty.endswith("/styles")]
    name = names[0] if names else "xl/styles.xml"
    if name not in zf.namelist():
        return set()
    root = _xml(zf, name)
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in root.iter(MAIN + "numFmt")}
    xfs = root.find(MAIN + "cellXfs")
    out = set()
    for i, xf in enumerate([] if xfs is None else xfs.findall(MAIN + "xf")):
        fid = int(xf.get("numFmtId", "0"))
        if fid in DATE_FORMAT_IDS or (fid in custom and _is_date_code(custom[fid])):
            out.add(i)
    return out


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _number_text(raw: str, as_date: bool) -> str:
    if not as_date and re.fullmatch(r"-?[0-9]+", raw.strip()):
        return str(int(raw))  # exact, however long
    value = float(raw)
    if as_date:
        stamp = EXCEL_EPOCH + timedelta(days=value)
        stamp = (stamp + timedelta(microseconds=500_000)).replace(microsecond=0)
        return stamp.strftime("%Y-%m-%d %H:%M:%S")
    if value.is_integer():
        return str(int(value))
    return repr(value)


class _Blank:
    """A present cell whose shown value is missing (error cells, markers)."""


def _cell_value(cell: ET.Element, strings: list[str], date_styles: set[int]):
    kind = cell.get("t", "n")
    v = cell.find(MAIN + "v")
    raw = None if v is None else v.text
    if kind == "inlineStr":
        node = cell.find(MAIN + "is")
        return None if node is None else _text_of(node)
    if raw is None:
        return None
    if kind == "s":
        return strings[int(raw)]
    if kind in ("str", "d"):
        return raw
    if kind == "b":
        return "True" if raw.strip() in ("1", "true") else "False"
    if kind == "e":
        return _Blank
    style = int(cell.get("s", "0"))
    try:
        return _number_text(raw, style in date_styles)
    except ValueError:
        return raw


def _shown(value) -> str | None:
    if value is None or value is _Blank or value in MISSING_TEXTS:
        return None
    return value


def _present(value) -> bool:
    return value is _Blank or (value is not None and value != "")


def unique_headers(values: list) -> list[str]:
    """Header names: blank cells become 'Unnamed: N'; a name seen earlier gets '.1', '.2', ..."""
    names = []
    seen: set[str] = set()
    next_suffix: dict[str, int] = {}
    for i, v in enumerate(values):
        base = f"Unnamed: {i}" if v is None or v is _Blank or v == "" else v
        name = base
        if name in seen:
            k = next_suffix.get(base, 1)
            while f"{base}.{k}" in seen:
                k += 1
            name = f"{base}.{k}"
            next_suffix[base] = k + 1
        seen.add(name)
        names.append(name)
    return names


def _elements(zf: zipfile.ZipFile, part: str, tag: str) -> Iterator[ET.Element]:
    """The elements with this tag, parsed one at a time; each is forgotten before the next."""
    above: list[ET.Element] = []
    try:
        with zf.open(part) as stream:
            for event, element in ET.iterparse(stream, events=("start", "end")):
                if event == "start":
                    above.append(element)
                    continue
                above.pop()
                if element.tag == tag:
                    yield element
                    above[-1].clear()
    except KeyError as e:
        raise WorkbookError(f"missing part {part}") from e
    except _UNREADABLE as e:
        raise WorkbookError(f"unreadable part {part}: {e}") from e


def stream_first_sheet(body: bytes) -> tuple[list[str], Iterator[tuple[int, list[str | None]]]]:
    """(headers, data rows) of the first sheet; ``WorkbookError`` when any of it cannot be read.

    Data rows are (sheet row number, cells) from row 2 to the last row holding
    a cell; blank rows inside stay.  A row ends with its last filled cell, so one
    stray cell far out costs no more than any other.  The whole sheet is checked
    before the first row comes out; until then its filled cells are held packed.
    """
    try:
        return _first_sheet(body)
    except (ValueError, IndexError, OverflowError) as e:  # numbers and references inside the parts
        raise WorkbookError(f"unreadable sheet: {e}") from e


def read_first_sheet(body: bytes) -> tuple[list[str], list[tuple[int, list[str | None]]]]:
    """``stream_first_sheet`` at once, every row padded to the widest one; for small sheets."""
    headers, rows = stream_first_sheet(body)
    return headers, [(r, cells + [None] * (len(headers) - len(cells))) for r, cells in rows]


class _PackedRows:
    """Filled rows in compressed blocks, given back in order of their numbers."""

    def __init__(self):
        self.blocks: list[bytes] = []
        self.open: list[tuple[int, dict[int, str | None]]] = []
        self.cells, self.last, self.in_order = 0, 0, True

    def add(self, number: int, cells: dict[int, str | None]) -> None:
        self.in_order = self.in_order and number > self.last
        self.last = max(self.last, number)
        self.open.append((number, cells))
        self.cells += len(cells)
        if self.cells >= _PACK_CELLS:
            self.blocks.append(zlib.compress(marshal.dumps(self.open), 1))
            self.open, self.cells = [], 0

    def _stored(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        for block in self.blocks:
            yield from marshal.loads(zlib.decompress(block))
        yield from self.open

    def __iter__(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        if self.in_order:
            return self._stored()
        merged: dict[int, dict[int, str | None]] = {}
        for number, cells in self._stored():
            merged.setdefault(number, {}).update(cells)
        return iter(sorted(merged.items()))


def _data_rows(filled: _PackedRows) -> Iterator[tuple[int, list[str | None]]]:
    expected = 2
    for number, cells in filled:
        yield from ((blank, []) for blank in range(expected, number))
        yield number, [cells.get(c) for c in range(max(cells) + 1)]
        expected = number + 1


def _first_sheet(body: bytes) -> tuple[list[str], Iterator[tuple[int, list[str | None]]]]:
    zf = _open(bytes(body))
    workbook = _workbook_part(zf)
    sheets = _sheets(zf, workbook)
    if not sheets:
        raise WorkbookError("workbook lists no sheet")
    wb_rels = _rels(zf, workbook)
    rid = sheets[0].get(REL_NS + "id")
    if rid not in wb_rels:
        raise WorkbookError("first sheet has no part")
    strings = _shared_strings(zf, wb_rels)
    date_styles = _date_styles(zf, wb_rels)
    header_cells: dict[int, object] = {}
    data = _PackedRows()
    next_row, width = 1, 0
    for row in _elements(zf, wb_rels[rid][1], MAIN + "row"):
        r = int(row.get("r", next_row))
        next_row = r + 1
        cells: dict[int, object] = {}
        next_col = 0
        for cell in row.iter(MAIN + "c"):
            m = _CELL_REF.match(cell.get("r", ""))
            col = _column_index(m.group(1)) if m else next_col
            next_col = col + 1
            value = _cell_value(cell, strings, date_styles)
            if _present(value):
                cells[col] = value
        if r > LAST_ROW or next_col > LAST_COLUMN:
            raise WorkbookError(f"row {r} lies beyond the last place of a sheet")
        width = max(width, max(cells, default=-1) + 1)
        if r == 1:
            header_cells.update(cells)
        elif r > 1 and cells:
            data.add(r, {c: _shown(v) for c, v in cells.items()})
    return unique_headers([header_cells.get(c) for c in range(width)]), _data_rows(data)
