"""Discovery and manifest jobs against a plain-Python walk over the same tables.

The Python side applies the rules one request at a time with no Spark, so
it checks the joins, aggregations and tie-breaks of the Spark plans.
"""

from __future__ import annotations

from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from sheetmart.functions.html import anchors
from sheetmart.functions.workbook import is_workbook
from sheetmart.plans import acquisition as Q

YEARS = (2022, 2023, 2024)
LABELS = {"docentes": "Docentes {}", "matriculados": "Estudiantes Matriculados {}"}


def _rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def brute_force(data_dir):
    pages = _rows(data_dir, "portal_pages")
    latest = {}
    for p in pages:
        k = p["portal_id"]
        if k not in latest or (p["fetched_at"], p["page_id"]) > (latest[k]["fetched_at"], latest[k]["page_id"]):
            latest[k] = p
    link_map = {}
    for portal, p in latest.items():
        if p["http_status"] != 200 or p["html"] is None:
            continue
        seen = {}
        for pos, (text, href) in enumerate(anchors(p["html"]), start=1):
            if not href.lower().endswith(".xlsx"):
                continue
            url = href if href.startswith("http") else urljoin(p["url"], href)
            first = seen.get(text, (pos, url))[0]
            seen[text] = (first, url)
        link_map[portal] = seen
    catalog = {}
    for c in _rows(data_dir, "fallback_urls"):
        if c["url"]:
            key = (c["portal_id"], c["dataset_type"], c["year"])
            catalog[key] = min(catalog.get(key, c["url"]), c["url"])
    fetches = _rows(data_dir, "file_fetches")
    best = {}
    for f in fetches:
        u = f["url"]
        if u not in best or (f["fetched_at"], f["fetch_id"]) > (best[u]["fetched_at"], best[u]["fetch_id"]):
            best[u] = f

    def attempt(url):
        if url is None:
            return "missing", 0
        f = best.get(url)
        if f is None or f["http_status"] is None or not 200 <= f["http_status"] <= 299 or f["body"] is None:
            return "download_error", 0
        if len(f["body"]) == 0:
            return "empty_file", 0
        if not is_workbook(f["body"]):
            return "invalid_format", len(f["body"])
        return "validated", len(f["body"])

    out = {}
    for portal in {p["portal_id"] for p in pages}:
        for t in ("docentes", "matriculados"):
            for y in YEARS:
                label = LABELS[t].format(y).lower()
                hits = sorted((pos, url) for text, (pos, url) in link_map.get(portal, {}).items() if label in text.lower())
                found = hits[0][1] if hits else None
                backup = catalog.get((portal, t, y))
                url = found if found is not None else backup
                status, size = attempt(url)
                if found is not None and status in ("download_error", "empty_file", "invalid_format") \
                        and backup is not None and backup != found:
                    s2, z2 = attempt(backup)
                    if s2 == "validated":
                        url, status, size = backup, s2, z2
                path = f"{portal}/{t}_{y}.xlsx" if status == "validated" else None
                out[(portal, t, y)] = (url, status, path, size)
    return out


@pytest.fixture(scope="module")
def expected(mid_dir):
    return brute_force(mid_dir)


def test_second_pass_manifest(spark, mid_dir, expected):
    got = {(r.portal_id, r.type, r.year): (r.url, r.status, r.path, r.size)
           for r in Q.fallback_second_pass(spark, mid_dir).collect()}
    assert got == expected


def test_written_manifest_reads_back(spark, mid_dir, expected, tmp_path):
    root = str(tmp_path / "manifest")
    first = {tuple(r) for r in Q.write_manifest(spark, mid_dir, root).collect()}
    again = {tuple(r) for r in Q.write_manifest(spark, mid_dir, root).collect()}
    assert first == again
    assert {(r[0], r[1], r[2]): tuple(r[3:]) for r in first} == expected
    lines = [p for p in (tmp_path / "manifest").rglob("*.json")]
    text = "".join(p.read_text() for p in lines)
    assert '"path":null' in text


def test_validate_only_stores_validated_bodies(spark, mid_dir, expected, tmp_path):
    raw = str(tmp_path / "raw")
    rows = Q.run_validate_only(spark, mid_dir, raw_zone=raw, manifest_root=str(tmp_path / "m")).collect()
    assert len(rows) == len(expected)
    stored = sorted(str(p.relative_to(tmp_path / "raw")) for p in (tmp_path / "raw").rglob("*.xlsx"))
    assert stored == sorted(v[2] for v in expected.values() if v[1] == "validated")
    for r in rows:
        if r.status == "validated":
            assert (tmp_path / "raw" / r.path).stat().st_size == r.size


def test_check_manifest_and_summary(spark, mid_dir, expected):
    failed = {(r.portal_id, r.request, r.status) for r in Q.check_manifest(spark, mid_dir).collect()}
    assert failed == {(k[0], f"{k[1]}_{k[2]}", v[1]) for k, v in expected.items() if v[1] != "validated"}
    summary = {(r.type, r.year, r.status): (r.requests, r.bytes) for r in Q.manifest_summary(spark, mid_dir).collect()}
    assert sum(n for n, _ in summary.values()) == len(expected)
    assert sum(b for _, b in summary.values()) == sum(v[3] for v in expected.values())


def test_strict_run_names_failed_requests(spark, mid_dir, expected, tmp_path):
    if all(v[1] == "validated" for v in expected.values()):
        pytest.skip("every request validated")
    with pytest.raises(Q.StrictRunError) as err:
        Q.run_strict(spark, mid_dir, raw_zone=str(tmp_path / "raw"), manifest_root=str(tmp_path / "m"))
    bad = [k for k, v in expected.items() if v[1] != "validated"]
    for portal, t, y in bad:
        assert f"{portal}/{t}_{y}" in str(err.value)
    assert (tmp_path / "m" / "_CURRENT").exists()


def test_request_grid_and_labels(spark, small_dir):
    grid = Q.request_grid(spark, small_dir, years=[2024, 2022, 2024]).collect()
    portals = {r["portal_id"] for r in _rows(small_dir, "portal_pages")}
    assert len(grid) == len(portals) * 4
    assert {r.label for r in grid if r.portal_id == min(portals)} == {
        "Docentes 2022", "Docentes 2024", "Estudiantes Matriculados 2022", "Estudiantes Matriculados 2024"}


def test_unknown_dataset_type_is_an_error(spark):
    from sheetmart.operators.links import dataset_label
    df = spark.createDataFrame([("Docentes", 2022)], "type string, year int")
    with pytest.raises(Exception, match="Docentes"):
        df.select(dataset_label("type", "year")).collect()


def _brute_staging(data_dir, expected):
    """Kept workbook lines (portal, type, year, code, name, city, count) by plain Python."""
    import re
    from collections import Counter

    from sheetmart.functions.text import fold, normalize_name
    from sheetmart.functions.workbook import read_first_sheet

    names = {
        "year": ["ano"], "ies_code": ["codigo_de_la_institucion"],
        "ies_name": ["institucion_de_educacion_superior_(ies)", "ies"],
    }
    city = {"matriculados": ["municipio_de_oferta_del_programa"], "docentes": ["municipio_de_domicilio_de_la_ies"]}
    count = {"matriculados": ["matriculados"], "docentes": ["no._de_docentes", "no__docentes", "docentes"]}
    best = {}
    for f in _rows(data_dir, "file_fetches"):
        u = f["url"]
        if u not in best or (f["fetched_at"], f["fetch_id"]) > (best[u]["fetched_at"], best[u]["fetch_id"]):
            best[u] = f
    integer = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
    kept, skipped = Counter(), set()
    for (portal, t, y), (url, status, _, _) in expected.items():
        if status != "validated":
            continue
        headers, data = read_first_sheet(best[url]["body"])
        norm = [normalize_name(h) for h in headers]
        dup = {n for n in norm if norm.count(n) > 1}
        wanted = dict(names, sede_city=city[t], count=count[t])
        pos = {}
        for col, accepted in wanted.items():
            found = [norm.index(n) for n in accepted if n in norm]
            if found:
                pos[col] = found[0]
        if dup or len(pos) < 5:
            skipped.add((portal, t, y))
            continue
        for _, cells in data:
            yt, ct, c = cells[pos["year"]], cells[pos["count"]], cells[pos["sede_city"]]
            ym = integer.match(yt or "")
            if not ym or int(ym.group(1)) not in YEARS:
                continue
            cm = integer.match(ct or "")
            if ct is not None and ct.strip() != "" and not cm:
                continue
            if c is None or "bogota" not in fold(c):
                continue
            kept[(portal, t, int(ym.group(1)), cells[pos["ies_code"]], cells[pos["ies_name"]], c,
                  int(cm.group(1)) if cm else None)] += 1
    return kept, skipped


def test_stage_workbooks_and_lenient_mart(spark, mid_dir, expected, tmp_path):
    from collections import Counter

    kept, skipped = _brute_staging(mid_dir, expected)
    got = Counter(tuple(r) for r in Q.stage_workbooks(spark, mid_dir, out=str(tmp_path / "s")).collect())
    assert got == kept
    problems = {(r.portal_id, r.type, r.year) for r in Q.check_required_columns(spark, mid_dir).collect()}
    assert problems == skipped
    students, teachers = Counter(), Counter()
    s_sum, t_sum = {}, {}
    for (portal, t, y, code, name, city, n), times in kept.items():
        if t == "matriculados":
            key = (y, code, name, city)
            s_sum[key] = (s_sum.get(key) or 0) + (n or 0) * times if n is not None or key in s_sum else s_sum.get(key)
            students[key] += times
        else:
            key = (y, code)
            t_sum[key] = (t_sum.get(key) or 0) + (n or 0) * times if n is not None or key in t_sum else t_sum.get(key)
            teachers[key] += times
    mart = {}
    for key in students:
        if key[:2] in teachers:
            s, t = s_sum.get(key), t_sum.get(key[:2])
            mart[key] = (s, t, s / t if s is not None and t is not None and t > 0 else None)
    rows = Q.run_lenient(spark, mid_dir, raw_zone=str(tmp_path / "raw"), manifest_root=str(tmp_path / "m")).collect()
    assert {tuple(r[:4]): (r[4], r[5], r[6]) for r in rows} == mart
    again = Q.rerun_from_manifest(spark, mid_dir, raw_zone=str(tmp_path / "raw"), manifest_root=str(tmp_path / "m"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, rows), key=str)


def test_manifest_and_staging_on_odd_rows(spark, odd_dir, tmp_path):
    from collections import Counter

    exp = brute_force(odd_dir)
    got = {(r.portal_id, r.type, r.year): (r.url, r.status, r.path, r.size)
           for r in Q.fallback_second_pass(spark, odd_dir).collect()}
    assert got == exp
    kept, _ = _brute_staging(odd_dir, exp)
    assert Counter(tuple(r) for r in Q.stage_workbooks(spark, odd_dir, out=str(tmp_path / "s")).collect()) == kept


def test_sheet_cells_headers_and_union(spark, small_dir):
    from collections import Counter

    from sheetmart.functions.text import normalize_name
    from sheetmart.functions.workbook import read_first_sheet

    cells, names = Counter(), {}
    for f in _rows(small_dir, "file_fetches"):
        if f["body"] is None or not is_workbook(f["body"]):
            continue
        headers, data = read_first_sheet(f["body"])
        for row_num, row in data:
            for pos, (h, v) in enumerate(zip(headers, row)):
                cells[(f["fetch_id"], row_num, pos, h, v)] += 1
        for pos, h in enumerate(headers):
            names[(f["fetch_id"], pos)] = (h, normalize_name(h))
    got = Counter(tuple(r) for r in Q.read_xlsx(spark, small_dir).collect())
    assert got == cells
    got_names = {(r.fetch_id, r.col_pos): (r.header, r.name) for r in Q.normalize_columns(spark, small_dir).collect()}
    assert got_names == names
    shared = Counter((fid, n) for (fid, _), (_, n) in names.items())
    assert {(r.fetch_id, r.name): r.headers for r in Q.header_collisions(spark, small_dir).collect()} == {
        k: v for k, v in shared.items() if v > 1}
    union = Q.union_datasets(spark, small_dir, "matriculados")
    fixed = ["portal_id", "type", "year", "fetch_id", "row_num"]
    assert union.columns[:5] == fixed and union.columns[5:] == sorted(union.columns[5:])
    assert {r.type for r in union.select("type").distinct().collect()} <= {"matriculados"}
    per_book = Counter(r.fetch_id for r in union.select("fetch_id").collect())
    for fid, n in per_book.items():
        assert n == len({(k[0], k[1]) for k in cells if k[0] == fid})
