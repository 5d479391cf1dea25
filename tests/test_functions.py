"""Column helpers on small hand-built rows, odd values included."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from sheetmart.functions import text
from sheetmart.functions.parse import blank_text, int_text
from sheetmart.functions.ratio import guarded_ratio, guarded_ratio_decimal


def test_int_text_accepts_only_plain_integers(spark):
    values = ["2022", " 2023 ", "+2024", "-5", "2022.0", "1.234", "12,5", "s.d.", "", "  ", None, "99999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = {r.v: r.y for r in df.select("v", int_text("v", "int").alias("y")).collect()}
    assert got["2022"] == 2022 and got[" 2023 "] == 2023 and got["+2024"] == 2024 and got["-5"] == -5
    for bad in ["2022.0", "1.234", "12,5", "s.d.", "", "  ", None, "99999999999"]:
        assert got[bad] is None
    big = df.select(int_text("v", "bigint").alias("y")).where("v = '99999999999'").first().y
    assert big == 99999999999


def test_blank_text(spark):
    df = spark.createDataFrame([(None,), ("",), (" \t",), ("0",)], "v string")
    assert [r.b for r in df.select(blank_text("v").alias("b")).collect()] == [True, True, True, False]


def test_normalize_name_rules():
    assert text.normalize_name("  CÓDIGO DE LA INSTITUCIÓN ") == "codigo_de_la_institucion"
    assert text.normalize_name("No. DE DOCENTES") == "no._de_docentes"
    assert text.normalize_name("a  b") == "a__b"
    assert text.normalize_name("a\tb") == "a\tb"
    assert text.normalize_name("Nº ß") == "no_ß"
    assert text.normalize_name("a b") == "a_b"


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_fold_laws(value):
    folded = text.fold(value)
    assert not any(unicodedata.combining(ch) for ch in folded)
    assert text.fold(unicodedata.normalize("NFD", value)) == folded
    assert text.fold(unicodedata.normalize("NFC", value)) == folded


def test_fold_udf_matches_python(spark):
    values = ["Bogotá D.C.", "BOGOTA", "Bogotá", None, "Medellín", "bogotá"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", text.fold_text("v").alias("f"), text.folded_contains("v", "Bogotá").alias("hit"),
                     text.literal_contains("v", "bogota").alias("lit")).collect()
    for r in rows:
        assert r.f == (None if r.v is None else text.fold(r.v))
    hits = {r.v: (r.hit, r.lit) for r in rows}
    assert hits["Bogotá D.C."] == (True, False)
    assert hits["BOGOTA"] == (True, True)
    assert hits["Bogotá"] == (True, True)
    assert hits[None] == (False, False)
    assert hits["Medellín"] == (False, False)


def test_guarded_ratio(spark):
    df = spark.createDataFrame([(10, 4), (10, 0), (10, -2), (None, 3), (7, None)], "s bigint, t bigint")
    rows = df.select(guarded_ratio("s", "t").alias("r"), guarded_ratio_decimal("s", "t").alias("d")).collect()
    assert rows[0].r == 2.5 and str(rows[0].d).startswith("2.5")
    assert all(r.r is None and r.d is None for r in rows[1:])


def test_workers_import_the_package_from_any_directory(tmp_path):
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys, tempfile\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "spark = (SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')\n"
        "         .config('spark.checkpoint.dir', tempfile.mkdtemp()).getOrCreate())\n"
        "from sheetmart.functions.text import fold_text\n"
        "df = spark.createDataFrame([('Bogotá',)], 'c string')\n"
        "print('FOLDED=' + df.select(fold_text('c')).first()[0])\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "FOLDED=bogota" in done.stdout, done.stderr[-2000:]
