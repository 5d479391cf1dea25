"""The xlsx format: the same cells as reading bodies from a table, and tasks planned by file size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetmart.plans import acquisition as A
from sheetmart.sources.workbook_files import OPEN_BYTES, plan_partitions, read_workbooks, register


@pytest.fixture(scope="module")
def stored(spark, small_dir, tmp_path_factory):
    """A raw zone and, per stored path, the response that it came from."""
    zone = str(tmp_path_factory.mktemp("zone"))
    return zone, A.fetch_files(spark, small_dir, zone).where("ok").select("fetch_id", F.col("dest").alias("path"))


def test_cells_equal_those_of_bodies(spark, small_dir, stored):
    zone, files = stored
    got = read_workbooks(spark, zone, ignoreCorruptFiles="true")
    expected = A.read_xlsx(spark, small_dir).join(files, "fetch_id").select(got.columns)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).isEmpty()


def test_rows_begin_with_the_header(spark, stored):
    rows = read_workbooks(spark, stored[0], ignoreCorruptFiles="true", layout="rows")
    cells = read_workbooks(spark, stored[0], ignoreCorruptFiles="true")
    headers = rows.where("row_num = 1").select("path", F.posexplode("cells").alias("col_pos", "header"))
    assert cells.select("path", "col_pos", "header").distinct().exceptAll(headers).isEmpty()
    assert rows.where("row_num > 1").count() == cells.where("col_pos = 0").count()


def test_path_of_one_file(spark, stored):
    zone, _ = stored
    path = read_workbooks(spark, zone, ignoreCorruptFiles="true").first().path
    register(spark)
    one = spark.read.format("xlsx").load(f"{zone}/{path}")
    assert {r.path for r in one.select("path").distinct().collect()} == {path.rsplit("/", 1)[-1]}


def test_unreadable_hidden_and_missing_files(spark, tmp_path):
    folder = tmp_path / "books"
    folder.mkdir()
    assert read_workbooks(spark, str(folder)).count() == 0
    (folder / ".half.xlsx").write_bytes(b"a file still being written, made up for the test")
    (folder / "notes.txt").write_text("no workbook")
    assert read_workbooks(spark, str(folder)).count() == 0
    (folder / "broken.xlsx").write_bytes(b"no workbook either, made up for the test")
    assert read_workbooks(spark, str(folder), ignoreCorruptFiles="true").count() == 0
    with pytest.raises(Exception, match="broken.xlsx"):
        read_workbooks(spark, str(folder)).count()
    with pytest.raises(Exception, match="elsewhere"):
        read_workbooks(spark, str(tmp_path / "elsewhere")).count()


def test_partitions_follow_file_sizes():
    small = {f"s{i:03}": 1_000 for i in range(200)}
    groups = plan_partitions(small | {"large": 50_000_000}, most_bytes=8_000_000)
    assert groups[0] == ["large"]
    assert sorted(name for group in groups for name in group) == sorted([*small, "large"])
    assert all(sum(small[n] + OPEN_BYTES for n in group) <= 8_000_000 for group in groups[1:])
    assert len(plan_partitions(small, 8_000_000_000, least=10)) >= 10
    assert plan_partitions({}, 1) == []
