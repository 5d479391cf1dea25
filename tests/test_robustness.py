"""Jobs on input split over many tasks, broken pages and workbooks, and stopped writes.

All pages and workbook bodies here are made up or deliberately broken for the tests.
"""

from __future__ import annotations

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from sheetmart.functions.html import anchors
from sheetmart.functions.workbook import is_workbook
from sheetmart.operators.links import page_anchors, resolve_links
from sheetmart.operators.ordering import with_row_positions
from sheetmart.operators.staging import StrictStagingError
from sheetmart.plans import acquisition, mart
from sheetmart.sources.tables import overwrite_table


def test_anchor_text_is_read_as_a_browser_does():
    assert anchors('<a href="x.xlsx"/>Docentes 2022</a>') == [("Docentes 2022", "x.xlsx")]
    assert anchors('<a href="x">Docentes < 2022</a>') == [("Docentes < 2022", "x")]
    assert anchors('<![foo[x]]><a href="y">b</a>') == [("b", "y")]


def test_pages_without_links_and_malformed_links_do_not_fail(spark):
    pages = spark.createDataFrame(
        [(1, "http://h/a/", ""), (2, "http://h/a/", '<a href="//[x/b.xlsx">t</a><a href="c.xlsx">u</a>')], "portal_id bigint, url string, html string"
    )
    assert page_anchors(pages.where("portal_id = 1")).count() == 0
    links = resolve_links(page_anchors(pages.repartition(8)))
    assert {r["url"] for r in links.collect()} == {"//[x/b.xlsx", "http://h/a/c.xlsx"}


def test_a_corrupt_part_is_not_a_workbook():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("xl/workbook.xml", "<workbook/>" * 50)
    body = bytearray(buffer.getvalue())
    body[46:52] = b"\xff" * 6
    assert not is_workbook(bytes(body))


def test_workbook_jobs_give_the_same_rows_for_one_file_and_sixteen(spark, small_dir, tmp_path):
    for name in ("portal_pages", "fallback_urls"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    spark.read.parquet(f"{small_dir}/file_fetches.parquet").repartition(16).write.parquet(f"{tmp_path}/file_fetches.parquet")
    for job in (acquisition.stage_workbooks, acquisition.check_required_columns, acquisition.fetch_status_stream):
        one, many = job(spark, small_dir), job(spark, str(tmp_path))
        assert one.exceptAll(many).count() == many.exceptAll(one).count() == 0
    assert acquisition.stage_workbooks(spark, str(tmp_path)).count() > 0


def test_positions_run_from_1_to_n_in_order(spark):
    rows = spark.range(400_000).select(F.xxhash64("id").alias("k"))
    placed = with_row_positions(rows.repartition(8), [F.col("k")]).toPandas().sort_values("k")
    assert (placed["row_pos"].to_numpy() == range(1, 400_001)).all()


def test_a_stopped_write_leaves_the_earlier_rows(spark):
    overwrite_table(spark.range(1000), "refresh_test.numbers")
    failing = spark.range(10).select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stopped")).cast("bigint")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        overwrite_table(failing, "refresh_test.numbers")
    assert spark.table("refresh_test.numbers").count() == 1000
    overwrite_table(spark.range(5), "refresh_test.numbers")
    spark.sql("DROP VIEW refresh_test.numbers")
    overwrite_table(spark.range(0), "refresh_test.numbers", on_empty="keep")
    assert spark.table("refresh_test.numbers").count() == 5


def test_the_strict_error_names_an_unreadable_year(spark, mid_dir):
    with pytest.raises(StrictStagingError, match="year="):
        mart.stage_students_strict(spark, mid_dir)


def test_two_requests_that_share_a_response_each_stage_its_lines(spark, small_dir, tmp_path):
    for name in ("portal_pages", "file_fetches"):
        os.symlink(f"{small_dir}/{name}.parquet", tmp_path / f"{name}.parquet")
    records = acquisition.manifest_records(spark, small_dir).where("status = 'validated'")
    url = records.select("url").first()["url"]
    backups = spark.read.parquet(f"{small_dir}/fallback_urls.parquet").withColumn("url", F.lit(url))
    backups.write.parquet(f"{tmp_path}/fallback_urls.parquet")
    records = acquisition.manifest_records(spark, str(tmp_path)).where(F.col("status") == "validated")
    sharing = records.where(F.col("url") == url).count()
    staged = acquisition.stage_workbooks(spark, str(tmp_path)).groupBy("portal_id", "type").count().collect()
    problems = acquisition.check_required_columns(spark, str(tmp_path)).where("problem LIKE '%collision%'").count()
    assert sharing > 1 and len(staged) > 0 and problems == 0


def test_a_run_for_chosen_years_ignores_order_and_repeats(spark, small_dir):
    mart_rows = {tuple(r) for r in acquisition.run_chosen_years(spark, small_dir, [2025, 2022, 2022]).collect()}
    assert mart_rows == {tuple(r) for r in acquisition.run_chosen_years(spark, small_dir, [2022, 2025]).collect()}
    assert {r[0] for r in mart_rows} <= {2022, 2025}
