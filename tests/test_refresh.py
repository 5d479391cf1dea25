"""Refreshes that stage only what changed, are published together and can be taken back."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sheetmart.plans import acquisition, mart, refresh
from sheetmart.sources import archive, tables

BEFORE = refresh.EARLIER_REFRESH


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def shown(spark) -> dict[str, Counter]:
    return {name: rows(spark.table(name)) for name in (mart.STUDENTS_TABLE, mart.TEACHERS_TABLE, mart.MART_VIEW)}


@pytest.fixture(scope="module")
def full_run(spark, mid_dir):
    acquisition.run_lenient(spark, mid_dir)
    return shown(spark)


@pytest.fixture(scope="module")
def store(spark, mid_dir, full_run, tmp_path_factory):
    """The folder of a refresh over early fetches, then over all; what readers saw, and the reported changes."""
    folder = f"{tmp_path_factory.mktemp('refresh')}/store"
    refresh.refresh(spark, acquisition.Snapshot(mid_dir, BEFORE), folder)
    early = shown(spark)
    return folder, early, refresh.refresh(spark, mid_dir, folder).collect()


def test_a_second_refresh_equals_a_full_run(spark, mid_dir, full_run, store):
    refresh.refresh(spark, mid_dir, store[0])
    assert shown(spark) == full_run and store[1] != full_run


def test_each_request_is_reported_with_its_change(spark, mid_dir, store):
    def records(source):
        bodies = acquisition.file_responses(spark, mid_dir).select("fetch_id", F.sha2("body", 256).alias("digest"))
        found = acquisition.manifest_records(spark, source).join(bodies, "fetch_id", "left")
        return {(r["portal_id"], r["type"], r["year"]): (r["status"], r["digest"] if r["status"] == "validated" else None) for r in found.collect()}

    old, new = records(acquisition.Snapshot(mid_dir, BEFORE)), records(mid_dir)
    expected = set()
    for key, (status, digest) in new.items():
        old_status, old_digest = old.get(key, (None, None))
        kinds = {(True, True): "unchanged" if digest == old_digest else "changed", (False, True): "added", (True, False): "removed"}
        expected.add((*key, old_status, status, kinds.get((old_digest is not None, digest is not None), "none")))
    assert {tuple(r) for r in store[2]} == expected and {"added", "unchanged"} <= {r["change"] for r in store[2]}


def test_a_repeated_refresh_stages_and_writes_nothing(spark, mid_dir, store, monkeypatch):
    refresh.refresh(spark, mid_dir, store[0])
    before = tables.commits(spark)
    monkeypatch.setattr(acquisition, "parsed_workbooks", lambda *a, **k: pytest.fail("a workbook was parsed again"))
    changes = refresh.refresh(spark, mid_dir, store[0])
    assert {r["change"] for r in changes.collect()} <= {"unchanged", "none"} and tables.commits(spark) == before
    mart.load_staging_frames(spark.table(mart.STUDENTS_TABLE).limit(0), spark.table(mart.TEACHERS_TABLE).limit(0))
    refresh.refresh(spark, mid_dir, store[0])  # another job changed the tables meanwhile
    assert spark.table(mart.STUDENTS_TABLE).count() > 0


def test_removed_and_changed_workbooks_lose_their_lines(spark, mid_dir, store):
    """Going back to the early fetches removes and changes workbooks."""
    changes = {r["change"] for r in refresh.refresh(spark, acquisition.Snapshot(mid_dir, BEFORE), store[0]).collect()}
    assert "removed" in changes and shown(spark) == store[1]


def test_odd_rows_give_the_full_runs_tables(spark, odd_dir, tmp_path):
    acquisition.run_lenient(spark, odd_dir)
    expected = shown(spark)
    refresh.refresh(spark, odd_dir, f"{tmp_path}/store", always_write=True)
    assert shown(spark) == expected


def test_tables_switch_together_and_come_back(spark, tmp_path):
    def versions() -> tuple[int, int]:
        return spark.table("pair.a").count(), spark.table("pair.b").count()

    for n in (3, 5):
        new = tables.Refresh(spark, str(tmp_path))
        new.write("pair.a", spark.range(n))
        if n == 5:
            assert versions() == (3, 3)  # a stop here would leave it so
        new.write("pair.b", spark.range(n).select(F.col("id").cast("string").alias("name")))
        new.commit()
        assert versions() == (n, n)
    assert tables.restore(spark, 1, str(tmp_path)) == 3 and versions() == (3, 3)
    with pytest.raises(ValueError, match="no refresh 9"):
        tables.restore(spark, 9, str(tmp_path))
    report = {tuple(r)[:5] for r in tables.table_growth(spark, str(tmp_path)).collect()}
    assert {r[:4] for r in report} == {(t, v, n, c) for t in ("pair.a", "pair.b") for v, n, c in ((1, 3, None), (2, 5, 2))}
    tables.overwrite_table(spark.range(0), "pair.a", warehouse=str(tmp_path))
    assert tables.drop_old_versions(spark, 1, str(tmp_path)) == [] and versions() == (0, 3)
    left = tables.table_growth(spark, str(tmp_path)).collect()
    assert {(r["table_name"], r["version"], r["rows"]) for r in left} == {("pair.a", 4, 0), ("pair.b", 1, 3)}


def test_only_the_folder_of_the_table_is_read(spark, tmp_path, capsys):
    new = tables.Refresh(spark, str(tmp_path))
    for name in ("scan.a", "scan.b"):
        new.write(name, spark.range(9).withColumn("other", F.lit(1)))
    new.commit()
    spark.table("scan.a").where("id > 3").select("id").explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "GreaterThan(id,3)" in plan and "ReadSchema: struct<id:bigint>" in plan


def test_equal_bodies_are_archived_once_and_come_back_unchanged(spark, tmp_path):
    bodies = [b"one", b"two", b"one", b"", None, b"gone"]
    frame = spark.createDataFrame([(i, 404 if b == b"gone" else 200, b) for i, b in enumerate(bodies)], "fetch_id bigint, http_status int, body binary")
    root = f"{tmp_path}/archive"
    archive.archive(frame.where("fetch_id < 2"), root)
    known = archive.archive(frame.repartition(3), root)
    expected = {i: hashlib.sha256(b).hexdigest() for i, b in enumerate(bodies) if b not in (None, b"gone")}
    assert {r["fetch_id"]: r["digest"] for r in known.collect()} == expected and known.count() == 4
    stored = {p: p.stat().st_mtime_ns for p in (tmp_path / "archive/bodies").rglob("*") if p.is_file() and not p.name.endswith(".crc")}
    assert {p.name for p in stored} == set(expected.values())
    archive.archive(frame, root)
    assert all(p.stat().st_mtime_ns == t for p, t in stored.items())
    back = archive.archived_bodies(spark, root, known, 4).collect()
    assert {r["fetch_id"]: bytes(r["body"]) for r in back} == {i: bodies[i] for i in expected}
