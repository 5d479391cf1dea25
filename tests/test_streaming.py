"""Streaming jobs stopped and restarted over inputs split into several files.

Lines and responses arrive in several files, out of order, with copies and
with older responses arriving after newer ones; the first run sees only part
of the files, the second run resumes from the same checkpoint.
"""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from sheetmart.functions.workbook import is_workbook
from sheetmart.plans import mart as M
from sheetmart.streaming.common import run_available
from sheetmart.streaming.enrollment import quarantined_so_far, stage_enrollment_stream
from sheetmart.streaming.fetch_status import track_fetch_status
from sheetmart.streaming.seen_lines import STRETCH, new_lines, rocksdb_state


def _split(table, folder, name, parts, order=None):
    folder.mkdir(parents=True, exist_ok=True)
    if order is not None:
        table = table.sort_by(order)
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(folder / f"{name}-{i}.parquet")
        pq.write_table(chunk, paths[-1])
    return paths


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def test_enrollment_stream_restart(spark, small_dir, tmp_path):
    _enrollment_restart(spark, small_dir, tmp_path)


def test_enrollment_stream_rocksdb_state_kept_by_checkpoint(spark, small_dir, tmp_path):
    """A first run on the RocksDB state store; the restart under the session default keeps it."""
    previous = spark.conf.get(PROVIDER_KEY)

    def first_run():
        spark.conf.set(PROVIDER_KEY, ROCKSDB)

    def restart():
        spark.conf.set(PROVIDER_KEY, previous)

    try:
        _enrollment_restart(spark, small_dir, tmp_path, first_run, restart)
    finally:
        spark.conf.set(PROVIDER_KEY, previous)
    offsets = sorted((f for f in (tmp_path / "ckpt" / "offsets").iterdir() if f.name.isdigit()),
                     key=lambda f: int(f.name))
    assert ROCKSDB in offsets[-1].read_text()


def test_enrollment_stream_compact_state_restart(spark, small_dir, tmp_path):
    _enrollment_restart(spark, small_dir, tmp_path, compact=True)


def test_new_lines_odd_numbers(spark, tmp_path):
    """Missing paths and numbers, negative numbers and both ends of a stretch, each twice and over two batches."""
    numbers = [None, -1, 0, 1, STRETCH - 1, STRETCH, 5 * STRETCH + 3]
    rows = [(path, number, "text") for path in (None, "a", "b") for number in numbers]
    schema = "source_path string, row_num int, value string"
    incoming = str(tmp_path / "incoming")
    for _ in range(2):
        spark.createDataFrame(rows * 2, schema).coalesce(1).write.mode("append").parquet(incoming)
    lines = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(incoming)
    with rocksdb_state(spark):
        run_available(new_lines(lines).writeStream.format("parquet").option("path", str(tmp_path / "out")), str(tmp_path / "ckpt"))
    assert Counter(map(tuple, spark.read.parquet(str(tmp_path / "out")).collect())) == Counter(rows)


def _enrollment_restart(spark, small_dir, tmp_path, before_first=None, before_restart=None, compact=False):
    table = pq.read_table(f"{small_dir}/enrollment_raw.parquet")
    staged_parts = tmp_path / "parts"
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    paths = _split(table, staged_parts, "enrollment", 4)
    copies = table.slice(0, min(50, table.num_rows))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for p in paths[:2]:
        p.rename(incoming / p.name)
    if before_first:
        before_first()
    stage_enrollment_stream(spark, str(incoming), "enrollment-*.parquet", out, ckpt, max_files=1, compact=compact).count()
    if before_restart:
        before_restart()
    for p in paths[2:]:
        p.rename(incoming / p.name)
    pq.write_table(copies, incoming / "enrollment-copies.parquet")
    got = stage_enrollment_stream(spark, str(incoming), "enrollment-*.parquet", out, ckpt, max_files=1, compact=compact)
    expected = M.staged_students(spark, small_dir)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    bad = {(r.source_path, r.row_num) for r in quarantined_so_far(spark, out).collect()}
    assert len(bad) == quarantined_so_far(spark, out).count()
    again = stage_enrollment_stream(spark, str(incoming), "enrollment-*.parquet", out, ckpt, max_files=1, compact=compact)
    assert again.count() == expected.count()


def test_fetch_status_stream_restart(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/file_fetches.parquet")
    incoming = tmp_path / "incoming"
    paths = _split(table, tmp_path / "parts", "fetches", 3, order=[("fetched_at", "descending")])
    incoming.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    paths[0].rename(incoming / paths[0].name)
    track_fetch_status(spark, str(incoming), "fetches-*.parquet", out, ckpt, max_files=1).count()
    for p in paths[1:]:
        p.rename(incoming / p.name)
    got = {r.url: (r.fetch_id, r.outcome) for r in
           track_fetch_status(spark, str(incoming), "fetches-*.parquet", out, ckpt, max_files=1).collect()}
    best = {}
    for f in table.to_pylist():
        u = f["url"]
        if u not in best or (f["fetched_at"], f["fetch_id"]) > (best[u]["fetched_at"], best[u]["fetch_id"]):
            best[u] = f

    def outcome(f):
        if f["http_status"] is None or not 200 <= f["http_status"] <= 299 or f["body"] is None:
            return "download_error"
        if len(f["body"]) == 0:
            return "empty_file"
        return "validated" if is_workbook(f["body"]) else "invalid_format"

    assert got == {u: (f["fetch_id"], outcome(f)) for u, f in best.items()}
