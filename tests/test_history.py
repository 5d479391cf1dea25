"""The history of requests against the manifests of single moments."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sheetmart.operators.links import REQUEST_KEY
from sheetmart.plans import acquisition, history


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def periods(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, history.manifest_history(spark, folder).cache()


def test_periods_give_the_manifest_of_any_moment(spark, periods):
    folder, found = periods
    for moment in ("2025-07-01T00:00:00Z", "2026-02-01T12:00:00Z", "2030-01-01T00:00:00Z"):
        manifest = acquisition.manifest_records(spark, acquisition.Snapshot(folder, moment)).select(*REQUEST_KEY, "status")
        at = history.status_at(found, F.lit(moment).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND"))
        assert sorted(map(tuple, at.collect())) == sorted(map(tuple, manifest.collect()))


def test_periods_follow_each_other_without_gaps_and_change_the_status(periods):
    requests: dict[tuple, list] = {}
    for r in periods[1].orderBy("valid_from").collect():
        requests.setdefault((r["portal_id"], r["type"], r["year"]), []).append(r)
    assert any(len(rows) > 1 for rows in requests.values())
    for rows in requests.values():
        assert rows[-1]["valid_to"] is None
        assert all(a["valid_to"] == b["valid_from"] and a["status"] != b["status"] for a, b in zip(rows, rows[1:]))


def test_a_backup_that_validates_later_ends_a_failure(spark):
    def at(day: int):
        return F.lit(f"2025-01-{day:02d}").cast("timestamp")

    chosen = spark.range(1).select(
        F.lit(1).alias("portal_id"), F.lit("docentes").alias("type"), F.lit(2022).alias("year"), F.lit("a").alias("url"),
        F.lit("discovered").alias("source"), F.lit("b").alias("fallback_url"), at(1).alias("since"), F.lit(None).cast("timestamp").alias("until"))
    outcomes = spark.createDataFrame([("a", 3, "empty_file"), ("b", 5, "validated"), ("b", 7, "invalid_format"), ("a", 9, "empty_file"), ("a", 11, "validated")], "url string, day int, status string")
    outcomes = outcomes.select("url", F.make_timestamp(F.lit(2025), F.lit(1), "day", F.lit(0), F.lit(0), F.lit(0)).alias("fetched_at"), "status")
    found = history.request_periods(chosen, outcomes).orderBy("valid_from").collect()
    assert [(r["status"], r["valid_from"].day) for r in found] == [("download_error", 1), ("empty_file", 3), ("validated", 5), ("empty_file", 7), ("validated", 11)]
