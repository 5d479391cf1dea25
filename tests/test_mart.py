"""Staging, measures and the ratio mart against their SQL, a brute-force pairwise
join on hand-built lines, and rerun behaviour of the stored tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_as_sql
from sheetmart.operators import measures as M
from sheetmart.plans import mart as Q

CASES = [
    (Q.stage_students, Q.STAGE_STUDENTS_SQL),
    (Q.stage_teachers, Q.STAGE_TEACHERS_SQL),
    (Q.check_non_empty, Q.CHECK_NON_EMPTY_SQL),
    (Q.sum_measures, Q.SUM_MEASURES_SQL),
    (Q.join_measures, Q.JOIN_MEASURES_SQL),
    (Q.guarded_ratio, Q.GUARDED_RATIO_SQL),
    (Q.ratio_mart, Q.RATIO_MART_SQL),
    (Q.ratio_mart_pairwise, Q.RATIO_MART_PAIRWISE_SQL),
    (Q.mart_all_cities, Q.MART_ALL_CITIES_SQL),
    (Q.mart_by_portal, Q.MART_BY_PORTAL_SQL),
    (Q.mart_decimal, Q.MART_DECIMAL_SQL),
    (Q.mart_literal, Q.MART_LITERAL_SQL),
    (Q.order_mart, Q.ORDER_MART_SQL),
    (Q.fanout_keys, Q.FANOUT_KEYS_SQL),
    (Q.unmatched_keys, Q.UNMATCHED_KEYS_SQL),
    (Q.name_variants, Q.NAME_VARIANTS_SQL),
    (Q.load_staging, Q.LOAD_STAGING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_mart_jobs_match_sql(spark, small_dir, job, sql):
    assert_same_as_sql(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:8], ids=[c[0].__name__ for c in CASES[:8]])
def test_mart_jobs_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_as_sql(job(spark, odd_dir), sql, odd_dir)


def test_pairwise_equals_brute_force_line_join(spark):
    # Made-up staging rows: repeated keys, null, zero and negative counts.
    students = spark.createDataFrame(
        [(2022, "A", "Uni A", "Bogotá", 10), (2022, "A", "Uni A", "Bogotá", 5), (2022, "A", "Uni A", "Bogota", 7),
         (2022, "B", "Uni B", "Bogotá", None), (2023, "A", "Uni A", "Bogotá", 3), (2022, "C", "Uni C", "Bogotá", 1)],
        "year int, ies_code string, ies_name string, sede_city string, count_students bigint",
    )
    teachers = spark.createDataFrame(
        [(2022, "A", 2), (2022, "A", 3), (2022, "A", -1), (2022, "B", 0), (2023, "A", 0), (2023, "A", None)],
        "year int, ies_code string, count_teachers bigint",
    )
    fast = {tuple(r) for r in M.ratio_mart(students, teachers, mode="pairwise").collect()}
    brute = (
        students.join(teachers, ["year", "ies_code"])
        .groupBy("year", "ies_code", "ies_name", "sede_city")
        .agg(F.sum("count_students").alias("students"), F.sum("count_teachers").alias("teachers"))
        .select("*", F.when(F.col("teachers") > 0, F.col("students") / F.col("teachers"))
                .alias("student_teacher_ratio"))
    )
    assert fast == {tuple(r) for r in brute.collect()}
    totals = {(r.year, r.ies_code, r.sede_city): (r.students, r.teachers) for r in M.ratio_mart(students, teachers).collect()}
    assert totals[(2022, "A", "Bogotá")] == (15, 4)
    assert totals[(2022, "B", "Bogotá")] == (None, 0)
    assert (2022, "C", "Bogotá") not in totals


def test_rerun_leaves_one_copy(spark, small_dir):
    first = Q.ratio_mart(spark, small_dir).collect()
    again = Q.refresh_rerun(spark, small_dir).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, again), key=str)
    view = spark.table(Q.MART_VIEW).count()
    assert view == len(first)


def test_keep_rule_keeps_earlier_staging(spark, small_dir):
    before = Q.refresh(spark, small_dir).count()
    after = Q.rerun_keep_stale_staging(spark, small_dir).count()
    assert before == after and spark.table(Q.STUDENTS_TABLE).count() > 0


def test_strict_staging_fails_on_bad_year(spark, small_dir):
    with pytest.raises(Exception):
        Q.stage_students_strict(spark, small_dir).collect()
