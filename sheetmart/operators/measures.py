"""Sums, the student-teacher join and the ratio mart.

Each side is aggregated before the join (Catalyst does not push the
aggregation below the join by itself), so the join sees one row per group and
a key that holds a third of all lines only ever moves as partial sums.  The
join inputs are aggregates; adaptive execution picks broadcast or
sort-merge from their measured size at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.ratio import guarded_ratio, guarded_ratio_decimal

STUDENT_GROUP = ["year", "ies_code", "ies_name", "sede_city"]
TEACHER_GROUP = ["year", "ies_code"]
MART_COLUMNS = STUDENT_GROUP + ["students", "teachers", "student_teacher_ratio"]


def student_groups(students: DataFrame) -> DataFrame:
    """Per (year, ies_code, ies_name, sede_city): S = sum, m = rows (null counts included)."""
    return students.groupBy(*STUDENT_GROUP).agg(
        F.sum("count_students").alias("students"), F.count(F.lit(1)).alias("m")
    )


def teacher_groups(teachers: DataFrame) -> DataFrame:
    """Per (year, ies_code): T = sum, n = rows (null counts included)."""
    return teachers.groupBy(*TEACHER_GROUP).agg(
        F.sum("count_teachers").alias("teachers"), F.count(F.lit(1)).alias("n")
    )


def sum_measures(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Both sides' group totals and line counts, stacked with a ``side`` column."""
    s = student_groups(students).select(
        F.lit("students").alias("side"), *STUDENT_GROUP,
        F.col("students").alias("total"), F.col("m").alias("lines"),
    )
    t = teacher_groups(teachers).select(
        F.lit("teachers").alias("side"), "year", "ies_code",
        F.lit(None).cast("string").alias("ies_name"), F.lit(None).cast("string").alias("sede_city"),
        F.col("teachers").alias("total"), F.col("n").alias("lines"),
    )
    return s.unionByName(t)


def join_measures(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Per (year, ies_code) present on both sides: line counts and totals."""
    s = students.groupBy(*TEACHER_GROUP).agg(
        F.count(F.lit(1)).alias("student_lines"), F.sum("count_students").alias("students")
    )
    t = teacher_groups(teachers).select(
        *TEACHER_GROUP, F.col("n").alias("teacher_lines"), "teachers"
    )
    return s.join(t, TEACHER_GROUP, "inner").select(
        *TEACHER_GROUP, "student_lines", "students", "teacher_lines", "teachers"
    )


def ratio_of(joined: DataFrame) -> DataFrame:
    """Add ``ratio`` to join_measures rows."""
    return joined.select(
        *TEACHER_GROUP, "students", "teachers",
        guarded_ratio("students", "teachers").alias("ratio"),
    )


def _joined_groups(students: DataFrame, teachers: DataFrame) -> DataFrame:
    return student_groups(students).join(teacher_groups(teachers), TEACHER_GROUP, "inner")


def ratio_mart(students: DataFrame, teachers: DataFrame, mode: str = "totals", decimal: bool = False) -> DataFrame:
    """The fact rows: one per student group whose (year, ies_code) has teacher rows.

    ``mode="totals"`` sums each side, then joins.  ``mode="pairwise"`` gives
    what joining every student line to every teacher line before summing
    gives, n*S and m*T, computed from the aggregates without building the
    line pairs.
    """
    j = _joined_groups(students, teachers)
    if mode == "totals":
        s, t = F.col("students"), F.col("teachers")
    elif mode == "pairwise":
        s, t = F.col("n") * F.col("students"), F.col("m") * F.col("teachers")
    else:
        raise ValueError(f"unknown mode {mode!r}; use 'totals' or 'pairwise'")
    ratio = guarded_ratio_decimal(s, t) if decimal else guarded_ratio(s, t)
    return j.select(
        *STUDENT_GROUP,
        s.cast("bigint").alias("students"),
        t.cast("bigint").alias("teachers"),
        ratio.alias("student_teacher_ratio"),
    )


def fanout_keys(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """Mart groups whose totals change under the line-level join (m > 1 or n > 1)."""
    j = _joined_groups(students, teachers).where((F.col("m") > 1) | (F.col("n") > 1))
    return j.select(
        *STUDENT_GROUP, "m", "n",
        "students", (F.col("n") * F.col("students")).alias("students_pairwise"),
        "teachers", (F.col("m") * F.col("teachers")).alias("teachers_pairwise"),
    )


def unmatched_keys(students: DataFrame, teachers: DataFrame) -> DataFrame:
    """(year, ies_code) with a non-null code staged on exactly one side."""
    s = (
        students.where(F.col("ies_code").isNotNull())
        .groupBy(*TEACHER_GROUP)
        .agg(F.count(F.lit(1)).alias("s_lines"), F.sum("count_students").alias("s_total"))
    )
    t = (
        teachers.where(F.col("ies_code").isNotNull())
        .groupBy(*TEACHER_GROUP)
        .agg(F.count(F.lit(1)).alias("t_lines"), F.sum("count_teachers").alias("t_total"))
    )
    j = s.join(t, TEACHER_GROUP, "full_outer")
    only_s = F.col("t_lines").isNull()
    return j.where(F.col("s_lines").isNull() | only_s).select(
        *TEACHER_GROUP,
        F.when(only_s, F.lit("students_only")).otherwise(F.lit("teachers_only")).alias("side"),
        F.when(only_s, F.col("s_lines")).otherwise(F.col("t_lines")).alias("lines"),
        F.when(only_s, F.col("s_total")).otherwise(F.col("t_total")).alias("total"),
    )


def name_variants(students: DataFrame) -> DataFrame:
    """(year, ies_code) whose student rows carry more than one (name, city) pair.

    Null counts as one value: distinct counts go over one-field structs,
    which are never null themselves.
    """
    pairs = students.select(*STUDENT_GROUP).distinct()
    agg = pairs.groupBy(*TEACHER_GROUP).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct(F.struct("ies_name")).alias("names"),
        F.count_distinct(F.struct("sede_city")).alias("cities"),
    )
    return agg.where(F.col("pairs") > 1)
