"""Staging, the ratio mart and its audits, as jobs over a data folder.

Staging turns raw lines into typed rows (see ``operators.staging``); the mart
sums each side before joining them, so the join sees one row per group and
the institution that holds a tenth of all lines only moves as partial sums.
Jobs that store results write catalog tables under the session's shared
folder and publish the BI view over the fact table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from sheetmart.functions.ratio import guarded_ratio as guarded_ratio_column
from sheetmart.operators import measures as M
from sheetmart.operators.lines import CITY_NEEDLE, DEFAULT_YEARS, quarantine
from sheetmart.operators.ordering import with_row_positions
from sheetmart.operators.staging import assert_readable, stage_lines, students_view, teachers_view
from sheetmart.plans.inputs import enrollment_lines, teacher_lines
from sheetmart.plans.line_checks import PARSED_LINES_SQL
from sheetmart.session import run_folder
from sheetmart.sources import tables as T

STUDENTS_TABLE = "staging.students"
TEACHERS_TABLE = "staging.teachers"
FACT_TABLE = "analytics.fact_ies_year"
MART_VIEW = "analytics.mart_student_teacher_ratio"

STUDENT_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("ies_code", StringType()),
        StructField("ies_name", StringType()),
        StructField("sede_city", StringType()),
        StructField("count_students", LongType()),
    ]
)
TEACHER_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("ies_code", StringType()),
        StructField("count_teachers", LongType()),
    ]
)
FACT_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("ies_code", StringType()),
        StructField("ies_name", StringType()),
        StructField("sede_city", StringType()),
        StructField("students", LongType()),
        StructField("teachers", LongType()),
        StructField("student_teacher_ratio", DoubleType()),
    ]
)

# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named after the input tables).

STAGE_STUDENTS_SQL = f"""
SELECT year, code AS ies_code, name AS ies_name, city AS sede_city, count AS count_students
FROM ({PARSED_LINES_SQL}) p
WHERE source_table = 'enrollment_raw' AND year IN (2022, 2023, 2024)
  AND count_state <> 'malformed' AND contains(strip_accents(lower(city)), 'bogota')
"""

STAGE_TEACHERS_SQL = f"""
SELECT year, code AS ies_code, count AS count_teachers
FROM ({PARSED_LINES_SQL}) p
WHERE source_table = 'teacher_raw' AND year IN (2022, 2023, 2024)
  AND count_state <> 'malformed' AND contains(strip_accents(lower(city)), 'bogota')
"""


def _mart_sql(students_sql: str, teachers_sql: str, pairwise: bool) -> str:
    s = "t.n * s.s" if pairwise else "s.s"
    t = "s.m * t.t" if pairwise else "t.t"
    return f"""
WITH s AS (SELECT year, ies_code, ies_name, sede_city, sum(count_students)::BIGINT AS s, count(*) AS m
           FROM ({students_sql}) x GROUP BY ALL),
     t AS (SELECT year, ies_code, sum(count_teachers)::BIGINT AS t, count(*) AS n
           FROM ({teachers_sql}) y GROUP BY ALL)
SELECT s.year, s.ies_code, s.ies_name, s.sede_city,
       ({s})::BIGINT AS students, ({t})::BIGINT AS teachers,
       CASE WHEN ({t}) > 0 AND ({s}) IS NOT NULL THEN ({s})::DOUBLE / ({t})::DOUBLE END AS student_teacher_ratio
FROM s JOIN t ON s.year = t.year AND s.ies_code = t.ies_code
"""


RATIO_MART_SQL = _mart_sql(STAGE_STUDENTS_SQL, STAGE_TEACHERS_SQL, pairwise=False)
RATIO_MART_PAIRWISE_SQL = _mart_sql(STAGE_STUDENTS_SQL, STAGE_TEACHERS_SQL, pairwise=True)

MART_ALL_CITIES_SQL = _mart_sql(
    f"""SELECT year, code AS ies_code, name AS ies_name, city AS sede_city, count AS count_students
        FROM ({PARSED_LINES_SQL}) p WHERE source_table = 'enrollment_raw'
        AND year BETWEEN 2019 AND 2025 AND count_state <> 'malformed'""",
    f"""SELECT year, code AS ies_code, count AS count_teachers
        FROM ({PARSED_LINES_SQL}) p WHERE source_table = 'teacher_raw'
        AND year BETWEEN 2019 AND 2025 AND count_state <> 'malformed'""",
    pairwise=False,
)

MART_LITERAL_SQL = _mart_sql(
    STAGE_STUDENTS_SQL.replace("strip_accents(lower(city))", "lower(city)"),
    STAGE_TEACHERS_SQL.replace("strip_accents(lower(city))", "lower(city)"),
    pairwise=True,
)

SUM_MEASURES_SQL = f"""
SELECT 'students' AS side, year, ies_code, ies_name, sede_city,
       sum(count_students)::BIGINT AS total, count(*)::BIGINT AS lines
FROM ({STAGE_STUDENTS_SQL}) s GROUP BY ALL
UNION ALL
SELECT 'teachers', year, ies_code, NULL, NULL, sum(count_teachers)::BIGINT, count(*)::BIGINT
FROM ({STAGE_TEACHERS_SQL}) t GROUP BY year, ies_code
"""

JOIN_MEASURES_SQL = f"""
WITH s AS (SELECT year, ies_code, count(*)::BIGINT AS student_lines, sum(count_students)::BIGINT AS students
           FROM ({STAGE_STUDENTS_SQL}) x GROUP BY ALL),
     t AS (SELECT year, ies_code, count(*)::BIGINT AS teacher_lines, sum(count_teachers)::BIGINT AS teachers
           FROM ({STAGE_TEACHERS_SQL}) y GROUP BY ALL)
SELECT s.year, s.ies_code, student_lines, students, teacher_lines, teachers
FROM s JOIN t ON s.year = t.year AND s.ies_code = t.ies_code
"""

GUARDED_RATIO_SQL = f"""
SELECT year, ies_code, students, teachers,
       CASE WHEN teachers > 0 AND students IS NOT NULL THEN students::DOUBLE / teachers::DOUBLE END AS ratio
FROM ({JOIN_MEASURES_SQL}) j
"""

FANOUT_KEYS_SQL = f"""
WITH s AS (SELECT year, ies_code, ies_name, sede_city, sum(count_students)::BIGINT AS s, count(*)::BIGINT AS m
           FROM ({STAGE_STUDENTS_SQL}) x GROUP BY ALL),
     t AS (SELECT year, ies_code, sum(count_teachers)::BIGINT AS t, count(*)::BIGINT AS n
           FROM ({STAGE_TEACHERS_SQL}) y GROUP BY ALL)
SELECT s.year, s.ies_code, s.ies_name, s.sede_city, m, n,
       s.s AS students, (n * s.s)::BIGINT AS students_pairwise,
       t.t AS teachers, (m * t.t)::BIGINT AS teachers_pairwise
FROM s JOIN t ON s.year = t.year AND s.ies_code = t.ies_code
WHERE m > 1 OR n > 1
"""

UNMATCHED_KEYS_SQL = f"""
WITH s AS (SELECT year, ies_code, count(*)::BIGINT AS lines, sum(count_students)::BIGINT AS total
           FROM ({STAGE_STUDENTS_SQL}) x WHERE ies_code IS NOT NULL GROUP BY ALL),
     t AS (SELECT year, ies_code, count(*)::BIGINT AS lines, sum(count_teachers)::BIGINT AS total
           FROM ({STAGE_TEACHERS_SQL}) y WHERE ies_code IS NOT NULL GROUP BY ALL)
SELECT year, ies_code, 'students_only' AS side, lines, total FROM s
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.year = s.year AND t.ies_code = s.ies_code)
UNION ALL
SELECT year, ies_code, 'teachers_only', lines, total FROM t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE t.year = s.year AND t.ies_code = s.ies_code)
"""

NAME_VARIANTS_SQL = f"""
WITH p AS (SELECT DISTINCT year, ies_code, ies_name, sede_city FROM ({STAGE_STUDENTS_SQL}) x)
SELECT year, ies_code, count(*)::BIGINT AS pairs,
       count(DISTINCT coalesce(ies_name, chr(0) || 'null'))::BIGINT AS names,
       count(DISTINCT coalesce(sede_city, chr(0) || 'null'))::BIGINT AS cities
FROM p GROUP BY year, ies_code HAVING count(*) > 1
"""

CHECK_NON_EMPTY_SQL = f"""
SELECT 'students' AS side, count(*)::BIGINT AS row_count, count(*) > 0 AS ok FROM ({STAGE_STUDENTS_SQL}) s
UNION ALL
SELECT 'teachers', count(*)::BIGINT, count(*) > 0 FROM ({STAGE_TEACHERS_SQL}) t
"""

LOAD_STAGING_SQL = f"""
SELECT 'staging.students' AS table_name, count(*)::BIGINT AS row_count FROM ({STAGE_STUDENTS_SQL}) s
UNION ALL
SELECT 'staging.teachers', count(*)::BIGINT FROM ({STAGE_TEACHERS_SQL}) t
"""

# Exact quotient rounded half away from zero at 19 places, built from
# integer arithmetic because DuckDB divides decimals as doubles.
MART_DECIMAL_SQL = f"""
WITH m AS ({RATIO_MART_SQL}),
     q AS (SELECT *, CASE WHEN teachers > 0 THEN
                      (abs(students)::HUGEINT * CAST('20000000000000000000' AS HUGEINT) + teachers)
                      // (2 * greatest(teachers, 1)::HUGEINT) END AS q FROM m)
SELECT year, ies_code, ies_name, sede_city, students, teachers,
       CASE WHEN teachers > 0 AND students IS NOT NULL THEN
         CAST((CASE WHEN students < 0 THEN '-' ELSE '' END)
              || (q // CAST('10000000000000000000' AS HUGEINT))::VARCHAR || '.'
              || lpad((q % CAST('10000000000000000000' AS HUGEINT))::VARCHAR, 19, '0') AS DECIMAL(38,19))
       END AS student_teacher_ratio
FROM q
"""

# Portal of a stored line: the folder just above the workbook file.
PORTAL_OF_PATH = r"/([0-9]+)/[^/]+$"

MART_BY_PORTAL_SQL = f"""
WITH p AS (SELECT *, TRY_CAST(regexp_extract(source_path, '{PORTAL_OF_PATH}', 1) AS BIGINT) AS portal_id
           FROM ({PARSED_LINES_SQL}) x
           WHERE year IN (2022, 2023, 2024) AND count_state <> 'malformed'
             AND contains(strip_accents(lower(city)), 'bogota')),
     s AS (SELECT portal_id, year, code AS ies_code, name AS ies_name, city AS sede_city,
                  sum(count)::BIGINT AS students FROM p WHERE source_table = 'enrollment_raw' GROUP BY ALL),
     t AS (SELECT portal_id, year, code AS ies_code, sum(count)::BIGINT AS teachers
           FROM p WHERE source_table = 'teacher_raw' GROUP BY ALL)
SELECT s.portal_id, s.year, s.ies_code, s.ies_name, s.sede_city, students, teachers,
       CASE WHEN teachers > 0 AND students IS NOT NULL THEN students::DOUBLE / teachers::DOUBLE END AS student_teacher_ratio
FROM s JOIN t ON s.portal_id = t.portal_id AND s.year = t.year AND s.ies_code = t.ies_code
"""

ORDER_MART_SQL = f"""
SELECT row_number() OVER (ORDER BY ies_code ASC NULLS LAST, year ASC NULLS LAST,
                          ies_name ASC NULLS LAST, sede_city ASC NULLS LAST)::BIGINT AS row_pos, *
FROM ({RATIO_MART_SQL}) m
"""


# ---------------------------------------------------------------------------
# Staging.


def staged_students(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] | None = DEFAULT_YEARS,
    needle: str | None = CITY_NEEDLE,
    ignore_accents: bool = True,
) -> DataFrame:
    """Typed student rows: year, ies_code, ies_name, sede_city, count_students."""
    return students_view(stage_lines(enrollment_lines(spark, data_dir), years, needle, ignore_accents))


def staged_teachers(
    spark: SparkSession,
    data_dir: str,
    years: Iterable[int] | None = DEFAULT_YEARS,
    needle: str | None = CITY_NEEDLE,
    ignore_accents: bool = True,
) -> DataFrame:
    """Typed teacher rows: year, ies_code, count_teachers (zero and negatives kept)."""
    return teachers_view(stage_lines(teacher_lines(spark, data_dir), years, needle, ignore_accents))


def write_quarantine(lines: DataFrame, path: str) -> None:
    """Append the left-out lines of ``lines`` to the quarantine folder at ``path``."""
    quarantine(lines).write.mode("append").parquet(path)


def stage_students(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Student staging for the default years and city; left-out lines go to a quarantine."""
    write_quarantine(enrollment_lines(spark, data_dir), quarantine_path or run_folder(spark, "quarantine"))
    return staged_students(spark, data_dir)


def stage_teachers(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Teacher staging for the default years and city; left-out lines go to a quarantine."""
    write_quarantine(teacher_lines(spark, data_dir), quarantine_path or run_folder(spark, "quarantine"))
    return staged_teachers(spark, data_dir)


def stage_students_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student staging that fails on any unreadable year or count in the whole input."""
    assert_readable(enrollment_lines(spark, data_dir))
    return staged_students(spark, data_dir)


def check_non_empty(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    """One row per staging side with its row count and whether it is above zero."""
    s = staged_students(spark, data_dir, years).select(F.lit("students").alias("side"))
    t = staged_teachers(spark, data_dir, years).select(F.lit("teachers").alias("side"))
    sides = spark.createDataFrame([("students",), ("teachers",)], "side string")
    counts = s.unionByName(t).groupBy("side").agg(F.count(F.lit(1)).alias("row_count"))
    return (
        sides.join(counts, "side", "left")
        .select("side", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
        .withColumn("ok", F.col("row_count") > 0)
    )


class EmptyStagingError(RuntimeError):
    """Raised by strict checks when a staging side has no rows."""


def assert_non_empty(students: DataFrame, teachers: DataFrame) -> None:
    """Strict check: fail before any write when either staging side is empty."""
    empty = [name for name, df in (("students", students), ("teachers", teachers)) if df.isEmpty()]
    if empty:
        raise EmptyStagingError(f"no staged rows for: {', '.join(empty)}")


# ---------------------------------------------------------------------------
# Measures and the mart.


def sum_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.sum_measures(staged_students(spark, data_dir), staged_teachers(spark, data_dir))


def join_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.join_measures(staged_students(spark, data_dir), staged_teachers(spark, data_dir))


def guarded_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ratio_of(join_measures(spark, data_dir))


def build_facts(students: DataFrame, teachers: DataFrame, mode: str = "totals") -> DataFrame:
    """Fact rows with the declared fact schema."""
    return M.ratio_mart(students, teachers, mode=mode)


def store_facts(facts: DataFrame, warehouse: str | None = None) -> DataFrame:
    """Overwrite the fact table, publish the mart view over it and return the view."""
    T.overwrite_table(facts, FACT_TABLE, warehouse=warehouse)
    return T.publish_view(facts.sparkSession, MART_VIEW, FACT_TABLE)


def ratio_mart(spark: SparkSession, data_dir: str, mode: str = "totals", warehouse: str | None = None) -> DataFrame:
    """Ratio per institution, name, city and year for the target city and years, stored and published."""
    facts = build_facts(staged_students(spark, data_dir), staged_teachers(spark, data_dir), mode)
    return store_facts(facts, warehouse)


def ratio_mart_pairwise(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The mart with the sums of a line-level join before summing (n*S, m*T)."""
    return ratio_mart(spark, data_dir, mode="pairwise", warehouse=warehouse)


def publish_mart(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Store the facts, then (re)publish the view; the view is what BI tools read."""
    ratio_mart(spark, data_dir, warehouse=warehouse)
    return T.publish_view(spark, MART_VIEW, FACT_TABLE)


def mart_all_cities(spark: SparkSession, data_dir: str, years=range(2019, 2026)) -> DataFrame:
    """The mart with no city filter over every year of the data."""
    return build_facts(
        staged_students(spark, data_dir, years, needle=None),
        staged_teachers(spark, data_dir, years, needle=None),
    )


def mart_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart with the ratio as DECIMAL(38,19), rounded half away from zero."""
    return M.ratio_mart(staged_students(spark, data_dir), staged_teachers(spark, data_dir), decimal=True)


def mart_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Literal city test and line-level join sums, as the original query computes them."""
    return build_facts(
        staged_students(spark, data_dir, ignore_accents=False),
        staged_teachers(spark, data_dir, ignore_accents=False),
        mode="pairwise",
    )


def order_mart(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """The mart view read in its documented order, numbered from 1 (nulls last)."""
    view = ratio_mart(spark, data_dir, warehouse=warehouse)
    order = [F.col(c).asc_nulls_last() for c in ("ies_code", "year", "ies_name", "sede_city")]
    numbered = with_row_positions(view, order)
    return numbered.select("row_pos", *FACT_SCHEMA.fieldNames())


def fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.fanout_keys(staged_students(spark, data_dir), staged_teachers(spark, data_dir))


def unmatched_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.unmatched_keys(staged_students(spark, data_dir), staged_teachers(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.name_variants(staged_students(spark, data_dir))


# ---------------------------------------------------------------------------
# Stored staging and refreshes.


def load_staging_frames(
    students: DataFrame,
    teachers: DataFrame,
    on_empty: str = "replace",
    warehouse: str | None = None,
) -> DataFrame:
    """Overwrite both staging tables and report the rows each holds."""
    spark = students.sparkSession
    new = T.Refresh(spark, warehouse)
    new.write(STUDENTS_TABLE, students, on_empty)
    new.write(TEACHERS_TABLE, teachers, on_empty)
    new.commit()
    s = spark.table(STUDENTS_TABLE).select(F.lit(STUDENTS_TABLE).alias("table_name"))
    t = spark.table(TEACHERS_TABLE).select(F.lit(TEACHERS_TABLE).alias("table_name"))
    names = spark.createDataFrame([(STUDENTS_TABLE,), (TEACHERS_TABLE,)], "table_name string")
    counts = s.unionByName(t).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def load_staging(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS, on_empty: str = "replace",
                 warehouse: str | None = None) -> DataFrame:
    """Write staging.students and staging.teachers, replacing earlier contents."""
    return load_staging_frames(
        staged_students(spark, data_dir, years), staged_teachers(spark, data_dir, years),
        on_empty=on_empty, warehouse=warehouse,
    )


def store_refresh(students: DataFrame, teachers: DataFrame, on_empty: str = "replace",
                  warehouse: str | None = None, others: dict[str, DataFrame] | None = None) -> DataFrame:
    """Store staging, the facts built from it and ``others`` as one refresh, and return the mart view.

    Readers see all of it or, if the run stops before its end, none of it.
    """
    new = T.Refresh(students.sparkSession, warehouse)
    stored = new.write(STUDENTS_TABLE, students, on_empty), new.write(TEACHERS_TABLE, teachers, on_empty)
    new.write(FACT_TABLE, build_facts(*stored))
    for name, rows in (others or {}).items():
        new.write(name, rows)
    new.commit()
    return T.publish_view(students.sparkSession, MART_VIEW, FACT_TABLE)


def refresh(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS, on_empty: str = "replace",
            warehouse: str | None = None) -> DataFrame:
    """One full refresh: staging tables, the facts from them and the view, published together."""
    return store_refresh(staged_students(spark, data_dir, years), staged_teachers(spark, data_dir, years), on_empty, warehouse)


def refresh_rerun(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Refresh after a run that stopped between staging and facts, then once more; one copy of the facts remains."""
    load_staging(spark, data_dir, warehouse=warehouse)
    refresh(spark, data_dir, warehouse=warehouse)
    refresh(spark, data_dir, warehouse=warehouse)
    return spark.table(FACT_TABLE)


def rerun_keep_stale_staging(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """A rerun with no new staging rows under the keep rule rebuilds facts from the earlier staging."""
    refresh(spark, data_dir, warehouse=warehouse)
    refresh(spark, data_dir, years=[2030], on_empty="keep", warehouse=warehouse)
    return spark.table(FACT_TABLE)


def export_mart_jdbc(spark: SparkSession, data_dir: str, url: str | None = None,
                     table: str = "analytics.fact_ies_year") -> DataFrame:
    """Copy the mart into a database table through JDBC and read it back.

    Without a URL an embedded database in the job's folder is used; it lives
    in the driver process, so it serves local sessions only.
    """
    if url is None:
        folder = run_folder(spark, "jdbc")
        if folder.startswith("file:"):
            folder = folder[len("file:"):]
        url = f"jdbc:derby:{folder}/db;create=true"
    facts = build_facts(staged_students(spark, data_dir), staged_teachers(spark, data_dir))
    T.export_jdbc(facts, url, table)
    back = T.read_jdbc(spark, url, table)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])


def stage_students_stream(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Student staging computed by the streaming job over enrollment_raw."""
    from sheetmart.streaming.enrollment import stage_enrollment_stream

    out = out or run_folder(spark, "students-stream")
    return stage_enrollment_stream(spark, data_dir, "enrollment_raw.parquet", out, f"{out}/checkpoint")


def mart_by_portal(spark: SparkSession, data_dir: str, years=DEFAULT_YEARS) -> DataFrame:
    """The ratio mart with the portal as one more key.

    The portal is read from the stored line's path (the folder above the
    workbook file).  Each side is summed per portal and group before the join,
    so the institution present in every portal is split into one row per
    portal and shows what each portal contributes to its totals.
    """
    portal = F.regexp_extract("source_path", PORTAL_OF_PATH, 1).try_cast("bigint")
    s = stage_lines(enrollment_lines(spark, data_dir), years).withColumn("portal_id", portal)
    t = stage_lines(teacher_lines(spark, data_dir), years).withColumn("portal_id", portal)
    students = s.groupBy("portal_id", "year", F.col("code").alias("ies_code"), F.col("name").alias("ies_name"),
                         F.col("city").alias("sede_city")).agg(F.sum("count").alias("students"))
    teachers = t.groupBy("portal_id", "year", F.col("code").alias("ies_code")).agg(F.sum("count").alias("teachers"))
    j = students.join(teachers, ["portal_id", "year", "ies_code"], "inner")
    return j.select(
        "portal_id", "year", "ies_code", "ies_name", "sede_city", "students", "teachers",
        guarded_ratio_column("students", "teachers").alias("student_teacher_ratio"),
    )
