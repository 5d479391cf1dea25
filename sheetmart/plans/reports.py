"""Reports on the mart and its inputs for the people who publish and maintain it.

They answer what changed between two refreshes, how an institution's ratio
develops, what the city's ratio is as a whole, where several files may count the
same people twice, where both sides were reported for different terms, why a
dataset was not found, and which columns unfamiliar workbooks hold.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetmart.functions.parse import INTEGER_TEXT, int_text
from sheetmart.functions.ratio import guarded_ratio
from sheetmart.operators import links as K
from sheetmart.operators import measures as M
from sheetmart.operators import workbooks as W
from sheetmart.operators.lines import DEFAULT_YEARS
from sheetmart.operators.staging import stage_lines, students_view, teachers_view
from sheetmart.plans import acquisition, mart
from sheetmart.plans.inputs import enrollment_lines, teacher_lines
from sheetmart.plans.line_checks import PARSED_LINES_SQL
from sheetmart.session import broadcast_within, materialize, run_folder

#: The refresh that ``mart_revisions`` compares the present one with.
EARLIER_REFRESH = "2026-01-01T00:00:00Z"
MART_KEY = ["year", "ies_code", "ies_name", "sede_city"]

# ---------------------------------------------------------------------------
# SQL statements of the results (DuckDB dialect, views named after the input tables).

RATIO_TREND_SQL = f"""
WITH s AS (SELECT year, ies_code, sum(count_students)::BIGINT AS students FROM ({mart.STAGE_STUDENTS_SQL}) x GROUP BY ALL),
     t AS (SELECT year, ies_code, sum(count_teachers)::BIGINT AS teachers FROM ({mart.STAGE_TEACHERS_SQL}) y GROUP BY ALL),
     n AS (SELECT ies_code, min(ies_name) AS ies_name FROM ({mart.STAGE_STUDENTS_SQL}) z GROUP BY ALL),
     r AS (SELECT year, ies_code, ies_name, students, teachers,
                  CASE WHEN teachers > 0 THEN students::DOUBLE / teachers::DOUBLE END AS student_teacher_ratio
           FROM s JOIN t USING (year, ies_code) JOIN n USING (ies_code))
SELECT r.*, p.student_teacher_ratio AS previous_ratio, r.student_teacher_ratio - p.student_teacher_ratio AS ratio_change
FROM r LEFT JOIN r p ON p.ies_code = r.ies_code AND p.year = r.year - 1
"""

DOUBLE_COUNT_CHECK_SQL = f"""
WITH staged AS (
  SELECT CASE source_table WHEN 'enrollment_raw' THEN 'students' ELSE 'teachers' END AS side, year, code AS ies_code, source_path,
         regexp_extract(source_path, '^(.*)/', 1) AS folder, count
  FROM ({PARSED_LINES_SQL}) p
  WHERE year IN (2022, 2023, 2024) AND count_state <> 'malformed' AND contains(strip_accents(lower(city)), 'bogota')),
files AS (SELECT side, year, ies_code, source_path, folder, count(*)::BIGINT AS lines, sum(count)::BIGINT AS total FROM staged GROUP BY ALL)
SELECT side, year, ies_code, source_path, files, lines, total
FROM (SELECT *, count(*) OVER (PARTITION BY side, year, ies_code, folder) AS files FROM files) f
WHERE files > 1
"""

# Staged lines of both sides with each line's own sector and term.
STAGED_DETAILS_SQL = f"""
SELECT p.source_table = 'enrollment_raw' AS student, p.year, p.code AS ies_code, p.count, d.sector, d.term
FROM ({PARSED_LINES_SQL}) p
JOIN (SELECT DISTINCT 'enrollment_raw' AS source_table, source_path, row_num, sector, term FROM enrollment_raw
      UNION ALL SELECT DISTINCT 'teacher_raw', source_path, row_num, sector, term FROM teacher_raw) d
  USING (source_table, source_path, row_num)
WHERE p.year IN (2022, 2023, 2024) AND p.count_state <> 'malformed' AND p.code IS NOT NULL
  AND contains(strip_accents(lower(p.city)), 'bogota')
"""

RATIO_TOTALS_SQL = f"""
WITH l AS ({STAGED_DETAILS_SQL}),
     k AS (SELECT year, ies_code FROM l GROUP BY ALL HAVING bool_or(student) AND bool_or(NOT student)),
     r AS (SELECT grouping(year, sector) AS g, year, sector, count(DISTINCT ies_code) AS institutions,
                  (sum(count) FILTER (student))::BIGINT AS students, (sum(count) FILTER (NOT student))::BIGINT AS teachers
           FROM l JOIN k USING (year, ies_code) GROUP BY GROUPING SETS ((year, sector), (year), ()))
SELECT CASE g WHEN 0 THEN 'sector' WHEN 1 THEN 'year' ELSE 'all' END AS level, year, sector, institutions, students, teachers,
       CASE WHEN teachers > 0 THEN students::DOUBLE / teachers::DOUBLE END AS student_teacher_ratio
FROM r WHERE institutions > 0
"""

TERM_MISMATCH_SQL = f"""
WITH l AS (SELECT * REPLACE (TRY_CAST(NULLIF(regexp_extract(term, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER) AS term)
           FROM ({STAGED_DETAILS_SQL}) x),
     t AS (SELECT year, ies_code, term, bool_or(student) AS s, bool_or(NOT student) AS t,
                  sum(count) FILTER (student) AS students, sum(count) FILTER (NOT student) AS teachers FROM l GROUP BY ALL),
     r AS (SELECT year, ies_code, count(term) FILTER (s) AS student_terms, count(term) FILTER (t) AS teacher_terms,
                  count(term) FILTER (s AND t) AS shared_terms, sum(students) AS students, sum(teachers) AS teachers,
                  sum(students) FILTER (s AND t AND term IS NOT NULL) AS shared_students,
                  sum(teachers) FILTER (s AND t AND term IS NOT NULL) AS shared_teachers
           FROM t GROUP BY ALL HAVING bool_or(s) AND bool_or(t))
SELECT year, ies_code, student_terms, teacher_terms, shared_terms,
       CASE WHEN teachers > 0 THEN students::DOUBLE / teachers::DOUBLE END AS ratio,
       CASE WHEN shared_teachers > 0 THEN shared_students::DOUBLE / shared_teachers::DOUBLE END AS shared_ratio
FROM r WHERE student_terms > shared_terms OR teacher_terms > shared_terms
"""


def ratio_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per institution and year, whatever its spellings, with the change since the year before.

    A year without a ratio is not bridged: the year after it has no change.
    """
    students = mart.staged_students(spark, data_dir).where(F.col("ies_code").isNotNull())
    students = students.groupBy("ies_code", "year").agg(F.sum("count_students").alias("students"), F.min("ies_name").alias("ies_name"))
    # One name for all years, also those that only the student side has.
    students = students.withColumn("ies_name", F.min("ies_name").over(Window.partitionBy("ies_code")))
    teachers = mart.staged_teachers(spark, data_dir).groupBy("ies_code", "year").agg(F.sum("count_teachers").alias("teachers"))
    rows = students.join(teachers, ["ies_code", "year"]).withColumn("student_teacher_ratio", guarded_ratio("students", "teachers"))
    by_year = Window.partitionBy("ies_code").orderBy("year")
    year_before = F.lag("year").over(by_year) == F.col("year") - 1
    rows = rows.withColumn("previous_ratio", F.when(year_before, F.lag("student_teacher_ratio").over(by_year)))
    change = F.col("student_teacher_ratio") - F.col("previous_ratio")
    return rows.select("year", "ies_code", "ies_name", "students", "teachers", "student_teacher_ratio", "previous_ratio", change.alias("ratio_change"))


def double_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of one folder that feed the same institution and year, with what each adds to the total."""
    students = stage_lines(enrollment_lines(spark, data_dir)).withColumn("side", F.lit("students"))
    staged = students.unionByName(stage_lines(teacher_lines(spark, data_dir)).withColumn("side", F.lit("teachers")))
    files = staged.groupBy("side", "year", F.col("code").alias("ies_code"), "source_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("count").alias("total")
    )
    folder = F.regexp_extract("source_path", "(?s)^(.*)/", 1)
    together = Window.partitionBy("side", "year", "ies_code", folder)
    files = files.withColumn("files", F.count(F.lit(1)).over(together)).where("files > 1")
    return files.select("side", "year", "ies_code", "source_path", "files", "lines", "total")


def _sums_of_both_sides(spark: SparkSession, data_dir: str, detail: str) -> DataFrame:
    """Per year, ies_code and ``detail`` column: lines and counts of students and of teachers.

    Lines without a code are left out.  Both sides are stacked and added up before
    anything else moves, so an institution with a tenth of all lines is a few rows.
    """
    students = stage_lines(enrollment_lines(spark, data_dir, detail), more=[detail]).withColumn("student", F.lit(True))
    teachers = stage_lines(teacher_lines(spark, data_dir, detail), more=[detail]).withColumn("student", F.lit(False))
    lines = students.unionByName(teachers).where(F.col("code").isNotNull())
    return lines.withColumnRenamed("code", "ies_code").groupBy("year", "ies_code", detail).agg(
        F.count_if("student").alias("student_lines"), F.count_if(~F.col("student")).alias("teacher_lines"),
        F.sum(F.when(F.col("student"), F.col("count"))).alias("students"), F.sum(F.when(~F.col("student"), F.col("count"))).alias("teachers"),
    )


def ratio_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole city's ratio per year and sector, per year and over everything (``level`` tells which).

    Mart rows cannot be added up, because each spelling of an institution repeats
    its teachers; here every line counts once.  As in the mart, only institutions
    with lines on both sides in a year take part.  A missing sector is a sector too.
    """
    sums = _sums_of_both_sides(spark, data_dir, "sector")
    institution = Window.partitionBy("year", "ies_code")
    sums = sums.withColumn("sides", F.least(F.max("student_lines").over(institution), F.max("teacher_lines").over(institution))).where("sides > 0")
    totals = sums.rollup("year", "sector").agg(
        F.grouping_id().alias("summed"), F.count_distinct("ies_code").alias("institutions"),
        F.sum("students").alias("students"), F.sum("teachers").alias("teachers"),
    )
    level = F.when(F.col("summed") == 0, "sector").when(F.col("summed") == 1, "year").otherwise("all")
    return totals.select(
        level.alias("level"), "year", "sector", "institutions", "students", "teachers", guarded_ratio("students", "teachers").alias("student_teacher_ratio")
    )


def term_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institutions and years whose students and teachers were reported for different academic terms.

    Students of two terms over teachers of one give twice the true ratio, so
    ``shared_ratio`` takes only the terms that both sides have.  Terms are whole
    numbers; lines with any other term count in ``ratio`` alone.
    """
    term = int_text("term", "int")
    sums = _sums_of_both_sides(spark, data_dir, "term").withColumn("term", term).groupBy("year", "ies_code", "term").agg(
        *[F.sum(c).alias(c) for c in ("student_lines", "teacher_lines", "students", "teachers")]
    )
    has_term, taught, attended = F.col("term").isNotNull(), F.col("teacher_lines") > 0, F.col("student_lines") > 0
    shared = has_term & taught & attended
    keys = sums.groupBy("year", "ies_code").agg(
        F.count_if(has_term & attended).alias("student_terms"), F.count_if(has_term & taught).alias("teacher_terms"),
        F.count_if(shared).alias("shared_terms"), F.least(F.sum("student_lines"), F.sum("teacher_lines")).alias("sides"),
        guarded_ratio(F.sum("students"), F.sum("teachers")).alias("ratio"),
        guarded_ratio(F.sum(F.when(shared, F.col("students"))), F.sum(F.when(shared, F.col("teachers")))).alias("shared_ratio"),
    )
    return keys.where("sides > 0 AND (student_terms > shared_terms OR teacher_terms > shared_terms)").drop("sides")


def explain_missing(spark: SparkSession, data_dir: str, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Why each dataset without a link was not found, with the anchor on the portal's page that comes nearest.

    The causes tell a user what to correct: a failed page, the link's wording,
    its address, both, or nothing, when the portal does not list the dataset.
    """
    years = list(years)
    pages = acquisition.fetch_pages(spark, data_dir)
    anchors = materialize(K.page_anchors(pages), run_folder(spark, "anchors"))
    links = K.link_map(K.resolve_links(K.workbook_links(anchors)))
    matched = K.match_links(acquisition.request_grid(spark, data_dir, years), links, years)
    return K.missing_links(matched, pages, anchors, years)


def mart_at(spark: SparkSession, tables: str | acquisition.Snapshot, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """The lenient run's mart for a folder or an earlier state of it, without storing any table."""
    books, bodies = acquisition.books_and_bodies(spark, tables, acquisition.manifest_records(spark, tables, years))
    rows, _, mapping = acquisition.parsed_workbooks(spark, bodies, books)
    kept, _ = acquisition.staged_workbook_lines(rows, materialize(mapping, run_folder(spark, "mapping")), books, years)
    kept = materialize(kept, run_folder(spark, "kept"))
    students = students_view(kept.where(F.col("source_table") == "matriculados"))
    return M.ratio_mart(students, teachers_view(kept.where(F.col("source_table") == "docentes")))


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that were added to, removed from or revised in a mart, with old and new figures."""
    figures = F.struct("students", "teachers", F.col("student_teacher_ratio").alias("ratio"))
    both = before.select(*MART_KEY, figures.alias("old"), F.lit(None).cast(figures_type(before)).alias("new")).unionByName(
        after.select(*MART_KEY, F.lit(None).cast(figures_type(after)).alias("old"), figures.alias("new"))
    )
    # Grouping treats null keys as equal; each side has at most one row per key.
    pairs = both.groupBy(*MART_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("revised")
    same = F.col("old.students").eqNullSafe(F.col("new.students")) & F.col("old.teachers").eqNullSafe(F.col("new.teachers"))
    changed = pairs.withColumn("change", change).where((F.col("change") != "revised") | ~same)
    sides = [F.col(f"{side}.{c}").alias(f"{c}_{name}") for c in ("students", "teachers", "ratio") for side, name in (("old", "before"), ("new", "after"))]
    return changed.select(*MART_KEY, "change", *sides)


def figures_type(facts: DataFrame) -> str:
    kinds = {f.name: f.dataType.simpleString() for f in facts.schema.fields}
    return f"struct<students:{kinds['students']},teachers:{kinds['teachers']},ratio:{kinds['student_teacher_ratio']}>"


def mart_revisions(spark: SparkSession, data_dir: str, before: str = EARLIER_REFRESH) -> DataFrame:
    """What the mart of all fetches changes against the mart of those made before ``before``."""
    return revisions(mart_at(spark, acquisition.Snapshot(data_dir, before)), mart_at(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of all validated workbooks by dataset type: how common, how filled and how numeric each one is."""
    books, bodies = acquisition.books_and_bodies(spark, data_dir, acquisition.manifest_records(spark, data_dir))
    rows = materialize(W.sheet_rows(bodies), run_folder(spark, "sheet-rows"))
    names = materialize(W.header_names(rows).join(books.select("fetch_id", "type"), "fetch_id"), run_folder(spark, "names"))
    found = names.groupBy("type", "name").agg(F.count_distinct("fetch_id").alias("workbooks"), F.count_distinct("header").alias("headers"))

    # One row per workbook with its names in column order, so that rows are joined whole and not cell by cell.
    ordered = F.array_sort(F.collect_list(F.struct("col_pos", "name")))
    headers = names.groupBy("fetch_id", "type").agg(ordered.alias("columns"))
    data = rows.where(F.col("row_num") > W.HEADER_ROW).join(broadcast_within(headers, row_bytes=4096), "fetch_id")
    cells = data.select("type", F.explode(F.arrays_zip(F.col("columns.name").alias("name"), F.col("cells").alias("value"))).alias("c"))
    filled = cells.select("type", "c.name", "c.value").groupBy("type", "name").agg(
        F.count(F.lit(1)).alias("cells"), F.count("value").alias("filled"), F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("value").rlike(INTEGER_TEXT)).alias("integers"),
    )
    counts = ["cells", "filled", "distinct_values", "integers"]
    return found.join(filled, ["type", "name"], "left").select(
        "type", "name", "workbooks", "headers", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
