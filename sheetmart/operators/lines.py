"""Line-level parsing, checks and filters over the raw line tables.

Every function takes "uniform lines" (see ``sources.raw.uniform_lines``):
source_table, source_path, row_num, year_text, code, name, city, count_text.
Lines that appear twice are the same line; ``distinct_lines`` removes copies
with one shuffle on the line key, which spreads evenly whatever the skew of
institutions.  Because copies are equal rows, row-wise filters and
projections are applied before the shuffle so that only surviving narrow rows
move.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.parse import blank_text, int_text
from sheetmart.functions.text import folded_contains, literal_contains

LINE_ID = ["source_table", "source_path", "row_num"]

CITY_NEEDLE = "bogota"
DEFAULT_YEARS = (2022, 2023, 2024)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_table, source_path, row_num).

    Rows equal in the line key are copies, and every column here is computed
    from the row alone, so copies stay equal after any projection: a plain
    ``distinct`` over the projected columns removes them.  It plans as a hash
    aggregation with a partial stage (no sort), and filters on the kept
    columns can move below it.
    """
    return lines.distinct()


def with_year(lines: DataFrame) -> DataFrame:
    """Add ``year`` (INT, null when invalid) and ``year_valid``."""
    year = int_text("year_text", "int")
    return lines.withColumn("year", year).withColumn("year_valid", F.col("year").isNotNull())


def with_count(lines: DataFrame) -> DataFrame:
    """Add ``count_state`` ('blank', 'ok', 'malformed') and ``count`` (BIGINT)."""
    value = int_text("count_text", "bigint")
    state = (
        F.when(blank_text("count_text"), F.lit("blank"))
        .when(value.isNotNull(), F.lit("ok"))
        .otherwise(F.lit("malformed"))
    )
    return lines.withColumn("count_state", state).withColumn(
        "count", F.when(state == "ok", value)
    )


def city_test(city_col: str, needle: str = CITY_NEEDLE, ignore_accents: bool = True):
    """The city predicate: folded (default) or literal lower-case containment."""
    if ignore_accents:
        return folded_contains(city_col, needle)
    return literal_contains(city_col, needle)


def cast_year(lines: DataFrame) -> DataFrame:
    """One row per distinct line: year_text as given, valid flag and year."""
    parsed = with_year(lines.select(*LINE_ID, "year_text"))
    return distinct_lines(parsed).select(
        *LINE_ID, "year_text", F.col("year_valid").alias("valid"), "year"
    )


def year_check(lines: DataFrame) -> DataFrame:
    """Distinct lines whose year text is not an integer, whatever else they hold."""
    bad = with_year(lines.select(*LINE_ID, "year_text")).where(~F.col("year_valid"))
    return distinct_lines(bad).select(*LINE_ID, "year_text")


def parse_counts(lines: DataFrame) -> DataFrame:
    """One row per distinct line: count_text, state and parsed count."""
    parsed = with_count(lines.select(*LINE_ID, "count_text"))
    return distinct_lines(parsed).select(*LINE_ID, "count_text", F.col("count_state").alias("state"), "count")


def filter_years(lines: DataFrame, years: Iterable[int] = DEFAULT_YEARS) -> DataFrame:
    """Distinct lines whose parsed year is in ``years``; the file's own year does not matter."""
    wanted = sorted(set(int(y) for y in years))
    kept = with_year(lines.select(*LINE_ID, "year_text")).where(F.col("year").isin(wanted))
    return distinct_lines(kept).select(*LINE_ID, "year")


def filter_city(lines: DataFrame, needle: str = CITY_NEEDLE, ignore_accents: bool = True) -> DataFrame:
    """Distinct lines whose city contains the needle (folded or literal)."""
    kept = lines.select(*LINE_ID, "city").where(city_test("city", needle, ignore_accents))
    return distinct_lines(kept)


def quarantine(lines: DataFrame) -> DataFrame:
    """Distinct lines with an unreadable year, else an unreadable count.

    reason 'year' carries the year text, reason 'count' the count text.
    Good lines outside the years or the city are not listed.
    """
    parsed = with_count(with_year(lines.select(*LINE_ID, "year_text", "count_text")))
    bad = parsed.where(~F.col("year_valid") | (F.col("count_state") == "malformed"))
    out = bad.select(
        *LINE_ID,
        F.when(~F.col("year_valid"), F.lit("year")).otherwise(F.lit("count")).alias("reason"),
        F.when(~F.col("year_valid"), F.col("year_text")).otherwise(F.col("count_text")).alias("value"),
    )
    return distinct_lines(out)


def quarantine_summary(left_out: DataFrame) -> DataFrame:
    """Per (source_table, source_path, reason): lines, distinct_values, example.

    Partial aggregation runs before the shuffle; the distinct count is exact.
    """
    return left_out.groupBy("source_table", "source_path", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("example"),
    )


def city_match_audit(lines: DataFrame, needle: str = CITY_NEEDLE) -> DataFrame:
    """Per distinct city text: distinct lines carrying it and both filter verdicts.

    The line count is a distinct count over the line key, done as two
    aggregations (distinct (city, line), then count per city) so that a city
    carried by a third of all lines never gathers in one task before the
    partial aggregation.  The folding UDF then runs once per city.
    """
    per_line = lines.where(F.col("city").isNotNull()).select("city", *LINE_ID).dropDuplicates()
    per_city = per_line.groupBy("city").agg(F.count(F.lit(1)).alias("lines"))
    return per_city.select(
        "city",
        "lines",
        city_test("city", needle, True).alias("accent_insensitive"),
        city_test("city", needle, False).alias("literal"),
    )
