"""Staging: typed student and teacher rows from raw lines.

A line is kept when its year is valid and requested, its count is valid or
blank, and its city passes the city test.  Lines with an invalid year or a
malformed count are left out wherever they are, and listed by
``operators.lines.quarantine``.  The strict variant fails instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.lines import (
    CITY_NEEDLE,
    DEFAULT_YEARS,
    LINE_ID,
    city_test,
    distinct_lines,
    quarantine,
    with_count,
    with_year,
)


class StrictStagingError(ValueError):
    """Raised when strict staging meets an unreadable year or count."""


def stage_lines(
    lines: DataFrame,
    years: Iterable[int] | None = DEFAULT_YEARS,
    needle: str | None = CITY_NEEDLE,
    ignore_accents: bool = True,
    distinct: bool = True,
    more: Iterable[str] = (),
) -> DataFrame:
    """Kept distinct lines with the line id, year, code, name, city, count and the ``more`` columns.

    ``years=None`` keeps every valid year; ``needle=None`` applies no city test.
    ``distinct=False`` skips the copy removal for inputs whose line ids are
    already unique (lines read straight from workbooks).
    The cheap JVM predicates run first; the folding UDF only sees lines that
    already passed them, and the line-key shuffle only moves kept rows.
    """
    parsed = with_count(with_year(lines))
    cond = F.col("year_valid") & (F.col("count_state") != "malformed")
    if years is not None:
        cond = cond & F.col("year").isin(sorted(set(int(y) for y in years)))
    kept = parsed.where(cond)
    if needle is not None:
        kept = kept.where(city_test("city", needle, ignore_accents))
    kept = kept.select(*LINE_ID, "year", "code", "name", "city", "count", *more)
    return distinct_lines(kept) if distinct else kept


def students_view(staged: DataFrame) -> DataFrame:
    """Student staging columns: year, ies_code, ies_name, sede_city, count_students."""
    return staged.select(
        "year",
        F.col("code").alias("ies_code"),
        F.col("name").alias("ies_name"),
        F.col("city").alias("sede_city"),
        F.col("count").alias("count_students"),
    )


def teachers_view(staged: DataFrame) -> DataFrame:
    """Teacher staging columns: year, ies_code, count_teachers."""
    return staged.select(
        "year",
        F.col("code").alias("ies_code"),
        F.col("count").alias("count_teachers"),
    )


def assert_readable(lines: DataFrame, sample: int = 5) -> None:
    """Fail when any line, in any city or year, has an unreadable year or count.

    Runs as its own action over the unfiltered input, so that no optimizer
    reordering can hide a bad value behind a filter.  The error gives their
    number and the first ones, unreadable years before unreadable counts.
    """
    unreadable = quarantine(lines)
    bad = unreadable.orderBy(F.desc(F.col("reason") == "year"), "source_path", "row_num").limit(sample).collect()
    if bad:
        shown = ", ".join(f"{r['source_path']}:{r['row_num']} {r['reason']}={r['value']!r}" for r in bad)
        raise StrictStagingError(f"{unreadable.count()} unreadable values in raw lines, the first ones: {shown}")
