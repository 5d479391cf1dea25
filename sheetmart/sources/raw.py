"""The raw zone's line tables: first-sheet lines of stored workbooks, as text.

Both tables are read with a declared schema in which every sheet cell is
text, so no type inference happens and a bad cell can never break the scan.
A line is identified by (source_path, row_num); a line read twice is the same
line and is counted once downstream.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

LINE_KEY = ["source_path", "row_num"]


def _text_schema(columns: list[str]) -> StructType:
    fields = [StructField("source_path", StringType()), StructField("row_num", IntegerType())]
    fields += [StructField(c, StringType()) for c in columns]
    return StructType(fields)


ENROLLMENT_SCHEMA = _text_schema(
    [
        "year_text", "term", "institution_code", "institution_name", "sector",
        "program_code", "program_name", "program_level", "delivery_mode",
        "municipality_code", "department", "program_city", "sex", "enrolled",
    ]
)

TEACHER_SCHEMA = _text_schema(
    [
        "year_text", "term", "institution_code", "institution_name", "sector",
        "seat_city", "highest_degree", "dedication", "sex", "teachers",
    ]
)


@dataclass(frozen=True)
class LineLayout:
    """Where the staging fields live in one raw line table."""

    table: str
    schema: StructType
    city: str
    count: str
    code: str = "institution_code"
    name: str = "institution_name"
    year: str = "year_text"


ENROLLMENT = LineLayout("enrollment_raw", ENROLLMENT_SCHEMA, city="program_city", count="enrolled")
TEACHERS = LineLayout("teacher_raw", TEACHER_SCHEMA, city="seat_city", count="teachers")


def read_lines(spark: SparkSession, path: str, layout: LineLayout) -> DataFrame:
    """Scan one raw line table with its declared all-text schema."""
    return spark.read.schema(layout.schema).parquet(path)


def uniform_lines(df: DataFrame, layout: LineLayout, *more: str) -> DataFrame:
    """Project a raw line table onto the columns every check needs.

    Columns: source_table, source_path, row_num, year_text, code, name, city,
    count_text and the ``more`` ones asked for, which keep their names.  Column
    pruning reaches the Parquet scan.
    """
    return df.select(
        F.lit(layout.table).alias("source_table"),
        "source_path",
        "row_num",
        F.col(layout.year).alias("year_text"),
        F.col(layout.code).alias("code"),
        F.col(layout.name).alias("name"),
        F.col(layout.city).alias("city"),
        F.col(layout.count).alias("count_text"),
        *more,
    )
