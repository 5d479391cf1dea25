"""Locating and scanning the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmart.sources.raw import ENROLLMENT, TEACHERS, LineLayout, read_lines, uniform_lines


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def layout_lines(spark: SparkSession, data_dir: str, layout: LineLayout, *more: str) -> DataFrame:
    """Uniform lines of one raw line table, read with its all-text schema."""
    return uniform_lines(read_lines(spark, table_path(data_dir, layout.table), layout), layout, *more)


def enrollment_lines(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return layout_lines(spark, data_dir, ENROLLMENT, *more)


def teacher_lines(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return layout_lines(spark, data_dir, TEACHERS, *more)


def all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw line tables stacked; ``source_table`` tells them apart."""
    return enrollment_lines(spark, data_dir).unionByName(teacher_lines(spark, data_dir))
