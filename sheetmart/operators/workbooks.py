"""Workbook bodies to sheet cells, normalized headers and staged lines.

``sheet_cells`` and ``sheet_rows`` parse each body once inside a task
(``mapInPandas``); one body is one workbook, so a task holds at most one
sheet at a time.  Everything after that is JVM-side: header names are
normalized, mapped to staging columns per workbook (a table with one row per
workbook, broadcast behind a size check), and data rows pick their cells by
position with ``element_at``.  No shuffle by workbook is needed, so one
workbook holding a third of all lines does not gather in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched, chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.text import normalize_text
from sheetmart.functions.workbook import WorkbookError, stream_first_sheet
from sheetmart.session import broadcast_within, ship_package

CELL_SCHEMA = "fetch_id bigint, row_num int, col_pos int, header string, value string"
ROW_SCHEMA = "fetch_id bigint, row_num int, cells array<string>"
HEADER_ROW = 1

# Accepted normalized header names per staging column, in order of preference.
STAGING_NAMES = {
    "year": ["ano"],
    "ies_code": ["codigo_de_la_institucion"],
    "ies_name": ["institucion_de_educacion_superior_(ies)", "ies"],
    "sede_city": {
        "matriculados": ["municipio_de_oferta_del_programa"],
        "docentes": ["municipio_de_domicilio_de_la_ies"],
    },
    "count": {
        "matriculados": ["matriculados"],
        "docentes": ["no._de_docentes", "no__docentes", "docentes"],
    },
}
STAGING_COLUMNS = ["year", "ies_code", "ies_name", "sede_city", "count"]


#: Cells after which rows leave the Python worker.
FLUSH_CELLS = 500_000


def _row_frame(out: dict) -> pd.DataFrame:
    return pd.DataFrame(out).astype({"fetch_id": "int64", "row_num": "int32"})


def cell_batches(headers: list[str], rows: Iterator[tuple[int, list[str | None]]]) -> Iterator[pa.RecordBatch]:
    """row_num, col_pos, header, value of one sheet, every row padded to the widest one, some rows at a time."""
    width, names = len(headers), pa.array(headers, pa.string())
    for some in batched(rows, max(1, FLUSH_CELLS // max(1, width))):
        values = [v for _, cells in some for v in chain(cells, repeat(None, width - len(cells)))]
        columns = [
            pa.array(np.repeat(np.array([r for r, _ in some], np.int32), width)),
            pa.array(np.tile(np.arange(width, dtype=np.int32), len(some))),
            pa.concat_arrays([names] * len(some)),
            pa.array(values, pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["row_num", "col_pos", "header", "value"])


def keyed(name: str, key: pa.Scalar, batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with the same ``key`` before each row."""
    return pa.RecordBatch.from_arrays([pa.repeat(key, batch.num_rows), *batch.columns], names=[name, *batch.schema.names])


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for fetch_id, body in zip(batch.column("fetch_id"), batch.column("body")):
            try:
                headers, rows = stream_first_sheet(body.as_py())
            except WorkbookError:
                continue
            for cells in cell_batches(headers, rows):
                yield keyed("fetch_id", fetch_id, cells)


def _header_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return _rows(batches, with_data=False)


def _rows(batches: Iterator[pd.DataFrame], with_data: bool = True) -> Iterator[pd.DataFrame]:
    """Header row then data rows of each workbook; a row ends with its last filled cell."""
    def empty():
        return {"fetch_id": [], "row_num": [], "cells": []}

    out, held = empty(), 0
    for batch in batches:
        for fetch_id, body in zip(batch["fetch_id"], batch["body"]):
            try:
                headers, rows = stream_first_sheet(body)
            except WorkbookError:
                continue
            held += len(headers)
            out["fetch_id"].append(fetch_id)
            out["row_num"].append(HEADER_ROW)
            out["cells"].append(headers)
            for row_num, cells in rows if with_data else []:
                out["fetch_id"].append(fetch_id)
                out["row_num"].append(row_num)
                out["cells"].append(cells)
                held += len(cells) + 1
                if held >= FLUSH_CELLS:
                    yield _row_frame(out)
                    out, held = empty(), 0
    if out["fetch_id"]:
        yield _row_frame(out)


def sheet_cells(bodies: DataFrame) -> DataFrame:
    """fetch_id, row_num, col_pos, header, value for each data cell of each first sheet."""
    ship_package(bodies.sparkSession)
    return bodies.select("fetch_id", "body").mapInArrow(_cells, CELL_SCHEMA)


def sheet_rows(bodies: DataFrame, with_data: bool = True) -> DataFrame:
    """fetch_id, row_num, cells; row 1 holds the header names, later rows the data (left out on request)."""
    ship_package(bodies.sparkSession)
    return bodies.select("fetch_id", "body").mapInPandas(_rows if with_data else _header_rows, ROW_SCHEMA)


def header_names(rows: DataFrame) -> DataFrame:
    """fetch_id, col_pos, header, name (normalized) for every header cell."""
    headers = rows.where(F.col("row_num") == HEADER_ROW).select(
        "fetch_id", F.posexplode("cells").alias("col_pos", "header")
    )
    return headers.select("fetch_id", "col_pos", "header", normalize_text("header").alias("name"))


def header_collisions(names: DataFrame) -> DataFrame:
    """fetch_id, name, headers: names shared by two or more headers of one workbook."""
    return (
        names.groupBy("fetch_id", "name")
        .agg(F.count(F.lit(1)).alias("headers"))
        .where(F.col("headers") > 1)
    )


def _choice(names: dict[str, list[str]] | list[str], type_col: Column) -> list[tuple[Column | None, list[str]]]:
    if isinstance(names, dict):
        return [(type_col == t, accepted) for t, accepted in names.items()]
    return [(None, names)]


def column_mapping(names: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Per workbook: fetch_id, type, p_year ... p_count (0-based positions or null)
    and ``problems``, the sorted 'collision:NAME' and 'missing:COLUMN' texts.

    ``workbooks`` gives fetch_id and type.
    """
    first_pos = names.groupBy("fetch_id", "name").agg(
        F.min("col_pos").alias("col_pos"), F.count(F.lit(1)).alias("headers")
    )
    per_book = first_pos.groupBy("fetch_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "col_pos"))).alias("positions"),
        F.array_sort(F.collect_list(F.when(F.col("headers") > 1, F.concat(F.lit("collision:"), "name")))).alias("collisions"),
    )
    j = workbooks.select("fetch_id", "type").join(per_book, "fetch_id", "left")
    pos_cols = []
    for column in STAGING_COLUMNS:
        expr = None
        for cond, accepted in _choice(STAGING_NAMES[column], F.col("type")):
            found = F.coalesce(*[F.element_at("positions", F.lit(n)) for n in accepted]) if len(accepted) > 1 \
                else F.element_at("positions", F.lit(accepted[0]))
            if cond is None:
                expr = found
            else:
                expr = F.when(cond, found) if expr is None else expr.when(cond, found)
        pos_cols.append(expr.alias(f"p_{column}"))
    with_pos = j.select("fetch_id", "type", "collisions", *pos_cols)
    missing = F.filter(
        F.array(*[F.when(F.col(f"p_{c}").isNull(), F.lit(f"missing:{c}")) for c in STAGING_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    problems = F.concat(F.coalesce("collisions", F.array().cast("array<string>")), missing)
    return with_pos.select("fetch_id", "type", *[f"p_{c}" for c in STAGING_COLUMNS], problems.alias("problems"))


def workbook_lines(rows: DataFrame, mapping: DataFrame, books: DataFrame, books_rows: int | None = None) -> DataFrame:
    """Uniform lines of every workbook without problems.

    ``books`` gives fetch_id, portal_id, type, year and path; ``books_rows``,
    when known, bounds the broadcast mapping without another count.  Columns:
    source_table (the type), source_path, row_num, year_text, code, name,
    city, count_text, plus portal_id.
    """
    good = mapping.where(F.size("problems") == 0).join(books.drop("type"), "fetch_id")
    data = rows.where(F.col("row_num") > HEADER_ROW).join(
        broadcast_within(good, rows=books_rows), "fetch_id", "inner")

    def cell(c: str) -> Column:
        return F.try_element_at("cells", F.col(f"p_{c}") + 1)

    return data.select(
        F.col("type").alias("source_table"),
        F.col("path").alias("source_path"),
        "row_num",
        cell("year").alias("year_text"),
        cell("ies_code").alias("code"),
        cell("ies_name").alias("name"),
        cell("sede_city").alias("city"),
        cell("count").alias("count_text"),
        "portal_id",
    )


def union_by_name(rows: DataFrame, names: DataFrame, books: DataFrame) -> DataFrame:
    """Data rows of the given workbooks stacked by normalized column name.

    Columns: portal_id, type, year, fetch_id, row_num, then one column per
    normalized name found in any header (sorted); absent columns are null.
    A name shared by several headers of one workbook takes the first, and a
    header named like one of the leading columns gets the prefix ``sheet_``.
    ``fetch_id`` is the response that a workbook came with.  The set of names is collected to the driver: it is bounded by the header
    vocabulary, not by the data.
    """
    first = names.groupBy("fetch_id", "name").agg(F.min("col_pos").alias("col_pos"))
    vocab = sorted(r.name for r in first.select("name").distinct().collect() if r.name is not None)
    posmap = first.groupBy("fetch_id").agg(F.map_from_entries(F.collect_list(F.struct("name", "col_pos"))).alias("posmap"))
    lead = ["portal_id", "type", "year", "fetch_id", "row_num"]
    labels = {}
    for name in vocab:
        label = name
        while label in lead or (label != name and label in vocab):
            label = f"sheet_{label}"
        labels[label] = name
    response = F.col("response_id" if "response_id" in books.columns else "fetch_id").alias("response")
    meta = books.select("fetch_id", "portal_id", "type", "year", response).join(posmap, "fetch_id")
    data = rows.where(F.col("row_num") > HEADER_ROW).join(broadcast_within(meta), "fetch_id", "inner")
    cols = [F.try_element_at("cells", F.element_at("posmap", F.lit(labels[label])) + 1).alias(label) for label in sorted(labels)]
    return data.drop("fetch_id").withColumnRenamed("response", "fetch_id").select(*lead, *cols)
