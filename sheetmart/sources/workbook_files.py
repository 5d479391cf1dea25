"""Folders of ``.xlsx`` files as a Spark data source.

``spark.read.format("xlsx").load(folder)`` gives the first sheet of every
workbook below a folder, once ``register`` has told the session about the
format.  Partitions are planned by file size: a large workbook has a task of
its own, which starts first, and small ones share tasks.

Options:

- ``layout``: ``cells`` (default) for one row per cell, or ``rows`` for one row
  per sheet row, where row 1 holds the header names;
- ``maxPartitionBytes``: the size of files that share one task;
- ``minPartitions``: the least number of tasks, if there are as many files;
- ``ignoreCorruptFiles``: ``true`` leaves out files that are no readable
  workbook.  By default the first of them fails the job.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from sheetmart.functions.workbook import WorkbookError, stream_first_sheet
from sheetmart.operators.workbooks import HEADER_ROW, cell_batches, keyed
from sheetmart.session import ship_package
from sheetmart.sources.rawzone import _filesystem, qualified

SCHEMAS = {
    "cells": "path string, row_num int, col_pos int, header string, value string",
    "rows": "path string, row_num int, cells array<string>",
}
#: Workbooks are compressed, so a task gets far fewer bytes of them than of Parquet.
PARTITION_BYTES = 8 * 1024 * 1024
#: What opening a file costs, in bytes read meanwhile.
OPEN_BYTES = 64 * 1024
ROWS_PER_BATCH = 1_000


@dataclass
class Workbooks(InputPartition):
    """Files that one task reads, relative to the folder."""

    files: list[str]


def plan_partitions(sizes: dict[str, int], most_bytes: int, least: int = 1) -> list[list[str]]:
    """Files grouped into tasks, largest first, each group under ``most_bytes`` unless one file alone is larger."""
    costs = {name: size + OPEN_BYTES for name, size in sizes.items()}
    most_bytes = min(most_bytes, -(-sum(costs.values()) // max(1, least)))
    groups: list[list[str]] = []
    room = 0
    for name in sorted(costs, key=lambda n: (-costs[n], n)):
        if not groups or costs[name] > room:
            groups.append([])
            room = most_bytes
        groups[-1].append(name)
        room -= costs[name]
    return groups


def _sheet_rows(headers: list[str], rows: Iterator[tuple[int, list[str | None]]]) -> Iterator[pa.RecordBatch]:
    for some in batched(chain([(HEADER_ROW, headers)], rows), ROWS_PER_BATCH):
        numbers, cells = zip(*some)
        yield pa.RecordBatch.from_arrays(
            [pa.array(numbers, pa.int32()), pa.array(cells, pa.list_(pa.string()))], names=["row_num", "cells"])


class WorkbookReader(DataSourceReader):
    """Lists the workbooks below a folder, and reads those of one partition."""

    def __init__(self, options: dict[str, str]):
        if not options.get("path"):
            raise ValueError("the xlsx format needs the path of a folder or file")
        self.root = options["path"]
        self.most_bytes = int(options.get("maxPartitionBytes", PARTITION_BYTES))
        self.least = int(options.get("minPartitions", 1))
        self.skip_corrupt = options.get("ignoreCorruptFiles", "false").lower() == "true"
        self.batches = _sheet_rows if layout(options) == "rows" else cell_batches

    def partitions(self) -> list[Workbooks]:
        filesystem, base = _filesystem(self.root)
        found = filesystem.get_file_info(base)
        if found.type == pafs.FileType.NotFound:
            raise FileNotFoundError(self.root)
        if found.type == pafs.FileType.File:
            return [Workbooks([""])]
        below = filesystem.get_file_info(pafs.FileSelector(base, recursive=True))
        start = len(base.rstrip("/")) + 1
        sizes = {f.path[start:]: f.size for f in below if f.type == pafs.FileType.File and is_listed(f.path[start:])}
        return [Workbooks(files) for files in plan_partitions(sizes, self.most_bytes, self.least)] or [Workbooks([])]

    def read(self, partition: Workbooks) -> Iterator[pa.RecordBatch]:
        filesystem, base = _filesystem(self.root)
        for name in partition.files:
            with filesystem.open_input_file(f"{base.rstrip('/')}/{name}" if name else base) as file:
                body = file.read()
            try:
                headers, rows = stream_first_sheet(body)
            except WorkbookError as e:
                if self.skip_corrupt:
                    continue
                raise WorkbookError(f"{name or self.root}: {e}") from e
            shown = pa.scalar(name or base.rsplit("/", 1)[-1], pa.string())
            for batch in self.batches(headers, rows):
                yield keyed("path", shown, batch)


def is_listed(name: str) -> bool:
    """Whether a file below the folder counts: an ``.xlsx`` name without a hidden part, as in Spark's own sources."""
    return name.lower().endswith(".xlsx") and not any(part.startswith((".", "_")) for part in name.split("/"))


def layout(options: dict[str, str]) -> str:
    chosen = options.get("layout", "cells")
    if chosen not in SCHEMAS:
        raise ValueError(f"layout must be one of {', '.join(SCHEMAS)}, not {chosen!r}")
    return chosen


class WorkbookSource(DataSource):
    """The ``xlsx`` format."""

    @classmethod
    def name(cls) -> str:
        return "xlsx"

    def schema(self) -> str:
        return SCHEMAS[layout(self.options)]

    def reader(self, schema) -> WorkbookReader:
        return WorkbookReader(self.options)


def register(spark: SparkSession) -> None:
    """Let ``spark.read.format("xlsx")`` and SQL's ``USING xlsx`` find the format."""
    ship_package(spark)
    spark.dataSource.register(WorkbookSource)


def read_workbooks(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """First sheets of every workbook below ``folder``, spread over the cluster's cores."""
    register(spark)
    tasks = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
    return spark.read.format("xlsx").options(**tasks | options).load(qualified(spark, folder))
