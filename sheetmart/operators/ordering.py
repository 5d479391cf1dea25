"""Row positions and running totals in a global order, without a single-task window.

A window without partitions moves every row into one task.  Here the rows are
range-partitioned on the order keys and written once, each with its partition
number and the count and sum of the rows before it in that partition.  The
totals of the partitions, one row each, then shift the partitions.  Counting
and numbering both read the written copy, so they see the same partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.session import materialize, run_folder, ship_package

_ADDED = "_part int, _rows_before bigint, _sum_before bigint, _size bigint"


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    part, rows, total = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        size = batch.column("_size").to_numpy(zero_copy_only=False)
        ends = total + np.cumsum(size)
        kept = [(n, batch.column(n)) for n in batch.schema.names if n != "_size"]
        kept += [
            ("_part", pa.array(np.full(len(size), part, np.int32))),
            ("_rows_before", pa.array(np.arange(rows, rows + len(size), dtype=np.int64))),
            ("_sum_before", pa.array(ends - size)),
            ("_size", pa.array(size)),
        ]
        yield pa.RecordBatch.from_arrays([c for _, c in kept], names=[n for n, _ in kept])
        rows, total = rows + len(size), int(ends[-1])


def with_running_totals(
    df: DataFrame, order: list[Column], size: Column | None = None, position: str = "row_pos", before: str = "before"
) -> DataFrame:
    """Add ``position`` (from 1) and ``before``, the sum of ``size`` over all earlier rows.

    Rows that tie in ``order`` get distinct neighbouring positions.  A null
    ``size`` counts as 0, and without ``size`` each row counts 1.
    """
    spark = df.sparkSession
    ship_package(spark)
    sized = df.withColumn("_size", F.coalesce(size if size is not None else F.lit(1), F.lit(0)).cast("bigint"))
    placed = sized.repartitionByRange(*order).sortWithinPartitions(*order)
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    numbered = materialize(placed.mapInArrow(_number, f"{names}, {_ADDED}"), run_folder(spark, "ordered"))
    totals = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_s"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_n"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s"),
    )
    return numbered.join(F.broadcast(offsets), "_part").select(
        *df.columns,
        (F.col("_n") + F.col("_rows_before") + 1).alias(position),
        (F.col("_s") + F.col("_sum_before")).alias(before),
    )


def with_row_positions(df: DataFrame, order: list[Column], name: str = "row_pos") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``."""
    return with_running_totals(df, order, position=name, before="_before").drop("_before")
