"""Pieces shared by the streaming jobs: file sources and per-batch sinks.

Sinks are ``foreachBatch`` functions that write each micro-batch attempt to a
new folder ``batch_id=N/attempt=ID``; Spark's commit protocol marks a whole
attempt with ``_SUCCESS``.  A batch replayed after a failure has the same id
and the same rows, so readers take one committed attempt per batch id and
ignore the rest.  Nothing is deleted.  With the checkpointed offsets and
state this gives exactly-once results across stops and restarts.
"""

from __future__ import annotations

import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sheetmart.session import hadoop_path
from sheetmart.sources.rawzone import _filesystem, qualified


def file_stream(spark: SparkSession, folder: str, pattern: str, schema: StructType,
                max_files: int | None = None) -> DataFrame:
    """Parquet files of ``folder`` whose name matches ``pattern``, read as a stream.

    When ``pattern`` names one folder, as a table of several files does, the
    stream reads the files in it.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    filesystem, table = hadoop_path(spark, f"{folder}/{pattern}")
    if filesystem.exists(table) and filesystem.getFileStatus(table).isDirectory():
        return reader.parquet(f"{folder}/{pattern}")
    return reader.option("pathGlobFilter", pattern).parquet(folder)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one attempt of one micro-batch to a folder of its own."""
    df.write.mode("errorifexists").parquet(f"{root.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")


def committed_batches(spark: SparkSession, root: str) -> dict[int, str]:
    """batch id -> folder of one committed attempt, for every committed batch under ``root``."""
    filesystem, base = _filesystem(qualified(spark, root))
    out: dict[int, str] = {}
    for batch in filesystem.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        if batch.type != pafs.FileType.Directory or not batch.base_name.startswith("batch_id="):
            continue
        attempts = sorted(
            a.base_name for a in filesystem.get_file_info(pafs.FileSelector(batch.path))
            if a.type == pafs.FileType.Directory
            and filesystem.get_file_info(f"{a.path}/_SUCCESS").type == pafs.FileType.File
        )
        if attempts:
            out[int(batch.base_name.split("=", 1)[1])] = f"{root.rstrip('/')}/{batch.base_name}/{attempts[0]}"
    return out


def read_batches(spark: SparkSession, paths: list[str], ddl: str) -> DataFrame:
    """The rows of the given committed attempts, or an empty frame of ``ddl``."""
    if not paths:
        return spark.createDataFrame([], ddl)
    return spark.read.parquet(*paths)


def run_available(writer, checkpoint: str) -> None:
    """Process everything available now, in as many batches as the source allows, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
