"""Enrollment staging as lines stream in, ending equal to batch staging.

Copies of a line (same source_path and row_num) are removed across all
batches by a streaming de-duplication whose state is checkpointed, so a
line arriving again, or a batch replayed after a restart, adds nothing.
Each micro-batch is then staged with the batch rules (year, count and city);
kept rows and left-out lines go to per-batch folders of the staging output
and of the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmart.operators.lines import CITY_NEEDLE, DEFAULT_YEARS, quarantine
from sheetmart.operators.staging import stage_lines, students_view
from sheetmart.sources.raw import ENROLLMENT, LINE_KEY, uniform_lines
from sheetmart.streaming.common import committed_batches, file_stream, read_batches, run_available, write_batch
from sheetmart.streaming.seen_lines import new_lines, rocksdb_state


def stage_enrollment_stream(spark: SparkSession, source: str, pattern: str, out: str, checkpoint: str,
                            years=DEFAULT_YEARS, needle: str = CITY_NEEDLE,
                            max_files: int | None = None, compact: bool = False) -> DataFrame:
    """Run the stream over everything available; return all student staging rows so far.

    ``compact`` remembers seen lines in one bit each instead of one state entry
    each.  A checkpoint belongs to the way that it was begun with.
    """
    lines = file_stream(spark, source, pattern, ENROLLMENT.schema, max_files)
    staged_root = f"{out.rstrip('/')}/staged"
    quarantine_root = f"{out.rstrip('/')}/quarantine"

    def sink(batch: DataFrame, batch_id: int) -> None:
        uniform = uniform_lines(batch, ENROLLMENT)
        write_batch(stage_lines(uniform, years, needle, distinct=False), staged_root, batch_id)
        write_batch(quarantine(uniform), quarantine_root, batch_id)

    if compact:
        needed = lines.select(*LINE_KEY, ENROLLMENT.year, ENROLLMENT.code, ENROLLMENT.name, ENROLLMENT.city, ENROLLMENT.count)
        with rocksdb_state(spark):
            run_available(new_lines(needed).writeStream.foreachBatch(sink), checkpoint)
    else:
        run_available(lines.dropDuplicates(LINE_KEY).writeStream.foreachBatch(sink), checkpoint)
    return staged_so_far(spark, staged_root)


STAGED_DDL = ("source_table string, source_path string, row_num int, year int, code string, "
              "name string, city string, count bigint")
QUARANTINE_DDL = "source_table string, source_path string, row_num int, reason string, value string"


def staged_so_far(spark: SparkSession, staged_root: str) -> DataFrame:
    """Student staging columns over every committed batch so far."""
    return students_view(read_batches(spark, list(committed_batches(spark, staged_root).values()), STAGED_DDL))


def quarantined_so_far(spark: SparkSession, out: str) -> DataFrame:
    """Left-out lines over every committed batch so far."""
    root = f"{out.rstrip('/')}/quarantine"
    return read_batches(spark, list(committed_batches(spark, root).values()), QUARANTINE_DDL)
