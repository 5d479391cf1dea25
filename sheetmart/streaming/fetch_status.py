"""Latest outcome of every requested workbook URL, kept as responses stream in.

Each response is classified on arrival (download_error, empty_file,
invalid_format or validated) and its body dropped, so only narrow rows reach
the state.  A streaming aggregation keeps, per URL, the maximum of
(fetched_at, fetch_id, outcome): a late older response can never replace a
newer one, and the state store (checkpointed) carries it across restarts.
The query runs in update mode, so each micro-batch writes only the URLs whose
maximum changed; since the value per URL only grows, the current table is the
maximum per URL over all committed batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from sheetmart.operators.acquire import outcome_status, workbook_check
from sheetmart.streaming.common import committed_batches, file_stream, read_batches, run_available, write_batch

FETCH_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("url", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("http_status", IntegerType()),
    StructField("content_type", StringType()),
    StructField("body", BinaryType()),
])


def classify(responses: DataFrame) -> DataFrame:
    """url, fetched_at, fetch_id, outcome of each response; the body is dropped here."""
    ok = F.col("http_status").between(200, 299) & F.col("body").isNotNull()
    size = F.octet_length("body")
    status = outcome_status(ok, size, workbook_check("body"))
    return responses.select("url", "fetched_at", "fetch_id", status.alias("outcome"))


def latest_outcomes(classified: DataFrame) -> DataFrame:
    """One row per url: fetch_id, fetched_at and outcome of its latest response."""
    agg = classified.groupBy("url").agg(F.max(F.struct("fetched_at", "fetch_id", "outcome")).alias("m"))
    return agg.select("url", "m.fetch_id", "m.fetched_at", "m.outcome")


def track_fetch_status(spark: SparkSession, source: str, pattern: str, out: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the current table."""
    stream = latest_outcomes(classify(file_stream(spark, source, pattern, FETCH_SCHEMA, max_files)))
    results = f"{out.rstrip('/')}/results"

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, results, batch_id)

    run_available(stream.writeStream.outputMode("update").foreachBatch(sink), checkpoint)
    return current_table(spark, results)


def current_table(spark: SparkSession, results: str) -> DataFrame:
    """The maximum per URL over every committed batch of changes."""
    paths = list(committed_batches(spark, results).values())
    deltas = read_batches(spark, paths, "url string, fetch_id bigint, fetched_at timestamp, outcome string")
    return latest_outcomes(deltas)
