"""Contiguous shards of equal byte size from global prefix sums.

Documents are put in one global order by a hash of their text, which spreads
every source over all shards and keeps copies of a text together.  Running
byte totals over that order come from per-partition totals; cutting them at
equal targets gives shards whose sizes differ by about one document.  Only
ids, hashes and sizes are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.ordering import with_running_totals

#: Bytes that a stored document takes besides its text.
RECORD_BYTES = 8


def stored_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text (0 for null) and of its record header."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_BYTES).cast("bigint")


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, size, text_crc32, shard (from 0) and slot, its place in the shard (from 0).

    A document belongs to the shard in which its middle byte falls.  Null and
    empty texts still take their header's bytes, so they spread like others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    narrow = docs.select(
        F.col(id_col).alias("id"), stored_bytes(text).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("place")
    )
    ordered = with_running_totals(narrow, [F.col("place"), F.col("id")], F.col("size"))
    total = ordered.agg(F.sum("size")).first()[0] or 1
    middle = F.col("before") + F.expr("size div 2")
    placed = ordered.withColumn("shard", F.floor(middle.cast("decimal(38,0)") * shards / F.lit(total)).cast("int"))
    starts = placed.groupBy("shard").agg(F.min("row_pos").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("row_pos") - F.col("_start")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the documents as Parquet to ``path``, one folder ``shard=N`` per shard, in slot order.

    ``path`` must not exist yet.  Ids must be distinct.
    """
    places = assign_shards(docs, shards, id_col, text_col).select(F.col(id_col).alias("_id"), "shard", "slot")
    rows = docs.join(places.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col("_id"))).drop("_id")
    ranged = rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ranged.write.partitionBy("shard").mode("errorifexists").parquet(path)
