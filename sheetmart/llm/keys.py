"""Which of very many 64-bit keys are worth shuffling, and names that a table does not use yet."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType

_BITS = 1 << 27


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it if ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


class KeyFilter:
    """Tells the keys of a column from others: every one of them is known, and by chance a few others.

    It takes 16 MB however many keys there are, so it can go to every task.
    """

    def __init__(self, keys: DataFrame, column: str):
        place = F.pmod(F.col(column), F.lit(_BITS)) + 1
        rows = keys.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
        bits = np.zeros((_BITS // 32768, 4096), np.uint8)
        for row in rows.collect():
            bits[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
        self.shared = keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def knows_any(self, *columns: str) -> Column:
        """True where one of the columns may be a known key."""
        shared = self.shared

        @arrow_udf(BooleanType())
        def run(*keys: pa.Array) -> pa.Array:
            return pa.array(np.logical_or.reduce([_known(shared.value, k) for k in keys]))

        return run(*columns)

    def known_only(self, keys: Column) -> Column:
        """An array of keys with null in place of those that are not known."""
        shared = self.shared

        @arrow_udf(ArrayType(LongType()))
        def run(lists: pa.Array) -> pa.Array:
            values = lists.flatten()
            return pa.ListArray.from_arrays(_offsets(lists), pa.array(values.to_numpy(zero_copy_only=False), mask=~_known(shared.value, values)))

        return run(keys)


def _known(bits: np.ndarray, keys: pa.Array) -> np.ndarray:
    place = keys.fill_null(0).to_numpy(zero_copy_only=False) % _BITS
    return (bits[place >> 3] >> (place & 7)) & 1 == 1


def _offsets(lists: pa.Array) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int32))
