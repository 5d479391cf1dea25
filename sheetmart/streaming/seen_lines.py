"""Lines that a stream has not brought before, remembered in one bit each.

A line is known by its file and row number.  Row numbers of one file are
dense, so the state is a bitmap per file and stretch of ``STRETCH`` rows: a
file of a million lines takes 16 entries of at most 8 KB, where an entry per
line would repeat the file's path a million times.  Stretches of one file are
separate groups, so a very long file is dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from sheetmart.session import ship_package

#: Rows of one file whose bits are kept together.
STRETCH = 1 << 16
#: Stretch of lines without a number.
NO_NUMBER = -(1 << 62)
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class NewLines(StatefulProcessor):
    """Passes on each place of a stretch once, whatever the batch.

    Rows hold ``columns``, then their stretch and their place in it.  They are
    read by position, because Spark renames some columns on the way here.
    """

    def __init__(self, columns: list[str]):
        self.columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.seen.get()
        seen = np.zeros(STRETCH, bool)
        if stored is not None:
            bits = np.unpackbits(np.frombuffer(stored[0], np.uint8))
            seen[: len(bits)] = bits
        for frame in rows:
            places = frame.iloc[:, -1].astype("int64")
            new = ~seen[places] & ~places.duplicated().to_numpy()
            seen[places] = True
            if new.any():
                yield frame.iloc[new, :-2].set_axis(self.columns, axis=1)
        self.seen.update((np.packbits(seen[: seen.nonzero()[0].max() + 1]).tobytes(),))

    def close(self) -> None:
        pass


def new_lines(lines: DataFrame, path: str = "source_path", number: str = "row_num") -> DataFrame:
    """``lines`` of a stream without those whose path and number came before.

    Missing paths count as one file, and missing numbers of a file as one
    line.  The query must start within ``rocksdb_state``.
    """
    ship_package(lines.sparkSession)
    placed = lines.withColumns({
        "_stretch": F.coalesce(F.floor(F.col(number) / STRETCH), F.lit(NO_NUMBER)),
        "_place": F.coalesce(F.pmod(F.col(number), F.lit(STRETCH)), F.lit(0)),
    })
    return placed.groupBy(path, "_stretch").transformWithStateInPandas(NewLines(lines.columns), lines.schema, "Append", "None")


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; the session's own setting returns afterwards."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before)
