"""Toxicity scores from FTRL-proximal logistic regression over hashed word features.

A text's features are its words, neighbouring word pairs and pairs with one
word between them, each hashed to one of 2^20 places and counted once.  Training
passes over a bounded sample of labelled texts with a learning rate per
coordinate; L1 regularisation leaves most weights at exactly 0, so the model is
a short list of (place, weight) that every task can hold: at most 12 MB.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from sheetmart.session import ship_package

PLACES = 1 << 20
#: Labelled texts used for training at most.
MAX_SAMPLES = 20_000
ALPHA, BETA, L1, L2, EPOCHS = 1.0, 1.0, 4.0, 0.1, 3

_WORD = re.compile(rb"[a-z0-9\x80-\xff]+")
_PAIR, _SKIP = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def feature_places(text: str | None) -> np.ndarray:
    """Places of all features of a text, with repeats; the last place is the bias."""
    words = _WORD.findall((text or "").lower().encode("utf-8", "replace"))
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (h[:-1] * _PAIR + h[1:]) * _SKIP
    skips = (h[:-2] * _SKIP + h[2:]) * _PAIR
    shift = np.uint64(64 - 20)
    return np.concatenate([(h * _PAIR) >> shift, pairs >> shift, skips >> shift, [PLACES]]).astype(np.int32)


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0)))


def fit(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Weights of all places after ``EPOCHS`` passes of FTRL-proximal in a fixed shuffled order."""
    z, n, order = np.zeros(PLACES + 1), np.zeros(PLACES + 1), np.random.default_rng(7)

    def weights(at):
        zi = z[at]
        kept = np.sign(zi) * np.maximum(np.abs(zi) - np.where(at == PLACES, 0.0, L1), 0.0)
        return -kept / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    for _ in range(EPOCHS):
        for i in order.permutation(len(texts)):
            at = texts[i]
            w = weights(at)
            g = _sigmoid(w.sum()) - labels[i]
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / ALPHA * w
            n[at] += g * g
    return weights(np.arange(PLACES + 1))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Only the features are kept; sorting makes the order of training the same on every run.
    rows = [(k.as_py(), y.as_py(), np.unique(feature_places(t.as_py()))) for b in batches for k, y, t in zip(*b.columns)]
    if rows:
        rows.sort(key=lambda r: (r[0], r[1], len(r[2])))
        w = fit([r[2] for r in rows], np.array([r[1] for r in rows], float))
        at = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(w[at])], names=["place", "weight"])


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label") -> DataFrame:
    """The model, as (place, weight) rows, from rows labelled 0 or 1; rows without a label are left out.

    ``labelled`` should hold at most ``MAX_SAMPLES`` rows (see ``sample_ids``),
    as one task learns from all of them.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where(F.col(label_col).isNotNull()).select(
        F.coalesce(F.xxhash64(id_col), F.lit(0)).alias("k"), F.col(label_col).cast("int").alias("y"), F.coalesce(text_col, F.lit("")).alias("t")
    )
    return rows.repartition(1).mapInArrow(_train, "place int, weight double")


def sample_ids(labels: DataFrame, id_col: str = "doc_id", at_most: int = MAX_SAMPLES) -> DataFrame:
    """A fixed random sample of at most ``at_most`` rows of ``labels``."""
    return labels.orderBy(F.xxhash64(F.lit(7), id_col), id_col).limit(at_most)


def score(spark: SparkSession, text: Column, model: DataFrame) -> Column:
    """Probability (0 to 1) that a text is toxic; empty texts get the model's base rate."""
    ship_package(spark)
    rows = model.toPandas()
    sparse = spark.sparkContext.broadcast((rows["place"].to_numpy(), rows["weight"].to_numpy()))

    @pandas_udf(DoubleType())
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(PLACES + 1, np.float32)
        dense[sparse.value[0]] = sparse.value[1]
        for batch in texts:
            scores = []
            for text in batch:
                at = feature_places(text)
                scores.append(_sigmoid(dense[np.unique(at[dense[at] != 0])].sum(dtype=float)))
            yield pd.Series(scores, dtype="float64")

    return run(text)


def score_from_labels(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Column:
    """Score column for ``docs``, learnt from the rows of ``labels`` (id, label) whose text ``docs`` holds."""
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("_id"), F.col(label_col).alias("label"))
    sample = F.broadcast(sample_ids(known, "_id"))
    labelled = docs.select(id_col, text_col).join(sample, F.col(id_col) == F.col("_id"))
    return score(docs.sparkSession, F.col(text_col), train(labelled, id_col, text_col))
