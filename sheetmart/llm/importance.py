"""Importance resampling: draw documents whose words look like a target collection's.

Every run of up to ``ngram`` words falls into one of ``buckets`` hashed places.
A place's gain is the log ratio of its smoothed shares in the target and in the
corpus, and a document's weight is the sum of its gains.  Adding Gumbel noise
that depends only on the document's id and taking the highest scores draws
without replacement in proportion to the exponential of the weights.

Texts are counted in batches: the texts of a batch are joined with a separator
byte that no text can hold, one regex pass finds all words, and the word's place
among the texts' offsets tells whose word it is, which masks runs that would
cross from one text into the next.  Only ids and sums leave the tasks; what the
Spark driver holds is one count per bucket.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.ordering import with_row_positions
from sheetmart.session import materialize, run_folder, ship_package

#: Bytes of text counted at once; a longer text is counted on its own.
BATCH_BYTES = 4 << 20
SEPARATOR = b"\xff"  # never part of UTF-8 text

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_WORD = re.compile(rb"[0-9a-z\x80-\xfe]+")
_IN_WORD = np.array([_WORD.fullmatch(bytes([b])) is not None for b in range(256)])


def _joined(texts: pa.Array) -> Iterator[tuple[int, bytes]]:
    """(number of texts, their bytes in lower case, each followed by the separator)."""
    held, size = [], 0
    for text in texts:
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= BATCH_BYTES:
            yield len(held), SEPARATOR.join([*held, b""]).translate(_LOWER)
            held, size = [], 0
    if held:
        yield len(held), SEPARATOR.join([*held, b""]).translate(_LOWER)


def batch_features(data: bytes, ngram: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words per text, text of each feature, bucket of each feature) of joined texts."""
    words = _WORD.findall(data)
    array = np.frombuffer(data, np.uint8)
    inside = _IN_WORD[array]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    ends_of_texts = np.flatnonzero(array == SEPARATOR[0])
    text_of = np.searchsorted(ends_of_texts, starts)
    hashes = list(map(crc32, words))
    owners, places = [text_of], [np.array(hashes, np.int64)]
    for n in range(1, ngram):
        hashes = [crc32(word, crc32(b" ", before)) for word, before in zip(words[n:], hashes)]
        whole = text_of[n:] == text_of[: len(text_of) - n]
        owners.append(text_of[n:][whole])
        places.append(np.array(hashes, np.int64)[whole])
    return np.bincount(text_of, minlength=len(ends_of_texts)), np.concatenate(owners), np.concatenate(places) % buckets


def bucket_counts(texts: DataFrame, ngram: int = 1, buckets: int = 10_000, text_col: str = "text") -> np.ndarray:
    """Features of all texts in each bucket, counted in the tasks and added up by Spark."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data in _joined(batch.column(0)):
                total += np.bincount(batch_features(data, ngram, buckets)[2], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    parts = texts.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    rows = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy(int)] = rows["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus, floored."""
    buckets, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((int(b) + 1) * (s + buckets) / ((int(a) + 1) * (t + buckets)) for a, b in zip(corpus, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, ngram: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) of every row; a text without words has zeros."""
    ship_package(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for texts, data in _joined(batch.column(1)):
                words, owner, bucket = batch_features(data, ngram, len(gains))
                weight = np.bincount(owner, gains[bucket], texts)  # whole numbers far below 2^53
                done.append(np.stack([words, np.bincount(owner, minlength=texts), weight.astype(np.int64)]))
            sums = np.concatenate(done, axis=1) if done else np.zeros((3, 0), np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums)], names=["id", "n_words", "n_features", "weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary"))
    return rows.mapInArrow(weigh, f"id {id_type}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("id", id_col)


def gumbel_noise(id_: Column, seed: int) -> Column:
    """Thousandths of standard Gumbel noise, floored, fixed by the seed and the id (null counts as an empty text)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    ngram: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id, n_features, weight, score, rank (from 1; null if not drawn).

    ``percent`` of the documents with at least ``min_words`` words are drawn, by
    highest score and then smallest id.  Null texts have no words, and rows
    that repeat an id take part one by one.  With an empty target, every text's
    weight follows from the corpus alone.
    """
    gains = bucket_gains(bucket_counts(docs, ngram, buckets, text_col), bucket_counts(target, ngram, buckets, text_col))
    weights = document_weights(docs, gains, ngram, id_col, text_col)
    scored = weights.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed))
    scored = materialize(scored, run_folder(docs.sparkSession, "weights"))
    enough = F.col("n_words") >= min_words
    drawn = scored.where(enough).count() * percent // 100
    placed = with_row_positions(scored, [F.desc(enough), F.desc("score"), F.asc(id_col)], "place")
    return placed.select(id_col, "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, percent: int, id_col: str = "doc_id", **options) -> DataFrame:
    """The drawn rows of ``docs``, unchanged."""
    drawn = resample(docs, target, percent, id_col=id_col, **options).where(F.col("rank").isNotNull())
    return docs.join(drawn.select(F.col(id_col).alias("_drawn")).distinct(), F.col(id_col).eqNullSafe(F.col("_drawn")), "left_semi")
