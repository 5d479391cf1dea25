"""Corpus-wide line deduplication, exact and within one edited word.

Two longer lines are near-duplicates when inserting, deleting or replacing one
word turns one into the other; short lines are compared for equality only.
Near-duplicates share a *deletion variant*: the line with one word left out.
Every line that may have a partner emits the hashes of its variants; equal
variants meet in one shuffle, the word edit distance is verified, and the
earliest line stays.

Most lines have no partner at all.  One edited word leaves either the first or
the second half of a line untouched, so only lines that share a hashed half
with a different line emit variants.  Equal lines are merged before anything
is compared, so a line found in a third of all documents counts once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, LongType
from xxhash import xxh64_intdigest

from sheetmart.llm.keys import KeyFilter, unused_name
from sheetmart.llm.mixing import word_count
from sheetmart.session import broadcast_within, materialize, run_folder, ship_package

#: Lines with fewer words are left alone: brackets, headings and short answers recur in clean text.
MIN_WORDS = 3
#: Lines with fewer words are removed only if an equal line comes earlier: one edited word changes what they say.
NEAR_MIN_WORDS = 8
_BASE, _BASE2 = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_CHUNK_WORDS = 1 << 18


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def _mix(h: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    h = (h ^ (np.asarray(salt).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))) * np.uint64(0xFF51AFD7ED558CCD)
    return (h ^ (h >> np.uint64(32))).view(np.int64)


class _Spans:
    """Hashes of runs of words, by differences of running sums modulo 2^64."""

    def __init__(self, words: np.ndarray, base: int = _BASE):
        size = 1 << max(18, int(len(words) + 1).bit_length())
        self.back = _powers(pow(base, -1, 1 << 64), size)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * _powers(base, size)[: len(words)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]


def _word_hashes(lines: list[list[bytes]]) -> np.ndarray:
    words = [w for line in lines for w in line]
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def _line_keys(lines: list[list[bytes]]) -> list[np.ndarray]:
    """Two hashes of each whole line, then the four hashed halves by which partners find each other."""
    n = np.array([len(line) for line in lines], np.int64)
    end = np.cumsum(n)
    start, words = end - n, _word_hashes(lines)
    spans = _Spans(words)
    keys = [_mix(spans.hash(start, end), n), _mix(_Spans(words, _BASE2).hash(start, end), n)]
    for shorter in (n, n - 1):  # the partner has as many words, or one of the two has one fewer
        head = shorter // 2
        keys.append(_mix(spans.hash(start, start + head), 2 * shorter))
        keys.append(_mix(spans.hash(end - (shorter - head), end), 2 * shorter + 1))
    return keys


_KEYS = ["whole", "check", "half0", "half1", "half2", "half3"]


def _read_lines(min_words: int, near_min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, lines, held = [], [], [], 0

            def flush():
                columns = [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(numbers, pa.int32())]
                whole, check, *halves = _line_keys(lines)
                short = np.array([len(line) < near_min_words for line in lines])
                columns += [pa.array(whole), pa.array(check), *(pa.array(half, mask=short) for half in halves)]
                return pa.RecordBatch.from_arrays(columns, names=["id", "text_key", "line", *_KEYS])

            for row, text in enumerate(batch.column(2)):
                for number, line in enumerate((text.as_py() or "").encode("utf-8", "replace").split(b"\n")):
                    words = line.split()
                    if len(words) >= min_words:
                        rows.append(row)
                        numbers.append(number)
                        lines.append(words)
                        held += len(words)
                if held >= _CHUNK_WORDS:
                    yield flush()
                    rows, numbers, lines, held = [], [], [], 0
            if rows:
                yield flush()

    return run


@arrow_udf(ArrayType(LongType()))
def _variants(lines: pa.Array) -> pa.Array:
    """Hash of the whole line, of each deletion variant, and of each variant with the place of the deleted word."""
    out = []
    for line in lines:
        words = _word_hashes([line.as_py().encode("utf-8", "replace").split()])
        at = np.arange(len(words))
        spans, n = _Spans(words), len(words)
        rest = spans.sums[n] - spans.sums[at + 1]
        without = spans.sums[at] + rest * spans.back[1]
        out.append(np.concatenate([_mix(spans.sums[n : n + 1], 0), _mix(without, 0), _mix(without, at + 1)]))
    return pa.array(out, pa.list_(pa.int64()))


def within_one_word(a: list[str], b: list[str]) -> bool:
    """Is the edit distance between two word sequences at most 1?"""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1:
        return False
    head = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[head + (len(short) == len(long)) :] == long[head + 1 :]


@arrow_udf(BooleanType())
def _verified(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array([within_one_word(x.as_py().encode().split(), y.as_py().encode().split()) for x, y in zip(a, b)], pa.bool_())


def _join_small(rows: DataFrame, groups: DataFrame, key: str, name: str) -> DataFrame:
    """``rows`` joined with one row per group, so that a group of any size is spread over many tasks.

    The groups are written first: read back, they are broadcast or shuffled
    anew, and Spark splits a large group only if both sides were shuffled for the join.
    """
    groups = materialize(groups, run_folder(rows.sparkSession, name))
    return rows.join(groups, key)


def _near_links(docs: DataFrame, distinct: DataFrame) -> DataFrame:
    """(whole, keeper): for each distinct line with an earlier near-duplicate, the earliest one's place."""
    spark = docs.sparkSession
    longer = distinct.where("half0 IS NOT NULL")
    halves = longer.select("whole", F.explode(F.array(*_KEYS[2:])).alias("half"))
    # Each line is here once and its halves all differ, so a half met twice belongs to two lines.
    shared = halves.groupBy("half").count().where("count > 1")
    wanted = longer.where(KeyFilter(shared, "half").knows_any(*_KEYS[2:])).select("whole", "place")
    wanted = materialize(wanted, run_folder(spark, "paired-lines"))
    # Each wanted line is read from the document that holds it first.
    per_doc = wanted.groupBy(F.col("place.id").alias("_id"), F.col("place.text_key").alias("_key")).agg(
        F.collect_list(F.struct("whole", "place")).alias("wanted")
    )
    side = broadcast_within(per_doc, row_bytes=64, rows=wanted.count())
    found = docs.join(side, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")))
    found = found.select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    found = found.select("w.whole", "w.place", F.expr("lines[w.place.line]").alias("text")).dropDuplicates(["whole"])
    found = found.withColumn("n", word_count(F.col("text")))
    found = materialize(found, run_folder(spark, "paired-texts"))

    # 0: the line itself; 1: a word left out; 2: the same with the word's place, where replaced words meet.
    kind = F.when(F.col("at") == 0, 0).when(F.col("at") <= F.col("n"), 1).otherwise(2)
    variants = found.select("n", F.posexplode(_variants("text")).alias("at", "variant")).select("variant", kind.alias("kind"))
    lines = variants.groupBy("variant").agg(*[F.count_if(F.col("kind") == k).alias(f"lines{k}") for k in range(3)])
    # Most variants meet no other.  Only those that do are sent once more, with the place of their line.
    meeting = KeyFilter(lines.where("lines2 > 1 OR lines0 > 0 AND lines1 > 0"), "variant")
    emitted = found.select("whole", "place", "n", F.posexplode(meeting.known_only(_variants("text"))).alias("at", "variant"))
    emitted = emitted.where("variant IS NOT NULL").select("whole", "place", "variant", kind.alias("kind"))
    first = [F.min(F.when(F.col("kind") == k, F.col("place"))).alias(f"first{k}") for k in range(3)]
    met = emitted.groupBy("variant").agg(*first, F.count("*").alias("lines"))
    met = met.where("first2 IS NOT NULL AND lines > 1 OR first0 IS NOT NULL AND first1 IS NOT NULL").drop("lines")
    partner = F.when(F.col("kind") == 2, F.col("first2")).when(F.col("kind") == 1, F.col("first0")).otherwise(F.col("first1"))
    links = _join_small(emitted, met, "variant", "met-variants").withColumn("partner", partner)
    links = links.where("partner < place").select("whole", "partner").distinct()
    late = links.join(found.select("whole", F.col("text").alias("a")), "whole")
    pairs = late.join(found.select(F.col("place").alias("partner"), F.col("text").alias("b")), "partner")
    return pairs.where(_verified("a", "b")).groupBy("whole").agg(F.min("partner").alias("keeper"))


def duplicate_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, near_min_words: int = NEAR_MIN_WORDS
) -> DataFrame:
    """One row per line to remove: id, text_key, line (from 0), keeper_id, keeper_line, exact (boolean).

    Lines are compared as sequences of words, in the order of id (null last),
    text and line number.  A line of at least ``min_words`` words goes when an
    equal line comes earlier, or one within one edited word if both have at
    least ``near_min_words``.  ``text_key`` is ``xxhash64`` of the text: rows
    that repeat an id and text are one document, whose lines keep each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, text_key bigint, line int, " + ", ".join(f"{k} bigint" for k in _KEYS)
    lines = materialize(texts.mapInArrow(_read_lines(min_words, near_min_words), schema), run_folder(spark, "lines"))
    lines = lines.withColumn("place", F.struct(F.col("id").isNull().alias("no_id"), "id", "text_key", "line"))
    distinct = lines.groupBy("whole", "check").agg(
        F.min("place").alias("place"), F.max("place").alias("last"), *[F.first(k).alias(k) for k in _KEYS[2:]]
    )
    distinct = materialize(distinct, run_folder(spark, "distinct-lines"))
    near = _near_links(texts, distinct)
    surplus = distinct.join(near, "whole", "left").where("keeper IS NOT NULL OR place < last")
    surplus = surplus.select("whole", "check", F.col("place").alias("first"), "keeper")
    gone = lines.join(surplus, ["whole", "check"]).where("keeper IS NOT NULL OR first < place")
    keeper = F.coalesce("keeper", "first")
    return gone.select(
        F.col("id").alias(id_col), "text_key", "line",
        keeper["id"].alias("keeper_id"), keeper["line"].alias("keeper_line"), F.col("keeper").isNull().alias("exact"),
    )


def dedup_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS, near_min_words: int = NEAR_MIN_WORDS
) -> DataFrame:
    """``docs`` with duplicate lines cut from the text, and ``removed_lines``, what was cut and why.

    A document whose every line goes keeps an empty text; null texts stay null.
    If ``docs`` has a column ``removed_lines``, the new one is ``_removed_lines``.
    """
    gone = duplicate_lines(docs, id_col, text_col, min_words, near_min_words)
    removed, same_id, same_key, lines = (unused_name(docs, n) for n in ("removed_lines", "_same_id", "_same_key", "_lines"))
    per_doc = gone.groupBy(F.col(id_col).alias(same_id), F.col("text_key").alias(same_key)).agg(
        F.array_sort(F.collect_set(F.struct("line", "keeper_id", "keeper_line", "exact"))).alias(removed)
    )
    same = F.col(id_col).eqNullSafe(F.col(same_id)) & (F.xxhash64(text_col) == F.col(same_key))
    joined = docs.join(per_doc.hint("shuffle_hash"), same, "left").drop(same_id, same_key)
    # Split into a column of its own, so that a text is split once and not for every line kept.
    split = joined.withColumn(lines, F.when(F.col(removed).isNotNull(), F.split(text_col, "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(f"{removed}.line"))
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return split.withColumn(text_col, F.when(F.col(removed).isNull(), F.col(text_col)).otherwise(text)).drop(lines)
