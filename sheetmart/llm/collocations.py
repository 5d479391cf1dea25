"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted in suffix trees that are cut off at the longest phrase and
partitioned vertically by word prefixes:

1. Words are counted.  Prefixes are packed into groups of about
   ``GROUP_SUFFIXES`` suffixes each; a prefix beyond that is split by its second
   word.
2. Every position of a text gives one suffix of at most ``max_words`` words,
   sent to the group of its prefix.  Phrases do not reach across punctuation or
   line ends, nor over words rarer than ``min_count``, so suffixes end there.
3. One task sorts a group's suffixes by their words.  Suffixes with the same
   first words then stand together, and the total of the leaves below a shared
   start is that phrase's count.

Equal suffixes of a batch travel once, with a count, so copied documents and
repeated lines do not fill a group.  A group that outgrows its budget all the
same is built in several subtrees, whose counts are added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.session import materialize, run_folder, ship_package

#: Suffixes that one group should hold.
GROUP_SUFFIXES = 1_000_000
#: Groups that one run spreads over tasks at most; beyond it, tasks take several.
MAX_TASKS = 20_000
UNKNOWN_LANGUAGE = "und"

_BATCH_BYTES = 4 << 20
_SLOTS = 1 << 16
_FILTER_BITS = 1 << 25
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_END = b"."  # stands for every break; never part of a word
_PART = re.compile(rb"(?s).{1,%d}[^%s]*" % (_BATCH_BYTES, re.escape(_BREAKS)))
_CLEAN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _BREAKS, b"abcdefghijklmnopqrstuvwxyz " + _END * len(_BREAKS))
_CODEC = "zstd"
_PACKED = "part int, lang string, suffixes int, size int, packed binary"
_PHRASES = "lang string, phrase string, words int, n bigint"


def _batches_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """(language, texts): texts of one language joined by line ends, a few megabytes at a time."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _PART.findall(text.as_py() or b""):
                held.setdefault(lang, []).append(part)
                size += len(part)
                if size >= _BATCH_BYTES:
                    yield from ((k, b"\n".join(v)) for k, v in held.items())
                    held, size = {}, 0
    yield from ((k, b"\n".join(v)) for k, v in held.items())


def _words(data: bytes) -> tuple[list[bytes], np.ndarray, list[bytes]]:
    """(tokens, number of each token, distinct tokens); number 0 stands for a break."""
    tokens = data.replace(_END, b" " + _END + b" ").split()
    numbers = dict.fromkeys([_END, *tokens])
    distinct = list(numbers)
    numbers.update(zip(distinct, range(len(distinct))))
    return tokens, np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)), distinct


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, data in _batches_by_language(batches):
        _, ids, distinct = _words(data.translate(_CLEAN))
        counts = np.bincount(ids, minlength=len(distinct))[1:]
        columns = [pa.repeat(pa.scalar(lang), len(counts)), pa.array(distinct[1:], pa.binary()), pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])


def _filter_place(lang: Column, word: Column) -> Column:
    return F.crc32(F.concat(lang.cast("binary"), F.lit(b"\x00"), word)) % _FILTER_BITS + 1


def frequent_word_filter(frequent: DataFrame) -> np.ndarray:
    """Bits that are set for every word of ``frequent``, and by chance for few others; 4 MB whatever the corpus."""
    place = _filter_place(F.col("lang"), F.col("word"))
    rows = frequent.groupBy(F.bitmap_bucket_number(place).alias("at")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros((_FILTER_BITS // 32768, 4096), np.uint8)
    for row in rows.collect():
        bits[row["at"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def prefix_groups(frequent: DataFrame, group_suffixes: int) -> tuple[np.ndarray, np.ndarray]:
    """First group and number of groups of each slot of word prefixes.

    A slot holds the prefixes with equal upper half of their checksum.  Slots
    are packed in order until a group is full; a slot that alone exceeds a
    group gets several, among which the second word chooses.
    """
    slot = F.shiftright(F.crc32("word"), 16)
    rows = frequent.groupBy(slot.alias("slot")).agg(F.sum("n").alias("n")).toPandas()
    sizes = np.zeros(_SLOTS, np.int64)
    sizes[rows["slot"].to_numpy(int)] = rows["n"]
    spread = np.maximum(1, -(-sizes // group_suffixes))
    small = np.where(spread == 1, sizes, 0)
    packed = (np.cumsum(small) - small) // group_suffixes
    large = np.where(spread > 1, spread, 0)
    return np.where(spread > 1, packed[-1] + 1 + np.cumsum(large) - large, packed), spread


def _sorted_suffixes(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, words, depth): suffixes in order of their words, and how many first words each shares with the one before.

    ``words`` has one row per place in a suffix, with 0 beyond a suffix's end.
    """
    words = np.stack([np.where(lengths > k, ids[np.minimum(starts + k, len(ids) - 1)], 0) for k in range(max_words)])
    order = np.lexsort(words[::-1])
    words = words[:, order]
    same = np.cumprod(words[:, 1:] == words[:, :-1], axis=0).sum(axis=0)
    return order, words, np.append(np.zeros(min(1, len(order)), int), same)


def _suffixes(data: bytes, lang: str, max_words: int, bits: np.ndarray, first: np.ndarray, spread: np.ndarray) -> Iterator[tuple]:
    """Distinct suffixes of two to ``max_words`` frequent words with their counts, packed by group."""
    tokens, ids, distinct = _words(data.translate(_CLEAN))
    salt = crc32(lang.encode() + b"\x00")
    place = np.array([crc32(w, salt) for w in distinct], np.int64) % _FILTER_BITS
    frequent = (bits[place >> 3] >> (place & 7)) & 1 == 1
    frequent[0] = False
    at = np.arange(len(ids) + 1)
    stop = np.minimum.accumulate(np.where(np.append(frequent[ids], False), len(ids), at)[::-1])[::-1]
    lengths = np.minimum(stop - at, max_words)[:-1]
    starts = np.flatnonzero(lengths >= 2)
    if not len(starts):
        return
    order, _, shared = _sorted_suffixes(ids, starts, lengths[starts], max_words)
    heads = np.flatnonzero(shared < max_words)
    counts = np.diff(np.append(heads, len(order)))
    starts = starts[order[heads]]

    sums = np.array([crc32(w) for w in distinct], np.int64)
    slot = sums[ids[starts]] >> 16
    group = first[slot] + sums[ids[starts + 1]] % spread[slot]
    by_group = np.argsort(group, kind="stable")
    group, starts, counts = group[by_group], starts[by_group], counts[by_group].astype(np.int32)

    # Each suffix is a slice of the joined words; the space after its last word becomes a break.
    stream = np.frombuffer(b" ".join([*tokens, b""]), np.uint8)
    begins = np.concatenate([[0], np.cumsum(np.array([len(w) + 1 for w in distinct], np.int64)[ids])])
    size = begins[starts + lengths[starts]] - begins[starts]
    ends = np.cumsum(size)
    text = stream[np.arange(ends[-1]) + np.repeat(begins[starts] - ends + size, size)]
    text[ends - 1] = _END[0]
    bounds = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
    for i, j in zip(bounds[:-1], bounds[1:]):
        packed = counts[i:j].tobytes() + text[ends[i] - size[i] : ends[j - 1]].tobytes()
        yield int(group[i]), lang, int(j - i), len(packed), pa.compress(packed, _CODEC, asbytes=True)


def _subtree(packed: list[tuple[int, bytes]], max_words: int, min_count: int) -> Iterator[tuple[bytes, int, int]]:
    """(phrase, words, count) of every node with two words or more, from (suffixes, counts and texts) of one group."""
    counts = np.concatenate([np.frombuffer(data, np.int32, n) for n, data in packed])
    _, ids, distinct = _words(b"".join(data[4 * n :] for n, data in packed))
    ends = np.flatnonzero(ids == 0)
    starts = np.append(0, ends[:-1] + 1)
    order, words, shared = _sorted_suffixes(ids, starts, ends - starts, max_words)
    counts = counts[order].astype(np.int64)
    for k in range(2, max_words + 1):
        leaves = np.flatnonzero(words[k - 1])
        if not len(leaves):
            break
        nodes = np.flatnonzero(shared[leaves] < k)
        totals = np.add.reduceat(counts[leaves], nodes)
        for i in np.flatnonzero(totals >= min_count):
            yield b" ".join([distinct[w] for w in words[:k, leaves[nodes[i]]]]), k, int(totals[i])


def _count_group(max_words: int, min_count: int, group_suffixes: int):
    """Phrases of each group of a partition; rows of a group follow one another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, bytes]] = []
        current, suffixes, split = None, 0, False
        for batch in batches:
            for part, lang, n, size, packed in zip(*(batch.column(i).to_pylist() for i in range(4)), batch.column(4)):
                ends = (part, lang) != current
                if held and (ends or suffixes > 2 * group_suffixes):
                    # Parts of a group that is too large give all their counts, however small.
                    split = split or not ends
                    yield _phrases(current[1], _subtree(held, max_words, 1 if split else min_count))
                    held, suffixes, split = [], 0, split and not ends
                current = part, lang
                held.append((n, pa.decompress(packed.as_py(), size, _CODEC, asbytes=True)))
                suffixes += n
        if held:
            yield _phrases(current[1], _subtree(held, max_words, 1 if split else min_count))

    return run


def _phrases(lang: str, nodes: Iterator[tuple[bytes, int, int]]) -> pa.RecordBatch:
    phrases, words, counts = zip(*nodes) if (nodes := list(nodes)) else ((), (), ())
    texts = pa.array([p.decode("utf-8", "replace") for p in phrases], pa.string())
    columns = [pa.array([lang] * len(texts), pa.string()), texts, pa.array(words, pa.int32()), pa.array(counts, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "words", "n"])


def count_phrases(
    docs: DataFrame, min_count: int = 100, max_words: int = 5, text_col: str = "text", lang_col: str = "lang", group_suffixes: int = GROUP_SUFFIXES
) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): all phrases of one to ``max_words`` words that occur at least
    ``min_count`` times, as (lang, phrase, words, n), and all word occurrences per lang.

    Null texts have no words; a null language counts as ``und``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).cast("binary").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = materialize(counted, run_folder(spark, "words"))
    frequent = words.where(F.col("n") >= min_count)
    first, spread = prefix_groups(frequent, group_suffixes)
    tasks = min(MAX_TASKS, int((first + spread).max()))
    plan = spark.sparkContext.broadcast((frequent_word_filter(frequent), first, spread))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _batches_by_language(batches):
            rows = list(_suffixes(data, lang, max_words, *plan.value))
            if rows:
                types = [pa.int32(), pa.string(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["part", "lang", "suffixes", "size", "packed"])

    grouped = texts.mapInArrow(cut, _PACKED).repartitionById(tasks, F.col("part") % tasks).sortWithinPartitions("part", "lang")
    counted = grouped.mapInArrow(_count_group(max_words, min_count, group_suffixes), _PHRASES)
    longer = counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    single = frequent.select("lang", F.col("word").cast("string").alias("phrase"), F.lit(1).alias("words"), "n")
    return materialize(single.unionByName(longer), run_folder(spark, "phrases")), words.groupBy("lang").agg(F.sum("n").alias("total"))


def collocations(docs: DataFrame, min_count: int = 100, max_words: int = 5, per_language: int = 2000, absorbed_from: int = 100, **options) -> DataFrame:
    """The ``per_language`` best phrases of two words or more: lang, rank, phrase, a, l, r, n, score.

    ``a`` is how often the phrase occurs.  Cut in two, its parts occur ``l`` and
    ``r`` times, and the score ``floor(1000 a n / (l r))`` compares ``a`` with what
    chance would give among ``n`` words; the cut with the lowest score counts,
    the earliest on ties.  A phrase is left out if a longer one around it
    occurs at least ``absorbed_from`` percent as often.
    """
    phrases, totals = count_phrases(docs, min_count, max_words, **options)
    candidates = phrases.where("words > 1")
    # A phrase occurs at least as often as any longer one around it, so looking one word further is enough.
    around = candidates.where("words > 2").select("lang", "n", F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    around = around.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = candidates.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < absorbed_from * F.col("n"), F.lit(True)))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn("right", F.expr("substring_index(phrase, ' ', cut - words)"))
    for side, count in (("left", "l"), ("right", "r")):
        parts = phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(count))
        cuts = cuts.join(parts, ["lang", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r")}
    cuts = cuts.join(totals, "lang").withColumn("n", F.col("total"))
    cuts = cuts.withColumn("up", exact["a"] * F.col("n").cast("decimal(19,0)") * F.lit(1000).cast("decimal(4,0)")).withColumn("down", exact["l"] * exact["r"])
    cuts = cuts.withColumn("score", F.expr("up div down"))
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("b"))
    order = Window.partitionBy("lang").orderBy(F.desc("b.score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "b.l", "b.r", "n", "b.score")
