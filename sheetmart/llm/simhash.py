"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

A fingerprint has a bit set where over half of the text's shingle hashes have
it set.  Two fingerprints within ``max_bits`` bits of each other always share a
variant at most half as far from either, so every fingerprint emits all
variants within half the radius and equal variants meet in one shuffle.  All
fingerprints around one variant lie within the radius of each other; linking
each of them to the smallest one keeps every group connected without listing
its pairs.  Equal fingerprints are merged first, so a group of copies of any
size counts as one, and at most 1 + 64 fingerprints can meet at a variant (for
a radius of 2).
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from sheetmart.llm.components import connected_components
from sheetmart.llm.keys import unused_name
from sheetmart.session import materialize, run_folder, ship_package

SEED = 42
_BLOCK = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 for a text without words."""
    # bytes.lower() and bytes.split() act on A-Z and on the six ASCII white-space characters only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = [b" ".join(words)], 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        bits = np.unpackbits(hashes[at : at + _BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint column (bigint) of a text column."""
    ship_package()

    @pandas_udf(LongType())
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return run(text)


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, hub): links that connect all distinct fingerprints within ``max_bits`` bits.

    ``max_bits`` must be even, so that both sides emit the same half radius.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError(f"max_bits must be even and not negative, not {max_bits}")
    flips = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(64), r)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in flips])
    variants = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant")
    )
    hubs = variants.withColumn("hub", F.min("fingerprint").over(Window.partitionBy("variant")))
    pairs = hubs.where("fingerprint != hub").select("fingerprint", "hub").distinct()
    return pairs.where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("hub"))) <= max_bits)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """One row per input row: the id, its ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits, the row's own included.  Texts without words
    (null ones too) have fingerprint 0 and link like any other.  Null ids take
    part, but are never the smallest unless a group has no other id.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fingerprint"))
    narrow = materialize(narrow, run_folder(spark, "fingerprints"))
    firsts = narrow.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    parts = connected_components(link_fingerprints(firsts.select("fingerprint"), max_bits), "fingerprint", "hub")
    placed = firsts.join(parts, firsts.fingerprint == parts.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    # Only groups that hold several fingerprints need the shuffle; the others keep their own first id.
    smallest = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "component").select("fingerprint", "component_id")
    return narrow.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_per_group(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-duplicate group."""
    groups = near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    name = unused_name(docs, "_surplus")
    surplus = groups.where(~F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias(name))
    return docs.join(surplus.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col(name)), "left_anti")
