"""Byte-level BPE encoding and decoding, split at boundaries no token can cross.

A merge only ever joins bytes that stand side by side inside some vocabulary
token.  Where two neighbouring bytes never do, no token can span them, so the
text is cut there and each fragment is encoded on its own; the ids, put
together again, are those of the whole text.  Fragments are short and repeat
heavily, so a worker encodes each distinct one once and keeps its ids.

The vocabulary is a JSON file of the ``tokenizers`` library with a byte-level
pre-tokenizer.  The driver reads it and sends it to the tasks, which need no
file of their own.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType

from sheetmart.session import ship_package

#: Fragments a task remembers before it starts anew (about 75 MB).
REMEMBERED = 300_000
_CHUNK_BYTES = 1 << 20
_SPACES = b" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f"


def byte_alphabet() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def forced_cuts(tokens: list[bytes]) -> np.ndarray:
    """Table of 65,536 flags: may a text be cut between these two bytes?

    True for pairs found inside no token, except where cutting could change
    how the pre-tokenizer splits the rest: beside an apostrophe, after white
    space, between two ASCII letters, and within a character.
    """
    cut = np.ones((256, 256), bool)
    for token in tokens:
        inside = np.frombuffer(token, np.uint8)
        cut[inside[:-1], inside[1:]] = False
    letters = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", np.uint8)
    cut[np.ix_(letters, letters)] = False
    cut[ord("'"), :] = cut[:, ord("'")] = False
    cut[np.frombuffer(_SPACES, np.uint8), :] = False
    cut[:, 0x80:0xC0] = False
    return cut.reshape(-1)


class Codec:
    """Encoder and decoder of one vocabulary, with the fragments it has seen."""

    def __init__(self, vocabulary: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
            raise ValueError("the vocabulary must be byte-level, without a normalizer")
        spec["truncation"] = spec["padding"] = None
        self.library = Tokenizer.from_str(json.dumps(spec))
        alphabet = byte_alphabet()
        self.bytes_of = {i: bytes(map(alphabet.__getitem__, t)) for t, i in spec["model"]["vocab"].items()}
        self.cuts = forced_cuts(list(self.bytes_of.values()))
        self.added = {a["content"]: a["id"] for a in spec["added_tokens"]}
        self.bytes_of |= {i: t.encode() for t, i in self.added.items()}
        self.ids_of: dict[bytes, bytes] = {}

    def fragments(self, data: bytes) -> list[bytes]:
        """``data`` split at every forced cut; texts that hold an added token stay whole."""
        if any(t.encode() in data for t in self.added):
            return [data]
        if len(data) < 2:
            return [data] if data else []
        b = np.frombuffer(data, np.uint8)
        cut = self.cuts[(b[:-1].astype(np.uint16) << 8) | b[1:]]
        if not data.isascii():
            # After a character beyond ASCII, cut only where its first byte rules out white space.
            before, first = np.zeros(len(b) - 1, np.uint8), np.zeros(len(b) - 1, np.uint8)
            before[1:], first[2:] = b[:-2], b[:-3]
            known = ((before >= 0xC3) & (before <= 0xDF)) | ((first >= 0xE4) & (first <= 0xED) & (before < 0xC0))
            cut &= (b[:-1] < 0x80) | known
        ends = (np.flatnonzero(cut) + 1).tolist()
        return [data[i:j] for i, j in zip([0, *ends], [*ends, len(data)])]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [self.fragments(t) for t in texts]
        new = set().union(*split) - self.ids_of.keys()
        if len(self.ids_of) + len(new) > REMEMBERED:
            self.ids_of.clear()
            new = set().union(*split)
        new = list(new)
        for at in range(0, len(new), 10_000):
            part = new[at : at + 10_000]
            encoded = self.library.encode_batch_fast([f.decode("utf-8", "replace") for f in part], add_special_tokens=False)
            self.ids_of.update((f, array("I", e.ids).tobytes()) for f, e in zip(part, encoded))
        return [b"".join(map(self.ids_of.__getitem__, s)) for s in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; unknown ids are left out, broken characters become U+FFFD."""
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def _encode_batch(codec: Codec, texts: pa.Array) -> pa.Array:
    done, chunk, held = [], [], 0
    for text in texts:
        data = (text.as_py() or "").encode("utf-8", "replace")
        chunk.append(data)
        held += len(data)
        if held > _CHUNK_BYTES:
            done, chunk, held = done + codec.encode(chunk), [], 0
    done += codec.encode(chunk)
    offsets = np.zeros(len(done) + 1, np.int32)
    np.cumsum([len(d) // 4 for d in done], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(done), np.int32)))


def encode(spark: SparkSession, text: Column, tokenizer_path: str) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts have none."""
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    @arrow_udf(ArrayType(IntegerType()))
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(vocabulary.value)
        for texts in batches:
            yield _encode_batch(codec, texts)
        # The worker lives on for other tasks, which need the memory.
        codec.ids_of.clear()

    # Spark would encode once for every use of the ids if it could tell that the result is always the same.
    return run.asNondeterministic()(text)


def decode(spark: SparkSession, ids: Column, tokenizer_path: str) -> Column:
    """The text of a column of token ids; null ids give an empty text."""
    ship_package(spark)
    with open(tokenizer_path, encoding="utf-8") as f:
        vocabulary = spark.sparkContext.broadcast(f.read())

    @arrow_udf(StringType())
    def run(ids: pa.Array) -> pa.Array:
        codec = _codec(vocabulary.value)
        return pa.array([codec.decode(i.values.to_numpy(zero_copy_only=False).tolist() if i.is_valid else []) for i in ids], pa.string())

    return run(ids)
