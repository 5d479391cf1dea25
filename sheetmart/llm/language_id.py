"""Language identification by unigram pieces, over all ways to cut a word into them.

The pieces are those of a fixed public vocabulary; each language has its own
probability for each piece.  A word's probability in a language is the sum, over
every segmentation of the word into pieces, of the product of their
probabilities.  The forward algorithm computes it from left to right, for all
languages and thousands of words at once.  A text's probability is the product
over its words, and the language with the highest one is predicted.

Piece probabilities come from how often the vocabulary's own segmentation uses
each piece in labelled texts.  Digits, punctuation and letter case carry no
information here and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StructType

from sheetmart.session import ship_package

#: Labelled texts of each language that a model is learnt from, on average at most.
TEXTS_PER_LANGUAGE = 5_000
#: Languages that a model tells apart at most; those with the fewest texts are left out.
MAX_LANGUAGES = 200
#: Letters after which a word counts as the next one, so that probabilities stay within a double.
LONGEST_WORD = 32
UNKNOWN = "und"
RESULT = "lang string, score double"

_WORD = re.compile(r"[^\W\d_]{1,%d}" % LONGEST_WORD)
_PART = re.compile(r"(?s).{1,1000000}[^\W\d_]*")
_START = "▁"  # how the vocabulary marks the start of a word
_WORDS_AT_ONCE = 500_000
_REMEMBERED = 2_000_000  # log probabilities, one per word and language
_SMOOTHING = 0.5
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def text_words(text: str | None) -> Iterator[list[str]]:
    """The runs of letters of a text in lower case, about a million characters at a time."""
    for part in _PART.findall(text or ""):
        yield _WORD.findall(part.lower())


def vocabulary_pieces(model: bytes) -> list[str]:
    """Pieces of a SentencePiece model that consist of letters in lower case, with or without the mark of a word's start."""
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_proto=model)
    pieces = {library.id_to_piece(i) for i in range(library.get_piece_size())}
    return sorted(p for p in pieces if p == _START or (p == p.lower() and p.removeprefix(_START).isalpha()))


class PieceTable:
    """Finds which substrings of many words are pieces, by hashes of equal length."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.by_length: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for length in sorted({len(p) for p in pieces}):
            ids = np.array([i for i, p in enumerate(pieces) if len(p) == length])
            keys = self._hash(self._codes([pieces[i] for i in ids], length), length)[:, 0]
            order = np.argsort(keys)
            if len(np.unique(keys)) != len(keys):
                raise ValueError("two pieces of the vocabulary share a hash")
            self.by_length[length] = keys[order], ids[order]

    @staticmethod
    def _codes(words: list[str], length: int) -> np.ndarray:
        return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length).astype(np.uint64)

    @staticmethod
    def _hash(codes: np.ndarray, length: int) -> np.ndarray:
        """Hash of the ``length`` characters from each place on."""
        places = codes.shape[1] - length + 1
        h = np.zeros((len(codes), places), np.uint64)
        for k in range(length):
            h = (h ^ codes[:, k : k + places]) * _FACTOR
            h ^= h >> np.uint64(29)
        return h

    def find(self, words: list[str], length: int) -> dict[int, np.ndarray]:
        """For each piece length: the piece at each place of each word, or ``size`` where there is none."""
        codes = self._codes(words, length)
        found = {}
        for n, (keys, ids) in self.by_length.items():
            if n <= length:
                h = self._hash(codes, n)
                at = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                found[n] = np.where(keys[at] == h, ids[at], self.size)
        return found


def word_log_probabilities(words: list[str], table: PieceTable, probabilities: np.ndarray) -> np.ndarray:
    """Log probability of each word (rows) in each language (columns), summed over all segmentations.

    ``probabilities`` has one row per piece, then one of zeros, then that of a
    letter which no piece covers.
    """
    marked = np.array([_START + w for w in words], object)
    lengths = np.array([len(w) for w in marked])
    result = np.empty((len(words), probabilities.shape[1]))
    unknown = probabilities[table.size + 1]
    for length in np.unique(lengths):
        same = np.flatnonzero(lengths == length)
        for part in np.array_split(same, -(-len(same) * len(unknown) // 80_000) or 1):
            pieces = table.find(list(marked[part]), int(length))
            forward = [np.ones((len(part), len(unknown)))]
            for end in range(1, length + 1):
                total = np.zeros_like(forward[0])
                for n, ids in pieces.items():
                    if n <= end:
                        total += forward[end - n] * probabilities[ids[:, end - n]]
                if 1 in pieces:
                    single = pieces[1][:, end - 1] == table.size
                    total[single] += forward[end - 1][single] * unknown
                forward.append(total)
            result[part] = np.log(forward[-1])
    return result


class WordScorer:
    """Log probabilities of texts; those of words already seen are remembered, up to a fixed amount."""

    def __init__(self, table: PieceTable, probabilities: np.ndarray):
        self.table, self.probabilities = table, probabilities
        self.most_words = _REMEMBERED // max(1, probabilities.shape[1])
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, probabilities.shape[1]))

    def _of_words(self, words: list[str]) -> np.ndarray:
        new = set(words).difference(self.known)
        if len(self.known) + len(new) > self.most_words:
            self.known, self.scores, new = {}, self.scores[:0], set(words)
        if new:
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.scores = np.concatenate([self.scores, word_log_probabilities(list(new), self.table, self.probabilities)])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), int, len(words))]

    def text_log_probabilities(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(log probability of each text in each language, whether it has a letter)."""
        texts = list(texts)
        totals, has_letter = np.zeros((len(texts), self.probabilities.shape[1])), np.zeros(len(texts), bool)
        words, owners, sizes = [], [], []

        def add() -> None:
            if words:
                scores = np.add.reduceat(self._of_words(words), np.cumsum([0, *sizes[:-1]]))
                np.add.at(totals, owners, scores)
            for held in (words, owners, sizes):
                held.clear()

        for i, text in enumerate(texts):
            for part in text_words(text):
                if part:
                    has_letter[i] = has_letter[i] or any(c.isalpha() for word in part for c in word)
                    words += part
                    owners.append(i)
                    sizes.append(len(part))
                if len(words) >= _WORDS_AT_ONCE:
                    add()
        add()
        return totals, has_letter


def training_texts(labelled: DataFrame, id_col: str, lang_col: str, per_language: int) -> DataFrame:
    """A fixed random sample of about ``per_language`` rows of each language, of ``MAX_LANGUAGES`` at most."""
    known = labelled.where(F.col(lang_col).isNotNull())
    sizes = known.groupBy(F.col(lang_col).alias("_lang")).agg(F.count(F.lit(1)).alias("_texts"))
    sizes = F.broadcast(sizes.orderBy(F.desc("_texts"), "_lang").limit(MAX_LANGUAGES))
    draw = F.pmod(F.xxhash64(F.lit(11), id_col), F.lit(1_000_000)) / 1_000_000
    return known.join(sizes, F.col(lang_col) == F.col("_lang")).where(draw * F.col("_texts") < per_language)


def train(
    labelled: DataFrame, vocabulary_path: str, per_language: int = TEXTS_PER_LANGUAGE,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> tuple[list[str], list[str], np.ndarray]:
    """(languages, pieces, probabilities) learnt from the rows of ``labelled`` that have a language.

    The texts are cut and counted in the tasks; the Spark driver gets one count per
    language and piece.  Without any labelled row there are no languages.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    with open(vocabulary_path, "rb") as f:
        model = f.read()
    pieces = vocabulary_pieces(model)
    shared = spark.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=shared.value)
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                seen = counts.setdefault(lang, np.zeros(library.get_piece_size(), np.int64))
                for words in text_words(text.as_py()):
                    seen += np.bincount(np.array(library.encode(" ".join(words)), int), minlength=len(seen))
        for lang, seen in counts.items():
            used = np.flatnonzero(seen)
            names = [library.id_to_piece(int(i)) for i in used]
            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(used)), pa.array(names), pa.array(seen[used])], names=["lang", "piece", "n"])

    texts = training_texts(labelled, id_col, lang_col, per_language).select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    rows = texts.mapInArrow(count, "lang string, piece string, n bigint").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    place = {p: i for i, p in enumerate(pieces)}
    columns = {lang: i for i, lang in enumerate(languages)}
    # After the pieces: a row for what is no piece, and one for letters that no piece covers.
    counts = np.zeros((len(pieces) + 2, len(languages)))
    np.add.at(counts, (rows["piece"].map(place).fillna(len(pieces) + 1).astype(int), rows["lang"].map(columns).astype(int)), rows["n"])
    counts += _SMOOTHING
    counts[len(pieces)] = 0
    return languages, pieces, counts / np.maximum(counts.sum(axis=0), 1)


def identify(spark: SparkSession, text: Column, model: tuple[list[str], list[str], np.ndarray]) -> Column:
    """Struct of the predicted language and its share (0 to 1) among the languages' probabilities.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text
    if the model has no language.
    """
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @pandas_udf(StructType.fromDDL(RESULT))
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, pieces, probabilities = shared.value
        scorer = WordScorer(PieceTable(pieces), probabilities)
        for texts in batches:
            totals, has_letter = scorer.text_log_probabilities(texts)
            rows = [(UNKNOWN, 0.0)] * len(texts)
            for i in np.flatnonzero(has_letter) if languages else []:
                best = int(totals[i].argmax())
                rows[i] = languages[best], float(1 / np.exp(totals[i] - totals[i][best]).sum())
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return run(text)
