"""Collocations, importance resampling and language identification against plain-Python versions.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations, pairwise
from zlib import crc32

import numpy as np
import pytest

from pyspark.sql import functions as F

from sheetmart.llm import collocations, importance, language_id, line_dedup, mixing

DOCS = "doc_id bigint, text string, lang string, n string, score string"
VOCABULARY = "aa bb cc dd ee ff gg hh".split()


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Skewed random words, copies, odd separators, a NUL in a word, null and empty texts, a null id, clashing columns."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(VOCABULARY, [9, 7, 5, 3, 2, 1, 1, 1], k=rng.randrange(60))) for _ in range(150)]
    texts += ["New York\tCity. new york city; San Jose\x00x aa"] * 30 + [None, "", " \t.,\n", "aa " * 3000, "é Ñandú É ½"]
    rows = [(i, t, [None, "x", "y"][i % 3], "n", None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], "x", None, None), rows[5]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def brute_collocations(rows, min_count: int, max_words: int, best: int, absorbed_from: int) -> set[tuple]:
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            seen.update((lang, tuple(words[i:j])) for i in range(len(words)) for j in range(i + 1, min(i + max_words, len(words)) + 1))
    found = {p: n for p, n in seen.items() if n >= min_count and len(p[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), n in found.items() for i, j in combinations(range(len(p) + 1), 2)
              if 1 < j - i < len(p) and 100 * n >= absorbed_from * seen[lang, p[i:j]]}
    ranked: dict[str, list] = {}
    for (lang, p), a in found.items():
        if (lang, p) not in inside:
            score, k = min((1000 * a * total[lang] // (seen[lang, p[:k]] * seen[lang, p[k:]]), k) for k in range(1, len(p)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), seen[lang, p[:k]], seen[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, left, right, total[lang], -score)
            for lang, rows in ranked.items() for i, (score, a, p, left, right) in enumerate(sorted(rows)[:best])}


@pytest.mark.parametrize(("group_suffixes", "absorbed_from"), [(1_000_000, 100), (40, 80)])
def test_collocations_equal_brute_force(docs, group_suffixes, absorbed_from):
    """The small group size makes several groups, splits hot prefixes and builds too large groups in parts."""
    got = collocations.collocations(docs, 10, 4, 50, absorbed_from, group_suffixes=group_suffixes)
    expected = brute_collocations([(r["lang"], r["text"]) for r in docs.select("lang", "text").collect()], 10, 4, 50, absorbed_from)
    assert len(expected) > 60 and {tuple(r) for r in got.collect()} == expected
    assert any("jose\x00x" in row[2] for row in expected)


def test_collocations_of_nothing(docs, empty):
    assert collocations.collocations(empty).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert collocations.collocations(empty).count() == collocations.collocations(docs, 10**6).count() == 0


def brute_buckets(text: str | None, ngram: int, buckets: int) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return [crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, ngram + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("ngram", [1, 3])
def test_importance_weights_and_draw_equal_brute_force(spark, docs, ngram, monkeypatch):
    monkeypatch.setattr(importance, "BATCH_BYTES", 500)  # several batches, with texts longer than one
    target = spark.createDataFrame([("aa bb cc. New York",), (None,), ("hh hh",)], "text string")
    rows = docs.collect()
    s, t = Counter(), Counter()
    for r in rows:
        s.update(brute_buckets(r["text"], ngram, 97))
    for r in target.collect():
        t.update(brute_buckets(r["text"], ngram, 97))

    def gain(b: int) -> int:
        return math.floor(1000 * math.log((t[b] + 1) * (s.total() + 97) / ((s[b] + 1) * (t.total() + 97))))

    expected = []
    for r in rows:
        found = brute_buckets(r["text"], ngram, 97)
        h = int(hashlib.sha256(f"7:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found))
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        enough = len(brute_buckets(r["text"], 1, 97)) >= 20
        expected.append((r["doc_id"], len(found), weight, score, enough))
    drawn = sorted((e for e in expected if e[4]), key=lambda e: (-e[3], -1 if e[0] is None else e[0]))[: 30 * sum(e[4] for e in expected) // 100]
    got = importance.resample(docs, target, 30, ngram, 97, seed=7).collect()
    assert Counter(tuple(r)[:4] for r in got) == Counter(e[:4] for e in expected)
    ranked = sorted((r["rank"], r["doc_id"]) for r in got if r["rank"] is not None)
    assert ranked == [(i + 1, e[0]) for i, e in enumerate(drawn)]


def test_importance_draw_keeps_rows_whole_and_accepts_empty_tables(docs, empty):
    drawn = importance.draw_documents(docs, docs.limit(3), 20)
    assert drawn.columns == docs.columns and 0 < drawn.count() < docs.count() / 2
    assert importance.resample(empty, docs, 10).count() == 0
    assert importance.resample(docs, empty, 10).count() == docs.count()


def test_word_probability_sums_all_segmentations():
    pieces = sorted(["▁", "▁a", "a", "b", "ab", "▁ab", "ba", "bab"])
    probabilities = np.vstack([np.random.default_rng(1).random((len(pieces), 2)), [[0, 0], [1e-3, 1e-4]]])
    words = ["a", "abab", "bbbab", "axb", "ab" * 16]
    got = language_id.word_log_probabilities(words, language_id.PieceTable(pieces), probabilities)
    for word, row in zip(words[:4], got):
        text, total = "▁" + word, 0
        for n in range(len(text)):
            for cuts in combinations(range(1, len(text)), n):
                parts = [text[i:j] for i, j in pairwise([0, *cuts, len(text)])]
                if all(p in pieces or p == "x" for p in parts):
                    total += np.prod([probabilities[pieces.index(p) if p in pieces else len(pieces) + 1] for p in parts], axis=0)
        assert np.allclose(row, np.log(total))
    assert np.isfinite(got).all()


def test_languages_of_held_out_texts(spark, empty):
    """Two invented languages that share their letters and differ in how they join them."""
    rng = random.Random(9)
    words = {"one": [a + b for a in "bcdf" for b in ("an", "en", "ith")], "two": [a + b for a in "bcdf" for b in ("na", "ne", "thi")]}
    rows = [(i, " ".join(rng.choices(words[lang], k=25)), lang) for i in range(200) for lang in [("one", "two")[i % 2]]]
    odd = [(900, None, "one"), (901, "", None), (902, " 123 ½ !?_", "one"), (903, rows[0][1].upper(), None), (904, "x" * 5000, None), (905, rows[0][1] * 3000, None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, lang string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = language_id.train(docs.where("doc_id < 100"), path)
    found = {r["doc_id"]: r["found"] for r in docs.select("doc_id", language_id.identify(spark, docs["text"], model).alias("found")).collect()}
    assert all(found[i]["lang"] == lang for i, _, lang in rows)
    assert [found[i]["lang"] for i in (900, 901, 902, 903, 905)] == ["und", "und", "und", "one", "one"]
    assert all(0 <= f["score"] <= 1 for f in found.values())
    nothing = language_id.train(empty, path)
    assert {r[0]["lang"] for r in docs.select(language_id.identify(spark, docs["text"], nothing)).collect()} == {"und"}
    assert empty.select(language_id.identify(spark, empty["text"], model)).count() == 0


def test_columns_that_clash_with_new_ones_stay(spark):
    texts = ["one two three four", "one two three four\nfive six seven", "eight nine ten"]
    docs = spark.createDataFrame([(i, t, "s", i * 10, i * 20, i) for i, t in enumerate(texts)], "doc_id bigint, text string, source string, removed_lines int, mix_position int, _id int")
    deduped = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs).collect()}
    assert [deduped[i]["text"] for i in range(3)] == [texts[0], "five six seven", texts[2]]
    assert [(deduped[i]["removed_lines"], deduped[i]["_id"]) for i in range(3)] == [(0, 0), (10, 1), (20, 2)]
    assert len(deduped[1]["_removed_lines"]) == 1
    mixed = mixing.mix_documents(docs, spark.createDataFrame([("s", 1.0)], "source string, weight double"), F.lit(1)).collect()
    assert sorted((r["doc_id"], r["mix_position"], r["_id"]) for r in mixed) == [(0, 0, 0), (1, 20, 1), (2, 40, 2)]
    assert sorted(r["_mix_position"] for r in mixed) == [1, 2, 3]
