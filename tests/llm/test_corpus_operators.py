"""Corpus operators on small rows built here, odd ones included, against plain-Python versions.

All texts, passwords and keys below are made up for these tests.
"""

from __future__ import annotations

import os
import random
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from sheetmart.llm import bpe, embedding_dedup, licenses, line_dedup, mixing, secrets, shards, simhash, topk, toxicity

DOCS = "doc_id bigint, text string, source string, size string"
WORDS = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in "lmnrst"]


def sentence(seed: int, n: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null and empty texts, one very long text, a null id and source, a clashing column."""
    line = sentence(1)
    changed = line.replace(line.split()[20], "other", 1)
    rows = [
        (1, line + "\nshort line", "a", "x"), (2, line, "a", None), (3, changed + "\n" + sentence(3), "b", "x"),
        (4, None, "b", "x"), (5, "", None, "x"), (6, sentence(6, 60_000), "c", "x"), (7, sentence(7) + "\n" + line, "a", "x"),
        (None, sentence(8), "a", "x"), (9, " \n\t ", "a", "x"), (10, "naïve 日本語 <|endoftext|> it's  'tis　x y", "c", "x"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_line_dedup_keeps_the_earliest_of_equal_and_nearly_equal_lines(docs, empty):
    kept = {r["doc_id"]: r for r in line_dedup.dedup_lines(docs).collect()}
    assert kept[1]["text"].endswith("short line") and kept[1]["removed_lines"] is None
    assert kept[2]["text"] == "" and kept[2]["removed_lines"][0]["exact"]
    assert kept[3]["text"] == sentence(3) and not kept[3]["removed_lines"][0]["exact"]
    assert kept[7]["text"] == sentence(7) and kept[7]["removed_lines"][0]["keeper_id"] == 1
    assert kept[4]["text"] is None and kept[6]["text"] == sentence(6, 60_000) and kept[None]["text"] == sentence(8)
    assert line_dedup.dedup_lines(empty).count() == 0


def test_line_dedup_finds_every_edit_of_one_word(spark):
    words = sentence(11, 12).split()
    edits = [words[:i] + words[i + 1 :] for i in range(12)] + [words[:i] + ["new"] + words[i:] for i in range(13)]
    edits += [words[:i] + ["new"] + words[i + 1 :] for i in range(12)]
    rows = [(0, " ".join(words))] + [(i + 1, " ".join(e)) for i, e in enumerate(edits)] + [(99, " ".join(["p", "q", *words[2:]]))]
    gone = line_dedup.duplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"] for r in gone.collect()} >= set(range(1, len(edits) + 1))
    far = line_dedup.duplicate_lines(spark.createDataFrame([rows[0], rows[-1]], "doc_id bigint, text string"))
    assert far.count() == 0


def test_line_dedup_compares_lines_of_one_template_without_gathering_them(spark, capsys):
    head, tail = sentence(12, 6), sentence(13, 6)
    rows = [(i, f"{head} name{i} {tail}") for i in range(500)]
    gone = line_dedup.duplicate_lines(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {(r["doc_id"], r["keeper_id"]) for r in gone.collect()} == {(i, 0) for i in range(1, 500)}
    gone.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Window" not in plan  # a window would hold all of them in one task


def test_line_dedup_removes_short_lines_only_if_equal(spark):
    lines = ["Released under the MIT License.", "All rights reserved.", "return x", "}"]
    near = ["Released under the BSD License.", "Some rights reserved."]
    rows = [(1, "\n".join(lines)), (2, "\n".join([*near, *lines]))]
    kept = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert kept == {1: rows[0][1], 2: "\n".join([*near, *lines[2:]])}


def test_simhash_groups_equal_brute_force(spark, docs, empty):
    base = random.Random(3).getrandbits(63)
    prints = [0, base, base ^ 1, base ^ 7, base ^ (1 << 62) ^ 1, base ^ 0b11111000]
    frame = spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")
    for row in simhash.link_fingerprints(frame).collect():
        assert bin(row["fingerprint"] ^ row["hub"]).count("1") <= 2
    rows = simhash.near_duplicates(docs).collect()
    for r in rows:
        reach, ids = {r["fingerprint"]}, None
        while ids != (ids := {x["doc_id"] for x in rows if any(((x["fingerprint"] ^ p) & (1 << 64) - 1).bit_count() <= 2 for p in reach)}):
            reach |= {x["fingerprint"] for x in rows if x["doc_id"] in ids}
        assert r["component_id"] == min((i for i in ids if i is not None), default=None)
    assert simhash.near_duplicates(empty).count() == 0
    assert {4, 2, 6} <= {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()}


def test_bpe_equals_the_tokenizers_library_and_round_trips(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = ["!!'s %'re", "a  b   c\n\n d", "x 'll é 's", "  z", "it's'the", "12a3́b", "\U0001f600\U0001f600 k"]
    texts = docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    ids = texts.select("text", bpe.encode(spark, F.col("text"), path).alias("ids"))
    for r in ids.withColumn("back", bpe.decode(spark, F.col("ids"), path)).collect():
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "")


def test_secrets_are_found_by_form_and_by_statistics(spark, docs):
    model = secrets.train(secrets.labelled_samples(docs))
    token = "f3Kd9xQ2mVb7RtYp1LsWz8Na"
    rows = [(1, f"é Password = 'abcdefghijkl' {token} badalKanes2Fimer_dolan_kitur"), (2, None), (3, "token:short AKIA" + "Q" * 14)]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id bigint, text string"), model)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["known_secrets"] + r["random_strings"]] for r in found.collect()}
    at = rows[0][1].index(token)
    assert spans == {1: [("assign", 2, 26), ("random", at, at + 24)], 2: [], 3: [("access", 12, 30)]}


def test_short_random_strings_are_told_from_words(spark, small_dir, mid_dir):
    """Strings drawn for the test, of 12 to 20 characters, against the longer words of other documents."""
    model, draw = secrets.train(secrets.labelled_samples(spark.read.parquet(f"{small_dir}/documents.parquet"))), random.Random(11)
    alphabets = [string.ascii_lowercase + string.digits, string.ascii_letters + string.digits, string.ascii_uppercase + string.digits]
    drawn = [(i, "".join(draw.choices(alphabets[i % 3], k=12 + i % 9))) for i in range(900)]
    found = secrets.secret_spans(spark.createDataFrame(drawn, "doc_id bigint, text string"), model)
    assert found.where("size(random_strings) + size(known_secrets) > 0").count() >= 0.95 * 900
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    words = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit("(?<![A-Za-z0-9+/_-])([A-Za-z]{12,})(?![A-Za-z0-9+/_-])"))).alias("text"))
    assert words.count() > 100 and secrets.secret_spans(words, model).where("size(random_strings) > 0").count() <= 0.001 * words.count()


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[i % 40] + rng.normal(size=16) * 0.12 * (i % 3)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15]
    frame = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    links = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(300)])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum()
    assert all(got[300 + i]["n_links"] == 0 and got[300 + i]["kept"] for i in range(5))


def test_top_k_equals_a_full_scan_with_ties(spark):
    rng = np.random.default_rng(6)
    vectors = np.concatenate([rng.integers(-200, 200, (300, 8)), np.full((40, 8), 150)])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "id bigint, vector array<bigint>")
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in topk.top_k(frame, F.col("id") % 20 == 0, 5).collect()}
    for q in range(0, 340, 20):
        scores = vectors @ vectors[q]
        best = sorted((i for i in range(340) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]


def test_shards_are_balanced_and_slots_gapless(spark, empty):
    many = spark.range(2000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = shards.assign_shards(many, 7).collect()
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(7)]
    assert max(sizes) - min(sizes) <= 2 * 108
    for s in range(7):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert shards.assign_shards(empty, 7).count() == 0


def test_licences_match_by_lines_and_paragraphs(spark, empty):
    notice = licenses.TEMPLATES["MIT"][2].replace("        ", "")
    rows = [(1, "x\nlicensed under CC-BY-NC 4.0\ny"), (2, "Intro.\n\n" + notice), (3, None), (4, "the software is released under pressure")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["license"], r["unit"]) for r in found} == {(1, "CC-BY-NC-4.0", "line"), (2, "MIT", "paragraph")}
    assert licenses.find_licenses(empty).count() == 0


def test_licences_are_found_inside_longer_passages(spark):
    mit = [" ".join(t.split()) for t in licenses.TEMPLATES["MIT"][2:]]
    commented = "\n#\n".join("# " + t.replace(", ", ",\n# ") for t in mit)
    rows = [
        (1, "Free to use. Licensed under the MIT License. See the docs. Parts are licensed under the Apache License, Version 2.0."),
        (2, f"Copyright 2020 {' '.join(mit)} The end."), (3, "import os\n" + commented + "\nx = 1"),
    ]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "Apache-2.0"), (1, "MIT"), (2, "MIT"), (2, "MIT"), (3, "MIT"), (3, "MIT")]
    assert "licensed under the mit license" in {r["passage"] for r in found}


def test_licences_that_differ_by_a_word_are_told_apart(spark):
    gpl = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    lgpl = gpl.replace("program", "library").replace(":", ";").replace("Foundation,", "Foundation;")
    texts = {
        "GPL-3.0": gpl.format("", "3"), "AGPL-3.0": gpl.format("Affero ", "3"), "LGPL-3.0": gpl.format("Lesser ", "3"),
        "GPL-2.0": gpl.format("", "2"), "LGPL-2.1": lgpl.format("Lesser ", "2.1"), "LGPL-2.0": lgpl.format("Library ", "2"),
        "CC0-1.0": "Licensed under CC0 1.0.", "EPL-2.0": "Licensed under the Eclipse Public License 2.0.",
    }
    found = licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == sorted((name, name) for name in texts)


def test_mix_comes_near_its_targets_and_repeats_three_times_at_most(spark, empty):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 30 == 0, "rare").when(F.col("id") % 3 > 0, "big").alias("source"))
    weights = spark.createDataFrame([("big", 1.0), ("rare", 5.0), (None, 2.0)], "source string, weight double")
    rows = mixing.plan_mix(docs, weights, F.lit(10)).where("taken").collect()
    taken = {}
    for r in rows:
        taken[r["target"]] = taken.get(r["target"], 0) + r["size"]
    assert set(taken) == {3000.0, 9000.0, 18000.0}
    assert all(abs(v - k) <= 20 for k, v in taken.items())
    assert mixing.plan_mix(empty, weights, F.lit(10)).count() == 0


def test_toxicity_separates_held_out_texts(spark, docs):
    rows = [(i, sentence(i) + (" vile" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    score = toxicity.score_from_labels(frame.select("doc_id", "text"), frame.where("doc_id < 500").select("doc_id", "toxic"))
    for r in frame.where("doc_id >= 500").withColumn("score", score).collect():
        assert (r["score"] >= 0.3) == bool(r["toxic"])
    assert all(0 <= r["s"] <= 1 for r in docs.select(score.alias("s")).collect())


@pytest.mark.parametrize("rotations", [3, 4, 5])
def test_near_vectors_are_found_however_fine_the_buckets(spark, rotations):
    """Pairs at cosine 0.9, with the rotations that tables of up to billions of vectors use."""
    a, b = np.random.default_rng(rotations).standard_normal((2, 300, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.9001 * a + np.sqrt(1 - 0.9001**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([a, b]))]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), rotations=rotations)
    pairs = {(r["vec_id"], r["component_id"]) for r in found.where("NOT kept").collect()}
    assert pairs <= {(300 + i, i) for i in range(300)} and len(pairs) >= 0.9 * 300
