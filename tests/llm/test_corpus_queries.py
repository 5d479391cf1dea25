"""Digests, flags and sums that the corpus queries return, against plain Python, and the pipeline on odd rows.

The texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash

import corpus_pipeline
from sheetmart.llm import queries

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
#: Columns that share names with those that the operators add on their way.
CLASHING = ["_toxicity", "removed_lines", "_id", "_surplus", "mix_position", "fingerprint"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [f"{a}{b}{c}" for a in "bdfk" for b in "aeiou" for c in "lmnrst"]


def _sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _rows() -> list[tuple]:
    texts = [_sentence(i, 12 + i % 40) + ("\nfoul vile nasty" if i % 5 == 0 else "") for i in range(60)]
    texts[7], texts[8], texts[9] = None, "", " \t\n"
    texts[20] = texts[11]
    texts[21] = texts[11].replace(" ", "  ")
    texts[30] = _sentence(30, 50_000)
    texts[31] = "Ünïcode 日本語 <|endoftext|> ÀB one"
    rows = [(i, t, "es", [None, "web", "news", "books"][i % 4], len(t or "")) for i, t in enumerate(texts)]
    return rows


def _write(spark, folder, rows, labels) -> str:
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = _rows()
    labels = [(r[0], 1, int(r[0] % 5 == 0)) for r in rows] + [(None, 1, 1), (3, None, None), (999, 1, 0)]
    return _write(spark, tmp_path_factory.mktemp("corpus"), rows, labels)


def _fingerprint(text: str | None) -> str:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"


def test_fingerprints_and_groups(spark, folder):
    prints = {r[0]: _fingerprint(r[1]) for r in _rows()}
    smallest = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (int(prints[a], 16) ^ int(prints[b], 16)).bit_count() <= 2:
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert got == {i: (prints[i], smallest[i]) for i in prints}


def test_token_digests(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    expected = {}
    for doc_id, text, *_ in _rows():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected[doc_id] = (len(ids), hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    got = {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in queries.encode_documents(spark, folder).collect()}
    assert got == expected


def test_mix_follows_its_targets(spark, folder):
    rows = _rows()
    size = {r[0]: len(WORD.findall(r[1] or "")) for r in rows}
    of_source = defaultdict(int)
    for r in rows:
        of_source[r[3]] += size[r[0]]
    weight = dict(zip(["books", "news", "web", None], [5, 2, 1, 5]))
    target, open_sources, budget = {}, set(weight), sum(size.values())
    while open_sources:
        level = (budget - sum(target.values())) / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level > 3 * of_source[s]}
        target |= {s: 3.0 * of_source[s] for s in full} if full else {s: weight[s] * level for s in open_sources}
        open_sources = open_sources - full if full else set()
    got = {r["doc_id"]: r for r in queries.mix_sources(spark, folder).collect()}
    assert got.keys() == size.keys()
    for doc_id, _, _, source, _ in rows:
        r = got[doc_id]
        assert (r["size"], r["source_size"]) == (size[doc_id], of_source[source])
        assert r["target"] == pytest.approx(target[source])
        assert r["taken"] in [k * r["size"] for k in range(4)]


def test_shards_cover_all_bytes(spark, folder):
    rows = _rows()
    got = {r["doc_id"]: r for r in queries.shard_documents(spark, folder).collect()}
    for doc_id, text, *_ in rows:
        body = (text or "").encode()
        assert (got[doc_id]["size"], got[doc_id]["text_crc32"] or 0) == (len(body) + 8, zlib.crc32(body))
    slots = defaultdict(list)
    for r in got.values():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(min(s), min(s) + len(s))) for s in slots.values())


def test_toxicity_learns_nothing_from_held_out_labels(spark, folder, tmp_path):
    held_out = {r[0] for r in _rows() if zlib.crc32(str(r[0]).encode()) % 4 == 2}
    turned = [(r[0], 1, int((r[0] % 5 == 0) != (r[0] in held_out))) for r in _rows()]
    other = _write(spark, tmp_path, _rows(), turned)
    got = {r["doc_id"]: (r["held_out"], r["score"], r["predicted"]) for r in queries.score_toxicity(spark, folder).collect()}
    assert {i for i, r in got.items() if r[0]} == held_out
    assert all(0 <= score <= 1 and predicted == (score >= 0.3) for _, score, predicted in got.values())
    again = {r["doc_id"]: (r["held_out"], r["score"], r["predicted"]) for r in queries.score_toxicity(spark, other).collect()}
    assert again == got


def test_stages_keep_clashing_columns_and_clean_documents(spark, folder):
    """Every filtering stage returns its input's columns with their values, whatever their names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name in CLASHING:
        docs = docs.withColumn(name, docs.doc_id.cast("string"))
    nothing = docs.where("false")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and all(r[c] == str(r["doc_id"]) for r in rows for c in CLASHING), name
        assert stage(spark, nothing, folder).count() == 0, name
    assert corpus_pipeline.STAGES[-1][1](spark, nothing, folder).count() == 0


def test_pipeline_over_odd_and_empty_tables(spark, folder, odd_dir, tmp_path):
    ids = Counter(r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect())
    assert ids and max(ids.values()) <= 3 and not {20, 21} & set(ids)
    odd = corpus_pipeline.run(spark, odd_dir)
    assert odd.where("round_trip").count() == odd.count() > 0
    assert corpus_pipeline.run(spark, _write(spark, tmp_path, [], [])).count() == 0


def test_encoding_holds_one_python_worker_per_task(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    encoded = corpus_pipeline.encode(spark, docs, folder)
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert encoded.where("round_trip").count() == docs.count()
