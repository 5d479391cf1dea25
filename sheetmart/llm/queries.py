"""The corpus operators applied to the tables of a data folder, one function each.

Every function takes (spark, data_dir) and reads whole tables.  Long outputs
such as token ids and decoded texts are returned as counts and digests.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from sheetmart.llm import (
    bpe, collocations, embedding_dedup, importance, language_id, licenses, line_dedup, mixing, secrets, shards, simhash, topk, toxicity,
)
from sheetmart.operators.ordering import with_row_positions

SHARDS = 24
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier one, exactly or, from eight words on, within one edited word.

    Lines of one or two words stay: brackets, headings and short answers recur in clean text.
    """
    docs = line_dedup.dedup_lines(_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


@arrow_udf(StringType())
def _sha256_of_ids(ids: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(i.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()).hexdigest() for i in ids])


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    path = tokenizer_path()
    ids = _table(spark, data_dir, "documents").select("doc_id", bpe.encode(spark, F.col("text"), path).alias("ids"))
    return ids.withColumn("decoded", bpe.decode(spark, F.col("ids"), path)).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), _sha256_of_ids("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of each known form, and the places of all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.secret_spans(docs, secrets.train(secrets.labelled_samples(docs)))
    counts = [_count(F.col("known_secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    spans = F.array_sort(F.concat("known_secrets", "random_strings"))
    return found.select("doc_id", *counts, F.sha2(_written(F.col("known_secrets")), 256).alias("base_sha256"), _written(spans).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding, by cosine of at least 0.9."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of equal byte size."""
    placed = shards.assign_shards(_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors, by inner product of scaled integers, for every fiftieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    whole = F.when(topk.finite(F.col("embedding")), topk.scaled_integers(F.col("embedding"), 256))
    best = topk.top_k(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, 5, "vec_id", "vector")
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence statement in the documents, with the licence it matches best."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, weight): sources in order of their names, null last, weigh 5, 2, 1 and so on again."""
    placed = with_row_positions(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    return placed.select("source", F.get(weights, (F.col("row_pos") - 1) % len(SOURCE_WEIGHTS)).alias("weight"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, and its source's target."""
    docs = _table(spark, data_dir, "documents")
    plan = mixing.plan_mix(docs, source_weights(docs), mixing.word_count(F.col("text")))
    taken = F.sum(F.when(F.col("taken"), F.col("size")).otherwise(0)).alias("taken")
    return plan.groupBy("doc_id", "size", "source_size", "target").agg(taken)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = _table(spark, data_dir, "labels").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score_from_labels(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to five words in each language of the documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight by likeness to the benchmark texts, and the rank of the tenth that is drawn."""
    return importance.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), percent=10)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the languages given for four fifths of them."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.train(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(spark, F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
