"""From raw documents to token ids: the corpus operators applied one after the other.

Each stage takes (spark, docs, data_dir) and returns what it keeps, with the
columns of ``documents``; the last one returns token ids.  ``run`` writes every
stage's result to the shared folder before the next one reads it, so a lost
executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmart.llm import bpe, line_dedup, mixing, queries, simhash, toxicity
from sheetmart.session import materialize, run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return docs.where(toxicity.score_from_labels(docs, labels) < queries.TOXIC_FROM)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line already holds."""
    deduped = line_dedup.dedup_lines(docs).select(docs.columns)
    return deduped.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mixing.mix_documents(docs, queries.source_weights(docs), mixing.word_count(F.col("text")))
    return mixed.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, checked by decoding them again.

    The ids are written before they are decoded: in one plan every task would
    hold two Python workers, each with the vocabulary in memory.
    """
    path = queries.tokenizer_path()
    ids = docs.select("doc_id", "source", "lang", "text", bpe.encode(spark, F.col("text"), path).alias("ids"))
    ids = materialize(ids, run_folder(spark, "token-ids"))
    exact = bpe.decode(spark, F.col("ids"), path) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", "source", "lang", "ids", F.size("ids").alias("n_tokens"), exact.alias("round_trip"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), run_folder(spark, name.replace(" ", "-")))
    return docs
