"""Mix document sources to target weights by weighted fair queueing.

Each source queues its documents in a shuffled order that is the same on every
run.  A document's virtual finish time is the number of words its source has
queued up to and including it, divided by the source's target; a source short
of its target queues its documents again.  Taking documents in order of finish
time serves every source in proportion to its target at every moment, and the
mix ends when the total budget is used.  Only ids, sources and sizes are
sorted; one source with most of the documents spreads over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.keys import unused_name
from sheetmart.operators.ordering import with_running_totals
from sheetmart.session import materialize, run_folder

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sources: DataFrame, budget: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the budget shared by weight.

    No target exceeds ``max_repeats`` times its source's size; what is above
    goes to the other sources by weight until none is above.  A source with
    no or a non-positive weight gets 0.
    """
    limit = F.col("source_size") * float(max_repeats)
    weight = F.greatest(F.coalesce(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    level, full = 0.0, -1
    while True:
        at_limit = weight * level >= limit
        row = sources.agg(
            F.sum(F.when(at_limit, 1).otherwise(0)), F.sum(F.when(at_limit, limit)), F.sum(F.when(~at_limit, weight))
        ).first()
        if row[0] == full or not row[2]:
            return sources.withColumn("target", F.when(at_limit, limit).otherwise(weight * level))
        full, level = row[0], max(level, (budget - (row[1] or 0.0)) / row[2])


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """One row per document and queued copy: id, size, source_size, target, position, taken (boolean).

    ``weights`` holds (source, weight), a null source included; ``share`` is
    the part of all words to take.  ``position`` is the place in the mix.  An
    id that repeats is one document, with the size and source of its largest
    row; a document without words has size 0.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.struct(size.alias("size"), F.col(source_col).alias("source")).alias("d"))
    sized = sized.groupBy("id").agg(F.max("d").alias("d")).select("id", "d.source", "d.size")
    shuffled = F.xxhash64(F.lit(seed), "id")
    queued = with_running_totals(sized, [F.asc_nulls_last("source"), shuffled, F.col("id")], F.col("size"))
    sources = queued.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("before").alias("start"))
    named = weights.select(F.col("source").alias("_source"), "weight")
    sources = sources.join(named, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    sources = materialize(sources, run_folder(spark, "sources"))
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = source_targets(sources, budget, max_repeats).withColumnRenamed("source", "_source")

    rounds = F.greatest(F.lit(1), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1)))).cast("int")
    finish = (F.col("before") - F.col("start") + F.col("size") + F.col("round") * F.col("source_size")) / F.col("target")
    copies = (
        queued.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("round", F.explode(F.sequence(F.lit(0), rounds - 1)))
        .select("id", "size", "source_size", "target", "round", F.when(F.col("target") > 0, finish).alias("finish"))
    )
    order = [F.asc_nulls_last("finish"), F.col("round"), F.col("id")]
    served = with_running_totals(copies, order, F.col("size"), "position", "used")
    taken = F.col("finish").isNotNull() & (F.col("used") + F.col("size") <= budget)
    return served.select(F.col("id").alias(id_col), "size", "source_size", "target", "position", taken.alias("taken"))


def mix_documents(docs: DataFrame, weights: DataFrame, size: Column, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, with ``mix_position``, their place in it.

    If ``docs`` has a column of that name, the new one is ``_mix_position``.
    """
    plan = plan_mix(docs, weights, size, id_col, **options).where("taken")
    same = unused_name(docs, "_same_id")
    places = plan.select(F.col(id_col).alias(same), F.col("position").alias(unused_name(docs, "mix_position")))
    return docs.join(places.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col(same))).drop(same)
