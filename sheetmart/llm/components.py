"""Connected components of a graph given as links, by alternating stars.

Every round points the neighbours of each node at the smallest node around it,
first the larger neighbours and then the smaller ones, until each component is
one star around its smallest node.  Minima are aggregated before they are
joined back, so a node with very many neighbours costs partial sums and a join
that Spark can split, never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.session import discard, materialize, run_folder


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    upward = links.select(F.col("low").alias("node"), F.col("high").alias("far"))
    return upward.join(least, "node").select(F.col("far").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node reachable from every linked node that is not the smallest itself.

    ``links`` may hold repeats, both directions and self-links; rows with a
    null end are left out.  Nodes absent from the result are the smallest of
    their component, which may be theirs alone.
    """
    spark = links.sparkSession
    ends = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    folder = run_folder(spark, "components")
    current = materialize(ends.distinct(), folder)
    seen = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen, earlier = state, folder
        folder = run_folder(spark, "components")
        current = materialize(_small_star(_large_star(current)), folder)
        discard(spark, earlier)
