"""Exact top-k search by inner product over an impact-ordered index.

Vectors hold integers.  Candidates are indexed in blocks of bounded size: for
each dimension, postings cut into segments by quantised impact.  Queries add up
segments in descending order of impact, many queries at once, and a query stops
only when no other candidate can still reach the k best scores seen; the
remaining possible members are then scored exactly.  Blocks of queries meet
blocks of candidates, so no task holds a whole table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.session import materialize, run_folder, ship_package

CANDIDATES_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 1024
#: Queries whose scores a task adds up together.
QUERIES_AT_ONCE = 128
#: Levels of quantised impact.
SEGMENTS = 4
#: Possible members, as a multiple of k, that are few enough to score exactly.
ENOUGH = 8


def finite(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good, F.lit(False))


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component, computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


class ImpactIndex:
    """Postings of one block of candidates, in segments of descending quantised impact.

    Each dimension has two posting lists.  A component's impact is its distance
    from the block's smallest value in the dimension for queries with a positive
    weight there, and from the largest one for a negative weight, so impacts and
    contributions are never negative.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        impact = np.concatenate([vectors - vectors.min(axis=0), vectors.max(axis=0) - vectors], axis=1).T.astype(float)
        level = np.minimum(impact * (SEGMENTS / max(impact.max(), 1.0)), SEGMENTS - 1).astype(np.int8)
        self.segments = [np.where(level == s, impact, 0.0) for s in reversed(range(SEGMENTS))]
        # The largest impact of each list that is still unread after a segment.
        self.unread = [np.where(level < s, impact, 0.0).max(axis=1) for s in reversed(range(SEGMENTS))]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, candidate) rows of a superset of each query's k best, ties at the k-th score included."""
        n = len(self.vectors)
        if n <= k:
            return np.divmod(np.arange(len(queries) * n), n)
        weight = np.concatenate([np.maximum(queries, 0), np.maximum(-queries, 0)], axis=1).astype(float)
        scores, waiting, found = np.zeros((len(queries), n)), np.arange(len(queries)), []
        groups = np.linspace(0, n, k + 1).astype(int)[:-1]
        for segment, unread in zip(self.segments, self.unread):
            scores += weight @ segment
            # k candidates reach the smallest of k groups' best scores, so no member of the top k lies below it.
            reached = np.maximum.reduceat(scores, groups, axis=1).min(axis=1)
            possible = scores >= (reached - weight @ unread)[:, None]
            proven = possible.sum(axis=1) <= ENOUGH * k if unread.any() else np.ones(len(waiting), bool)
            query, candidate = np.nonzero(possible[proven])
            found.append((waiting[proven][query], candidate))
            if proven.any():
                scores, weight, waiting = scores[~proven], weight[~proven], waiting[~proven]
            if not len(waiting):
                break
        return tuple(map(np.concatenate, zip(*found)))


def _search_block(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 3), np.int64)]
        if len(queries) and len(candidates):
            ids = candidates["id"].to_numpy()
            index = ImpactIndex(np.stack(candidates["vector"].to_list()).astype(np.int64))
            # The query's own row may be among the best, more than once if ids repeat.
            own_rows = int(np.unique(ids, return_counts=True)[1].max())
            asked, wanted = queries["id"].to_numpy(), np.stack(queries["vector"].to_list()).astype(np.int64)
            for at in range(0, len(asked), QUERIES_AT_ONCE):
                own, part = asked[at : at + QUERIES_AT_ONCE], wanted[at : at + QUERIES_AT_ONCE]
                query, candidate = index.search(part, k + own_rows)
                others = ids[candidate] != own[query]
                query, candidate = query[others], candidate[others]
                score = np.einsum("ij,ij->i", part[query], index.vectors[candidate])
                order = np.lexsort((ids[candidate], -score, query))
                query, candidate, score = query[order], candidate[order], score[order]
                best = np.arange(len(query)) - np.searchsorted(query, query) < k
                found.append(np.stack([own[query], ids[candidate], score], axis=1)[best])
        return pd.DataFrame(np.concatenate(found), columns=["query_id", "id", "score"])

    return run


def _blocks(rows: int, size: int) -> int:
    return max(1, -(-rows // size))


def top_k(vectors: DataFrame, is_query: Column, k: int, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score): the k best other rows for each row where ``is_query`` holds.

    Vectors are arrays of integers, ids are integers.  Equal scores rank by
    smaller id.  Rows with a null id or vector take no part, and only vectors
    of one length are compared with each other.  A query's own id is never
    among its results.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & (F.size(vector_col) > 0))
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    rows = materialize(rows.withColumn("dims", F.size("vector")), run_folder(spark, "vectors"))
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    n, m = _blocks(total, CANDIDATES_PER_BLOCK), _blocks(asked or 0, QUERIES_PER_BLOCK)
    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    keys = ["dims", "block", "query_block"]
    spread = F.xxhash64("id")
    candidates = rows.select("dims", F.pmod(spread, F.lit(n)).cast("int").alias("block"), every(m).alias("query_block"), "id", "vector")
    queries = rows.where("is_query").select(
        "dims", every(n).alias("block"), F.pmod(F.shiftright(spread, 20), F.lit(m)).cast("int").alias("query_block"), "id", "vector"
    )
    near = queries.groupBy(keys).cogroup(candidates.groupBy(keys)).applyInPandas(_search_block(k), "query_id bigint, id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
