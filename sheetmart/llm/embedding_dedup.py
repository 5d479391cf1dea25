"""Near-duplicate embeddings by cross-polytope hashing, with verified cosines.

A vector is rotated by random signs and fast Hadamard transforms, and hashed to
the nearest signed axis.  Several tables of such hashes, and the next best
axes of each as further probes, bring near vectors into common buckets, where
their cosine is computed in double precision.  Equal vectors are merged first.
A bucket of any size is cut into blocks, and pairs of blocks are compared in
separate tasks that return sums and a spanning set of links, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.llm.components import connected_components
from sheetmart.llm.topk import finite
from sheetmart.session import broadcast_within, materialize, run_folder, ship_package

PROBES = 2
#: Share of the pairs exactly at the threshold that the tables together are built to find.
RECALL = 0.98
#: Fewest tables, and random pairs by which their number is found.
MIN_TABLES, TRIAL_PAIRS = 8, 2000
#: Vectors of one bucket that are compared at once.
BLOCK = 1024
#: Bucket size at which another rotation is added to every hash.
FULL_BUCKET = 50
_ROWS = 2048


def _hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    n, width, half = *x.shape, 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x


def bucket_codes(unit: np.ndarray, axes: int, tables: int, probes: int = PROBES) -> np.ndarray:
    """Codes of each vector, as (vector, table, probe); the first probe is the nearest bucket.

    A bucket is named by the nearest signed axis of ``axes`` rotations.  Each
    further probe replaces one axis, the one where the runner-up is closest.
    """
    width = 1 << max(0, unit.shape[1] - 1).bit_length()
    padded = np.zeros((len(unit), width))
    padded[:, : unit.shape[1]] = unit
    out = np.zeros((len(unit), tables, probes), np.int32)
    rows = np.arange(len(unit))
    for table in range(tables):
        best, gaps, instead = [], [], []
        for axis in range(axes):
            signs = np.random.default_rng((table, axis)).choice([-1.0, 1.0], (3, width))
            x = padded
            for s in signs:
                x = _hadamard(x * s) / math.sqrt(width)
            order = np.argsort(-np.abs(x), axis=1)[:, : min(width, probes)]
            named = 2 * order + (np.take_along_axis(x, order, 1) > 0)
            size = np.abs(np.take_along_axis(x, order, 1))
            best.append(named[:, 0])
            for p in range(1, order.shape[1]):
                gaps.append(size[:, 0] - size[:, p])
                instead.append((axis, named[:, p]))
        codes = [np.stack(best)]
        if gaps:
            ranked = np.argsort(np.stack(gaps), axis=0)
            for p in range(min(probes - 1, len(gaps))):
                other = codes[0].copy()
                for g, (axis, named) in enumerate(instead):
                    chosen = ranked[p] == g
                    other[axis, chosen] = named[chosen]
                codes.append(other)
        for p in range(probes):
            value = np.zeros(len(rows), np.int64)
            for part in codes[min(p, len(codes) - 1)]:
                value = (value * (2 * width + 1) + part + 1) % 2_147_483_629
            out[:, table, p] = value
    return out


def tables_needed(axes: int, dims: int, threshold: float, recall: float = RECALL) -> int:
    """Tables after which a pair at the threshold has shared a bucket with chance ``recall``.

    More rotations name finer buckets, which a pair shares less often; how
    often is measured on random pairs with exactly that cosine.
    """
    if dims < 2 or threshold >= 1:
        return MIN_TABLES
    draw = np.random.default_rng(dims)
    a, b = draw.standard_normal((2, TRIAL_PAIRS, dims))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    near = threshold * a + math.sqrt(1 - threshold**2) * b
    codes_a, codes_b = bucket_codes(a, axes, MIN_TABLES), bucket_codes(near, axes, MIN_TABLES)
    met = (codes_a[:, :, :, None] == codes_b[:, :, None, :]).any(axis=(2, 3)).mean()
    if met >= 1:
        return MIN_TABLES
    return max(MIN_TABLES, math.ceil(math.log(1 - recall) / math.log(1 - max(met, 1 / TRIAL_PAIRS))))


def _hash_vectors(axes: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, _ROWS) for i in range(0, batch.num_rows, _ROWS)):
                vectors = part.column(part.schema.get_field_index("vector"))
                widths = np.diff(vectors.offsets.to_numpy())
                codes = np.zeros((len(widths), tables, PROBES), np.int32)
                for width in np.unique(widths):
                    at = np.flatnonzero(widths == width)
                    x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(len(at), width)
                    codes[at] = bucket_codes(x, axes, tables)
                offsets = pa.array(np.arange(len(widths) + 1, dtype=np.int32) * tables * PROBES)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(codes.reshape(-1)))], names=[*part.schema.names, "codes"]
                )

    return run


def _met_before(a: np.ndarray, b: np.ndarray, table: int, code: int) -> np.ndarray:
    """For pairs of code arrays: do they share a bucket that comes before (table, code)?"""
    same = a[:, :, :, None] == b[:, :, None, :]
    earlier = same[:, :table].any(axis=(1, 2, 3))
    return earlier | (same[:, table] & (a[:, table, :, None] < code)).any(axis=(1, 2))


def _compare(block: dict[str, np.ndarray], threshold: float) -> list[tuple]:
    """(id, links first found here, smallest id linked through this block) for the rows of one pair of blocks."""
    ids, unit, codes, copies, side = (block[k] for k in ("id", "vector", "codes", "copies", "side"))
    table, code = int(block["table"][0]), int(block["code"][0])
    crossing = len(np.unique(side)) > 1
    near = (unit @ unit.T) >= threshold
    np.fill_diagonal(near, False)
    if not near.any():
        return []
    # Two different blocks compare across only; their own pairs belong to the task of one block.
    counted = near & (side[:, None] != side[None, :]) if crossing else near
    links = np.zeros(len(ids), np.int64)
    for i in np.flatnonzero(counted.any(axis=1)):
        others = np.flatnonzero(counted[i])
        new = others[~_met_before(np.broadcast_to(codes[i], codes[others].shape), codes[others], table, code)]
        links[i] = copies[new].sum()
    label = ids.copy()
    while True:
        around = np.minimum(label, np.where(near, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (around == label).all():
            break
        label = around
    linked = near.any(axis=1)
    return list(zip(ids[linked].tolist(), links[linked].tolist(), label[linked].tolist()))


def _compare_groups(threshold: float):
    """Rows come sorted by group; a group may reach over several batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in _with_end(batches):
            table = batch if held is None else (held if batch is None else pa.concat_tables([held, batch]))
            held = None
            if table is None or not table.num_rows:
                continue
            keys = np.stack([table.column(k).to_numpy() for k in ("table", "code", "first", "second", "dims")])
            starts = np.concatenate([[0], np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1, [table.num_rows]])
            if batch is not None:
                held, starts = table.slice(starts[-2]), starts[:-1]
            found = []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if b - a > 1:
                    group = table.slice(a, b - a).combine_chunks()
                    columns = {k: group.column(k).to_numpy() for k in ("table", "code", "id", "copies", "side")}
                    for k in ("vector", "codes"):
                        columns[k] = group.column(k).combine_chunks().flatten().to_numpy().reshape(b - a, -1)
                    columns["codes"] = columns["codes"].reshape(b - a, -1, PROBES)
                    found += _compare(columns, threshold)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=["id", "links", "label"])

    return run


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table | None]:
    for batch in batches:
        yield pa.Table.from_batches([batch])
    yield None


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", rotations: int | None = None
) -> DataFrame:
    """One row per input row: id, n_links, component_id and kept (id = component_id).

    ``n_links`` counts the other rows linked directly, copies included;
    ``component_id`` is the smallest id reachable over links.  Vectors that are
    null, empty, zero or hold null or non-finite components link with nothing,
    nor do vectors of different lengths.  Ids are distinct integers.  The number
    of ``rotations`` in a hash follows from that of the vectors unless given, and
    the number of tables from the rotations, so that large tables lose no more
    links than small ones.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    doubles = F.transform(vector_col, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(doubles, F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(finite(F.col(vector_col)) & (norm > 0), F.col(vector_col)).alias("raw"))
    rows = rows.withColumn("same", F.when(F.col("raw").isNotNull(), F.struct(F.xxhash64("raw"), F.hash("raw"))))
    distinct = rows.where("raw IS NOT NULL").groupBy("same").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("raw").alias("raw"))
    wide = F.transform("raw", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda a, x: a + x * x))
    unit = distinct.withColumn("length", length).select("same", "id", "copies", F.transform(wide, lambda x: x / F.col("length")).alias("vector"))
    unit = materialize(unit, run_folder(spark, "vectors"))
    total, dims = unit.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    axes = rotations or max(1, math.ceil(math.log(max(total, 2) / FULL_BUCKET) / math.log(2 * max(dims or 2, 2))))
    tables = tables_needed(axes, dims or 0, threshold)
    schema = "id bigint, copies bigint, vector array<double>, codes array<int>"
    hashed = materialize(unit.select("id", "copies", "vector").mapInArrow(_hash_vectors(axes, tables), schema), run_folder(spark, "buckets"))

    members = hashed.select("*", F.size("vector").alias("dims"), F.posexplode("codes").alias("at", "code"))
    members = members.withColumn("table", F.floor(F.col("at") / PROBES).cast("int"))
    large = hashed.select(F.size("vector").alias("dims"), F.posexplode("codes").alias("at", "code"))
    large = large.groupBy("dims", F.floor(F.col("at") / PROBES).cast("int").alias("table"), "code").count().where(F.col("count") > BLOCK)
    large = materialize(large.select("dims", "table", "code", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), run_folder(spark, "large-buckets"))
    placed = members.join(broadcast_within(large), ["dims", "table", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("side", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["table", "code", "first", "second", "dims"]
    placed = placed.select(
        "table", "code", F.least("side", "other").alias("first"), F.greatest("side", "other").alias("second"), "dims",
        "side", "id", "copies", "vector", "codes",
    )
    groups = placed.repartition(*keys).sortWithinPartitions(*keys)
    found = materialize(groups.mapInArrow(_compare_groups(threshold), "id bigint, links bigint, label bigint"), run_folder(spark, "links"))

    parts = connected_components(found.select("id", "label"), "id", "label")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = unit.select("same", "id", "copies").join(links, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
    classes = classes.select(
        "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    out = rows.select("id", "same").join(classes, "same", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
        (F.col("id") == F.col("component_id")).alias("kept"),
    )
