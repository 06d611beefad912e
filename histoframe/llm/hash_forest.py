"""Approximate nearest neighbours by a hash-prefix forest.

Every vector gets one long hash string per tree, a bit for the side of each of 32 random hyperplanes it
lies on. A tree is the sorted array of these strings. A query goes down each tree to the vectors that
share its longest prefix, then up in all trees at once, one bit at a time, until the shared prefixes
hold enough candidates, which are compared exactly. The rows are searched in blocks of bounded size, each
with its own forest, so that recall does not depend on how many rows there are.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package

BITS = 32
BLOCK_ROWS = 8192
QUERY_ROWS = 16384
#: Vectors so many times as long as a block's median can be among the nearest at any angle, so all of them are compared.
LONG = 1.5
RESULT = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for a vector that has a direction: not null or zero, every component finite."""
    real = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & real & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 48,
            candidates: int = 6000, seed: int = 0) -> DataFrame:
    """The ``k`` nearest rows found for each query: query_id, rank (from 1), vec_id, score.

    Both tables hold vec_id and embedding; other columns are ignored. Nearness is the inner product in
    double precision, ties go to the smaller vec_id, and a row is never its own neighbour. Vectors that are
    null, zero or not finite take no part, and vectors are only compared with those of equal length.
    ``candidates`` counts what all trees offer in one block, repeats included; a block with fewer rows
    than a tree's share is searched whole. Hash strings tell directions only, so a block's long vectors are
    compared with every query. Repeated rows (equal in both columns) count once.
    """
    ship_package(vectors.sparkSession)
    clean = lambda df: (df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
                        .where(usable(F.col("embedding"))).withColumn("length", F.size("embedding")))
    rows, asked = _few_of_each(clean(vectors), k + 1), clean(queries)
    blocks = max(1, math.ceil(rows.count() / BLOCK_ROWS))
    chunks = max(1, math.ceil(asked.count() / QUERY_ROWS))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = rows.withColumn("block", dealt(blocks)).withColumn("chunk", spread(chunks))
    right = asked.withColumn("chunk", dealt(chunks)).withColumn("block", spread(blocks))
    keys = ("length", "block", "chunk")

    def search(data: pa.Table, wanted: pa.Table) -> pa.Table:
        return _search(data, wanted, k, trees, candidates, seed)

    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, RESULT)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _few_of_each(rows: DataFrame, most: int) -> DataFrame:
    """The ``most`` smallest ids of every distinct vector, each once: more copies can never be among the nearest.

    Counted within 64 salts first, so that a vector with very many copies is not ranked in one task.
    """
    for salt in (F.pmod(F.xxhash64("vec_id"), F.lit(64)), F.lit(0)):
        order = Window.partitionBy("__print", "embedding", "__salt").orderBy("vec_id")
        rows = (rows.withColumn("__print", F.xxhash64("embedding")).withColumn("__salt", salt)
                .withColumn("__nth", F.dense_rank().over(order)).withColumn("__again", F.lag("vec_id").over(order))
                .where((F.col("__nth") <= most) & ~F.col("vec_id").eqNullSafe(F.col("__again"))))
    return rows.drop("__print", "__salt", "__nth", "__again")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return table["vec_id"].to_numpy(), flat.reshape(table.num_rows, -1)


def _search(data: pa.Table, wanted: pa.Table, k: int, trees: int, candidates: int, seed: int) -> pa.Table:
    if not data.num_rows or not wanted.num_rows:
        return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                         "score": pa.array([], pa.float64())})
    ids, x = _matrix(data)
    query_ids, q = _matrix(wanted)
    once = list({(i, row.tobytes()): at for at, (i, row) in enumerate(zip(query_ids, q))}.values())
    query_ids, q = query_ids[once], q[once]
    planes = np.random.default_rng(seed).standard_normal((trees, x.shape[1], BITS))
    weights = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
    order, low, high = [], [], []
    for tree in planes:
        codes, asked = (x @ tree > 0) @ weights, (q @ tree > 0) @ weights
        order.append(np.argsort(codes, kind="stable"))
        codes = codes[order[-1]]
        free = (np.int64(1) << np.arange(BITS + 1, dtype=np.int64)) - 1  # the bits left open after each step up
        low.append(np.searchsorted(codes, asked[:, None] & ~free, "left"))
        high.append(np.searchsorted(codes, asked[:, None] | free, "right"))
    low, high = np.stack(low), np.stack(high)
    enough = (high - low).sum(axis=0) >= min(candidates, trees * len(x))
    level = enough.argmax(axis=1)

    lengths = np.linalg.norm(x, axis=1)
    long = lengths > LONG * np.median(lengths)
    out_query, out_id, out_score = [], [], []
    for i in range(len(q)):
        offered = long.copy()
        for tree in range(trees):
            offered[order[tree][low[tree, i, level[i]]:high[tree, i, level[i]]]] = True
        offered &= ids != query_ids[i]
        near = np.flatnonzero(offered)
        rough = x[near] @ q[i]
        if len(near) > k:
            near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * (1 + np.abs(rough).max())]
        exact = (x[near] * q[i]).sum(axis=1)
        best = np.lexsort((ids[near], -exact))[:k]
        out_query.append(np.full(len(best), query_ids[i]))
        out_id.append(ids[near][best])
        out_score.append(exact[best])
    return pa.table({"query_id": np.concatenate(out_query).astype(np.int64),
                     "vec_id": np.concatenate(out_id).astype(np.int64), "score": np.concatenate(out_score)})
