"""Approximate nearest neighbours by a forest of sorted hash strings.

Every tree gives each vector a 32-bit string: the sides of 32 random planes.  A tree is the sorted array of these
strings.  A query descends to its longest prefix match in every tree, then all trees ascend together, one bit at a
time, and each step widens the matching ranges.  It stops when the ranges hold ``probes`` entries, and every vector
in them is compared exactly.  The last step's ranges are taken whole, so ties are never cut.

Vectors are dealt into blocks of bounded size, each with its own forest; queries are dealt into bounded chunks and
meet every block.  A task holds one block and one chunk, whatever the table's size or the number of equal vectors.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 32


@lru_cache(maxsize=4)
def _planes(dims: int, trees: int) -> np.ndarray:
    """Random planes, orthogonal in runs of ``dims``: they cut more evenly than independent ones."""
    rng = np.random.default_rng(20240611)
    runs = [np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(-(-trees * BITS // dims))]
    return np.concatenate(runs, axis=1)[:, :trees * BITS]


def _strings(vectors: np.ndarray, trees: int) -> np.ndarray:
    sides = vectors @ _planes(vectors.shape[1], trees) > 0
    return np.packbits(sides, axis=1).view(">u4").astype(np.uint32)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows as doubles, scaled by powers of two (which changes no cosine) so that squares stay finite."""
    values = column.combine_chunks()
    out = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)
    return np.ldexp(out, -np.frexp(np.abs(out).max(axis=1))[1][:, None])


def _ranges(strings: np.ndarray, queries: np.ndarray, probes: int) -> tuple[list, np.ndarray, np.ndarray]:
    """Per tree the sorted order, and per tree and query the range of entries reached when the ascent stops."""
    trees = strings.shape[1]
    order = [np.argsort(strings[:, t], kind="stable") for t in range(trees)]
    arrays = [strings[order[t], t] for t in range(trees)]
    low, high = np.zeros((2, trees, len(queries)), np.int64)
    going = np.arange(len(queries))
    for depth in range(BITS, -1, -1):
        free = np.uint32((1 << (BITS - depth)) - 1)
        for t in range(trees):
            first = queries[going, t] & ~free
            low[t, going] = np.searchsorted(arrays[t], first, "left")
            high[t, going] = np.searchsorted(arrays[t], first | free, "right")
        going = going[(high[:, going] - low[:, going]).sum(axis=0) < probes]
        if not len(going):
            break
    return order, low, high


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search(k: int, trees: int, probes_share: float):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        if not rows.num_rows or not queries.num_rows:
            return _FOUND.empty_table()
        ids, vectors = rows["id"].to_numpy(), _matrix(rows["vector"])
        query_ids, asked = queries["id"].to_numpy(), _matrix(queries["vector"])
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        order, low, high = _ranges(_strings(vectors, trees), _strings(asked, trees),
                                   max(20 * k * trees, math.ceil(probes_share * trees * len(ids))))
        out = []
        for q in range(len(query_ids)):
            reached = np.zeros(len(ids), bool)
            for t in range(trees):
                reached[order[t][low[t, q]:high[t, q]]] = True
            near = np.flatnonzero(reached & (ids != query_ids[q]))
            # Summed row by row, so equal vectors get equal scores wherever they stand.
            score = (vectors[near] * asked[q]).sum(axis=1) / (norms[near] * np.sqrt((asked[q] * asked[q]).sum()))
            if len(near) > k:
                best = score >= np.partition(score, -k)[-k]
                near, score = near[best], score[best]
            top = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(top), query_ids[q]), ids[near[top]], score[top]))
        return pa.table([np.concatenate(x) for x in zip(*out, strict=True)], schema=_FOUND)
    return search


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components and with a component that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 5, trees: int = 48, probes_share: float = 0.01, block_rows: int = 8192,
                    chunk_rows: int = 8192) -> DataFrame:
    """The ``k`` nearest vectors found for each query by cosine: query_id, rank, vec_id, score.

    A query's own id is never a candidate.  Vectors that aren't ``usable`` take no part, an id given twice counts
    once (with its smaller vector), vectors of different lengths never meet, ties go to the smaller id, and a query
    with fewer than ``k`` candidates gets all it found.  An empty table gives no rows.  ``probes_share`` is the share
    of each tree that the ascent reaches at least; recall rises with it.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>")
                         .alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
        return rows.groupBy("id").agg(F.min("vector").alias("vector")).withColumn("dims", F.size("vector"))

    rows, asked = clean(vectors), clean(queries)
    blocks = max(1, math.ceil(rows.count() / block_rows))
    chunks = max(1, math.ceil(asked.count() / chunk_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "chunk", every(chunks))
    asked = asked.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")).withColumn(
        "block", every(blocks))
    keys = ["dims", "block", "chunk"]
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        _search(k, trees, probes_share), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
