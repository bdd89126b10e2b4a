"""Hard negatives: rows of other labels that score almost as high with an anchor as one of its own label does.

Scores are integer inner products.  Most rows are ruled out without computing them:

* A code is the signs of a randomly rotated vector.  Stored with it is its alignment, the inner product of vector and
  code direction.  Further codes, each under its own rotation, cover what the codes before leave over.
* An anchor's inner product with a code direction follows from popcounts, as the rotated anchor is cut into bit planes.
* The sum of these products, weighted by the alignments, estimates the score.  What planes and codes leave over can add
  at most the product of its length and the other vector's (Cauchy-Schwarz), so every score has a certain interval.

Only rows whose interval reaches into the wanted range are scored.  Vectors are dealt into blocks by their id's hash and
anchors into chunks; a task holds one of each, whatever the size of the table or of a label.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightbook.llm.tables import saved

CODES = 5
PLANES = 8
# Anchors compared with a block at once.
STEP_ANCHORS = 32


@lru_cache(maxsize=2)
def _rotations(dims: int) -> np.ndarray:
    rng = np.random.default_rng(20250301)
    return np.stack([np.linalg.qr(rng.standard_normal((dims, dims)))[0] for _ in range(CODES)])


def _words(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    packed = np.packbits(bits, axis=-1)
    pad = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, pad)).view(np.uint64)


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes (n, CODES, words), their alignments (n, CODES) and the length of what they leave over (n)."""
    rest, codes, aligned = vectors.astype(np.float64), [], []
    for rotation in _rotations(vectors.shape[1]):
        turned = rest @ rotation
        direction = np.where(turned >= 0, 1, -1) / math.sqrt(vectors.shape[1])
        aligned.append((turned * direction).sum(axis=1))
        codes.append(_words(turned >= 0))
        rest = (turned - aligned[-1][:, None] * direction) @ rotation.T
    return np.stack(codes, axis=1), np.stack(aligned, axis=1), np.linalg.norm(rest, axis=1)


def score_intervals(codes: np.ndarray, aligned: np.ndarray, rest: np.ndarray,
                    anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible inner product of every anchor with every encoded vector (anchors, vectors)."""
    dims = anchors.shape[1]
    anchors = anchors.astype(np.float64)
    length = np.linalg.norm(anchors, axis=1)[:, None]
    middle = np.zeros((len(anchors), len(codes)))
    # The last part covers the rounding of floating-point sums.
    spread = length * rest + 1e-9 * length * (rest + np.abs(aligned).sum(axis=1))
    for k, rotation in enumerate(_rotations(dims)):
        turned = anchors @ rotation
        low = turned.min(axis=1, keepdims=True)
        step = np.maximum((turned.max(axis=1, keepdims=True) - low) / (2**PLANES - 1), 1e-300)
        level = np.rint((turned - low) / step).astype(np.uint8)
        lost = np.linalg.norm(turned - (low + step * level), axis=1)[:, None]
        total = np.zeros(middle.shape, np.int64)
        for plane in range(PLANES):
            shared = _words(level >> plane & 1)[:, None, :] & codes[:, k]
            total += np.bitwise_count(shared).sum(axis=-1, dtype=np.int64) << plane
        positive = np.bitwise_count(codes[:, k]).sum(axis=-1, dtype=np.int64)
        product = 2 * (low * positive + step * total) - (low * dims + step * level.sum(axis=1, dtype=np.int64)[:, None])
        middle += aligned[:, k] * product / math.sqrt(dims)
        spread += aligned[:, k] * lost
    return middle - spread, middle + spread


def _matrix(column: pa.ChunkedArray | pa.Array, dtype: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().astype(dtype, copy=False).reshape(len(column), -1)


def _codes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lists = lambda x: pa.array(list(x.reshape(len(x), -1)))
    for batch in batches:
        for dims in pc.unique(batch.column("dims")):
            part = batch.filter(pc.equal(batch.column("dims"), dims))
            codes, aligned, rest = encode_vectors(_matrix(part.column("vector"), np.int64))
            yield pa.RecordBatch.from_arrays([*part.columns, lists(codes.view(np.int64)), lists(aligned), pa.array(rest)],
                                             names=[*part.schema.names, "codes", "aligned", "rest"])


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def _kth_highest(values: np.ndarray, k: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64()),
                    ("id", pa.int64()), ("score", pa.int64())])


def _search(k: int, percent: tuple[int, int] | None):
    """The ``k`` best rows of a block for every anchor: of its own label, or, given ``percent``, of others and within
    that range of each positive's score."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if rows.num_rows and anchors.num_rows:
            ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["vector"], np.int64)
            aligned, rest = _matrix(rows["aligned"], np.float64), rows["rest"].to_numpy()
            codes = _matrix(rows["codes"], np.int64).view(np.uint64).reshape(len(ids), CODES, -1)
            asked, asked_labels = _matrix(anchors["vector"], np.int64), anchors["label"].to_numpy()
            positives = anchors["positives"].to_pylist() if percent else None
        for a, anchor in enumerate(anchors["id"].to_pylist() if rows.num_rows else []):
            if a % STEP_ANCHORS == 0:
                lows, highs = score_intervals(codes, aligned, rest, asked[a:a + STEP_ANCHORS])
            low, high = lows[a % STEP_ANCHORS], highs[a % STEP_ANCHORS]
            if percent is None:
                able = np.flatnonzero((labels == asked_labels[a]) & (ids != anchor))
                ranges = [(None, None, able, able[high[able] >= _kth_highest(low[able], k)])]
            else:
                other, ranges = labels != asked_labels[a], []
                for p in positives[a]:
                    least, most = (p["score"] * x / 100 for x in percent)
                    # Rows surely in range: the k-th highest of them is a bound for all.
                    bound = _kth_highest(low[other & (low >= least) & (high <= most)], k)
                    able = np.flatnonzero(other & (low <= most) & (high >= max(least, bound)))
                    ranges.append((p["id"], p["score"], None, able))
            for positive_id, positive_score, _, able in ranges:
                scores = (vectors[able] * asked[a]).sum(axis=1)
                if percent:
                    inside = ((percent[0] * positive_score <= 100 * scores) & (100 * scores <= percent[1] * positive_score))
                    able, scores = able[inside], scores[inside]
                best = _first(scores, ids[able], k)
                out += [(anchor, positive_id, positive_score, i, s) for i, s in zip(
                    ids[able[best]].tolist(), scores[best].tolist(), strict=True)]
        return pa.table([pa.array(c, pa.int64()) for c in zip(*out, strict=True)] if out else [[]] * 5, schema=_FOUND)
    return search


def mine_hard_negatives(rows: DataFrame, is_anchor: str, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", scale: int = 256, n_positives: int = 5, n_negatives: int = 5,
                        percent: tuple[int, int] = (80, 100), block_rows: int = 8192,
                        chunk_anchors: int = 2048) -> DataFrame:
    """Hard negatives of the rows for which the SQL condition ``is_anchor`` holds.

    Components count as floor(``scale`` * component), and a score is the inner product of two rows.  An anchor's positives
    are the ``n_positives`` other rows of its label with the highest scores; for each, the ``n_negatives`` highest rows of
    other labels are returned whose scores lie within ``percent`` of the positive's: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score.  Ties go to the smaller id.

    Rows take no part if their id, label or vector is null, the vector is empty, or a component is null or not finite.  An
    id given twice counts once, with its smallest label and vector, and vectors of different lengths never meet.  An anchor
    without positives or negatives gives no rows, as does an empty table.  Scores must fit 64 bits.
    """
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    clean = (rows.withColumn("__anchor", F.coalesce(F.expr(is_anchor), F.lit(False)))
             .select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("bigint").alias("label"),
                     F.col(vector_col).cast("array<double>").alias("vector"), F.col("__anchor").alias("anchor"))
             .where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite)
             .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
             .select("id", "row.label", F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector"), "row.anchor")
             .withColumn("dims", F.size("vector")))
    coded = saved(clean.mapInArrow(_codes_of, "id bigint, label bigint, vector array<bigint>, anchor boolean, dims int, "
                                              "codes array<bigint>, aligned array<double>, rest double"), "vector-codes")
    n_rows, n_anchors = coded.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, chunks = max(1, math.ceil(n_rows / block_rows)), max(1, math.ceil(n_anchors / chunk_anchors))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "block", "chunk"]
    held = coded.drop("anchor").withColumn("block", deal(blocks)).withColumn("chunk", every(chunks)).groupBy(*keys)

    def best(asked: DataFrame, k: int, search, by: list[str]) -> DataFrame:
        asked = asked.withColumn("chunk", deal(chunks)).withColumn("block", every(blocks))
        found = held.cogroup(asked.groupBy(*keys)).applyInArrow(
            search, "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    anchors = coded.where("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector", "dims")))
    positives = (best(anchors, n_positives, _search(n_positives, None), ["anchor_id"])
                 .groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")))
    negatives = best(anchors.join(positives, "id"), n_negatives, _search(n_negatives, percent), ["anchor_id", "positive_id"])
    return negatives.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                            F.col("score").alias("negative_score"))
