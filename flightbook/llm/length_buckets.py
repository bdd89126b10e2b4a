"""Packing by optimal length buckets.

The global histogram of sequence lengths decides the buckets: dynamic programming chooses the boundaries that minimise
the padding of all sequences to their bucket's boundary.  Inside a bucket, sequences are numbered in order of length
and cut into batches that fill a token budget.  Sequences longer than the largest boundary are first cut into pieces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.ordering import sequence_numbers
from flightbook.llm.byte_bpe import squeeze, unsqueeze
from flightbook.llm.tables import saved
from flightbook.llm.word_tokens import word_tokenizer

MAX_LENGTH = 4096
# Boundaries are multiples of this many tokens, which also bounds the histogram.
STEP = 16
BUCKETS = 12
BATCH_TOKENS = 65536


def bucket_boundaries(histogram: dict[int, tuple[int, int]], buckets: int = BUCKETS, step: int = STEP) -> list[int]:
    """Boundaries with the least padding for a histogram {boundary: (sequences, their tokens)}, at most ``buckets``."""
    ends = np.array(sorted(histogram), np.int64)
    n, tokens = (np.concatenate([[0], np.cumsum([histogram[e][k] for e in ends.tolist()])]) for k in (0, 1))
    if not len(ends):
        return []
    # least[j]: padding of the first j levels; padding of levels i..j-1 under the boundary ends[j-1].
    least, cuts = np.where(np.arange(len(ends) + 1) == 0, 0.0, np.inf), []
    for _ in range(min(buckets, len(ends))):
        cost = least[None, :-1] + ends[:, None] * (n[1:, None] - n[None, :-1]) - (tokens[1:, None] - tokens[None, :-1])
        cost[np.triu_indices(len(ends), 1)] = np.inf
        cuts.append(cost.argmin(axis=1))
        least = np.concatenate([[np.inf], cost.min(axis=1)])
    out, j = [], len(ends)
    for cut in reversed(cuts):
        out.append(int(ends[j - 1]))
        j = int(cut[j - 1])
    return out[::-1]


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 max_length: int = MAX_LENGTH) -> DataFrame:
    """Token ids of every text (null: none), cut into pieces of at most ``max_length``.

    row (one number per document row), doc_id, piece (from 0), n_tokens (of the whole text), size (of the piece) and its
    compressed ids.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, _, ids, first in word_tokenizer(tokenizer_file).encode(batch.column("text")):
                n = np.diff(first)
                pieces = np.maximum(-(-n // max_length), 1)
                doc = np.repeat(np.arange(len(n)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.append(first[doc] + piece * max_length, first[-1])
                ends = zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)
                yield pa.record_batch(
                    [*(batch.column(c).take(pa.array(i + doc)) for c in ("row", "doc_id")), piece.astype(np.int32), n[doc],
                     np.diff(starts).astype(np.int32), pa.array([squeeze(ids[a:b]) for a, b in ends], pa.binary())],
                    names=["row", "doc_id", "piece", "n_tokens", "size", "squeezed"])
    return docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("doc_id"),
                       F.col(text_col).alias("text")).mapInArrow(
        rows, "row bigint, doc_id bigint, piece int, n_tokens bigint, size int, squeezed binary")


def _with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The compressed ids of each row as a list."""
    for batch in batches:
        sizes = batch.column("size").to_numpy()
        ids = [unsqueeze(data, size) for data, size in zip(batch.column("squeezed").to_pylist(), sizes.tolist(), strict=True)]
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*ids, []]).astype(np.int32)))],
            names=[*batch.schema.names[:-2], "ids"])


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS,
                   step: int = STEP) -> DataFrame:
    """Training batches with their tokens: the columns of ``pack_by_length`` and ids, the piece's token ids.

    Only lengths are sorted and numbered; the ids join the finished places and stay compressed until then.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, id_col, text_col, max_length), "token-pieces")
    placed = pack_by_length(pieces.where("piece = 0").select("row", "doc_id", "n_tokens"), max_length, buckets,
                            batch_tokens, step, ["row"])
    joined = placed.join(pieces.select("row", "piece", "size", "squeezed"), ["row", "piece"])
    columns = "doc_id bigint, piece int, start bigint, length bigint, bucket bigint, batch bigint"
    return joined.select(*(c.split()[0] for c in columns.split(", ")), "size", "squeezed").mapInArrow(
        _with_ids, f"{columns}, ids array<int>")


def pack_by_length(lengths: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS, step: int = STEP, more: Sequence[str] = ()) -> DataFrame:
    """Batches of sequences of similar length, from (doc_id, n_tokens), one row per piece of a document.

    doc_id, piece (from 0), start (its first token), length, bucket (the length it is padded to), batch (from 0 in its
    bucket).  A batch holds batch_tokens // bucket pieces, the last of a bucket what is left, and at least one.  An
    empty document is one piece of length 0; null lengths count as 0; repeated rows are packed as often as given.
    Columns named in ``more`` are kept and tell rows of one doc_id apart.
    """
    size = F.coalesce("n_tokens", F.lit(0)).cast("bigint")
    pieces = F.greatest(F.ceil(size / max_length), F.lit(1)).cast("int")
    rows = lengths.select("doc_id", *more, size.alias("n"), F.explode(F.sequence(F.lit(0), pieces - 1)).alias("piece"))
    rows = rows.select("doc_id", *more, "piece", (F.col("piece") * F.lit(max_length).cast("bigint")).alias("start"),
                       F.least(F.col("n") - F.col("piece") * max_length, F.lit(max_length)).alias("length"))
    rows = saved(rows.withColumn("level", F.greatest(F.ceil(F.col("length") / step), F.lit(1)) * step), "pieces")
    # At most max_length / step rows.
    histogram = {r["level"]: (r["n"], r["t"]) for r in
                 rows.groupBy("level").agg(F.count("*").alias("n"), F.sum("length").alias("t")).collect()}
    bounds = bucket_boundaries(histogram, buckets, step) or [max_length]
    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("level")), 1).cast("bigint")
    placed = sequence_numbers(rows.withColumn("bucket", bucket), ["bucket", "length", "doc_id", "piece", *more], "place")
    # One row per bucket.
    first = placed.groupBy("bucket").agg(F.min("place").alias("first"))
    held = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    return placed.join(F.broadcast(first), "bucket").select(
        "doc_id", *more, "piece", "start", "length", "bucket",
        F.floor((F.col("place") - F.col("first")) / held).alias("batch"))
