"""Byte-level BPE over a whole corpus, each distinct word encoded once for many documents.

1. Texts are gathered into chunks and cut into words with the white space before them.  A chunk keeps its sequence of
   word numbers; its distinct words are dealt to buckets by their hash.
2. A bucket meets the same word from every chunk, encodes it once and sends the ids back to each chunk.
3. A chunk puts the ids in the order of its word numbers.

Only distinct words and packed numbers are shuffled.  A word stands at most once per chunk in its bucket, so frequent
words make no hot keys.  Decoding looks every id up in the table of token bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.llm.word_hashes import running_total, span_hashes, text_steps
from flightbook.llm.word_tokens import take_runs

# How texts are cut before merging; no merge crosses a cut.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 8 << 20
# Words of a chunk put in order at once.
STEP_WORDS = 300_000
# Encoded words remembered by a task before it starts afresh.
MEMORY_WORDS = 1_000_000

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_PACKED = pa.schema([("chunk", pa.int64()), ("bucket", pa.int32()), ("size", pa.int32()), ("places", pa.binary()),
                     ("lengths", pa.binary()), ("data", pa.binary())])
_PACKED_SQL = "chunk bigint, bucket int, size int, places binary, lengths binary, data binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _encoder(path: str):
    import tiktoken

    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={})


@lru_cache(maxsize=1)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes end to end, and each id's start and length."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    length = np.array([len(t) for t in tokens], np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def _wide_spaces(data: np.ndarray) -> np.ndarray:
    """Places of white space beyond ASCII."""
    after = np.append(data[1:], np.zeros(min(1, len(data)), np.uint8))
    third = np.append(after[1:], np.zeros(min(1, len(data)), np.uint8))
    general = (after == 0x80) & (((third >= 0x80) & (third <= 0x8A)) | np.isin(third, [0xA8, 0xA9, 0xAF]))
    return np.flatnonzero(((data == 0xC2) & ((after == 0x85) | (after == 0xA0)))
                          | ((data == 0xE1) & (after == 0x9A) & (third == 0x80))
                          | ((data == 0xE2) & (general | ((after == 0x81) & (third == 0x9F))))
                          | ((data == 0xE3) & (after == 0x80) & (third == 0x80)))


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First byte of every word.  The pattern always cuts there, whatever surrounds the word.

    A word takes the last white-space character before it; longer white space is a word of its own.  A text with white
    space beyond ASCII stays whole, since runs of both kinds match as one.
    """
    space = _SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.ones(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = ~space[:-1], ~space[1:]
    cut = space & (before | (after & ~edge[1:]))
    for row in np.unique(np.searchsorted(offsets, _wide_spaces(data), "right") - 1).tolist():
        cut[offsets[row]:offsets[row + 1]] = False
    return np.flatnonzero(cut | edge[:-1])


def squeeze(numbers: np.ndarray) -> bytes:
    """Compress small numbers, like bytes next to each other."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that were compressed."""
    raw = pa.decompress(data, decompressed_size=4 * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _chunks(buckets: int, layout: bool):
    """Packed rows of every chunk: its layout (documents, their numbers of words, all word numbers), or one row per
    bucket with its distinct words.  Frequent words get small numbers."""
    def flush(chunk: int, ids: list, counts: list, hashes: list, words: list) -> pa.RecordBatch:
        first = np.cumsum([0, *map(len, hashes)])
        distinct, example, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        often = np.argsort(-np.bincount(number, minlength=len(distinct)), kind="stable")
        distinct, example = distinct[often], example[often]
        if layout:
            rank = np.empty(len(often), np.int64)
            rank[often] = np.arange(len(often))
            return pa.RecordBatch.from_pylist([{
                "chunk": chunk, "bucket": -1, "size": len(number), "places": np.concatenate(ids).astype("<i8").tobytes(),
                "lengths": np.concatenate(counts).astype("<i8").tobytes(), "data": squeeze(rank[number])}], _PACKED)
        step = np.searchsorted(first, example, "right") - 1
        raw = [words[s][0][words[s][1][k]:words[s][2][k]] for s, k in
               zip(step.tolist(), (example - first[step]).tolist(), strict=True)]
        bucket = (distinct % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        at = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
        rows = []
        for b in range(buckets):
            mine = order[at[b]:at[b + 1]]
            if len(mine):
                picked = [raw[k] for k in mine.tolist()]
                rows.append((chunk, b, len(mine), squeeze(np.diff(mine, prepend=0)),
                             squeeze(np.array([len(w) for w in picked])),
                             pa.compress(b"".join(picked), codec="zstd", asbytes=True)))
        return pa.RecordBatch.from_pylist([dict(zip(_PACKED.names, row, strict=True)) for row in rows], _PACKED)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, parts = TaskContext.get().partitionId() << 32, 0, ([], [], [], [])
        for batch in batches:
            for i, j, data, offsets in text_steps(batch.column("text")):
                starts = _cuts(data, offsets) if len(data) else np.zeros(0, np.int64)
                ends = np.append(starts[1:], len(data))[:len(starts)]
                for part, value in zip(parts, (
                        batch.column("id").slice(i, j - i).to_numpy(), np.diff(np.searchsorted(starts, offsets)),
                        span_hashes(running_total(data, fold=False), starts, ends),
                        None if layout else (data.tobytes(), starts.astype(np.int32), ends.astype(np.int32))),
                        strict=True):
                    part.append(value)
                held += len(data)
                if held >= CHUNK_BYTES:
                    yield flush(chunk, *parts)
                    chunk, held, parts = chunk + 1, 0, ([], [], [], [])
        if parts[0]:
            yield flush(chunk, *parts)
    return rows


def _encode_words(path: str):
    """Replace a bucket row's words by their ids, each distinct word encoded once."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, known = _encoder(path), {}
        for batch in batches:
            for r in range(batch.num_rows):
                row = {c: batch.column(c)[r].as_py() for c in _PACKED.names}
                ends = np.cumsum(unsqueeze(row["lengths"], row["size"]), dtype=np.int64).tolist()
                data = pa.decompress(row["data"], decompressed_size=ends[-1], codec="zstd", asbytes=True)
                found = []
                for a, b in zip([0, *ends[:-1]], ends, strict=True):
                    word = data[a:b]
                    ids = known.get(word)
                    if ids is None:
                        if len(known) >= MEMORY_WORDS:
                            known.clear()
                        ids = known[word] = np.array(encoder.encode_ordinary(word.decode()), "<u4").tobytes()
                    found.append(ids)
                row["lengths"] = squeeze(np.array([len(x) // 4 for x in found]))
                row["data"] = squeeze(np.frombuffer(b"".join(found), "<u4"))
                yield pa.RecordBatch.from_pylist([row], schema=_PACKED)
    return rows


def _assemble(layout: pa.Table, words: pa.Table) -> pa.Table:
    """One chunk's documents with their ids in order."""
    layout, words = layout.to_pylist()[0], words.to_pylist()
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    places = join(np.cumsum(unsqueeze(r["places"], r["size"]), dtype=np.int64) for r in words)
    sizes = [unsqueeze(r["lengths"], r["size"]).astype(np.int64) for r in words]
    ids = np.concatenate([np.zeros(0, "<u4"), *(
        unsqueeze(r["data"], int(n.sum())) for r, n in zip(words, sizes, strict=True))])
    lengths = join(sizes)
    start, length = np.zeros((2, len(places)), np.int32)
    start[places], length[places] = np.cumsum(lengths) - lengths, lengths
    counts = np.frombuffer(layout["lengths"], "<i8")
    number = unsqueeze(layout["data"], layout["size"])
    ends = np.concatenate([[0], np.cumsum(length[number], dtype=np.int32)])
    first = ends[np.concatenate([[0], np.cumsum(counts)])]
    steps = [number[k:k + STEP_WORDS] for k in range(0, len(number), STEP_WORDS)]
    ordered = np.concatenate([np.zeros(0, "<u4"), *(take_runs(ids, start[step], length[step]) for step in steps)])
    return pa.table({"doc_id": np.frombuffer(layout["places"], "<i8"), "ids": pa.ListArray.from_arrays(
        pa.array(first, pa.int32()), pa.array(ordered.view("<i4")))})


def encode(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ids (array<int>) of every whole text, without special tokens.

    A null or empty text has no ids, repeated rows give repeated results, and rows with a null id are left out.
    ``docs`` is read twice and must give the same partitions both times, as a stored table does.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    # Both readings cut the same partitions into the same chunks.
    words = texts.mapInArrow(_chunks(buckets, False), _PACKED_SQL).repartition(buckets, "bucket")
    encoded = words.mapInArrow(_encode_words(ranks_file), _PACKED_SQL)
    layout = texts.mapInArrow(_chunks(buckets, True), _PACKED_SQL)
    return layout.groupBy("chunk").cogroup(encoded.groupBy("chunk")).applyInArrow(
        _assemble, "doc_id bigint, ids array<int>")


def decode(encoded: DataFrame, ranks_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """doc_id, ids and data (binary): the bytes of every row's ids; null ids count as none."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, start, length = _token_bytes(ranks_file)
        for batch in batches:
            lists = batch.column("ids")
            ids = lists.flatten().to_numpy()
            sizes = np.concatenate([[0], np.cumsum(length[ids])])
            first = np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy())])
            raw = take_runs(table, start[ids], length[ids]).tobytes()
            ends = sizes[first].tolist()
            yield pa.record_batch([*batch.columns, pa.array(
                [raw[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], names=["doc_id", "ids", "data"])
    return encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids")).mapInArrow(
        rows, "doc_id bigint, ids array<int>, data binary")
