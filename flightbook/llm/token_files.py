"""Token-id files: a corpus as Simple-8b words in ascending document order.

A file set is a folder of Parquet files whose rows are blocks of consecutive documents:

* ``part``, ``block`` -- the block's place: blocks are ordered by the two;
* ``doc_ids`` -- its documents;  ``lengths`` -- their numbers of ids;
* ``offsets`` -- each document's first word, so that any document can be decoded alone;
* ``words`` -- the Simple-8b words, little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightbook.llm.simple8b import pack, unpack
from flightbook.llm.word_tokens import word_tokenizer

BLOCK_SCHEMA = ("part int, block int, doc_ids array<bigint>, lengths array<bigint>, offsets array<bigint>, "
                "words binary")


def _runs(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values, pa.int64()))


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every text and write the ids, each document closed by ``end_id``, in ascending document order.

    A null text counts as empty and keeps its end id; rows of one id follow each other in the order of their texts.
    An empty table writes a folder without blocks.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for i, j, ids, first in word_tokenizer(tokenizer_file).encode(batch.column("text")):
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(j - i + 1)
                words, offsets = pack(ids, first)
                whole = np.array([0, j - i])
                yield pa.record_batch([
                    pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                    _runs(batch.column("id").slice(i, j - i).to_numpy(zero_copy_only=False), whole),
                    _runs(np.diff(first), whole), _runs(offsets[:-1], whole),
                    pa.array([words.astype("<u8").tobytes()], pa.binary())],
                    names=["part", "block", "doc_ids", "lengths", "offsets", "words"])
                block += 1

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    (rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, decoded: doc_id, start (ids of all documents before it), n_tokens, ids (binary, <u4)."""
    files = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = files.select("part", "block", F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
                         .alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = F.sum("n").over(Window.partitionBy("part").orderBy("block")) - F.col("n")
    starts = sizes.withColumn("inside", inside).join(parts, "part").select(
        "part", "block", (F.col("before") + F.col("inside")).alias("start"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                block = {c: batch.column(c)[k] for c in batch.schema.names}
                ids = unpack(np.frombuffer(block["words"].as_py(), "<u8")).astype("<u4")
                lengths = np.array(block["lengths"].as_py(), np.int64)
                first = np.concatenate([[0], np.cumsum(lengths)])
                raw = ids.tobytes()
                yield pa.record_batch([
                    block["doc_ids"].values, block["start"].as_py() + first[:-1], lengths,
                    pa.array([raw[4 * a:4 * b] for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)],
                             pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    # One small row per block of megabytes: broadcast, it spares the words a shuffle.
    return files.join(F.broadcast(starts), ["part", "block"]).select("start", "doc_ids", "lengths", "words").mapInArrow(
        rows, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
