"""The corpus operators over the tables of a snapshot folder, with production settings.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.llm import (byte_bpe, hard_negatives, language_id, length_buckets, near_copies, pair_tree_bpe,
                            personal_data, quality_rules, token_alignment, token_files, toxicity, vector_forest,
                            warc_derivatives)
from flightbook.llm.tables import read_table
from flightbook.session import fresh_folder

END_ID = 2
TOXIC_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return vector_forest.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token-id files and list what they hold, with a checksum of each document's ids."""
    path = fresh_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"),
                                  END_ID)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")]
            yield pa.record_batch([*batch.columns[:3], pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_token_files(spark, path).mapInArrow(
        checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = language_id.held_out(F.col("doc_id"))
    model = language_id.train(docs.where(~held_out))
    return language_id.detect(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches counted by kind and hashed, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.estimate_potentials(docs))
    kinds = F.transform(F.split("base_spans", ","), lambda s: F.split_part(s, F.lit(":"), F.lit(1)))
    count = lambda kind: F.size(F.filter(kinds, lambda k: k == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from labels that aren't held out."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = language_id.held_out(F.col("doc_id"))
    model = toxicity.train(docs, read_table(spark, sf_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                              (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode(read_table(spark, sf_dir, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"))


def near_copy_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-copy groups by three-word shingles at a similarity of 0.9."""
    return near_copies.near_copy_groups(read_table(spark, sf_dir, "documents"), width=3, percent=90)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training batches of documents of similar length, with their token ids."""
    return length_buckets.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_derivatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metadata and conversion records of every captured page."""
    return warc_derivatives.build_derivatives(read_table(spark, sf_dir, "pages"))


def pair_tree_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ids of every document by the merge tree encoder and the text they decode to, as digests."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    encoded = pair_tree_bpe.encode(read_table(spark, sf_dir, "documents"), tokenizer)
    return pair_tree_bpe.decode(encoded, tokenizer).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def embedding_hard_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh vector counts under the next of the ten labels."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, sf_dir, "embeddings").withColumn("label", moved),
                                              "vec_id % 100 = 0")


def aligned_tokenizers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, with the groups as a digest, and how common their links are."""
    aligned = token_alignment.align(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                    tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return token_alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
