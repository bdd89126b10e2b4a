"""From raw documents to training batches, in five stages.

Each stage takes (spark, docs, sf_dir) and works on every document that its predecessor kept.  All but the last return
the columns of ``documents``.  ``run`` writes each stage's result as Parquet and hands the reread table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.llm import language_id, length_buckets, near_copies, personal_data, quality_rules
from flightbook.llm.jobs import tokenizer_file
from flightbook.llm.tables import BATCH_ROWS, passing_tables, read_table, saved
from flightbook.session import save_table

# Documents whose language is less likely than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


# Number of a row within a stage.  Stages decide by it, as a doc_id may be missing or shared by several rows.
ROW = "__row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number per row, saved so that it stays the same whenever they are read."""
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _marks(numbers: DataFrame) -> DataFrame:
    """A bitmap of the row numbers: one bit a document, in saved pieces (__piece, __bits)."""
    n = F.col(ROW) + 1  # the bitmap functions count from one
    return save_table(numbers.groupBy(F.bitmap_bucket_number(n).alias("__piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(n)).alias("__bits")), "kept-documents")[0]


def _kept(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """The numbered documents that are marked, without their number.  The small bitmap meets the texts, which stay in place."""
    bit = F.bitmap_bit_position(F.col(ROW) + 1)
    byte = F.conv(F.hex(F.substring("__bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__piece", F.bitmap_bucket_number(F.col(ROW) + 1)).join(marks, "__piece")
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*(c for c in rows.columns if c != ROW)))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents without a recognisable language; the others carry the one found.

    Where no document names its language, none can be learned: all that contain letters are kept as they are.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # Documents may have columns of their own under the names of the result.
    aside = {"lang_pred": "__lang_pred", "score": "__score"}
    found = language_id.detect(docs.withColumnsRenamed(aside), model)
    kept = found.where((F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE))
    return (kept.withColumn("lang", F.col("lang_pred")).drop(*aside)
            .withColumnsRenamed({held: own for own, held in aside.items()}).select(*docs.columns))


def check_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that fail the quality rules."""
    rows = _numbered(docs)
    with passing_tables():
        marks = _marks(quality_rules.judge(rows, id_col=ROW).where("kept").select(F.col("doc_id").alias(ROW)))
    return _kept(rows, marks)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, or any if none has an id."""
    rows = _numbered(docs)
    with passing_tables():
        groups = near_copies.near_copy_groups(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
        first = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first"))
        marks = _marks(first.select(f"first.{ROW}"))
    return _kept(rows, marks)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    redacted = personal_data.redact(docs, personal_data.estimate_potentials(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training batches of similar length."""
    return length_buckets.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", check_quality),
    ("near_copies", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the snapshot's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
