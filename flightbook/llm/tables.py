"""Shared table steps of the corpus operators: reading, saving between steps, connected components."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.session import remove_own_folder, save_table

# Rows handed to a Python worker at once.  Texts have no length limit, so the batch is kept to a few megabytes.
BATCH_ROWS = 1000


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of a snapshot folder; sets the session's Arrow batch size for text work."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


_passing: ContextVar[list | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables() -> Iterator[None]:
    """Remove the tables that ``saved`` writes inside this block at its end; only what no later step reads belongs here."""
    own: list[tuple[SparkSession, str]] = []
    token = _passing.set(own)
    try:
        yield
    finally:
        _passing.reset(token)
        for spark, path in own:
            remove_own_folder(spark, path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table below the shared checkpoint folder and read it back, which cuts its lineage."""
    table, path = save_table(df, purpose)
    if (own := _passing.get()) is not None:
        own.append((df.sparkSession, path))
    return table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an edge table (a, b: long) with the smallest node it can reach: (node, component).

    Alternates two contractions until nothing changes: each node's larger neighbours are hung on its smallest
    neighbour, then its smaller ones are.  Depth shrinks geometrically, edges never outgrow the input, and every
    round is a pair of ordinary shuffles.
    """
    now = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct(), "component-edges")
    state = None
    while True:
        new = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state or new[0] == 0:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b")).distinct()
        state = new
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(small, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(small.select("a", "m")).distinct())
        now = saved(small, "component-edges")
