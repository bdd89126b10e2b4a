"""Consecutive sequence numbers without a single-partition window.

A global ``row_number()`` moves every row into one task.  Instead the rows are range-partitioned on the whole ordering
key, so that even rows sharing one leading value are split, sorted, and saved to the shared checkpoint folder with their
partition and their place in it.  Each partition's offset -- the running total of the sizes before it, one row per
partition -- is added when they are read, so they are moved only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightbook.session import fresh_folder


def sequence_numbers(df: DataFrame, order: list[str], out: str = "seq", ranges: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, 3, ... following the columns in ``order``, which together are unique per row."""
    spark = df.sparkSession
    n = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    path = fresh_folder(spark, "numbered")
    # The id holds the partition in its upper bits and the row's place within it in the lower 33.
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("__id", F.monotonically_increasing_id())
     .write.option("compression", "zstd").parquet(path))
    placed = (spark.read.parquet(path).withColumn("__range", F.shiftright("__id", 33))
              .withColumn("__local", F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = placed.groupBy("__range").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select("__range", (F.sum("__n").over(Window.orderBy("__range")) - F.col("__n")).alias("__off"))
    # At most one offset per shuffle partition, so the broadcast side is small whatever the table's size.
    return (placed.join(F.broadcast(offsets), "__range")
            .withColumn(out, (F.col("__off") + F.col("__local") + 1).cast("bigint"))
            .drop("__id", "__range", "__local", "__off"))
