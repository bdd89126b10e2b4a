"""Reading, profiling and writing airline snapshots.

A snapshot is a folder holding one Parquet dataset per table.  Tables are read
with their declared schemas; a missing table or a column of another type
fails the load before any job runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightbook.session import fresh_folder, path_exists, rename_path
from flightbook.sources.schemas import FORM_SCHEMAS, SCHEMAS, TABLES


ALL_SCHEMAS = SCHEMAS | FORM_SCHEMAS


class SnapshotError(ValueError):
    """A snapshot table is missing or does not have its declared types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, check: bool = True, every_file: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    With ``check`` the file schema (footers only, no data scan) is compared
    with the declaration first, so a wrong type fails here instead of deep in
    a job.  ``every_file`` compares all files of the table, not just one.
    """
    declared = ALL_SCHEMAS[name]
    path = table_path(root, name)
    if check:
        if not path_exists(spark, path):
            raise SnapshotError(f"table {name} is missing at {path}")
        try:
            stored = spark.read.option("mergeSchema", str(every_file).lower()).parquet(path).schema
        except (PySparkException, Py4JJavaError) as error:
            raise SnapshotError(f"the files of table {name} can't be read as one: {error}") from error
        found = {f.name: f.dataType for f in stored.fields}
        for f in declared.fields:
            if f.name not in found:
                raise SnapshotError(f"table {name} lacks column {f.name}")
            if found[f.name] != f.dataType:
                raise SnapshotError(
                    f"table {name} column {f.name} is {found[f.name].simpleString()}, "
                    f"declared {f.dataType.simpleString()}")
    return spark.read.schema(declared).parquet(path)


@dataclass
class Snapshot:
    """Lazily read tables of one snapshot folder; each is read once per session."""

    spark: SparkSession
    root: str
    check: bool = True
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name, self.check)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_snapshot(spark: SparkSession, root: str, check: bool = True) -> Snapshot:
    return Snapshot(spark, root, check)


def profile_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per table and column: declared type, row count and null count.

    Each table is read and checked against its declaration, then profiled in a
    single aggregation pass (one scan per table, partial counts merged on the
    executors).  Empty strings and empty lists are values, not nulls.
    """
    parts = []
    for name in TABLES:
        df = read_table(spark, root, name, every_file=True)
        fields = SCHEMAS[name].fields
        counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                        *[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
        stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', n{i}" for i, f in enumerate(fields))
        parts.append(counts.select(
            F.lit(name).alias("table_name"),
            F.expr(f"stack({len(fields)}, {stack}) AS (column_name, data_type, null_count)"),
            F.col("__rows").alias("row_count"),
        ).select("table_name", "column_name", "data_type", "row_count",
                 F.col("null_count").cast("bigint").alias("null_count")))
    return _union_all(parts)


def table_inventory(snapshot: Snapshot) -> DataFrame:
    """Row count of each snapshot table, repeats included (the health check)."""
    parts = [snapshot.table(name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in TABLES]
    return _union_all(parts)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    df.write.mode(mode).partitionBy(*partition_by).parquet(path)


# Independent writes submitted at once; Spark schedules their tasks side by side.
PARALLEL_WRITES = 8


def write_tables(items: list[tuple[DataFrame, str]], mode: str = "errorifexists", partition_by: Sequence[str] = ()) -> None:
    """Write several DataFrames as concurrent Spark jobs (small tables no longer wait for each other)."""
    if len(items) <= 1:
        for df, path in items:
            write_table(df, path, mode, partition_by)
        return
    with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(items))) as pool:
        for f in [pool.submit(write_table, df, path, mode, partition_by) for df, path in items]:
            f.result()


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> str:
    """Write tables as a new snapshot folder and publish it atomically.

    Everything goes to a sibling folder first; the snapshot becomes visible by
    one rename, so a job stopped midway leaves no partial snapshot at
    ``out_root`` and can simply run again.  An existing ``out_root`` is never overwritten.
    """
    if path_exists(spark, out_root):
        raise SnapshotError(f"{out_root} already exists; snapshots are never overwritten")
    staging = f"{out_root.rstrip('/')}.incomplete-{uuid.uuid4().hex}"
    write_tables([(df, table_path(staging, name)) for name, df in tables.items()])
    rename_path(spark, staging, out_root)
    return out_root


def round_trip_report(spark: SparkSession, src: Snapshot, out_root: str | None = None) -> DataFrame:
    """Write every table to a fresh snapshot, read it back and compare.

    Rows are compared as multisets: both sides are grouped by every column
    (floats by their bit pattern, lists in order, nulls equal) with a count,
    and a full outer join on those groups finds any difference.  The
    comparison is a distributed aggregation, never a collect.
    """
    out_root = out_root or fresh_folder(spark, "snapshot")
    written = {name: src.table(name) for name in TABLES}
    write_snapshot(spark, written, out_root)
    parts = []
    for name in TABLES:
        before = written[name]
        after = read_table(spark, out_root, name, check=True)
        parts.append(_multiset_diff(name, before, after))
    return _union_all(parts)


def _comparable(df: DataFrame) -> DataFrame:
    """Floats as their exact hexadecimal text, so -0.0 and 0.0 stay apart."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.format_string("%a", c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _multiset_diff(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Whether two tables hold the same rows with the same multiplicities.

    Both sides are tagged and grouped together by every column (one shuffle):
    a distinct row whose two counts differ is a difference.
    """
    before, after = _comparable(before), _comparable(after)
    keys = before.columns
    tagged = (before.select(*keys, F.lit(1).alias("__b"), F.lit(0).alias("__a"))
              .unionByName(after.select(*keys, F.lit(0).alias("__b"), F.lit(1).alias("__a"))))
    per_row = tagged.groupBy(*keys).agg(F.sum("__b").alias("nb"), F.sum("__a").alias("na"))
    return per_row.agg(F.sum("nb").alias("rows_written"),
                       F.sum(F.when(F.col("nb") != F.col("na"), 1).otherwise(0)).alias("__bad")).select(
        F.lit(name).alias("table_name"),
        F.coalesce(F.col("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        (F.coalesce(F.col("__bad"), F.lit(0)) == 0).alias("round_trip_equal"))


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_INVENTORY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS row_count FROM {t}" for t in TABLES)

LOAD_AIRLINE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"COUNT(*)::BIGINT AS row_count, COUNT(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS null_count FROM {t}"
    for t in TABLES for f in SCHEMAS[t].fields)

WRITE_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS rows_written, true AS round_trip_equal FROM {t}" for t in TABLES)
