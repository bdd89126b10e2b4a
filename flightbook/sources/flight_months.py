"""The flights table published by departure month.

Each month's rows lie in a folder of their own, and a numbered list of months names the folder that holds each.  A new
version writes only the changed months, to new folders, and then adds the next list by one rename.  Readers take the
newest list, so a stopped write changes nothing and a month is never seen half written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.session import path_exists, rename_path
from flightbook.sources.schemas import SCHEMAS
from flightbook.sources.snapshot import SnapshotError


def departure_month() -> Column:
    return F.date_format("departure_ts", "yyyy-MM")


def _list_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/months/version={version:08d}"


def newest_version(spark: SparkSession, root: str) -> int:
    """Number of the newest list of months, 0 if none is published."""
    version = 0
    while path_exists(spark, _list_path(root, version + 1)):
        version += 1
    return version


def month_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of every published month; as many as the calendar has."""
    version = newest_version(spark, root)
    rows = spark.read.parquet(_list_path(root, version)).collect() if version else []
    return {r.month: r.folder for r in rows}


def read_flight_months(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """The published flights, or those of some months (YYYY-MM), whose files alone are read."""
    folders = month_folders(spark, root)
    paths = [f"{root.rstrip('/')}/{folder}" for month, folder in folders.items() if months is None or month in months]
    return spark.read.schema(SCHEMAS["flights"]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS["flights"])


def publish_flight_months(flights: DataFrame, root: str) -> list[str]:
    """Publish these flights' months below ``root`` in place of the rows they had; other months stay as they are.

    Returns the published months.  A list that another writer adds meanwhile makes this one fail, and nothing changes.
    """
    spark = flights.sparkSession
    version, folders = newest_version(spark, root), month_folders(spark, root)
    data = f"data/{uuid.uuid4().hex}"
    # A month is spread over several files, however many flights it holds.
    (flights.select(*SCHEMAS["flights"].names, departure_month().alias("month"))
     .repartitionByRange("month", "flight_id").write.partitionBy("month").parquet(f"{root.rstrip('/')}/{data}"))
    new = [r.month for r in spark.read.parquet(f"{root.rstrip('/')}/{data}").select(
        F.col("month").cast("string")).distinct().collect()] if flights.limit(1).count() else []
    folders |= {month: f"{data}/month={month}" for month in new}
    staging = f"{root.rstrip('/')}/months/incomplete-{uuid.uuid4().hex}"
    spark.createDataFrame(sorted(folders.items()), "month string, folder string").coalesce(1).write.parquet(staging)
    if path_exists(spark, _list_path(root, version + 1)):
        raise SnapshotError(f"the months below {root} were published by another job meanwhile")
    rename_path(spark, staging, _list_path(root, version + 1))
    return sorted(new)


def replace_changed_months(spark: SparkSession, root: str, flights: DataFrame) -> DataFrame:
    """Publish the months in which a flight's status differs from the published one.

    ``flights`` is the whole table as it should be.  Returns per month: month, flights, changed, replaced.
    """
    published = read_flight_months(spark, root).select("flight_id", F.col("status").alias("published_status"))
    joined = flights.join(published, "flight_id", "left")
    changed = ~F.col("status").eqNullSafe(F.col("published_status"))
    # One row per month of the calendar.
    months = joined.groupBy(departure_month().alias("month")).agg(
        F.count("*").alias("flights"), F.count_if(changed).alias("changed")).collect()
    stale = [r.month for r in months if r.changed]
    if stale:
        publish_flight_months(flights.where(departure_month().isin(stale)), root)
    return spark.createDataFrame([(r.month, r.flights, r.changed, r.changed > 0) for r in months],
                                 "month string, flights bigint, changed bigint, replaced boolean")


PUBLISH_FLIGHT_MONTHS_SQL = """
SELECT strftime(departure_ts, '%Y-%m') AS month, COUNT(*)::BIGINT AS flights,
  COUNT(*) FILTER (WHERE status IN ('active', 'full') AND departure_ts <= TIMESTAMP '2026-01-15 12:00:00')::BIGINT AS changed,
  COUNT(*) FILTER (WHERE status IN ('active', 'full') AND departure_ts <= TIMESTAMP '2026-01-15 12:00:00') > 0 AS replaced
FROM flights GROUP BY 1
"""
