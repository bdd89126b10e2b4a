from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flightbook.functions.ordering import sequence_numbers
from flightbook.operators.transitions import merge_booking_outcomes
from flightbook.sources.schemas import SCHEMAS, TABLES
from flightbook.sources.snapshot import SnapshotError, profile_snapshot, write_snapshot


def test_sequence_numbers_at_many_partitions_with_one_leading_value(spark):
    df = spark.range(5000).select(F.lit(7).alias("same"), (F.lit(4999) - F.col("id")).alias("k"))
    rows = sequence_numbers(df, ["same", "k"], ranges=1000).collect()
    assert sorted((r.seq, r.k) for r in rows) == [(i + 1, i) for i in range(5000)]


def test_merging_the_same_outcomes_again_changes_nothing(spark):
    schema = "booking_id long, flight_id long, status string, total double"
    bookings = spark.createDataFrame([(1, 10, "active", 100.0), (2, 10, "active", 50.0)], schema)
    result = SimpleNamespace(
        cancelled=spark.createDataFrame([(2, 2.5)], "booking_id long, new_total double"),
        new_bookings=spark.createDataFrame([(3, 11, "active", 70.0)], schema))
    once = merge_booking_outcomes(bookings, result).drop("change")
    twice = merge_booking_outcomes(once, result).drop("change")
    rows = sorted((r.booking_id, r.status, float(r.total)) for r in once.collect())
    assert rows == [(1, "active", 100.0), (2, "customercancellation", 2.5), (3, "active", 70.0)]
    assert sorted((r.booking_id, r.status, float(r.total)) for r in twice.collect()) == rows


def test_a_type_changed_after_a_good_load_fails_the_next_load(spark, tmp_path):
    for name in TABLES:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert profile_snapshot(spark, str(tmp_path)).count() > 0
    # One more file, written with another type for the id.
    wrong = spark.range(1).select(F.col("id").cast("string").alias("airport_id"))
    wrong.write.mode("append").parquet(f"{tmp_path}/airports.parquet")
    with pytest.raises(SnapshotError):
        profile_snapshot(spark, str(tmp_path))


def test_a_stopped_write_can_run_again(spark, tmp_path):
    out = f"{tmp_path}/snapshot"
    spark.range(3).write.parquet(f"{out}.incomplete/airports.parquet")
    write_snapshot(spark, {"airports": spark.range(5)}, out)
    assert spark.read.parquet(f"{out}/airports.parquet").count() == 5
