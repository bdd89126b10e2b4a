import pytest

from comparisons import data_dir
from flightbook.sources import requests, snapshot
from flightbook.sources.snapshot import SnapshotError, load_snapshot, read_table


def test_missing_table_fails_the_load(spark, tmp_path):
    with pytest.raises(SnapshotError):
        read_table(spark, str(tmp_path), "flights")


def test_wrong_type_fails_the_load(spark, tmp_path):
    df = spark.createDataFrame([("x", 1)], "airport_id string, n int")
    df.write.parquet(str(tmp_path / "airports.parquet"))
    with pytest.raises(SnapshotError):
        read_table(spark, str(tmp_path), "airports")


def test_round_trip_detects_a_change(spark, tmp_path):
    from pyspark.sql import functions as F

    from flightbook.sources.snapshot import _multiset_diff
    t = load_snapshot(spark, data_dir("odd"))
    before = t.flights
    changed = before.withColumn("economy_price", F.when(F.col("flight_id") == 1000, -0.0)
                                .otherwise(F.col("economy_price")))
    assert _multiset_diff("flights", before, before).first().round_trip_equal
    assert not _multiset_diff("flights", before, changed).first().round_trip_equal
    dropped_copy = before.union(before.limit(1))
    assert not _multiset_diff("flights", dropped_copy, before).first().round_trip_equal


def test_snapshot_is_never_overwritten(spark, tmp_path):
    t = load_snapshot(spark, data_dir("sf0.001"))
    out = str(tmp_path / "snap")
    snapshot.write_snapshot(spark, {"airports": t.airports}, out)
    with pytest.raises(SnapshotError):
        snapshot.write_snapshot(spark, {"airports": t.airports}, out)
    assert spark.read.parquet(out + "/airports.parquet").count() == t.airports.count()


def test_ingestion_can_run_again(spark, tmp_path):
    out = str(tmp_path / "requests")
    first, again = (requests.ingest_booking_requests(spark, data_dir("odd"), out) for _ in range(2))
    assert first.count() == again.count() == first.select("request_id").distinct().count()
    assert first.where("quarantined = (reason is null)").count() == 0
