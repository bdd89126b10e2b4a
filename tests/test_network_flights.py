import pytest
from flightbook.operators import  network


def test_duration_reading_rule(spark):
    from pyspark.sql import functions as F

    from flightbook.functions.durations import duration_seconds
    cases = [(" 4:05", 14700), ("02:15:00.000", 8100), ("06:00:00", 21600), ("9:5", None), ("99:99", None),
             ("TBD", None), (None, None), ("12:30:59", 45059), ("1:00.5", 3600), ("", None), ("1-00", None),
             ("\t03:00 ", 10800), ("100:00", None), ("7:60", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "d string")
    got = [r[0] for r in df.select(duration_seconds(F.col("d"))).collect()]
    assert got == [v for _, v in cases]


def test_backfill_adds_only_missing_rows(spark):
    routes = spark.createDataFrame([(1, 2, "1:00"), (1, 2, "1:15"), (2, 1, None)], "origin_id long, destination_id long, duration string")
    links = spark.createDataFrame([(1, 2, 1), (1, 2, 2)], "origin_id long, destination_id long, airport_id long")
    out = sorted(tuple(r) for r in network.backfill_route_airports(routes, links).collect())
    assert out == [(1, 2, 1, False), (1, 2, 2, False), (2, 1, 2, True)]
