"""Flights published by month: only changed months are written, and a stopped write changes nothing."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from flightbook.plans.jobs import SNAPSHOT_AS_OF
from flightbook.sources import flight_months
from flightbook.sources.schemas import SCHEMAS


def test_one_month_is_read_alone_and_a_stopped_write_is_not_seen(spark, tmp_path):
    out = str(tmp_path / "flights")
    rows = [(i, 1, 1, 2, datetime(2026, 1 + i % 3, 5), 1.0, 0.0, "active") for i in range(30)]
    flights = spark.createDataFrame(rows, SCHEMAS["flights"])
    assert flight_months.read_flight_months(spark, out).count() == 0
    assert flight_months.publish_flight_months(flights, out) == ["2026-01", "2026-02", "2026-03"]
    january = flight_months.read_flight_months(spark, out, ["2026-01"])
    assert january.count() == 10 and all("month=2026-01" in f for f in january.inputFiles())
    # A stop in the middle of a write: the month's new rows never get complete.
    fails = F.when(F.col("flight_id") == 27, F.raise_error(F.lit("stopped"))).otherwise("done")
    with pytest.raises(Exception, match="stopped"):
        flight_months.publish_flight_months(flights.where("month(departure_ts) = 1").withColumn("status", fails), out)
    assert flight_months.read_flight_months(spark, out).where("status = 'active'").count() == 30
    assert len(list(Path(out, "months").glob("version=*"))) == 1
    assert flight_months.publish_flight_months(flights.limit(0), out) == []
    assert flight_months.read_flight_months(spark, out).count() == 30
