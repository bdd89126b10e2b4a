from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from comparisons import assert_same_rows, data_dir, duck
from flightbook.plans import feed_jobs
from flightbook.sources.snapshot import load_snapshot
from flightbook.streaming import booking_stream, request_counts


def test_request_counts_match_sql(spark):
    root = data_dir("sf0.001")
    assert_same_rows(request_counts.stream_request_counts(spark, root), duck(root), request_counts.STREAM_REQUEST_COUNTS_SQL)


def _split_snapshot(spark, src, dst, parts):
    """Copy the tables to ``dst`` with booking_requests as a folder that receives files one part at a time."""
    t = load_snapshot(spark, src)
    for name in ("flights", "seats", "bookings", "booked_seats", "registered_clients"):
        t.table(name).write.parquet(f"{dst}/{name}.parquet")
    req = t.booking_requests
    bounds = req.approxQuantile("request_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf")] + bounds + [float("inf")]
    pieces = [req.where((F.col("request_id") > lo) & (F.col("request_id") <= hi)) for lo, hi in zip(edges, edges[1:])]
    # Retransmissions: copies of a few early requests arrive again with the last part.
    pieces[-1] = pieces[-1].unionByName(pieces[0].limit(20))
    return pieces


@pytest.mark.parametrize("folder", ["odd"])
def test_stream_restarts_without_loss_or_double_count(spark, tmp_path, folder):
    dst = str(tmp_path / "snap")
    pieces = _split_snapshot(spark, data_dir(folder), dst, 3)
    req_dir = f"{dst}/booking_requests.parquet"
    work_counts, work_feed = str(tmp_path / "counts"), str(tmp_path / "feed")
    for i, piece in enumerate(pieces):
        piece.write.mode("append").parquet(req_dir)
        counts = request_counts.run_request_counts(spark, dst, f"{work_counts}/out", f"{work_counts}/ckpt")
        outcomes = booking_stream.run_booking_stream(spark, dst, work_feed, max_files_per_trigger=1,
                                                     source_lateness=timedelta(hours=1))
    assert_same_rows(counts, duck(data_dir(folder)), request_counts.STREAM_REQUEST_COUNTS_SQL)
    batch = feed_jobs.process_booking_feed(spark, data_dir(folder))
    assert outcomes.count() == outcomes.select("request_id").distinct().count()
    assert outcomes.exceptAll(batch).count() == 0 and batch.exceptAll(outcomes).count() == 0


def test_changed_rows_are_those_added_or_cancelled(spark):
    # Made-up state: booking 1 is cancelled, 2 stays and has no total, 3 is new.
    before = spark.createDataFrame([(1, "active", 9.0), (2, "active", None)], "booking_id bigint, status string, total double")
    after = spark.createDataFrame([(1, "customercancellation", 0.45), (2, "active", None), (3, "active", 5.0)], before.schema)
    seats = spark.createDataFrame([(1, 1, 1), (1, 2, 0), (2, 3, 1)], "booking_id bigint, seat_row int, is_occupied int")
    seats_after = spark.createDataFrame([(1, 1, 0), (1, 2, 0), (2, 3, 1), (3, 4, 1)], seats.schema)
    bookings, booked = booking_stream.changed_rows(before, seats, after, seats_after, spark.createDataFrame([(1,)], "booking_id bigint"))
    assert sorted(r.booking_id for r in bookings.collect()) == [1, 3]
    assert sorted(tuple(r) for r in booked.collect()) == [(1, 1, 0), (3, 4, 1)]
