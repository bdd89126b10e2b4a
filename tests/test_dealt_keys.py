"""Keys that hardly repeat are dealt out before they are grouped, on made-up rows."""

from pyspark.sql import functions as F

from flightbook.operators import bookings
from flightbook.operators.audits import repeated_keys
from flightbook.operators.bookings import distinct_requests, held_by
from flightbook.operators.feed import requested_seats, seat_demand


def _grouped_once(df):
    # The last exchange in the printed plan is the first to run: no aggregation comes before it.
    return "Aggregate" not in df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


def test_repeated_keys(spark):
    keys = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (2, "a")], "k int, v string")
    found = repeated_keys(keys, ("k", "v"))
    assert [tuple(r) for r in found.collect()] == [(1, "a", 2)]
    assert _grouped_once(found)


def test_distinct_requests(spark):
    found = distinct_requests(spark.createDataFrame([(1, "book"), (1, "book"), (2, "cancel")], "request_id bigint, kind string"))
    assert found.count() == 2
    assert _grouped_once(found)


def test_parts_follow_the_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(bookings, "ROWS_PER_TASK", 10)
    found = distinct_requests(spark.range(200).select(F.col("id").alias("request_id"), F.lit("book").alias("kind")))
    assert found.rdd.getNumPartitions() == 20


def test_seats_named_twice_count_once_without_another_grouping(spark):
    named = ["1A", " 01a", "2B", "x", None, "99999999999A"]
    rows = [(1, 7, " book", named), (1, 7, " book", named),
            (2, 7, "BOOK", ["1A"]), (3, 7, "cancel", ["1A"]), (4, None, "book", ["1A"]), (5, 7, "book", None)]
    requests = spark.createDataFrame(rows, "request_id bigint, flight_id bigint, kind string, seats array<string>")
    assert sorted(tuple(r)[2:] for r in requested_seats(requests).where("request_id = 1").collect()) == [(1, "A"), (2, "B")]
    found = seat_demand(requests)
    assert {tuple(r) for r in found.collect()} == {(7, 1, "A", 2), (7, 2, "B", 1), (None, 1, "A", 1)}
    # Copies of requests are found in one grouping, demand is counted in another, each at most in two steps.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate") == 2


def test_seat_rows_are_dealt_out_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(bookings, "ROWS_PER_TASK", 10)
    seats = spark.range(200).select(F.col("id").alias("booking_id"), F.lit(1).alias("plane_id"), F.lit(1).alias("seat_row"),
                                    F.lit("A").alias("seat_col"), F.lit(1).alias("is_occupied"))
    found = held_by(seats, spark.range(200).withColumnRenamed("id", "booking_id"))
    assert found.count() == 200
    assert found.rdd.getNumPartitions() == 20
