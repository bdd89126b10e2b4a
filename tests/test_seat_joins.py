"""Joins of seat rows, whose files are much smaller than their rows."""

from flightbook.operators.bookings import held_by


def test_seat_rows_are_not_sent_to_every_task(spark):
    seats = spark.createDataFrame(
        [(1, 7, 2, "A", 1), (2, 7, 3, "A", 0)], "booking_id bigint, plane_id bigint, seat_row int, seat_col string, is_occupied int")
    held = held_by(seats, spark.createDataFrame([(1, 9), (2, 9)], "booking_id bigint, flight_id bigint"))
    assert "Broadcast" not in held._jdf.queryExecution().executedPlan().toString()
    assert [(r.booking_id, r.flight_id, r.seat_row) for r in held.collect()] == [(1, 9, 2)]
