"""How the feed prepares its requests, on made-up rows."""

from datetime import datetime

from flightbook.operators.transitions import Kept, prepare_requests, seat_choice_checks, validate_seat_selections
from flightbook.session import path_exists
from flightbook.sources.schemas import SCHEMAS


def _requests(spark, rows):
    names = SCHEMAS["booking_requests"].names
    return spark.createDataFrame([tuple({"request_id": i, "received_ts": ts, "kind": " Book "}.get(c) for c in names)
                                  for i, ts in rows], SCHEMAS["booking_requests"])


def test_requests_are_put_in_order_without_what_no_step_needs(spark):
    early, late = datetime(2026, 1, 1), datetime(2026, 1, 2)
    kept = Kept()
    # Request 2 comes twice as it is, request 3 at two times.
    ready = prepare_requests(_requests(spark, [(5, early), (2, late), (2, late), (1, late), (3, early), (3, late)]), kept)
    rows = sorted(ready.collect(), key=lambda r: r.seq)
    assert [r.request_id for r in rows if r.request_id != 3] == [5, 1, 2]
    assert sum(r.request_id == 3 for r in rows) == 1
    assert {r.kind_n for r in rows} == {"book"}
    assert not {"first_name", "last_name", "event_ts"} & set(ready.columns)
    folders = [path for _, path in kept]
    assert folders and all(path_exists(spark, path) for path in folders)
    kept.release()
    assert not any(path_exists(spark, path) for path in folders)


def test_seat_choices_are_judged_on_one_row_a_request(spark):
    frame = lambda name, rows: spark.createDataFrame(
        [tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])
    flights = frame("flights", [{"flight_id": 1, "plane_id": 1, "status": " Active", "economy_price": 10.0, "business_price": 30.0}])
    seats = frame("seats", [{"plane_id": 1, "seat_row": n, "seat_col": "A", "seat_class": c}
                            for n, c in ((1, "Business"), (2, "Economy"), (3, "Economy"))])
    bookings = frame("bookings", [{"booking_id": b, "flight_id": 1, "status": "active"} for b in (7, 8)])
    booked = frame("booked_seats", [{"booking_id": b, "plane_id": 1, "seat_row": n, "seat_col": "A", "is_occupied": 1}
                                    for b, n in ((7, 2), (8, 3))])
    # Booking 7 is cancelled at number 5: its seat is free for later requests only.
    releases = spark.createDataFrame([(7, 5)], "booking_id bigint, release_seq bigint")
    asked = [(1, 4, ["02a"]), (2, 6, ["02a"]), (3, 6, ["3A"]), (4, 6, ["1A"]), (5, 6, ["99999999999A"])]
    books = spark.createDataFrame([(i, seq, 1, "Economy", 1, labels) for i, seq, labels in asked],
                                  "request_id bigint, seq bigint, flight_id bigint, seat_class string, quantity int, seats array<string>")
    found = seat_choice_checks(books, flights, seats, bookings, booked, releases)
    assert {r.request_id: (r.taken, r.seat_ok) for r in found.collect()} == {
        1: (True, True), 2: (False, True), 3: (True, True), 4: (False, False), 5: (False, False)}
    # Requests aren't taken apart into seats, so nothing has to be grouped by request again.
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_validation_deals_requests_out_and_keeps_them_whole(spark):
    empty = {n: spark.createDataFrame([], SCHEMAS[n]) for n in ("flights", "seats", "bookings", "booked_seats")}
    found = validate_seat_selections(_requests(spark, [(1, datetime(2026, 1, 1)), (1, datetime(2026, 1, 1))]), **empty)
    assert [tuple(r) for r in found.collect()] == [(1, False, "flight", None)]
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
