"""Edge cases on small made-up tables: time limits, touching intervals, label order."""

from datetime import datetime, timedelta

from flightbook.operators import bookings as bk
from flightbook.operators import transitions as tr
from flightbook.sources.schemas import SCHEMAS

AS_OF = datetime(2026, 1, 15, 12, 0, 0)


def mk(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def flight(fid, dep, status="active", plane=1, o=1, d=2, eco=100.0, bus=0.0):
    return dict(flight_id=fid, plane_id=plane, origin_id=o, destination_id=d, departure_ts=dep,
                economy_price=eco, business_price=bus, status=status)


def test_customer_cancellation_at_exactly_36_hours(spark):
    # Made-up bookings and requests: each request arrives 36 h, or 36 h minus a second, before departure.
    dep = datetime(2026, 2, 1, 12, 0)
    flights = [flight(1, dep)]
    bookings = [dict(booking_id=b, flight_id=1, client_email=None, guest_email="g@example.test",
                     booked_ts=datetime(2026, 1, 1), status="active", total=123.45, quantity=1) for b in (1, 2)]
    reqs = [dict(request_id=r, received_ts=dep - timedelta(hours=36) + timedelta(seconds=s), event_ts=None,
                 kind="cancel", flight_id=None, booking_id=b, customer_type=None, email="G@example.test ",
                 first_name=None, last_name=None, seat_class=None, quantity=None, seats=None)
            for r, b, s in ((1, 1, 0), (2, 2, 1))]
    res = tr.cancel_bookings(mk(spark, "booking_requests", reqs), mk(spark, "flights", flights),
                             mk(spark, "bookings", bookings), mk(spark, "booked_seats", []))
    got = {r.request_id: (r.accepted, r.reason, r.amount) for r in res.outcomes.collect()}
    assert got[1][0] is True and str(got[1][2]) == "6.17"
    assert got[2] == (False, "too_late", None)


def test_seat_labels_in_row_number_order(spark):
    rows = [dict(plane_id=1, booking_id=5, seat_col=c, seat_row=r, is_occupied=o)
            for r, c, o in ((10, "A", 1), (2, "B", 1), (2, "A", 1), (1, "C", 0))]
    b = [dict(booking_id=5, flight_id=1, client_email="x@example.test", guest_email=None, booked_ts=AS_OF,
              status="active", total=1.0, quantity=3),
         dict(booking_id=6, flight_id=1, client_email="y@example.test", guest_email=None, booked_ts=AS_OF,
              status="active", total=1.0, quantity=1)]
    got = {r.booking_id: (r.seat_count, r.seats) for r in
           bk.booking_seat_lists(mk(spark, "bookings", b), mk(spark, "booked_seats", rows)).collect()}
    assert got == {5: (3, "2A, 2B, 10A"), 6: (0, "")}


def test_business_request_on_small_plane_is_quoted_economy(spark):
    flights = [flight(1, AS_OF + timedelta(days=3), eco=80.5, bus=400.0)]
    seats = [dict(plane_id=1, seat_col="A", seat_row=1, seat_class="Economy")]
    reqs = [dict(request_id=1, received_ts=AS_OF, event_ts=None, kind=" Book", flight_id=1, booking_id=None,
                 customer_type="guest", email="q@example.test", first_name=None, last_name=None,
                 seat_class="Business ", quantity=3, seats=None),
            dict(request_id=2, received_ts=AS_OF, event_ts=None, kind="book", flight_id=1, booking_id=None,
                 customer_type="guest", email="q@example.test", first_name=None, last_name=None,
                 seat_class=None, quantity=0, seats=None)]
    got = {r.request_id: (r.accepted, r.seat_class, r.unit_price, r.total) for r in
           bk.quote_fares(mk(spark, "booking_requests", reqs), mk(spark, "flights", flights),
                          mk(spark, "seats", seats)).collect()}
    assert (got[1][0], got[1][1], str(got[1][2]), str(got[1][3])) == (True, "Economy", "80.50", "241.50")
    assert got[2] == (False, None, None, None)


def test_seat_blocks_from_the_rear(spark):
    seats = [dict(plane_id=1, seat_col=c, seat_row=r, seat_class="Economy") for r in (1, 2, 3) for c in "AB"]
    b = [dict(booking_id=1, flight_id=1, client_email=None, guest_email="g@example.test", booked_ts=AS_OF,
              status="active", total=1.0, quantity=3)]
    args = (mk(spark, "bookings", b), mk(spark, "booked_seats", []), mk(spark, "flights", [flight(1, AS_OF)]),
            mk(spark, "seats", seats))
    front = sorted((r.seat_row, r.seat_col) for r in bk.allocate_seat_blocks(*args).collect())
    rear = sorted((r.seat_row, r.seat_col) for r in bk.allocate_seat_blocks(*args, from_rear=True).collect())
    assert front == [(1, "A"), (1, "B"), (2, "A")]
    assert rear == [(2, "B"), (3, "A"), (3, "B")]
