import pytest

from comparisons import data_dir
from flightbook.operators import transitions as tr
from flightbook.sources.snapshot import load_snapshot
from serial_feed import simulate

TABLES = ["flights", "seats", "bookings", "booked_seats", "registered_clients", "booking_requests"]


def _rows(t):
    return {name: [r.asDict() for r in t.table(name).collect()] for name in TABLES}


def _compare(result, expected):
    got = {r.request_id: r for r in result.outcomes.collect()}
    assert set(got) == set(expected)
    bad = []
    for rid, e in expected.items():
        g = got[rid]
        if (g.accepted, g.reason, g.booking_id) != (e["accepted"], e["reason"], e["booking_id"]) or \
                (e["amount"] is not None and g.amount != e["amount"]):
            bad.append((rid, (g.accepted, g.reason, g.booking_id, g.amount), e))
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_equals_serial_application(spark, folder):
    t = load_snapshot(spark, data_dir(folder))
    res = tr.apply_feed(t.booking_requests, t.flights, t.seats, t.bookings, t.booked_seats, t.registered_clients)
    expected, bookings, _ = simulate(_rows(t))
    _compare(res, expected)
    after = {r.booking_id: r for r in res.bookings.collect()}
    assert set(after) == set(bookings)
    for bid, b in bookings.items():
        assert after[bid].status == b["status"], bid


def _req(rid, ts, kind, **kw):
    base = {"request_id": rid, "received_ts": ts, "event_ts": ts, "kind": kind, "flight_id": None, "booking_id": None,
            "customer_type": None, "email": None, "first_name": None, "last_name": None, "seat_class": None,
            "quantity": None, "seats": None}
    base.update(kw)
    return base


def _small_snapshot(spark, requests):
    """A made-up snapshot: one bookable flight on a small plane with seats 1A-2D, one existing booking."""
    from datetime import datetime

    from flightbook.sources.schemas import SCHEMAS
    dep = datetime(2026, 2, 1, 10, 0)
    flights = [{"flight_id": 1, "plane_id": 7, "origin_id": 1, "destination_id": 2, "departure_ts": dep,
                "economy_price": 100.0, "business_price": 0.0, "status": "active"}]
    seats = [{"plane_id": 7, "seat_col": c, "seat_row": r, "seat_class": "Economy"} for r in (1, 2) for c in "ABCD"]
    bookings = [{"booking_id": 50, "flight_id": 1, "client_email": None, "guest_email": "old@example.test",
                 "booked_ts": datetime(2026, 1, 1), "status": "active", "total": 100.0, "quantity": 1}]
    booked = [{"plane_id": 7, "booking_id": 50, "seat_col": "D", "seat_row": 2, "is_occupied": 1}]
    clients = [{"passport_id": "P1", "email": "reg@example.test", "first_name": "A", "last_name": "B",
                "birth_date": None, "registered_ts": None}]
    mk = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return {"flights": mk("flights", flights), "seats": mk("seats", seats), "bookings": mk("bookings", bookings),
            "booked_seats": mk("booked_seats", booked), "registered_clients": mk("registered_clients", clients),
            "booking_requests": mk("booking_requests", requests)}


def test_chain_of_overlapping_requests_and_rebooking_after_cancel(spark):
    from datetime import datetime, timedelta
    t0 = datetime(2026, 1, 16, 9, 0)
    at = lambda m: t0 + timedelta(minutes=m)
    g = dict(customer_type="guest", flight_id=1, seat_class="Economy")
    # Made-up requests: A{1A,1B}, B{1B,1C}, C{1C,1D} must accept A and C; the old booking is
    # cancelled and its seat 2D bought again; a booking made in the feed is cancelled and rebooked.
    reqs = [
        _req(1, at(1), "book", email="a@example.test", quantity=2, seats=["1A", "1b"], **g),
        _req(2, at(2), "book", email="b@example.test", quantity=2, seats=["1B", "1C"], **g),
        _req(3, at(3), "book", email="c@example.test", quantity=2, seats=[" 1C", "1D"], **g),
        _req(4, at(4), "book", email="d@example.test", quantity=1, seats=["2D"], **g),
        _req(5, at(5), "cancel", booking_id=50, email=" OLD@example.test"),
        _req(5, at(5), "cancel", booking_id=50, email=" OLD@example.test"),
        _req(6, at(6), "book", email="e@example.test", quantity=1, seats=["2D"], **g),
        _req(7, at(7), "cancel", booking_id=51, email="a@example.test"),
        _req(8, at(8), "book", email="f@example.test", quantity=2, seats=["1A", "1B"], **g),
        _req(9, at(9), "cancel", booking_id=50, email="old@example.test"),
        _req(10, at(10), "book", email="reg@example.test", customer_type="registered_client", flight_id=1,
             quantity=1, seats=["2A"], seat_class="Business"),
        _req(11, at(11), "book", email="x@example.test", customer_type="Guest", flight_id=1, quantity=1, seats=["2B"]),
        _req(12, at(12), "BOOK ", email="y@example.test", quantity=1, seats=["9Z"], **g),
        _req(13, at(13), "refund", email="y@example.test"),
    ]
    t = _small_snapshot(spark, reqs)
    res = tr.apply_feed(t["booking_requests"], t["flights"], t["seats"], t["bookings"], t["booked_seats"],
                        t["registered_clients"])
    got = {r.request_id: (r.accepted, r.reason, r.booking_id) for r in res.outcomes.collect()}
    assert got == {
        1: (True, None, 51), 2: (False, "taken", None), 3: (True, None, 52), 4: (False, "taken", None),
        5: (True, None, 50), 6: (True, None, 53), 7: (True, None, 51), 8: (True, None, 54),
        9: (False, "not_active", None), 10: (True, None, 55), 11: (False, "customer", None),
        12: (False, "seat", None), 13: (False, "kind", None)}
    expected, _, _ = simulate({k: [r.asDict() for r in v.collect()] for k, v in t.items()})
    _compare(res, expected)
    held = (res.booked_seats.where("is_occupied = 1").groupBy("seat_row", "seat_col").count()
            .where("count > 1").count())
    assert held == 0


def test_validate_matches_feed_without_competition(spark):
    t = load_snapshot(spark, data_dir("sf0.001"))
    v = {r.request_id: r for r in tr.validate_seat_selections(t.booking_requests, t.flights, t.seats, t.bookings,
                                                              t.booked_seats).collect()}
    rows = _rows(t)
    for r in rows["booking_requests"]:
        r["customer_type"], r["email"] = "guest", "someone@example.test"
    # Apply each request alone to the snapshot: the serial run of a one-request feed.
    single = {}
    for r in rows["booking_requests"]:
        if (r["kind"] or "").strip().lower() != "book" or r["request_id"] in single:
            continue
        out, _, _ = simulate({**rows, "booking_requests": [r]}, kinds=("book",))
        single[r["request_id"]] = out[r["request_id"]]
    assert set(single) == set(v)
    for rid, e in single.items():
        assert (v[rid].valid, v[rid].reason) == (e["accepted"], e["reason"]), rid
        if e["accepted"]:
            assert v[rid].total == e["amount"]
