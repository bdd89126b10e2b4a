"""A one-request-at-a-time simulation of the booking feed, used to check the distributed job.

It keeps the snapshot in Python dicts and applies every request in arrival
order, exactly as the rules read, with no attempt at efficiency.
"""

import re
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

LABEL = re.compile(r"^([0-9]+)([A-Z])$")


def strip(s):
    return None if s is None else re.sub(r"^\s+|\s+$", "", s)


def norm(s):
    s = strip(s)
    return None if s is None else s.lower()


def cents(x):
    return Decimal(str(round(x, 2))).quantize(Decimal("0.01"))


def fee(amount):
    return (amount * Decimal("0.05")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def simulate(tables, kinds=("book", "cancel")):
    flights = {f["flight_id"]: f for f in tables["flights"]}
    bookings = {b["booking_id"]: dict(b) for b in tables["bookings"]}
    seat_rows = [dict(s) for s in tables["booked_seats"]]
    seats = {(s["plane_id"], s["seat_row"], s["seat_col"], s["seat_class"]) for s in tables["seats"]}
    large = {s["plane_id"] for s in tables["seats"] if s["seat_class"] is not None and s["seat_class"].lower() == "business"}
    clients = {c["email"] for c in tables["registered_clients"]}
    reqs = {}
    for r in tables["booking_requests"]:
        reqs.setdefault(r["request_id"], r)
    order = sorted(reqs.values(), key=lambda r: (r["received_ts"], r["request_id"]))
    next_id = max(bookings) if bookings else 0
    # Holders: (flight, row, col) -> set of active booking ids holding an occupied row on the flight's plane.
    held = {}
    rows_by_booking = {}
    for s in seat_rows:
        rows_by_booking.setdefault(s["booking_id"], []).append(s)

    def holds(bid):
        b = bookings.get(bid)
        if b is None or b["status"] != "active":
            return []
        f = flights.get(b["flight_id"])
        if f is None:
            return []
        return [(b["flight_id"], s["seat_row"], s["seat_col"]) for s in rows_by_booking.get(bid, [])
                if s["is_occupied"] == 1 and s["plane_id"] == f["plane_id"]]

    for bid in bookings:
        for k in holds(bid):
            held.setdefault(k, set()).add(bid)
    out = {}
    for r in order:
        kind = norm(r["kind"])
        if kind not in kinds and kind in ("book", "cancel"):
            continue
        if kind == "book":
            out[r["request_id"]] = book(r, flights, large, clients, seats, held)
            res = out[r["request_id"]]
            if res["accepted"]:
                next_id += 1
                f = flights[r["flight_id"]]
                bid = next_id
                email = strip(r["email"])
                bookings[bid] = {"booking_id": bid, "flight_id": r["flight_id"], "status": "active",
                                 "client_email": email if r["customer_type"] == "registered_client" else None,
                                 "guest_email": email if r["customer_type"] == "guest" else None,
                                 "total": res["amount"], "quantity": r["quantity"]}
                rows_by_booking[bid] = [{"plane_id": f["plane_id"], "booking_id": bid, "seat_row": row,
                                         "seat_col": col, "is_occupied": 1} for row, col in res["_seats"]]
                for k in holds(bid):
                    held.setdefault(k, set()).add(bid)
                res["booking_id"] = bid
        elif kind == "cancel":
            bid = r["booking_id"]
            b = bookings.get(bid) if bid is not None else None
            if b is None:
                out[r["request_id"]] = rej("not_found")
                continue
            owner = norm(b["client_email"] if b["client_email"] is not None else b["guest_email"])
            if owner is None or owner != norm(r["email"]):
                out[r["request_id"]] = rej("not_owner")
                continue
            if b["status"] != "active":
                out[r["request_id"]] = rej("not_active")
                continue
            f = flights.get(b["flight_id"])
            if f is None or f["departure_ts"] < r["received_ts"] + timedelta(hours=36):
                out[r["request_id"]] = rej("too_late")
                continue
            for k in holds(bid):
                held[k].discard(bid)
            total = b["total"] if isinstance(b["total"], Decimal) else cents(b["total"])
            b["status"] = "customercancellation"
            b["total"] = fee(total)
            for s in rows_by_booking.get(bid, []):
                s["is_occupied"] = 0
            out[r["request_id"]] = {"accepted": True, "reason": None, "booking_id": bid, "amount": b["total"]}
        else:
            out[r["request_id"]] = rej("kind")
    return out, bookings, rows_by_booking


def rej(reason):
    return {"accepted": False, "reason": reason, "booking_id": None, "amount": None}


def book(r, flights, large, clients, seats, held):
    email = strip(r["email"])
    if not email or r["customer_type"] not in ("guest", "registered_client"):
        return rej("customer")
    if r["customer_type"] == "registered_client" and email not in clients:
        return rej("client")
    f = flights.get(r["flight_id"])
    if f is None or norm(f["status"]) != "active":
        return rej("flight")
    q = r["quantity"]
    if q is None or q < 1:
        return rej("quantity")
    labels = [strip(x).upper() if x is not None else None for x in (r["seats"] or [])]
    if len(labels) != q:
        return rej("count")
    if len(set(labels)) < len(labels):
        return rej("duplicate")
    if any(x is None or not LABEL.match(x) for x in labels):
        return rej("label")
    parsed = [(int(LABEL.match(x).group(1)), LABEL.match(x).group(2)) for x in labels]
    if any(held.get((r["flight_id"], row, col)) for row, col in parsed):
        return rej("taken")
    cls = strip(r["seat_class"])
    cls = "Business" if cls == "Business" and f["plane_id"] in large else "Economy"
    if any((f["plane_id"], row, col, cls) not in seats for row, col in parsed):
        return rej("seat")
    price = cents(f["business_price"] if cls == "Business" else f["economy_price"])
    return {"accepted": True, "reason": None, "booking_id": None, "amount": price * q, "_seats": parsed}
