"""Seats are given out as if requests came one at a time, on made-up requests."""

import random

from flightbook.operators.transitions import NEVER, give_out_seats


def one_at_a_time(asked, releases):
    held, free = {}, {}
    for request, seq, flight, seats, ok in sorted(asked, key=lambda x: x[1]):
        free[request] = not any(a < seq < b for s in seats for a, b in held.get((flight, s), ()))
        if free[request] and ok:
            for s in seats:
                held.setdefault((flight, s), []).append((seq, releases.get(request, NEVER)))
    return free


def test_seats_are_given_out_in_order_of_arrival(spark):
    pick = random.Random(5)
    asked = [(1000 - i, 3 * i, pick.randrange(4), pick.sample(range(9), pick.randint(1, 3)), pick.random() < 0.8)
             for i in range(300)]
    releases = {request: seq + pick.randrange(1, 200) for request, seq, *_ in asked if pick.random() < 0.5}
    rows = spark.createDataFrame(asked, "request_id bigint, seq bigint, flight_id bigint, numbers array<bigint>, seat_ok boolean")
    freed = spark.createDataFrame(list(releases.items()), "request_id bigint, release_seq bigint")
    for given, table in (({}, None), (releases, freed)):
        found = give_out_seats(rows, table)
        assert {r.request_id: r.free for r in found.collect()} == one_at_a_time(asked, given)
    # One pass over whole requests: they aren't taken apart into seats.
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
