"""Property: the distributed first-come resolver equals applying requests one at a time."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flightbook.operators.transitions import NEVER, resolve_first_come

SEATS = [(f, r, c) for f in (1, 2) for r in (1, 2, 3) for c in "AB"]


def serial(requests, releases):
    holds = {}
    out = {}
    for rid, seq, seats in sorted(requests, key=lambda x: x[1]):
        blocked = any(a < seq < b for s in seats for a, b in holds.get(s, ()))
        out[rid] = not blocked
        if not blocked:
            for s in seats:
                holds.setdefault(s, []).append((seq, releases.get(rid, NEVER)))
    return out


request = st.tuples(st.integers(0, 1), st.sets(st.sampled_from(range(6)), min_size=1, max_size=3))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(reqs=st.lists(request, min_size=1, max_size=14), release_mask=st.lists(st.integers(0, 30), min_size=14,
                                                                              max_size=14))
def test_resolver_equals_serial_replay(spark, reqs, release_mask):
    requests = []
    for i, (flight, seat_ids) in enumerate(reqs):
        seats = [SEATS[flight * 6 + k] for k in sorted(seat_ids)]
        requests.append((100 + i, 10 * (i + 1), seats))
    # Some requests are freed again later (as if their booking were cancelled); the release comes after them.
    releases = {rid: seq + 1 + release_mask[i] for i, (rid, seq, _) in enumerate(requests) if release_mask[i] % 3 == 0}
    claims = spark.createDataFrame([(rid, seq, f, r, c) for rid, seq, seats in requests for f, r, c in seats],
                                   "request_id bigint, seq bigint, flight_id bigint, seat_row int, seat_col string")
    rel = spark.createDataFrame(list(releases.items()), "request_id bigint, release_seq bigint")
    got = {r.request_id: r.accepted for r in
           resolve_first_come(claims, ["flight_id", "seat_row", "seat_col"], rel).collect()}
    assert got == serial(requests, releases)
