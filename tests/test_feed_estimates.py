import math

import pytest

from comparisons import assert_same_rows, data_dir, duck
from flightbook.operators import feed
from flightbook.plans import jobs
from flightbook.sources import requests

CASES = [
    ("ingest_booking_requests", requests.INGEST_BOOKING_REQUESTS_SQL),
    ("late_request_audit", feed.LATE_REQUEST_AUDIT_SQL),
    ("seat_demand", feed.SEAT_DEMAND_SQL),
    ("most_requested_flights", feed.MOST_REQUESTED_FLIGHTS_SQL),
    ("owner_request_activity", feed.OWNER_REQUEST_ACTIVITY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), sql)


OWNER = r"lower(regexp_replace(COALESCE(client_email, guest_email), '^\s+|\s+$', '', 'g'))"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_time_quantiles_within_rank_band(spark, folder):
    root = data_dir(folder)
    got = {(r.origin_id, r.destination_id): r for r in jobs.booking_lead_time_quantiles(spark, root).collect()}
    con = duck(root)
    rows = con.execute("""
        SELECT f.origin_id, f.destination_id,
               list_sort(list(epoch_us(f.departure_ts - b.booked_ts) / 3600000000.0)) AS leads
        FROM bookings b JOIN flights f ON f.flight_id = b.flight_id GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for o, d, leads in rows:
        r = got[(o, d)]
        n = len(leads)
        assert r.bookings == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.5, r.median_lead_h), (0.9, r.p90_lead_h)):
            exact_rank = max(1, math.ceil(q * n - 1e-9))
            lo, hi = max(1, exact_rank - slack), min(n, exact_rank + slack)
            assert leads[lo - 1] - 1e-9 <= v <= leads[hi - 1] + 1e-9, (o, d, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_owner_estimate_within_five_percent(spark, folder):
    root = data_dir(folder)
    got = {r.month: r for r in jobs.distinct_owners_monthly_approx(spark, root).collect()}
    exact = duck(root).execute(f"""
        SELECT CAST(date_trunc('month', booked_ts) AS DATE), COUNT(*), COUNT(DISTINCT {OWNER}) FROM bookings GROUP BY 1
    """).fetchall()
    assert len(exact) == len(got)
    for month, n, owners in exact:
        assert got[month].bookings == n
        assert abs(got[month].owners_estimate - owners) <= 0.05 * owners


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_owners_against_exact_shares(spark, folder):
    root = data_dir(folder)
    got = {r.email: r.share_percent for r in jobs.approx_top_owners(spark, root).collect()}
    exact = dict(duck(root).execute(f"""
        SELECT {OWNER} AS e, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () FROM bookings
        WHERE COALESCE(client_email, guest_email) IS NOT NULL GROUP BY e""").fetchall())
    for email, share in exact.items():
        if share >= 1:
            assert email in got
        if share < 0.5:
            assert email not in got
    for email, share in got.items():
        assert abs(share - exact[email]) <= 0.5
    assert got, "the group-travel account must be found"
