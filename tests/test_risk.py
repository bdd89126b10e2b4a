from datetime import datetime, timedelta

from pyspark.sql import functions as F

from comparisons import data_dir
from flightbook.operators import risk
from flightbook.plans import jobs
from flightbook.sources.schemas import SCHEMAS
from flightbook.sources.snapshot import load_snapshot


def test_learns_a_planted_signal(spark):
    """Made-up bookings: late bookers (under two days ahead) cancel, early ones almost never."""
    dep0 = datetime(2025, 9, 1, 10, 0)
    flights = [dict(flight_id=i, plane_id=1, origin_id=1, destination_id=2, departure_ts=dep0 + timedelta(days=i),
                    economy_price=100.0 + i, business_price=0.0, status="done") for i in range(200)]
    flights += [dict(flight_id=1000 + i, plane_id=1, origin_id=1, destination_id=2,
                     departure_ts=datetime(2026, 3, 1) + timedelta(days=i), economy_price=100.0, business_price=0.0,
                     status="active") for i in range(20)]
    bookings = []
    for b in range(4000):
        f = b % 200
        lead_h = 2 + (b * 37) % 400
        late = lead_h < 48
        status = "customercancellation" if (late and b % 10 != 0) or (not late and b % 50 == 0) else "done"
        bookings.append(dict(booking_id=b, flight_id=f, client_email=f"c{b}@example.test", guest_email=None,
                             booked_ts=dep0 + timedelta(days=f) - timedelta(hours=lead_h), status=status,
                             total=100.0, quantity=1))
    for b in range(20):
        bookings.append(dict(booking_id=10000 + b, flight_id=1000 + b, client_email=None, guest_email="g@example.test",
                             booked_ts=datetime(2026, 3, 1) + timedelta(days=b) - timedelta(hours=10 + 30 * b),
                             status="active", total=100.0, quantity=1))
    mk = lambda n, rows: spark.createDataFrame(rows, SCHEMAS[n])
    empty = lambda n: spark.createDataFrame([], SCHEMAS[n])
    scores, model = risk.cancellation_risk_model(mk("bookings", bookings), mk("flights", flights),
                                                 empty("booked_seats"), empty("seats"), datetime(2026, 1, 15, 12))
    assert model.holdout_rows > 500
    assert model.holdout_auc > 0.8
    got = {r.booking_id: r.cancel_probability for r in scores.collect()}
    assert set(got) == {10000 + b for b in range(20)}
    assert got[10000] > got[10019]


def test_scores_every_open_booking_once(spark):
    root = data_dir("sf0.01")
    t = load_snapshot(spark, root)
    scores = jobs.cancellation_risk_model(spark, root)
    open_ = (t.bookings.join(t.flights.select("flight_id", "departure_ts"), "flight_id")
             .where((F.col("status") == "active") & (F.col("departure_ts") > F.lit(jobs.SNAPSHOT_AS_OF))))
    assert scores.count() == open_.count() == scores.select("booking_id").distinct().count()
    bad = scores.where((F.col("cancel_probability") < 0) | (F.col("cancel_probability") > 1)).count()
    assert bad == 0
