"""Crew found for short-handed flights, checked rule by rule."""

from datetime import datetime, timedelta

import pytest
from serial_schedule import secs

from comparisons import data_dir
from flightbook.operators import crew_gaps
from flightbook.plans.jobs import SNAPSHOT_AS_OF
from flightbook.sources.schemas import SCHEMAS
from flightbook.sources.snapshot import load_snapshot

TABLES = ["flights", "routes", "seats", "crew_assignments", "pilots", "attendants"]


def check(tables):
    """Fill the gaps and test every rule; returns how many places were filled and how many weren't."""
    t = {name: df.collect() for name, df in tables.items()}
    places = crew_gaps.fill_crew_gaps(*tables.values(), SNAPSHOT_AS_OF).collect()
    durations = {}
    for r in t["routes"]:
        s, pair = secs(r.duration), (r.origin_id, r.destination_id)
        if s is not None:
            durations[pair] = min(durations.get(pair, s), s)
    large = {s.plane_id for s in t["seats"] if s.seat_class.lower() == "business"}
    crew, span, short = {}, {}, set()
    for c in t["crew_assignments"]:
        crew.setdefault((c.flight_id, c.role), set()).add(c.worker_id)
    for f in t["flights"]:
        s = durations.get((f.origin_id, f.destination_id))
        if s is not None and f.status != "cancelled":
            span[f.flight_id] = (f.departure_ts, f.departure_ts + timedelta(seconds=s), s > 21600)
            if f.status in ("active", "full") and f.departure_ts > SNAPSHOT_AS_OF:
                for role, n in (("pilot", 3), ("attendant", 6)) if f.plane_id in large else (("pilot", 2), ("attendant", 3)):
                    short |= {(f.flight_id, role, k + 1) for k in range(n - len(crew.get((f.flight_id, role), ())))}
    assert {(p.flight_id, p.role, p.place) for p in places} == short and len(places) == len(short)
    staff = {"pilot": t["pilots"], "attendant": t["attendants"]}
    flown = {}
    on_board = {(f, w) for (f, _), workers in crew.items() for w in workers}
    for (f, role), workers in crew.items():
        for w in workers:
            flown.setdefault((role, w), []).append(f)
    for p in places:
        if p.worker_id is not None:
            assert (p.flight_id, p.worker_id) not in on_board
            on_board.add((p.flight_id, p.worker_id))
            flown.setdefault((p.role, p.worker_id), []).append(p.flight_id)

    def fits(worker, role, flight):
        start, end, is_long = span[flight]
        return (not is_long or worker.is_qualified == 1) and not any(
            span[f][0] < end and start < span[f][1] for f in flown.get((role, worker.worker_id), []) if f in span and f != flight)
    for p in places:
        if p.worker_id is None:
            assert not any(fits(w, p.role, p.flight_id) and (p.flight_id, w.worker_id) not in on_board for w in staff[p.role])
        else:
            assert any(fits(w, p.role, p.flight_id) for w in staff[p.role] if w.worker_id == p.worker_id)
    return sum(p.worker_id is not None for p in places), sum(p.worker_id is None for p in places)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gaps_of_a_snapshot_are_filled(spark, folder):
    snapshot = load_snapshot(spark, data_dir(folder))
    filled, _ = check({name: snapshot.table(name) for name in TABLES})
    assert filled


def test_scarce_workers_are_used_up(spark):
    # Made-up schedule: six flights every two hours, each three hours long, three pilots and four attendants for all.
    start = datetime(2026, 3, 1)
    rows = {
        "flights": [(i, 1, 1, 2 + (i == 4), start + timedelta(hours=2 * i), 1.0, 0.0, "active") for i in range(6)],
        "routes": [(1, 2, "3:00"), (1, 3, "7:00")], "seats": [(1, "A", 1, "Economy")],
        "crew_assignments": [(1, 0, "pilot"), (1, 0, "pilot"), (11, 3, "attendant")],
        "pilots": [(i, *[None] * 7, i % 2) for i in range(1, 4)],
        "attendants": [(i, *[None] * 7, 1) for i in (11, 12, 13, 1)]}
    filled, unfilled = check({name: spark.createDataFrame(rows[name], SCHEMAS[name]) for name in TABLES})
    assert filled > 10 and unfilled > 5
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLES}
    assert check(empty | {"flights": spark.createDataFrame(rows["flights"], SCHEMAS["flights"])}) == (0, 0)
