"""Jobs over a snapshot folder: each takes ``(spark, snapshot_dir)`` and returns a DataFrame.

These wire the operators to the tables of one snapshot.  Jobs that change
state write their outputs to a fresh folder below the session's checkpoint
root and return the outcome table read back from there.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flightbook.operators import (audits, bookings, estimates, feed, fleet, flights, network, quarantine, reports, risk,
                                  searches)
from flightbook.sources import requests, snapshot
from flightbook.sources.schemas import TABLES
from flightbook.sources.snapshot import load_snapshot

# The clock reading at which the airline snapshot was taken.  Jobs treat it
# as "now": departed flights, cancellation deadlines and bookable flights are
# all judged against it.
SNAPSHOT_AS_OF = datetime(2026, 1, 15, 12, 0, 0)


def average_occupancy(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return reports.average_occupancy(t.flights, t.bookings, t.booked_seats, t.seats)


def revenue_by_fleet_class(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return reports.revenue_by_fleet_class(t.bookings, t.flights, t.planes, t.booked_seats, t.seats)


def route_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return reports.route_monthly_revenue(t.bookings, t.flights, t.booked_seats, t.seats)


def crew_roster(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return reports.crew_roster(t.pilots, t.attendants)


def crew_flight_hours(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return reports.crew_flight_hours(t.pilots, t.attendants, t.crew_assignments, t.flights, t.routes)


def crew_monthly_hours(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return reports.crew_monthly_hours(t.crew_assignments, t.flights, t.routes)


def monthly_cancellation_rate(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_cancellation_rate(load_snapshot(spark, root).bookings)


def dominant_routes(spark: SparkSession, root: str) -> DataFrame:
    return reports.dominant_routes(load_snapshot(spark, root).flights)


def plane_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.plane_monthly_activity(load_snapshot(spark, root).flights)


def plane_monthly_utilization(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return reports.plane_monthly_utilization(t.planes, t.flights, t.airports)


def normalize_route_durations(spark: SparkSession, root: str) -> DataFrame:
    return network.normalize_route_durations(load_snapshot(spark, root).routes)


def complete_routes(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return network.complete_routes(t.airports, t.routes)


def estimate_route_durations(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return network.estimate_route_durations(t.routes, t.airports)


def backfill_route_airports(spark: SparkSession, root: str) -> DataFrame:
    return network.backfill_route_airports(load_snapshot(spark, root).routes)


def airport_daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return network.airport_daily_traffic(t.flights, t.routes)


def generate_seats(spark: SparkSession, root: str) -> DataFrame:
    return fleet.generate_seats(load_snapshot(spark, root).planes)


def classify_planes(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return fleet.classify_planes(t.planes, t.seats)


def flight_details(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return flights.flight_details(t.flights, t.airports, t.seats)


def flight_windows(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return flights.flight_windows(t.flights, t.routes)


def flight_board(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return flights.flight_board(t.flights, t.airports, SNAPSHOT_AS_OF)


def cancellable_flights(spark: SparkSession, root: str) -> DataFrame:
    return flights.cancellable_flights(load_snapshot(spark, root).flights, SNAPSHOT_AS_OF)


# Searches answered by the batch search job: every routed pair over the
# thirty days following the snapshot.
SEARCH_START, SEARCH_END = date(2026, 1, 15), date(2026, 2, 14)


def search_flights(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    asked = flights.route_searches(t.routes, SEARCH_START, SEARCH_END)
    return flights.search_flights(t.flights, t.airports, t.seats, asked, SNAPSHOT_AS_OF)


def answer_flight_searches(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return searches.answer_flight_searches(t.flight_searches, t.flights, t.airports, t.seats, SNAPSHOT_AS_OF)


def route_fare_summary(spark: SparkSession, root: str) -> DataFrame:
    return flights.route_fare_summary(load_snapshot(spark, root).flights, SNAPSHOT_AS_OF)


def plane_rotation_continuity(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return flights.plane_rotation_continuity(t.flights, t.routes)


def recompute_booking_totals(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.recompute_booking_totals(t.bookings, t.flights, t.booked_seats, t.seats)


def booking_display_totals(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.booking_display_totals(t.bookings, t.flights, t.booked_seats, t.seats)


def booking_seat_lists(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.booking_seat_lists(t.bookings, t.booked_seats)


def booking_details(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    lookups = bookings.cancel_lookups(t.booking_requests)
    return bookings.booking_details(t.bookings, t.flights, t.airports, t.booked_seats, lookups)


def booking_history(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.booking_history(t.bookings, t.flights, t.airports, t.booked_seats, SNAPSHOT_AS_OF)


def upcoming_bookings(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.upcoming_bookings(t.bookings, t.flights, t.airports, t.booked_seats, SNAPSHOT_AS_OF)


def seat_map(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.seat_map(t.flights, t.seats, t.bookings, t.booked_seats, SNAPSHOT_AS_OF)


def quote_fares(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.quote_fares(t.booking_requests, t.flights, t.seats)


def flight_load_factors(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.flight_load_factors(t.flights, t.seats, t.bookings, t.booked_seats)


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return bookings.customer_value(load_snapshot(spark, root).bookings)


def allocate_seat_blocks(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return bookings.allocate_seat_blocks(t.bookings, t.booked_seats, t.flights, t.seats)


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    t = load_snapshot(spark, root)
    return {name: t.table(name) for name in TABLES}


def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_primary_keys(_tables(spark, root))


def audit_domains(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_domains(_tables(spark, root))


def audit_references(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_references(_tables(spark, root))


def client_email_collisions(spark: SparkSession, root: str) -> DataFrame:
    return audits.client_email_collisions(load_snapshot(spark, root).registered_clients)


def staff_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.staff_id_collisions(t.pilots, t.attendants)


def guest_client_overlap(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.guest_client_overlap(t.bookings, t.registered_clients)


def cancellation_cascade_audit(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.cancellation_cascade_audit(t.flights, t.bookings)


def released_seat_audit(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.released_seat_audit(t.bookings, t.booked_seats)


def booking_time_anomalies(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.booking_time_anomalies(t.bookings, t.flights, SNAPSHOT_AS_OF)


def overbooked_flights(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.overbooked_flights(t.flights, t.seats, t.bookings, t.booked_seats)


def double_sold_seats(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.double_sold_seats(t.flights, t.bookings, t.booked_seats)


def booking_quantity_mismatch(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.booking_quantity_mismatch(t.bookings, t.booked_seats)


def crew_complement_audit(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.crew_complement_audit(t.flights, t.seats, t.crew_assignments)


def long_haul_violations(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return audits.long_haul_violations(t.flights, t.routes, t.seats, t.crew_assignments, t.pilots, t.attendants)


def ingest_booking_requests(spark: SparkSession, root: str) -> DataFrame:
    return requests.ingest_booking_requests(spark, root)


def late_request_audit(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_request_audit(load_snapshot(spark, root).booking_requests)


def seat_demand(spark: SparkSession, root: str) -> DataFrame:
    return feed.seat_demand(load_snapshot(spark, root).booking_requests)


def most_requested_flights(spark: SparkSession, root: str) -> DataFrame:
    return feed.most_requested_flights(load_snapshot(spark, root).booking_requests)


def owner_request_activity(spark: SparkSession, root: str) -> DataFrame:
    return feed.owner_request_activity(load_snapshot(spark, root).booking_requests)


def booking_lead_time_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return estimates.booking_lead_time_quantiles(t.bookings, t.flights)


def distinct_owners_monthly_approx(spark: SparkSession, root: str) -> DataFrame:
    return estimates.distinct_owners_monthly_approx(load_snapshot(spark, root).bookings)


def approx_top_owners(spark: SparkSession, root: str) -> DataFrame:
    return estimates.approx_top_owners(load_snapshot(spark, root).bookings)


def load_airline_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.profile_snapshot(spark, root)


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.table_inventory(load_snapshot(spark, root))


def write_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.round_trip_report(spark, load_snapshot(spark, root))


def quarantine_bad_rows(spark: SparkSession, root: str) -> DataFrame:
    return quarantine.quarantine_bad_rows(spark, _tables(spark, root))


def cancellation_risk_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on settled bookings and score the open ones with their customer-cancellation probability."""
    t = load_snapshot(spark, root)
    scores, _ = risk.cancellation_risk_model(t.bookings, t.flights, t.booked_seats, t.seats, SNAPSHOT_AS_OF)
    return scores


def crew_rest_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return flights.crew_rest_gaps(t.flights, t.routes, t.crew_assignments)
