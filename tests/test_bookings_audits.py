import pytest

from comparisons import assert_same_rows, data_dir, duck
from flightbook.operators import audits, bookings
from flightbook.plans import jobs

CASES = [
    ("recompute_booking_totals", bookings.RECOMPUTE_BOOKING_TOTALS_SQL),
    ("booking_display_totals", bookings.BOOKING_DISPLAY_TOTALS_SQL),
    ("booking_seat_lists", bookings.BOOKING_SEAT_LISTS_SQL),
    ("booking_details", bookings.BOOKING_DETAILS_SQL),
    ("booking_history", bookings.BOOKING_HISTORY_SQL),
    ("upcoming_bookings", bookings.UPCOMING_BOOKINGS_SQL),
    ("seat_map", bookings.SEAT_MAP_SQL),
    ("quote_fares", bookings.QUOTE_FARES_SQL),
    ("flight_load_factors", bookings.FLIGHT_LOAD_FACTORS_SQL),
    ("customer_value", bookings.CUSTOMER_VALUE_SQL),
    ("allocate_seat_blocks", bookings.ALLOCATE_SEAT_BLOCKS_SQL),
    ("audit_primary_keys", audits.AUDIT_PRIMARY_KEYS_SQL),
    ("audit_domains", audits.AUDIT_DOMAINS_SQL),
    ("audit_references", audits.AUDIT_REFERENCES_SQL),
    ("client_email_collisions", audits.CLIENT_EMAIL_COLLISIONS_SQL),
    ("staff_id_collisions", audits.STAFF_ID_COLLISIONS_SQL),
    ("guest_client_overlap", audits.GUEST_CLIENT_OVERLAP_SQL),
    ("cancellation_cascade_audit", audits.CANCELLATION_CASCADE_AUDIT_SQL),
    ("released_seat_audit", audits.RELEASED_SEAT_AUDIT_SQL),
    ("booking_time_anomalies", audits.BOOKING_TIME_ANOMALIES_SQL),
    ("overbooked_flights", audits.OVERBOOKED_FLIGHTS_SQL),
    ("double_sold_seats", audits.DOUBLE_SOLD_SEATS_SQL),
    ("booking_quantity_mismatch", audits.BOOKING_QUANTITY_MISMATCH_SQL),
    ("crew_complement_audit", audits.CREW_COMPLEMENT_AUDIT_SQL),
    ("long_haul_violations", audits.LONG_HAUL_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, root), duck(root), sql)
