"""Declared schemas of the airline snapshot tables.

Tables are always read with these schemas; nothing is inferred.  Flags stay
integers 0/1 and money stays a binary float holding whole cents, exactly as
the source stores them; jobs convert money to decimals when they compute.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_DATE, _TS = T.DateType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_STAFF = (("worker_id", _L), ("city", _S), ("street", _S), ("house_number", _I), ("first_name", _S),
          ("last_name", _S), ("phone", _S), ("start_date", _DATE), ("is_qualified", _I))

SCHEMAS: dict[str, T.StructType] = {
    "airports": _schema(("airport_id", _L), ("name", _S), ("city", _S), ("country", _S)),
    "routes": _schema(("origin_id", _L), ("destination_id", _L), ("duration", _S)),
    "planes": _schema(("plane_id", _L), ("purchase_date", _DATE), ("plane_size", _S), ("manufacturer", _S)),
    "seats": _schema(("plane_id", _L), ("seat_col", _S), ("seat_row", _I), ("seat_class", _S)),
    "flights": _schema(("flight_id", _L), ("plane_id", _L), ("origin_id", _L), ("destination_id", _L),
                       ("departure_ts", _TS), ("economy_price", _D), ("business_price", _D), ("status", _S)),
    "bookings": _schema(("booking_id", _L), ("flight_id", _L), ("client_email", _S), ("guest_email", _S),
                        ("booked_ts", _TS), ("status", _S), ("total", _D), ("quantity", _I)),
    "booked_seats": _schema(("plane_id", _L), ("booking_id", _L), ("seat_col", _S), ("seat_row", _I),
                            ("is_occupied", _I)),
    "registered_clients": _schema(("passport_id", _S), ("email", _S), ("first_name", _S), ("last_name", _S),
                                  ("birth_date", _DATE), ("registered_ts", _TS)),
    "pilots": _schema(*_STAFF),
    "attendants": _schema(*_STAFF),
    "crew_assignments": _schema(("worker_id", _L), ("flight_id", _L), ("role", _S)),
    "booking_requests": _schema(("request_id", _L), ("received_ts", _TS), ("event_ts", _TS), ("kind", _S),
                                ("flight_id", _L), ("booking_id", _L), ("customer_type", _S), ("email", _S),
                                ("first_name", _S), ("last_name", _S), ("seat_class", _S), ("quantity", _I),
                                ("seats", T.ArrayType(_S, True))),
}

# The twelve tables of a snapshot, in the order reports list them.
TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Forms that customers, applicants and planners have sent; they may lie beside the snapshot's tables.
FORM_SCHEMAS: dict[str, T.StructType] = {
    "flight_searches": _schema(("search_id", _L), ("is_admin", _I), ("origin_id", _L), ("destination_id", _L),
                               ("start_date", _S), ("end_date", _S)),
    "conflict_probes": _schema(("probe_id", _L), ("kind", _S), ("plane_id", _L), ("worker_id", _L), ("start_ts", _TS),
                               ("end_ts", _TS)),
    "flight_proposals": _schema(("proposal_id", _L), ("origin_id", _L), ("destination_id", _L), ("departure_date", _S),
                                ("departure_time", _S), ("plane_id", _L), ("economy_price", _D), ("business_price", _D),
                                ("pilot_ids", T.ArrayType(_L, True)), ("attendant_ids", T.ArrayType(_L, True))),
    "applications": _schema(("application_id", _L), ("form", _S), ("submitted_ts", _TS), ("first_name", _S),
                            ("last_name", _S), ("passport_id", _S), ("email", _S), ("birth_date", _DATE),
                            ("staff_type", _S), ("worker_id", _S), ("city", _S), ("street", _S), ("house_number", _S),
                            ("phone", _S), ("start_date", _DATE), ("is_qualified", _I)),
}

# Primary keys, used by the key audit and by quarantine.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "airports": ("airport_id",),
    "routes": ("origin_id", "destination_id"),
    "planes": ("plane_id",),
    "seats": ("plane_id", "seat_col", "seat_row"),
    "flights": ("flight_id",),
    "bookings": ("booking_id",),
    "booked_seats": ("plane_id", "booking_id", "seat_col", "seat_row"),
    "registered_clients": ("passport_id",),
    "pilots": ("worker_id",),
    "attendants": ("worker_id",),
    "crew_assignments": ("role", "worker_id", "flight_id"),
}
