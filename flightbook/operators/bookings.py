"""Booking-level queries: amounts, seat lists, lookups, seat maps, quotes and loads.

Seat rows are the largest table.  Jobs reduce them to one row per booking
(or per flight and seat) with a partial aggregation before joining them to
bookings and flights.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightbook.functions.joins import broadcast_dimension
from flightbook.functions.money import AMOUNT, fee_rule, money
from flightbook.functions.text import norm_email, ordered_label_list, owner_email, seat_label, strip_ws
from flightbook.operators.fleet import large_planes
from flightbook.operators.reports import seat_class_counts

LIVE_BOOKING_STATUSES = ("active", "done")


def occupied(booked_seats: DataFrame) -> DataFrame:
    return booked_seats.where(F.col("is_occupied") == 1)


def held_by(booked_seats: DataFrame, bookings: DataFrame) -> DataFrame:
    """The occupied seat rows of ``bookings`` with its columns.

    Seat rows compress so well that their files pass for a small table; the hint keeps them from being sent to every task,
    and dealing them out by their number keeps them from being gathered in a few.
    """
    held = occupied(booked_seats).select("booking_id", "plane_id", "seat_row", "seat_col")
    return dealt_out(held, booked_seats.count(), "booking_id").hint("merge").join(bookings, "booking_id")


def recompute_booking_totals(bookings: DataFrame, flights: DataFrame, booked_seats: DataFrame,
                             seats: DataFrame) -> DataFrame:
    """Every booking's amount from its occupied, existing seats and its flight's fares, after its status."""
    per = seat_class_counts(occupied(booked_seats), seats)
    fares = flights.select("flight_id", money(F.col("economy_price")).alias("e"),
                           money(F.col("business_price")).alias("b"))
    priced = (per.join(bookings.select("booking_id", "flight_id"), "booking_id")
              .join(fares, "flight_id")
              .select("booking_id", (F.when(F.col("seat_class") == "Business", F.col("b")).otherwise(F.col("e"))
                                     * F.col("n")).alias("v"))
              .groupBy("booking_id").agg(F.sum("v").alias("seats_total")))
    out = bookings.select("booking_id", "status").join(priced, "booking_id", "left")
    st = F.coalesce(F.col("seats_total"), F.lit(0)).cast(AMOUNT)
    return out.select("booking_id", "status", st.alias("seats_total"), fee_rule(st, F.col("status")).alias("total"))


RECOMPUTE_BOOKING_TOTALS_SQL = """
WITH v AS (
  SELECT b.booking_id,
    SUM(CASE WHEN s.seat_class = 'Business' THEN CAST(ROUND(f.business_price, 2) AS DECIMAL(12,2))
             ELSE CAST(ROUND(f.economy_price, 2) AS DECIMAL(12,2)) END) AS t
  FROM booked_seats bs JOIN bookings b ON b.booking_id = bs.booking_id
  JOIN flights f ON f.flight_id = b.flight_id
  JOIN seats s ON s.plane_id = bs.plane_id AND s.seat_row = bs.seat_row AND s.seat_col = bs.seat_col
  WHERE bs.is_occupied = 1 GROUP BY b.booking_id),
x AS (SELECT b.booking_id, b.status, CAST(COALESCE(v.t, 0) AS DECIMAL(14,2)) AS seats_total
      FROM bookings b LEFT JOIN v ON v.booking_id = b.booking_id)
SELECT booking_id, status, seats_total,
  CAST(CASE WHEN status = 'systemcancellation' THEN 0
            WHEN status = 'customercancellation' THEN ROUND(seats_total * 0.05, 2)
            ELSE seats_total END AS DECIMAL(14,2)) AS total
FROM x
"""


def booking_display_totals(bookings: DataFrame, flights: DataFrame, booked_seats: DataFrame,
                           seats: DataFrame) -> DataFrame:
    """The amount shown to customers: tickets times the fare of the class of their lowest occupied seat."""
    s = seats.select("plane_id", "seat_row", "seat_col", "seat_class")
    first_class = (occupied(booked_seats).select("booking_id", "plane_id", "seat_row", "seat_col")
                   .join(s, ["plane_id", "seat_row", "seat_col"])
                   .groupBy("booking_id")
                   .agg(F.min_by("seat_class", F.struct("seat_row", "seat_col")).alias("raw_class")))
    fares = flights.select("flight_id", money(F.col("economy_price")).alias("e"),
                           money(F.col("business_price")).alias("b"))
    x = (bookings.select("booking_id", "flight_id", "status", "quantity")
         .join(first_class, "booking_id", "left").join(fares, "flight_id", "left"))
    cls = strip_ws(F.col("raw_class"))
    ticket_class = F.when(cls.isin("Economy", "Business"), cls).otherwise(F.lit("Economy"))
    qty = F.coalesce(F.col("quantity"), F.lit(0))
    price = F.coalesce(F.when(ticket_class == "Business", F.col("b")).otherwise(F.col("e")),
                       F.lit(0).cast("decimal(12,2)"))
    original = (price * qty).cast(AMOUNT)
    return x.select("booking_id", ticket_class.alias("ticket_class"), qty.alias("quantity"),
                    fee_rule(original, F.lower(strip_ws(F.col("status")))).alias("display_total"))


BOOKING_DISPLAY_TOTALS_SQL = r"""
WITH c AS (
  SELECT bs.booking_id, arg_min(s.seat_class, {'r': bs.seat_row, 'c': bs.seat_col}) AS raw_class
  FROM booked_seats bs
  JOIN seats s ON s.plane_id = bs.plane_id AND s.seat_row = bs.seat_row AND s.seat_col = bs.seat_col
  WHERE bs.is_occupied = 1 GROUP BY bs.booking_id),
x AS (
  SELECT b.booking_id, b.status, COALESCE(b.quantity, 0) AS quantity,
    CASE WHEN regexp_replace(c.raw_class, '^\s+|\s+$', '', 'g') IN ('Economy', 'Business')
         THEN regexp_replace(c.raw_class, '^\s+|\s+$', '', 'g') ELSE 'Economy' END AS ticket_class,
    f.economy_price, f.business_price
  FROM bookings b LEFT JOIN c ON c.booking_id = b.booking_id LEFT JOIN flights f ON f.flight_id = b.flight_id),
y AS (SELECT *, CAST(COALESCE(CAST(ROUND(CASE WHEN ticket_class = 'Business' THEN business_price ELSE economy_price END, 2)
                     AS DECIMAL(12,2)), 0) * quantity AS DECIMAL(14,2)) AS original FROM x)
SELECT booking_id, ticket_class, CAST(quantity AS INTEGER) AS quantity,
  CAST(CASE lower(regexp_replace(status, '^\s+|\s+$', '', 'g'))
         WHEN 'systemcancellation' THEN 0 WHEN 'customercancellation' THEN ROUND(original * 0.05, 2)
         ELSE original END AS DECIMAL(14,2)) AS display_total
FROM y
"""


def seat_lists(bookings: DataFrame, booked_seats: DataFrame) -> DataFrame:
    """Per booking holding occupied rows: their count and labels in seat order.

    The list of one booking is bounded by its seat rows (at most a plane's
    cabin), so collecting it per booking is safe.
    """
    return (occupied(booked_seats).join(bookings.select("booking_id"), "booking_id", "left_semi")
            .groupBy("booking_id")
            .agg(F.count(F.lit(1)).alias("seat_count"),
                 ordered_label_list(F.collect_list(F.struct(
                     "seat_row", "seat_col", seat_label(F.col("seat_row"), F.col("seat_col")).alias("label"))))
                 .alias("seats")))


def booking_seat_lists(bookings: DataFrame, booked_seats: DataFrame) -> DataFrame:
    """Every booking's occupied seat labels as one ordered, comma-separated text."""
    lists = seat_lists(bookings, booked_seats)
    return (bookings.select("booking_id").join(lists, "booking_id", "left")
            .select("booking_id", F.coalesce(F.col("seat_count"), F.lit(0)).alias("seat_count"),
                    F.coalesce(F.col("seats"), F.lit("")).alias("seats")))


_SEAT_LIST_SQL = """
  SELECT booking_id, COUNT(*) AS seat_count,
    string_agg(CAST(seat_row AS VARCHAR) || seat_col, ', ' ORDER BY seat_row, seat_col) AS seats
  FROM booked_seats WHERE is_occupied = 1 GROUP BY booking_id
"""

BOOKING_SEAT_LISTS_SQL = f"""
SELECT b.booking_id, COALESCE(l.seat_count, 0)::BIGINT AS seat_count, COALESCE(l.seats, '') AS seats
FROM bookings b LEFT JOIN ({_SEAT_LIST_SQL}) l ON l.booking_id = b.booking_id
"""


def _with_airport_names(df: DataFrame, airports: DataFrame) -> DataFrame:
    ap = broadcast_dimension(airports.select("airport_id", "name"))
    return (df.join(ap.select(F.col("airport_id").alias("origin_id"), F.col("name").alias("origin_name")), "origin_id")
            .join(ap.select(F.col("airport_id").alias("destination_id"), F.col("name").alias("destination_name")),
                  "destination_id"))


def _attach_seats(df: DataFrame, bookings: DataFrame, booked_seats: DataFrame) -> DataFrame:
    wanted = bookings.join(df.select("booking_id"), "booking_id", "left_semi")
    lists = seat_lists(wanted, booked_seats).select("booking_id", "seats")
    return (df.join(lists, "booking_id", "left")
            .withColumn("seats", F.coalesce(F.col("seats"), F.lit(""))))


# Rows that one task sorts at a time to find copies.
ROWS_PER_TASK = 250_000


def dealt_out(df: DataFrame, rows: int, key: str) -> DataFrame:
    """``df``, which has at most ``rows`` rows, dealt out by ``key`` so that a task gets about ROWS_PER_TASK at most.

    There are no fewer parts than in any other shuffle, so a join on ``key`` takes the rows as they lie.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, -(-rows // ROWS_PER_TASK)), key)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (retransmitted rows are exact copies).

    Hardly any row repeats, so rows are dealt out before copies are dropped: a compressed file can hold far more rows than
    a task has memory to sort.  The number of parts follows the number of rows, as their compressed size says little.
    """
    parts = max(requests.sparkSession.sparkContext.defaultParallelism, -(-requests.count() // ROWS_PER_TASK))
    return requests.repartition(parts, "request_id").dropDuplicates(["request_id"])


def booking_details(bookings: DataFrame, flights: DataFrame, airports: DataFrame, booked_seats: DataFrame,
                    lookups: DataFrame) -> DataFrame:
    """Answer (request_id, booking_id, email) lookups for the booking's owner only."""
    b = bookings.select("booking_id", "flight_id", "status", "quantity",
                        norm_email(owner_email(F.col("client_email"), F.col("guest_email"))).alias("owner"))
    f = flights.select("flight_id", "departure_ts", "origin_id", "destination_id")
    hits = (lookups.select("request_id", "booking_id", norm_email(F.col("email")).alias("owner"))
            .join(b, ["booking_id", "owner"]).join(f, "flight_id"))
    hits = _with_airport_names(hits, airports)
    out = _attach_seats(hits, bookings, booked_seats)
    return out.select("request_id", "booking_id", "status", "flight_id", "departure_ts", "origin_name",
                      "destination_name", F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"), "seats")


def cancel_lookups(requests: DataFrame) -> DataFrame:
    """Lookups carried by cancellation requests: one per request id with a booking id."""
    return distinct_requests(requests.where(
        (F.lower(strip_ws(F.col("kind"))) == "cancel") & F.col("booking_id").isNotNull()))


BOOKING_DETAILS_SQL = rf"""
WITH r AS (SELECT DISTINCT request_id, booking_id, email FROM booking_requests
           WHERE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'cancel' AND booking_id IS NOT NULL),
l AS ({_SEAT_LIST_SQL})
SELECT r.request_id, b.booking_id, b.status, b.flight_id, f.departure_ts, o.name AS origin_name,
  d.name AS destination_name, COALESCE(b.quantity, 0) AS quantity, COALESCE(l.seats, '') AS seats
FROM r JOIN bookings b ON b.booking_id = r.booking_id
  AND lower(regexp_replace(COALESCE(b.client_email, b.guest_email), '^\s+|\s+$', '', 'g'))
    = lower(regexp_replace(r.email, '^\s+|\s+$', '', 'g'))
JOIN flights f ON f.flight_id = b.flight_id
JOIN airports o ON o.airport_id = f.origin_id JOIN airports d ON d.airport_id = f.destination_id
LEFT JOIN l ON l.booking_id = b.booking_id
"""


def booking_history(bookings: DataFrame, flights: DataFrame, airports: DataFrame, booked_seats: DataFrame,
                    as_of: datetime) -> DataFrame:
    """Registered clients' bookings of any status on flights departing before the day of ``as_of``."""
    f = (flights.where(F.col("departure_ts").cast("date") < F.lit(as_of.date()))
         .select("flight_id", "departure_ts", "origin_id", "destination_id"))
    b = bookings.where(F.col("client_email").isNotNull()).select(
        "booking_id", "client_email", "status", "flight_id", "quantity")
    x = _with_airport_names(b.join(f, "flight_id"), airports)
    out = _attach_seats(x, bookings, booked_seats)
    return out.select("booking_id", "client_email", "status", "flight_id", "departure_ts", "origin_name",
                      "destination_name", F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"), "seats")


BOOKING_HISTORY_SQL = f"""
WITH l AS ({_SEAT_LIST_SQL})
SELECT b.booking_id, b.client_email, b.status, b.flight_id, f.departure_ts, o.name AS origin_name,
  d.name AS destination_name, COALESCE(b.quantity, 0) AS quantity, COALESCE(l.seats, '') AS seats
FROM bookings b JOIN flights f ON f.flight_id = b.flight_id
JOIN airports o ON o.airport_id = f.origin_id JOIN airports d ON d.airport_id = f.destination_id
LEFT JOIN l ON l.booking_id = b.booking_id
WHERE b.client_email IS NOT NULL AND CAST(f.departure_ts AS DATE) < DATE '2026-01-15'
"""

# A customer may cancel while departure is at least this far away.
CUSTOMER_CANCEL_NOTICE = timedelta(hours=36)


def upcoming_bookings(bookings: DataFrame, flights: DataFrame, airports: DataFrame, booked_seats: DataFrame,
                      as_of: datetime) -> DataFrame:
    """Every owner's active bookings departing on the day of ``as_of`` or later.

    With the ticket count, the seat labels and whether the customer may still
    cancel (departure at least 36 hours after ``as_of``).
    """
    f = (flights.where(F.col("departure_ts").cast("date") >= F.lit(as_of.date()))
         .select("flight_id", "departure_ts", "origin_id", "destination_id"))
    b = bookings.where(F.col("status") == "active").select(
        "booking_id", "flight_id", "quantity",
        owner_email(F.col("client_email"), F.col("guest_email")).alias("owner_email"),
        F.when(F.col("client_email").isNotNull(), "registered_client").otherwise("guest").alias("owner_type"))
    x = _with_airport_names(b.join(f, "flight_id"), airports)
    out = _attach_seats(x, bookings, booked_seats)
    return out.select("booking_id", "owner_email", "owner_type", "flight_id", "departure_ts", "origin_name",
                      "destination_name", F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"), "seats",
                      (F.col("departure_ts") >= F.lit(as_of + CUSTOMER_CANCEL_NOTICE)).alias("can_cancel"))


UPCOMING_BOOKINGS_SQL = f"""
WITH l AS ({_SEAT_LIST_SQL})
SELECT b.booking_id, COALESCE(b.client_email, b.guest_email) AS owner_email,
  CASE WHEN b.client_email IS NOT NULL THEN 'registered_client' ELSE 'guest' END AS owner_type,
  b.flight_id, f.departure_ts, o.name AS origin_name, d.name AS destination_name,
  COALESCE(b.quantity, 0) AS quantity, COALESCE(l.seats, '') AS seats,
  f.departure_ts >= TIMESTAMP '2026-01-17 00:00:00' AS can_cancel
FROM bookings b JOIN flights f ON f.flight_id = b.flight_id
JOIN airports o ON o.airport_id = f.origin_id JOIN airports d ON d.airport_id = f.destination_id
LEFT JOIN l ON l.booking_id = b.booking_id
WHERE b.status = 'active' AND CAST(f.departure_ts AS DATE) >= DATE '2026-01-15'
"""


def taken_seats(flights: DataFrame, bookings: DataFrame, booked_seats: DataFrame) -> DataFrame:
    """Distinct (flight, row, column) held by an occupied row of an active booking on the flight's plane."""
    act = bookings.where(F.col("status") == "active").select("booking_id", "flight_id")
    return (held_by(booked_seats, act).join(flights.select("flight_id", "plane_id"), ["flight_id", "plane_id"])
            .select("flight_id", "seat_row", "seat_col").distinct())


def seat_map(flights: DataFrame, seats: DataFrame, bookings: DataFrame, booked_seats: DataFrame,
             as_of: datetime) -> DataFrame:
    """Every seat of every bookable flight's plane with its label, class and taken flag."""
    f = flights.where((F.col("status") == "active") & (F.col("departure_ts") > F.lit(as_of))).select(
        "flight_id", "plane_id")
    grid = f.join(seats.select("plane_id", "seat_row", "seat_col", "seat_class"), "plane_id")
    t = taken_seats(f, bookings, booked_seats).withColumn("taken", F.lit(True))
    return (grid.join(t, ["flight_id", "seat_row", "seat_col"], "left")
            .select("flight_id", seat_label(F.col("seat_row"), F.col("seat_col")).alias("seat_label"),
                    "seat_row", "seat_col", "seat_class", F.coalesce(F.col("taken"), F.lit(False)).alias("taken")))


SEAT_MAP_SQL = """
WITH f AS (SELECT flight_id, plane_id FROM flights
           WHERE status = 'active' AND departure_ts > TIMESTAMP '2026-01-15 12:00:00'),
t AS (SELECT DISTINCT b.flight_id, bs.seat_row, bs.seat_col
      FROM booked_seats bs JOIN bookings b ON b.booking_id = bs.booking_id AND b.status = 'active'
      JOIN flights fl ON fl.flight_id = b.flight_id AND fl.plane_id = bs.plane_id
      WHERE bs.is_occupied = 1)
SELECT f.flight_id, CAST(s.seat_row AS VARCHAR) || s.seat_col AS seat_label, s.seat_row, s.seat_col, s.seat_class,
  t.flight_id IS NOT NULL AS taken
FROM f JOIN seats s ON s.plane_id = f.plane_id
LEFT JOIN t ON t.flight_id = f.flight_id AND t.seat_row = s.seat_row AND t.seat_col = s.seat_col
"""


def settle_class(requested, has_business):
    """Requested class trimmed; anything but Economy/Business, or Business without Business seats, is Economy."""
    c = strip_ws(requested)
    return (F.when((c == "Business") & has_business, F.lit("Business"))
            .otherwise(F.lit("Economy")))


def book_requests(requests: DataFrame) -> DataFrame:
    return distinct_requests(requests.where(F.lower(strip_ws(F.col("kind"))) == "book"))


def quote_fares(requests: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Price every booking request: flight and quantity checks, settled class, unit price and total."""
    lp = large_planes(seats).withColumn("has_business", F.lit(True))
    f = (flights.select("flight_id", "plane_id", F.col("status").alias("f_status"),
                        money(F.col("economy_price")).alias("e"), money(F.col("business_price")).alias("b"))
         .join(lp, "plane_id", "left"))
    q = book_requests(requests).select("request_id", "flight_id", "seat_class", "quantity").join(
        f, "flight_id", "left")
    accepted = (F.lower(strip_ws(F.col("f_status"))) == "active") & (F.col("quantity") > 0)
    accepted = F.coalesce(accepted, F.lit(False))
    cls = settle_class(F.col("seat_class"), F.coalesce(F.col("has_business"), F.lit(False)))
    unit = F.when(cls == "Business", F.col("b")).otherwise(F.col("e"))
    return q.select("request_id", accepted.alias("accepted"),
                    F.when(accepted, cls).alias("seat_class"),
                    F.when(accepted, unit).alias("unit_price"),
                    F.when(accepted, (unit * F.col("quantity")).cast(AMOUNT)).alias("total"))


QUOTE_FARES_SQL = r"""
WITH q AS (SELECT DISTINCT request_id, flight_id, seat_class, quantity FROM booking_requests
           WHERE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'book'),
lp AS (SELECT DISTINCT plane_id FROM seats WHERE lower(seat_class) = 'business'),
x AS (SELECT q.request_id, q.quantity,
        COALESCE(lower(regexp_replace(f.status, '^\s+|\s+$', '', 'g')) = 'active' AND q.quantity > 0, false) AS accepted,
        CASE WHEN regexp_replace(q.seat_class, '^\s+|\s+$', '', 'g') = 'Business' AND lp.plane_id IS NOT NULL
             THEN 'Business' ELSE 'Economy' END AS cls, f.economy_price, f.business_price
      FROM q LEFT JOIN flights f ON f.flight_id = q.flight_id LEFT JOIN lp ON lp.plane_id = f.plane_id)
SELECT request_id, accepted, CASE WHEN accepted THEN cls END AS seat_class,
  CASE WHEN accepted THEN CAST(ROUND(CASE WHEN cls = 'Business' THEN business_price ELSE economy_price END, 2) AS DECIMAL(12,2)) END AS unit_price,
  CASE WHEN accepted THEN CAST(CAST(ROUND(CASE WHEN cls = 'Business' THEN business_price ELSE economy_price END, 2) AS DECIMAL(12,2)) * quantity AS DECIMAL(14,2)) END AS total
FROM x
"""


def live_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.where(F.col("status").isin(*LIVE_BOOKING_STATUSES))


def flight_load_factors(flights: DataFrame, seats: DataFrame, bookings: DataFrame,
                        booked_seats: DataFrame) -> DataFrame:
    """Per flight: capacity, distinct seats held by live bookings, tickets sold and the load factor."""
    cap = seats.groupBy("plane_id").agg(F.count(F.lit(1)).alias("capacity"))
    live = live_bookings(bookings).select("booking_id", "flight_id", "quantity")
    tickets = live.groupBy("flight_id").agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("tickets"))
    held = (occupied(booked_seats).select("booking_id", "plane_id", "seat_row", "seat_col")
            .join(live.select("booking_id", "flight_id"), "booking_id")
            .join(flights.select("flight_id", "plane_id"), ["flight_id", "plane_id"])
            .select("flight_id", "seat_row", "seat_col").distinct()
            .groupBy("flight_id").agg(F.count(F.lit(1)).alias("occupied_seats")))
    x = (flights.select("flight_id", "plane_id").join(cap, "plane_id", "left")
         .join(held, "flight_id", "left").join(tickets, "flight_id", "left"))
    capacity = F.coalesce(F.col("capacity"), F.lit(0))
    occ = F.coalesce(F.col("occupied_seats"), F.lit(0))
    return x.select("flight_id", capacity.cast("bigint").alias("capacity"), occ.cast("bigint").alias("occupied_seats"),
                    F.coalesce(F.col("tickets"), F.lit(0)).cast("bigint").alias("tickets"),
                    F.when(capacity > 0, occ / capacity).alias("load_factor"))


FLIGHT_LOAD_FACTORS_SQL = """
WITH cap AS (SELECT plane_id, COUNT(*) AS capacity FROM seats GROUP BY plane_id),
live AS (SELECT * FROM bookings WHERE status IN ('active', 'done')),
t AS (SELECT flight_id, SUM(COALESCE(quantity, 0)) AS tickets FROM live GROUP BY flight_id),
h AS (SELECT flight_id, COUNT(*) AS occupied_seats FROM (
        SELECT DISTINCT l.flight_id, bs.seat_row, bs.seat_col FROM booked_seats bs
        JOIN live l ON l.booking_id = bs.booking_id
        JOIN flights f ON f.flight_id = l.flight_id AND f.plane_id = bs.plane_id
        WHERE bs.is_occupied = 1) GROUP BY flight_id)
SELECT f.flight_id, COALESCE(cap.capacity, 0)::BIGINT AS capacity, COALESCE(h.occupied_seats, 0)::BIGINT AS occupied_seats,
  COALESCE(t.tickets, 0)::BIGINT AS tickets,
  CASE WHEN COALESCE(cap.capacity, 0) > 0 THEN COALESCE(h.occupied_seats, 0) / cap.capacity END AS load_factor
FROM flights f LEFT JOIN cap ON cap.plane_id = f.plane_id LEFT JOIN h ON h.flight_id = f.flight_id
LEFT JOIN t ON t.flight_id = f.flight_id
"""


def customer_value(bookings: DataFrame) -> DataFrame:
    """Per owner email: bookings by status, stored amount and first and last booking time."""
    b = bookings.withColumn("email", norm_email(owner_email(F.col("client_email"), F.col("guest_email"))))
    return (b.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("status").isin(*LIVE_BOOKING_STATUSES)).alias("live_bookings"),
        F.count_if(F.col("status") == "customercancellation").alias("customer_cancellations"),
        F.sum(money(F.col("total"))).cast("decimal(18,2)").alias("amount"),
        F.min("booked_ts").alias("first_booked"), F.max("booked_ts").alias("last_booked")))


CUSTOMER_VALUE_SQL = r"""
SELECT lower(regexp_replace(COALESCE(client_email, guest_email), '^\s+|\s+$', '', 'g')) AS email,
  COUNT(*)::BIGINT AS bookings, COUNT(*) FILTER (WHERE status IN ('active', 'done'))::BIGINT AS live_bookings,
  COUNT(*) FILTER (WHERE status = 'customercancellation')::BIGINT AS customer_cancellations,
  CAST(SUM(CAST(ROUND(total, 2) AS DECIMAL(12,2))) AS DECIMAL(18,2)) AS amount,
  MIN(booked_ts) AS first_booked, MAX(booked_ts) AS last_booked
FROM bookings WHERE COALESCE(client_email, guest_email) IS NOT NULL GROUP BY 1
"""


def allocate_seat_blocks(bookings: DataFrame, booked_seats: DataFrame, flights: DataFrame,
                         seats: DataFrame, from_rear: bool = False) -> DataFrame:
    """Give each booking without seat rows the first (or, ``from_rear``, the last) ``quantity`` seats of its plane.

    Seats are numbered per plane in (row, column) order (a window bounded by
    one cabin); each block is expanded into its seat numbers and equi-joined
    on (plane, number), so work is proportional to the seats handed out.
    """
    blocks = (bookings.where(F.col("quantity") > 0)
              .join(booked_seats.select("booking_id").distinct(), "booking_id", "left_anti")
              .join(flights.select("flight_id", "plane_id"), "flight_id")
              .select("booking_id", "plane_id", F.col("quantity").alias("k")))
    order = [F.col("seat_row").desc(), F.col("seat_col").desc()] if from_rear else [F.col("seat_row"), F.col("seat_col")]
    numbered = seats.select("plane_id", "seat_row", "seat_col").withColumn(
        "n", F.row_number().over(Window.partitionBy("plane_id").orderBy(*order)))
    wanted = blocks.select("booking_id", "plane_id", F.explode(F.sequence(F.lit(1), F.col("k"))).alias("n"))
    return (wanted.join(numbered, ["plane_id", "n"])
            .select("booking_id", "plane_id", "seat_row", "seat_col"))


ALLOCATE_SEAT_BLOCKS_SQL = """
WITH blocks AS (
  SELECT b.booking_id, f.plane_id, b.quantity AS k FROM bookings b JOIN flights f ON f.flight_id = b.flight_id
  WHERE b.quantity > 0 AND b.booking_id NOT IN (SELECT booking_id FROM booked_seats)),
n AS (SELECT plane_id, seat_row, seat_col, ROW_NUMBER() OVER (PARTITION BY plane_id ORDER BY seat_row, seat_col) AS n
      FROM seats)
SELECT blocks.booking_id, blocks.plane_id, n.seat_row, n.seat_col
FROM blocks JOIN n ON n.plane_id = blocks.plane_id AND n.n <= blocks.k
"""
