"""Data-quality audits: keys, domains, references and business-rule checks.

Parquet enforces no constraint, so each rule becomes a job that returns the
offending rows.  Every audit is a partial aggregation or an anti/semi join on
the rule's key; none compares rows pairwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.functions.durations import LONG_HAUL_SECONDS, ROUTE_SECONDS_SQL, route_durations
from flightbook.functions.joins import broadcast_dimension
from flightbook.functions.money import money
from flightbook.functions.text import norm_email
from flightbook.operators.bookings import LIVE_BOOKING_STATUSES, live_bookings, occupied
from flightbook.operators.fleet import large_planes
from flightbook.sources.schemas import PRIMARY_KEYS

# Allowed values of the enumerated columns (exact text).
PLANE_SIZES = ("SMALL", "LARGE")
MANUFACTURERS = ("Boeing", "Airbus", "Dassault")
SEAT_CLASSES = ("Economy", "Business")
FLIGHT_STATUSES = ("active", "cancelled", "done", "full")
BOOKING_STATUSES = ("active", "done", "systemcancellation", "customercancellation")
FLAGS = (0, 1)


def row_key(*cols: str) -> Column:
    """Key values cast to text and joined by '|'."""
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Each key rule: table, rule name, key columns (in order).
KEY_RULES: list[tuple[str, str, tuple[str, ...]]] = (
    [(t, "pk", k) for t, k in PRIMARY_KEYS.items()] + [("registered_clients", "unique_email", ("email",))])


def repeated_keys(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Key values without nulls that two or more rows hold, with their ``occurrences``.

    Keys hardly repeat, so counting them file by file would save nothing, and a compressed file can hold more keys than a
    task has memory for.  They are dealt out first and counted once.
    """
    return (df.select(*key).dropna().repartition(*key).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def audit_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows, for every primary key and the unique client email."""
    parts = []
    for table, rule, key in KEY_RULES:
        parts.append(repeated_keys(tables[table], key)
                     .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             row_key(*key).alias("row_key"), "occurrences"))
    return _union(parts)


def _key_sql(table, rule, key):
    cols = ", ".join(key)
    keytxt = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in key)
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, {keytxt} AS row_key, COUNT(*)::BIGINT AS occurrences "
            f"FROM {table} WHERE {nn} GROUP BY {cols} HAVING COUNT(*) > 1")


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_key_sql(t, r, k) for t, r, k in KEY_RULES)


def _not_in(col: str, allowed) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~c.isin(*allowed)


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking an enumerated-value, flag or single-owner rule, with the row's key and all columns kept.

    One scan per table: the failing rule names of a row are gathered into an
    array and exploded, so a row breaking two rules gives two rows.
    """
    rules = {
        "planes": [("plane_size", _not_in("plane_size", PLANE_SIZES)),
                   ("manufacturer", _not_in("manufacturer", MANUFACTURERS))],
        "seats": [("seat_class", _not_in("seat_class", SEAT_CLASSES))],
        "flights": [("status", _not_in("status", FLIGHT_STATUSES))],
        "bookings": [("status", _not_in("status", BOOKING_STATUSES)),
                     ("one_owner", F.col("client_email").isNull() == F.col("guest_email").isNull())],
        "booked_seats": [("is_occupied", _not_in("is_occupied", FLAGS))],
        "pilots": [("is_qualified", _not_in("is_qualified", FLAGS))],
        "attendants": [("is_qualified", _not_in("is_qualified", FLAGS))],
    }
    parts = []
    for table, checks in rules.items():
        df = tables[table]
        broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))
        parts.append(df.select(F.lit(table).alias("table_name"), row_key(*PRIMARY_KEYS[table]).alias("row_key"),
                               F.explode(broken).alias("rule")))
    return _union(parts)


def audit_domains(tables: dict[str, DataFrame]) -> DataFrame:
    return domain_violations(tables).select("table_name", "rule", "row_key")


AUDIT_DOMAINS_SQL = """
SELECT 'planes' AS table_name, 'plane_size' AS rule, CAST(plane_id AS VARCHAR) AS row_key FROM planes WHERE plane_size NOT IN ('SMALL', 'LARGE')
UNION ALL SELECT 'planes', 'manufacturer', CAST(plane_id AS VARCHAR) FROM planes WHERE manufacturer NOT IN ('Boeing', 'Airbus', 'Dassault')
UNION ALL SELECT 'seats', 'seat_class', CAST(plane_id AS VARCHAR) || '|' || seat_col || '|' || CAST(seat_row AS VARCHAR) FROM seats WHERE seat_class NOT IN ('Economy', 'Business')
UNION ALL SELECT 'flights', 'status', CAST(flight_id AS VARCHAR) FROM flights WHERE status NOT IN ('active', 'cancelled', 'done', 'full')
UNION ALL SELECT 'bookings', 'status', CAST(booking_id AS VARCHAR) FROM bookings WHERE status NOT IN ('active', 'done', 'systemcancellation', 'customercancellation')
UNION ALL SELECT 'bookings', 'one_owner', CAST(booking_id AS VARCHAR) FROM bookings WHERE (client_email IS NULL) = (guest_email IS NULL)
UNION ALL SELECT 'booked_seats', 'is_occupied', CAST(plane_id AS VARCHAR) || '|' || CAST(booking_id AS VARCHAR) || '|' || seat_col || '|' || CAST(seat_row AS VARCHAR) FROM booked_seats WHERE is_occupied NOT IN (0, 1)
UNION ALL SELECT 'pilots', 'is_qualified', CAST(worker_id AS VARCHAR) FROM pilots WHERE is_qualified NOT IN (0, 1)
UNION ALL SELECT 'attendants', 'is_qualified', CAST(worker_id AS VARCHAR) FROM attendants WHERE is_qualified NOT IN (0, 1)
"""


def _orphans(child: DataFrame, parent: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Child rows whose non-null reference finds no parent row (anti join on the reference)."""
    p = parent.select(*[F.col(pc).alias(cc) for cc, pc in pairs]).distinct()
    cond = F.lit(True)
    for cc, _ in pairs:
        cond = cond & F.col(cc).isNotNull()
    return child.where(cond).join(p, [cc for cc, _ in pairs], "left_anti")


def reference_violations(tables: dict[str, DataFrame], include_no_seats: bool = True) -> DataFrame:
    """Rows whose foreign keys point at nothing (all columns of the row kept), and planes without seats."""
    t = tables
    ap = t["airports"]
    checks = [
        ("routes", "origin", t["routes"], ap, [("origin_id", "airport_id")]),
        ("routes", "destination", t["routes"], ap, [("destination_id", "airport_id")]),
        ("seats", "plane", t["seats"], t["planes"], [("plane_id", "plane_id")]),
        ("flights", "plane", t["flights"], t["planes"], [("plane_id", "plane_id")]),
        ("flights", "origin", t["flights"], ap, [("origin_id", "airport_id")]),
        ("flights", "destination", t["flights"], ap, [("destination_id", "airport_id")]),
        ("bookings", "flight", t["bookings"], t["flights"], [("flight_id", "flight_id")]),
        ("bookings", "client", t["bookings"], t["registered_clients"], [("client_email", "email")]),
        ("booked_seats", "plane", t["booked_seats"], t["planes"], [("plane_id", "plane_id")]),
        ("booked_seats", "booking", t["booked_seats"], t["bookings"], [("booking_id", "booking_id")]),
        ("booked_seats", "seat", t["booked_seats"], t["seats"],
         [("plane_id", "plane_id"), ("seat_col", "seat_col"), ("seat_row", "seat_row")]),
        ("crew_assignments", "flight", t["crew_assignments"], t["flights"], [("flight_id", "flight_id")]),
    ]
    parts = []
    for table, rule, child, parent, pairs in checks:
        bad = _orphans(child, parent, pairs)
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                                row_key(*PRIMARY_KEYS[table]).alias("row_key"),
                                F.to_json(F.struct(*child.columns)).alias("row_json")))
    ca = t["crew_assignments"]
    staff = (t["pilots"].select("worker_id").withColumn("role", F.lit("pilot"))
             .unionByName(t["attendants"].select("worker_id").withColumn("role", F.lit("attendant"))).distinct())
    bad_worker = ca.where(F.col("worker_id").isNotNull()).join(staff, ["role", "worker_id"], "left_anti")
    parts.append(bad_worker.select(F.lit("crew_assignments").alias("table_name"), F.lit("worker").alias("rule"),
                                   row_key(*PRIMARY_KEYS["crew_assignments"]).alias("row_key"),
                                   F.to_json(F.struct(*ca.columns)).alias("row_json")))
    if include_no_seats:
        nos = t["planes"].join(t["seats"].select("plane_id").distinct(), "plane_id", "left_anti")
        parts.append(nos.select(F.lit("planes").alias("table_name"), F.lit("no_seats").alias("rule"),
                                row_key("plane_id").alias("row_key"),
                                F.to_json(F.struct(*t["planes"].columns)).alias("row_json")))
    return _union(parts)


def audit_references(tables: dict[str, DataFrame]) -> DataFrame:
    return reference_violations(tables).select("table_name", "rule", "row_key")


def _ref_sql(table, rule, parent, pairs, key):
    keytxt = " || '|' || ".join(f"CAST(c.{k} AS VARCHAR)" for k in key)
    nn = " AND ".join(f"c.{cc} IS NOT NULL" for cc, _ in pairs)
    cond = " AND ".join(f"p.{pc} = c.{cc}" for cc, pc in pairs)
    return (f"SELECT '{table}' AS table_name, '{rule}' AS rule, {keytxt} AS row_key FROM {table} c "
            f"WHERE {nn} AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE {cond})")


_REF_RULES = [
    ("routes", "origin", "airports", [("origin_id", "airport_id")]),
    ("routes", "destination", "airports", [("destination_id", "airport_id")]),
    ("seats", "plane", "planes", [("plane_id", "plane_id")]),
    ("flights", "plane", "planes", [("plane_id", "plane_id")]),
    ("flights", "origin", "airports", [("origin_id", "airport_id")]),
    ("flights", "destination", "airports", [("destination_id", "airport_id")]),
    ("bookings", "flight", "flights", [("flight_id", "flight_id")]),
    ("bookings", "client", "registered_clients", [("client_email", "email")]),
    ("booked_seats", "plane", "planes", [("plane_id", "plane_id")]),
    ("booked_seats", "booking", "bookings", [("booking_id", "booking_id")]),
    ("booked_seats", "seat", "seats", [("plane_id", "plane_id"), ("seat_col", "seat_col"), ("seat_row", "seat_row")]),
    ("crew_assignments", "flight", "flights", [("flight_id", "flight_id")]),
]

AUDIT_REFERENCES_SQL = "\nUNION ALL\n".join(
    [_ref_sql(t, r, p, pairs, PRIMARY_KEYS[t]) for t, r, p, pairs in _REF_RULES] + [
        "SELECT 'crew_assignments', 'worker', c.role || '|' || CAST(c.worker_id AS VARCHAR) || '|' || CAST(c.flight_id AS VARCHAR) "
        "FROM crew_assignments c WHERE c.worker_id IS NOT NULL AND NOT ("
        "(c.role = 'pilot' AND c.worker_id IN (SELECT worker_id FROM pilots WHERE worker_id IS NOT NULL)) OR "
        "(c.role = 'attendant' AND c.worker_id IN (SELECT worker_id FROM attendants WHERE worker_id IS NOT NULL)))",
        "SELECT 'planes', 'no_seats', CAST(plane_id AS VARCHAR) FROM planes "
        "WHERE plane_id NOT IN (SELECT plane_id FROM seats WHERE plane_id IS NOT NULL)",
    ])


def client_email_collisions(clients: DataFrame) -> DataFrame:
    """Client emails that differ only in case or surrounding white space."""
    return (clients.where(F.col("email").isNotNull())
            .groupBy(norm_email(F.col("email")).alias("email_norm"))
            .agg(F.count(F.lit(1)).alias("accounts"), F.count_distinct("email").alias("variants"))
            .where((F.col("accounts") > 1) & (F.col("variants") > 1)))


CLIENT_EMAIL_COLLISIONS_SQL = r"""
SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_norm, COUNT(*)::BIGINT AS accounts,
  COUNT(DISTINCT email)::BIGINT AS variants
FROM registered_clients WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1 AND COUNT(DISTINCT email) > 1
"""


def staff_id_collisions(pilots: DataFrame, attendants: DataFrame) -> DataFrame:
    """Worker ids present both as a pilot and as a flight attendant."""
    p = pilots.where(F.col("worker_id").isNotNull()).groupBy("worker_id").agg(F.count(F.lit(1)).alias("pilot_rows"))
    a = attendants.where(F.col("worker_id").isNotNull()).groupBy("worker_id").agg(
        F.count(F.lit(1)).alias("attendant_rows"))
    return p.join(a, "worker_id")


STAFF_ID_COLLISIONS_SQL = """
SELECT p.worker_id, p.n AS pilot_rows, a.n AS attendant_rows
FROM (SELECT worker_id, COUNT(*)::BIGINT AS n FROM pilots GROUP BY worker_id) p
JOIN (SELECT worker_id, COUNT(*)::BIGINT AS n FROM attendants GROUP BY worker_id) a ON a.worker_id = p.worker_id
"""


def guest_client_overlap(bookings: DataFrame, clients: DataFrame) -> DataFrame:
    """Guest bookings made under an email of a registered client (case and spaces ignored)."""
    g = (bookings.where(F.col("guest_email").isNotNull())
         .groupBy(norm_email(F.col("guest_email")).alias("email_norm"))
         .agg(F.count(F.lit(1)).alias("guest_bookings")))
    c = (clients.where(F.col("email").isNotNull())
         .groupBy(norm_email(F.col("email")).alias("email_norm"))
         .agg(F.count(F.lit(1)).alias("client_accounts")))
    return g.join(c, "email_norm")


GUEST_CLIENT_OVERLAP_SQL = r"""
WITH g AS (SELECT lower(regexp_replace(guest_email, '^\s+|\s+$', '', 'g')) AS e, COUNT(*)::BIGINT AS n
           FROM bookings WHERE guest_email IS NOT NULL GROUP BY 1),
c AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e, COUNT(*)::BIGINT AS n
      FROM registered_clients WHERE email IS NOT NULL GROUP BY 1)
SELECT g.e AS email_norm, g.n AS guest_bookings, c.n AS client_accounts FROM g JOIN c ON c.e = g.e
"""


def cancellation_cascade_audit(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Live bookings on cancelled flights."""
    cf = flights.where(F.col("status") == "cancelled").select("flight_id")
    return (bookings.where(F.col("status").isin(*LIVE_BOOKING_STATUSES)).join(cf, "flight_id", "left_semi")
            .select("booking_id", "flight_id", "status", money(F.col("total")).cast("decimal(14,2)").alias("total")))


CANCELLATION_CASCADE_AUDIT_SQL = """
SELECT b.booking_id, b.flight_id, b.status, CAST(ROUND(b.total, 2) AS DECIMAL(14,2)) AS total
FROM bookings b WHERE b.status IN ('active', 'done')
  AND b.flight_id IN (SELECT flight_id FROM flights WHERE status = 'cancelled')
"""


def released_seat_audit(bookings: DataFrame, booked_seats: DataFrame) -> DataFrame:
    """Occupied seat rows of cancelled bookings."""
    c = bookings.where(F.col("status").isin("customercancellation", "systemcancellation")).select(
        "booking_id", "status")
    return occupied(booked_seats).join(c, "booking_id").select(
        "plane_id", "booking_id", "seat_row", "seat_col", "status")


RELEASED_SEAT_AUDIT_SQL = """
SELECT bs.plane_id, bs.booking_id, bs.seat_row, bs.seat_col, b.status
FROM booked_seats bs JOIN bookings b ON b.booking_id = bs.booking_id
WHERE bs.is_occupied = 1 AND b.status IN ('customercancellation', 'systemcancellation')
"""


def booking_time_anomalies(bookings: DataFrame, flights: DataFrame, as_of: datetime) -> DataFrame:
    """Bookings of unknown flights, booked after departure, or booked after the snapshot."""
    x = bookings.select("booking_id", "flight_id", "booked_ts").join(
        flights.select("flight_id", "departure_ts", F.lit(True).alias("known")), "flight_id", "left")
    kinds = F.array_compact(F.array(
        F.when(F.col("known").isNull(), F.lit("unknown_flight")),
        F.when(F.col("booked_ts") > F.col("departure_ts"), F.lit("after_departure")),
        F.when(F.col("booked_ts") > F.lit(as_of), F.lit("after_snapshot"))))
    return x.select("booking_id", F.explode(kinds).alias("anomaly"), "booked_ts", "departure_ts")


BOOKING_TIME_ANOMALIES_SQL = """
SELECT b.booking_id, 'unknown_flight' AS anomaly, b.booked_ts, NULL::TIMESTAMP AS departure_ts FROM bookings b
WHERE b.flight_id IS NULL OR b.flight_id NOT IN (SELECT flight_id FROM flights)
UNION ALL
SELECT b.booking_id, 'after_departure', b.booked_ts, f.departure_ts FROM bookings b JOIN flights f ON f.flight_id = b.flight_id
WHERE b.booked_ts > f.departure_ts
UNION ALL
SELECT b.booking_id, 'after_snapshot', b.booked_ts, f.departure_ts FROM bookings b LEFT JOIN flights f ON f.flight_id = b.flight_id
WHERE b.booked_ts > TIMESTAMP '2026-01-15 12:00:00'
"""


def overbooked_flights(flights: DataFrame, seats: DataFrame, bookings: DataFrame,
                       booked_seats: DataFrame) -> DataFrame:
    """Flights whose live bookings hold more tickets or occupied rows than the plane has seats."""
    cap = seats.groupBy("plane_id").agg(F.count(F.lit(1)).alias("capacity"))
    live = live_bookings(bookings).select("booking_id", "flight_id", "quantity")
    rows = (occupied(booked_seats).groupBy("booking_id").agg(F.count(F.lit(1)).alias("r"))
            .join(live.select("booking_id", "flight_id"), "booking_id")
            .groupBy("flight_id").agg(F.sum("r").alias("occupied_rows")))
    tickets = live.groupBy("flight_id").agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("tickets"))
    x = (flights.select("flight_id", "plane_id").join(cap, "plane_id", "left")
         .join(tickets, "flight_id", "left").join(rows, "flight_id", "left")
         .select("flight_id", F.coalesce("capacity", F.lit(0)).cast("bigint").alias("capacity"),
                 F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"),
                 F.coalesce("occupied_rows", F.lit(0)).cast("bigint").alias("occupied_rows")))
    return x.where((F.col("tickets") > F.col("capacity")) | (F.col("occupied_rows") > F.col("capacity")))


OVERBOOKED_FLIGHTS_SQL = """
WITH cap AS (SELECT plane_id, COUNT(*) AS c FROM seats GROUP BY plane_id),
live AS (SELECT * FROM bookings WHERE status IN ('active', 'done')),
t AS (SELECT flight_id, SUM(COALESCE(quantity, 0)) AS t FROM live GROUP BY flight_id),
r AS (SELECT l.flight_id, COUNT(*) AS r FROM booked_seats bs JOIN live l ON l.booking_id = bs.booking_id
      WHERE bs.is_occupied = 1 GROUP BY l.flight_id),
x AS (SELECT f.flight_id, COALESCE(cap.c, 0)::BIGINT AS capacity, COALESCE(t.t, 0)::BIGINT AS tickets,
        COALESCE(r.r, 0)::BIGINT AS occupied_rows
      FROM flights f LEFT JOIN cap ON cap.plane_id = f.plane_id LEFT JOIN t ON t.flight_id = f.flight_id
      LEFT JOIN r ON r.flight_id = f.flight_id)
SELECT * FROM x WHERE tickets > capacity OR occupied_rows > capacity
"""


def double_sold_seats(flights: DataFrame, bookings: DataFrame, booked_seats: DataFrame) -> DataFrame:
    """Seats held at once by two or more live bookings of the same flight.

    Holders are counted per seat first; only seats with two or more holders
    have their booking ids gathered.
    """
    holders = (occupied(booked_seats).select("booking_id", "plane_id", "seat_row", "seat_col")
               .join(live_bookings(bookings).select("booking_id", "flight_id"), "booking_id")
               .join(flights.select("flight_id", "plane_id"), ["flight_id", "plane_id"])
               .select("flight_id", "seat_row", "seat_col", "booking_id").distinct())
    return (holders.groupBy("flight_id", "seat_row", "seat_col")
            .agg(F.count(F.lit(1)).alias("holders"), F.array_sort(F.collect_list("booking_id")).alias("booking_ids"))
            .where(F.col("holders") >= 2))


DOUBLE_SOLD_SEATS_SQL = """
WITH h AS (SELECT DISTINCT b.flight_id, bs.seat_row, bs.seat_col, bs.booking_id
           FROM booked_seats bs JOIN bookings b ON b.booking_id = bs.booking_id AND b.status IN ('active', 'done')
           JOIN flights f ON f.flight_id = b.flight_id AND f.plane_id = bs.plane_id
           WHERE bs.is_occupied = 1)
SELECT flight_id, seat_row, seat_col, COUNT(*)::BIGINT AS holders, list_sort(list(booking_id)) AS booking_ids
FROM h GROUP BY ALL HAVING COUNT(*) >= 2
"""


def booking_quantity_mismatch(bookings: DataFrame, booked_seats: DataFrame) -> DataFrame:
    """Bookings whose ticket count is missing or differs from their seat rows."""
    rows = booked_seats.groupBy("booking_id").agg(F.count(F.lit(1)).alias("seat_rows"),
                                                  F.count_if(F.col("is_occupied") == 1).alias("occupied_rows"))
    x = (bookings.select("booking_id", "status", "quantity").join(rows, "booking_id", "left")
         .select("booking_id", "status", "quantity",
                 F.coalesce("seat_rows", F.lit(0)).cast("bigint").alias("seat_rows"),
                 F.coalesce("occupied_rows", F.lit(0)).cast("bigint").alias("occupied_rows")))
    return x.where(F.col("quantity").isNull() | (F.col("quantity") != F.col("seat_rows")))


BOOKING_QUANTITY_MISMATCH_SQL = """
WITH r AS (SELECT booking_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_occupied = 1) AS o FROM booked_seats GROUP BY 1)
SELECT b.booking_id, b.status, b.quantity, COALESCE(r.n, 0)::BIGINT AS seat_rows, COALESCE(r.o, 0)::BIGINT AS occupied_rows
FROM bookings b LEFT JOIN r ON r.booking_id = b.booking_id
WHERE b.quantity IS NULL OR b.quantity <> COALESCE(r.n, 0)
"""

# Crew required per flight by plane size: (pilots, attendants).
CREW_LARGE = (3, 6)
CREW_SMALL = (2, 3)


def crew_counts(crew_assignments: DataFrame) -> DataFrame:
    """Distinct pilots and attendants per flight."""
    return (crew_assignments.select("flight_id", "role", "worker_id").distinct()
            .groupBy("flight_id").agg(F.count_if(F.col("role") == "pilot").alias("pilots"),
                                      F.count_if(F.col("role") == "attendant").alias("attendants")))


def crew_complement_audit(flights: DataFrame, seats: DataFrame, crew_assignments: DataFrame) -> DataFrame:
    """Flights not cancelled whose crew counts differ from what the plane size requires."""
    lp = large_planes(seats).withColumn("is_large", F.lit(True))
    x = (flights.where(F.col("status") != "cancelled").select("flight_id", "plane_id")
         .join(lp, "plane_id", "left").join(crew_counts(crew_assignments), "flight_id", "left"))
    is_large = F.coalesce(F.col("is_large"), F.lit(False))
    rp = F.when(is_large, F.lit(CREW_LARGE[0])).otherwise(F.lit(CREW_SMALL[0]))
    ra = F.when(is_large, F.lit(CREW_LARGE[1])).otherwise(F.lit(CREW_SMALL[1]))
    out = x.select("flight_id", is_large.alias("is_large"),
                   F.coalesce("pilots", F.lit(0)).cast("bigint").alias("pilots"),
                   F.coalesce("attendants", F.lit(0)).cast("bigint").alias("attendants"),
                   rp.cast("int").alias("required_pilots"), ra.cast("int").alias("required_attendants"))
    return out.where((F.col("pilots") != F.col("required_pilots"))
                     | (F.col("attendants") != F.col("required_attendants")))


CREW_COMPLEMENT_AUDIT_SQL = """
WITH lp AS (SELECT DISTINCT plane_id FROM seats WHERE lower(seat_class) = 'business'),
c AS (SELECT flight_id, COUNT(*) FILTER (WHERE role = 'pilot') AS p, COUNT(*) FILTER (WHERE role = 'attendant') AS a
      FROM (SELECT DISTINCT flight_id, role, worker_id FROM crew_assignments) GROUP BY flight_id),
x AS (SELECT f.flight_id, lp.plane_id IS NOT NULL AS is_large, COALESCE(c.p, 0)::BIGINT AS pilots,
        COALESCE(c.a, 0)::BIGINT AS attendants,
        CAST(CASE WHEN lp.plane_id IS NOT NULL THEN 3 ELSE 2 END AS INTEGER) AS required_pilots,
        CAST(CASE WHEN lp.plane_id IS NOT NULL THEN 6 ELSE 3 END AS INTEGER) AS required_attendants
      FROM flights f LEFT JOIN lp ON lp.plane_id = f.plane_id LEFT JOIN c ON c.flight_id = f.flight_id
      WHERE f.status <> 'cancelled')
SELECT * FROM x WHERE pilots <> required_pilots OR attendants <> required_attendants
"""


def long_haul_violations(flights: DataFrame, routes: DataFrame, seats: DataFrame, crew_assignments: DataFrame,
                         pilots: DataFrame, attendants: DataFrame) -> DataFrame:
    """Long-haul flights on a small plane or with crew not qualified for long haul."""
    dur = broadcast_dimension(route_durations(routes))
    longf = (flights.where(F.col("status") != "cancelled").join(dur, ["origin_id", "destination_id"])
             .where(F.col("duration_s") > LONG_HAUL_SECONDS).select("flight_id", "plane_id"))
    small = (longf.join(large_planes(seats), "plane_id", "left_anti")
             .select("flight_id", F.lit("small_plane").alias("violation"), F.lit(None).cast("bigint").alias("worker_id")))
    qualified = (pilots.where(F.col("is_qualified") == 1).select("worker_id").withColumn("role", F.lit("pilot"))
                 .unionByName(attendants.where(F.col("is_qualified") == 1).select("worker_id")
                              .withColumn("role", F.lit("attendant"))).distinct())
    crew = (crew_assignments.where(F.col("role").isin("pilot", "attendant"))
            .select("flight_id", "role", "worker_id").distinct()
            .join(longf.select("flight_id"), "flight_id", "left_semi")
            .join(qualified, ["role", "worker_id"], "left_anti")
            .select("flight_id", F.concat(F.lit("unqualified_"), F.col("role")).alias("violation"), "worker_id"))
    return small.unionByName(crew)


LONG_HAUL_VIOLATIONS_SQL = f"""
WITH rd AS ({ROUTE_SECONDS_SQL}),
lf AS (SELECT f.flight_id, f.plane_id FROM flights f JOIN rd ON rd.origin_id = f.origin_id AND rd.destination_id = f.destination_id
       WHERE f.status <> 'cancelled' AND rd.duration_s > 21600),
q AS (SELECT worker_id, 'pilot' AS role FROM pilots WHERE is_qualified = 1
      UNION SELECT worker_id, 'attendant' FROM attendants WHERE is_qualified = 1)
SELECT flight_id, 'small_plane' AS violation, NULL::BIGINT AS worker_id FROM lf
WHERE plane_id NOT IN (SELECT plane_id FROM seats WHERE lower(seat_class) = 'business' AND plane_id IS NOT NULL)
UNION ALL
SELECT DISTINCT ca.flight_id, 'unqualified_' || ca.role, ca.worker_id FROM crew_assignments ca
WHERE ca.role IN ('pilot', 'attendant') AND ca.flight_id IN (SELECT flight_id FROM lf)
  AND NOT EXISTS (SELECT 1 FROM q WHERE q.worker_id = ca.worker_id AND q.role = ca.role)
"""
