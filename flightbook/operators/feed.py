"""Analytics over the booking-request feed: lateness, demand and activity.

Requests are de-duplicated on their id first (one shuffle on a uniformly
spread key); every grouping after that combines partial counts on the
executors, so a hot flight or a bulk account does not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightbook.functions.durations import strip_ws
from flightbook.functions.text import SEAT_LABEL_PATTERN, clean_label, norm_email
from flightbook.operators.bookings import distinct_requests

# A request received more than this many seconds after its client time is late.
LATE_AFTER_SECONDS = 3600


def late_request_audit(requests: DataFrame) -> DataFrame:
    """Per arrival day: requests, missing client times, late and early ones, and the worst lateness."""
    r = distinct_requests(requests)
    lateness_us = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("received_ts"))
    g = r.groupBy(F.col("received_ts").cast("date").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("event_ts").isNull()).alias("missing_event_time"),
        F.count_if(lateness_us > LATE_AFTER_SECONDS * 1_000_000).alias("late"),
        F.count_if(F.col("event_ts") > F.col("received_ts")).alias("early"),
        F.max(lateness_us).alias("max_us"))
    # Whole seconds, truncated toward zero.
    secs = F.when(F.col("max_us") >= 0, F.floor(F.col("max_us") / 1_000_000)).otherwise(
        F.ceil(F.col("max_us") / 1_000_000))
    return g.select("arrival_date", "requests", "missing_event_time", "late", "early",
                    secs.cast("bigint").alias("max_lateness_s"))


LATE_REQUEST_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
x AS (SELECT CAST(received_ts AS DATE) AS arrival_date, event_ts, received_ts,
        epoch_us(received_ts) - epoch_us(event_ts) AS lat FROM r)
SELECT arrival_date, COUNT(*)::BIGINT AS requests, COUNT(*) FILTER (WHERE event_ts IS NULL)::BIGINT AS missing_event_time,
  COUNT(*) FILTER (WHERE lat > 3600000000)::BIGINT AS late, COUNT(*) FILTER (WHERE event_ts > received_ts)::BIGINT AS early,
  CAST(trunc(MAX(lat) / 1000000.0) AS BIGINT) AS max_lateness_s
FROM x GROUP BY arrival_date
"""


def requested_seats(requests: DataFrame) -> DataFrame:
    """(request, flight, row, column) for every well-formed label of a book request, once per request.

    A seat named twice is dropped within its request's list, so no table of all requested seats is searched for repeats.
    """
    r = distinct_requests(requests.where(F.lower(strip_ws(F.col("kind"))) == "book"))
    labels = F.filter(F.transform("seats", clean_label), lambda label: label.rlike(SEAT_LABEL_PATTERN))
    seats = F.array_distinct(F.transform(labels, lambda label: F.struct(
        F.regexp_extract(label, SEAT_LABEL_PATTERN, 1).try_cast("int").alias("seat_row"),
        F.regexp_extract(label, SEAT_LABEL_PATTERN, 2).alias("seat_col"))))
    return (r.select("request_id", "flight_id", F.explode(seats).alias("seat"))
            .select("request_id", "flight_id", "seat.seat_row", "seat.seat_col")
            .where(F.col("seat_row").isNotNull()))


def seat_demand(requests: DataFrame) -> DataFrame:
    """How many distinct booking requests asked for each seat of each flight."""
    return (requested_seats(requests).groupBy("flight_id", "seat_row", "seat_col")
            .agg(F.count(F.lit(1)).alias("requests")))


SEAT_DEMAND_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests
           WHERE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'book'),
l AS (SELECT request_id, flight_id, upper(regexp_replace(unnest(seats), '^\s+|\s+$', '', 'g')) AS lab FROM r),
s AS (SELECT DISTINCT request_id, flight_id, TRY_CAST(regexp_extract(lab, '^([0-9]+)([A-Z])$', 1) AS INTEGER) AS seat_row,
        regexp_extract(lab, '^([0-9]+)([A-Z])$', 2) AS seat_col
      FROM l WHERE regexp_matches(lab, '^[0-9]+[A-Z]$'))
SELECT flight_id, seat_row, seat_col, COUNT(*)::BIGINT AS requests FROM s WHERE seat_row IS NOT NULL GROUP BY ALL
"""

TOP_FLIGHTS = 20


def most_requested_flights(requests: DataFrame, top: int = TOP_FLIGHTS) -> DataFrame:
    """The flights with the most booking requests, ranked (ties share a rank and may exceed ``top``).

    The cut-off is the ``top``-th largest request count, found with a
    distributed top-k (each partition keeps its best ``top`` rows).  Ranks
    come from the histogram of the few counts at or above it, so no window
    ever runs over all flights in one partition.
    """
    r = distinct_requests(requests.where((F.lower(strip_ws(F.col("kind"))) == "book") & F.col("flight_id").isNotNull()))
    per = r.groupBy("flight_id").agg(F.count(F.lit(1)).alias("requests"),
                                     F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("bigint").alias("tickets"))
    cut = per.orderBy(F.col("requests").desc()).limit(top).agg(F.min("requests").alias("cut")).first()["cut"]
    if cut is None:
        return per.limit(0).withColumn("rank", F.lit(0))
    head = per.where(F.col("requests") >= F.lit(cut))
    hist = head.groupBy("requests").agg(F.count(F.lit(1)).alias("flights"))
    above = F.sum("flights").over(Window.orderBy(F.col("requests").desc())
                                  .rowsBetween(Window.unboundedPreceding, -1))
    ranks = hist.select("requests", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("rank"))
    return head.join(F.broadcast(ranks), "requests").select("flight_id", "requests", "tickets", "rank")


MOST_REQUESTED_FLIGHTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests
           WHERE lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) = 'book' AND flight_id IS NOT NULL),
p AS (SELECT flight_id, COUNT(*)::BIGINT AS requests, SUM(COALESCE(quantity, 0))::BIGINT AS tickets FROM r GROUP BY 1),
k AS (SELECT *, CAST(RANK() OVER (ORDER BY requests DESC) AS INTEGER) AS rank FROM p)
SELECT * FROM k WHERE rank <= 20
"""


def owner_request_activity(requests: DataFrame) -> DataFrame:
    """Per normalized customer email: book and cancel requests, seats asked for, first and last arrival."""
    r = distinct_requests(requests).withColumn("email", norm_email(F.col("email")))
    kind = F.lower(strip_ws(F.col("kind")))
    return (r.where(F.col("email").isNotNull() & (F.col("email") != ""))
            .groupBy("email").agg(
                F.count_if(kind == "book").alias("book_requests"),
                F.count_if(kind == "cancel").alias("cancel_requests"),
                F.sum(F.when((kind == "book") & F.col("seats").isNotNull(), F.size(F.col("seats"))).otherwise(0))
                .cast("bigint").alias("seats_requested"),
                F.min("received_ts").alias("first_received"), F.max("received_ts").alias("last_received")))


OWNER_REQUEST_ACTIVITY_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
             lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS k FROM booking_requests)
SELECT e AS email, COUNT(*) FILTER (WHERE k = 'book')::BIGINT AS book_requests,
  COUNT(*) FILTER (WHERE k = 'cancel')::BIGINT AS cancel_requests,
  SUM(CASE WHEN k = 'book' THEN COALESCE(len(seats), 0) ELSE 0 END)::BIGINT AS seats_requested,
  MIN(received_ts) AS first_received, MAX(received_ts) AS last_received
FROM r WHERE e IS NOT NULL AND e <> '' GROUP BY e
"""
