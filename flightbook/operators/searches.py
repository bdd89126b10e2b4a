"""Answers to search forms that give any mix of origin, destination and dates."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.durations import strip_ws
from flightbook.functions.money import MONEY, money
from flightbook.operators.flights import swept_status, with_business_flag

# Forms that give the same airports are answered by one join on those and on the part of the departure date named here.
# Forms with dates only meet flights day by day, so every pair is a hit; an airport narrows flights down to a month's.
GIVEN_AIRPORTS = {("origin_id", "destination_id"): "yyyy-MM", ("origin_id",): "yyyy-MM", ("destination_id",): "yyyy-MM",
                  (): "yyyy-MM-dd"}


def read_search_forms(searches: DataFrame, as_of: datetime) -> DataFrame:
    """The forms with trimmed dates, blank ones null, and the ``reason`` why a form is rejected.

    'start_date': given, but no real date written YYYY-MM-DD; 'past': before the day of ``as_of``; 'empty': neither an
    airport nor a date is given.  The end date is not checked.
    """
    date = lambda c: F.when(strip_ws(F.col(c)) != "", strip_ws(F.col(c))).alias(c)
    forms = searches.select("search_id", (F.coalesce("is_admin", F.lit(0)) == 1).alias("is_admin"), "origin_id",
                            "destination_id", date("start_date"), date("end_date"))
    start = F.when(F.col("start_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.col("start_date").try_cast("date"))
    given = [F.col(c).isNotNull() for c in ("origin_id", "destination_id", "start_date", "end_date")]
    return forms.withColumn("reason", F.when(F.col("start_date").isNotNull() & start.isNull(), "start_date")
                            .when(start < F.lit(as_of.date()), "past").when(~reduce(lambda a, b: a | b, given), "empty"))


def answer_flight_searches(searches: DataFrame, flights: DataFrame, airports: DataFrame, seats: DataFrame,
                           as_of: datetime) -> DataFrame:
    """One row per search and flight found, and one row with the reason per rejected search.

    Customers find bookable flights, administrators all flights with their swept status.  Both airports must exist.  Dates
    are inclusive; an end date is compared as text, so an unreadable one still bounds the flights in text order.
    """
    forms = read_search_forms(searches, as_of)
    known = airports.select("airport_id").distinct()
    found_flights = (
        with_business_flag(flights, seats)
        .join(known.withColumnRenamed("airport_id", "origin_id"), "origin_id", "left_semi")
        .join(known.withColumnRenamed("airport_id", "destination_id"), "destination_id", "left_semi")
        .select("flight_id", "origin_id", "destination_id", "departure_ts",
                swept_status(F.col("status"), F.col("departure_ts"), as_of).alias("status"),
                money(F.col("economy_price")).alias("economy_price"),
                F.when(F.col("has_business"), money(F.col("business_price"))).alias("business_price"),
                F.date_format("departure_ts", "yyyy-MM-dd").alias("day")))
    # The days on which flights depart: as many as the calendar has, whatever the number of flights.
    days = sorted(r.day for r in found_flights.select("day").distinct().collect())
    columns = ["search_id", "reason", "flight_id", "departure_ts", "status", "economy_price", "business_price"]
    parts = [forms.where(F.col("reason").isNotNull()).select(
        "search_id", "reason", F.lit(None).cast("bigint").alias("flight_id"),
        F.lit(None).cast("timestamp_ntz").alias("departure_ts"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast(MONEY).alias("economy_price"), F.lit(None).cast(MONEY).alias("business_price"))]
    for keys, period in GIVEN_AIRPORTS.items():
        periods = F.split(F.lit(",".join(sorted({d[:len(period)] for d in days}))), ",")
        asked = forms.where(F.col("reason").isNull())
        for c in ("origin_id", "destination_id"):
            asked = asked.where(F.col(c).isNotNull() if c in keys else F.col(c).isNull())
        # A date within the bounds begins with a period within them.
        start, end = F.substring("start_date", 1, len(period)), F.col("end_date")
        asked = asked.select("search_id", "is_admin", "reason", "start_date", "end_date", *keys, F.explode(F.filter(
            periods, lambda p: F.coalesce(p >= start, F.lit(True)) & F.coalesce(p <= end, F.lit(True)))).alias("period"))
        hits = asked.join(found_flights.withColumn("period", F.substring("day", 1, len(period))), [*keys, "period"])
        parts.append(hits.where(
            F.coalesce(F.col("day") >= F.col("start_date"), F.lit(True))
            & F.coalesce(F.col("day") <= F.col("end_date"), F.lit(True))
            & (F.col("is_admin") | ((F.col("status") == "active") & (F.col("departure_ts") > F.lit(as_of))))).select(*columns))
    return reduce(DataFrame.unionByName, parts)


ANSWER_FLIGHT_SEARCHES_SQL = r"""
WITH s AS (SELECT search_id, COALESCE(is_admin, 0) = 1 AS is_admin, origin_id, destination_id,
             NULLIF(regexp_replace(start_date, '^\s+|\s+$', '', 'g'), '') AS a,
             NULLIF(regexp_replace(end_date, '^\s+|\s+$', '', 'g'), '') AS b FROM flight_searches),
r AS (SELECT *, CASE WHEN regexp_full_match(a, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(a AS DATE) END AS d FROM s),
j AS (SELECT *, CASE WHEN a IS NOT NULL AND d IS NULL THEN 'start_date' WHEN d < DATE '2026-01-15' THEN 'past'
                     WHEN COALESCE(CAST(origin_id AS VARCHAR), CAST(destination_id AS VARCHAR), a, b) IS NULL THEN 'empty'
                END AS reason FROM r),
f AS (SELECT *, strftime(departure_ts, '%Y-%m-%d') AS day,
        CASE WHEN status IN ('active', 'full') AND departure_ts <= TIMESTAMP '2026-01-15 12:00:00' THEN 'done' ELSE status END AS swept,
        plane_id IN (SELECT plane_id FROM seats WHERE lower(seat_class) = 'business') AS large FROM flights
      WHERE origin_id IN (SELECT airport_id FROM airports) AND destination_id IN (SELECT airport_id FROM airports))
SELECT search_id, reason, NULL::BIGINT AS flight_id, NULL::TIMESTAMP AS departure_ts, NULL AS status,
  NULL::DECIMAL(12,2) AS economy_price, NULL::DECIMAL(12,2) AS business_price FROM j WHERE reason IS NOT NULL
UNION ALL
SELECT j.search_id, NULL, f.flight_id, f.departure_ts, f.swept, CAST(ROUND(f.economy_price, 2) AS DECIMAL(12,2)),
  CASE WHEN f.large THEN CAST(ROUND(f.business_price, 2) AS DECIMAL(12,2)) END
FROM j JOIN f ON (j.origin_id IS NULL OR j.origin_id = f.origin_id)
  AND (j.destination_id IS NULL OR j.destination_id = f.destination_id) AND (j.a IS NULL OR f.day >= j.a)
  AND (j.b IS NULL OR f.day <= j.b)
  AND (j.is_admin OR (f.status = 'active' AND f.departure_ts > TIMESTAMP '2026-01-15 12:00:00'))
WHERE j.reason IS NULL
"""
