"""Route network: durations, missing pairs, zone estimates and link rows.

Airports and routes are dimensions bounded by the number of airports (and
their pairs), so they are broadcast after a size check; flights, the fact
table, are never broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.functions.durations import (LONG_HAUL_SECONDS, ROUTE_ROWS_SQL, ROUTE_SECONDS_SQL,
                                           parse_route_durations, route_durations)
from flightbook.functions.joins import broadcast_dimension


def normalize_route_durations(routes: DataFrame) -> DataFrame:
    """Every routes row with its duration parsed to seconds and the long-haul flag."""
    return parse_route_durations(routes)


NORMALIZE_ROUTE_DURATIONS_SQL = f"""
SELECT origin_id, destination_id, duration, secs AS duration_s,
       CASE WHEN secs IS NULL THEN NULL ELSE secs > 21600 END AS is_long
FROM ({ROUTE_ROWS_SQL})
"""


def complete_routes(airports: DataFrame, routes: DataFrame) -> DataFrame:
    """Every ordered pair of distinct airports plus any other routed pair.

    Pairs present in routes keep their smallest readable duration; missing
    pairs are added with duration 0.  The pair grid is a theta join of the
    airport dimension with itself (its size is the output size), the routed
    pairs are one row per pair after a partial aggregation.
    """
    ids = airports.select("airport_id").distinct()
    a = broadcast_dimension(ids.withColumnRenamed("airport_id", "destination_id"))
    grid = ids.withColumnRenamed("airport_id", "origin_id").join(a, F.col("origin_id") != F.col("destination_id"))
    parsed = parse_route_durations(routes)
    present = (parsed.groupBy("origin_id", "destination_id")
               .agg(F.min("duration_s").alias("duration_s"))
               .withColumn("added", F.lit(False)))
    missing = (grid.join(present, ["origin_id", "destination_id"], "left_anti")
               .withColumn("duration_s", F.lit(0).cast("bigint")).withColumn("added", F.lit(True)))
    return present.unionByName(missing).select("origin_id", "destination_id", "duration_s", "added")


# Zones of the duration matrix: which countries form each zone.
ZONES = {
    "EU": ["United Kingdom", "France", "Germany", "Netherlands", "Spain", "Italy", "Switzerland", "Austria",
           "Greece"],
    "ME": ["Israel", "United Arab Emirates", "Turkey", "Egypt"],
    "AS": ["China", "Japan", "Singapore"],
    "NA": ["United States", "Canada"],
}

# Flight minutes between zones (symmetric); any other pair takes DEFAULT_ZONE_MINUTES.
ZONE_MINUTES = {
    ("EU", "EU"): 135, ("EU", "ME"): 240, ("EU", "AS"): 690, ("EU", "NA"): 525,
    ("ME", "ME"): 180, ("ME", "AS"): 780, ("ME", "NA"): 720,
    ("AS", "AS"): 270, ("NA", "NA"): 300,
}
DEFAULT_ZONE_MINUTES = 360
SAME_COUNTRY_MINUTES = 60


def zone_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    countries = spark.createDataFrame(
        [(c, z) for z, cs in ZONES.items() for c in cs], "country string, zone string")
    pairs = [(a, b, m) for (a, b), m in ZONE_MINUTES.items()]
    pairs += [(b, a, m) for (a, b), m in ZONE_MINUTES.items() if a != b]
    matrix = spark.createDataFrame(pairs, "zone_a string, zone_b string, minutes int")
    return countries, matrix


COMPLETE_ROUTES_SQL = f"""
WITH present AS (SELECT origin_id, destination_id, MIN(secs) AS duration_s, false AS added
                 FROM ({ROUTE_ROWS_SQL}) GROUP BY origin_id, destination_id)
SELECT * FROM present
UNION ALL
SELECT a.airport_id, b.airport_id, 0, true
FROM (SELECT DISTINCT airport_id FROM airports) a, (SELECT DISTINCT airport_id FROM airports) b
WHERE a.airport_id <> b.airport_id
  AND NOT EXISTS (SELECT 1 FROM present p WHERE p.origin_id = a.airport_id AND p.destination_id = b.airport_id)
"""


def estimate_route_durations(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Every distinct routed pair with a duration from its two countries' zones."""
    spark = routes.sparkSession
    countries, matrix = zone_tables(spark)
    ap = broadcast_dimension(airports.select("airport_id", "country"))
    o = ap.select(F.col("airport_id").alias("origin_id"), F.col("country").alias("o_country"))
    d = ap.select(F.col("airport_id").alias("destination_id"), F.col("country").alias("d_country"))
    pairs = routes.select("origin_id", "destination_id").distinct()
    z = F.broadcast(countries)
    x = (pairs.join(o, "origin_id", "left").join(d, "destination_id", "left")
         .join(z.select(F.col("country").alias("o_country"), F.col("zone").alias("zone_a")), "o_country", "left")
         .join(z.select(F.col("country").alias("d_country"), F.col("zone").alias("zone_b")), "d_country", "left")
         .join(F.broadcast(matrix), ["zone_a", "zone_b"], "left"))
    minutes = (F.when(F.col("o_country").isNotNull() & (F.col("o_country") == F.col("d_country")),
                      F.lit(SAME_COUNTRY_MINUTES))
               .otherwise(F.coalesce(F.col("minutes"), F.lit(DEFAULT_ZONE_MINUTES))))
    secs = (minutes * 60).cast("bigint")
    return x.select("origin_id", "destination_id", secs.alias("duration_s"),
                    (secs > LONG_HAUL_SECONDS).alias("is_long"))


ESTIMATE_ROUTE_DURATIONS_SQL = """
WITH z(country, zone) AS (VALUES
  ('United Kingdom', 'EU'), ('France', 'EU'), ('Germany', 'EU'), ('Netherlands', 'EU'), ('Spain', 'EU'),
  ('Italy', 'EU'), ('Switzerland', 'EU'), ('Austria', 'EU'), ('Greece', 'EU'),
  ('Israel', 'ME'), ('United Arab Emirates', 'ME'), ('Turkey', 'ME'), ('Egypt', 'ME'),
  ('China', 'AS'), ('Japan', 'AS'), ('Singapore', 'AS'), ('United States', 'NA'), ('Canada', 'NA')),
m(a, b, minutes) AS (VALUES ('EU','EU',135), ('EU','ME',240), ('EU','AS',690), ('EU','NA',525), ('ME','ME',180),
  ('ME','AS',780), ('ME','NA',720), ('AS','AS',270), ('NA','NA',300)),
p AS (SELECT DISTINCT r.origin_id, r.destination_id, o.country AS oc, d.country AS dc
      FROM routes r LEFT JOIN airports o ON o.airport_id = r.origin_id
      LEFT JOIN airports d ON d.airport_id = r.destination_id),
s AS (SELECT p.origin_id, p.destination_id,
        CASE WHEN p.oc IS NOT NULL AND p.oc = p.dc THEN 60
             ELSE COALESCE((SELECT minutes FROM m WHERE (m.a = zo.zone AND m.b = zd.zone) OR (m.b = zo.zone AND m.a = zd.zone)), 360)
        END * 60 AS duration_s
      FROM p LEFT JOIN z zo ON zo.country = p.oc LEFT JOIN z zd ON zd.country = p.dc)
SELECT origin_id, destination_id, CAST(duration_s AS BIGINT) AS duration_s, duration_s > 21600 AS is_long FROM s
"""


def backfill_route_airports(routes: DataFrame, route_airports: DataFrame | None = None) -> DataFrame:
    """The route-to-airport link table with each route's (origin, destination, origin) row present.

    ``route_airports`` holds the existing link rows (origin_id,
    destination_id, airport_id); when absent the table starts empty.  Rows
    that were missing are returned with ``added`` true.
    """
    wanted = (routes.select("origin_id", "destination_id").distinct()
              .withColumn("airport_id", F.col("origin_id")))
    if route_airports is None:
        existing = wanted.limit(0)
    else:
        existing = route_airports.select("origin_id", "destination_id", "airport_id")
    missing = wanted.join(existing, ["origin_id", "destination_id", "airport_id"], "left_anti")
    return (existing.withColumn("added", F.lit(False))
            .unionByName(missing.withColumn("added", F.lit(True))))


def airport_daily_traffic(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Departures and arrivals per airport and day over flights not cancelled."""
    live = flights.where(F.col("status") != "cancelled")
    dur = broadcast_dimension(route_durations(routes))
    dep = live.select(F.col("origin_id").alias("airport_id"),
                      F.col("departure_ts").cast("date").alias("day"),
                      F.lit(1).alias("d"), F.lit(0).alias("a"))
    arr = (live.join(dur, ["origin_id", "destination_id"])
           .select(F.col("destination_id").alias("airport_id"),
                   (F.col("departure_ts") + F.make_dt_interval(secs=F.col("duration_s"))).cast("date").alias("day"),
                   F.lit(0).alias("d"), F.lit(1).alias("a")))
    return (dep.unionByName(arr).groupBy("airport_id", "day")
            .agg(F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")))


AIRPORT_DAILY_TRAFFIC_SQL = f"""
WITH rd AS ({ROUTE_SECONDS_SQL}),
live AS (SELECT * FROM flights WHERE status <> 'cancelled'),
m AS (SELECT origin_id AS airport_id, CAST(departure_ts AS DATE) AS day, 1 AS d, 0 AS a FROM live
      UNION ALL
      SELECT l.destination_id, CAST(l.departure_ts + rd.duration_s * INTERVAL 1 SECOND AS DATE), 0, 1
      FROM live l JOIN rd ON rd.origin_id = l.origin_id AND rd.destination_id = l.destination_id)
SELECT airport_id, day, SUM(d)::BIGINT AS departures, SUM(a)::BIGINT AS arrivals FROM m GROUP BY ALL
"""
