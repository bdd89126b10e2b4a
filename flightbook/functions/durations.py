"""Route durations: free text such as ``' 4:05'``, ``'02:15:00.000'`` or ``'TBD'``.

A duration is read after stripping surrounding white space as ``H:MM``,
``HH:MM``, ``H:MM:SS`` or ``HH:MM:SS`` (hours 0-99, minutes and seconds
0-59), optionally followed by a dot and digits that are dropped, not rounded.
Anything else is unreadable and gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.functions.joins import broadcast_dimension

# Accepted duration text after trimming: hours, minutes, optional seconds,
# optional fractional part.
DURATION_PATTERN = r"^([0-9]{1,2}):([0-5][0-9])(?::([0-5][0-9]))?(?:\.[0-9]+)?$"

# Six hours: a flight longer than this is long haul; exactly six is short.
LONG_HAUL_SECONDS = 21600


def strip_ws(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def duration_seconds(text: Column) -> Column:
    """Seconds of a duration text, null when unreadable."""
    t = strip_ws(text)
    h = F.regexp_extract(t, DURATION_PATTERN, 1)
    m = F.regexp_extract(t, DURATION_PATTERN, 2)
    s = F.regexp_extract(t, DURATION_PATTERN, 3)
    secs = (h.cast("bigint") * 3600 + m.cast("bigint") * 60
            + F.when(s == "", F.lit(0)).otherwise(s.cast("bigint")))
    return F.when(t.rlike(DURATION_PATTERN), secs).cast("bigint")


def parse_route_durations(routes: DataFrame) -> DataFrame:
    """Every routes row with its parsed seconds and long-haul flag (repeats kept)."""
    secs = duration_seconds(F.col("duration"))
    return routes.select("origin_id", "destination_id", "duration",
                         secs.alias("duration_s"),
                         (secs > LONG_HAUL_SECONDS).alias("is_long"))


def route_durations(routes: DataFrame) -> DataFrame:
    """One row per airport pair with a readable duration: its smallest one.

    The route table is small and fixed in size (airport pairs), so callers may
    broadcast the result; it is aggregated once with a partial (map-side)
    min before the shuffle.
    """
    return (routes.select("origin_id", "destination_id", duration_seconds(F.col("duration")).alias("d"))
            .where(F.col("d").isNotNull())
            .groupBy("origin_id", "destination_id")
            .agg(F.min("d").alias("duration_s")))


def flight_intervals(flights: DataFrame, routes: DataFrame) -> DataFrame:
    """Flights with a readable route duration, as ``[start_ts, end_ts)``."""
    d = route_durations(routes)
    return (flights.join(broadcast_dimension(d), ["origin_id", "destination_id"], "inner")
            .withColumn("start_ts", F.col("departure_ts"))
            .withColumn("end_ts", F.col("departure_ts") + F.make_dt_interval(secs=F.col("duration_s")))
            .withColumn("is_long", F.col("duration_s") > LONG_HAUL_SECONDS))


# The same reading rule in SQL, for independent checks of the jobs in DuckDB:
# every routes row with its seconds (null when unreadable) ...
ROUTE_ROWS_SQL = r"""
  SELECT origin_id, destination_id, duration,
    CASE WHEN regexp_matches(t, '^[0-9]{1,2}:[0-5][0-9](:[0-5][0-9])?(\.[0-9]+)?$')
    THEN CAST(split_part(split_part(t, '.', 1), ':', 1) AS BIGINT) * 3600
       + CAST(split_part(split_part(t, '.', 1), ':', 2) AS BIGINT) * 60
       + COALESCE(TRY_CAST(NULLIF(split_part(split_part(t, '.', 1), ':', 3), '') AS BIGINT), 0)
    END AS secs
  FROM (SELECT *, regexp_replace(duration, '^\s+|\s+$', '', 'g') AS t FROM routes)
"""

# ... and the smallest readable duration per pair.
ROUTE_SECONDS_SQL = f"""
  SELECT origin_id, destination_id, MIN(secs) AS duration_s FROM ({ROUTE_ROWS_SQL})
  WHERE secs IS NOT NULL GROUP BY origin_id, destination_id
"""


# Schedule text: a date as year-month-day and a time of day as H:MM or HH:MM[:SS], optionally
# with a fraction of a second that is dropped.
DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
TIME_PATTERN = r"^([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?(?:\.[0-9]+)?$"


def departure_from_text(date_text: Column, time_text: Column) -> Column:
    """Zone-less departure time from date and time text; null when either does not read as a real instant."""
    d, t = strip_ws(date_text), strip_ws(time_text)
    part = lambda c, pat, i: F.regexp_extract(c, pat, i).try_cast("int")
    sec = F.when(F.regexp_extract(t, TIME_PATTERN, 3) == "", F.lit(0)).otherwise(part(t, TIME_PATTERN, 3))
    ts = F.try_make_timestamp_ntz(part(d, DATE_PATTERN, 1), part(d, DATE_PATTERN, 2), part(d, DATE_PATTERN, 3),
                                  part(t, TIME_PATTERN, 1), part(t, TIME_PATTERN, 2), sec)
    return F.when(d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN), ts)


def normalize_schedule(raw: DataFrame) -> DataFrame:
    """Clean raw schedule text in bulk.

    ``raw`` holds departure_date, departure_time and duration as text (plus
    any key columns, kept).  Adds departure_ts, duration_s and reason: the
    first field that does not read ('date', 'time', 'duration'), null when all
    do.  Surrounding white space is ignored, ``H:MM`` times are read as
    ``HH:MM:00`` and fractions of a second are dropped.
    """
    d, t = strip_ws(F.col("departure_date")), strip_ws(F.col("departure_time"))
    date_ok = F.try_make_timestamp_ntz(
        F.regexp_extract(d, DATE_PATTERN, 1).try_cast("int"), F.regexp_extract(d, DATE_PATTERN, 2).try_cast("int"),
        F.regexp_extract(d, DATE_PATTERN, 3).try_cast("int"), F.lit(0), F.lit(0), F.lit(0)).isNotNull() & \
        d.rlike(DATE_PATTERN)
    ts = departure_from_text(F.col("departure_date"), F.col("departure_time"))
    secs = duration_seconds(F.col("duration"))
    reason = (F.when(~F.coalesce(date_ok, F.lit(False)), "date").when(ts.isNull(), "time")
              .when(secs.isNull(), "duration"))
    return raw.withColumn("departure_ts", ts).withColumn("duration_s", secs).withColumn("reason", reason)
