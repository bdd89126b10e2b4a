"""Approximate statistics computed in one pass with mergeable sketches.

Each sketch (quantile summary, HyperLogLog, frequent items) is built per
partition and merged on the executors during the partial aggregation, so a
hot group costs one small sketch rather than its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.text import norm_email, owner_email

# Quantile sketch accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size, well inside
# the 1% band the lead-time report allows, with a sketch a tenth the size of a finer one.
QUANTILE_ACCURACY = 1_000


def booking_lead_time_quantiles(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Per route: approximate median and 90th percentile of booking lead time in hours."""
    lead = F.timestamp_diff("MICROSECOND", F.col("booked_ts"), F.col("departure_ts")) / F.lit(3_600_000_000.0)
    x = (bookings.select("flight_id", "booked_ts")
         .join(flights.select("flight_id", "origin_id", "destination_id", "departure_ts"), "flight_id")
         .select("origin_id", "destination_id", lead.alias("lead")))
    q = F.percentile_approx("lead", [0.5, 0.9], QUANTILE_ACCURACY)
    return (x.groupBy("origin_id", "destination_id").agg(F.count(F.lit(1)).alias("bookings"), q.alias("q"))
            .select("origin_id", "destination_id", "bookings", F.col("q")[0].alias("median_lead_h"),
                    F.col("q")[1].alias("p90_lead_h")))


# Relative standard deviation of the distinct-owner estimate.
DISTINCT_RSD = 0.01


def booking_owner(bookings: DataFrame) -> DataFrame:
    return bookings.withColumn("owner", norm_email(owner_email(F.col("client_email"), F.col("guest_email"))))


def distinct_owners_monthly_approx(bookings: DataFrame) -> DataFrame:
    """Per booking month: exact bookings and an estimate of distinct owners (HyperLogLog++)."""
    return (booking_owner(bookings)
            .groupBy(F.trunc(F.col("booked_ts").cast("date"), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.approx_count_distinct("owner", DISTINCT_RSD).cast("double").alias("owners_estimate")))


# Heavy hitters: owners holding at least this share (percent) must be reported;
# owners below half of it must not be.  The sketch tracks enough items that
# its count error stays far below the gap, and owners are reported at the
# midpoint of the gap.
HEAVY_SHARE_PERCENT = 1.0
REPORT_AT_PERCENT = 0.75
TRACKED_ITEMS = 10_000


def approx_top_owners(bookings: DataFrame) -> DataFrame:
    """Owners holding at least 1% of bookings, from a one-pass frequent-items sketch."""
    b = booking_owner(bookings).where(F.col("owner").isNotNull())
    k = int(100 / REPORT_AT_PERCENT) + 1
    top = b.agg(F.count(F.lit(1)).alias("n"),
                F.expr(f"approx_top_k(owner, {k}, {TRACKED_ITEMS})").alias("items"))
    return (top.select("n", F.explode("items").alias("it"))
            .select(F.col("it.item").alias("email"),
                    (F.col("it.count") * 100.0 / F.col("n")).alias("share_percent"))
            .where(F.col("share_percent") >= REPORT_AT_PERCENT))
