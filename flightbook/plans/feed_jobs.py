"""Jobs that apply the week's requests to a snapshot and publish the result.

Each job computes every output from one set of decisions, writes them to a
staging folder and publishes that folder with a single rename, so a stopped
job leaves the input snapshot untouched and nothing half-applied: running it
again applies every request exactly once.  The returned DataFrame is read
back from the published outcome table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.operators import transitions as tr
from flightbook.session import fresh_folder, path_exists
from flightbook.sources.snapshot import load_snapshot, write_snapshot


def _publish(spark: SparkSession, tables: dict[str, DataFrame], purpose: str) -> str:
    return write_snapshot(spark, tables, fresh_folder(spark, purpose))


def process_booking_feed(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Apply all booking and cancellation requests in arrival order; publish outcomes and the new tables.

    An ``out_root`` that is already published isn't computed again.
    """
    out = out_root or fresh_folder(spark, "feed")
    if path_exists(spark, out):
        return spark.read.parquet(f"{out}/outcomes.parquet")
    t = load_snapshot(spark, root)
    res = tr.apply_feed(t.booking_requests, t.flights, t.seats, t.bookings, t.booked_seats, t.registered_clients)
    write_snapshot(spark, {"outcomes": res.outcomes, "bookings": res.bookings, "booked_seats": res.booked_seats}, out)
    res.release()
    return spark.read.parquet(f"{out}/outcomes.parquet")


def confirm_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Apply the book requests only, first come, first served."""
    t = load_snapshot(spark, root)
    res = tr.confirm_bookings(t.booking_requests, t.flights, t.seats, t.bookings, t.booked_seats,
                              t.registered_clients)
    outcomes = res.outcomes.select("request_id", "accepted", "reason", "booking_id", F.col("amount").alias("total"))
    out = _publish(spark, {"outcomes": outcomes, "bookings": res.bookings, "booked_seats": res.booked_seats},
                   "confirm")
    res.release()
    return spark.read.parquet(f"{out}/outcomes.parquet")


def cancel_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Apply the customer cancellation requests only."""
    t = load_snapshot(spark, root)
    res = tr.cancel_bookings(t.booking_requests, t.flights, t.bookings, t.booked_seats)
    ids = t.booking_requests.select("request_id", F.col("booking_id").alias("requested")).dropDuplicates(["request_id"])
    outcomes = res.outcomes.join(ids, "request_id").select(
        "request_id", F.col("requested").alias("booking_id"), "accepted", "reason", F.col("amount").alias("new_total"))
    out = _publish(spark, {"outcomes": outcomes, "bookings": res.bookings, "booked_seats": res.booked_seats},
                   "cancel")
    res.release()
    return spark.read.parquet(f"{out}/outcomes.parquet")


def merge_booking_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the feed's outcomes into the bookings table and publish the merged table."""
    t = load_snapshot(spark, root)
    res = tr.apply_feed(t.booking_requests, t.flights, t.seats, t.bookings, t.booked_seats, t.registered_clients)
    merged = tr.merge_booking_outcomes(t.bookings, res)
    out = _publish(spark, {"merged_bookings": merged}, "merge")
    res.release()
    return spark.read.parquet(f"{out}/merged_bookings.parquet")


def validate_seat_selections(spark: SparkSession, root: str) -> DataFrame:
    t = load_snapshot(spark, root)
    return tr.validate_seat_selections(t.booking_requests, t.flights, t.seats, t.bookings, t.booked_seats)
