"""Crew for coming flights that are short of it.

Open places try one worker after another, all at once: each place has its own fixed order of the workers who may take it,
and in a round it looks at the next few.  The first free one gets a claim, and a worker claimed by several places goes to
the earliest.  Who is found busy stays busy, so a place never looks at the same worker twice.  Places for which a count of
busy workers shows that nobody is free are closed at once, so only places that can be filled go on looking.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightbook.functions.durations import LONG_HAUL_SECONDS
from flightbook.functions.intervals import overlaps, with_buckets
from flightbook.functions.ordering import sequence_numbers
from flightbook.operators.audits import CREW_LARGE, CREW_SMALL
from flightbook.operators.fleet import large_planes
from flightbook.operators.scheduling import CONFLICT_BUCKET_SECONDS, busy_counts, live_intervals, near
from flightbook.operators.transitions import checkpointed

ROLES = ("pilot", "attendant")
# Workers a place looks at in its first round; each round doubles them.
FIRST_LOOK = 8


def open_places(flights: DataFrame, routes: DataFrame, seats: DataFrame, crew_assignments: DataFrame,
                as_of: datetime) -> DataFrame:
    """One row per missing pilot or attendant: flight_id, role, place (from 1), start_ts, end_ts, is_long."""
    coming = flights.where(F.col("status").isin("active", "full") & (F.col("departure_ts") > F.lit(as_of)))
    large = large_planes(seats).withColumn("large", F.lit(True))
    needed = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), F.when(F.col("large"), big).otherwise(small).alias("n"))
                                 for role, big, small in zip(ROLES, CREW_LARGE, CREW_SMALL, strict=True)]))
    crew = crew_assignments.groupBy("flight_id", "role").agg(F.count_distinct("worker_id").alias("have"))
    return (live_intervals(coming, routes).join(large, "plane_id", "left").withColumn("needed", needed)
            .select("flight_id", "needed.role", "needed.n", "start_ts", "end_ts",
                    (F.col("duration_s") > LONG_HAUL_SECONDS).alias("is_long"))
            .join(crew, ["flight_id", "role"], "left")
            .withColumn("open", F.col("n") - F.coalesce("have", F.lit(0))).where("open > 0")
            .withColumn("place", F.explode(F.sequence(F.lit(1), F.col("open").cast("int"))))
            .select("flight_id", "role", "place", "start_ts", "end_ts", "is_long"))


def numbered_staff(pilots: DataFrame, attendants: DataFrame) -> DataFrame:
    """role, worker_id, qualified and ``number``: from 0 within each role, qualified workers first."""
    staff = (pilots.select(F.lit("pilot").alias("role"), "worker_id", "is_qualified")
             .unionByName(attendants.select(F.lit("attendant").alias("role"), "worker_id", "is_qualified"))
             .groupBy("role", "worker_id").agg(F.max(F.coalesce((F.col("is_qualified") == 1).cast("int"), F.lit(0)))
                                               .alias("qualified")))
    ranked = sequence_numbers(staff.withColumn("last", 1 - F.col("qualified")), ["role", "last", "worker_id"], "number")
    # One row per role.
    first = ranked.groupBy("role").agg(F.min("number").alias("first"))
    return ranked.join(F.broadcast(first), "role").select("role", "worker_id", "qualified",
                                                          (F.col("number") - F.col("first")).alias("number"))


def fill_crew_gaps(flights: DataFrame, routes: DataFrame, seats: DataFrame, crew_assignments: DataFrame,
                   pilots: DataFrame, attendants: DataFrame, as_of: datetime) -> DataFrame:
    """Every open place with the worker who takes it: flight_id, role, place, worker_id.

    A worker fits if they are in the role's table, qualified for a long flight, not on the flight and, in that role, on no
    other flight that overlaps it.  ``worker_id`` is null only where nobody fits, given all other places.
    """
    staff = checkpointed(numbered_staff(pilots, attendants))
    # At most two rows.
    able = {r.role: (r["count"], r.qualified) for r in staff.groupBy("role").agg(
        F.count("*").alias("count"), F.sum("qualified").alias("qualified")).collect()}
    left = checkpointed(open_places(flights, routes, seats, crew_assignments, as_of)
                        .withColumn("looked", F.lit(0).cast("bigint")))
    candidates = F.lit(0)
    for role, (everyone, qualified) in able.items():
        candidates = F.when(F.col("role") == role, F.when(F.col("is_long"), qualified).otherwise(everyone)).otherwise(candidates)
    intervals = live_intervals(near(flights, left), routes).select("flight_id", "start_ts", "end_ts")
    busy = checkpointed(crew_assignments.select("role", "worker_id", "flight_id").distinct().join(intervals, "flight_id"))
    place, filled, closed, look = ["flight_id", "role", "place"], [], [], FIRST_LOOK
    while left.limit(1).count():
        # Nobody is free where as many able workers are busy as there are.
        weights = staff.select("role", "worker_id", F.lit(1).alias("n_all"), F.col("qualified").alias("n_qualified"))
        counts = busy_counts(left, busy.join(weights, ["role", "worker_id"]), ["role", "worker_id"], ["role"],
                             ["n_all", "n_qualified"])
        occupied = F.coalesce(F.when(F.col("is_long"), F.col("n_qualified")).otherwise(F.col("n_all")), F.lit(0))
        left = checkpointed(left.join(counts, ["start_ts", "end_ts", "role"], "left")
                            .withColumn("hopeless", (candidates <= occupied) | (F.col("looked") >= candidates))
                            .drop("n_all", "n_qualified"))
        closed.append(left.where("hopeless").select(*place, F.lit(None).cast("bigint").alias("worker_id")))
        left = left.where("not hopeless").drop("hopeless")
        # Each place starts at its own point in the order, so that few places look at the same worker.
        steps = F.explode(F.sequence(F.col("looked"), F.least(F.col("looked") + look, candidates) - 1))
        tried = (left.withColumn("candidates", candidates).withColumn("step", steps)
                 .withColumn("number", F.pmod(F.xxhash64(*place) % F.col("candidates") + F.col("step"), F.col("candidates")))
                 .join(staff, ["role", "number"]))
        at_work = with_buckets(busy, CONFLICT_BUCKET_SECONDS).select(
            "role", "worker_id", "bucket", F.col("start_ts").alias("b_start"), F.col("end_ts").alias("b_end"))
        clashes = (with_buckets(tried, CONFLICT_BUCKET_SECONDS).join(at_work, ["role", "worker_id", "bucket"])
                   .where(overlaps(F.col("start_ts"), F.col("end_ts"), F.col("b_start"), F.col("b_end")))
                   .select(*place, "worker_id").distinct())
        free = (tried.join(clashes, [*place, "worker_id"], "left_anti")
                .join(busy.select("flight_id", "worker_id").distinct(), ["flight_id", "worker_id"], "left_anti"))
        claims = checkpointed(free.groupBy(*place).agg(F.min(F.struct("step", "worker_id")).alias("claim")))
        won = checkpointed(claims.groupBy(F.col("claim.worker_id").alias("worker_id"))
                           .agg(F.min(F.struct(*place)).alias("won")).select("won.*", "worker_id"))
        filled.append(won.select(*place, "worker_id"))
        busy = checkpointed(busy.unionByName(won.join(left, place).select(*busy.columns)))
        # A place that lost its claim looks at the same worker again: their flights may not overlap.
        left = checkpointed(left.join(won, place, "left_anti").join(claims, place, "left")
                            .withColumn("looked", F.coalesce("claim.step", F.col("looked") + look)).drop("claim"))
        look *= 2
    result = left.select(*place, F.lit(None).cast("bigint").alias("worker_id"))
    for part in [*filled, *closed]:
        result = result.unionByName(part)
    return result


def with_filled_places(crew_assignments: DataFrame, places: DataFrame) -> DataFrame:
    """The assignments with a row per filled place."""
    return crew_assignments.unionByName(places.where(F.col("worker_id").isNotNull()).select(*crew_assignments.columns))
