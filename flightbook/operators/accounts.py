"""Bulk account changes: client registration and staff onboarding.

Applicants compete for unique values (email and passport for clients, the
worker id for staff).  Competition is settled first come, first served in
applicant order, exactly as if applied one at a time, with the same
distributed rounds used for seats.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.functions.durations import strip_ws
from flightbook.operators.transitions import checkpointed, resolve_first_come

CLIENT_FIELDS = ("passport_id", "email", "first_name", "last_name", "birth_date")


def _blank(c):
    return F.coalesce(strip_ws(c), F.lit("")) == ""


def register_clients(clients: DataFrame, applicants: DataFrame,
                     registered_at: datetime | Column) -> dict[str, DataFrame]:
    """Register applicants (applicant_id, passport_id, email, first_name, last_name, birth_date as text).

    Fields are trimmed and all required ('missing'); a known email is
    rejected ('email_taken') before a known passport ('passport_taken'),
    both compared exactly; earlier accepted applicants count as known.
    Accepted applicants are stamped with ``registered_at``, one time for all or a column of theirs.
    """
    stamp = registered_at if isinstance(registered_at, Column) else F.lit(registered_at)
    a = applicants.select("applicant_id", stamp.alias("registered_ts"),
                          *[strip_ws(F.col(c).cast("string")).alias(c) for c in CLIENT_FIELDS])
    birth = F.col("birth_date").try_cast("date")
    missing = F.lit(False)
    for c in CLIENT_FIELDS:
        missing = missing | _blank(F.col(c))
    known_email = clients.select(F.col("email").alias("k_email")).distinct().withColumn("ke", F.lit(True))
    known_pass = clients.select(F.col("passport_id").alias("k_pass")).distinct().withColumn("kp", F.lit(True))
    x = (a.join(known_email, F.col("email") == F.col("k_email"), "left")
         .join(known_pass, F.col("passport_id") == F.col("k_pass"), "left"))
    pre = (F.when(missing | birth.isNull(), "missing").when(F.col("ke").isNotNull(), "email_taken")
           .when(F.col("kp").isNotNull(), "passport_taken"))
    x = checkpointed(x.withColumn("reason", pre).withColumn("seq", F.col("applicant_id")))
    ok = x.where(F.col("reason").isNull())
    claims = (ok.select(F.col("applicant_id").alias("request_id"), "seq", F.lit("email").alias("k"),
                        F.col("email").alias("v"))
              .unionByName(ok.select(F.col("applicant_id").alias("request_id"), "seq", F.lit("passport").alias("k"),
                                     F.col("passport_id").alias("v"))))
    decided = resolve_first_come(claims, ["k", "v"])
    acc = decided.where("accepted").select(F.col("request_id").alias("applicant_id"))
    acc_rows = ok.join(acc, "applicant_id")
    # Which value of a rejected applicant an earlier accepted applicant had already taken; emails are looked at first.
    taken_email = (x.where(F.col("reason").isNull() | (F.col("reason") == "passport_taken")).join(acc_rows.select(F.col("email").alias("a_email"), F.col("seq").alias("a_seq")),
                                      F.col("email") == F.col("a_email"))
                   .where(F.col("a_seq") < F.col("seq")).select("applicant_id").distinct()
                   .withColumn("email_hit", F.lit(True)))
    y = x.join(acc.withColumn("acc", F.lit(True)), "applicant_id", "left").join(taken_email, "applicant_id", "left")
    reason = (F.when(F.col("acc").isNotNull(), F.lit(None))
              .when(F.col("email_hit").isNotNull(), "email_taken")
              .otherwise(F.coalesce("reason", F.lit("passport_taken"))))
    outcomes = y.select("applicant_id", "email", "passport_id", reason.isNull().alias("accepted"),
                        reason.alias("reason"))
    new_rows = acc_rows.select("passport_id", "email", "first_name", "last_name",
                               F.col("birth_date").try_cast("date").alias("birth_date"),
                               "registered_ts")
    return {"outcomes": outcomes, "registered_clients": clients.unionByName(new_rows.select(*clients.columns))}


STAFF_TEXT_FIELDS = ("city", "street", "first_name", "last_name", "phone", "start_date")
STAFF_ROLES = ("pilot", "attendant")


def add_staff(pilots: DataFrame, attendants: DataFrame, applicants: DataFrame) -> dict[str, DataFrame]:
    """Add pilots and attendants from text applications (applicant_id, role and the staff columns as text).

    Checks, first failure is the reason: 'role' (not pilot or attendant),
    'id' (worker id not a whole number), 'house_number' (likewise),
    'missing' (a required field blank or the start date unreadable), 'id_taken'
    (the id belongs to any pilot or attendant, or to an earlier accepted
    applicant).  ``is_qualified`` is 1 only when given as 1.
    """
    a = applicants.select("applicant_id", *[strip_ws(F.col(c).cast("string")).alias(c) for c in
                                            ("role", "worker_id", "house_number", "is_qualified", *STAFF_TEXT_FIELDS)])
    role = F.lower(F.col("role"))
    whole = lambda c, kind: F.when(F.col(c).rlike("^[+-]?[0-9]+$"), F.col(c).try_cast(kind))
    wid, house = whole("worker_id", "bigint"), whole("house_number", "int")
    missing = F.lit(False)
    for c in STAFF_TEXT_FIELDS:
        missing = missing | _blank(F.col(c))
    used = (pilots.select("worker_id").unionByName(attendants.select("worker_id")).distinct()
            .withColumn("used", F.lit(True)))
    x = (a.withColumn("wid", wid).withColumn("house", house)
         .join(used, F.col("wid") == used["worker_id"], "left").drop(used["worker_id"]))
    reason = (F.when(~F.coalesce(role.isin(*STAFF_ROLES), F.lit(False)), "role")
              .when(F.col("wid").isNull(), "id")
              .when(F.col("house").isNull(), "house_number")
              .when(missing | F.col("start_date").try_cast("date").isNull(), "missing")
              .when(F.col("used").isNotNull(), "id_taken"))
    x = checkpointed(x.withColumn("reason", reason))
    # Among applicants passing every other check, the first per worker id wins.
    first = (x.where(F.col("reason").isNull()).groupBy("wid").agg(F.min("applicant_id").alias("winner")))
    y = x.join(first, "wid", "left")
    final = F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("winner") != F.col("applicant_id"),
                                                                      "id_taken")
    y = checkpointed(y.withColumn("final", final))
    outcomes = y.select("applicant_id", F.col("wid").alias("worker_id"), role.alias("role"),
                        F.col("final").isNull().alias("accepted"), F.col("final").alias("reason"))
    ok = y.where(F.col("final").isNull())
    row = ok.select(F.col("wid").alias("worker_id"), "city", "street", F.col("house").alias("house_number"),
                    "first_name", "last_name", "phone", F.col("start_date").try_cast("date").alias("start_date"),
                    F.when(F.col("is_qualified") == "1", 1).otherwise(0).alias("is_qualified"), role.alias("role_n"))
    return {"outcomes": outcomes,
            "pilots": pilots.unionByName(row.where(F.col("role_n") == "pilot").select(*pilots.columns)),
            "attendants": attendants.unionByName(row.where(F.col("role_n") == "attendant").select(*attendants.columns))}
