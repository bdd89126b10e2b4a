"""Reading the raw booking-request log.

The log is read with its declared schema; retransmitted rows (same request
id, identical content) are dropped, the routing fields are normalized, and
requests that cannot be processed are quarantined with a reason.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.functions.durations import strip_ws
from flightbook.functions.text import clean_label
from flightbook.session import fresh_folder, path_exists, rename_path
from flightbook.sources.snapshot import read_table

REQUEST_KINDS = ("book", "cancel")


def blank_to_null(col):
    return F.when(col != "", col)


def normalize_requests(requests: DataFrame) -> DataFrame:
    """One row per request id with normalized kind, email, customer type and seat labels.

    Repeats are removed by a shuffle on ``request_id`` (copies are identical,
    so any one is kept).  Names and other fields are left as given.
    """
    r = requests.dropDuplicates(["request_id"])
    kind = F.lower(strip_ws(F.col("kind")))
    email = blank_to_null(F.lower(strip_ws(F.col("email"))))
    ctype = blank_to_null(strip_ws(F.col("customer_type")))
    labels = F.coalesce(F.transform(F.col("seats"), clean_label), F.array().cast("array<string>"))
    reason = (F.when(~F.coalesce(kind.isin(*REQUEST_KINDS), F.lit(False)), "kind")
              .when(email.isNull(), "email")
              .when((kind == "book") & F.col("flight_id").isNull(), "flight")
              .when((kind == "cancel") & F.col("booking_id").isNull(), "booking"))
    return r.select("request_id", "received_ts", "event_ts", kind.alias("kind"), "flight_id", "booking_id",
                    ctype.alias("customer_type"), email.alias("email"), "first_name", "last_name", "seat_class",
                    "quantity", labels.alias("seat_labels"), reason.alias("reason")
                    ).withColumn("quarantined", F.col("reason").isNotNull())


INGEST_COLUMNS = ["request_id", "received_ts", "kind", "email", "customer_type", "seat_labels", "quarantined",
                  "reason"]


def ingest_booking_requests(spark: SparkSession, log_root: str, out_root: str | None = None) -> DataFrame:
    """Read, de-duplicate, normalize and split the request log; write clean and quarantined requests.

    Both parts are written in one pass, partitioned by ``quarantined``, and published as ``out_root`` (a fresh folder by
    default) by one rename, so a stopped job can simply run again.  A published folder is read as it is.  The result
    comes from the written table, so it reflects exactly what was persisted.
    """
    out_root = out_root or fresh_folder(spark, "ingest")
    requests = normalize_requests(read_table(spark, log_root, "booking_requests"))
    if not path_exists(spark, out_root):
        staging = f"{out_root.rstrip('/')}.incomplete-{uuid.uuid4().hex}"
        requests.write.partitionBy("quarantined").parquet(staging)
        rename_path(spark, staging, out_root)
    return spark.read.schema(requests.schema).parquet(out_root).select(*INGEST_COLUMNS)


INGEST_BOOKING_REQUESTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests),
n AS (SELECT request_id, received_ts, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind,
        NULLIF(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email,
        NULLIF(regexp_replace(customer_type, '^\s+|\s+$', '', 'g'), '') AS customer_type,
        COALESCE(list_transform(seats, lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))), []::VARCHAR[]) AS seat_labels,
        flight_id, booking_id FROM r),
q AS (SELECT *, CASE WHEN kind IS NULL OR kind NOT IN ('book', 'cancel') THEN 'kind'
                     WHEN email IS NULL THEN 'email'
                     WHEN kind = 'book' AND flight_id IS NULL THEN 'flight'
                     WHEN kind = 'cancel' AND booking_id IS NULL THEN 'booking' END AS reason FROM n)
SELECT request_id, received_ts, kind, email, customer_type, seat_labels, reason IS NOT NULL AS quarantined, reason FROM q
"""
