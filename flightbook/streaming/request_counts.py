"""Hourly request counts by client event time, as a stream that accepts late rows.

Retransmissions are dropped by request id (state kept in the checkpoint);
rows without a client time are left out.  No watermark drops data: a row
arriving days late updates its own event-time hour.  The result (one row per
hour and kind, bounded by the calendar) is published for every micro-batch
under the batch id, so a replayed batch after a restart overwrites its own
output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.functions.durations import strip_ws
from flightbook.session import fresh_folder
from flightbook.streaming.sources import read_table_stream

LATE_AFTER_SECONDS = 3600


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Streaming aggregation: distinct requests and late requests per event hour and kind."""
    r = requests.dropDuplicates(["request_id"]).where(F.col("event_ts").isNotNull())
    late = F.col("received_ts") > F.col("event_ts") + F.make_dt_interval(secs=F.lit(LATE_AFTER_SECONDS))
    # The hour is cut from the zone-less text, so no session time zone shifts it.
    hour = F.to_timestamp_ntz(F.date_format(F.col("event_ts"), "yyyy-MM-dd HH:00:00"))
    return (r.groupBy(hour.alias("window_start"),
                      F.lower(strip_ws(F.col("kind"))).alias("kind"))
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(late).alias("late_requests")))


def run_request_counts(spark: SparkSession, root: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available now (resuming from ``checkpoint``) and return the result."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    counts = hourly_counts(read_table_stream(spark, root, "booking_requests", max_files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id:012d}")

    q = (counts.writeStream.outputMode("complete").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return latest_counts(spark, out_dir)


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith("batch="))
    return spark.read.parquet(f"{out_dir}/{batches[-1]}")


def stream_request_counts(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_folder(spark, "request-counts")
    return run_request_counts(spark, root, f"{base}/out", f"{base}/checkpoint")


STREAM_REQUEST_COUNTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM booking_requests WHERE event_ts IS NOT NULL)
SELECT date_trunc('hour', event_ts) AS window_start, lower(regexp_replace(kind, '^\s+|\s+$', '', 'g')) AS kind,
  COUNT(*)::BIGINT AS requests,
  COUNT(*) FILTER (WHERE received_ts > event_ts + INTERVAL 1 HOUR)::BIGINT AS late_requests
FROM r GROUP BY ALL
"""
