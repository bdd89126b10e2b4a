"""The booking feed as a stream.

Each micro-batch appends the requests it has not seen before (the stream
drops repeated request ids with its checkpointed state) to a request store,
one folder per batch id, so a replayed batch rewrites its own folder.
When the source is drained, the stored requests are settled in arrival order
by applying them with the batch feed engine to the state left by the previous
settlement.  If the source guarantees how late a request can arrive, they are
also settled after each micro-batch, up to the point behind which nothing can
arrive any more.  Each
settlement step writes the new bookings and seat rows (the state), the
outcomes of the requests it settled and the changed rows, then commits a
small marker; a restart resumes from the last committed step, so no request
is settled twice or skipped.
"""

from __future__ import annotations

import json
import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightbook.operators.transitions import REQUEST_COLUMNS, apply_feed
from flightbook.session import fresh_folder, rename_path
from flightbook.sources.schemas import SCHEMAS
from flightbook.sources.snapshot import Snapshot, load_snapshot
from flightbook.streaming.sources import read_table_stream

log = logging.getLogger(__name__)


def changed_rows(bookings: DataFrame, booked: DataFrame, bookings_after: DataFrame, booked_after: DataFrame,
                 cancelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The booking and seat rows that a settlement added or changed, as they are after it.

    New bookings have larger ids than all before; of the others only those in ``cancelled`` (booking_id) changed, and of
    their seats those that weren't free already.  So neither table is compared as a whole.
    """
    new = F.col("booking_id") > F.lit(bookings.agg(F.max("booking_id")).first()[0] or 0)
    ids = cancelled.select("booking_id")
    released = (booked.where(~F.col("is_occupied").eqNullSafe(0)).join(ids, "booking_id", "left_semi")
                .withColumn("is_occupied", F.lit(0)))
    return (bookings_after.where(new).unionByName(bookings_after.where(~new).join(ids, "booking_id", "left_semi")),
            booked_after.where(new).unionByName(released))


class BookingStream:
    """State folders of one continuous feed run (``work`` is a shared, durable folder).

    ``store/batch=N`` holds the new requests of micro-batch N (already
    de-duplicated by the stream's state); ``carry/step=K`` the requests stored
    but not settled by step K; ``state/step=K`` the bookings and seat rows
    after step K; ``outcomes/step=K`` what step K settled.  A commit marker
    records the step, the last batch it read and the newest arrival seen, so
    a step reads only newer batches and the carried rows.
    """

    def __init__(self, spark: SparkSession, snapshot: Snapshot, work: str,
                 source_lateness: timedelta | None = None):
        self.spark, self.snapshot, self.work, self.lateness = spark, snapshot, work.rstrip("/"), source_lateness

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _children(self, path: str, prefix: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().startswith(prefix))

    # -- the request store
    def store_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").option("compression", "zstd").parquet(f"{self.work}/store/batch={batch_id:012d}")

    # -- settlement steps
    def last_commit(self) -> dict:
        names = [n for n in self._children(f"{self.work}/commits", "") if n.endswith(".json")]
        if not names:
            return {"step": 0, "batch": -1, "newest": None}
        return json.loads(self.spark.read.text(f"{self.work}/commits/{names[-1]}", wholetext=True).first()[0])

    def state_tables(self, commit: dict) -> tuple[DataFrame, DataFrame]:
        if commit["step"] == 0:
            return self.snapshot.bookings, self.snapshot.booked_seats
        return self._state(f"{self.work}/state/step={commit['step']:08d}")

    def _state(self, base: str) -> tuple[DataFrame, DataFrame]:
        return (self.spark.read.schema(SCHEMAS["bookings"]).parquet(f"{base}/bookings"),
                self.spark.read.schema(SCHEMAS["booked_seats"]).parquet(f"{base}/booked_seats"))

    def settle(self, final: bool = False) -> None:
        commit = self.last_commit()
        batches = [n for n in self._children(f"{self.work}/store", "batch=") if int(n[6:]) > commit["batch"]]
        schema = SCHEMAS["booking_requests"]
        parts = [f"{self.work}/store/{n}" for n in batches]
        if commit["step"] > 0:
            parts.append(f"{self.work}/carry/step={commit['step']:08d}")
        if not parts:
            return
        pending = self.spark.read.schema(schema).parquet(*parts)
        newest = pending.agg(F.max("received_ts")).first()[0]
        if commit.get("newest"):
            seen = datetime.fromisoformat(commit["newest"])
            newest = seen if newest is None else max(newest, seen)
        if final or newest is None:
            now, carry = pending, pending.limit(0)
        else:
            cut = F.col("received_ts") < F.lit(newest - self.lateness)
            now, carry = pending.where(cut), pending.where(~cut)
        if now.limit(1).count() == 0 and not batches:
            return
        step = commit["step"] + 1
        bookings, booked = self.state_tables(commit)
        t = self.snapshot
        res = apply_feed(now, t.flights, t.seats, bookings, booked, t.registered_clients)
        base = f"{self.work}/state/step={step:08d}"
        res.bookings.write.mode("overwrite").parquet(f"{base}/bookings")
        res.booked_seats.write.mode("overwrite").parquet(f"{base}/booked_seats")
        res.outcomes.write.mode("overwrite").parquet(f"{self.work}/outcomes/step={step:08d}")
        changed = changed_rows(bookings, booked, *self._state(base), res.cancelled)
        for name, rows in zip(("changed_bookings", "changed_seats"), changed):
            rows.write.mode("overwrite").parquet(f"{self.work}/{name}/step={step:08d}")
        carry.write.mode("overwrite").parquet(f"{self.work}/carry/step={step:08d}")
        last_batch = max([int(n[6:]) for n in batches], default=commit["batch"])
        self._commit({"step": step, "batch": last_batch, "newest": newest.isoformat() if newest else None})
        res.release()
        log.info("settled step %d", step)

    def _commit(self, marker: dict) -> None:
        step = marker["step"]
        tmp = f"{self.work}/commits/_tmp-{step:08d}"
        self.spark.createDataFrame([(json.dumps(marker),)], "value string").coalesce(1) \
            .write.mode("overwrite").text(tmp)
        p, fs = self._fs(tmp)
        part = [s.getPath() for s in fs.listStatus(p) if s.getPath().getName().startswith("part-")][0]
        rename_path(self.spark, part.toString(), f"{self.work}/commits/{step:08d}.json")

    def outcomes(self, commit: dict | None = None) -> DataFrame:
        """Outcomes of the committed settlement steps (an interrupted step is ignored and redone)."""
        commit = commit or self.last_commit()
        paths = [f"{self.work}/outcomes/step={s:08d}" for s in range(1, commit["step"] + 1)]
        if not paths:
            return self.spark.createDataFrame([], "request_id bigint, kind string, accepted boolean, reason string, "
                                                  "booking_id bigint, amount decimal(14,2)")
        return self.spark.read.parquet(*paths)


def run_booking_stream(spark: SparkSession, root: str, work: str, max_files_per_trigger: int | None = None,
                       source_lateness: timedelta | None = None, processing_time: str | None = None,
                       timeout_s: float | None = None) -> DataFrame:
    """Run the feed stream, resuming from ``work``.

    By default the stream catches up with everything available now and then
    settles all stored requests at once.  With ``processing_time`` it runs
    continuously (until ``timeout_s``).  ``source_lateness`` states that the
    source never delivers a request more than this behind the newest one;
    requests older than that are settled after every micro-batch.
    """
    snap = load_snapshot(spark, root)
    feed = BookingStream(spark, snap, work, source_lateness)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        feed.store_batch(batch, batch_id)
        if source_lateness is not None:
            feed.settle()

    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    # Retransmissions are dropped by the stream's own state, keyed by request id.
    requests = (read_table_stream(spark, root, "booking_requests", max_files_per_trigger)
                .select("kind", *REQUEST_COLUMNS).dropDuplicates(["request_id"]))
    writer = (requests.writeStream
              .foreachBatch(each_batch).option("checkpointLocation", f"{work}/checkpoint"))
    if processing_time:
        q = writer.trigger(processingTime=processing_time).start()
        q.awaitTermination(timeout_s)
        q.stop()
    else:
        writer.trigger(availableNow=True).start().awaitTermination()
    feed.settle(final=True)
    return feed.outcomes()


def stream_booking_requests(spark: SparkSession, root: str) -> DataFrame:
    return run_booking_stream(spark, root, fresh_folder(spark, "booking-stream"))
