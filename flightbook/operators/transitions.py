"""Batch state transitions: booking and cancellation requests applied to a snapshot.

Requests are settled exactly as if they arrived one at a time in
``(received_ts, request_id)`` order, but the work is distributed:

* Every check that depends only on the snapshot (customer, flight, quantity,
  labels, seats held by existing bookings, seat existence) is a join or a
  column expression evaluated for all requests at once.
* Requests compete for seats within their flight only.  They are dealt out by
  flight, sorted by arrival and passed once: each is accepted if none of its
  seats is held at that time.  A task remembers the held seats of one flight,
  which can't outgrow its plane.
* Where requests compete for several kinds of things at once (accounts, crews),
  ``resolve_first_come`` decides them in rounds over all their claims.
* Booking ids are consecutive in acceptance order, from range-partitioned
  sequence numbers (no single-partition window).
* Cancellations of bookings that already exist are settled independently
  (the first valid request per booking wins).  Cancellations of bookings
  created by the same feed depend on which request received that id, so
  they are settled after the bookings; if any of them releases seats, seats
  are given out again on the flights whose releases changed until no
  release changes.  Each pass fixes the outcome up to at least one more
  release, and the usual feed needs one or two passes.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightbook.functions.durations import strip_ws
from flightbook.functions.money import AMOUNT, CUSTOMER_CANCELLATION_FEE, money
from flightbook.functions.ordering import sequence_numbers
from flightbook.functions.text import SEAT_LABEL_PATTERN, clean_label, norm_email, owner_email
from flightbook.operators.bookings import dealt_out, distinct_requests, held_by
from flightbook.session import remove_own_folder, save_table

log = logging.getLogger(__name__)

CUSTOMER_TYPES = ("guest", "registered_client")
CANCEL_NOTICE = timedelta(hours=36)
NEVER = 2 ** 62


def _kind(col: Column) -> Column:
    return F.lower(strip_ws(col))


class Kept(list):
    """The intermediates of one job: compressed tables in folders of their own, removed once its outputs are written."""

    def __call__(self, df: DataFrame) -> DataFrame:
        table, path = save_table(df, "feed-step")
        self.append((df.sparkSession, path))
        return table

    def release(self) -> None:
        while self:
            remove_own_folder(*self.pop())


REQUEST_ORDER = ["received_ts", "request_id"]
REQUEST_COLUMNS = [*REQUEST_ORDER, "flight_id", "booking_id", "customer_type", "email", "seat_class", "quantity", "seats"]


def prepare_requests(requests: DataFrame, cached: Kept) -> DataFrame:
    """One row per request id with its normalized kind and ``seq``, which grows in arrival order.

    One shuffle does it all: in arrival order, copies of a request lie side by side.
    """
    ranges = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    r = cached(requests.select(*REQUEST_COLUMNS, _kind(F.col("kind")).alias("kind_n"))
               .repartitionByRange(ranges, *REQUEST_ORDER).dropDuplicates(REQUEST_ORDER)
               .sortWithinPartitions(*REQUEST_ORDER).withColumn("seq", F.monotonically_increasing_id()))
    # Copies should have one arrival time.  Where they don't, one of them is kept.
    if r.groupBy("request_id").agg(F.count("*").alias("n")).where("n > 1").isEmpty():
        return r
    return cached(r.dropDuplicates(["request_id"]))


# ---------------------------------------------------------------- seat choices

def seat_number(row: Column, letter: Column) -> Column:
    """A seat as one number; null if it has no row or its column isn't a single letter, as then no label names it."""
    return F.when((F.length(letter) == 1) & letter.between("A", "Z"), row.cast("bigint") * 128 + F.ascii(letter))


def plane_layouts(seats: DataFrame) -> DataFrame:
    """Per plane: whether it sells Business, and the numbers of its seats by exact class."""
    number = seat_number(F.col("seat_row"), F.col("seat_col"))
    return seats.groupBy("plane_id").agg(
        F.bool_or(F.lower("seat_class") == "business").alias("has_business"),
        F.collect_set(F.when(F.col("seat_class") == "Business", number)).alias("business_seats"),
        F.collect_set(F.when(F.col("seat_class") == "Economy", number)).alias("economy_seats"))


def snapshot_holds(flights: DataFrame, bookings: DataFrame, booked_seats: DataFrame,
                   releases: DataFrame | None = None) -> DataFrame:
    """Per flight, the seats that existing active bookings hold on its plane.

    ``held`` has the numbers of those held for good, ``freed`` those of bookings in ``releases`` (booking_id, release_seq),
    with the sequence number until which they stay held.  Neither can outgrow a plane.
    """
    act = bookings.where(F.col("status") == "active").select("booking_id", "flight_id").join(
        flights.select("flight_id", F.col("plane_id").alias("flown_by")), "flight_id")
    if releases is None:
        act = act.withColumn("release_seq", F.lit(None).cast("bigint"))
    else:
        act = act.join(releases.select("booking_id", "release_seq"), "booking_id", "left")
    number, until = seat_number(F.col("seat_row"), F.col("seat_col")), F.col("release_seq")
    return (held_by(booked_seats, act).where("plane_id = flown_by").groupBy("flight_id").agg(
        F.collect_set(F.when(until.isNull(), number)).alias("held"),
        F.collect_set(F.when(until.isNotNull(), F.struct(number.alias("seat"), until.alias("until")))).alias("freed")))


def seat_choice_checks(books: DataFrame, flights: DataFrame, seats: DataFrame, bookings: DataFrame,
                       booked_seats: DataFrame, releases: DataFrame | None = None, rows: int = 0) -> DataFrame:
    """Judge each book request's seat choice against the snapshot, in one join with the flights.

    ``rows`` says how many requests there are at most, so that they can be dealt out to tasks of a bounded size.

    Columns added: plane_id, departure_ts, total, numbers (of the requested seats), reason (the first failing check that
    needs no seats: 'flight', 'quantity', 'count', 'duplicate', 'label' or null) and, where that is null, taken (a seat is
    held at the request's time) and seat_ok (all seats exist in the settled class).
    """
    live = flights.where(F.lower(strip_ws(F.col("status"))) == "active").select(
        "flight_id", "plane_id", "departure_ts", money(F.col("economy_price")).alias("economy"),
        money(F.col("business_price")).alias("business"))
    f = (live.join(plane_layouts(seats), "plane_id", "left")
         .join(snapshot_holds(live, bookings, booked_seats, releases), "flight_id", "left").withColumn("live", F.lit(True)))
    labels = F.coalesce(F.transform(F.col("seats"), clean_label), F.array().cast("array<string>"))
    # The flights' seat lists compress so well that they would pass for a small table.
    x = dealt_out(books, rows, "flight_id").join(f.hint("merge"), "flight_id", "left").withColumn("labels", labels)
    n = F.size("labels")
    reason = (F.when(F.col("live").isNull(), "flight")
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "quantity")
              .when(n != F.col("quantity"), "count")
              .when(F.size(F.array_distinct("labels")) < n, "duplicate")
              .when(F.exists("labels", lambda s: ~s.rlike(SEAT_LABEL_PATTERN)), "label"))
    in_business = (strip_ws(F.col("seat_class")) == "Business") & F.col("has_business")
    numbers = F.transform("labels", lambda s: seat_number(s.substr(F.lit(1), F.length(s) - 1).try_cast("int"),
                                                          F.right(s, F.lit(1))))
    x = x.withColumn("reason", reason).withColumn("numbers", F.when(F.col("reason").isNull(), numbers))
    taken = F.coalesce(F.arrays_overlap("numbers", "held"), F.lit(False)) | F.coalesce(F.exists(
        "freed", lambda s: (s["until"] > F.col("seq")) & F.array_contains(F.col("numbers"), s["seat"])), F.lit(False))
    offered = F.when(in_business, F.col("business_seats")).otherwise(F.col("economy_seats"))
    seat_ok = F.coalesce(F.size(F.array_except("numbers", offered)) == 0, F.lit(False))
    fare = F.when(in_business, F.col("business")).otherwise(F.col("economy"))
    checked = F.col("reason").isNull()
    return x.select(*books.columns, "plane_id", "departure_ts", (F.col("quantity") * fare).cast(AMOUNT).alias("total"),
                    "numbers", "reason", F.when(checked, taken).alias("taken"), F.when(checked, seat_ok).alias("seat_ok"))


def _given_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve requests sorted by flight and arrival; a seat is held until the number that ``held`` has for it."""
    flight, held = None, {}
    for batch in batches:
        free = []
        for own, seq, until, ok, seats in zip(*(batch.column(c).to_pylist() for c in (
                "flight_id", "seq", "until", "seat_ok", "numbers")), strict=True):
            if own != flight:
                flight, held = own, {}
            free.append(all(held.get(seat, seq) <= seq for seat in seats))
            if free[-1] and ok:
                held.update(dict.fromkeys(seats, until))
        yield pa.record_batch([*(batch.column(c) for c in ("request_id", "seq", "flight_id", "seat_ok")),
                               pa.array(free, pa.bool_())], names=["request_id", "seq", "flight_id", "seat_ok", "free"])


def give_out_seats(asked: DataFrame, releases: DataFrame | None = None) -> DataFrame:
    """First come, first served on seats: whether all seats of a request are free when it arrives.

    ``asked``: request_id, seq, flight_id, numbers (of the seats) and seat_ok; only requests with seat_ok get their seats.
    ``releases`` (request_id, release_seq) frees the seats of a served request from ``release_seq`` on.
    Returns request_id, seq, flight_id, seat_ok and free.
    """
    until = F.lit(NEVER)
    x = asked.select("request_id", "seq", "flight_id", "seat_ok", "numbers")
    if releases is not None:
        x, until = x.join(releases.select("request_id", "release_seq"), "request_id", "left"), F.coalesce("release_seq", until)
    return (dealt_out(x.withColumn("until", until), asked.count(), "flight_id").sortWithinPartitions("flight_id", "seq")
            .mapInArrow(_given_out, "request_id bigint, seq bigint, flight_id bigint, seat_ok boolean, free boolean"))


# ---------------------------------------------------------------- rounds

def checkpointed(df: DataFrame) -> DataFrame:
    """Save ``df`` as a compressed table below the shared checkpoint folder, which cuts its lineage."""
    return save_table(df, "step")[0]


# Decided rounds kept as separate tables before they are joined into one.
ROUNDS_APART = 16


def resolve_first_come(claims: DataFrame, key_cols: list[str], releases: DataFrame | None = None,
                       overlap: bool = False) -> DataFrame:
    """Decide competing requests exactly as if they were applied one at a time in ``seq`` order.

    ``claims`` holds one row per resource a request needs: request_id, seq
    and the resource key ``key_cols`` (a seat, or a plane or worker together
    with a time bucket).  A request is accepted unless a resource it claims is
    held, at its own time, by an earlier accepted request.  With ``overlap``
    the claims carry ``start_ts``/``end_ts`` (one span per request) and only
    strictly overlapping claims of the same key compete.  ``releases``
    (request_id, release_seq) frees an accepted request's resources from
    ``release_seq`` on.

    A round accepts the requests that come first on all their keys and rejects
    those they block, so earlier rounds' holders never matter again and only
    the claims of undecided requests are carried on.

    Returns (request_id, seq, accepted) for every request with a claim.
    """
    extra = ["start_ts", "end_ts"] if overlap else []
    passing = Kept()
    left = passing(claims.select("request_id", "seq", *key_cols, *extra))
    undecided, decided = left.count(), []
    while undecided:
        log.info("first-come round: %d undecided claims", undecided)
        heads = left.groupBy(*key_cols).agg(F.min(F.struct("seq", "request_id", *extra)).alias("head"))
        faced = passing(left.join(heads, key_cols).drop(*key_cols))
        is_head = F.col("head.seq") == F.col("seq")
        first = checkpointed(faced.groupBy("request_id", "seq").agg(F.bool_and(is_head).alias("first")).where("first")
                             .select("request_id", "seq", F.lit(True).alias("accepted")))
        holders = first.select(F.col("request_id").alias("holder"))
        if releases is None:
            holders = holders.withColumn("held_until", F.lit(NEVER))
        else:
            holders = holders.join(releases.select(F.col("request_id").alias("holder"), "release_seq"), "holder", "left") \
                .select("holder", F.coalesce("release_seq", F.lit(NEVER)).alias("held_until"))
        behind = faced.where(~is_head)
        if overlap:
            behind = behind.where((F.col("head.start_ts") < F.col("end_ts")) & (F.col("start_ts") < F.col("head.end_ts")))
        blocked = (behind.select("request_id", "seq", F.col("head.request_id").alias("holder")).join(holders, "holder")
                   .where(F.col("seq") < F.col("held_until")).select("request_id", "seq").distinct())
        blocked = checkpointed(blocked.withColumn("accepted", F.lit(False)))
        judged = first.unionByName(blocked)
        decided.append(judged)
        if len(decided) > ROUNDS_APART:
            decided = [checkpointed(_all_of(decided))]
        rest = Kept()
        left = rest(left.join(judged, "request_id", "left_anti"))
        undecided = left.count()
        passing.release()
        passing = rest
    return _all_of(decided) if decided else left.select("request_id", "seq", F.lit(True).alias("accepted"))


def _all_of(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _changed_rows(a: DataFrame, b: DataFrame | None) -> DataFrame:
    """The rows that only one of the tables holds."""
    return a if b is None else a.exceptAll(b).unionByName(b.exceptAll(a))


# ---------------------------------------------------------------- cancellations

def settle_cancellations(cancels: DataFrame, targets: DataFrame) -> DataFrame:
    """First-valid-wins settlement of cancellation requests against their target bookings.

    ``cancels``: request_id, seq, received_ts, booking_id, email.
    ``targets``: booking_id, owner (normalized email), status, total
    (decimal), departure_ts, created_seq (null for bookings of the snapshot).
    Returns request_id, booking_id, reason (null if accepted), new_total.
    """
    c = cancels.select("request_id", "seq", "received_ts", "booking_id", norm_email(F.col("email")).alias("req_owner"))
    x = c.join(targets, "booking_id", "left")
    found = F.col("booking_id").isNotNull() & F.col("status").isNotNull() & \
        (F.col("created_seq").isNull() | (F.col("created_seq") < F.col("seq")))
    owner = F.coalesce(F.col("owner") == F.col("req_owner"), F.lit(False))
    active = F.col("status") == "active"
    late = F.col("departure_ts").isNull() | (F.col("departure_ts") < F.col("received_ts") + F.lit(CANCEL_NOTICE))
    x = x.withColumn("found", found).withColumn("owner_ok", owner).withColumn("active", F.coalesce(active, F.lit(False))) \
        .withColumn("late", late)
    valid = F.col("found") & F.col("owner_ok") & F.col("active") & ~F.col("late")
    winners = x.where(valid).groupBy("booking_id").agg(F.min("seq").alias("win_seq"))
    y = x.join(winners, "booking_id", "left")
    reason = (F.when(~F.col("found"), "not_found")
              .when(~F.col("owner_ok"), "not_owner")
              .when(~F.col("active") | (F.col("win_seq") < F.col("seq")), "not_active")
              .when(F.col("late"), "too_late"))
    fee = F.round(F.col("total") * F.lit(CUSTOMER_CANCELLATION_FEE), 2).cast(AMOUNT)
    return y.select("request_id", "seq", "booking_id", reason.alias("reason"),
                    F.when(reason.isNull(), fee).alias("new_total"), "created_seq")


def cancellation_targets(cancels: DataFrame, bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """The snapshot's bookings that ``cancels`` name, as their targets."""
    return (bookings.select("booking_id", "flight_id", "status", money(F.col("total")).alias("total"),
                            norm_email(owner_email(F.col("client_email"), F.col("guest_email"))).alias("owner"))
            .join(cancels.select("booking_id"), "booking_id", "left_semi")
            .join(flights.select("flight_id", "departure_ts"), "flight_id", "left")
            .withColumn("created_seq", F.lit(None).cast("bigint")).drop("flight_id"))


def cancellation_outcomes(settled: DataFrame) -> DataFrame:
    accepted = F.col("reason").isNull()
    return settled.select("request_id", F.lit("cancel").alias("kind"), accepted.alias("accepted"), "reason",
                          F.when(accepted, F.col("booking_id")).alias("booking_id"), F.col("new_total").alias("amount"))


def with_cancellations(bookings: DataFrame, booked_seats: DataFrame, cancelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables after the cancellations (booking_id, new_total): the fee stays as total and the seats are released."""
    hit = F.col("new_total").isNotNull()
    new = {"status": F.when(hit, F.lit("customercancellation")).otherwise(F.col("status")),
           "total": F.when(hit, F.col("new_total").cast("double")).otherwise(F.col("total")),
           "is_occupied": F.when(hit, F.lit(0)).otherwise(F.col("is_occupied"))}
    return tuple(t.join(cancelled, "booking_id", "left").select(*[new[c].alias(c) if c in new else c for c in t.columns])
                 for t in (bookings, booked_seats))


# ---------------------------------------------------------------- the feed

@dataclass
class FeedResult:
    outcomes: DataFrame      # request_id, kind, accepted, reason, booking_id, amount
    bookings: DataFrame      # the bookings table after the feed
    booked_seats: DataFrame  # the booked_seats table after the feed
    new_bookings: DataFrame  # booking_id, flight_id, status, total of bookings created by the feed
    cancelled: DataFrame     # booking_id, new_total of existing bookings cancelled by the feed
    kept: Kept = field(default_factory=Kept)

    def release(self) -> None:
        """Free the intermediates kept in memory once the outputs have been written."""
        self.kept.release()


def apply_feed(requests: DataFrame, flights: DataFrame, seats: DataFrame, bookings: DataFrame,
               booked_seats: DataFrame, clients: DataFrame, kinds: tuple[str, ...] = ("book", "cancel")) -> FeedResult:
    """Apply booking and cancellation requests in arrival order to a snapshot."""
    cached = Kept()
    if kinds != ("book", "cancel"):
        requests = requests.where(_kind(F.col("kind")).isin(*kinds))
    reqs = prepare_requests(requests, cached)
    max_id = bookings.agg(F.max("booking_id")).first()[0] or 0
    log.info("feed: requests prepared")

    # -- cancellations of existing bookings: independent of everything else.
    cancels = reqs.where(F.col("kind_n") == "cancel")
    old_cancels = cancels.where(F.col("booking_id").isNull() | (F.col("booking_id") <= F.lit(max_id)))
    new_cancels = cached(cancels.where(F.col("booking_id") > F.lit(max_id)))
    old_settled = cached(settle_cancellations(old_cancels, cancellation_targets(old_cancels, bookings, flights)))
    old_release = (old_settled.where(F.col("reason").isNull())
                   .select("booking_id", F.col("seq").alias("release_seq")))

    # -- book requests: snapshot-only checks.
    books = reqs.where(F.col("kind_n") == "book")
    ctype = F.col("customer_type")
    email_t = strip_ws(F.col("email"))
    # Only requests that name a client meet the clients, and only their numbers and emails do.
    strangers = cached(books.where(ctype == "registered_client").select("seq", email_t.alias("email"))
                       .join(clients.select("email"), "email", "left_anti").select("seq", F.lit(True).alias("stranger")))
    pre = (F.when(F.coalesce(email_t, F.lit("")) == "", "customer")
           .when(~F.coalesce(ctype.isin(*CUSTOMER_TYPES), F.lit(False)), "customer"))
    narrow = books.select("request_id", "seq", "flight_id", "seat_class", "quantity", "seats", pre.alias("pre"))
    checked = seat_choice_checks(narrow.join(strangers, "seq", "left"), flights, seats, bookings, booked_seats, old_release,
                                 reqs.count())
    reason = F.coalesce("pre", F.when(F.col("stranger"), "client"), "reason", F.when(F.col("taken"), "taken"))
    checked = cached(checked.select("request_id", "seq", "flight_id", "plane_id", "departure_ts", "total", reason.alias("reason"),
                                    "seat_ok", F.when(reason.isNull(), F.col("numbers")).alias("numbers")))
    open_seats = checked.where(F.col("reason").isNull())
    log.info("feed: snapshot checks done")

    # -- seats, given out again where cancellations of new bookings change the releases.
    releases = None
    decisions = cached(give_out_seats(open_seats))
    customers = books.select("request_id", "received_ts", "customer_type", "email")
    while True:
        ranked = sequence_numbers(decisions.where("free and seat_ok").select("request_id", "seq"), ["seq"], "rank")
        new_ids = cached(ranked.select("request_id", (F.lit(max_id) + F.col("rank")).alias("booking_id")))
        named = cached(new_ids.join(new_cancels.select("booking_id"), "booking_id", "left_semi"))
        n_targets = checked.join(cached(customers.join(named, "request_id")), "request_id").select(
            "booking_id", F.lit("active").alias("status"), "total",
            norm_email(F.col("email")).alias("owner"), "departure_ts", F.col("seq").alias("created_seq"))
        new_settled = cached(settle_cancellations(new_cancels, n_targets))
        releases_next = cached(new_settled.where(F.col("reason").isNull()).join(named, "booking_id")
                               .select(named["request_id"], F.col("seq").alias("release_seq")))
        log.info("feed pass done")
        changed = _changed_rows(releases_next, releases).select("request_id").distinct()
        touched = cached(decisions.where("seat_ok").join(changed, "request_id", "left_semi").select("flight_id").distinct())
        if touched.isEmpty():
            break
        releases = releases_next
        # Requests compete within their flight only, so the other flights' decisions stand.
        again = cached(open_seats.join(touched, "flight_id", "left_semi"))
        decisions = cached(decisions.join(touched, "flight_id", "left_anti").unionByName(give_out_seats(again, releases)))

    # -- outcomes.  A request has a booking id exactly if it was accepted.
    blocked = decisions.where("not seat_ok and not free").select("request_id")
    book_out = (checked.select("request_id", "reason", "seat_ok", "total").join(new_ids, "request_id", "left")
                .join(blocked.withColumn("blk", F.lit(True)), "request_id", "left"))
    reason = (F.when(F.col("reason").isNotNull(), F.col("reason"))
              .when(~F.col("seat_ok") & F.col("blk").isNull(), "seat")
              .when(F.col("booking_id").isNull(), "taken"))
    book_out = book_out.select("request_id", F.lit("book").alias("kind"), reason.isNull().alias("accepted"),
                               reason.alias("reason"), "booking_id", F.when(reason.isNull(), F.col("total")).alias("amount"))
    cancel_out = cancellation_outcomes(old_settled.unionByName(new_settled))
    other_out = reqs.where(~F.col("kind_n").isin("book", "cancel")).select(
        "request_id", F.col("kind_n").alias("kind"), F.lit(False).alias("accepted"), F.lit("kind").alias("reason"),
        F.lit(None).cast("bigint").alias("booking_id"), F.lit(None).cast(AMOUNT).alias("amount"))
    outcomes = book_out.unionByName(cancel_out).unionByName(other_out)

    # -- new tables.
    cancelled_old = old_settled.where(F.col("reason").isNull()).select("booking_id", "new_total")
    cancelled_new = new_settled.where(F.col("reason").isNull()).select("booking_id", "new_total")
    booked = cached(new_ids.join(open_seats.where("seat_ok").select("request_id", "flight_id", "plane_id", "total", "numbers"),
                                 "request_id").join(cancelled_new, "booking_id", "left"))
    new_rows = booked.select(
        "booking_id", "request_id", "flight_id", "plane_id", "numbers",
        F.when(F.col("new_total").isNotNull(), F.lit("customercancellation")).otherwise(F.lit("active")).alias("status"),
        F.coalesce("new_total", "total").alias("total_dec"), F.size("numbers").alias("quantity"))
    owners = customers.select("request_id", F.col("received_ts").alias("booked_ts"),
                              F.when(ctype == "registered_client", email_t).alias("client_email"),
                              F.when(ctype == "guest", email_t).alias("guest_email"))
    old_b, old_s = with_cancellations(bookings, booked_seats, cancelled_old)
    new_b = new_rows.join(owners, "request_id").select(*[F.col(c) if c != "total" else F.col("total_dec").cast("double").alias("total")
                              for c in bookings.columns])
    bookings_after = old_b.unionByName(new_b)
    new_s = (new_rows.select("booking_id", "plane_id", "status", F.explode("numbers").alias("seat"))
             .select("plane_id", "booking_id", F.char(F.col("seat") % 128).alias("seat_col"),
                     F.shiftright("seat", 7).cast("int").alias("seat_row"),
                     F.when(F.col("status") == "active", 1).otherwise(0).alias("is_occupied"))
             .select(*booked_seats.columns))
    seats_after = old_s.unionByName(new_s)
    new_bookings = new_rows.select("booking_id", "flight_id", "status", F.col("total_dec").alias("total"))
    return FeedResult(outcomes, bookings_after, seats_after, new_bookings, cancelled_old, cached)


# ---------------------------------------------------------------- single-purpose views of the feed

def validate_seat_selections(requests: DataFrame, flights: DataFrame, seats: DataFrame, bookings: DataFrame,
                             booked_seats: DataFrame) -> DataFrame:
    """Judge each book request's seat choice on its own against the snapshot and price the valid ones."""
    books = distinct_requests(requests).where(_kind(F.col("kind")) == "book").withColumn(
        "seq", F.lit(0).cast("bigint"))
    x = seat_choice_checks(books.select("request_id", "seq", "flight_id", "seat_class", "quantity", "seats"), flights, seats,
                           bookings, booked_seats, rows=requests.count())
    reason = F.coalesce("reason", F.when(F.col("taken"), "taken"), F.when(~F.col("seat_ok"), "seat"))
    return x.select("request_id", reason.isNull().alias("valid"), reason.alias("reason"),
                    F.when(reason.isNull(), F.col("total")).alias("total"))


def confirm_bookings(requests: DataFrame, flights: DataFrame, seats: DataFrame, bookings: DataFrame,
                     booked_seats: DataFrame, clients: DataFrame) -> FeedResult:
    """Apply only the book requests, first come, first served."""
    return apply_feed(requests, flights, seats, bookings, booked_seats, clients, kinds=("book",))


def cancel_bookings(requests: DataFrame, flights: DataFrame, bookings: DataFrame,
                    booked_seats: DataFrame) -> FeedResult:
    """Apply only the customer cancellation requests; without new bookings, each booking's requests settle alone."""
    cached = Kept()
    cancels = prepare_requests(requests.where(_kind(F.col("kind")) == "cancel"), cached)
    settled = cached(settle_cancellations(cancels, cancellation_targets(cancels, bookings, flights)))
    cancelled = settled.where(F.col("reason").isNull()).select("booking_id", "new_total")
    new_bookings = bookings.select("booking_id", "flight_id", "status", F.col("total").cast(AMOUNT)).limit(0)
    return FeedResult(cancellation_outcomes(settled), *with_cancellations(bookings, booked_seats, cancelled),
                      new_bookings, cancelled, cached)


def merge_booking_outcomes(bookings: DataFrame, result: FeedResult) -> DataFrame:
    """The bookings table merged with the feed's outcomes, with the change each booking saw.

    New bookings are matched by booking_id: one that the table already holds isn't added again.
    """
    upd = result.cancelled.withColumn("upd", F.lit(True))
    old = (bookings.join(upd, "booking_id", "left")
           .select("booking_id", "flight_id",
                   F.when(F.col("upd").isNotNull(), F.lit("customercancellation")).otherwise(F.col("status")).alias("status"),
                   F.when(F.col("upd").isNotNull(), F.col("new_total")).otherwise(money(F.col("total")))
                   .cast(AMOUNT).alias("total"),
                   F.when(F.col("upd").isNotNull(), F.lit("update")).otherwise(F.lit("none")).alias("change")))
    added = result.new_bookings.join(bookings.select("booking_id"), "booking_id", "left_anti")
    new = added.select("booking_id", "flight_id", "status", F.col("total").cast(AMOUNT).alias("total"),
                       F.lit("insert").alias("change"))
    return old.unionByName(new)
