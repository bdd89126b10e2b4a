from datetime import datetime, timedelta

from flightbook.functions.ordering import sequence_numbers


def test_sequence_numbers_are_consecutive_in_order_with_ties(spark):
    t0 = datetime(2026, 1, 15, 12, 0)
    # Made-up arrivals: a third of the rows share one timestamp, the rest are spread out, ids shuffled.
    rows = [(t0, (i * 7919) % 3000) for i in range(1000)]
    rows += [(t0 + timedelta(seconds=(i * 37) % 500), 3000 + (i * 104729) % 2000) for i in range(2000)]
    df = spark.createDataFrame(rows, "received_ts timestamp_ntz, request_id bigint")
    got = sequence_numbers(df, ["received_ts", "request_id"], "seq", ranges=7).collect()
    expected = {key: i + 1 for i, key in enumerate(sorted(rows))}
    assert len(got) == len(rows)
    assert {(r.received_ts, r.request_id): r.seq for r in got} == expected


def test_rows_are_moved_once_to_be_numbered(spark):
    plan = sequence_numbers(spark.range(100), ["id"], "n", ranges=7)._jdf.queryExecution().optimizedPlan().toString()
    # The only window runs over the partitions' sizes.
    assert plan.count("Window ") == 1
