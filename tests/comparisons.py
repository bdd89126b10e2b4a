"""Helpers that compare jobs with DuckDB statements."""

import os
from decimal import Decimal

import duckdb

AIRLINE_TABLES = ["airports", "routes", "planes", "seats", "flights", "bookings", "booked_seats",
                  "registered_clients", "pilots", "attendants", "crew_assignments", "booking_requests",
                  "flight_searches", "conflict_probes", "flight_proposals", "applications"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in AIRLINE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, (float, Decimal)):
        return round(float(v), 6)
    return v


def duck_rows(con, sql):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(spark_df, con, sql):
    cols, expected = duck_rows(con, sql)
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    idx = [cols.index(c) for c in got_cols]
    a = sorted((tuple(_norm_value(x) for x in r) for r in spark_df.collect()), key=repr)
    b = sorted((tuple(_norm_value(r[i]) for i in idx) for r in expected), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    diff = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diff, diff[:5]
