"""Each library job over the sf0.001 tables matches the DuckDB SQL that states its expected result."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest
from marketsync.plans import calendar_jobs as C
from marketsync.plans import table_jobs as T

TABLES = ("fund_nav", "fund_share", "new_issues", "trade_calendar", "sync_spec", "code_map", "sync_audit", "text_lines")


def _norm(v):
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)):
        return ("n", Decimal(v).normalize())
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dt.datetime):
        return ("t", v)
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day))
    if v is None:
        return ("", "")
    return ("s", v)


DATA_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=DATA_SETS)
def sf(request, data_dir):
    """The smallest scale, and the copy with NULLs, repeated rows and repeated keys when present."""
    import os

    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con


def test_schema_drift_report(spark, sf):
    rows = [tuple(r) for r in T.schema_drift_report(spark, sf).collect()]
    assert rows == [("gxrq", "missing", None, "int")]


def test_limit_rows(spark, sf, duck):
    got = [tuple(r) for r in T.limit_rows(spark, sf).collect()]
    pool = duck.execute("SELECT * FROM fund_nav WHERE jzrq = 20240614").fetchall()
    assert len(got) == min(10, len(pool))
    for row in set(got):
        assert got.count(row) <= sum(1 for p in pool if tuple(_norm(v) for v in p) == tuple(_norm(v) for v in row))


def test_run_sql_steps(spark, sf):
    rows = T.run_sql_steps(spark, sf).collect()
    assert sum(r["n_rows"] for r in rows) == T.count_rows(spark, sf).first()["n"]


def _plan(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


CALENDAR_JOINS = {C.shift_trading_days, C.expand_issue_trading_days, C.with_trading_calendar_columns,
                  C.closed_day_rows, C.month_end_nav, C.nav_gap_report, C.correction_lag_report}
