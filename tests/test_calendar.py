import pytest
from pyspark.sql import functions as F

from marketsync.operators import calendar as cal_ops
from tests.conftest import plan_text, weekday_calendar

# Hand-derived trading-day shifts on the calendar 2021-05-31 .. 2021-06-11
# (weekend 0605/0606 maps to 0604).
SHIFT_CASES = [
    (20210604, 0, 20210604),
    (20210604, 1, 20210607),
    (20210607, -1, 20210604),
    (20210605, 0, 20210604),
    (20210605, -1, 20210604),
    (20210606, -2, 20210603),
    (20210605, 1, 20210607),
    (20210601, -9, 20210531),
    (20210610, 9, 20210611),
    (20200101, 3, 20200101),
]


@pytest.fixture(scope="module")
def cal(spark):
    return cal_ops.trading_calendar(weekday_calendar(spark))


def test_dimension_flags_and_ordinals(cal):
    rows = {r["zrr"]: r for r in cal.days.collect()}
    assert rows[20210605]["is_trading"] is False
    assert rows[20210605]["ordinal"] == rows[20210604]["ordinal"] == 5
    assert rows[20210607]["ordinal"] == 6
    assert cal.max_ordinal == 10


def test_shift_cases(spark, cal):
    df = spark.createDataFrame([(d, n) for d, n, _ in SHIFT_CASES], "d int, n int")
    got = {(r["d"], r["n"]): r["s"] for r in cal_ops.shift_trading_days(df, cal, "d", "n", "s").collect()}
    for d, n, want in SHIFT_CASES:
        assert got[(d, n)] == want, (d, n)


def test_shift_literal_step_and_null_day(spark, cal):
    df = spark.createDataFrame([(20210604,), (None,)], "d int")
    got = sorted(cal_ops.shift_trading_days(df, cal, "d", 1, "s").collect(), key=lambda r: r["d"] or 0)
    assert got[0]["s"] is None and got[1]["s"] == 20210607


def test_shift_round_trip_away_from_ends(spark, cal):
    days = [20210602, 20210603, 20210604, 20210607, 20210608]
    df = spark.createDataFrame([(d, n) for d in days for n in (1, 2)], "d int, n int")
    fwd = cal_ops.shift_trading_days(df, cal, "d", "n", "s")
    back = cal_ops.shift_trading_days(fwd.withColumn("m", -F.col("n")), cal, "s", "m", "b")
    for r in back.collect():
        if 20210531 < r["s"] < 20210611:
            assert r["b"] == r["d"]


def test_expand_range_from_closed_day(spark, cal):
    df = spark.createDataFrame([(1, 20210605, 20210608), (2, 20210609, 20210602), (3, 0, 20210608)],
                               "id int, a int, b int")
    got = sorted((r["id"], r["t"], r["k"]) for r in cal_ops.expand_trading_days(df, cal, "a", "b", "t", "k").collect())
    assert got == [(1, 20210607, 1), (1, 20210608, 2)]


def test_expand_bounds_outside_calendar(spark, cal):
    df = spark.createDataFrame([(1, 20200101, 20210601), (2, 20210610, 20221231), (3, 20221201, 20221231)],
                               "id int, a int, b int")
    got = sorted((r["id"], r["t"]) for r in cal_ops.expand_trading_days(df, cal, "a", "b", "t", "k").collect())
    assert got == [(1, 20210531), (1, 20210601), (2, 20210610), (2, 20210611)]


def test_count_matches_expand(spark, cal):
    df = spark.createDataFrame(
        [(1, 20210605, 20210608), (2, 20210609, 20210602), (3, None, 20210608), (4, 20210230, 20210608),
         (5, 20200101, 20300101)],
        "id int, a int, b int",
    )
    counts = {r["id"]: r["n"] for r in cal_ops.count_trading_days(df, cal, "a", "b", "n").collect()}
    assert counts == {1: 2, 2: 0, 3: None, 4: None, 5: 10}


def test_window_and_filter(spark, cal):
    w = cal_ops.trading_window(cal, 20210607, 2)
    assert (w.start, w.end, w.n_days) == (20210603, 20210607, 3)
    closed = cal_ops.trading_window(cal, 20210606, 2)
    assert (closed.start, closed.n_days) == (20210603, 2)
    facts = spark.createDataFrame([(d,) for d in (20210602, 20210603, 20210605, 20210607, 20210608)], "d int")
    kept = sorted(r["d"] for r in cal_ops.filter_trading_window(facts, cal, "d", 20210607, 2).collect())
    assert kept == [20210603, 20210607]


def test_run_date_outside_calendar_rejected(cal):
    with pytest.raises(cal_ops.CalendarError):
        cal_ops.trading_window(cal, 20300101, 2)


@pytest.mark.parametrize(
    "rows",
    [
        [(20210601, 20210601), (20210601, 20210601)],
        [(20210601, None)],
        [(20210601, 20210601), (20210602, 20210531)],
    ],
    ids=["repeated day", "null trading day", "decreasing trading day"],
)
def test_bad_calendars_fail(spark, rows):
    with pytest.raises(cal_ops.CalendarError):
        cal_ops.trading_calendar(spark.createDataFrame(rows, "zrr int, jyr int"))


def test_holiday_run_and_month_days(spark):
    cal = cal_ops.trading_calendar(weekday_calendar(spark, "2021-09-27", "2021-10-12",
                                                    holidays=[f"2021-10-0{i}" for i in range(1, 8)]))
    months = {r["month"]: r for r in cal_ops.month_trading_days(cal).collect()}
    assert months[202110]["first_trading_day"] == 20211008
    assert months[202109]["last_trading_day"] == 20210930
    df = spark.createDataFrame([(20211004,)], "d int")
    assert cal_ops.shift_trading_days(df, cal, "d", 1, "s").first()["s"] == 20211008
    assert cal_ops.shift_trading_days(df, cal, "d", -1, "s").first()["s"] == 20210930


def test_calendar_columns_for_unknown_dates(spark, cal):
    df = spark.createDataFrame([(20210605, "a"), (20300101, "b")], "rq int, k string")
    got = {r["k"]: r for r in cal_ops.with_trading_calendar_columns(df, cal, "rq").collect()}
    assert got["a"]["is_trading"] is False and got["a"]["trading_day"] == 20210604
    assert got["a"]["prev_trading_day"] == 20210604 and got["a"]["next_trading_day"] == 20210607
    assert got["b"]["is_trading"] is None and got["b"]["prev_trading_day"] == 20300101


def test_shift_plan_broadcasts_and_stays_in_jvm(spark, scratch):
    weekday_calendar(spark).write.parquet(f"{scratch}/plan_calendar")
    cal = cal_ops.trading_calendar(spark.read.parquet(f"{scratch}/plan_calendar"))
    df = spark.createDataFrame([(20210604, 1)], "d int, n int")
    plan = plan_text(cal_ops.shift_trading_days(df, cal, "d", "n", "s"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "EvalPython" not in plan


def odd_calendar(spark):
    """Starts on two closed days and lacks 2021-06-05 and 2021-06-06."""
    rows = [(20210529, 20210528), (20210530, 20210528), (20210531, 20210531), (20210601, 20210601), (20210604, 20210604), (20210607, 20210607)]
    return cal_ops.trading_calendar(spark.createDataFrame(rows, "zrr int, jyr int"))


def test_calendar_that_starts_on_a_closed_day(spark):
    cal = odd_calendar(spark)
    days = spark.createDataFrame([(20210529,), (20210531,)], "d int")
    shifted = {r["d"]: (r["same"], r["back"]) for r in cal_ops.shift_trading_days(cal_ops.shift_trading_days(days, cal, "d", 0, "same"), cal, "d", -3, "back").collect()}
    assert shifted == {20210529: (20210528, 20210528), 20210531: (20210531, 20210528)}
    assert cal_ops.trading_window(cal, 20210601, 5).start == 20210528


def test_ranges_with_closed_first_day_and_missing_bounds(spark):
    cal = odd_calendar(spark)
    ranges = spark.createDataFrame([(1, 20210529, 20210601), (2, 20210602, 20210606), (3, 20210605, 20210607), (4, 20200101, 20301231)], "k int, s int, e int")
    counts = {r["k"]: r["n"] for r in cal_ops.count_trading_days(ranges, cal, "s", "e", "n").collect()}
    assert counts == {1: 2, 2: 1, 3: 1, 4: 4}
    listed = sorted((r["k"], r["seq"], r["trading_day"]) for r in cal_ops.expand_trading_days(ranges, cal, "s", "e").collect())
    assert listed[:4] == [(1, 1, 20210531), (1, 2, 20210601), (2, 1, 20210604), (3, 1, 20210607)]


def test_calendar_is_read_anew(spark, scratch):
    path = f"{scratch}/growing_calendar"
    spark.createDataFrame([(20210531, 20210531)], "zrr int, jyr int").write.parquet(path)
    assert cal_ops.trading_calendar(spark.read.parquet(path)).days.count() == 1
    spark.createDataFrame([(20210601, 20210601)], "zrr int, jyr int").write.mode("append").parquet(path)
    assert cal_ops.trading_calendar(spark.read.parquet(path)).days.count() == 2


def test_windows_of_several_runs_are_read_together(spark, cal):
    days = spark.createDataFrame([(d,) for d in [*range(20210531, 20210532), *range(20210601, 20210612), 20210601]], "d int")
    runs = [20210602, 20210606, 20210611]
    for lookback in (0, 1, 3):
        single = {r["d"] for run in runs for r in cal_ops.filter_trading_window(days, cal, "d", run, lookback).collect()}
        got = [r["d"] for r in cal_ops.filter_trading_windows(days, cal, "d", runs, lookback).collect()]
        assert set(got) == single and got.count(20210601) == 2 * (20210601 in single)
    with pytest.raises(cal_ops.CalendarError, match="20300101"):
        cal_ops.filter_trading_windows(days, cal, "d", [20210602, 20300101], 1)


def test_gaps_and_update_lags_of_a_small_history(spark, scratch):
    from marketsync.plans import calendar_jobs

    root = f"{scratch}/small_history"
    weekday_calendar(spark).write.parquet(f"{root}/trade_calendar.parquet")
    # Made-up rows: fund, NAV date and update time; 20210605 is a Saturday, 2030 is outside the calendar.
    rows = [("a", 20210601, "2021-06-01 20:00:00"), ("a", 20210604, "2021-06-05 08:00:00"),
            ("a", 20210608, "2021-06-08 20:00:00"), ("b", 20210604, "2030-01-01 00:00:00"), ("b", 20210604, None)]
    nav = spark.createDataFrame(rows, "jjdm string, jzrq int, t string")
    nav.select("jjdm", "jzrq", F.col("t").cast("timestamp").alias("gxsj")).write.parquet(f"{root}/fund_nav.parquet")
    gaps = calendar_jobs.nav_gap_report(spark, root).collect()
    assert sorted(map(tuple, gaps)) == [("a", 20210602), ("a", 20210603), ("a", 20210607)]
    lags = {r["lag_trading_days"]: (r["n_rows"], r["n_funds"], r["share_within"]) for r in calendar_jobs.correction_lag_report(spark, root).collect()}
    assert lags == {0: (2, 1, 2 / 3), 1: (1, 1, 1.0), None: (2, 1, None)}
