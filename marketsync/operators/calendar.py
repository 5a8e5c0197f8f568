"""Trading-calendar dimension and the operators that use it.

The calendar has one row per calendar day ``zrr`` with its trading day ``jyr``:
the day itself when the market is open, else the previous open day. The
dimension adds ``is_trading`` (zrr = jyr) and ``ordinal``, the dense rank of
``jyr``, so moving by trading days becomes integer arithmetic on ordinals plus
an equi-join back to days.

A century of days is about 36,500 rows, so Spark broadcasts the dimension into
joins with large fact tables by itself. It is read anew by every plan, so a
calendar that grows is seen at once.

Shift rules (``shift_trading_days``):

- n = 0 gives the day's own trading day (a closed day resolves backwards);
- n > 0 gives the n-th trading day strictly after the day;
- n < 0 gives the |n|-th trading day strictly before it, where a closed
  day's own trading day counts as the first step;
- a shift past either end stops at the first or last trading day;
- a day missing from the calendar is returned unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsync.functions.dates import int_to_date


class CalendarError(ValueError):
    """The calendar input breaks its rules, or a date is outside it."""


@dataclass(frozen=True)
class TradingCalendar:
    """A validated calendar dimension and the facts learnt while validating it.

    ``days`` has columns ``zrr, jyr, is_trading, ordinal``. The scalar fields
    come from one aggregate over the calendar. ``n_open`` counts its open days;
    ``max_ordinal`` can be greater, as a calendar may start on a closed day or
    lack an open one that closed days point to.
    """

    days: DataFrame
    first_day: int
    last_day: int
    max_ordinal: int
    n_open: int

    def dimension(self, *cols: str) -> DataFrame:
        """The dimension, or some of its columns."""
        return self.days.select(*cols) if cols else self.days

    def trading_days(self) -> DataFrame:
        """``ordinal, trading_day``, one row per trading day that the calendar names."""
        return self.days.select("ordinal", F.col("jyr").alias("trading_day")).distinct()

    def open_days(self) -> DataFrame:
        """``number, trading_day``: the calendar's open days, numbered from 1."""
        number = F.row_number().over(Window.orderBy("zrr"))
        return self.days.where("is_trading").select(number.alias("number"), F.col("zrr").alias("trading_day"))

    def open_counts(self) -> DataFrame:
        """``day, n_open, is_open`` for every date from the first to the last day, listed or not:
        the number of open days up to it, and whether it is one."""
        spark = self.days.sparkSession
        dates = F.sequence(F.to_date(F.lit(str(self.first_day)), "yyyyMMdd"), F.to_date(F.lit(str(self.last_day)), "yyyyMMdd"))
        every = spark.range(1).select(F.explode(dates).alias("d")).select(F.date_format("d", "yyyyMMdd").cast("int").alias("day"))
        joined = every.join(self.days, F.col("day") == F.col("zrr"), "left")
        is_open = F.coalesce("is_trading", F.lit(False))
        return joined.select("day", F.count_if(is_open).over(Window.orderBy("day")).alias("n_open"), is_open.alias("is_open"))


def trading_calendar(
    raw: DataFrame,
    day: str = "zrr",
    trading_day: str = "jyr",
) -> TradingCalendar:
    """Validate ``raw`` and build the trading-calendar dimension.

    Fails when a day is NULL or repeated, when a trading day is NULL, or when
    the trading day decreases in day order.
    """
    cal = raw.select(F.col(day).cast("int").alias("zrr"), F.col(trading_day).cast("int").alias("jyr"))

    # With one row per day a calendar stays small, so one task can sort it. One
    # sorted pass checks repeats, NULLs and decreases.
    by_day = Window.orderBy("zrr")
    checked = cal.select(
        "zrr",
        "jyr",
        (F.col("zrr") == F.col("jyr")).alias("is_trading"),
        F.dense_rank().over(Window.orderBy("jyr")).cast("int").alias("ordinal"),
        (F.lag("jyr").over(by_day) > F.col("jyr")).alias("_decreases"),
        (F.lag("zrr").over(by_day) == F.col("zrr")).alias("_repeats"),
    )
    facts = checked.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if("is_trading").alias("n_open"),
        F.count_if(F.col("zrr").isNull() | F.col("jyr").isNull()).alias("n_null"),
        F.count_if("_repeats").alias("n_repeated"),
        F.count_if("_decreases").alias("n_decreasing"),
        F.min("zrr").alias("first_day"),
        F.max("zrr").alias("last_day"),
        F.max("ordinal").alias("max_ordinal"),
    ).first()
    if facts["n_rows"] == 0:
        raise CalendarError("calendar is empty")
    problems = []
    if facts["n_null"]:
        problems.append(f"{facts['n_null']} rows with a NULL day or trading day")
    if facts["n_repeated"]:
        problems.append(f"{facts['n_repeated']} repeated days")
    if facts["n_decreasing"]:
        problems.append(f"a trading day that decreases at {facts['n_decreasing']} days")
    if problems:
        raise CalendarError("invalid calendar: " + "; ".join(problems))
    return TradingCalendar(
        days=checked.drop("_decreases", "_repeats"),
        first_day=facts["first_day"],
        last_day=facts["last_day"],
        max_ordinal=facts["max_ordinal"],
        n_open=facts["n_open"],
    )


def _as_col(value: int | Column | str) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(value)


def shift_trading_days(
    df: DataFrame, cal: TradingCalendar, col: str, n: int | Column | str, out: str
) -> DataFrame:
    """Add ``out``: ``col`` moved by ``n`` trading days. ``n`` may be a literal or a column.

    Two broadcast equi-joins: day to ordinal, then target ordinal back to day.
    """
    step = _as_col(n)
    dim = cal.dimension("zrr", "is_trading", "ordinal").select(
        F.col("zrr").alias("_sh_day"), F.col("is_trading").alias("_sh_open"), F.col("ordinal").alias("_sh_ord")
    )
    target = F.col("_sh_ord") + step + F.when((step < 0) & ~F.col("_sh_open"), 1).otherwise(0)
    clamped = F.least(F.greatest(target, F.lit(1)), F.lit(cal.max_ordinal))
    trading = cal.trading_days().select(F.col("ordinal").alias("_sh_to"), F.col("trading_day").alias("_sh_td"))
    return (
        df.join(dim, F.col(col) == F.col("_sh_day"), "left")
        .withColumn("_sh_target", F.when(F.col("_sh_ord").isNotNull(), clamped))
        .join(trading, F.col("_sh_target") == F.col("_sh_to"), "left")
        .withColumn(out, F.when(F.col("_sh_ord").isNull(), F.col(col)).otherwise(F.col("_sh_td")))
        .drop("_sh_day", "_sh_open", "_sh_ord", "_sh_target", "_sh_to", "_sh_td")
    )


def _with_range_ordinals(df: DataFrame, cal: TradingCalendar, start: str, end: str) -> DataFrame:
    """Add ``_lo`` and ``_hi``: numbers of the first and last open day in [start, end].

    Both are NULL unless both bounds are valid ``yyyyMMdd`` dates. Bounds outside
    the calendar, and dates that it lacks inside, are allowed; only its open days
    inside the range count.
    """
    lo = cal.open_counts().select(F.col("day").alias("_lo_day"), (F.col("n_open") + F.when(F.col("is_open"), 0).otherwise(1)).alias("_lo_no"))
    hi = cal.open_counts().select(F.col("day").alias("_hi_day"), F.col("n_open").alias("_hi_no"))
    valid = int_to_date(start).isNotNull() & int_to_date(end).isNotNull()
    s, e = F.col(start), F.col(end)
    first = F.when(s < cal.first_day, F.lit(1)).when(s > cal.last_day, F.lit(cal.n_open + 1)).otherwise(F.col("_lo_no"))
    last = F.when(e < cal.first_day, F.lit(0)).when(e > cal.last_day, F.lit(cal.n_open)).otherwise(F.col("_hi_no"))
    joined = df.join(lo, s == F.col("_lo_day"), "left").join(hi, e == F.col("_hi_day"), "left")
    bounds = {"_lo": F.when(valid, first).cast("int"), "_hi": F.when(valid, last).cast("int")}
    return joined.withColumns(bounds).drop("_lo_day", "_lo_no", "_hi_day", "_hi_no")


def expand_trading_days(
    df: DataFrame, cal: TradingCalendar, start: str, end: str, out: str = "trading_day", seq: str = "seq"
) -> DataFrame:
    """One row per trading day from ``start`` to ``end`` inclusive, numbered by ``seq``.

    A range starting on a closed day starts at the next trading day; a start
    after the end gives no rows; invalid or NULL bounds give no rows. The range
    becomes numbers of open days, ``sequence`` lists them and a join maps them back.
    """
    ranged = _with_range_ordinals(df, cal, start, end).where(F.col("_lo") <= F.col("_hi"))
    exploded = ranged.withColumn("_ord", F.explode(F.sequence(F.col("_lo"), F.col("_hi"))))
    trading = cal.open_days().select(F.col("number").alias("_ord"), F.col("trading_day").alias(out))
    return (
        exploded.join(trading, "_ord")
        .withColumn(seq, (F.col("_ord") - F.col("_lo") + 1).cast("int"))
        .drop("_lo", "_hi", "_ord")
    )


def count_trading_days(df: DataFrame, cal: TradingCalendar, start: str, end: str, out: str) -> DataFrame:
    """Add ``out``: the number of trading days in [start, end]; 0 when start is after end,
    NULL when either bound is NULL or not a valid date. No rows are expanded."""
    ranged = _with_range_ordinals(df, cal, start, end)
    n = F.when(F.col("_lo").isNotNull(), F.greatest(F.col("_hi") - F.col("_lo") + 1, F.lit(0)))
    return ranged.withColumn(out, n.cast("int")).drop("_lo", "_hi")


@dataclass(frozen=True)
class TradingWindow:
    """Trading days from ``start`` to ``end`` of a run: ``n_days`` of them."""

    start: int
    end: int
    n_days: int


def shifted_ordinal(ordinal: int, is_open: bool, n: int, max_ordinal: int) -> int:
    """The shift rule on one ordinal, for driver-side bounds (the same rule as ``shift_trading_days``)."""
    target = ordinal + n + (1 if n < 0 and not is_open else 0)
    return min(max(target, 1), max_ordinal)


def trading_window(cal: TradingCalendar, run_date: int, lookback: int) -> TradingWindow:
    """The window of ``lookback`` trading days back from ``run_date``, inclusive.

    Rejects a run date that is not in the calendar. Two point lookups on the
    dimension give the run date's ordinal and the window's first
    trading day; the driver receives only these scalars.
    """
    day = cal.days.where(F.col("zrr") == F.lit(run_date)).select("jyr", "is_trading", "ordinal").first()
    if day is None:
        raise CalendarError(f"run date {run_date} is not in the trading calendar")
    start_ordinal = shifted_ordinal(day["ordinal"], day["is_trading"], -lookback, cal.max_ordinal)
    start = cal.days.where(F.col("ordinal") == F.lit(start_ordinal)).select("jyr").first()["jyr"]
    n_days = max(day["ordinal"] - start_ordinal + 1, 0) if start <= run_date else 0
    return TradingWindow(start=start, end=run_date, n_days=n_days)


def filter_trading_window(
    df: DataFrame, cal: TradingCalendar, col: str, run_date: int, lookback: int
) -> DataFrame:
    """Rows of ``df`` dated on a trading day of the run's trailing window.

    The literal range reaches the source scan (Parquet row groups or the JDBC
    query) and a broadcast semi-join with the window's trading days removes
    closed days, so only the window is ever read.
    """
    window = trading_window(cal, run_date, lookback)
    days = cal.days.where(F.col("is_trading") & F.col("zrr").between(window.start, window.end)).select(
        F.col("zrr").alias("_win_day")
    )
    return df.where(F.col(col).between(window.start, window.end)).join(
        days, F.col(col) == F.col("_win_day"), "left_semi"
    )


def filter_trading_windows(
    df: DataFrame, cal: TradingCalendar, col: str, run_dates: list[int], lookback: int
) -> DataFrame:
    """Rows of ``df`` that :func:`filter_trading_window` keeps for at least one of ``run_dates``, each once.

    One scan serves all windows; it reads from the first window's start to the last run date.
    """
    runs = cal.days.where(F.col("zrr").isin(run_dates)).select(F.col("zrr").alias("_run"))
    unknown = sorted(set(run_dates) - {r["_run"] for r in runs.collect()})
    if unknown:
        raise CalendarError(f"run dates not in the trading calendar: {', '.join(map(str, unknown))}")
    windows = shift_trading_days(runs, cal, "_run", -lookback, "_start")
    days = expand_trading_days(windows, cal, "_start", "_run", "_win_day").select("_win_day").distinct()
    span = days.agg(F.min("_win_day").alias("first"), F.max("_win_day").alias("last")).first()
    return df.where(F.col(col).between(F.lit(span["first"]), F.lit(span["last"]))).join(
        days, F.col(col) == F.col("_win_day"), "left_semi"
    )


def month_trading_days(cal: TradingCalendar) -> DataFrame:
    """Per ``yyyyMM`` month: first and last trading day and the number of trading days."""
    month = (F.col("zrr") / 100).cast("int")
    open_day = F.when(F.col("is_trading"), F.col("zrr"))
    return cal.days.groupBy(month.alias("month")).agg(
        F.min(open_day).alias("first_trading_day"),
        F.max(open_day).alias("last_trading_day"),
        F.count_if("is_trading").cast("int").alias("n_trading_days"),
    )


def with_trading_calendar_columns(df: DataFrame, cal: TradingCalendar, col: str) -> DataFrame:
    """Add ``is_trading``, ``trading_day``, ``prev_trading_day``, ``next_trading_day``
    and ``ordinal`` for date column ``col``.

    Unknown dates get NULL flags, trading day and ordinal, and keep their own
    value as previous and next day. Three broadcast joins; no shuffle of ``df``.
    """
    dim = cal.dimension().select(
        F.col("zrr").alias("_tc_day"),
        F.col("jyr").alias("_tc_jyr"),
        F.col("is_trading").alias("_tc_open"),
        F.col("ordinal").alias("_tc_ord"),
    )
    prev_target = F.greatest(F.col("_tc_ord") - 1 + F.when(F.col("_tc_open"), 0).otherwise(1), F.lit(1))
    next_target = F.least(F.col("_tc_ord") + 1, F.lit(cal.max_ordinal))
    prev_days = cal.trading_days().select(F.col("ordinal").alias("_tc_p"), F.col("trading_day").alias("_tc_pd"))
    next_days = cal.trading_days().select(F.col("ordinal").alias("_tc_n"), F.col("trading_day").alias("_tc_nd"))
    known = F.col("_tc_ord").isNotNull()
    return (
        df.join(dim, F.col(col) == F.col("_tc_day"), "left")
        .join(prev_days, prev_target == F.col("_tc_p"), "left")
        .join(next_days, next_target == F.col("_tc_n"), "left")
        .select(
            *[F.col(c) for c in df.columns],
            F.col("_tc_open").alias("is_trading"),
            F.col("_tc_jyr").alias("trading_day"),
            F.when(known, F.col("_tc_pd")).otherwise(F.col(col)).alias("prev_trading_day"),
            F.when(known, F.col("_tc_nd")).otherwise(F.col(col)).alias("next_trading_day"),
            F.col("_tc_ord").alias("ordinal"),
        )
    )


def classify_closed_days(df: DataFrame, cal: TradingCalendar, col: str) -> DataFrame:
    """Rows whose ``col`` is not a trading day, with ``reason`` and ``mapped_day``.

    ``reason`` is ``closed`` for a calendar day that does not trade (``mapped_day``
    is its trading day) and ``unknown`` for a date outside the calendar.
    """
    dim = cal.dimension("zrr", "jyr", "is_trading").select(
        F.col("zrr").alias("_cd_day"), F.col("jyr").alias("_cd_jyr"), F.col("is_trading").alias("_cd_open")
    )
    joined = df.join(dim, F.col(col) == F.col("_cd_day"), "left").where(~F.coalesce(F.col("_cd_open"), F.lit(False)))
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.when(F.col("_cd_day").isNull(), F.lit("unknown")).otherwise(F.lit("closed")).alias("reason"),
        F.col("_cd_jyr").alias("mapped_day"),
    )


def is_trading_day(df: DataFrame, cal: TradingCalendar, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is a trading day (broadcast semi-join)."""
    days = cal.days.where("is_trading").select(F.col("zrr").alias("_td_day"))
    return df.join(days, F.col(col) == F.col("_td_day"), "left_semi")
