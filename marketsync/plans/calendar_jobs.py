"""Jobs on the trading calendar: the dimension, trading-day shifts, ranges, windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsync.operators import calendar as cal_ops
from marketsync.operators.relational import count_by_day
from marketsync.plans.workspace import work_database
from marketsync.sources.tables import read_table

SHIFT_STEPS = (-5, -1, 0, 1, 5)
RUN_DATE = 20240614


def load_calendar(spark: SparkSession, root: str) -> cal_ops.TradingCalendar:
    """The validated trading calendar built from ``trade_calendar``."""
    return cal_ops.trading_calendar(read_table(spark, root, "trade_calendar"))


def trading_calendar_dim(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension: ``zrr, jyr, is_trading, ordinal``; fails on a bad calendar."""
    return load_calendar(spark, root).days


def shift_trading_days(spark: SparkSession, root: str, steps: tuple[int, ...] = SHIFT_STEPS) -> DataFrame:
    """Every distinct NAV date moved by each of ``steps`` trading days: ``day, n, shifted``."""
    cal = load_calendar(spark, root)
    days = read_table(spark, root, "fund_nav").select(F.col("jzrq").alias("day")).distinct()
    pairs = days.select("day", F.explode(F.array(*[F.lit(n) for n in steps])).alias("n"))
    return cal_ops.shift_trading_days(pairs, cal, "day", F.col("n"), "shifted").select("day", "n", "shifted")


def expand_issue_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Each new issue's trading days from subscription to listing: ``ID, trading_day, seq``."""
    cal = load_calendar(spark, root)
    issues = read_table(spark, root, "new_issues").select("ID", "SGRQ", "SSRQ")
    out = cal_ops.expand_trading_days(issues, cal, "SGRQ", "SSRQ", "trading_day", "seq")
    return out.select("ID", "trading_day", "seq")


def issue_days_to_listing(spark: SparkSession, root: str) -> DataFrame:
    """Trading days from each issue's subscription to its listing: ``ID, GPDM, n_trading_days``."""
    cal = load_calendar(spark, root)
    issues = read_table(spark, root, "new_issues").select("ID", "GPDM", "SGRQ", "SSRQ")
    out = cal_ops.count_trading_days(issues, cal, "SGRQ", "SSRQ", "n_trading_days")
    return out.select("ID", "GPDM", "n_trading_days")


def window_days(cal: cal_ops.TradingCalendar, w: cal_ops.TradingWindow) -> DataFrame:
    """The trading days of a run's trailing window as a one-column ``day`` table."""
    return cal.days.where(F.col("is_trading") & F.col("zrr").between(w.start, w.end)).select(
        F.col("zrr").alias("day")
    )


def count_by_trading_day(spark: SparkSession, root: str, run_date: int = RUN_DATE, lookback: int = 20) -> DataFrame:
    """Rows of ``fund_nav`` per NAV date for every trading day of the window, 0 for empty days."""
    cal = load_calendar(spark, root)
    w = cal_ops.trading_window(cal, run_date, lookback)
    nav = read_table(spark, root, "fund_nav").where(F.col("jzrq").between(w.start, w.end))
    return count_by_day(nav, "jzrq", window_days(cal, w), "day", "n_rows")


def closed_day_rows(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Quarantine ``fund_nav`` rows dated on closed or unknown days into their own table.

    Returns the quarantine table read back: all source columns plus
    ``reason`` (closed or unknown) and ``mapped_day``.
    """
    cal = load_calendar(spark, root)
    rows = cal_ops.classify_closed_days(read_table(spark, root, "fund_nav"), cal, "jzrq")
    db = database or work_database(spark, "quarantine")
    table = f"{db}.fund_nav_closed_days"
    rows.write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def month_end_trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Per month: first and last trading day and the number of trading days."""
    return cal_ops.month_trading_days(load_calendar(spark, root)).select(
        "month", "first_trading_day", "last_trading_day", "n_trading_days"
    )


def month_end_nav(spark: SparkSession, root: str) -> DataFrame:
    """Each fund's last net value of every month.

    Only NAV dates that trade count. Per fund and month, the greatest NAV
    date wins, and of that date the latest correction (greatest ``gxsj``).
    One aggregate with partial aggregation picks both; a broadcast join with
    the month table flags whether the date is the month's last trading day.
    """
    cal = load_calendar(spark, root)
    nav = cal_ops.is_trading_day(read_table(spark, root, "fund_nav").select("jjdm", "jzrq", "gxsj", "jjjz"), cal, "jzrq")
    month = (F.col("jzrq") / 100).cast("int")
    best = nav.groupBy("jjdm", month.alias("month")).agg(F.max(F.struct("jzrq", "gxsj", "jjjz")).alias("_b"))
    months = F.broadcast(cal_ops.month_trading_days(cal).select(F.col("month").alias("_m"), "last_trading_day"))
    return best.join(months, F.col("month") == F.col("_m"), "left").select(
        "jjdm",
        "month",
        F.col("_b.jzrq").alias("nav_date"),
        F.col("_b.jjjz").alias("jjjz"),
        F.coalesce(F.col("_b.jzrq") == F.col("last_trading_day"), F.lit(False)).alias("is_month_end"),
    )


def with_trading_calendar_columns(spark: SparkSession, root: str) -> DataFrame:
    """``fund_share`` rows with open flag, trading day, previous/next trading day and ordinal."""
    cal = load_calendar(spark, root)
    return cal_ops.with_trading_calendar_columns(read_table(spark, root, "fund_share"), cal, "rq")


def sync_window_plan(spark: SparkSession, root: str, run_date: int = RUN_DATE) -> DataFrame:
    """Each window-sync control row's trading-day window for ``run_date``."""
    cal = load_calendar(spark, root)
    specs = read_table(spark, root, "sync_spec").where((F.col("sync_type") == 2) & F.col("jyr_dif").isNotNull())
    specs = specs.select(
        "table_name",
        "seq",
        F.lower("sync_col").alias("sync_col"),
        F.lit(run_date).cast("int").alias("window_end"),
        (-F.col("jyr_dif")).alias("_back"),
    )
    shifted = cal_ops.shift_trading_days(specs, cal, "window_end", F.col("_back"), "window_start")
    counted = cal_ops.count_trading_days(shifted, cal, "window_start", "window_end", "n_trading_days")
    return counted.select("table_name", "seq", "sync_col", "window_start", "window_end", "n_trading_days")


def correction_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """How many trading days after its NAV date each ``fund_nav`` row arrived.

    A row arrives with the first run on or after its update date (``gxsj``), so an update on a
    closed day counts for the next trading day. Its lag is the number of trading days from the
    trading day of its NAV date to that run. Per lag: ``n_rows``, ``n_funds`` and ``share_within``,
    the fraction of the rows with a known lag whose lag is at most this one. That shows what lookback
    a window sync needs to pick up a given share of late corrections. Rows whose NAV date or update
    date is not in the calendar are counted under a NULL lag, which has no share.

    Two joins with the calendar and one aggregation with partial counts; the cumulative share runs
    over one row per lag value.
    """
    cal = load_calendar(spark, root)
    nav = read_table(spark, root, "fund_nav").select("jjdm", "jzrq", F.date_format("gxsj", "yyyyMMdd").cast("int").alias("upd"))
    nav_ord = cal.dimension().select(F.col("zrr").alias("_nz"), F.col("ordinal").alias("_no"))
    run_ord = (F.col("ordinal") + F.when(F.col("is_trading"), 0).otherwise(1)).alias("_ro")
    runs = cal.dimension().select(F.col("zrr").alias("_uz"), run_ord)
    lags = (
        nav.join(nav_ord, F.col("jzrq") == F.col("_nz"), "left")
        .join(runs, F.col("upd") == F.col("_uz"), "left")
        .select("jjdm", (F.col("_ro") - F.col("_no")).alias("lag_trading_days"))
    )
    per_lag = lags.groupBy("lag_trading_days").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("jjdm").alias("n_funds")
    )
    # One row per distinct lag (bounded by the calendar's length), so a global window is cheap.
    running = Window.orderBy("lag_trading_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = F.when(F.col("lag_trading_days").isNotNull(), F.col("n_rows"))
    share = F.sum(known).over(running) / F.sum(known).over(Window.partitionBy())
    return per_lag.select("lag_trading_days", "n_rows", "n_funds", share.alias("share_within"))


def nav_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Trading days on which a fund has no ``fund_nav`` row, between its first and last NAV date.

    Per fund (``jjdm`` as stored) the range runs from its least to its greatest ``jzrq`` that is a
    trading day. Open days are numbered, so a gap shows as a jump between a fund's neighbouring
    days, and only gaps are expanded. A fund has at most one row per trading day by then, however
    many NAV rows it has. Columns: ``jjdm, missing_day``.
    """
    cal = load_calendar(spark, root)
    open_days = cal.open_days()
    nav = read_table(spark, root, "fund_nav").select("jjdm", "jzrq")
    present = nav.join(open_days, F.col("jzrq") == F.col("trading_day")).select("jjdm", "number").distinct()
    after = F.lead("number").over(Window.partitionBy("jjdm").orderBy("number"))
    gaps = present.withColumn("_next", after).where(F.col("_next") > F.col("number") + 1)
    missing = gaps.select("jjdm", F.explode(F.sequence(F.col("number") + 1, F.col("_next") - 1)).alias("number"))
    return missing.join(open_days, "number").select("jjdm", F.col("trading_day").alias("missing_day"))


# --- expected results as DuckDB SQL, stated from the definitions by counting trading days ---

# Open days numbered 1, 2, ... in day order.
_OPEN_DAYS = "SELECT zrr AS d, CAST(row_number() OVER (ORDER BY zrr) AS INTEGER) AS k FROM trade_calendar WHERE zrr = jyr"

CALENDAR_DIMENSION_SQL = """
SELECT zrr, jyr, zrr = jyr AS is_trading,
       CAST(dense_rank() OVER (ORDER BY jyr) AS INTEGER) AS ordinal
FROM trade_calendar
"""

SHIFTED_NAV_DATES_SQL = f"""
WITH td AS ({_OPEN_DAYS}),
     days AS (SELECT DISTINCT jzrq AS day FROM fund_nav),
     steps AS (SELECT unnest([-5, -1, 0, 1, 5]) AS n),
     base AS (
       SELECT days.day, steps.n, c.jyr, c.zrr IS NOT NULL AS known, c.zrr = c.jyr AS open,
              (SELECT count(*) FROM td WHERE td.d <= days.day) AS c
       FROM days CROSS JOIN steps LEFT JOIN trade_calendar c ON c.zrr = days.day)
SELECT day, n,
       CASE WHEN NOT known THEN day
            WHEN n = 0 THEN jyr
            ELSE (SELECT d FROM td WHERE k = greatest(1, least((SELECT max(k) FROM td),
                    CASE WHEN n < 0 AND NOT open THEN c + n + 1 ELSE c + n END)))
       END AS shifted
FROM base
"""

_VALID_ISSUE_RANGE = """
    SGRQ BETWEEN 10000101 AND 99991231 AND try_strptime(CAST(SGRQ AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND SSRQ BETWEEN 10000101 AND 99991231 AND try_strptime(CAST(SSRQ AS VARCHAR), '%Y%m%d') IS NOT NULL
"""

ISSUE_TRADING_DAYS_SQL = f"""
SELECT i.ID, t.zrr AS trading_day,
       CAST(row_number() OVER (PARTITION BY i.ID ORDER BY t.zrr) AS INTEGER) AS seq
FROM new_issues i JOIN trade_calendar t ON t.zrr = t.jyr AND t.zrr BETWEEN i.SGRQ AND i.SSRQ
WHERE {_VALID_ISSUE_RANGE}
"""

ISSUE_DAYS_TO_LISTING_SQL = f"""
SELECT i.ID, i.GPDM,
       CASE WHEN {_VALID_ISSUE_RANGE} THEN CAST((SELECT count(*) FROM trade_calendar t
            WHERE t.zrr = t.jyr AND t.zrr BETWEEN i.SGRQ AND i.SSRQ) AS INTEGER) END AS n_trading_days
FROM new_issues i
"""


def _window_start_sql(run_date: int, lookback: str) -> str:
    """SQL for shift(run_date, -lookback) by counting open days (lookback may be a column)."""
    return f"""(SELECT CASE WHEN {lookback} = 0 THEN (SELECT jyr FROM trade_calendar WHERE zrr = {run_date})
            ELSE (SELECT d FROM td WHERE k = greatest(1, least((SELECT max(k) FROM td),
                   (SELECT count(*) FROM td WHERE d <= {run_date}) - {lookback}
                   + CASE WHEN {lookback} > 0 AND (SELECT zrr <> jyr FROM trade_calendar WHERE zrr = {run_date})
                          THEN 1 ELSE 0 END))) END)"""


NAV_ROWS_PER_WINDOW_DAY_SQL = f"""
WITH td AS ({_OPEN_DAYS}),
     win AS (SELECT d AS day FROM td WHERE d BETWEEN {_window_start_sql(RUN_DATE, '20')} AND {RUN_DATE})
SELECT day, (SELECT count(*) FROM fund_nav WHERE jzrq = day) AS n_rows FROM win
"""

CLOSED_DAY_NAV_ROWS_SQL = """
SELECT f.*, CASE WHEN c.zrr IS NULL THEN 'unknown' ELSE 'closed' END AS reason, c.jyr AS mapped_day
FROM fund_nav f LEFT JOIN trade_calendar c ON c.zrr = f.jzrq
WHERE c.zrr IS NULL OR c.zrr <> c.jyr
"""

MONTH_TRADING_DAYS_SQL = """
SELECT CAST(zrr // 100 AS INTEGER) AS month,
       min(zrr) FILTER (WHERE zrr = jyr) AS first_trading_day,
       max(zrr) FILTER (WHERE zrr = jyr) AS last_trading_day,
       CAST(count(*) FILTER (WHERE zrr = jyr) AS INTEGER) AS n_trading_days
FROM trade_calendar GROUP BY 1
"""

# Ties on gxsj are broken by the greater jjjz (NULL lowest), as the job does.
MONTH_END_NAV_SQL = """
WITH f AS (
  SELECT f.jjdm, f.jzrq, f.gxsj, f.jjjz, CAST(f.jzrq // 100 AS INTEGER) AS month
  FROM fund_nav f JOIN trade_calendar c ON c.zrr = f.jzrq AND c.zrr = c.jyr),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY jjdm, month
                               ORDER BY jzrq DESC, gxsj DESC, jjjz DESC NULLS LAST) AS r FROM f)
SELECT jjdm, month, jzrq AS nav_date, jjjz,
       jzrq = (SELECT max(zrr) FROM trade_calendar WHERE zrr = jyr AND zrr // 100 = month) AS is_month_end
FROM ranked WHERE r = 1
"""

SHARES_WITH_CALENDAR_SQL = f"""
WITH td AS ({_OPEN_DAYS})
SELECT s.*, c.zrr = c.jyr AS is_trading, c.jyr AS trading_day,
       CASE WHEN c.zrr IS NULL THEN s.rq ELSE (SELECT d FROM td WHERE k = greatest(1,
            (SELECT count(*) FROM td WHERE d <= s.rq) - 1 + CASE WHEN c.zrr = c.jyr THEN 0 ELSE 1 END)) END
         AS prev_trading_day,
       CASE WHEN c.zrr IS NULL THEN s.rq ELSE (SELECT d FROM td WHERE k = least((SELECT max(k) FROM td),
            (SELECT count(*) FROM td WHERE d <= s.rq) + 1)) END AS next_trading_day,
       CASE WHEN c.zrr IS NOT NULL THEN CAST((SELECT count(*) FROM td WHERE d <= c.jyr) AS INTEGER) END AS ordinal
FROM fund_share s LEFT JOIN trade_calendar c ON c.zrr = s.rq
"""

SYNC_WINDOWS_SQL = f"""
WITH td AS ({_OPEN_DAYS}),
     s AS (SELECT table_name, seq, lower(sync_col) AS sync_col, jyr_dif FROM sync_spec
           WHERE sync_type = 2 AND jyr_dif IS NOT NULL),
     w AS (SELECT table_name, seq, sync_col, {_window_start_sql(RUN_DATE, 's.jyr_dif')} AS window_start,
                  {RUN_DATE} AS window_end FROM s)
SELECT table_name, seq, sync_col, window_start, window_end,
       CAST((SELECT count(*) FROM td WHERE d BETWEEN window_start AND window_end) AS INTEGER) AS n_trading_days
FROM w
"""

CORRECTION_LAGS_SQL = """
WITH dim AS (SELECT zrr, dense_rank() OVER (ORDER BY jyr) AS ordinal, (zrr <> jyr)::INTEGER AS closed FROM trade_calendar),
     l AS (SELECT f.jjdm, u.ordinal + u.closed - n.ordinal AS lag_trading_days
           FROM fund_nav f
           LEFT JOIN dim n ON n.zrr = f.jzrq
           LEFT JOIN dim u ON u.zrr = CAST(strftime(f.gxsj, '%Y%m%d') AS INTEGER)),
     g AS (SELECT CAST(lag_trading_days AS INTEGER) AS lag_trading_days, count(*) AS n_rows,
                  count(DISTINCT jjdm) AS n_funds FROM l GROUP BY 1)
SELECT lag_trading_days, n_rows, n_funds,
       CASE WHEN lag_trading_days IS NOT NULL THEN
         (SELECT sum(n_rows) FROM g AS e WHERE e.lag_trading_days <= g.lag_trading_days)::DOUBLE
         / (SELECT sum(n_rows) FROM g AS e WHERE e.lag_trading_days IS NOT NULL) END AS share_within
FROM g
"""

NAV_GAPS_SQL = """
WITH open AS (SELECT zrr FROM trade_calendar WHERE zrr = jyr),
     present AS (SELECT DISTINCT f.jjdm, f.jzrq FROM fund_nav f JOIN open o ON o.zrr = f.jzrq),
     ranges AS (SELECT jjdm, min(jzrq) AS first_day, max(jzrq) AS last_day FROM present GROUP BY jjdm)
SELECT r.jjdm, o.zrr AS missing_day
FROM ranges r JOIN open o ON o.zrr BETWEEN r.first_day AND r.last_day
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.jjdm = r.jjdm AND p.jzrq = o.zrr)
"""
