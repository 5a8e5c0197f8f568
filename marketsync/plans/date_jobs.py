"""Date and time enrichment jobs over NAV dates, share dates, issue dates and audit times.

All columns come from native expressions in one projection per job, so each
job is a single scan with no shuffle (jobs over distinct NAV dates add one
aggregation that reduces the table to its dates first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsync.functions import dates as D
from marketsync.operators import dates as ops
from marketsync.operators.dates import LOOKBACK_DAYS
from marketsync.sources.tables import read_table


def _nav_days(spark: SparkSession, root: str) -> DataFrame:
    """Distinct NAV dates of ``fund_nav`` as ``day`` (one aggregation shrinks the table first)."""
    return read_table(spark, root, "fund_nav").select(F.col("jzrq").alias("day")).distinct()


def normalize_issue_dates(spark: SparkSession, root: str) -> DataFrame:
    """Strictly parsed issue dates, the subscription date as text, and a count of bad values."""
    issues = read_table(spark, root, "new_issues").select("ID", "SGRQ", "ZQGBR", "SSRQ")
    for col in ("SGRQ", "ZQGBR", "SSRQ"):
        issues = ops.normalize_dates(issues, col, out=f"{col.lower()}_d")
    bad = sum(F.col(f"{c}_d_bad").cast("int") for c in ("sgrq", "zqgbr", "ssrq"))
    return issues.select(
        "ID",
        F.col("sgrq_d").alias("sgrq"),
        F.col("zqgbr_d").alias("zqgbr"),
        F.col("ssrq_d").alias("ssrq"),
        F.col("sgrq_d_text").alias("sgrq_text"),
        bad.cast("int").alias("n_bad"),
    )


def audit_start_before_end(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows whose start precedes their end in whole seconds."""
    audit = read_table(spark, root, "sync_audit").select("id", "start_time", "end_time")
    return ops.filter_before(audit, "start_time", "end_time")


def shift_nav_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each NAV date one day, one month and one year later and earlier (months clamp to month end)."""
    days = _nav_days(spark, root)
    for unit in ("day", "month", "year"):
        days = ops.shift_dates(days, "day", 1, unit, f"next_{unit}")
        days = ops.shift_dates(days, "day", -1, unit, f"prev_{unit}")
    return days.select("day", "next_day", "prev_day", "next_month", "prev_month", "next_year", "prev_year")


def audit_period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Start and end of the day, month, quarter and year of each audit row's start time."""
    audit = read_table(spark, root, "sync_audit").select("id", "start_time")
    for period, offset, prefix in (("day", 0, "day"), ("month", 0, "month"), ("month", -1, "prev_month"),
                                   ("month", 1, "next_month"), ("quarter", 0, "quarter"), ("year", 0, "year")):
        audit = ops.with_period_bounds(audit, "start_time", period, offset, prefix)
    return audit.select(
        "id", "day_start", "day_end", "month_start", "month_end", "prev_month_end", "next_month_start",
        "quarter_start", "quarter_end", "year_start",
    )


def nav_date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Year, month, zero-based month index, quarter and month length of each NAV date."""
    return ops.with_date_parts(_nav_days(spark, root), "day")


def nav_reporting_week(spark: SparkSession, root: str) -> DataFrame:
    """Reporting week of each NAV date, the week's Monday-to-Sunday bounds and its label."""
    return ops.with_reporting_week(_nav_days(spark, root), "day")


def audit_elapsed(spark: SparkSession, root: str) -> DataFrame:
    """Day difference, elapsed milliseconds and a readable duration of each audit row."""
    audit = read_table(spark, root, "sync_audit").select("id", "start_time", "end_time")
    return ops.with_elapsed(audit, "start_time", "end_time").select("id", "days_between", "elapsed_ms", "duration")


def audit_time_of_day(spark: SparkSession, root: str, begin: str = "22:00", end: str = "02:00",
                      at: str = "03:00:00") -> DataFrame:
    """Whether each audit row starts in the nightly window, AM/PM, and the next ``at`` clock time."""
    audit = read_table(spark, root, "sync_audit").select("id", "start_time")
    return ops.with_time_of_day(audit, "start_time", begin, end, at, "next_0300").select(
        "id", "in_window", "am_pm", "next_0300"
    )


def nav_lookback_anchors(spark: SparkSession, root: str, back: tuple[int, ...] = LOOKBACK_DAYS) -> DataFrame:
    """The dates 1, 7, 30, 90, 182 and 365 calendar days before each NAV date."""
    return ops.with_lookback_anchors(_nav_days(spark, root), "day", back)


def with_reporting_period_columns(spark: SparkSession, root: str) -> DataFrame:
    """``fund_share`` rows with year, quarter, month, reporting week and month/quarter bounds."""
    shares = read_table(spark, root, "fund_share")
    d = ops.as_date(shares, "rq")
    month_start = F.trunc(d, "month")
    quarter_start = F.trunc(d, "quarter")
    return shares.select(
        *shares.columns,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        D.reporting_week(d).alias("week"),
        month_start.alias("month_start"),
        F.last_day(d).alias("month_end"),
        quarter_start.alias("quarter_start"),
        F.date_sub(F.add_months(quarter_start, 3), 1).alias("quarter_end"),
    )


# --- expected results as DuckDB SQL ---
# DuckDB numbers weekdays Sunday = 0 to Saturday = 6; the formulas below add 1
# where the definition counts Sunday = 1.

_NAV_DAYS = """
SELECT DISTINCT jzrq AS day, CAST(try_strptime(CAST(jzrq AS VARCHAR), '%Y%m%d') AS DATE) AS dt FROM fund_nav
"""


def _ymd(expr: str) -> str:
    return f"CAST(strftime({expr}, '%Y%m%d') AS INTEGER)"


def _valid_date(col: str) -> str:
    return (f"CASE WHEN {col} BETWEEN 10000101 AND 99991231 "
            f"THEN CAST(try_strptime(CAST({col} AS VARCHAR), '%Y%m%d') AS DATE) END")


ISSUE_DATES_NORMALIZED_SQL = f"""
WITH p AS (
  SELECT ID, SGRQ AS raw_sgrq, ZQGBR AS raw_zqgbr, SSRQ AS raw_ssrq, {_valid_date('SGRQ')} AS d_sgrq,
         {_valid_date('ZQGBR')} AS d_zqgbr, {_valid_date('SSRQ')} AS d_ssrq
  FROM new_issues)
SELECT ID, d_sgrq AS sgrq, d_zqgbr AS zqgbr, d_ssrq AS ssrq, strftime(d_sgrq, '%Y-%m-%d') AS sgrq_text,
       CAST((raw_sgrq IS NOT NULL AND d_sgrq IS NULL)::INT + (raw_zqgbr IS NOT NULL AND d_zqgbr IS NULL)::INT
            + (raw_ssrq IS NOT NULL AND d_ssrq IS NULL)::INT AS INTEGER) AS n_bad
FROM p
"""

AUDIT_START_BEFORE_END_SQL = """
SELECT id, start_time, end_time FROM sync_audit
WHERE date_trunc('second', start_time) < date_trunc('second', end_time)
"""

NAV_DATES_SHIFTED_SQL = f"""
WITH d AS ({_NAV_DAYS})
SELECT day, {_ymd("dt + INTERVAL 1 DAY")} AS next_day, {_ymd("dt - INTERVAL 1 DAY")} AS prev_day,
       {_ymd("dt + INTERVAL 1 MONTH")} AS next_month, {_ymd("dt - INTERVAL 1 MONTH")} AS prev_month,
       {_ymd("dt + INTERVAL 1 YEAR")} AS next_year, {_ymd("dt - INTERVAL 1 YEAR")} AS prev_year
FROM d
"""

AUDIT_PERIOD_BOUNDS_SQL = """
WITH a AS (SELECT id, CAST(date_trunc('day', start_time) AS TIMESTAMP) AS d,
                  CAST(date_trunc('month', start_time) AS TIMESTAMP) AS m,
                  CAST(date_trunc('quarter', start_time) AS TIMESTAMP) AS q,
                  CAST(date_trunc('year', start_time) AS TIMESTAMP) AS y FROM sync_audit)
SELECT id, d AS day_start, d + INTERVAL 1 DAY - INTERVAL 1 MILLISECOND AS day_end,
       m AS month_start, m + INTERVAL 1 MONTH - INTERVAL 1 MILLISECOND AS month_end,
       m - INTERVAL 1 MILLISECOND AS prev_month_end, m + INTERVAL 1 MONTH AS next_month_start,
       q AS quarter_start, q + INTERVAL 3 MONTH - INTERVAL 1 MILLISECOND AS quarter_end, y AS year_start
FROM a
"""

NAV_DATE_PARTS_SQL = f"""
WITH d AS ({_NAV_DAYS})
SELECT day, CAST(year(dt) AS INTEGER) AS year, CAST(month(dt) AS INTEGER) AS month,
       CAST(month(dt) - 1 AS INTEGER) AS month_index, CAST(quarter(dt) AS INTEGER) AS quarter,
       CAST(day(last_day(dt)) AS INTEGER) AS days_in_month
FROM d
"""

NAV_REPORTING_WEEKS_SQL = f"""
WITH d AS ({_NAV_DAYS}),
     w AS (SELECT day, dt, make_date(year(dt), 1, 1) AS jan1,
                  CAST((dayofyear(dt + CAST(6 - dayofweek(dt) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week
           FROM d),
     s AS (SELECT *, dayofweek(jan1) + 1 AS dj FROM w)
SELECT day, week,
       jan1 + CAST(2 - dj + 7 * (week - 1) AS INTEGER) AS week_start,
       jan1 + CAST(2 - dj + 7 * (week - 1) + 6 AS INTEGER) AS week_end,
       CAST(week - 1 AS VARCHAR) || '周(' || strftime(jan1 + CAST(2 - dj + 7 * (week - 2) AS INTEGER), '%Y-%m-%d')
         || '至' || strftime(jan1 + CAST(2 - dj + 7 * (week - 2) + 6 AS INTEGER), '%Y-%m-%d') || ')' AS label
FROM s
"""


def _tdiv(x: str, d: int) -> str:
    """Integer division truncating toward zero."""
    return f"(sign({x}) * (abs({x}) // {d}))"


AUDIT_ELAPSED_SQL = f"""
WITH a AS (SELECT id, start_time, end_time,
                  CAST({_tdiv('(epoch_us(end_time) - epoch_us(start_time))', 1000)} AS BIGINT) AS l
           FROM sync_audit),
     p AS (SELECT *, {_tdiv('l', 86400000)} AS dd FROM a),
     q AS (SELECT *, {_tdiv('l', 3600000)} - 24 * dd AS hh FROM p),
     r AS (SELECT *, {_tdiv('l', 60000)} - 1440 * dd - 60 * hh AS mi FROM q),
     s AS (SELECT *, {_tdiv('l', 1000)} - 86400 * dd - 3600 * hh - 60 * mi AS ss FROM r)
SELECT id, CAST(date_diff('day', CAST(start_time AS DATE), CAST(end_time AS DATE)) AS INTEGER) AS days_between,
       l AS elapsed_ms,
       CASE WHEN l IS NULL THEN '' ELSE
         (CASE WHEN dd <> 0 THEN CAST(dd AS VARCHAR) || '天' ELSE '' END)
         || (CASE WHEN hh <> 0 THEN CAST(hh AS VARCHAR) || '小时' ELSE '' END)
         || (CASE WHEN mi <> 0 THEN CAST(mi AS VARCHAR) || '分' ELSE '' END)
         || (CASE WHEN ss <> 0 THEN CAST(ss AS VARCHAR) || '秒' ELSE '' END)
         || (CASE WHEN l < 1000 THEN CAST(l AS VARCHAR) || '毫秒' ELSE '' END) END AS duration
FROM s
"""

AUDIT_TIME_OF_DAY_SQL = """
WITH a AS (SELECT id, start_time, hour(start_time) * 60 + minute(start_time) AS m,
                  CAST(date_trunc('day', start_time) AS TIMESTAMP) + INTERVAL 3 HOUR AS at3 FROM sync_audit)
SELECT id, m >= 1320 OR m < 120 AS in_window,
       CASE WHEN hour(start_time) < 12 THEN 'AM' ELSE 'PM' END AS am_pm,
       CASE WHEN start_time < at3 THEN at3 ELSE at3 + INTERVAL 1 DAY END AS next_0300
FROM a
"""

NAV_LOOKBACK_ANCHORS_SQL = f"""
WITH d AS ({_NAV_DAYS})
SELECT day, {", ".join(f"{_ymd(f'dt - INTERVAL {n} DAY')} AS back_{n}" for n in LOOKBACK_DAYS)}
FROM d
"""

SHARES_WITH_PERIODS_SQL = """
WITH s AS (SELECT *, CAST(strptime(CAST(rq AS VARCHAR), '%Y%m%d') AS DATE) AS dt FROM fund_share)
SELECT rq, khh, tadm, jjdm, bz, fe, djfe, sz, gxsj,
       CAST(year(dt) AS INTEGER) AS year, CAST(quarter(dt) AS INTEGER) AS quarter,
       CAST(month(dt) AS INTEGER) AS month,
       CAST((dayofyear(dt + CAST(6 - dayofweek(dt) AS INTEGER)) - 1) // 7 + 1 AS INTEGER) AS week,
       CAST(date_trunc('month', dt) AS DATE) AS month_start, last_day(dt) AS month_end,
       CAST(date_trunc('quarter', dt) AS DATE) AS quarter_start,
       CAST(date_trunc('quarter', dt) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end
FROM s
"""
