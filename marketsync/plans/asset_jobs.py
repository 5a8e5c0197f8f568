"""Fund returns, versions of net values and customer assets over the whole history of both tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketsync.operators.calendar import is_trading_day
from marketsync.plans.calendar_jobs import load_calendar
from marketsync.sources.tables import read_table

RETURN_DAYS = (1, 7, 30, 90, 182, 365)


def fund_trailing_returns(spark: SparkSession, root: str, periods: tuple[int, ...] = RETURN_DAYS) -> DataFrame:
    """Each fund's return over the last ``periods`` calendar days at every NAV date.

    A date's NAV is its latest correction. The base of a return is the fund's NAV on its latest date
    at or before the start of the period; without one, or with a base of 0, the return is NULL.
    Corrections are aggregated first, so a fund reaches the window with one row per trading day,
    and one sort serves all periods.
    """
    nav = read_table(spark, root, "fund_nav").where("jjjz IS NOT NULL").select("jjdm", "jzrq", "gxsj", "jjjz")
    nav = is_trading_day(nav, load_calendar(spark, root), "jzrq")
    daily = nav.groupBy("jjdm", "jzrq").agg(F.max(F.struct("gxsj", "jjjz"))["jjjz"].alias("jjjz"))
    daily = daily.withColumn("_day", F.unix_date(F.to_date(F.col("jzrq").cast("string"), "yyyyMMdd")))
    by_day = Window.partitionBy("jjdm").orderBy("_day")

    def gain(days: int) -> Column:
        base = F.last("jjjz").over(by_day.rangeBetween(Window.unboundedPreceding, -days)).cast("double")
        return F.when(base != 0, F.col("jjjz").cast("double") / base - 1).alias(f"ret_{days}")

    return daily.select("jjdm", "jzrq", "jjjz", *[gain(n) for n in periods])


def nav_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each net value, with the time span in which it was the known one.

    A version starts with a fund's first row for a date and with each row whose value differs from the
    one before; a missing value is a value like any other. It is valid from ``valid_from`` until just
    before ``valid_to``, which is NULL for the latest. Of rows with one update time the greatest value
    counts: it comes last, and the others are dropped. All windows share one shuffle and one sort.
    """
    key = ["jjdm", "jzrq"]
    by_time = Window.partitionBy(*key).orderBy("gxsj", "jjjz")
    nav = read_table(spark, root, "fund_nav").select(*key, "gxsj", "jjjz")
    # A missing time is a time like any other, so a flag tells whether a row follows at all.
    nav = nav.withColumns({"_next": F.lead("gxsj").over(by_time), "_follows": F.lead(F.lit(True)).over(by_time)})
    known = nav.where(F.col("_follows").isNull() | ~F.col("_next").eqNullSafe(F.col("gxsj"))).drop("_next", "_follows")
    before = F.lag(F.struct("jjjz")).over(by_time)  # NULL only where no row comes before
    starts = known.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct("jjjz")))
    return starts.select(
        *key,
        F.row_number().over(by_time).alias("version"),
        "jjjz",
        F.col("gxsj").alias("valid_from"),
        F.lead("gxsj").over(by_time).alias("valid_to"),
    )


def _month_number(day: str) -> Column:
    """Months counted without gaps over years, for a ``yyyyMMdd`` date."""
    return F.expr(f"{day} div 10000 * 12 + {day} div 100 % 100")


def _carried_forward(rows: DataFrame, keys: list[str], last_month: int | None) -> DataFrame:
    """Repeat each row for every month until the next row of its ``keys``, or until ``last_month``."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    ranged = rows.withColumn("_until", F.coalesce(following - 1, F.lit(last_month).cast("long")))
    return ranged.withColumn("month", F.explode(F.sequence("month", "_until"))).drop("_until")


def customer_month_end_assets(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's fund holdings at every month's last trading day, valued per currency.

    A position stands until a later row of the customer and fund replaces it, and so does a fund's
    net value. Only the last row of a month matters for its end, so both tables are aggregated to
    one row per key and month before they are carried forward and joined. ``n_unpriced`` counts
    positions in funds without any net value so far; ``value`` leaves them out.
    """
    cal = load_calendar(spark, root)
    months = cal.days.where("is_trading").groupBy(_month_number("zrr").alias("month")).agg(F.max("zrr").alias("month_end"))
    last_month = months.agg(F.max("month")).first()[0]

    shares = is_trading_day(read_table(spark, root, "fund_share"), cal, "rq")
    held = shares.groupBy("khh", "jjdm", _month_number("rq").alias("month")).agg(F.max(F.struct("rq", "gxsj", "fe", "bz")).alias("p"))
    held = _carried_forward(held.select("khh", "jjdm", "month", "p.fe", "p.bz"), ["khh", "jjdm"], last_month).where("fe <> 0")

    nav = is_trading_day(read_table(spark, root, "fund_nav").where("jjjz IS NOT NULL"), cal, "jzrq")
    prices = nav.groupBy("jjdm", _month_number("jzrq").alias("month")).agg(F.max(F.struct("jzrq", "gxsj", "jjjz"))["jjjz"].alias("price"))
    prices = _carried_forward(prices, ["jjdm"], last_month)

    assets = held.join(prices, ["jjdm", "month"], "left").groupBy("khh", "month", "bz").agg(
        F.count("*").alias("n_funds"),
        F.count_if(F.col("price").isNull()).alias("n_unpriced"),
        F.sum(F.col("fe") * F.col("price")).alias("value"),
    )
    return assets.join(months, "month").select("khh", "month_end", "bz", "n_funds", "n_unpriced", "value")


# --- expected results as DuckDB SQL, stated by looking up the latest row at or before each date ---

_DAILY_NAV = """
open AS (SELECT zrr FROM trade_calendar WHERE zrr = jyr),
nav AS (SELECT jjdm, jzrq, jjjz, strptime(CAST(jzrq AS VARCHAR), '%Y%m%d')::DATE AS day FROM fund_nav
        WHERE jjjz IS NOT NULL AND jzrq IN (SELECT zrr FROM open)
        QUALIFY row_number() OVER (PARTITION BY jjdm, jzrq ORDER BY gxsj DESC, jjjz DESC) = 1)
"""

TRAILING_RETURNS_SQL = f"""
WITH {_DAILY_NAV}
SELECT n.jjdm, n.jzrq, n.jjjz,
       {", ".join(f"n.jjjz::DOUBLE / nullif(b{d}.jjjz, 0)::DOUBLE - 1 AS ret_{d}" for d in RETURN_DAYS)}
FROM nav n
{" ".join(f"ASOF LEFT JOIN nav b{d} ON b{d}.jjdm = n.jjdm AND n.day - {d} >= b{d}.day" for d in RETURN_DAYS)}
"""

NAV_VERSIONS_SQL = """
WITH known AS (SELECT jjdm, jzrq, gxsj, max(jjjz) AS jjjz FROM fund_nav GROUP BY ALL),
     starts AS (SELECT k.* FROM known k
                ASOF LEFT JOIN known p ON p.jjdm = k.jjdm AND p.jzrq = k.jzrq AND k.gxsj > p.gxsj
                WHERE p.gxsj IS NULL OR p.jjjz IS DISTINCT FROM k.jjjz)
SELECT s.jjdm, s.jzrq, (SELECT count(*) FROM starts e WHERE e.jjdm = s.jjdm AND e.jzrq = s.jzrq AND e.gxsj <= s.gxsj) AS version,
       s.jjjz, s.gxsj AS valid_from, n.gxsj AS valid_to
FROM starts s ASOF LEFT JOIN starts n ON n.jjdm = s.jjdm AND n.jzrq = s.jzrq AND s.gxsj < n.gxsj
"""

MONTH_END_ASSETS_SQL = f"""
WITH {_DAILY_NAV},
     ends AS (SELECT max(zrr) AS month_end FROM open GROUP BY zrr // 100),
     share AS (SELECT khh, jjdm, rq, fe, bz FROM fund_share WHERE rq IN (SELECT zrr FROM open)
               QUALIFY row_number() OVER (PARTITION BY khh, jjdm, rq
                                          ORDER BY gxsj DESC, fe DESC NULLS LAST, bz DESC NULLS LAST) = 1),
     keys AS (SELECT * FROM (SELECT DISTINCT khh, jjdm FROM share) CROSS JOIN ends),
     held AS (SELECT k.khh, k.jjdm, k.month_end, s.fe, s.bz
              FROM keys k ASOF JOIN share s ON s.khh = k.khh AND s.jjdm = k.jjdm AND k.month_end >= s.rq)
SELECT h.khh, h.month_end, h.bz, count(*) AS n_funds, count(*) FILTER (WHERE n.jjjz IS NULL) AS n_unpriced,
       sum(h.fe * n.jjjz) AS value
FROM held h ASOF LEFT JOIN nav n ON n.jjdm = h.jjdm AND h.month_end >= n.jzrq
WHERE h.fe <> 0 GROUP BY ALL
"""
