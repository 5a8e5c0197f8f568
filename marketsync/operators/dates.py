"""Date jobs on whole tables: each adds or filters by date columns in one projection.

Dates may be ``yyyyMMdd`` integers, ``DateType`` or wall-clock timestamps;
``as_date`` reads any of them. Nothing reads the clock: jobs that need "now"
take an ``as_of`` column or literal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampNTZType, TimestampType

from marketsync.functions import dates as D

LOOKBACK_DAYS = (1, 7, 30, 90, 182, 365)


def as_date(df: DataFrame, col: str) -> Column:
    """Column ``col`` of ``df`` as a date: integers are read as ``yyyyMMdd``, strictly."""
    data_type = df.schema[col].dataType
    if isinstance(data_type, (IntegerType, LongType)):
        return D.int_to_date(col)
    if isinstance(data_type, DateType):
        return F.col(col)
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return F.to_date(col)
    if isinstance(data_type, StringType):
        return F.try_to_date(F.col(col), "yyyy-MM-dd")
    raise TypeError(f"column {col} of type {data_type.simpleString()} is not a date")


def normalize_dates(df: DataFrame, col: str, pattern: str = "yyyyMMdd", out_pattern: str = "yyyy-MM-dd",
                    out: str | None = None) -> DataFrame:
    """Parse ``col`` strictly (integers as ``yyyyMMdd``, text with ``pattern``); add the date,
    its text in ``out_pattern`` and ``<out>_bad``: a value that is present but not a real date."""
    name = out or f"{col.lower()}_date"
    data_type = df.schema[col].dataType
    if isinstance(data_type, StringType):
        parsed = D.parse_date_text(col, pattern)
    else:
        parsed = as_date(df, col)
    return df.withColumns(
        {
            name: parsed,
            f"{name}_text": D.date_text(parsed) if out_pattern == "yyyy-MM-dd" else F.date_format(parsed, out_pattern),
            f"{name}_bad": F.col(col).isNotNull() & parsed.isNull(),
        }
    )


def filter_before(df: DataFrame, a: str, b: str) -> DataFrame:
    """Rows where time ``a`` precedes time ``b`` in whole seconds; a NULL on either side drops the row."""
    return df.where(D.seconds_before(a, b))


def shift_dates(df: DataFrame, col: str, n: int | Column, unit: str = "day", out: str | None = None) -> DataFrame:
    """Add ``out``: ``col`` moved by ``n`` days, months or years (months and years clamp to month end).

    ``yyyyMMdd`` integers stay integers, dates stay dates, and timestamps keep their time of day.
    """
    name = out or f"{col}_{unit.lower()}_{n if isinstance(n, int) else 'n'}"
    qty = n if isinstance(n, Column) else F.lit(n)
    data_type = df.schema[col].dataType
    unit = unit.lower()
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return df.withColumn(name, D.shift_timestamp(col, qty, unit))
    d = as_date(df, col)
    if unit == "day":
        moved = F.date_add(d, qty)
    elif unit == "month":
        moved = F.add_months(d, qty)
    elif unit == "year":
        moved = F.add_months(d, qty * 12)
    else:
        raise ValueError(f"unknown unit {unit}")
    return df.withColumn(name, D.date_to_int(moved) if isinstance(data_type, (IntegerType, LongType)) else moved)


def with_period_bounds(df: DataFrame, col: str, period: str, offset: int = 0, prefix: str | None = None) -> DataFrame:
    """Add ``<prefix>_start`` (00:00:00.000) and ``<prefix>_end`` (23:59:59.999) of the day, week,
    month, quarter or year holding ``col``, moved by ``offset`` periods."""
    name = prefix or period.lower()
    data_type = df.schema[col].dataType
    ts = F.col(col) if isinstance(data_type, (TimestampNTZType, TimestampType)) else D.to_wall_clock(as_date(df, col))
    start, end = D.period_bounds(ts, period, offset)
    return df.withColumns({f"{name}_start": start, f"{name}_end": end})


def with_date_parts(df: DataFrame, col: str) -> DataFrame:
    """Add ``year``, ``month``, zero-based ``month_index``, ``quarter`` and ``days_in_month``."""
    d = as_date(df, col)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "month_index": F.month(d) - 1,
            "quarter": F.quarter(d),
            "days_in_month": D.days_in_month(d),
        }
    )


def with_reporting_week(df: DataFrame, col: str) -> DataFrame:
    """Add the Sunday-first ``week`` number, its Monday-to-Sunday ``week_start`` and
    ``week_end``, and the ``label`` of the week before it."""
    d = as_date(df, col)
    week = D.reporting_week(d)
    start = D.week_start_of(d, week)
    return df.withColumns(
        {"week": week, "week_start": start, "week_end": F.date_add(start, 6), "label": D.week_label(d)}
    )


def with_elapsed(df: DataFrame, start: str, end: str) -> DataFrame:
    """Add ``days_between`` (calendar days, signed), ``elapsed_ms`` and a readable ``duration``."""
    ms = D.elapsed_ms(start, end)
    return df.withColumns(
        {
            "days_between": F.datediff(F.to_date(end), F.to_date(start)),
            "elapsed_ms": ms,
            "duration": D.readable_duration(ms),
        }
    )


def with_time_of_day(df: DataFrame, col: str, begin: str, end: str, at: str, out: str = "next_at") -> DataFrame:
    """Add ``in_window`` (clock time in ``[begin, end)``, wrapping midnight), ``am_pm``,
    and ``out``: the next ``at`` clock time at or after ``col``."""
    return df.withColumns(
        {
            "in_window": D.in_daily_window(col, begin, end),
            "am_pm": D.am_pm(col),
            out: D.next_clock_time(col, at),
        }
    )


def with_lookback_anchors(df: DataFrame, col: str, back: tuple[int, ...] = LOOKBACK_DAYS) -> DataFrame:
    """Add ``back_<n>``: the date ``n`` calendar days before ``col``, for each ``n``, in ``col``'s form."""
    data_type = df.schema[col].dataType
    d = as_date(df, col)
    as_int = isinstance(data_type, (IntegerType, LongType))
    return df.withColumns(
        {f"back_{n}": (D.date_to_int(F.date_sub(d, n)) if as_int else F.date_sub(d, n)) for n in back}
    )
