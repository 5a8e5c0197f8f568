"""Date and time expressions for warehouse tables.

Dates are stored as ``yyyyMMdd`` integers and times as wall-clock
``timestamp_ntz`` values. Every function here returns a Column built from
Spark's native expressions, so it stays inside whole-stage codegen.
Conversions between dates and wall-clock timestamps go through ``DateType``
and ``timestamp_ntz`` only, so no result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unit labels of a readable duration: days, hours, minutes, seconds, milliseconds.
DURATION_UNITS: tuple[str, str, str, str, str] = ("天", "小时", "分", "秒", "毫秒")

# Reporting-week label: week number, then its first and last day.
WEEK_LABEL_FORMAT = "%d周(%s至%s)"

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_to_date(col: Column | str) -> Column:
    """Read a ``yyyyMMdd`` integer as a date, strictly.

    NULL for NULL, for values that are not eight digits, and for dates that do
    not exist (month 0 or 13, day 0 or past the month's end). Nothing rolls over.
    """
    c = _c(col)
    return F.when(
        c.between(10000101, 99991231),
        F.try_to_date(c.cast("string"), "yyyyMMdd"),
    )


def date_to_int(col: Column | str) -> Column:
    """A date as a ``yyyyMMdd`` integer."""
    d = _c(col)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def parse_date_text(col: Column | str, pattern: str) -> Column:
    """Parse text with ``pattern`` strictly; NULL when it does not parse."""
    return F.try_to_date(_c(col), pattern)


def parse_timestamp_text(col: Column | str, pattern: str) -> Column:
    """Parse text with ``pattern`` into a wall-clock timestamp; NULL when invalid."""
    return F.try_to_timestamp(_c(col), F.lit(pattern)).cast("timestamp_ntz")


def to_wall_clock(date_col: Column) -> Column:
    """Midnight of a date as a wall-clock timestamp."""
    return date_col.cast("timestamp_ntz")


def minus_one_ms(ts: Column) -> Column:
    """One millisecond earlier: the end of the period that ``ts`` starts."""
    return F.timestamp_add("MILLISECOND", F.lit(-1), ts)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to a wall-clock timestamp.

    Built from the calendar date and the clock fields, so no step converts the
    value through the session time zone (where a daylight-saving gap would
    move it by an hour).
    """
    c = _c(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("long")
    seconds_of_day = (F.hour(c) * 3600 + F.minute(c) * 60).cast("long")
    micros_of_minute = (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")
    return days * 86_400_000_000 + seconds_of_day * 1_000_000 + micros_of_minute


def whole_second_micros(ts: Column | str) -> Column:
    """A wall-clock timestamp truncated to its second, as epoch microseconds."""
    m = epoch_micros(ts)
    return m - F.pmod(m, F.lit(1_000_000))


def seconds_before(a: Column | str, b: Column | str) -> Column:
    """True when ``a`` precedes ``b`` in whole seconds; NULL on either side gives false.

    Computed on epoch microseconds, so wall-clock times never pass through the
    session time zone (where a daylight-saving gap would move them).
    """
    return F.coalesce(whole_second_micros(a) < whole_second_micros(b), F.lit(False))


def date_text(d: Column | str) -> Column:
    """A date as ``yyyy-MM-dd`` text, built from its parts (no time zone involved)."""
    c = _c(d)
    return F.when(c.isNotNull(), F.format_string("%04d-%02d-%02d", F.year(c), F.month(c), F.dayofmonth(c)))


def wall_clock_text(ts: Column | str) -> Column:
    """A wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` text, built from its parts."""
    c = _c(ts)
    micros = F.pmod(epoch_micros(c), F.lit(1_000_000))
    text = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d.%06d",
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c), micros,
    )
    return F.when(c.isNotNull(), text)


# --- calendar shifts -------------------------------------------------------

def shift_int_date_days(col: Column | str, n: int | Column) -> Column:
    """A ``yyyyMMdd`` integer moved by ``n`` calendar days."""
    return date_to_int(F.date_add(int_to_date(col), n if isinstance(n, Column) else F.lit(n)))


def shift_int_date_months(col: Column | str, n: int | Column) -> Column:
    """A ``yyyyMMdd`` integer moved by ``n`` months, the day clamped to the month's end."""
    return date_to_int(F.add_months(int_to_date(col), n if isinstance(n, Column) else F.lit(n)))


def shift_timestamp(col: Column | str, n: int | Column, unit: str) -> Column:
    """A wall-clock timestamp moved by ``n`` DAY, MONTH or YEAR units; time of day kept."""
    qty = n if isinstance(n, Column) else F.lit(n)
    return F.timestamp_add(unit.upper(), qty, _c(col))


# --- period bounds ---------------------------------------------------------

def period_start(date_col: Column, period: str) -> Column:
    """First day of the day, week (Monday), month, quarter or year holding ``date_col``."""
    period = period.lower()
    if period == "day":
        return date_col
    return F.trunc(date_col, period)


def next_period_start(date_col: Column, period: str) -> Column:
    """First day of the period after the one holding ``date_col``."""
    period = period.lower()
    start = period_start(date_col, period)
    if period == "day":
        return F.date_add(start, 1)
    if period == "week":
        return F.date_add(start, 7)
    months = {"month": 1, "quarter": 3, "year": 12}[period]
    return F.add_months(start, months)


def period_bounds(ts: Column | str, period: str, offset: int = 0) -> tuple[Column, Column]:
    """Start (00:00:00.000) and end (23:59:59.999) of the period holding ``ts``.

    ``offset`` moves to an adjacent period: -1 the previous one, +1 the next.
    The end is the next period's start minus one millisecond.
    """
    d = F.to_date(_c(ts))
    period = period.lower()
    if offset:
        if period == "day":
            d = F.date_add(d, offset)
        elif period == "week":
            d = F.date_add(d, 7 * offset)
        else:
            d = F.add_months(d, {"month": 1, "quarter": 3, "year": 12}[period] * offset)
    start = to_wall_clock(period_start(d, period))
    end = minus_one_ms(to_wall_clock(next_period_start(d, period)))
    return start, end


def quarter_bounds_of(year: Column | str, quarter: Column | str) -> tuple[Column, Column]:
    """Start and end of quarter ``quarter`` (1 to 4) of ``year``; NULL for other quarters."""
    y, q = _c(year), _c(quarter)
    first = F.when(q.between(1, 4), F.make_date(y, q * 3 - 2, F.lit(1)))
    return to_wall_clock(first), minus_one_ms(to_wall_clock(F.add_months(first, 3)))


# --- date parts ------------------------------------------------------------

def days_in_month(date_col: Column) -> Column:
    """Number of days in the month of ``date_col`` (29 for February 2020)."""
    return F.dayofmonth(F.last_day(date_col))


def reporting_week(date_col: Column) -> Column:
    """Week number with weeks running Sunday to Saturday and week 1 holding 1 January.

    It is the week of the Saturday that ends the date's week, so the last days
    of December can fall in week 1 of the next year.
    """
    saturday = F.date_add(date_col, 7 - F.dayofweek(date_col))
    return F.floor((F.dayofyear(saturday) - 1) / 7).cast("int") + 1


def week_start_of(date_col: Column, week: Column) -> Column:
    """Monday of reporting week ``week``, counted from 1 January of ``date_col``'s year."""
    jan1 = F.trunc(date_col, "year")
    return F.date_add(jan1, F.lit(2) - F.dayofweek(jan1) + (week - 1) * 7)


def week_label(date_col: Column) -> Column:
    """Label of the week before the date's reporting week, with its Monday-to-Sunday span."""
    n = reporting_week(date_col) - 1
    start = week_start_of(date_col, n)
    end = F.date_add(start, 6)
    return F.format_string(WEEK_LABEL_FORMAT, n, date_text(start), date_text(end))


def monday_of(date_col: Column) -> Column:
    """Monday of the date's week; on a Sunday this is the following day."""
    return F.date_add(date_col, F.lit(2) - F.dayofweek(date_col))


# --- durations -------------------------------------------------------------

def elapsed_ms(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds from ``start`` to ``end``, truncated toward zero."""
    micros = epoch_micros(end) - epoch_micros(start)
    return _trunc_div(micros, 1000)


def _trunc_div(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, like Java's ``/``.

    ``%`` keeps the dividend's sign, so ``value - value % divisor`` is an exact
    multiple of ``divisor`` and the quotient is exact.
    """
    return ((value - value % divisor) / divisor).cast("long")


def readable_duration(ms: Column | str, units: tuple[str, str, str, str, str] = DURATION_UNITS) -> Column:
    """Non-zero parts of days, hours, minutes and seconds, then milliseconds below one second.

    Each part is the millisecond count divided by the unit, less the larger
    parts, with truncation toward zero; so negative spans give negative parts.
    NULL gives the empty string.
    """
    lc = _c(ms)
    day = _trunc_div(lc, MS_PER_DAY)
    hour = _trunc_div(lc, MS_PER_HOUR) - day * 24
    minute = _trunc_div(lc, MS_PER_MINUTE) - day * 1440 - hour * 60
    second = _trunc_div(lc, MS_PER_SECOND) - day * 86400 - hour * 3600 - minute * 60
    parts = [
        F.when(part != 0, F.concat(part.cast("string"), F.lit(label)))
        for part, label in zip((day, hour, minute, second), units[:4])
    ]
    parts.append(F.when(lc < 1000, F.concat(lc.cast("string"), F.lit(units[4]))))
    return F.when(lc.isNull(), F.lit("")).otherwise(F.concat_ws("", *parts))


# --- time of day -----------------------------------------------------------

def _minutes(hhmm: str) -> int:
    h, m = hhmm.split(":")[:2]
    return int(h) * 60 + int(m)


def in_daily_window(ts: Column | str, begin: str, end: str) -> Column:
    """True when the clock time of ``ts`` is in ``[begin, end)``; wraps midnight if end < begin."""
    m = F.hour(_c(ts)) * 60 + F.minute(_c(ts))
    b, e = _minutes(begin), _minutes(end)
    if b < e:
        return (m >= b) & (m < e)
    if b > e:
        return (m >= b) | (m < e)
    return F.lit(False) & m.isNotNull()


def am_pm(ts: Column | str) -> Column:
    """AM for hours 0 to 11, PM otherwise, and the empty string for NULL."""
    h = F.hour(_c(ts))
    return F.when(h.isNull(), F.lit("")).when(h < 12, F.lit("AM")).otherwise(F.lit("PM"))


def next_clock_time(ts: Column | str, hms: str) -> Column:
    """The next occurrence of clock time ``H:m:s`` at or after ``ts``: that day, else the next."""
    parts = [int(p) for p in hms.split(":")]
    while len(parts) < 3:
        parts.append(0)
    seconds = parts[0] * 3600 + parts[1] * 60 + parts[2]
    t = _c(ts)
    same_day = F.timestamp_add("SECOND", F.lit(seconds), to_wall_clock(F.to_date(t)))
    return F.when(t < same_day, same_day).otherwise(F.timestamp_add("DAY", F.lit(1), same_day))
