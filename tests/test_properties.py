"""Property tests: calendar operators against a direct Python version of the rules."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from marketsync.operators import calendar as cal_ops
from marketsync.operators.conform import ConformError, conform

START = dt.date(2021, 1, 4)


def make_calendar(closed_flags):
    """Days from START; a True flag closes the day. The first day always trades."""
    rows, open_days, last_open = [], [], None
    for i, closed in enumerate(closed_flags):
        day = int((START + dt.timedelta(days=i)).strftime("%Y%m%d"))
        if i == 0 or not closed:
            last_open = day
            open_days.append(day)
        rows.append((day, last_open))
    return rows, open_days


def brute_shift(rows, open_days, day, n):
    jyr = dict(rows).get(day)
    if jyr is None:
        return day
    if n == 0:
        return jyr
    if n > 0:
        after = [d for d in open_days if d > day]
        return after[n - 1] if len(after) >= n else open_days[-1]
    before = [d for d in open_days if d < day]
    if day != jyr:  # a closed day: its own trading day is the first step back
        before = [d for d in open_days if d <= jyr]
    steps = -n
    return before[-steps] if len(before) >= steps else open_days[0]


def brute_range(open_days, lo, hi):
    return [d for d in open_days if lo <= d <= hi]


calendars = st.lists(st.booleans(), min_size=5, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(flags=calendars, steps=st.lists(st.integers(-8, 8), min_size=1, max_size=4))
def test_shift_matches_rules(spark, flags, steps):
    rows, open_days = make_calendar(flags)
    cal = cal_ops.trading_calendar(spark.createDataFrame(rows, "zrr int, jyr int"))
    days = [r[0] for r in rows] + [20200101, 20300101]
    df = spark.createDataFrame([(d, n) for d in days for n in steps], "d int, n int")
    got = {(r["d"], r["n"]): r["s"] for r in cal_ops.shift_trading_days(df, cal, "d", "n", "s").collect()}
    for d in days:
        for n in steps:
            assert got[(d, n)] == brute_shift(rows, open_days, d, n), (d, n)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(flags=calendars, bounds=st.lists(st.tuples(st.integers(-5, 70), st.integers(-5, 70)), min_size=1, max_size=6))
def test_ranges_match_rules(spark, flags, bounds):
    rows, open_days = make_calendar(flags)
    cal = cal_ops.trading_calendar(spark.createDataFrame(rows, "zrr int, jyr int"))

    def as_int(offset):
        return int((START + dt.timedelta(days=offset)).strftime("%Y%m%d"))

    pairs = [(i, as_int(a), as_int(b)) for i, (a, b) in enumerate(bounds)]
    df = spark.createDataFrame(pairs, "id int, a int, b int")
    expanded = {}
    for r in cal_ops.expand_trading_days(df, cal, "a", "b", "t", "k").collect():
        expanded.setdefault(r["id"], []).append((r["k"], r["t"]))
    counts = {r["id"]: r["n"] for r in cal_ops.count_trading_days(df, cal, "a", "b", "n").collect()}
    for i, lo, hi in pairs:
        want = brute_range(open_days, lo, hi)
        assert [t for _, t in sorted(expanded.get(i, []))] == want
        assert counts[i] == len(want)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(flags=calendars, lookback=st.integers(0, 10), pick=st.integers(0, 59))
def test_window_matches_rules(spark, flags, lookback, pick):
    rows, open_days = make_calendar(flags)
    cal = cal_ops.trading_calendar(spark.createDataFrame(rows, "zrr int, jyr int"))
    run_date = rows[pick % len(rows)][0]
    w = cal_ops.trading_window(cal, run_date, lookback)
    start = brute_shift(rows, open_days, run_date, -lookback)
    assert (w.start, w.end) == (start, run_date)
    assert w.n_days == len(brute_range(open_days, start, run_date))


names = st.sampled_from(["id", "ID", "Id", "name", "NAME", "amount", "extra", "rq"])
types = st.sampled_from(["int", "string", "decimal(10,2)", "bigint", "date"])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(source=st.dictionaries(names, types, min_size=1, max_size=5))
def test_conform_always_gives_target_schema(spark, source):
    fields = [f"`{name}` {data_type}" for name, data_type in _first_by_lower(source)]
    df = spark.createDataFrame([], ", ".join(fields))
    target = StructType.fromDDL("id bigint, name string, amount decimal(12,4), rq int, gxrq int")
    numeric_targets = {"id", "amount", "rq", "gxrq"}
    # A date cannot become a number; every other pairing here converts (text and numbers may turn NULL).
    used = dict(_first_by_lower(source))
    impossible = any(t == "date" and n.lower() in numeric_targets for n, t in used.items())
    if impossible:
        with pytest.raises(ConformError):
            conform(df, target)
        return
    out = conform(df, target)
    assert [(f.name, f.dataType) for f in out.schema.fields] == [(f.name, f.dataType) for f in target.fields]
    assert out.count() == 0


def _first_by_lower(source):
    seen = set()
    for name, data_type in source.items():
        if name.lower() not in seen:
            seen.add(name.lower())
            yield name, data_type


def test_conform_names_the_unconvertible_column(spark):
    df = spark.createDataFrame([], "Amount date, id int")
    with pytest.raises(ConformError, match="Amount date -> amount"):
        conform(df, StructType.fromDDL("id bigint, amount decimal(12,4)"))


def brute_words(line):
    stripped = line.rstrip(" ")
    if stripped == "" and line != "":
        return []
    return stripped.split(" ")


def brute_person(line):
    fields = line.rstrip(" ").split(" ") if line.rstrip(" ") else ([""] if line == "" else [])
    if len(fields) < 3:
        return None
    nums = []
    for f in (fields[0], fields[2]):
        body = f[1:] if f[:1] in "+-" else f
        if not body or not all("0" <= ch <= "9" for ch in body):
            return None
        value = int(f)
        if not -(2**31) <= value < 2**31:
            return None
        nums.append(value)
    return nums[0], fields[1], nums[1]


texts = st.lists(st.text(alphabet=["a", "B", "1", "-", "+", " ", "\t", "é"], max_size=12), min_size=1, max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=texts)
def test_word_count_matches_rules(spark, lines):
    from collections import Counter

    from marketsync.operators.words import word_count

    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    want = Counter(w for line in lines for w in brute_words(line))
    assert got == dict(want)


people = st.lists(
    st.tuples(st.sampled_from(["1", "-7", "+3", "x", "", "99999999999", "2147483647", "-2147483648"]),
              st.sampled_from(["ann", "", "bé"]),
              st.sampled_from(["30", "3a", "", "+0", "2147483648"]),
              st.sampled_from(["", " ", "  ", " extra", "\t"])),
    min_size=1, max_size=25,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=people)
def test_people_parsing_matches_rules(spark, parts):
    from marketsync.plans.text_jobs import parse_people

    lines = [f"{a} {b} {c}{tail}" for a, b, c, tail in parts]
    df = spark.createDataFrame([("p", i, v) for i, v in enumerate(lines)], "path string, line_no bigint, value string")
    good, bad = parse_people(df)
    got = {r["line_no"]: (r["id"], r["name"], r["age"]) for r in good.collect()}
    rejected = {r["line_no"] for r in bad.collect()}
    for i, line in enumerate(lines):
        want = brute_person(line)
        if want is None:
            assert i in rejected and i not in got, line
        else:
            assert got.get(i) == want, line
