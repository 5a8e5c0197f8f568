import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketsync.functions import dates as D


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "value, want",
    [
        (20210531, dt.date(2021, 5, 31)),
        (19000101, dt.date(1900, 1, 1)),
        (20200229, dt.date(2020, 2, 29)),
        (20210229, None),
        (20210230, None),
        (20211301, None),
        (20210100, None),
        (20210132, None),
        (0, None),
        (2021011, None),
        (None, None),
    ],
)
def test_int_to_date_is_strict(spark, value, want):
    assert one(spark, D.int_to_date, value, "int") == want


def test_lookback_anchors(spark):
    df = spark.createDataFrame([(20210531,)], "d int")
    got = df.select(*[D.date_to_int(F.date_sub(D.int_to_date("d"), n)).alias(str(n)) for n in (1, 7, 30, 90, 182, 365)]).first()
    assert list(got) == [20210530, 20210524, 20210501, 20210302, 20201130, 20200531]


def test_month_shift_clamps(spark):
    df = spark.createDataFrame([(20210131,), (20210228,), (20200229,)], "d int")
    got = [r[0] for r in df.select(D.shift_int_date_months("d", 1)).collect()]
    assert got == [20210228, 20210328, 20200329]
    years = [r[0] for r in df.select(D.shift_int_date_months("d", 12)).collect()]
    assert years[2] == 20210228


def test_date_parts_and_weeks(spark):
    df = spark.createDataFrame([(20200210,), (20210101,), (20210103,), (20211226,)], "d int").withColumn(
        "x", D.int_to_date("d")
    )
    rows = df.select(
        "d", (F.month("x") - 1).alias("mi"), F.quarter("x").alias("q"), D.days_in_month(F.col("x")).alias("n"),
        D.reporting_week(F.col("x")).alias("w"), D.week_start_of(F.col("x"), D.reporting_week(F.col("x"))).alias("ws"),
    ).collect()
    got = {r["d"]: r for r in rows}
    assert (got[20200210]["mi"], got[20200210]["q"], got[20200210]["n"]) == (1, 1, 29)
    assert [got[d]["w"] for d in (20210101, 20210103, 20211226)] == [1, 2, 1]
    assert got[20210101]["ws"] == dt.date(2020, 12, 28)


def test_week_label(spark):
    df = spark.createDataFrame([(20210110,)], "d int")
    label = df.select(D.week_label(D.int_to_date("d"))).first()[0]
    assert label == "2周(2021-01-04至2021-01-10)"


@pytest.mark.parametrize(
    "ms, want",
    [(90_061_000, "1天1小时1分1秒"), (3_600_000, "1小时"), (0, "0毫秒"), (-5000, "-5秒-5000毫秒"),
     (999, "999毫秒"), (1_500, "1秒"), (None, "")],
)
def test_readable_duration(spark, ms, want):
    assert one(spark, D.readable_duration, ms, "bigint") == want


def test_elapsed_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 999_999), dt.datetime(2024, 1, 1, 0, 0, 0, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert df.select(D.elapsed_ms("a", "b")).first()[0] == -999
    assert df.select(D.elapsed_ms("b", "a")).first()[0] == 999


def test_time_of_day_window(spark):
    stamps = [dt.datetime(2024, 1, 1, 22, 0), dt.datetime(2024, 1, 2, 1, 59), dt.datetime(2024, 1, 2, 2, 0),
              dt.datetime(2024, 1, 2, 3, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz")
    rows = df.select(D.in_daily_window("t", "22:00", "02:00"), D.am_pm("t"), D.next_clock_time("t", "3:0:0")).collect()
    assert [r[0] for r in rows] == [True, True, False, False]
    assert [r[1] for r in rows] == ["PM", "AM", "AM", "AM"]
    assert rows[1][2] == dt.datetime(2024, 1, 2, 3, 0)
    assert rows[3][2] == dt.datetime(2024, 1, 3, 3, 0)


def test_period_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 5, 17, 13, 45, 1, 123456),)], "t timestamp_ntz")
    qs, qe = D.period_bounds("t", "quarter")
    ms, me = D.period_bounds("t", "month", -1)
    r = df.select(qs, qe, ms, me).first()
    assert r[0] == dt.datetime(2024, 4, 1)
    assert r[1] == dt.datetime(2024, 6, 30, 23, 59, 59, 999000)
    assert (r[2], r[3]) == (dt.datetime(2024, 4, 1), dt.datetime(2024, 4, 30, 23, 59, 59, 999000))


def test_seconds_before(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 0, 0, 0, 100), dt.datetime(2024, 1, 1, 0, 0, 0, 900)),
         (dt.datetime(2024, 1, 1, 0, 0, 0), dt.datetime(2024, 1, 1, 0, 0, 1)),
         (dt.datetime(2024, 1, 1, 0, 0, 0), None)],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r[0] for r in df.select(D.seconds_before("a", "b")).collect()] == [False, True, False]


def test_date_operators_on_tables(spark):
    from marketsync.operators import dates as ops

    df = spark.createDataFrame(
        [(20210131, "2021-02-30", dt.datetime(2020, 2, 29, 8, 15))], "d int, s string, t timestamp_ntz"
    )
    out = ops.normalize_dates(df, "s", "yyyy-MM-dd", "yyyyMMdd", "s_date")
    assert out.select("s_date", "s_date_bad").first() == (None, True)
    out = ops.shift_dates(df, "d", 1, "month", "m")
    out = ops.shift_dates(out, "t", 1, "year", "y")
    r = out.select("m", "y").first()
    assert r["m"] == 20210228 and r["y"] == dt.datetime(2021, 2, 28, 8, 15)
    bounds = ops.with_period_bounds(df, "d", "week").select("week_start", "week_end").first()
    assert bounds == (dt.datetime(2021, 1, 25), dt.datetime(2021, 1, 31, 23, 59, 59, 999000))
    anchors = ops.with_lookback_anchors(df, "d", (1, 365)).select("back_1", "back_365").first()
    assert anchors == (20210130, 20200201)


def test_load_delimited_strict_and_separator(spark, scratch):
    import os
    import uuid

    from pyspark.sql.types import IntegerType, StringType, StructField, StructType

    from marketsync.sources.text import load_delimited

    folder = os.path.join(scratch, f"people_{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    with open(os.path.join(folder, "people.txt"), "w", encoding="utf-8") as f:
        f.write("1|ann|30\n2|bob|40|x\n")
    schema = StructType([StructField("id", IntegerType()), StructField("name", StringType()),
                         StructField("age", IntegerType())])
    rows = sorted(tuple(r) for r in load_delimited(spark, folder, schema, sep="|").collect())
    assert rows == [(1, "ann", 30), (2, "bob", 40)]
    with open(os.path.join(folder, "people.txt"), "a", encoding="utf-8") as f:
        f.write("3|cat\n")
    with pytest.raises(Exception):
        load_delimited(spark, folder, schema, sep="|").collect()


def test_wall_clock_helpers_ignore_session_zone(spark):
    """02:30 on 2024-03-10 does not exist in New York; wall-clock values must still come out unchanged."""
    from marketsync.operators.conform import as_text
    from pyspark.sql.types import TimestampNTZType

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2024, 3, 10, 2, 30, 0, 123456), dt.datetime(2024, 3, 10, 3, 10))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        r = df.select(as_text(F.col("a"), TimestampNTZType()), D.seconds_before("a", "b"),
                      D.seconds_before("b", "a"), D.date_text(F.to_date("a")), D.elapsed_ms("a", "b"),
                      D.in_daily_window("a", "02:00", "03:00")).first()
        assert tuple(r) == ("2024-03-10 02:30:00.123456", True, False, "2024-03-10", 2_399_876, True)
        nulls = df.select(D.date_text(F.lit(None).cast("date")), D.wall_clock_text(F.lit(None).cast("timestamp_ntz")))
        assert tuple(nulls.first()) == (None, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
