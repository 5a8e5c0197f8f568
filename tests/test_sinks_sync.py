import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketsync.operators import calendar as cal_ops
from marketsync.plans.targets import create_table
from marketsync.plans.workspace import work_database
from marketsync.sinks.warehouse import (
    StagingNameError,
    overwrite_partition,
    overwrite_present_partitions,
    overwrite_table,
    stage_table,
)
from tests.conftest import plan_text, weekday_calendar


@pytest.fixture()
def db(spark):
    return work_database(spark, "test")


def rows_of(spark, table, *cols):
    return sorted(tuple(r) for r in spark.table(table).select(*cols).collect())


def test_overwrite_table_replaces_all_and_conforms(spark, db):
    t = f"{db}.t"
    create_table(spark, t, "id INT, name STRING")
    spark.createDataFrame([(9, "stale")], "id int, name string").write.insertInto(t)
    n = overwrite_table(spark.createDataFrame([("1", "x", 5)], "ID string, NAME string, extra int"), t)
    assert n == 1 and rows_of(spark, t, "id", "name") == [(1, "x")]
    assert overwrite_table(spark.createDataFrame([], "id int, name string"), t) == 0
    assert spark.table(t).count() == 0


def test_overwrite_partition_stamps_and_keeps_others(spark, db):
    t = f"{db}.p"
    create_table(spark, t, "v STRING, d INT", ("d",))
    spark.createDataFrame([("old1", 1), ("old2", 2)], "v string, d int").write.insertInto(t)
    n = overwrite_partition(spark.createDataFrame([("new", 7), ("new2", 1)], "v string, d int"), t, {"d": 1})
    assert n == 2
    assert rows_of(spark, t, "v", "d") == [("new", 1), ("new2", 1), ("old2", 2)]
    overwrite_partition(spark.createDataFrame([], "v string, d int"), t, {"d": 1})
    assert rows_of(spark, t, "v", "d") == [("old2", 2)]


def test_present_partitions_only(spark, db):
    t = f"{db}.q"
    create_table(spark, t, "v STRING, d INT", ("d",))
    spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "v string, d int").write.insertInto(t)
    n = overwrite_present_partitions(spark.createDataFrame([("B", 2), ("D", 4)], "v string, d int"), t)
    assert n == 2
    assert rows_of(spark, t, "v", "d") == [("B", 2), ("D", 4), ("a", 1), ("c", 3)]


def test_stage_table_requires_prefix_and_reads_back(spark, db):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    with pytest.raises(StagingNameError):
        stage_table(df, f"{db}.staged")
    assert not spark.catalog.tableExists(f"{db}.staged")
    stored = stage_table(df, f"{db}.Ids_Tmp_x")
    assert stored.count() == 2
    assert stage_table(df, f"{db}.Ids_Tmp_x").count() == 2
    assert "Scan parquet" in plan_text(stored) or "FileScan" in plan_text(stored)


def test_incremental_sync_reads_only_the_window(spark, scratch):
    weekday_calendar(spark).write.parquet(f"{scratch}/window_calendar")
    cal = cal_ops.trading_calendar(spark.read.parquet(f"{scratch}/window_calendar"))
    path = f"{scratch}/window_source"
    spark.createDataFrame([(20210602, "a"), (20210607, "b")], "rq int, v string").write.mode("overwrite").parquet(path)
    window = cal_ops.filter_trading_window(spark.read.parquet(path), cal, "rq", 20210607, 2)
    plan = plan_text(window)
    assert "GreaterThanOrEqual(rq,20210603)" in plan and "LessThanOrEqual(rq,20210607)" in plan
    assert "BroadcastHashJoin" in plan


def test_run_sql_steps_materialises_and_times(spark, db):
    from marketsync.plans.steps import run_sql_steps

    spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "x int, k string").createOrReplaceTempView("steps_src")
    run = run_sql_steps(spark, [("steps_a", "SELECT * FROM steps_src WHERE x > 1"),
                                ("steps_b", "SELECT k, count(*) AS n FROM steps_a GROUP BY k")], db)
    assert sorted(tuple(r) for r in run.result.collect()) == [("a", 1), ("b", 1)]
    assert set(run.seconds) == {"steps_a", "steps_b"}
    assert spark.catalog.tableExists(f"{db}.steps_a")


def test_overwrite_table_through_staging(spark, db):
    t = f"{db}.staged_target"
    create_table(spark, t, "id INT, name STRING")
    spark.createDataFrame([(9, "stale")], "id int, name string").write.insertInto(t)
    n = overwrite_table(spark.createDataFrame([(1, "x"), (2, "y")], "id int, name string"), t, f"{db}.tmp_stage")
    assert n == 2 and rows_of(spark, t, "id", "name") == [(1, "x"), (2, "y")]
    with pytest.raises(StagingNameError):
        overwrite_table(spark.createDataFrame([(3, "z")], "id int, name string"), t, f"{db}.not_staging")
    assert rows_of(spark, t, "id", "name") == [(1, "x"), (2, "y")]


def test_hot_partition_is_spread_without_adaptive_execution(spark, db):
    from marketsync.sinks.warehouse import spread_by_partition

    t = f"{db}.hot"
    create_table(spark, t, "v INT, d INT", ("d",))
    rows = [(i, 1 if i % 3 else 2) for i in range(3000)]
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        spread = spread_by_partition(spark.createDataFrame(rows, "v int, d int"), ["d"], 4)
        per_task = spread.groupBy(F.spark_partition_id().alias("p"), "d").count().collect()
        assert len([r for r in per_task if r["d"] == 1]) > 1
        assert overwrite_present_partitions(spark.createDataFrame(rows, "v int, d int"), t) == 3000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert spark.table(t).count() == 3000
