"""Versioned overwrites, syncs side by side, checks by content and parallel window reads."""

import threading

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketsync.operators.calendar import trading_calendar
from marketsync.operators.relational import differing_partitions, partition_differences
from marketsync.plans.targets import create_table
from marketsync.plans.workspace import work_database
from marketsync.sinks.warehouse import overwrite_mode, overwrite_table, publish_version
from tests.conftest import plan_text


@pytest.fixture(scope="module")
def db(spark):
    return work_database(spark, "write_paths")


def test_failed_overwrite_keeps_the_old_rows(spark, db):
    table = f"{db}.whole"
    create_table(spark, table, "id INT, name STRING")
    assert overwrite_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"), table) == 2
    broken = spark.range(0, 1000, 1, 4).select(F.col("id").cast("int"), F.when(F.col("id") == 999, F.raise_error(F.lit("lost"))).otherwise(F.lit("new")).alias("name"))
    with pytest.raises(PySparkException):
        overwrite_table(broken, table)
    assert sorted(map(tuple, spark.table(table).collect())) == [(1, "a"), (2, "b")]
    assert overwrite_table(spark.table(table).where("id = 2"), table) == 1  # reads what it replaces
    assert [tuple(r) for r in spark.table(table).collect()] == [(2, "b")]
    assert overwrite_table(spark.table(table).limit(0), table) == 0 and spark.table(table).isEmpty()


def test_only_sound_versions_are_published(spark, db):
    table, schema = f"{db}.published", "id int, a string, b string"
    create_table(spark, table, schema)
    publish = lambda rows: publish_version(spark.createDataFrame(rows, schema), table, "id")
    counts = lambda found: tuple(found[c] for c in ("published", "n_rows", "n_added", "n_removed", "n_changed"))
    assert counts(publish([(1, "x", None), (2, None, None), (3, "y", "z"), (None, "n", "n")])) == (True, 4, 4, 0, 0)
    twice = publish([(1, "x", None), (1, "x", None)])
    assert counts(twice) == (False, 4, 0, 0, 0) and "more than once" in twice["note"]
    assert spark.table(table).count() == 4
    assert counts(publish([(1, None, "x"), (2, None, None), (4, "y", "z"), (None, "n", "n")])) == (True, 4, 1, 1, 1)
    assert counts(publish([])) == (True, 0, 0, 4, 0) and spark.table(table).isEmpty()


def test_a_running_query_keeps_its_version(spark, db):
    table = f"{db}.read_on"
    create_table(spark, table, "id INT")
    overwrite_table(spark.range(5).selectExpr("cast(id as int) id"), table)
    reader = spark.table(table)
    reader.count()
    overwrite_table(spark.range(3).selectExpr("cast(id as int) id"), table)
    assert reader.count() == 5 and spark.table(table).count() == 3


def test_overwrite_modes_take_turns_and_are_restored(spark):
    key, seen, inside = "spark.sql.sources.partitionOverwriteMode", [], threading.Event()
    before = spark.conf.get(key)

    def static():
        with overwrite_mode(spark, "static"):
            seen.append(spark.conf.get(key))

    other = threading.Thread(target=static)
    with overwrite_mode(spark, "dynamic"):
        with overwrite_mode(spark, "dynamic"):
            other.start()
            inside.wait(0.2)
        assert spark.conf.get(key).lower() == "dynamic" and not seen
    other.join()
    assert [m.lower() for m in seen] == ["static"] and spark.conf.get(key) == before


def test_fingerprints_tell_which_partitions_differ(spark, scratch):
    schema = "a string, b string, day int"
    old = [("x", None, 1), ("y", "z", 2), ("y", "z", 2), ("p", "q", 3), ("r", "s", 3), (None, "n", None), ("only", "here", 5)]
    new = [(None, "x", 1), ("y", "z", 2), ("r", "s", 3), ("p", "q", 3), (None, "n", None), ("new", "day", 4)]
    paths = []
    for name, rows in (("old", old), ("new", new)):
        paths.append(f"{scratch}/fingerprints_{name}")
        spark.createDataFrame(rows, schema).write.partitionBy("day").parquet(paths[-1])
    stored, wanted = (spark.read.schema(schema).parquet(p) for p in paths)
    found = {r["day"]: (r["n_wanted"], r["n_stored"], r["differs"]) for r in differing_partitions(stored, wanted, "day").collect()}
    assert found == {1: (1, 1, True), 2: (1, 2, True), 3: (2, 2, False), None: (1, 1, False), 4: (1, 0, True), 5: (0, 1, True)}
    rows = partition_differences(stored, wanted, "day")
    assert sorted(map(tuple, rows.collect())) == [(1, 1, 1, 1), (2, 1, 1, 0), (4, 1, 0, 1), (5, 0, 1, 0)]
    filters = [line for line in plan_text(rows).split("\n") if "PartitionFilters" in line]
    assert len(filters) == 2 and all("day" in f and " IN (" in f and "3" not in f.split(" IN (")[1] for f in filters)
