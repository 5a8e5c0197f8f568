import pytest

from marketsync.operators import relational as rel
from marketsync.operators.words import word_count
from tests.conftest import plan_text


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def test_union_and_intersect(spark):
    a, b = ints(spark, [5, 6, 4, 3]), ints(spark, [1, 2, 3, 4])
    assert [r[0] for r in rel.union_all([a, b]).collect()] == [5, 6, 4, 3, 1, 2, 3, 4]
    assert sorted(r[0] for r in a.intersect(b).collect()) == [3, 4]
    assert sorted(r[0] for r in rel.union_distinct([a, b]).collect()) == [1, 2, 3, 4, 5, 6]


def test_union_width_mismatch_fails(spark):
    with pytest.raises(ValueError):
        rel.union_all([ints(spark, [1]), spark.createDataFrame([(1, 2)], "a int, b int")])


def test_filter_equal_types_literal_and_pushes_down(spark, scratch):
    path = f"{scratch}/nav_equal"
    spark.createDataFrame([(20240614, "SH"), (20240614, "sh"), (20240613, "SH"), (20240614, None)],
                          "jzrq int, jys string").write.parquet(path)
    df = rel.filter_equal(spark.read.parquet(path), jzrq="20240614", jys="SH")
    assert df.count() == 1
    plan = plan_text(df)
    assert "PushedFilters" in plan and "EqualTo(jzrq,20240614)" in plan


def test_key_list_is_split_exactly(spark):
    df = spark.createDataFrame([("a",), ("a ",), ("b",)], "k string")
    assert rel.filter_by_keys(df, "k", rel.split_key_list("a,c")).count() == 1
    assert rel.filter_by_keys(df, "k", rel.split_key_list("")).count() == 3


def test_duplicates_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "a int, b string")
    assert [tuple(r) for r in rel.duplicate_rows(df).collect()] == [(1, None, 2)]


def test_count_by_day_shows_empty_days(spark):
    facts = ints(spark, [1, 1, 3, 9]).withColumnRenamed("v", "d")
    days = ints(spark, [1, 2, 3]).withColumnRenamed("v", "day")
    got = sorted(tuple(r) for r in rel.count_by_day(facts, "d", days, "day").collect())
    assert got == [(1, 2), (2, 0), (3, 1)]


def test_word_count_split_rules(spark):
    # Five lines shaped like a small sample text file.
    lines = ["Hello Spark", "Hello World", "Hello Scala", "Hello Hadoop", "Hello Scala"]
    got = {r["word"]: r["count"] for r in word_count(spark.createDataFrame([(s,) for s in lines], "value string")).collect()}
    assert got == {"Hello": 5, "Scala": 2, "Spark": 1, "World": 1, "Hadoop": 1}
    odd = ["a  b ", "   ", "", " a\tb", "A a"]
    got = {r["word"]: r["count"] for r in word_count(spark.createDataFrame([(s,) for s in odd], "value string")).collect()}
    assert got == {"a": 2, "": 3, "b": 1, "a\tb": 1, "A": 1}


def test_union_with_an_empty_input(spark):
    empty = spark.createDataFrame([], "v int")
    assert [r[0] for r in rel.union_all([ints(spark, [1, 1]), empty]).collect()] == [1, 1]
    assert rel.union_distinct([empty, empty]).count() == 0


def test_union_of_text_and_number_fails(spark):
    import pytest

    from marketsync.operators.relational import union_all

    with pytest.raises(ValueError, match="is int"):
        union_all([spark.createDataFrame([("007",)], "a string"), spark.createDataFrame([(1,)], "a int")])
    assert union_all([spark.createDataFrame([(1,)], "a bigint"), spark.createDataFrame([(1,)], "a int")]).count() == 2


def test_line_ends_are_ordinary_characters(spark):
    from marketsync.operators.words import word_count
    from marketsync.sources.text import parse_delimited
    from pyspark.sql.types import IntegerType, StructField, StructType

    lines = spark.createDataFrame([("a  \r",), ("b \u2028",)], "value string")
    assert {r["word"] for r in word_count(lines).collect()} == {"a", "", "\r", "b", "\u2028"}
    rows, rejects = parse_delimited(spark.createDataFrame([("30\r",), ("30",)], "value string"), StructType([StructField("n", IntegerType())]))
    assert (rows.count(), rejects.count()) == (1, 1)
