import pytest
from pyspark.sql.types import StructType
from marketsync.operators.conform import conform, conform_as_strings, schema_drift
from marketsync.operators.recode import LookupConflictError, recode_by_lookup, recode_columns, unmapped_codes


def test_recode_columns_by_name_in_any_case(spark):
    df = spark.createDataFrame([("SH", "TA", "x")], "JYS string, tadm string, other string")
    out = recode_columns(df)
    assert out.columns == ["JYS", "tadm", "other"]
    assert tuple(out.first()) == ("2", "5", "x")


def test_lookup_repeats_count_once_and_conflicts_fail(spark):
    facts = spark.createDataFrame([("SH",), ("SZ ",), (None,)], "c string")
    lookup = spark.createDataFrame([("SH", "2"), ("SH", "2"), ("SZ", "1")], "src_code string, dst_code string")
    assert [r[0] for r in recode_by_lookup(facts, "c", lookup).orderBy("c").collect()] == [None, "2", "SZ "]
    bad = spark.createDataFrame([("SH", "2"), ("SH", "9")], "src_code string, dst_code string")
    with pytest.raises(LookupConflictError):
        recode_by_lookup(facts, "c", bad)


def test_unmapped_codes_include_null(spark):
    facts = spark.createDataFrame([("SH",), ("sh",), (None,), (None,)], "c string")
    lookup = spark.createDataFrame([("SH", "2")], "src_code string, dst_code string")
    got = sorted((r["value"] or "", r["n_rows"]) for r in unmapped_codes(facts, {"c": lookup}).collect())
    assert got == [("", 2), ("sh", 1)]


def test_conform_target_wins(spark):
    df = spark.createDataFrame([("1", "abc", 7)], "ID string, Name string, extra int")
    target = StructType.fromDDL("id int, name string, added decimal(10,4)")
    out = conform(df, target)
    assert out.schema == target or [f.name for f in out.schema.fields] == ["id", "name", "added"]
    assert tuple(out.first()) == (1, "abc", None)
    bad = conform(spark.createDataFrame([("x",)], "id string"), StructType.fromDDL("id int"))
    assert bad.first()[0] is None


def test_conform_as_strings(spark):
    import datetime as dt
    from decimal import Decimal

    df = spark.createDataFrame([(20240614, Decimal("0.00"), None, dt.datetime(2024, 6, 14, 9, 30))],
                               "rq int, FE decimal(16,2), bz string, gxsj timestamp_ntz")
    out = conform_as_strings(df, ["rq", "fe", "bz", "gxsj", "missing"])
    assert tuple(out.first()) == ("20240614", "0.00", "", "2024-06-14 09:30:00.000000", "")


def test_schema_drift():
    src = StructType.fromDDL("ID bigint, GPDM string, X int")
    tgt = StructType.fromDDL("id bigint, gpdm int, gxrq int")
    assert schema_drift(src, tgt) == [
        ("gpdm", "retyped", "string", "int"),
        ("gxrq", "missing", None, "int"),
        ("x", "extra", "int", None),
    ]


def test_empty_lookup_passes_values_through(spark):
    facts = spark.createDataFrame([("SH",), (None,)], "c string")
    lookup = spark.createDataFrame([], "src_code string, dst_code string")
    assert sorted(r[0] or "" for r in recode_by_lookup(facts, "c", lookup).collect()) == ["", "SH"]
