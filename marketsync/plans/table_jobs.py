"""Filters, counts, set operations, recoding reports and staging over the source tables."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsync.operators import relational as rel
from marketsync.operators.conform import schema_drift
from marketsync.operators.recode import dictionary, recode_by_lookup, unmapped_codes
from marketsync.operators.upsert import latest_per_key
from marketsync.plans.targets import INFO_NEW_ISSUES_COLUMNS, target_schema
from marketsync.plans.workspace import work_database
from marketsync.plans.steps import run_sql_steps as run_steps
from marketsync.sinks.jdbc import bound_upserts
from marketsync.sinks.warehouse import stage_table
from marketsync.sources.tables import read_table

NAV_DATE = 20240614
CUSTOMER_LIST = "300000000001,300000000017,300000000042"


def filter_nav_equal(spark: SparkSession, root: str, jzrq: str = str(NAV_DATE), jys: str = "SH") -> DataFrame:
    """``fund_nav`` rows of one NAV date (given as text) and one exchange, as stored."""
    return rel.filter_equal(read_table(spark, root, "fund_nav"), jzrq=jzrq, jys=jys)


def count_rows(spark: SparkSession, root: str) -> DataFrame:
    """The number of ``fund_nav`` rows."""
    return rel.count_rows(read_table(spark, root, "fund_nav"), "n")


def distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    """``fund_share`` without exact repeats."""
    return read_table(spark, root, "fund_share").distinct()


def duplicate_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """``fund_nav`` rows occurring more than once, with their number of copies."""
    return rel.duplicate_rows(read_table(spark, root, "fund_nav"), "n_copies")


def sort_calendar(spark: SparkSession, root: str) -> DataFrame:
    """The trading calendar in ascending day order (a range-partitioned sort)."""
    return read_table(spark, root, "trade_calendar").select("zrr", "jyr").orderBy("zrr")


def limit_rows(spark: SparkSession, root: str, jzrq: int = NAV_DATE, n: int = 10) -> DataFrame:
    """Any ``n`` rows of one NAV date, in no order; the scan stops once it has them."""
    return read_table(spark, root, "fund_nav").where(F.col("jzrq") == jzrq).limit(n)


def _day_pairs(spark: SparkSession, root: str) -> list[DataFrame]:
    nav = read_table(spark, root, "fund_nav").select("jjdm", "jzrq")
    share = read_table(spark, root, "fund_share").select("jjdm", "rq")
    return [nav, share]


def union_all_days(spark: SparkSession, root: str) -> DataFrame:
    """Fund and date pairs of ``fund_nav`` and ``fund_share`` stacked by position, repeats kept."""
    return rel.union_all(_day_pairs(spark, root))


def union_distinct_days(spark: SparkSession, root: str) -> DataFrame:
    """Fund and date pairs of both tables, each once."""
    return rel.union_distinct(_day_pairs(spark, root))


def intersect_priced_held_funds(spark: SparkSession, root: str) -> DataFrame:
    """Fund codes with net values that customers also hold, each once."""
    priced = read_table(spark, root, "fund_nav").select("jjdm")
    held = read_table(spark, root, "fund_share").select("jjdm")
    return rel.intersect_distinct(priced, held)


def filter_by_customer_list(spark: SparkSession, root: str, customers: str = CUSTOMER_LIST) -> DataFrame:
    """``fund_share`` rows of the customers in a comma-separated list (no list: all rows)."""
    return rel.filter_by_keys(read_table(spark, root, "fund_share"), "khh", rel.split_key_list(customers))


def recode_by_code_map(spark: SparkSession, root: str) -> DataFrame:
    """``fund_share`` with ``tadm`` and ``bz`` translated through the ``code_map`` dictionaries."""
    code_map = read_table(spark, root, "code_map")
    shares = read_table(spark, root, "fund_share")
    shares = recode_by_lookup(shares, "tadm", dictionary(code_map, "market"))
    return recode_by_lookup(shares, "bz", dictionary(code_map, "currency"))


# Columns checked against each dictionary: (table, column, dictionary).
#: Dictionary of each code column, by table.
CHECKED_CODE_COLUMNS = {
    "fund_nav": {"jys": "market"},
    "fund_share": {"tadm": "market", "bz": "currency"},
    "new_issues": {"JYS": "market"},
}


def unmapped_code_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table, column and value: rows whose code the dictionaries do not map (NULL included)."""
    code_map = read_table(spark, root, "code_map")
    parts = []
    for table, columns in CHECKED_CODE_COLUMNS.items():
        found = unmapped_codes(read_table(spark, root, table), {c: dictionary(code_map, d) for c, d in columns.items()})
        parts.append(found.select(F.lit(table).alias("table_name"), F.lower("column_name").alias("column_name"), "value", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns of ``new_issues`` that are missing, extra or retyped against its warehouse target."""
    source = read_table(spark, root, "new_issues").schema
    rows = schema_drift(source, target_schema("info_new_issues"))
    return spark.createDataFrame(rows, "column_name string, status string, source_type string, target_type string")


def stage_result_table(spark: SparkSession, root: str, name: str = "TMP_nav_june",
                       database: str | None = None) -> DataFrame:
    """June 2024's NAV rows stored as staging table ``name``; returns the stored copy."""
    june = read_table(spark, root, "fund_nav").where(F.col("jzrq").between(20240601, 20240630))
    db = database or work_database(spark, "staging")
    return stage_table(june, f"{db}.{name}")


def export_issue_upserts(spark: SparkSession, root: str, table: str = "wh.info_new_issues") -> DataFrame:
    """``new_issues`` as upsert statements with bound values for the keyed store: ``id, statement, params``."""
    columns = target_schema("info_new_issues").names
    rows = bound_upserts(read_table(spark, root, "new_issues"), table, columns)
    return rows.select(F.col("ID").alias("id"), "statement", "params")


#: Two steps over the ``fund_nav`` view: fund sizes per month and exchange, then each exchange's best month.
NAV_SUMMARY_STEPS = [
    (
        "nav_by_month",
        "SELECT jys, jzrq div 100 AS month, count(*) AS n_rows, sum(jjgm) AS total_jjgm "
        "FROM fund_nav GROUP BY jys, jzrq div 100",
    ),
    (
        "nav_by_exchange",
        "SELECT jys, count(*) AS n_months, sum(n_rows) AS n_rows, max(total_jjgm) AS greatest_jjgm "
        "FROM nav_by_month GROUP BY jys",
    ),
]


def run_sql_steps(spark: SparkSession, root: str, materialize: bool = True) -> DataFrame:
    """Chained SQL over all of ``fund_nav``: totals per month, then per exchange, each step stored."""
    read_table(spark, root, "fund_nav").createOrReplaceTempView("fund_nav")
    db = work_database(spark, "steps") if materialize else None
    return run_steps(spark, NAV_SUMMARY_STEPS, db).result


def shares_as_of(spark: SparkSession, root: str, as_of: int = NAV_DATE) -> DataFrame:
    """Each customer's position per fund as of ``as_of``: the ``fund_share`` row with the greatest
    ``rq`` on or before it, and of that date the latest correction (greatest ``gxsj``).

    The date filter reaches the scan; the pick is one aggregate with map-side
    partial aggregation, so a customer with very many rows never lands whole
    in one task. Rows tied on both are broken by the remaining columns.
    """
    shares = read_table(spark, root, "fund_share").where(F.col("rq") <= as_of)
    latest = latest_per_key(shares, ["khh", "jjdm"], ["rq", "gxsj"])
    return latest.select("khh", "jjdm", "rq", "tadm", "bz", "fe", "djfe", "sz", "gxsj")


# --- expected results as DuckDB SQL ---

NAV_FUNDS_ON_DAY_AT_SH_SQL = f"SELECT * FROM fund_nav WHERE jzrq = {NAV_DATE} AND jys = 'SH'"

NAV_ROW_COUNT_SQL = "SELECT count(*) AS n FROM fund_nav"

DISTINCT_SHARE_ROWS_SQL = "SELECT DISTINCT * FROM fund_share"

_NAV_COLUMNS = (
    "rq, jys, jjdm, jjlx, jjjz, jjfe, xzfe, jjgm, zspb, zspe, zszd, gsjz, gsjz_jsl, gzpc, yjl, zxj, zxj_zdf, "
    "zxj_zde, cjsl, cjje, jjjz_sr, jjjz_zdf, fhps, hsl, drsp, jzrq, gxsj"
)

REPEATED_NAV_ROWS_SQL = f"""
SELECT {_NAV_COLUMNS}, count(*) AS n_copies FROM fund_nav GROUP BY {_NAV_COLUMNS} HAVING count(*) > 1
"""

CALENDAR_IN_DAY_ORDER_SQL = "SELECT zrr, jyr FROM trade_calendar ORDER BY zrr"

FUND_DAY_PAIRS_ALL_SQL = "SELECT jjdm, jzrq FROM fund_nav UNION ALL SELECT jjdm, rq FROM fund_share"

FUND_DAY_PAIRS_DISTINCT_SQL = "SELECT jjdm, jzrq FROM fund_nav UNION SELECT jjdm, rq FROM fund_share"

PRICED_AND_HELD_FUNDS_SQL = "SELECT jjdm FROM fund_nav INTERSECT SELECT jjdm FROM fund_share"

LISTED_CUSTOMER_SHARES_SQL = (
    "SELECT * FROM fund_share WHERE khh IN ("
    + ", ".join(f"'{k}'" for k in CUSTOMER_LIST.split(","))
    + ")"
)

SHARES_RECODED_BY_CODE_MAP_SQL = """
WITH m AS (SELECT DISTINCT src_code, dst_code FROM code_map WHERE dict_name = 'market'),
     c AS (SELECT DISTINCT src_code, dst_code FROM code_map WHERE dict_name = 'currency')
SELECT s.rq, s.khh, coalesce(m.dst_code, s.tadm) AS tadm, s.jjdm, coalesce(c.dst_code, s.bz) AS bz,
       s.fe, s.djfe, s.sz, s.gxsj
FROM fund_share s LEFT JOIN m ON m.src_code = s.tadm LEFT JOIN c ON c.src_code = s.bz
"""

UNMAPPED_CODES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t.lower()}' AS table_name, '{c.lower()}' AS column_name, {c} AS value, count(*) AS n_rows
FROM {t} WHERE {c} IS NULL OR {c} NOT IN (SELECT src_code FROM code_map WHERE dict_name = '{d}')
GROUP BY {c}"""
    for t, columns in CHECKED_CODE_COLUMNS.items() for c, d in columns.items()
)

JUNE_NAV_ROWS_SQL = "SELECT * FROM fund_nav WHERE jzrq BETWEEN 20240601 AND 20240630"

SHARES_AS_OF_SQL = f"""
SELECT khh, jjdm, rq, tadm, bz, fe, djfe, sz, gxsj FROM (
  SELECT *, row_number() OVER (PARTITION BY khh, jjdm ORDER BY rq DESC, gxsj DESC, tadm DESC NULLS LAST,
         bz DESC NULLS LAST, fe DESC NULLS LAST, djfe DESC NULLS LAST, sz DESC NULLS LAST) AS r
  FROM fund_share WHERE rq <= {NAV_DATE})
WHERE r = 1
"""

NAV_BY_EXCHANGE_SQL = """
SELECT jys, count(*) AS n_months, CAST(sum(n) AS BIGINT) AS n_rows, max(total) AS greatest_jjgm
FROM (SELECT jys, jzrq // 100, count(*) AS n, sum(jjgm) AS total FROM fund_nav GROUP BY ALL) GROUP BY jys
"""


_ISSUE_COLUMNS = (
    "id,gpdm,gpjc,sgdm,fxzs,wsfx,dgsgsz,sgsx,sgzjsx,fxj,zxj,srspj,sgrq,zqgbr,ssrq,fxsyl,hysyl,zql,mzyqy,djzj,"
    "xjljbjbs,psdxbjjs,dxsy,lxyzbsl,zzf,jys,ssbk"
)

ISSUE_UPSERTS_SQL = f"""
SELECT ID AS id, 'upsert into wh.info_new_issues({_ISSUE_COLUMNS},gxrq) values({",".join("?" * 28)})' AS statement,
       [{", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in _ISSUE_COLUMNS.split(","))}, ''] AS params
FROM new_issues
"""


def _target_values(ddl: str) -> str:
    pairs = [part.strip().split(" ", 1) for part in re.split(r",\s*(?![^()]*\))", ddl)]
    return ", ".join(f"('{name.lower()}', '{kind.strip().lower()}')" for name, kind in pairs)


NEW_ISSUES_SCHEMA_DRIFT_SQL = f"""
WITH src AS (
  SELECT lower(column_name) AS name,
         CASE WHEN data_type = 'VARCHAR' THEN 'string' WHEN data_type = 'BIGINT' THEN 'bigint'
              WHEN data_type = 'INTEGER' THEN 'int' ELSE lower(data_type) END AS kind
  FROM information_schema.columns WHERE table_name = 'new_issues'),
     tgt AS (SELECT * FROM (VALUES {_target_values(INFO_NEW_ISSUES_COLUMNS)}) v(name, kind))
SELECT coalesce(t.name, s.name) AS column_name,
       CASE WHEN s.name IS NULL THEN 'missing' WHEN t.name IS NULL THEN 'extra' ELSE 'retyped' END AS status,
       s.kind AS source_type, t.kind AS target_type
FROM tgt t FULL OUTER JOIN src s ON s.name = t.name
WHERE s.name IS NULL OR t.name IS NULL OR s.kind <> t.kind
"""
