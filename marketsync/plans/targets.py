"""Definitions of the warehouse's target tables.

A target's schema decides what a sync writes: its column order, names and
types. Targets without a definition here are created from the (recoded)
source schema with lower-case names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Daily fund net values; partitioned by net value date. The source's update
# time (gxsj) is not kept.
INFO_FUND_NAV_COLUMNS = (
    "rq INT, jys STRING, jjdm STRING, jjlx DECIMAL(12,0), jjjz DECIMAL(10,4), jjfe DECIMAL(16,2), "
    "xzfe DECIMAL(16,2), jjgm DECIMAL(16,2), zspb DECIMAL(10,4), zspe DECIMAL(10,4), zszd DECIMAL(9,4), "
    "gsjz DECIMAL(10,4), gsjz_jsl DECIMAL(10,4), gzpc DECIMAL(9,4), yjl DECIMAL(9,6), zxj DECIMAL(9,3), "
    "zxj_zdf DECIMAL(9,4), zxj_zde DECIMAL(9,4), cjsl DECIMAL(16,2), cjje DECIMAL(16,2), "
    "jjjz_sr DECIMAL(10,4), jjjz_zdf DECIMAL(9,4), fhps DECIMAL(10,6), hsl DECIMAL(9,6), drsp DECIMAL(9,2), "
    "jzrq INT"
)

# Customer fund shares by date; partitioned by date. cbj (cost price) is
# filled by another system and arrives NULL from this source.
INFO_FUND_SHARE_COLUMNS = (
    "rq INT, khh STRING, tadm STRING, jjdm STRING, bz STRING, fe DECIMAL(16,2), djfe DECIMAL(16,2), "
    "sz DECIMAL(16,2), cbj DECIMAL(10,4)"
)

# New-share issues, unpartitioned; gxrq (update date) is not in the source.
INFO_NEW_ISSUES_COLUMNS = (
    "id BIGINT, gpdm STRING, gpjc STRING, sgdm STRING, fxzs DECIMAL(16,2), wsfx DECIMAL(16,2), "
    "dgsgsz DECIMAL(16,2), sgsx BIGINT, sgzjsx DECIMAL(16,2), fxj DECIMAL(10,2), zxj DECIMAL(10,2), "
    "srspj DECIMAL(10,2), sgrq INT, zqgbr INT, ssrq INT, fxsyl DECIMAL(10,2), hysyl DECIMAL(10,2), "
    "zql DECIMAL(12,8), mzyqy DECIMAL(12,2), djzj DECIMAL(16,2), xjljbjbs DECIMAL(10,2), "
    "psdxbjjs DECIMAL(10,2), dxsy DECIMAL(10,6), lxyzbsl INT, zzf DECIMAL(10,4), jys STRING, ssbk STRING, "
    "gxrq INT"
)

# The audit log of sync runs.
SYNC_AUDIT_COLUMNS = (
    "id BIGINT, detail_log_id STRING, proc_desc STRING, proc_name STRING, stat_date INT, cost_time DOUBLE, "
    "start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, status INT, note STRING, run_type INT, channel STRING"
)

# Fund net values keyed by fund and NAV date, corrections applied; partitioned by
# the NAV date's month (yyyyMM), so a batch of corrections rewrites few partitions.
FUND_NAV_KEYED_COLUMNS = INFO_FUND_NAV_COLUMNS + ", gxsj TIMESTAMP_NTZ, nav_month INT"

# The latest position of each customer in each fund. Keys have no date to partition by, so they are
# stored in buckets.
SHARE_POSITION_COLUMNS = (
    "khh STRING, jjdm STRING, rq INT, tadm STRING, bz STRING, fe DECIMAL(16,2), djfe DECIMAL(16,2), "
    "sz DECIMAL(16,2), gxsj TIMESTAMP_NTZ"
)

# Target name -> (columns, partition columns).
TARGETS: dict[str, tuple[str, tuple[str, ...]]] = {
    "info_fund_nav": (INFO_FUND_NAV_COLUMNS, ("jzrq",)),
    "info_fund_share": (INFO_FUND_SHARE_COLUMNS, ("rq",)),
    "info_new_issues": (INFO_NEW_ISSUES_COLUMNS, ()),
    "info_fund_nav_keyed": (FUND_NAV_KEYED_COLUMNS, ("nav_month",)),
}


def target_name(source_table: str) -> str:
    """The warehouse copy of a source table: ``info_`` plus its lower-case name."""
    return f"info_{source_table.lower()}"


def create_table(spark: SparkSession, qualified: str, columns: str, partitions: tuple[str, ...] = (),
                 bucket_by: tuple[str, ...] = (), buckets: int = 16) -> None:
    """Create a Parquet catalog table with ``columns`` (DDL) and ``partitions``, if absent.

    With ``bucket_by`` its rows are stored in ``buckets`` buckets by those columns. A bucket is read by
    one task, so a large table wants as many as it has gigabytes, and no fewer than the cluster's cores.
    """
    part = f" PARTITIONED BY ({', '.join(partitions)})" if partitions else ""
    dealt = f" CLUSTERED BY ({', '.join(bucket_by)}) INTO {buckets} BUCKETS" if bucket_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} ({columns}) USING parquet{part}{dealt}")


def create_target(spark: SparkSession, database: str, name: str) -> str:
    """Create a defined target in ``database`` (if absent); return its qualified name."""
    columns, parts = TARGETS[name]
    qualified = f"{database}.{name}"
    create_table(spark, qualified, columns, parts)
    return qualified


def ensure_target(spark: SparkSession, database: str, name: str, like: DataFrame,
                  partitions: tuple[str, ...] = ()) -> str:
    """The qualified target ``name``; created from its definition or from ``like``'s schema."""
    qualified = f"{database}.{name}"
    if spark.catalog.tableExists(qualified):
        return qualified
    if name in TARGETS:
        return create_target(spark, database, name)
    cols = ", ".join(f"`{f.name.lower()}` {f.dataType.simpleString()}" for f in like.schema.fields)
    create_table(spark, qualified, cols, tuple(p.lower() for p in partitions))
    return qualified


def target_schema(name: str) -> StructType:
    """The schema of a defined target, in definition order (partition columns included)."""
    return StructType.fromDDL(TARGETS[name][0])
