"""Writes into catalog tables of the warehouse.

All writes conform the input to the target table's schema first (target
order, names and types), then insert by position. Partition overwrite mode
is a session setting that ``insertInto`` honours (a writer option would be
ignored and every other partition deleted), so it is set around each write
and restored afterwards.
"""

from __future__ import annotations

import re
import threading
import uuid
from contextlib import contextmanager
from datetime import date, datetime
from weakref import WeakKeyDictionary

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketsync.operators.conform import conform

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
TASK_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
#: Adaptive execution sizes tasks by bytes, but a small table with thousands of partitions is mostly
#: opening files; with a low minimum the tasks still number one for each core.
LEAST_TASK_SIZE = "64k"
STAGING_PREFIX = re.compile(r"^(ids_tmp|tmp)", re.IGNORECASE)


class StagingNameError(ValueError):
    """A staging table name lacks the ``tmp`` or ``ids_tmp`` prefix."""


class _SharedMode:
    """Lets overwrites of one mode run side by side, and those of another mode wait for them.

    The mode is a setting of the session, which all its threads share.
    """

    def __init__(self):
        self._changed = threading.Condition()
        self._mode: str | None = None
        self._writers = 0
        self._old: dict[str, str | None] = {}

    def enter(self, spark: SparkSession, mode: str) -> None:
        with self._changed:
            self._changed.wait_for(lambda: self._mode in (None, mode))
            if not self._writers:
                wanted = {OVERWRITE_MODE_KEY: mode, TASK_SIZE_KEY: LEAST_TASK_SIZE}
                self._old = {key: spark.conf.get(key, None) for key in wanted}
                for key, value in wanted.items():
                    spark.conf.set(key, value)
            self._mode, self._writers = mode, self._writers + 1

    def leave(self, spark: SparkSession) -> None:
        with self._changed:
            self._writers -= 1
            if not self._writers:
                for key, value in self._old.items():
                    spark.conf.unset(key) if value is None else spark.conf.set(key, value)
                self._mode = None
                self._changed.notify_all()


_SHARED_MODES: WeakKeyDictionary[SparkSession, _SharedMode] = WeakKeyDictionary()


@contextmanager
def overwrite_mode(spark: SparkSession, mode: str):
    """Hold the session's partition overwrite mode, and small write tasks, for the duration of a write."""
    shared = _SHARED_MODES.setdefault(spark, _SharedMode())
    shared.enter(spark, mode)
    try:
        yield
    finally:
        shared.leave(spark)


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """Partition columns of a catalog table, from the catalog."""
    return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]


def bucket_layout(spark: SparkSession, table: str) -> tuple[int, list[str]] | None:
    """The number of buckets of a catalog table and the columns that decide a row's bucket, if it has any."""
    rows = spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name IN ('Num Buckets', 'Bucket Columns')").collect()
    found = {r["col_name"]: r["data_type"] for r in rows}
    return (int(found["Num Buckets"]), re.findall("`([^`]+)`", found["Bucket Columns"])) if len(found) == 2 else None


def counted(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with an observation that counts its rows while it is written (no second scan)."""
    obs = Observation(f"written_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _rows(obs: Observation) -> int:
    return int(obs.get.get("rows", 0))


def table_location(spark: SparkSession, table: str) -> str:
    """The folder that holds a catalog table's files."""
    return spark.sql(f"DESCRIBE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]


def write_version(df: DataFrame, table: str) -> tuple[str, int]:
    """Store ``df``, conformed, in a new folder beside unpartitioned ``table``; return folder and rows.

    Readers of the table do not see the rows until :func:`switch_version` points it there. The rows of
    a bucketed table are stored in its buckets; every task writes a file for each bucket it has rows of.
    """
    spark = df.sparkSession
    beside = table_location(spark, table).rstrip("/").rsplit("/", 1)[0]
    folder = f"{beside}/{table.split('.')[-1]}-{uuid.uuid4().hex}"
    out, obs = counted(conform(df, spark.table(table).schema))
    if bucket_layout(spark, table) is None:
        out.write.parquet(folder)
    else:  # only tables can be written in buckets; dropping one with a location of its own keeps the files
        version = f"{table}_{uuid.uuid4().hex}"
        location = folder.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {version} LIKE {table} LOCATION '{location}'")
        out.write.insertInto(version)
        spark.sql(f"DROP TABLE {version}")
    return folder, _rows(obs)


def switch_version(spark: SparkSession, table: str, folder: str) -> None:
    """Make the rows in ``folder`` those of ``table``, in one change of the catalog.

    Queries that already run go on with the files they started from. The old folder stays, for them
    and for going back; deleting it once nothing reads it is up to the warehouse's housekeeping.
    """
    location = folder.replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def publish_version(df: DataFrame, table: str, key: str) -> dict[str, object]:
    """Make ``df`` the rows of unpartitioned ``table`` if it is written whole and no ``key`` repeats in it.

    Otherwise readers keep the rows they had. Returns ``published``, ``n_rows`` (those that readers see
    now), ``n_added``, ``n_removed`` and ``n_changed`` (keys new, gone, and with any other value different;
    NULLs are equal), and ``note``, why the rows were rejected. A NULL key is a key like any other.
    """
    spark = df.sparkSession
    seen = spark.table(table)
    rejected = lambda why: {"published": False, "n_rows": seen.count(), "n_added": 0, "n_removed": 0, "n_changed": 0, "note": why}
    try:
        folder, _ = write_version(df, table)
    except PySparkException as exc:  # nobody reads the folder, so what it holds does no harm
        return rejected(f"{type(exc).__name__}: {exc}")
    fresh = spark.read.schema(seen.schema).parquet(folder)
    # One row of values for each key and side; the side tells versions apart, and a count finds repeats.
    rest = F.struct(*[c for c in seen.columns if c != key])
    sides = fresh.select(key, rest.alias("row"), F.lit(1).alias("new")).union(seen.select(key, rest, F.lit(0)))
    by_key = sides.groupBy(key).agg(
        F.count_if(F.col("new") == 1).alias("now"),
        F.count_if(F.col("new") == 0).alias("before"),
        (~F.min(F.struct("row")).eqNullSafe(F.max(F.struct("row")))).alias("differs"),
    )
    both = (F.col("now") > 0) & (F.col("before") > 0)
    found = by_key.agg(
        F.count_if(F.col("now") > 1).alias("repeated"),
        F.coalesce(F.sum("now"), F.lit(0)).alias("n_rows"),
        F.count_if(F.col("before") == 0).alias("n_added"),
        F.count_if(F.col("now") == 0).alias("n_removed"),
        F.count_if(both & F.col("differs")).alias("n_changed"),
    ).first().asDict()
    repeated = found.pop("repeated")
    if repeated:
        return rejected(f"{repeated} values of {key} occur more than once")
    switch_version(spark, table, folder)
    return {"published": True, **found, "note": None}


def overwrite_table(df: DataFrame, table: str, stage_as: str | None = None) -> int:
    """Replace all rows of ``table`` with ``df`` and keep its definition; return rows written.

    An empty ``df`` empties the table. An unpartitioned table keeps its old rows until all new ones
    are stored, so readers never find it empty, a failed write changes nothing, and ``df`` may
    read the table. A partitioned one is overwritten in place, which removes its old files when the
    job starts; with ``stage_as`` (a staging table name) the new rows are stored there first, so
    the overwrite only copies a stored table.
    """
    spark = df.sparkSession
    body = conform(df, spark.table(table).schema)
    if stage_as is not None:
        body = stage_table(body, stage_as)
    parts = partition_columns(spark, table)
    if not parts:
        buckets = bucket_layout(spark, table)
        if buckets:
            body = body.repartition(buckets[0], *buckets[1])
        folder, rows = write_version(body, table)
        switch_version(spark, table, folder)
        return rows
    out, obs = counted(spread_by_partition(body, parts))
    with overwrite_mode(spark, "static"):
        out.write.insertInto(table, overwrite=True)
    return _rows(obs)


def overwrite_partition(df: DataFrame, table: str, partition: dict[str, object]) -> int:
    """Write every row of ``df`` into the one partition ``partition`` of ``table``.

    The partition value is stamped on every row (rows are not filtered by
    their own value); the non-partition columns are conformed to the target.
    The partition's old rows vanish, other partitions stay; an empty ``df``
    leaves the partition empty. Returns rows written.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    body, obs = counted(conform(df, target, exclude=tuple(partition)))
    view = f"_overwrite_partition_{uuid.uuid4().hex}"
    body.createOrReplaceTempView(view)
    spec = ", ".join(f"{k} = {_sql_literal(v)}" for k, v in partition.items())
    try:
        with overwrite_mode(spark, "static"):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return _rows(obs)


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def spread_by_partition(df: DataFrame, parts: list[str], salt_buckets: int = 8) -> DataFrame:
    """Group rows by their target partition so each partition gets few files, without one hot
    partition landing in a single task.

    With adaptive execution a ``rebalance`` hint does both: it clusters by the
    partition columns and splits skewed ones. Without it, rows are spread over
    ``salt_buckets`` hash buckets per partition value instead.
    """
    if not parts:
        return df
    spark = df.sparkSession
    if spark.conf.get("spark.sql.adaptive.enabled", "true").lower() == "true":
        return df.hint("rebalance", *parts)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    return df.repartition(*[F.col(p) for p in parts], salt)


def overwrite_present_partitions(df: DataFrame, table: str) -> int:
    """For each partition value present in ``df``, replace that partition with its rows.

    Partitions without rows in ``df`` keep their data. One dynamic overwrite;
    ``spread_by_partition`` gives each partition few files and keeps a
    partition that holds most of the rows from landing in one task. Returns
    rows written. A table without partitions raises, as the overwrite would
    replace all of it.
    """
    spark = df.sparkSession
    target = spark.table(table).schema
    parts = partition_columns(spark, table)
    if not parts:
        raise ValueError(f"{table} has no partitions to replace")
    out, obs = counted(spread_by_partition(conform(df, target), parts))
    with overwrite_mode(spark, "dynamic"):
        out.write.insertInto(table, overwrite=True)
    return _rows(obs)


def append_rows(df: DataFrame, table: str, partitions: list[str] | None = None) -> int:
    """Append ``df`` to ``table`` (conformed); existing rows are never touched.

    Rows are rebalanced by the partition columns first, so each partition
    receives few files. Callers that append often pass ``partitions`` (the
    table's partition columns) to skip the catalog lookup.
    """
    spark = df.sparkSession
    parts = partition_columns(spark, table) if partitions is None else partitions
    out, obs = counted(spread_by_partition(conform(df, spark.table(table).schema), parts))
    out.write.insertInto(table, overwrite=False)
    return _rows(obs)


def check_staging_name(name: str) -> None:
    """Raise unless the table name (without database) starts with ``tmp`` or ``ids_tmp``, any case."""
    bare = name.split(".")[-1]
    if not STAGING_PREFIX.match(bare):
        raise StagingNameError(f"staging table {bare!r} must start with tmp or ids_tmp")


def stage_table(df: DataFrame, name: str, view: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` and continue from the stored copy.

    The name must start with ``tmp`` or ``ids_tmp`` (any case); otherwise
    nothing is written. An existing table of that name is replaced, its cached
    metadata refreshed, and ``view`` (when given) rebound to the stored copy.
    The returned DataFrame reads the table, so later steps start from storage
    instead of recomputing the plan.
    """
    check_staging_name(name)
    spark = df.sparkSession
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    spark.catalog.refreshTable(name)
    stored = spark.table(name)
    if view:
        stored.createOrReplaceTempView(view)
    return stored
