"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketsync.plans.workspace import shared_dir

#: Makes Spark delete a query's shuffle files when it ends: once a table is stored, nothing reads them again.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StoredTables:
    """Tables that one run writes as Parquet and reads again.

    Writing a table cuts its lineage: a lost executor costs its running tasks, not the steps
    before. ``drop`` deletes a table that no later step reads; it knows only the tables that this
    object wrote.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{shared_dir(spark)}/llm-{uuid.uuid4().hex}"
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Store ``df`` as table ``name``, new in this run, and continue from the stored copy."""
        if name in self._written:
            raise ValueError(f"table {name!r} is already stored")
        old = self._spark.conf.get(SHUFFLE_CLEANUP, None)
        self._spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(f"{self._folder}/{name}")
        finally:
            self._spark.conf.unset(SHUFFLE_CLEANUP) if old is None else self._spark.conf.set(SHUFFLE_CLEANUP, old)
        self._written.add(name)
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{name}")

    def drop(self, name: str) -> None:
        """Delete table ``name`` of this run."""
        self._written.remove(name)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
