"""Where jobs keep the tables they write.

Each run gets a new database whose files live in the cluster's shared folder
(``spark.checkpoint.dir`` when the session names one, else the warehouse
folder), so runs never collide and nothing written by another run is touched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables, as the session names it."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.sql.warehouse.dir")
    return found.rstrip("/")


def work_database(spark: SparkSession, prefix: str) -> str:
    """Create and return a new database ``<prefix>_<unique>`` under the shared folder."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_dir(spark)}/marketsync_tables/{name}.db"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name
