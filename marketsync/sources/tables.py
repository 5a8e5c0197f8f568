"""Tables stored as ``<root>/<name>.parquet``, and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException


class SourceNotFound(LookupError):
    """No source table of that name."""


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under ``root``: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``; columns are pruned and filters pushed at scan."""
    return spark.read.parquet(table_path(root, name))


def parquet_source(spark: SparkSession, root: str):
    """A resolver ``name -> DataFrame`` over ``root`` that matches table names in any case.

    Names are tried as given and in lower case. A missing table raises
    ``SourceNotFound`` when it is resolved; only the file footer is read.
    """

    def resolve(name: str) -> DataFrame:
        tried = []
        for candidate in dict.fromkeys([name, name.lower()]):
            tried.append(candidate)
            try:
                df = read_table(spark, root, candidate)
                df.schema  # resolves the path now, so a missing table fails here
                return df
            except AnalysisException:
                continue
        raise SourceNotFound(f"no source table {name!r} (tried {tried}) under {root}")

    return resolve
