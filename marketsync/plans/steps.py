"""Chains of SQL steps passed between named views.

Each step is ``(name, sql)``: the SQL may read the views of earlier steps,
and its result is registered under ``name``. When ``materialize_in`` names a
database, every step is also stored there as a table, read back (which cuts
the lineage, so later steps start from storage) and timed.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass
class StepRun:
    """The last step's rows and, when steps were stored, seconds per step."""

    result: DataFrame
    seconds: dict[str, float] = field(default_factory=dict)


def run_sql_steps(spark: SparkSession, steps: list[tuple[str, str]], materialize_in: str | None = None) -> StepRun:
    """Run ``steps`` in order; return the last step's rows and, when materialising, step times."""
    if not steps:
        raise ValueError("no SQL steps")
    seconds: dict[str, float] = {}
    df = None
    for name, sql in steps:
        df = spark.sql(sql)
        if materialize_in is not None:
            t0 = time.monotonic()
            table = f"{materialize_in}.{name}"
            df.write.mode("overwrite").format("parquet").saveAsTable(table)
            df = spark.table(table)
            seconds[name] = time.monotonic() - t0
        df.createOrReplaceTempView(name)
    return StepRun(result=df, seconds=seconds)
