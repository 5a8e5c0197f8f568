"""Reading the sync audit log.

The log has one row per table sync and run (``detail_log_id``). A run that
stops leaves its last row at status 1 with no end time. Status 2 means the
sync ended, not that it succeeded: a row succeeded when its note is empty or
``ok`` (any case, spaces trimmed). Some rows are logged twice under a new id;
such copies count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STATUS_BEGUN = 1
STATUS_ENDED = 2
STATUS_FAILED = 3


def succeeded(status: Column | str = "status", note: Column | str = "note") -> Column:
    """Status 2 with an empty (after trimming) or ``ok`` note, in any case."""
    s = F.col(status) if isinstance(status, str) else status
    n = F.col(note) if isinstance(note, str) else note
    trimmed = F.lower(F.trim(F.coalesce(n, F.lit(""))))
    return (s == STATUS_ENDED) & trimmed.isin("", "ok")


def without_relogged_copies(audit: DataFrame, id_col: str = "id") -> DataFrame:
    """The log with rows that differ only in ``id`` kept once (the smallest id)."""
    others = [c for c in audit.columns if c != id_col]
    return audit.groupBy(*others).agg(F.min(id_col).alias(id_col)).select(*audit.columns)


def run_status(audit: DataFrame) -> DataFrame:
    """One row per run: date, time span, and counts of ok, failed and unfinished syncs.

    ``outcome`` is ``stopped`` when a sync never ended, else ``failed`` when one
    failed, else ``ok``. A log that has a row for a sync's begin and one for its
    end counts the two as one sync. Copies collapse first, then runs summarise.
    """
    log = without_relogged_copies(audit)
    ended = F.max(F.col("status") != STATUS_BEGUN).over(Window.partitionBy("detail_log_id", "proc_name", "start_time"))
    log = log.withColumn("_ended", ended).where((F.col("status") != STATUS_BEGUN) | ~F.col("_ended"))
    ok = succeeded()
    return log.groupBy("detail_log_id").agg(
        F.min("stat_date").alias("stat_date"),
        F.min("start_time").alias("first_start"),
        F.max("end_time").alias("last_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(F.col("status").isin(STATUS_ENDED, STATUS_FAILED) & ~ok).alias("n_failed"),
        F.count_if(F.col("status") == STATUS_BEGUN).alias("n_unfinished"),
    ).withColumn(
        "outcome",
        F.when(F.col("n_unfinished") > 0, F.lit("stopped"))
        .when(F.col("n_failed") > 0, F.lit("failed"))
        .otherwise(F.lit("ok")),
    )


def proc_name_of(table: Column) -> Column:
    """The audit ``proc_name`` of a table sync: ``sync(TABLE)``."""
    return F.concat(F.lit("sync("), F.upper(table), F.lit(")"))


def pending_syncs(audit: DataFrame, spec_tables: list[str]) -> DataFrame:
    """For every logged run date and every spec table without a succeeded sync that date:
    ``stat_date, table_name, last_status, last_note`` from the table's latest row.

    ``spec_tables`` is the control table's (small) list of upper-case names;
    each date is paired with it by ``explode`` of a literal array, not a join.
    The latest row is a ``max`` over ``(start_time, id, ...)``, aggregated per
    date and table with partial aggregation.
    """
    tables = sorted(set(spec_tables))
    if not tables:
        return audit.sparkSession.createDataFrame(
            [], "stat_date int, table_name string, last_status int, last_note string"
        )
    dates = audit.select("stat_date").distinct()
    wanted = dates.select("stat_date", F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    per_table = audit.groupBy(F.col("stat_date").alias("_p_date"), F.col("proc_name").alias("_p_proc")).agg(
        F.max(succeeded().cast("int")).alias("_p_ok"),
        F.max(F.struct("start_time", "id", "status", "note")).alias("_p_last"),
    )
    joined = wanted.join(
        per_table,
        (F.col("stat_date") == F.col("_p_date")) & (proc_name_of(F.col("table_name")) == F.col("_p_proc")),
        "left",
    )
    return joined.where(F.coalesce(F.col("_p_ok"), F.lit(0)) == 0).select(
        "stat_date",
        "table_name",
        F.col("_p_last.status").alias("last_status"),
        F.col("_p_last.note").alias("last_note"),
    )
