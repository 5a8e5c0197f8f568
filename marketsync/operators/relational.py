"""Filters, counts, set operations, sorts and limits used around the sync jobs.

Where Spark's own DataFrame method is the whole operator (``distinct``,
``orderBy``, ``limit``, ``intersect``), the jobs call it directly; the helpers
here add only what the warehouse needs on top: literal typing that keeps
filters pushed into the scan, positional unions that fail loudly, and
duplicate reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, NumericType, StringType, TimestampNTZType, TimestampType


def filter_equal(df: DataFrame, **values) -> DataFrame:
    """Rows where every named column equals its value, all conditions ANDed.

    A text literal compared with a numeric or date column is converted to the
    column's type on the driver, so the predicate compares a column with a
    typed literal and Parquet/JDBC pushdown still applies.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for name, value in values.items():
        data_type = types[name]
        literal = F.lit(value)
        if isinstance(value, str) and not isinstance(data_type, StringType):
            literal = F.lit(value).cast(data_type)
        cond = cond & (F.col(name) == literal)
    return df.where(cond)


def split_key_list(text: str | None) -> list[str]:
    """Split a comma-separated key list exactly: no trimming, empty text gives no keys."""
    if text is None or text == "":
        return []
    return text.split(",")


def filter_by_keys(df: DataFrame, col: str, keys: list | DataFrame | None, key_col: str | None = None) -> DataFrame:
    """Rows whose ``col`` is one of ``keys``.

    A Python list becomes an ``IN`` predicate pushed into the scan; a DataFrame
    of keys becomes a semi-join. No keys means no filter.
    """
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        k = keys.select(F.col(key_col or keys.columns[0]).alias("_fk_key")).distinct()
        return df.join(k, F.col(col) == F.col("_fk_key"), "left_semi")
    if len(keys) == 0:
        return df
    return df.where(F.col(col).isin(list(keys)))


def count_rows(df: DataFrame, alias: str = "n") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


def count_by_day(df: DataFrame, col: str, days: DataFrame | None = None, day_col: str = "day",
                 alias: str = "n_rows") -> DataFrame:
    """Rows per value of ``col``; with ``days``, one row per listed day and 0 for empty days.

    The counts are aggregated first (one partial plus one final hash
    aggregate), so the join with the day list sees one row per day.
    """
    counts = df.groupBy(F.col(col).alias("_cd_day")).agg(F.count(F.lit(1)).alias(alias))
    if days is None:
        return counts.withColumnRenamed("_cd_day", col)
    joined = days.select(F.col(day_col).alias(day_col)).join(
        counts, F.col(day_col) == F.col("_cd_day"), "left"
    )
    return joined.select(F.col(day_col), F.coalesce(F.col(alias), F.lit(0)).cast("long").alias(alias))


def duplicate_rows(df: DataFrame, alias: str = "n_copies") -> DataFrame:
    """Every distinct row that occurs more than once, with its number of copies.

    Grouping keys compare NULLs as equal, so rows with NULLs group too.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(alias)).where(F.col(alias) > 1)


def _kind(data_type: DataType) -> str:
    """Types of one kind can be stacked without reading text as numbers."""
    if isinstance(data_type, NumericType):
        return "number"
    if isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        return "time"
    return data_type.simpleString()


def union_all(dfs: list[DataFrame], view: str | None = None) -> DataFrame:
    """Stack DataFrames by column position, keeping repeats, under the first input's names.

    Inputs with a different number of columns or incompatible types fail:
    numbers match numbers, dates and timestamps each other, all else its own type.
    With ``view``, the result is also registered as a temporary view for SQL steps.
    """
    if not dfs:
        raise ValueError("union of no inputs")
    width = len(dfs[0].columns)
    for i, df in enumerate(dfs[1:], start=2):
        if len(df.columns) != width:
            raise ValueError(f"input {i} has {len(df.columns)} columns, the first has {width}")
        for ours, theirs in zip(dfs[0].schema, df.schema):
            kinds = {_kind(ours.dataType), _kind(theirs.dataType)} - {"void"}
            if len(kinds) > 1:
                raise ValueError(f"input {i}: column {theirs.name} is {theirs.dataType.simpleString()}, the first input has {ours.dataType.simpleString()}")
    out = reduce(DataFrame.union, dfs)
    if view:
        out.createOrReplaceTempView(view)
    return out


def union_distinct(dfs: list[DataFrame]) -> DataFrame:
    """``union_all`` then one distinct (a single shuffle on all columns)."""
    return union_all(dfs).distinct()


def row_changes(before: DataFrame, after: DataFrame, by: list[str]) -> DataFrame:
    """Per group ``by``: ``rows_added`` and ``rows_removed`` between two versions of the same rows.

    Rows compare on all columns, NULLs equal, counting repeats (a revised row
    is one removed and one added). After rows count +1 and before rows -1; one
    aggregate per row version nets them out (with map-side partial sums), and
    a second totals the non-zero nets per group. Groups without changes are
    left out.
    """
    cols = after.columns
    signed = after.withColumn("_sign", F.lit(1)).unionByName(before.select(*cols).withColumn("_sign", F.lit(-1)))
    net = signed.groupBy(*cols).agg(F.sum("_sign").alias("_net")).where(F.col("_net") != 0)
    return net.groupBy(*by).agg(
        F.coalesce(F.sum(F.when(F.col("_net") > 0, F.col("_net"))), F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce(F.sum(F.when(F.col("_net") < 0, -F.col("_net"))), F.lit(0)).cast("long").alias("rows_removed"),
    )


def is_one_of(col: str, values: list) -> Column:
    """A literal filter that scans can prune partitions and files with; ``None`` stands for NULL."""
    known = [v for v in values if v is not None]
    found = F.col(col).isin(known) if known else F.lit(False)
    return found if len(known) == len(values) else found | F.col(col).isNull()


def differing_partitions(stored: DataFrame, wanted: DataFrame, by: str) -> DataFrame:
    """``by``, ``n_wanted`` and ``n_stored`` for every value of ``by`` in either table, and ``differs``.

    Rows are compared by a count and by sums of their hashes, which no order changes: each task sends
    one row for every value, however many rows there are. Repeats count, and NULLs are equal.
    """
    cols = stored.columns
    both = wanted.select(*cols, F.lit(1).alias("_sign")).union(stored.select(*cols, F.lit(-1).alias("_sign")))
    # A hash skips NULLs, so the flags tell apart in which column one stands.
    row = F.xxhash64(*[part for c in cols for part in (F.col(c), F.col(c).isNull())])
    # Sums of 21 bits each cannot overflow below 2**42 rows.
    parts = [F.sum(F.shiftrightunsigned(row, k).bitwiseAND(F.lit((1 << 21) - 1)) * F.col("_sign")) for k in (0, 21, 42)]
    counts = [F.count_if(F.col("_sign") == sign).alias(name) for sign, name in ((1, "n_wanted"), (-1, "n_stored"))]
    differs = reduce(lambda a, b: a | b, [part != 0 for part in parts]) | (F.sum("_sign") != 0)
    return both.groupBy(by).agg(*counts, differs.alias("differs"))


def differing_values(stored: DataFrame, wanted: DataFrame, by: str) -> list:
    """The values of ``by`` for which :func:`differing_partitions` finds a difference."""
    return [r[0] for r in differing_partitions(stored, wanted, by).where("differs").select(by).collect()]  # one a partition


def partition_differences(stored: DataFrame, wanted: DataFrame, by: str, among: list | None = None) -> DataFrame:
    """Values of ``by`` whose rows differ between two tables, as ``by, n_wanted, n_removed, n_added``.

    Rows compare on all columns of ``stored``, NULLs equal, counting repeats. ``n_wanted`` is the
    number of rows that ``wanted`` has for the value. Fingerprints tell first which values differ, and
    only their rows are read again, shuffled and compared. Callers that know these values from
    :func:`differing_values` pass them as ``among``.
    """
    in_question = is_one_of(by, differing_values(stored, wanted, by) if among is None else among)
    cols = stored.columns
    sides = [(wanted, 1, 0), (stored, 0, 1)]
    both = reduce(DataFrame.union, [df.where(in_question).select(*cols, F.lit(w).alias("_wanted"), F.lit(s).alias("_stored")) for df, w, s in sides])
    rows = both.groupBy(*cols).agg(F.sum("_wanted").alias("_wanted"), F.sum("_stored").alias("_stored"))
    surplus = F.col("_wanted") - F.col("_stored")
    return rows.groupBy(by).agg(
        F.sum("_wanted").alias("n_wanted"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("n_removed"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("n_added"),
    ).where("n_removed + n_added > 0")


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows present in both inputs, each once (set intersection, NULLs equal).

    Both inputs are de-duplicated first: Spark plans ``intersect`` as a
    semi-join against the raw right side, so a value repeated across a third
    of that side would otherwise reach one task whole; the distinct's
    map-side partial aggregation collapses it before the shuffle.
    """
    return a.distinct().intersect(b.distinct())
