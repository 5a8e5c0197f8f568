"""Code translation for whole tables.

Two forms: fixed dictionaries applied by column name (a map literal inside
the projection, no join), and a lookup table joined in (for dictionaries that
live in the database, such as ``code_map``).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsync.functions.codes import DEFAULT_RECODE_RULES, recode


class LookupConflictError(ValueError):
    """A lookup table maps one source value to more than one target value."""


def recode_columns(df: DataFrame, rules: Mapping[str, Mapping[str, str]] | None = None) -> DataFrame:
    """Translate every column whose name (in any case) has a dictionary in ``rules``.

    Column names and order are kept; columns without a rule are untouched.
    """
    rules = {k.lower(): v for k, v in (rules or DEFAULT_RECODE_RULES).items()}
    changes = {c: recode(F.col(c), rules[c.lower()]) for c in df.columns if c.lower() in rules}
    return df.withColumns(changes) if changes else df


def dictionary(code_map: DataFrame, name: str, src: str = "src_code", dst: str = "dst_code",
               dict_col: str = "dict_name") -> DataFrame:
    """The ``(src_code, dst_code)`` pairs of one dictionary, exact repeats removed."""
    return code_map.where(F.col(dict_col) == F.lit(name)).select(src, dst).distinct()


def validated_lookup(lookup: DataFrame, src: str = "src_code", dst: str = "dst_code") -> DataFrame:
    """The lookup without repeats; raises if a source value has two targets, NULL being one too.

    One distributed aggregate; the driver receives one number.
    """
    pairs = lookup.select(src, dst).distinct()
    bad = pairs.groupBy(src).count().where("count > 1").count()
    if bad:
        raise LookupConflictError(f"{bad} lookup keys map to more than one value")
    return pairs


def recode_by_lookup(df: DataFrame, col: str, lookup: DataFrame, src: str = "src_code",
                     dst: str = "dst_code") -> DataFrame:
    """Translate ``col`` through ``lookup``; a value without an entry, or NULL, passes through.

    Exact repeats of a lookup row count once, and the remaining keys are
    validated unique, so the join never multiplies rows.
    """
    side = validated_lookup(lookup, src, dst).select(F.col(src).alias("_rc_src"), F.col(dst).alias("_rc_dst"))
    joined = df.join(side, F.col(col) == F.col("_rc_src"), "left")
    return joined.select(
        *[(F.coalesce(F.col("_rc_dst"), F.col(c)).alias(c) if c == col else F.col(c)) for c in df.columns]
    )


def unmapped_codes(df: DataFrame, lookups: Mapping[str, DataFrame], src: str = "src_code") -> DataFrame:
    """``column_name, value, n_rows`` for every value of a column that is not a key of its lookup.

    ``lookups`` names the columns to check; NULL is never a key. One scan serves all columns.
    Counting first (partial aggregation) shrinks the rows to one per value and task before the
    shuffle; the anti-join then touches distinct values only.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in lookups])
    counts = df.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
    keys = reduce(DataFrame.unionByName, [
        lookup.select(F.lit(c).alias("_uc_col"), F.col(src).alias("_uc_src")) for c, lookup in lookups.items()
    ])
    return counts.join(keys, (F.col("column_name") == F.col("_uc_col")) & (F.col("value") == F.col("_uc_src")), "left_anti")
