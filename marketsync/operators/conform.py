"""Make a DataFrame fit a target schema.

The target schema wins: its column order, names and types. Source columns
are matched by name in any case. Missing columns become typed NULLs, extra
ones are dropped, and values that do not fit the target type become NULL
(``try_cast``) instead of failing the job.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marketsync.functions.dates import date_text, wall_clock_text


def _by_lower_name(df: DataFrame) -> dict[str, str]:
    out: dict[str, str] = {}
    for name in df.columns:
        out.setdefault(name.lower(), name)
    return out


def resolve_column(df: DataFrame, name: str) -> str:
    """The actual name of column ``name`` in ``df``, matched in any case."""
    found = _by_lower_name(df).get(name.lower())
    if found is None:
        raise KeyError(f"column {name!r} not in {df.columns}")
    return found


def fit(col: Column, source_type: DataType, target_type: DataType) -> Column:
    """``col`` as ``target_type``: unchanged when the types agree, else ``try_cast``."""
    return col if source_type == target_type else col.try_cast(target_type)


class ConformError(TypeError):
    """A source column's type cannot be converted to its target column's type at all."""


def conform(df: DataFrame, target: StructType, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One projection giving ``df`` the target's columns, in its order and types.

    ``exclude`` names target columns to leave out (such as a static partition column).
    A value that does not fit its target type becomes NULL; a column whose type
    cannot be converted at all (a date into a number, say) raises ``ConformError``.
    """
    source = _by_lower_name(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    skip = {e.lower() for e in exclude}
    cols = []
    for field in target.fields:
        if field.name.lower() in skip:
            continue
        src = source.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            cols.append(fit(F.col(src), types[src], field.dataType).alias(field.name))
    try:
        return df.select(*cols)
    except AnalysisException:
        bad = []
        for field in target.fields:
            src = source.get(field.name.lower())
            if src is None or field.name.lower() in skip:
                continue
            try:
                df.select(fit(F.col(src), types[src], field.dataType))
            except AnalysisException:
                bad.append(f"{src} {types[src].simpleString()} -> {field.name} {field.dataType.simpleString()}")
        raise ConformError("cannot convert " + "; ".join(bad)) from None


def as_text(col: Column, data_type: DataType) -> Column:
    """A value as text for stores that keep every column as a string.

    Decimals keep their scale (``12.30``), timestamps carry microseconds
    (``yyyy-MM-dd HH:mm:ss.SSSSSS``), dates are ``yyyy-MM-dd``, and NULL is ``""``.
    """
    if isinstance(data_type, TimestampNTZType):
        text = wall_clock_text(col)
    elif isinstance(data_type, TimestampType):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif isinstance(data_type, DateType):
        text = date_text(col)
    elif isinstance(data_type, DecimalType):
        text = col.cast("string")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def conform_as_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every column of ``columns`` as text, matched in any case; a missing column becomes ``""``."""
    source = _by_lower_name(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in columns:
        src = source.get(name.lower())
        if src is None:
            out.append(F.lit("").alias(name))
        else:
            out.append(as_text(F.col(src), types[src]).alias(name))
    return df.select(*out)


def schema_drift(source: StructType, target: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Columns whose status is not ``same``: ``(name, status, source_type, target_type)``.

    ``missing``: target only (written as NULL); ``extra``: source only (dropped);
    ``retyped``: on both sides with different types. Names compare in any case
    and are reported in lower case, in target order then source order.
    """
    src = {f.name.lower(): f.dataType for f in source.fields}
    tgt = {f.name.lower(): f.dataType for f in target.fields}
    rows: list[tuple[str, str, str | None, str | None]] = []
    for name, t in tgt.items():
        s = src.get(name)
        if s is None:
            rows.append((name, "missing", None, t.simpleString()))
        elif s != t:
            rows.append((name, "retyped", s.simpleString(), t.simpleString()))
    for name, s in src.items():
        if name not in tgt:
            rows.append((name, "extra", s.simpleString(), None))
    return rows
