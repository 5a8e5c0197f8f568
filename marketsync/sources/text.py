"""Text sources: a folder of files read as lines, and space-delimited records."""

from __future__ import annotations

import re
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

INT_PATTERN = r"^[+-]?[0-9]+\z"


def scan_text(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of every file under ``folder``: ``path`` (relative to it) and ``value``.

    Lines are split on ``\\n`` only, so carriage returns, tabs, leading and
    trailing spaces stay in the value. Files are read in parallel splits.
    """
    base = quote(urlparse(folder).path.rstrip("/") + "/")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    # File paths come URI-encoded; decode after the folder prefix, keeping a literal '+'.
    file_path = F.col("_metadata.file_path")
    rel = F.substring(file_path, F.instr(file_path, F.lit(base)) + F.lit(len(base)), 1 << 30)
    rel = F.url_decode(F.regexp_replace(rel, "\\+", "%2B"))
    return lines.select(rel.alias("path"), F.col("value"))


def split_fields(line, sep: str = " ") -> "F.Column":
    """Fields of a line split on ``sep``, trailing empty fields removed."""
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(line, rf"({quoted})+\z", ""), quoted, -1)


def _is_integral(data_type) -> bool:
    return data_type.typeName() in ("integer", "long", "short", "byte")


def parse_delimited(
    df: DataFrame,
    schema: StructType,
    value: str = "value",
    keep: tuple[str, ...] = (),
    strict: bool = False,
    sep: str = " ",
) -> tuple[DataFrame, DataFrame]:
    """Type ``sep``-separated lines by position; return ``(rows, rejects)``.

    Field ``i`` of the line fills field ``i`` of ``schema``; extra fields are
    ignored. A line is valid when it has at least as many fields as the
    schema and every integer field is a decimal integer (optional sign) that
    fits its type. ``keep`` columns (such as path and line number) are carried
    to both outputs. In ``strict`` mode the job fails at the first invalid line.
    """
    fields = split_fields(F.col(value), sep)
    n = len(schema.fields)
    valid = F.lit(True)
    for i, field in enumerate(schema.fields):
        if _is_integral(field.dataType):
            raw = fields.getItem(i)
            valid = valid & raw.rlike(INT_PATTERN) & raw.try_cast(field.dataType).isNotNull()
    # Checking the size first keeps getItem away from short lines.
    valid = F.when(F.size(fields) >= n, F.coalesce(valid, F.lit(False))).otherwise(F.lit(False))
    flagged = df.withColumn("_valid", valid)
    if strict:
        where = F.concat_ws(" ", *[F.col(k).cast("string") for k in keep]) if keep else F.lit("")
        flagged = flagged.withColumn(
            "_valid",
            F.when(F.col("_valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid line "), where, F.lit(": "), F.col(value)))
            ),
        )
    typed = [
        (fields.getItem(i).try_cast(f.dataType) if _is_integral(f.dataType) else fields.getItem(i).cast(f.dataType)).alias(f.name)
        for i, f in enumerate(schema.fields)
    ]
    rows = flagged.where("_valid").select(*keep, *typed)
    rejects = flagged.where(~F.col("_valid")).select(*keep, value)
    return rows, rejects


def load_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = " ",
                   strict: bool = True) -> DataFrame:
    """Typed rows of the delimited text files under ``path`` (no quoting; extra fields ignored).

    Strict by default: a short or non-numeric line fails the job. With
    ``strict=False`` such lines are dropped; use ``parse_delimited`` to keep them.
    """
    lines = scan_text(spark, path)
    rows, _ = parse_delimited(lines, schema, "value", keep=(), strict=strict, sep=sep)
    return rows
