"""Word counts over text lines.

Lines are split on single space characters after trailing spaces are
removed, so a line of only spaces has no word, an empty line has one empty
word, and leading or doubled spaces give empty words. Tabs and other white
space are ordinary characters. Words compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_words(line: Column) -> Column:
    """The words of ``line``: an array, empty for a line made only of spaces."""
    stripped = F.rtrim(line)
    return F.when((F.length(stripped) == 0) & (F.length(line) > 0), F.array().cast("array<string>")).otherwise(
        F.split(stripped, " ", -1)
    )


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """``word, count`` for every distinct word of column ``col``.

    ``explode`` feeds a hash aggregate with map-side partial counts, so a very
    frequent word shrinks to one row per task before the shuffle.
    """
    words = df.select(F.explode(split_words(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
