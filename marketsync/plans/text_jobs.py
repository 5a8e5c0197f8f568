"""Jobs over raw text: folder scans, typed people records, word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from marketsync.operators.words import word_count as count_words
from marketsync.plans.targets import create_table
from marketsync.plans.workspace import work_database
from marketsync.sinks.warehouse import overwrite_partition
from marketsync.sources.tables import read_table
from marketsync.sources.text import parse_delimited, scan_text

PEOPLE_SCHEMA = StructType(
    [StructField("id", IntegerType()), StructField("name", StringType()), StructField("age", IntegerType())]
)


def scan_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``: ``path`` relative to it, and ``value``."""
    return scan_text(spark, folder)


def parse_people(lines: DataFrame, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed ``path, line_no, id, name, age`` rows and the ``path, line_no`` of rejected lines."""
    rows, rejects = parse_delimited(lines, PEOPLE_SCHEMA, "value", keep=("path", "line_no"), strict=strict)
    return rows, rejects.select("path", "line_no")


def load_people_lines(spark: SparkSession, root: str, strict: bool = False, database: str | None = None) -> DataFrame:
    """Parse the ``people_`` files of ``text_lines``; rejected lines go to their own table.

    In strict mode the job fails at the first invalid line instead.
    """
    lines = read_table(spark, root, "text_lines").where(F.col("path").contains("people_"))
    rows, rejects = parse_people(lines, strict)
    if not strict:
        db = database or work_database(spark, "people")
        rejects.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.people_rejects")
    return rows


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every word over all lines of ``text_lines``."""
    return count_words(read_table(spark, root, "text_lines"), "value")


def count_new_files(spark: SparkSession, folder: str, table: str, progress: str) -> None:
    """Add the words of files that no earlier run has read to the counts stored in ``table``.

    ``progress`` is a folder of this job alone, where Spark notes which files a run takes on before it
    reads them. The run ends when no file is left. Its counts are a partition of ``table``, so a run that
    stopped midway is repeated by overwriting them: no file counts twice and none is left out. Files
    must not change once they are in the folder; a file can arrive at any age.
    """
    create_table(spark, table, "word STRING, n BIGINT, batch BIGINT", ("batch",))
    lines = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true").option("maxFileAge", "36500d").text(folder)

    def store(batch: DataFrame, number: int) -> None:
        overwrite_partition(count_words(batch).withColumnRenamed("count", "n"), table, {"batch": number})

    lines.writeStream.foreachBatch(store).option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()
    spark.catalog.refreshTable(table)  # the counts were written in the stream's own session


def stored_word_counts(spark: SparkSession, table: str, first_batch: int = 0) -> DataFrame:
    """``word, n_first, n_second, count``: occurrences in batches up to ``first_batch``, in later ones, and in all."""
    counts = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("long")
    earlier = F.col("batch") <= first_batch
    return spark.table(table).groupBy("word").agg(counts(earlier).alias("n_first"), counts(~earlier).alias("n_second"), counts(F.lit(True)).alias("count"))


# --- expected results as DuckDB SQL ---

VALID_PEOPLE_LINES_SQL = """
WITH f AS (SELECT path, line_no, string_split(rtrim(value, ' '), ' ') AS f
           FROM text_lines WHERE contains(path, 'people_'))
SELECT path, line_no, CAST(f[1] AS INTEGER) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age
FROM f
WHERE len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
"""

WORD_COUNTS_SQL = """
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN rtrim(value, ' ') = '' AND value <> '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM text_lines)
GROUP BY word
"""
