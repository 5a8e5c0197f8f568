"""Quality rules on repeated text: within a document, and lines that a host repeats across documents.

Menus, notices and licence lines recur on many pages of one host. Each document's normalised lines
are hashed, the distinct texts that hold a line are counted per host, and lines above the limit
are removed. A document of which little is left is rejected. Everything runs in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsync.llm.stored import StoredTables

WHITE = r"[\x20\x09-\x0D]"
WORD_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, f"{WHITE}+"), "")


def repeated_window_words(words: Column, window: int = WORD_WINDOW) -> Column:
    """How many words lie in a window of ``window`` words that the text holds twice or more."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(
            ordered,
            lambda s: F.aggregate(
                F.sort_array(
                    F.transform(
                        F.filter(s, lambda e, k: F.get(s, k - 1)["h"].eqNullSafe(e["h"]) | F.get(s, k + 1)["h"].eqNullSafe(e["h"])),
                        lambda e: e["i"],
                    )
                ),
                F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
                lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(window), i - a["last"])).alias("n")),
                lambda a: a["n"],
            ),
        )

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(w) - window + 1), lambda i: F.xxhash64(F.slice(w, i, window)))

    return F.when(F.size(words) <= window, F.lit(0)).otherwise(
        _let(windows(words), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def line_hash(line: Column) -> Column:
    """Hash of a line in lower case without surrounding white space."""
    return F.xxhash64(F.lower(F.trim(line)))


def text_measures(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One pass over the texts: word and repetition counts, and each line's hash and length."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col), F.col(host_col).alias("_host"), text.alias("_text"))
    rows = rows.select("*", words_of(F.col("_text")).alias("_words"), F.filter(F.split("_text", "\n"), lambda line: line.rlike(f"[^{WHITE[1:-1]}]")).alias("_lines"))
    return rows.select(
        id_col,
        "_host",
        F.xxhash64("_text").alias("_text_hash"),
        F.size("_words").cast("long").alias("n_words"),
        (F.char_length("_text") - F.regexp_count("_text", F.lit(WHITE))).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        repeated_window_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.transform("_lines", lambda line: F.struct(line_hash(line).alias("hash"), F.char_length(line).alias("chars"))).alias("_line_sizes"),
    )


def common_lines(measures: DataFrame, most_texts: int) -> DataFrame:
    """``_host`` and ``hash`` of every line that more than ``most_texts`` distinct texts of a host hold.

    Exact copies of a text count once.
    """
    texts = measures.groupBy("_host", "_text_hash").agg(F.first("_line_sizes.hash").alias("hashes"))
    lines = texts.select("_host", F.explode(F.array_distinct("hashes")).alias("hash")).groupBy("_host", "hash").count()
    return lines.where(F.col("count") > most_texts).select("_host", "hash")


def _common_of_texts(texts: DataFrame, common: DataFrame) -> DataFrame:
    """``_common``, the common lines in each text that has any, from ``_host``, ``_text_hash`` and ``hashes``."""
    lines = texts.select("_host", "_text_hash", F.explode(F.array_distinct("hashes")).alias("hash")).alias("t")
    same = F.col("t._host").eqNullSafe(F.col("c._host")) & (F.col("t.hash") == F.col("c.hash"))
    return lines.join(common.alias("c"), same, "left_semi").groupBy("_host", "_text_hash").agg(F.collect_set("hash").alias("_common"))


def line_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    most_texts: int = 20,
    least_left: float = 0.25,
) -> DataFrame:
    """Judge every document by its own repetition and by what its host's common lines leave of it.

    ``base_failed``: under 20 words, or over 30% of the words in repeated windows. ``kept``: false
    if that failed, or if removing common lines leaves less than ``least_left`` of the characters.
    ``n_common_lines`` counts the lines that removal takes. A null text counts as empty; a null host
    is a host of its own. Repeated rows each give a row; other columns are ignored.
    """
    tables = StoredTables(docs.sparkSession)
    measures = tables.write(text_measures(docs, id_col, text_col, host_col), "measures")
    common = tables.write(common_lines(measures, most_texts), "common")
    held = _common_of_texts(measures.select("_host", "_text_hash", F.col("_line_sizes.hash").alias("hashes")), common)
    same = F.col("m._host").eqNullSafe(F.col("h._host")) & (F.col("m._text_hash") == F.col("h._text_hash"))
    judged = measures.alias("m").join(held.alias("h"), same, "left")
    hits = F.filter("_line_sizes", lambda line: F.array_contains(F.coalesce("_common", F.array().cast("array<bigint>")), line["hash"]))
    chars = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.select(id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), "_line_sizes", hits.alias("_hits"))
    left = chars(F.col("_line_sizes")) - chars(F.col("_hits"))
    return judged.select(
        *judged.columns[:-2],
        (~F.col("base_failed") & (left >= least_left * chars(F.col("_line_sizes")))).alias("kept"),
        F.size("_hits").cast("long").alias("n_common_lines"),
    )


def without_common_lines(docs: DataFrame, common: DataFrame, text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``docs`` with the lines that :func:`common_lines` finds on their host taken out of the text."""
    lines = F.split(text_col, "\n")
    keys = [F.col(host_col).alias("_host"), F.xxhash64(text_col).alias("_text_hash")]
    held = _common_of_texts(docs.select(*keys, F.transform(lines, line_hash).alias("hashes")), common)
    kept = F.filter(F.split(docs[text_col], "\n"), lambda line: ~F.array_contains(held["_common"], line_hash(line)))
    text = F.when(held["_common"].isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    joined = docs.join(held, docs[host_col].eqNullSafe(held["_host"]) & (F.xxhash64(docs[text_col]) == held["_text_hash"]), "left")
    return joined.select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns])
