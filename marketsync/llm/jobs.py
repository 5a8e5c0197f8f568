"""Corpus jobs of the form ``job(spark, root) -> DataFrame`` over ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsync.llm import language, line_quality, main_text, mixing, nearest_vectors, passages, piece_tokenizer, ranked_search, similar_texts, token_alignment, toxicity, url_decisions
from marketsync.llm.stored import StoredTables
from marketsync.sources.tables import read_table


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row for training and testing: a checksum of its id, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(folds))


def repeating_weights(sources: list, weights: tuple = (3, 1, 2)) -> list:
    """The weights in turn, one for each source."""
    return [weights[k % len(weights)] for k in range(len(sources))]


def piece_model_path() -> str:
    """The byte-pair SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def judge_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document; see :func:`line_quality.line_quality`."""
    return line_quality.line_quality(read_table(spark, root, "documents"))


def search_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a model that never saw a fifth of them (``held_out``)."""
    docs = read_table(spark, root, "documents")
    model = language.train_language_model(docs.where(fold("doc_id", 5) != 0), "doc_id", "text", "lang")
    return language.with_language(docs, model, keep=[(fold("doc_id", 5) == 0).alias("held_out")])


def digest_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every document."""
    return piece_tokenizer.token_digests(read_table(spark, root, "documents"), piece_model_path())


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity labels of two thirds of the labelled documents."""
    return read_table(spark, root, "labels").where(fold("doc_id", 3) != 1).select("doc_id", "toxic")


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the ``held_out`` third."""
    held_out = (fold("doc_id", 3) == 1).alias("held_out")
    docs = read_table(spark, root, "documents")
    model = toxicity.train_toxicity_model(docs, training_labels(spark, root))
    return toxicity.with_toxicity(docs, model, keep=[F.col("doc_id"), held_out])


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes from each document, its source's target, and the words by shard (``draws``)."""
    rows = StoredTables(spark).write(mixing.sized(read_table(spark, root, "documents"), "doc_id", "text", "source"), "sizes")
    sizes = mixing.source_sizes(rows)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixing.source_targets(sizes, dict(zip(names, repeating_weights(names))))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda n, draw: n + draw["words"])
    return mixing.drawn(rows, mixing.plan_mix(sizes, targets)).select("doc_id", "size", "source_size", "target", taken.alias("taken"), "draws")


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.with_main_text(read_table(spark, root, "pages"))


def find_similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates of every document, and its number of links."""
    return similar_texts.similar_texts(read_table(spark, root, "documents"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of at least 50 words that an earlier document holds as well."""
    return passages.repeated_passages(read_table(spark, root, "documents"))


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_search.ranked_search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer align on every document."""
    byte_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_alignment.aligned_tokens(read_table(spark, root, "documents"), byte_file, piece_model_path())


#: Which sites are kept: host (with its subdomains), beginning of the path, verdict.
SITE_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judge_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether the site rules allow every page, also by the page's redirects and canonical links."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_decisions.judged_urls(read_table(spark, root, "pages"), rules)
