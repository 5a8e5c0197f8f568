"""Prepare a training corpus from documents, stage by stage.

Each stage takes what the one before kept, stored as Parquet: toxic documents go, one document of
each group of near-duplicates stays, passages that an earlier document holds are cut, sources are
mixed to target weights, and the texts are encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketsync.llm import mixing, passages, piece_tokenizer, similar_texts, toxicity
from marketsync.llm.jobs import piece_model_path, repeating_weights, training_labels
from marketsync.plans.workspace import shared_dir
from marketsync.sources.tables import read_table


def with_plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with numbered columns, which no column that a stage adds clashes with, and their names."""
    names = {name: f"column_{k}" for k, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a lexicon learned from two thirds of the labels does not predict as toxic."""
    model = toxicity.train_toxicity_model(docs, training_labels(spark, sf_dir))
    rows, names = with_plain_names(docs)
    return toxicity.with_toxicity(rows, model, names["text"]).where("predicted = 0").select(*rows.columns).toDF(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each class of near-duplicates."""
    kept = similar_texts.similar_texts(docs).where("doc_id = class_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document holds."""
    return passages.without_passages(docs, passages.repeated_passages(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once, and documents of each source again until it meets its target.

    The mix has one and a half times the words of its input; weights share the added half.
    """
    rows, names = with_plain_names(docs)
    mix = mixing.mixed(rows, repeating_weights, names["doc_id"], names["text"], names["source"], least_repeats=1.0)
    return mix.select(*rows.columns).toDF(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, their number, and the text that they decode to."""
    return piece_tokenizer.tokenized(docs, piece_model_path()).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("piece_tokens", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is stored and read again."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
