"""The corpus pipeline from documents to tokens, on texts made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_pipeline_from_documents_to_tokens(spark, scratch):
    rng = random.Random(13)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    passage = words(70)
    clean = [words(90) for _ in range(60)]
    toxic = [f"{words(20)} zoundwit {words(20)} zoundwit" for _ in range(30)]  # the insult is invented
    texts = [*clean, *toxic, clean[0], clean[1] + " more", f"{words(60)} {passage}", f"{passage} {words(60)}", None]
    docs = spark.createDataFrame([(i, t, f"s{i % 2}") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.withColumns({name: F.lit("x") for name in ("score", "predicted", "shard", "_common", "id")})
    docs.write.parquet(f"{scratch}/corpus/documents.parquet")
    labels = [(i, int(60 <= i < 90)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/corpus/labels.parquet")

    got = corpus_pipeline.run(spark, f"{scratch}/corpus").collect()
    kept = {r["doc_id"]: r["n_tokens"] for r in got}
    assert set(range(60)) <= set(kept) and not set(kept) & set(range(60, 92))
    assert {92, 93} <= set(kept) and kept[93] < 0.7 * kept[92]  # the later document lost the passage
    assert len(got) > len(kept)
