"""Document lengths in flat token files without an index.

A training set is often stored as one long run of token ids in which an end id closes each
document. Files are cut into blocks that tasks search for the end id, all positions at once. A
document can span blocks, so a prefix scan over the blocks' summaries gives each block the number
of documents before it and the place where its first document began.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18


def document_lengths(spark: SparkSession, folder: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``file``, ``document`` (from 0), ``first_token`` and ``n_tokens`` for every document.

    Ids are unsigned little-endian integers of ``width`` bytes (2, 4 or 8). The end id is not
    counted, so an empty document has no tokens. Tokens after a file's last end id are a document
    of their own; an empty file has none. A file whose length is no multiple of ``width`` raises.
    Spark hands a file to one task before it is cut, so files should fit an executor's memory.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(block_bytes).cast("long"))
    blocks = files.select("path", "length", "content", F.explode(starts).alias("start"))
    blocks = blocks.select("path", "length", "start", F.substring("content", F.col("start").cast("int") + 1, F.lit(block_bytes)).alias("block"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for length, start, block in zip(*(batch.column(k) for k in (1, 2, 3))):
                if length.as_py() % width:
                    raise ValueError(f"{batch.column(0)[0]}: {length} bytes do not hold ids of {width} bytes")
                ids = np.frombuffer(block.as_buffer(), f"<u{width}")
                found = np.flatnonzero(ids == end_id) + start.as_py() // width
                if start.as_py() + len(block.as_buffer()) == length.as_py() and ids[-1] != end_id:
                    found = np.append(found, length.as_py() // width)
                ends.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(ends, pa.list_(pa.int64()))], names=["file", "start", "ends"])

    found = blocks.mapInArrow(search, "file string, start long, ends array<long>")
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    scanned = found.select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before) + 1, F.lit(0)).alias("open"),
    )
    rows = scanned.select("file", "documents", "open", "ends", F.posexplode("ends").alias("k", "end"))
    first = F.when(F.col("k") == 0, F.col("open")).otherwise(F.get("ends", F.col("k") - 1) + 1)
    return rows.select("file", (F.col("documents") + F.col("k")).alias("document"), first.alias("first_token"), (F.col("end") - first).alias("n_tokens"))
