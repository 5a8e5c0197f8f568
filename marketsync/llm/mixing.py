"""Mixing sources to target weights by exact block quotas.

A source's documents, in an order permuted by a hash, form one stream of words that is cut into
blocks. Each source gives a quota of blocks that meets its target; a quota over the source's size
starts its stream again. A splitting tree deals the quotas to the output shards: each half of the
shards draws its blocks from the sources by a multivariate hypergeometric distribution, so every
shard is a fair sample and the counts add up exactly. A shard takes its own disjoint range of
blocks of every source and is shuffled by itself.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsync.llm.stored import StoredTables

WORDS = r"[^\x20\x09-\x0D]+"
#: Hash ranges by which a source's documents are placed in its stream; a large source spans all.
RANGES = 4096
#: Words in one part of an output shard, some 100 MB of text.
PART_WORDS = 16_000_000


def source_targets(sizes: dict, weights: dict, total: float = 1.5, most_repeats: float = 2.0, least_repeats: float = 0.0) -> dict:
    """Target words of each source: ``total`` times all words, shared by weight.

    A target stops at ``most_repeats`` times the source's size and the excess is shared again by
    weight until none is above. ``least_repeats`` times each size is set aside first.
    """
    floor = {s: least_repeats * n for s, n in sizes.items()}
    left = total * sum(sizes.values()) - sum(floor.values())
    targets, open_sources = dict(floor), {s for s, n in sizes.items() if n > 0 and weights[s] > 0}
    while open_sources and left > 1e-9:
        share = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if floor[s] + share * weights[s] >= most_repeats * sizes[s]}
        for s in full or open_sources:
            targets[s] = most_repeats * sizes[s] if s in full else floor[s] + share * weights[s]
            left -= targets[s] - floor[s]
        if not full:
            break
        open_sources -= full
    return targets


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Deal each source's blocks to the shards; a row per shard, a column per source.

    Shards get equal numbers of blocks, or one more. Every node of the tree has its own seed, so a
    part of the tree can be drawn again by itself.
    """
    out = np.zeros((shards, len(quotas)), np.int64)

    def split(first: int, last: int, counts: np.ndarray) -> None:
        if last - first == 1:
            out[first] = counts
            return
        middle = (first + last) // 2
        blocks = int(counts.sum()) * (middle - first) // (last - first)
        left = np.zeros_like(counts)
        rng, rest, draw = np.random.default_rng([seed, first, last]), int(counts.sum()), blocks
        for k, n in enumerate(counts.tolist()):  # one source after another: the same distribution
            rest -= n
            left[k] = rng.hypergeometric(n, rest, draw) if draw and n else 0
            draw -= int(left[k])
        split(first, middle, left)
        split(middle, last, counts - left)

    split(0, shards, np.asarray(quotas, np.int64))
    return out


@dataclass(frozen=True)
class MixingPlan:
    """Per source (null allowed): size, target, and the block at which each shard's range ends."""

    block_words: int
    sources: list
    sizes: list[int]
    targets: list[float]
    shard_ends: list[list[int]]


def plan_mix(sizes: dict, targets: dict, block_words: int = 64, shards: int = 16, seed: int = 0) -> MixingPlan:
    """Quotas of blocks for the targets, dealt to ``shards`` output shards."""
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    quotas = np.array([round(targets[s] / block_words) for s in sources], np.int64)
    ends = split_quotas(quotas, shards, seed).cumsum(axis=0)
    return MixingPlan(block_words, sources, [sizes[s] for s in sources], [float(targets[s]) for s in sources], ends.T.tolist())


def sized(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``id_col``, ``source`` and ``size``: the number of words of the whole text, 0 for null."""
    words = F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long")
    return docs.select(id_col, F.col(source_col).alias("source"), words.alias("size"))


def source_sizes(rows: DataFrame) -> dict:
    """Words by source; one row per source reaches the driver, as do the weights."""
    return {r["source"]: r["size"] for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}


def _overlap(start: Column, end: Column, stop: Column) -> Column:
    return F.greatest(F.lit(0), F.least(end, stop) - start)


def drawn(rows: DataFrame, plan: MixingPlan, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """What the mix takes from each document of :func:`sized`.

    Adds ``source_size``, ``target`` and ``draws``: for each pass over the source that reaches the
    document, the output ``shard`` and the number of ``words`` taken, from the document's start.
    Only the last document that a source gives can be cut. Repeated rows are documents of their own.
    """
    spark = rows.sparkSession
    table = [(s, n, t, e) for s, n, t, e in zip(plan.sources, plan.sizes, plan.targets, plan.shard_ends)]
    sources = spark.createDataFrame(table, f"_source {rows.schema['source'].dataType.simpleString()}, source_size long, target double, _ends array<long>")
    placed = rows.withColumn("_place", F.xxhash64(id_col, F.lit(seed))).withColumn("_range", F.pmod("_place", F.lit(RANGES)))
    ranges = placed.groupBy("source", "_range").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(F.col("source").alias("_s"), F.col("_range").alias("_r"), F.coalesce(F.sum("_words").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_range").orderBy("_place", id_col).rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("_end", F.sum("size").over(within))
    placed = placed.join(ranges, placed["source"].eqNullSafe(ranges["_s"]) & (placed["_range"] == ranges["_r"]))
    placed = placed.join(F.broadcast(sources), placed["source"].eqNullSafe(sources["_source"]))  # one row per source
    quota = F.least(F.element_at("_ends", -1) * plan.block_words, F.ceil("target"))
    end = F.col("_before") + F.col("_end")

    def draw(k: Column) -> Column:
        start = k * F.col("source_size") + end - F.col("size")
        shard = F.size(F.filter("_ends", lambda e: e * plan.block_words <= start))
        return F.struct(shard.alias("shard"), _overlap(start, start + F.col("size"), quota).alias("words"))

    passes = F.sequence(F.lit(0), F.ceil(quota / F.greatest(F.col("source_size"), F.lit(1))).cast("int"))
    draws = F.filter(F.transform(passes, draw), lambda d: d["words"] > 0)
    return placed.select(*rows.columns, "source_size", "target", F.when(F.col("size") > 0, draws).otherwise(F.filter(draws, lambda d: F.lit(False))).alias("draws"))


def mixed(docs: DataFrame, weights, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", least_repeats: float = 0.0, shards: int = 16, seed: int = 0) -> DataFrame:
    """The mix itself: a row of ``docs`` for each time a document is drawn, with its ``shard``.

    ``weights`` maps the list of sources, sorted with null last, to their weights. Rows are in
    shuffled order within a shard. A document that is cut to meet a target stays whole if at least
    half of it is drawn and is left out otherwise, so that no text is broken. Documents without a
    word are never drawn. A column ``shard`` of ``docs`` is replaced. Each shard is written in parts
    of about ``PART_WORDS`` words, so the number of tasks grows with the mix.
    """
    tables = StoredTables(docs.sparkSession)
    rows = tables.write(sized(docs, id_col, text_col, source_col), "sizes")
    sizes = source_sizes(rows)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = source_targets(sizes, dict(zip(names, weights(names))), least_repeats=least_repeats)
    taken = drawn(rows.dropDuplicates([id_col]), plan_mix(sizes, targets, shards=shards, seed=seed), id_col, seed)
    copies = taken.select(F.col(id_col).alias("_id"), "size", F.explode("draws").alias("_draw")).where(2 * F.col("_draw.words") >= F.col("size"))
    out = docs.join(copies, docs[id_col] == copies["_id"]).select(*[docs[c] for c in docs.columns if c != "shard"], F.col("_draw.shard").alias("shard"))
    parts = max(16, math.ceil(sum(targets.values()) / shards / PART_WORDS))
    return out.repartition(F.col("shard"), F.pmod(F.xxhash64(id_col), F.lit(parts))).sortWithinPartitions("shard", F.xxhash64(id_col, F.lit(seed + 1)))
