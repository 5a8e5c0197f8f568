"""Ranked lexical search over bit-sliced Bloom signatures, with exact scores.

Every document gets a Bloom signature of its terms, and of the terms that it holds at least 2, 4,
8... times. Signatures of equal length are stored as slices: bit k of all documents of a block lies in
one row of bytes. A term's slices tell at once which documents may hold it, and how often at most. Sums of
weighted slices are therefore upper bounds of the documents' scores. The best few by their bounds
are scored first; whatever bound does not fall below the score that they reach is scored as well.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsync.llm.stored import StoredTables
from marketsync.llm.word_hashes import mix, slices, word_hashes

HASHES = 3
#: Signature bits for each entry, rounded up to a power of two; bits of all signatures of a block.
ENTRY_BITS = 12
BLOCK_BITS = 1 << 25
#: Query terms that are searched at once, and candidate pairs up to which they are sent to every task.
TERMS_AT_ONCE = 200_000
BROADCAST_ROWS = 2_000_000

_TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])
_SPACED = bytes(np.where(_TERM, np.arange(256), 32).astype(np.uint8))


def term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For every text the sorted hashes of its terms, and how often each occurs.

    Terms are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
    """
    _, offsets, data = texts.buffers()
    spaced = pa.py_buffer((data.to_pybytes() if data else b"").translate(_SPACED))
    for _, part in slices(pa.StringArray.from_buffers(len(texts), offsets, spaced, offset=texts.offset)):
        words, begins = word_hashes(part)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield np.unique(words[a:b], return_counts=True)


def _bits(entries: np.ndarray, size: int) -> np.ndarray:
    """The ``HASHES`` signature bits of each entry, a term's hash plus its level; a term has level k
    in documents that hold it at least ``2 ** k`` times."""
    first = mix(entries)
    steps = first >> np.uint64(32) | np.uint64(1)
    return ((first[:, None] + steps[:, None] * np.arange(HASHES, dtype=np.uint64)) & np.uint64(size - 1)).astype(np.int64)


class _Block:
    """Signatures of one length, sliced by bit."""

    def __init__(self, size: int):
        self.size, self.room = size, max(8, min(8192, BLOCK_BITS // size))
        self.ids: list[int] = []
        self.lengths: list[int] = []
        self.levels = 0
        self._slices = np.zeros((size, self.room // 8), np.uint8)
        self._terms: list[np.ndarray] = []

    def add(self, doc_id: int, terms: np.ndarray, times: np.ndarray) -> None:
        at, levels = len(self.ids), np.frexp(times)[1]
        level = np.arange(levels.sum()) - np.repeat(np.cumsum(levels) - levels, levels)
        rows = _bits(np.repeat(terms, levels) + level.astype(np.uint64), self.size)
        self._slices[rows.ravel(), at // 8] |= np.uint8(128 >> at % 8)
        self.ids.append(doc_id)
        self.lengths.append(int(times.sum()))
        self.levels = max(self.levels, int(levels.max()))
        self._terms.append(terms)

    def row(self) -> pa.RecordBatch:
        terms, documents = np.unique(np.concatenate(self._terms), return_counts=True)
        width = -(-len(self.ids) // 8)
        values = [self.size, self.levels, self.ids, self.lengths, self._slices[:, :width].tobytes(), terms.view(np.int64), documents]
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, kinds)], names=["size", "levels", "ids", "lengths", "slices", "terms", "documents"])


def signature_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The search index: blocks of sliced signatures with their documents' ids and lengths, and the
    number of documents of each block that hold a term. Documents without a term are left out."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_blocks: dict[int, _Block] = {}
        for batch in batches:
            for doc_id, (terms, times) in zip(batch.column(0).to_pylist(), term_hashes(batch.column(1))):
                if len(terms):
                    entries = int(np.frexp(times)[1].sum())
                    size = 1 << max(6, (ENTRY_BITS * entries - 1).bit_length())
                    block = open_blocks[size] = open_blocks.get(size) or _Block(size)
                    block.add(doc_id, terms, times)
                    if len(block.ids) == block.room:
                        yield open_blocks.pop(size).row()
        for block in open_blocks.values():
            yield block.row()

    rows = docs.select(F.col(id_col).cast("long"), F.coalesce(text_col, F.lit(""))).where(F.col(id_col).isNotNull())
    schema = "size int, levels int, ids array<long>, lengths array<long>, slices binary, terms array<long>, documents array<long>"
    return rows.mapInArrow(build, schema)


@dataclass
class _Queries:
    """Some queries with all that their scores depend on; ``terms`` are sorted and distinct."""

    terms: np.ndarray
    of: list[np.ndarray]
    times: list[np.ndarray]
    documents: int = 0
    length: int = 0
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        return 12 * (75 + 25 * lengths * self.documents // self.length)

    def bounds(self, size: int, levels: int, lengths: np.ndarray, packed: bytes) -> Iterator[tuple[int, np.ndarray]]:
        """For every query the upper bounds of a block's scores."""
        rows = np.frombuffer(packed, np.uint8).reshape(size, -1)
        norms = self.norms(lengths)
        gains, held = [], []
        before, within = np.zeros(len(lengths), np.int64), None
        for level in range(levels):
            most = (2 << level) - 1
            reached = 10**9 * most // (1000 * most + norms)
            bits = _bits(self.terms + np.uint64(level), size)
            found = rows[bits[:, 0]]
            for k in range(1, HASHES):
                found &= rows[bits[:, k]]
            within = found if within is None else within & found
            gains.append(reached - before)
            held.append((within, within.any(axis=1)))
            before = reached
        for k, (own, times) in enumerate(zip(self.of, self.times)):
            total = np.zeros(len(lengths))
            worth = (self.weights[own] * times).astype(np.float64)
            for gain, (within, some) in zip(gains, held):
                here = some[own]
                if not here.any():
                    break
                total += gain * (worth[here] @ np.unpackbits(within[own[here]], axis=1, count=len(lengths)))
            yield k, total

    def score(self, query: int, terms: np.ndarray, times: np.ndarray) -> int:
        """The exact score of a document for a query."""
        own = self.of[query]
        at = np.minimum(np.searchsorted(terms, self.terms[own]), len(terms) - 1)
        tf = np.where(terms[at] == self.terms[own], times[at], 0)
        norm = self.norms(times.sum())
        return int((self.times[query] * self.weights[own] * (10**9 * tf // (1000 * tf + norm))).sum())


def _weigh(index: DataFrame, queries: _Queries, documents: int, length: int) -> _Queries:
    """``queries`` with the weights of their terms, from the index's counts of documents."""
    sought = index.sparkSession.sparkContext.broadcast(queries.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sought.value), np.int64)
        for batch in batches:
            terms, counts = (batch.column(k).flatten().to_numpy() for k in (0, 1))
            at = np.minimum(np.searchsorted(sought.value, terms.view(np.uint64)), len(totals) - 1)
            same = sought.value[at] == terms.view(np.uint64)
            totals += np.bincount(at[same], counts[same], len(totals)).astype(np.int64)
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["term", "documents"])

    totals = np.zeros(len(queries.terms), np.int64)
    for term, n in index.select("terms", "documents").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        totals[term] = n
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) if n else 0 for n in totals.tolist()]
    return _Queries(queries.terms, queries.of, queries.times, documents, length, np.array(weights, np.int64))


def _bounded(index: DataFrame, queries, k: int, least=None) -> DataFrame:
    """``query`` and ``id`` of the documents whose bound reaches ``least`` of the query, or without
    ``least``, of each task's ``k`` greatest bounds, with the ``bound``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = queries.value
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(asked.of)
        names = ["query", "id", "bound"]
        for batch in batches:
            for size, levels, ids, lengths, packed in zip(*(batch.column(c) for c in range(5))):
                ids, lengths, found = ids.values.to_numpy(), lengths.values.to_numpy(), []
                for query, bounds in asked.bounds(size.as_py(), levels.as_py(), lengths, packed.as_py()):
                    if least is None:
                        merged = np.concatenate([best[query][0], bounds]), np.concatenate([best[query][1], ids])
                        top = np.lexsort((merged[1], -merged[0]))[:k] if len(merged[0]) <= 4 * k else np.argpartition(-merged[0], k)[:k]
                        best[query] = merged[0][top], merged[1][top]
                    else:
                        near = np.flatnonzero(bounds >= least.value[query])
                        found.append((np.full(len(near), query), ids[near], bounds[near]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=names)
        if least is None:
            rows = [(np.full(len(ids), query), ids, bounds) for query, (bounds, ids) in enumerate(best)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)], names=names)

    return index.select("size", "levels", "ids", "lengths", "slices").mapInArrow(search, "query long, id long, bound double")


def _scored(texts: DataFrame, candidates: DataFrame, queries) -> DataFrame:
    """``query``, ``id`` and the exact ``score`` of candidate pairs, where it is above 0."""
    by_text = candidates.groupBy("id").agg(F.collect_set("query").alias("queries"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, asked, (terms, times) in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), term_hashes(batch.column(1))):
                rows += [(query, doc_id, queries.value.score(query, terms, times)) for query in asked]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] or [pa.array([], pa.int64())] * 3, names=["query", "id", "score"])

    return texts.join(by_text, "id").select("id", "text", "queries").mapInArrow(score, "query long, id long, score long").where("score > 0")


def _first(rows: DataFrame, by: str, k: int) -> DataFrame:
    """The ``k`` rows of each query that are greatest in ``by``, ties to the smaller id, with their rank."""
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "id"))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def ranked_search(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", k: int = 20) -> DataFrame:
    """``item_col``, ``rank`` from 1, ``id_col`` and ``score`` of the ``k`` best documents of each item.

    A score sums, over the item's terms with repeats, the term's weight times a saturating share of
    its occurrences in the document, damped by the document's length; see ``_Queries.score``. Equal
    scores rank by the smaller id, and documents with score 0 are left out. A null or empty text has
    no terms. Repeated rows of documents are ranked each for itself, and so are repeated items.
    Terms are told apart by hashes of 64 bits. Large tables of items are searched in several turns.
    """
    tables, spark = StoredTables(docs.sparkSession), docs.sparkSession
    index = tables.write(signature_blocks(docs, id_col, text_col), "signatures")
    documents, length = index.select(F.size("ids").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b).alias("l")).agg(F.sum("n"), F.sum("l")).first()
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.coalesce(text_col, F.lit("")).alias("text"))
    turns = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // (4 * TERMS_AT_ONCE)
    result = None
    for turn in range(turns):
        rows = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(turns)) == turn).toArrow()
        found = list(term_hashes(rows.column("text").combine_chunks())) if documents and rows.num_rows else []
        terms = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t for t, _ in found)]))
        if not len(terms):
            continue
        plain = _Queries(terms, [np.searchsorted(terms, t) for t, _ in found], [n for _, n in found])
        queries = spark.sparkContext.broadcast(_weigh(index, plain, documents, length))
        likely = _first(_bounded(index, queries, k), "bound", k).select("query", "id")  # k rows a query
        least = np.ones(len(found))
        reached = _first(_scored(texts, F.broadcast(likely), queries), "score", k).where(F.col("rank") == k)
        for query, score in reached.select("query", "score").collect():
            least[query] = score
        candidates = tables.write(_bounded(index, queries, k, spark.sparkContext.broadcast(least)).select("query", "id"), f"candidates-{turn}")
        best = _first(_scored(texts, F.broadcast(candidates) if candidates.count() <= BROADCAST_ROWS else candidates, queries), "score", k)
        names = spark.createDataFrame(pa.table({"query": pa.array(range(len(found)), pa.int64()), "item": rows.column("item")}))
        best = best.join(F.broadcast(names), "query").select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        result = best if result is None else result.union(best)
    if result is None:
        kind = items.schema[item_col].dataType.simpleString()
        return spark.createDataFrame([], f"`{item_col}` {kind}, rank int, `{id_col}` long, score long")
    return result
