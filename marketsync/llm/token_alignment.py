"""Alignment of two tokenizers' tokens over a corpus, each distinct text encoded once.

Rows are dealt by their whole text, so all copies of a text meet and are encoded and aligned
once. The number of copies weighs the counts of linked token pairs, and the measures of a text
are joined to all rows that hold it.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsync.llm.stored import StoredTables
from marketsync.llm.word_hashes import slices

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space in a row from which the fast encoder's pattern search may give up.
LONG_BLANKS = 50_000
#: Distinct token pairs up to which their counts are sent to every task.
BROADCAST_PAIRS = 4_000_000
#: A pair of ids is one number: the first times this, plus the second.
PAIR = 1 << 24


class ByteTokens:
    """The ids of a byte-level tokenizer, given its JSON file's text, and each id's bytes.

    Merges are in the order of their ids in such files, so ids serve as ranks.
    """

    def __init__(self, definition: str):
        self._definition = definition
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        parsed = json.loads(definition)
        special = {t["id"] for t in parsed["added_tokens"]}
        ranks = {bytes(letters[c] for c in piece): i for piece, i in parsed["model"]["vocab"].items() if i not in special}
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            self.pieces[i] = piece

    @cached_property
    def _robust(self) -> tokenizers.Tokenizer:
        found = tokenizers.Tokenizer.from_str(self._definition)
        found.encode_special_tokens = True
        return found

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_BLANKS and re.search(rf"(?<!\s)\s{{{LONG_BLANKS}}}", text):
            return self._robust.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokens:
    """The ids of a SentencePiece model, given its file's content, and each id's bytes."""

    def __init__(self, model: bytes):
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._model.get_piece_size())
        named = [self._model.id_to_piece(i) for i in ids]
        self.pieces = [bytes([int(p[3:-1], 16)]) if self._model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, named)]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Aligns the tokens of many texts at once by the bytes that they cover."""

    def __init__(self, first: ByteTokens, second: PieceTokens):
        self._sides = [first, second]
        self._sizes = [np.array([len(p) for p in side.pieces]) for side in self._sides]
        self._names = [np.array([f"{i}{end}" for i in range(len(side.pieces)) for end in (",", last)], object) for side, last in zip(self._sides, "|;")]

    def _encoded(self, text: str) -> tuple[list[int], list[int]]:
        """Both tokenizers' ids; none if one of them changes the text."""
        if not text:
            return [], []
        ids = self._sides[0].encode(f" {text}"), self._sides[1].encode(text)
        whole = f" {text}".encode()
        same = all(b"".join(map(side.pieces.__getitem__, found)) == whole for side, found in zip(self._sides, ids))
        return ids if same else ([], [])

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """For each text its numbers of tokens, groups and links, a digest of its groups, and its
        distinct linked pairs with their numbers of links."""
        encoded = [self._encoded(t) for t in texts]
        counts = [np.array([len(ids[side]) for ids in encoded]) for side in (0, 1)]
        ids = [np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64, int(counts[side].sum())) for side in (0, 1)]
        ends = [np.cumsum(size[own]) for size, own in zip(self._sizes, ids)]
        length = int(ends[0][-1]) if len(ends[0]) else 0
        closed = np.zeros((2, length + 1), bool)
        for side in (0, 1):
            closed[side, ends[side]] = True
        before = np.cumsum(closed, axis=1) - closed  # tokens that end before a byte
        links = np.flatnonzero(closed.any(axis=0))
        groups = np.flatnonzero(closed.all(axis=0))
        borders = np.concatenate([[0], np.cumsum(counts[0])])
        text_ends = np.concatenate([[0], ends[0]])[borders]

        parts = np.empty(len(ids[0]) + len(ids[1]), object)
        starts = np.concatenate([[0], groups])
        group_start = starts[np.searchsorted(groups, ends[0])]
        earlier = np.where(group_start > 0, before[1][group_start] + 1, 0)
        group_end = groups[np.searchsorted(groups, ends[1])]
        parts[np.arange(len(ids[0])) + earlier] = self._names[0][2 * ids[0] + closed[1, ends[0]]]
        parts[np.arange(len(ids[1])) + before[0][group_end] + 1] = self._names[1][2 * ids[1] + closed[0, ends[1]]]
        cuts = np.concatenate([[0], np.cumsum(counts[0] + counts[1])]).tolist()
        digests = [hashlib.sha256("".join(parts[a:b].tolist())[:-1].encode()).hexdigest() if b > a else "" for a, b in zip(cuts[:-1], cuts[1:])]

        of_text = np.searchsorted(text_ends[1:], links)
        pairs = ids[0][before[0][links]] * PAIR + ids[1][before[1][links]]
        order = np.lexsort((pairs, of_text))
        of_text, pairs = of_text[order], pairs[order]
        new = np.flatnonzero(np.diff(pairs, prepend=-1) | np.diff(of_text, prepend=-1))
        within = lambda places: np.diff(np.searchsorted(places, text_ends, "right"))
        return {
            "n_a": counts[0],
            "n_b": counts[1],
            "n_groups": within(groups),
            "n_links": within(links),
            "groups_sha256": digests,
            "pairs": np.split(pairs[new], np.searchsorted(of_text[new], np.arange(1, len(texts)))),
            "times": np.split(np.diff(np.append(new, len(pairs))), np.searchsorted(of_text[new], np.arange(1, len(texts)))),
        }


def _aligned(texts: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The alignment of every row of ``texts`` (digest, copies, text)."""
    with open(byte_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
        models = texts.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ByteTokens(models.value[0]), PieceTokens(models.value[1]))
        for batch in batches:
            for start, part in slices(batch.column(2)):
                found = aligner.align(part.to_pylist())
                keys = [batch.column(k).slice(start, len(part)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, found.values())], names=["digest", "copies", *found])

    return texts.mapInArrow(run, "digest binary, copies long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) align, for every row.

    Tokens are linked if the bytes that they cover overlap, and places where tokens of both end cut
    them into groups. Returns ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair no other pair of the same A token beats in number of rows that hold it),
    ``count_sum`` (that number, summed over links) and ``groups_sha256``, the digest of
    ``a1,a2|b1;a3|b2``. Both encode the text with a space before it. Texts that are null or empty, or
    that a tokenizer does not give back exactly, have no tokens: zeros and an empty digest. Every
    row counts, so repeated rows count as often as they occur.
    """
    tables = StoredTables(docs.sparkSession)
    digest = lambda text: F.unhex(F.sha2(text, 256))
    texts = docs.where(F.col(text_col) != "").groupBy(F.col(text_col).alias("text")).agg(F.count("*").alias("copies"))
    aligned = _aligned(texts.select(digest("text").alias("digest"), "copies", "text"), byte_file, piece_file)
    aligned = tables.write(aligned.withColumn("number", F.monotonically_increasing_id()), "aligned")

    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("rows"))
    most = F.max("rows").over(Window.partitionBy(F.shiftright("pair", 24)))  # at most one row for each B token
    counts = tables.write(counts.withColumn("best", F.col("rows") == most), "pairs")
    few = counts.count() <= BROADCAST_PAIRS
    links = aligned.select("number", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("number", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(F.broadcast(counts) if few else counts, "pair").groupBy("number")
    sums = sums.agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("rows")).alias("count_sum"))

    measures = aligned.drop("pairs", "times", "copies").join(sums, "number", "left")
    rows = docs.select(F.col(id_col), digest(F.col(text_col)).alias("digest")).join(measures, "digest", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return rows.select(id_col, *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
