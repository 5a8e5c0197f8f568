"""Passages that documents repeat, found by chaining shared word runs.

Each document is sampled for seeds: the run of five words with the least hash in every window of
runs. Two consecutive seeds make a key, and every key that several documents hold names its first
holder as a partner of the others, so the work follows the number of keys, not of pairs. Parts of a
passage can have other first holders than the whole; so where all keys are shared, runs as long as
the shortest passage are keys too, and their first holder has the whole run.

For two partners all common seeds that keep their order are chained by a Fenwick tree, with a cost
for the words left out between them; seeds that lie in step count as one. Chains are aligned word by word, extended on both sides, and
kept if they are long and similar enough.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsync.llm.main_text import shared_lines
from marketsync.llm.stored import StoredTables
from marketsync.llm.word_hashes import SHINGLE, mix, runs_of, slices, word_hashes

#: Runs in a window that gives one seed. A changed word spoils five runs, so seeds must lie close.
WINDOW = 4
#: Words read on both sides of a chain to extend it.
REACH = 64
GAP_COST = 0.1
#: Texts whose seeds a task keeps for their next pairs.
RECENT_TEXTS = 64


def seeds_of(runs: np.ndarray) -> np.ndarray:
    """Positions of the least run in every window of ``WINDOW`` runs."""
    if len(runs) <= WINDOW:
        return np.array([runs.argmin()]) if len(runs) else np.zeros(0, np.int64)
    at, least, width = np.arange(len(runs)), runs, 1
    while width < WINDOW:  # two windows that meet or overlap make a wider one
        step = min(width, WINDOW - width)
        at = np.where(least[step:] < least[:-step], at[step:], at[:-step])
        least = np.minimum(least[step:], least[:-step])
        width += step
    return at[np.concatenate([[True], at[1:] != at[:-1]])]


def keys_of(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash of each two consecutive seeds, given the runs and the seeds' positions."""
    return mix(runs[at[:-1]] * np.uint64(3) + mix(runs[at[1:]])).view(np.int64)


def long_runs(words: np.ndarray, shared: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the runs of ``length`` words in which every key is in ``shared``.

    Keys near a run's ends depend on the words outside and don't count.
    """
    if len(words) < length:
        return np.zeros(0, np.int64)
    runs = runs_of(words, SHINGLE)
    at = seeds_of(runs)
    own = np.zeros(len(words) + 1, np.int64)
    own[at[:-1][~np.isin(keys_of(runs, at), shared)] + 1] = 1
    before = np.cumsum(own)
    start = np.arange(len(words) - length + 1) + WINDOW - 1
    stop = start + max(0, length - SHINGLE - 3 * WINDOW + 3)
    whole = before[stop] == before[start]
    return np.unique(runs_of(words, length)[whole]).view(np.int64) if whole.any() else np.zeros(0, np.int64)


def numbered(seeds: np.ndarray) -> np.ndarray:
    """Tell equal seeds of one text apart by their order, so that a repetitive text matches its copy
    in step: first with first, second with second."""
    order = np.argsort(seeds, kind="stable")
    ordered = seeds[order]
    turn = np.arange(len(seeds)) - np.searchsorted(ordered, ordered)
    out = np.empty_like(seeds)
    out[order] = mix(ordered + turn.astype(np.uint64))
    return out


class Seeds:
    """A text's words and seeds, prepared once for all texts that it is compared with.

    Each seed is looked up as it is, and numbered among its equals if some repeat.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        runs = runs_of(words, SHINGLE)
        self.places = seeds_of(runs)
        self.plain = runs[self.places]

    @cached_property
    def first(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct seeds, and the first place of each."""
        return np.unique(self.plain, return_index=True)

    @cached_property
    def repeats(self) -> bool:
        return len(self.first[0]) < len(self.plain)

    @cached_property
    def numbered(self) -> np.ndarray:
        return numbered(self.plain)

    @cached_property
    def first_numbered(self) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(self.numbered, return_index=True)


def common_seeds(a: Seeds, b: Seeds) -> np.ndarray:
    """Positions of equal seeds in two texts, a row for each pair, in the order of ``a``.

    A repeated seed is matched in step, and with its first place in ``b``, so that each copy of a
    passage in ``a`` finds the only one in ``b``.
    """
    ways = [(a.plain, b.first)]
    if b.repeats:  # otherwise the first place is the only one
        ways.append((a.numbered, b.first_numbered))
    found = []
    for mine, (values, first) in ways:
        k = np.searchsorted(values, mine)
        k[k == len(values)] = 0
        same = np.flatnonzero(values[k] == mine) if len(values) else k[:0]
        found.append(a.places[same] << 32 | b.places[first[k[same]]])
    pairs = found[0] if len(found) == 1 else np.unique(np.concatenate(found))
    return np.column_stack([pairs >> 32, pairs & 0xFFFFFFFF])


def in_step(pairs: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Stretches of seed pairs, given in the order of ``a``, that keep the same distance between both texts.

    Each is the position of its first pair in ``a`` and ``b``, the words from there to its last pair, and the
    number of pairs; sorted. A stretch ends where the next pair costs more than it adds.
    """
    if not len(pairs):
        return []
    shift = pairs[:, 0] - pairs[:, 1]
    order = np.argsort(shift, kind="stable")
    at, shift = pairs[order, 0], shift[order]
    ends = np.flatnonzero((shift[1:] != shift[:-1]) | ((at[1:] - at[:-1]) * 2 * GAP_COST > SHINGLE)).tolist()
    new, last = [0, *(k + 1 for k in ends)], [*ends, len(at) - 1]
    first, shift, stop = at[new].tolist(), shift[new].tolist(), at[last].tolist()
    return sorted((a, a - d, z - a, m - n + 1) for a, d, z, n, m in zip(first, shift, stop, new, last))


def chains(stretches: list[tuple[int, int, int, int]]) -> list[list[int]]:
    """Chains of stretches whose positions grow in both texts, best first; each stretch is in one.

    A seed pair adds its words, and words between pairs cost in both texts, so distant stretches
    start chains of their own.
    """
    if len(stretches) == 1:
        return [[0]]
    stops = sorted({b + span for _, b, span, _ in stretches})
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (len(stops) + 1)
    score, before = [0.0] * len(stretches), [-1] * len(stretches)
    ends = [a + span for a, _, span, _ in stretches]
    ended = sorted(range(len(stretches)), key=ends.__getitem__)
    done = 0
    for k, (a, b, span, n) in enumerate(stretches):
        while ends[ended[done]] < a:
            w = ended[done]
            a1, b1 = ends[w], stretches[w][1] + stretches[w][2]
            entry, r = (score[w] + GAP_COST * (a1 + b1), w), bisect_left(stops, b1) + 1
            while r < len(tree):
                if entry > tree[r]:
                    tree[r] = entry
                r += r & -r
            done += 1
        best, r = (-1e18, -1), bisect_left(stops, b)
        while r > 0:
            if tree[r] > best:
                best = tree[r]
            r -= r & -r
        gain = best[0] - GAP_COST * (a + b)
        score[k] = SHINGLE * n - 2 * GAP_COST * span + max(0.0, gain)
        before[k] = best[1] if gain > 0 else -1
    out, used = [], [False] * len(stretches)
    for k in sorted(range(len(stretches)), key=score.__getitem__, reverse=True):
        chain = []
        while k >= 0 and not used[k]:
            used[k] = True
            chain.append(k)
            k = before[k]
        if chain:
            out.append(chain[::-1])
    return out


def extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many words to go on along two texts while equal words outweigh the others."""
    n = min(len(a), len(b))
    if not n:
        return 0
    gains = np.cumsum(np.where(a[:n] == b[:n], 1, -2))
    best = int(gains.argmax())
    return best + 1 if gains[best] > 0 else 0


def align(a: np.ndarray, b: np.ndarray, pairs: list[tuple[int, int]], least_words: int) -> tuple[int, int, int, int, int] | None:
    """Align two texts along a chain of seed pairs: start and end in both, and equal words.

    None if either side is shorter than ``least_words``.
    Words between seeds are compared in place where the texts keep step, and by their longest
    common subsequence where they don't.
    """
    (a0, b0), (a1, b1) = pairs[0], pairs[-1]
    back = extension(a[max(0, a0 - REACH) : a0][::-1], b[max(0, b0 - REACH) : b0][::-1])
    on = extension(a[a1 : a1 + REACH], b[b1 : b1 + REACH])
    if min(a1 - a0, b1 - b0) + back + on < least_words:
        return None
    equal = np.count_nonzero(a[a0 - back : a0] == b[b0 - back : b0]) + np.count_nonzero(a[a1 : a1 + on] == b[b1 : b1 + on])
    for (p, q), (r, s) in zip(pairs, pairs[1:]):
        x, y = a[p:r], b[q:s]
        equal += np.count_nonzero(x == y) if len(x) == len(y) else len(shared_lines(x.tolist(), y.tolist()))
    return a0 - back, a1 + on, b0 - back, b1 + on, equal


def passages_of(a: Seeds, b: Seeds, least_words: int, least_equal: float) -> list[tuple]:
    """Passages that ``a`` has in common with ``b``: start and end in both, and the share of equal words."""
    stretches, found = in_step(common_seeds(a, b)), []
    for chain in chains(stretches):
        if len(chain) == 1 and stretches[chain[0]][3] == 1:  # a single seed
            continue
        parts = [stretches[k] for k in chain]
        (a0, b0, _, _), (a1, b1, span, _) = parts[0], parts[-1]
        end = a1 + span + SHINGLE
        if any(p[0] <= a0 and end <= p[1] for p in found):
            continue
        steps = [place for x, y, words, _ in parts for place in ((x, y), (x + words, y + words))]
        aligned = align(a.words, b.words, [*steps, (end, b1 + span + SHINGLE)], least_words)
        if aligned is None:
            continue
        a0, a1, b0, b1, equal = aligned
        share = equal / max(a1 - a0, b1 - b0)
        if share >= least_equal:
            found.append((a0, a1, b0, b1, share))
    return found


def _marks(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint8).astype(np.uint64)


def _words(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per text a byte for each word."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                hashes, begins = word_hashes(part)
                marks = (hashes >> np.uint64(56)).astype(np.uint8)
                words = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(marks)])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), words], names=["id", "words"])

    return rows.mapInArrow(run, "id long, words binary")


def _keys(texts: DataFrame) -> DataFrame:
    """The distinct keys of each text, a row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                begins = np.frombuffer(part.buffers()[1], np.int32)[part.offset : part.offset + len(part) + 1]
                runs = runs_of(_marks(part.buffers()[2])[begins[0] : begins[-1]], SHINGLE)
                found = []
                for a, b in zip((begins[:-1] - begins[0]).tolist(), (begins[1:] - begins[0]).tolist()):
                    own = runs[a : max(a, b - SHINGLE + 1)]
                    found.append(np.unique(keys_of(own, seeds_of(own))))
                ids = np.repeat(batch.column(0).slice(start, len(part)).to_numpy(), [len(keys) for keys in found])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.concatenate(found))], names=["id", "key"])

    return texts.mapInArrow(run, "id long, key long")


def _with_first(keys: DataFrame) -> DataFrame:
    """``keys`` (id, key) that several documents hold, with the first of these as ``other``.

    A window shuffles the keys once, where a join with their first holders would do so twice.
    """
    holders = Window.partitionBy("key")
    held = keys.select("id", "key", F.min("id").over(holders).alias("other"), F.max("id").over(holders).alias("last"))
    return held.where("other < last").drop("last")


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, least_equal: float = 0.8) -> DataFrame:
    """Passages of ``least_words`` words or more that an earlier document (by id) holds as well.

    Returns ``id_col``, the passage's ``start_word`` and ``end_word`` (exclusive), the earlier
    document ``first_id`` with ``first_start`` and ``first_end``, and ``equal``, the share of equal
    words, at least ``least_equal``. Passages of one document can overlap if several earlier ones
    hold parts. Null and short texts have none; ids are unique integers.
    """
    tables = StoredTables(docs.sparkSession)
    texts = tables.write(_words(docs, id_col, text_col), "texts")
    shared = tables.write(_with_first(_keys(texts)), "shared")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                keys = long_runs(_marks(batch.column(1)[k].as_py()), batch.column(2)[k].values.to_numpy(), least_words)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), batch.column(0)[k].as_py())), pa.array(keys)], names=["id", "key"])

    keys = shared.groupBy("id").agg(F.collect_list("key").alias("shared"))
    whole = texts.join(keys, "id").mapInArrow(runs, "id long, key long")
    partners = shared.union(_with_first(whole)).where("id <> other").select("id", "other").distinct()
    partners = tables.write(partners, "partners")
    involved = partners.select("id").union(partners.select("other")).distinct()
    words = tables.write(texts.join(involved, "id", "left_semi"), "words")
    for name in ("texts", "shared"):
        tables.drop(name)
    # A common passage makes one text the partner of many, so pairs are dealt by the later text in the end.
    pairs = partners.join(words.select(F.col("id").alias("other"), F.col("words").alias("theirs")), "other")
    pairs = pairs.join(words.select("id", F.col("words").alias("mine")), "id")
    names = [id_col, "start_word", "end_word", "first_id", "first_start", "first_end", "equal"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prepared = lru_cache(RECENT_TEXTS)(lambda words: Seeds(_marks(words)))
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                for a0, a1, b0, b1, share in passages_of(prepared(row["mine"]), prepared(row["theirs"]), least_words, least_equal):
                    out.append((row["id"], a0, a1, row["other"], b0, b1, share))
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 7, kinds)], names=names)

    return pairs.mapInArrow(run, f"`{id_col}` long, start_word int, end_word int, first_id long, first_start int, first_end int, equal double")


def without_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words in ``passages``; the white space before a removed word goes with it.

    A document of which no word is left is dropped. Documents without passages stay as they are.
    """
    spans = passages.groupBy(F.col(id_col).alias("_id")).agg(F.array_sort(F.collect_set(F.struct("start_word", "end_word"))).alias("_spans"))
    word = r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"
    kept = F.filter(
        F.regexp_extract_all(text_col, F.lit(word), F.lit(1)),
        lambda w, k: ~F.exists("_spans", lambda s: (s["start_word"] <= k) & (k < s["end_word"])),
    )
    joined = docs.join(spans, docs[id_col] == spans["_id"], "left")
    text = F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(F.ltrim(F.array_join(kept, "")))
    return joined.withColumn(text_col, text).where(F.col("_spans").isNull() | (F.col(text_col) != "")).select(*docs.columns)
