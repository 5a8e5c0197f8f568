"""Near-duplicate texts by the Jaccard similarity of their five-word shingles: a chosen-path join.

Texts with equal sets are joined first. Every other set is reduced to a sketch of minimum hashes.
Paths are grown from the sketch: at each step a shared random function picks some of its values,
and each picked value splits the texts further. Similar texts keep picking the same values, so
they end in the same small bucket with a constant probability; repeated runs raise it to the target
recall. Buckets are compared by brute force on sketches. That yields groups of candidates, in which
the links are then counted exactly on the full sets.

A short text has too few shingles for a sketch of minimum hashes. Its paths grow from the shingles
themselves, and it is compared by a bitmap of them, which never misses a similar text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsync.llm.components import connected_components
from marketsync.llm.stored import StoredTables
from marketsync.llm.word_hashes import mix, shingle_sets

VALUES = 64
STEPS = 3
RUNS = 12
#: How far below the threshold a sketch may lie: three standard errors.
MARGIN = 0.15
#: Shingles up to which a text is short.
SHORT = 128
#: Rows of a bucket that are compared at once, and texts of a candidate group.
BUCKET_ROWS = 20_000
GROUP_TEXTS = 2_048


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The least hash in each of ``VALUES`` bins of a sorted set; empty bins borrow the next one's."""
    bins, first = np.unique(shingles & np.uint64(VALUES - 1), return_index=True)
    nearest = np.searchsorted(bins, np.arange(VALUES, dtype=np.uint64))
    borrowed = nearest % len(bins)
    steps = (bins[borrowed].astype(np.int64) - np.arange(VALUES)) % VALUES
    return mix(shingles[first[borrowed]] + steps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """A bit for each shingle in ``VALUES`` bytes; two sets differ in at least as many shingles as bits."""
    bits = np.zeros(VALUES * 8, np.uint8)
    bits[shingles % np.uint64(VALUES * 8)] = 1
    return np.packbits(bits)


def paths(tokens: np.ndarray, threshold: float) -> np.ndarray:
    """The ends of all paths that a set of tokens grows, over all runs."""
    ends = mix(np.arange(1, RUNS + 1, dtype=np.uint64))
    chance = np.uint64(min(2**64 - 1, int(2**64 / (threshold * len(tokens)))))
    for _ in range(STEPS):
        drawn = mix(ends[:, None] + tokens[None, :])
        ends = mix(drawn[drawn < chance])
    return np.unique(ends)


def clusters(sketches: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """For each row the first row of its cluster; rows whose sketches agree enough are connected.

    ``sizes`` are the numbers of shingles if the rows are bitmaps, and 0 if they are sketches.
    """
    heads = np.full(len(sketches), -1)
    left = np.arange(len(sketches))
    while len(left):
        head, queue, left = left[0], [left[0]], left[1:]
        heads[head] = head
        while queue and len(left):
            k = queue.pop()
            if sizes[k]:
                most = (1 - threshold) / (1 + threshold) * (sizes[left] + sizes[k])
                near = np.bitwise_count(sketches[left] ^ sketches[k]).sum(axis=1) <= most + 1e-6
            else:
                near = (sketches[left] == sketches[k]).mean(axis=1) >= threshold - MARGIN
            heads[left[near]] = head
            queue += left[near].tolist()
            left = left[~near]
    return heads


def _sketched(docs: DataFrame, id_col: str, text_col: str, threshold: float) -> DataFrame:
    """A row per text with words: two fingerprints of its set, and its sketches with their paths.

    Texts a little over ``SHORT`` have a bitmap and a sketch, to meet similar texts on either side.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    names = ["id", "f1", "f2", "sketches"]

    def sketches(shingles: np.ndarray) -> Iterator[dict]:
        if len(shingles) <= SHORT / threshold:
            yield {"size": len(shingles), "values": bitmap(shingles).tobytes(), "paths": paths(shingles, threshold).view(np.int64)}
        if len(shingles) > SHORT:
            values = sketch(shingles)
            tokens = mix(values + np.arange(VALUES, dtype=np.uint64))
            yield {"size": 0, "values": (values >> np.uint64(56)).astype(np.uint8).tobytes(), "paths": paths(tokens, threshold).view(np.int64)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for k, shingles in enumerate(shingle_sets(batch.column(1))):
                if len(shingles):
                    marks = [int(shingles.sum().view(np.int64)), int(mix(shingles).sum().view(np.int64))]
                    out.append((batch.column(0)[k].as_py(), *marks, list(sketches(shingles))))
            if out:
                one = pa.struct([("size", pa.int32()), ("values", pa.binary()), ("paths", pa.list_(pa.int64()))])
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(one)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=names)

    return rows.mapInArrow(run, "id long, f1 long, f2 long, sketches array<struct<size: int, values: binary, paths: array<long>>>")


def _split(leaves: DataFrame, tables: StoredTables, most: int = BUCKET_ROWS) -> DataFrame:
    """``leaves`` with each bucket of more than ``most`` rows replaced by buckets for all pairs of its parts."""
    large = leaves.groupBy("path").count().where(F.col("count") > most)
    large = tables.write(large.select("path", F.ceil(F.col("count") * 2 / most).cast("int").alias("parts")), "large-buckets")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.when(F.col("parts").isNull(), F.array(F.lit(None).cast("int"))).otherwise(F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != part))
    dealt = leaves.join(large, "path", "left").withColumn("part", part).withColumn("other", F.explode(others))
    pair = F.xxhash64("path", F.least("part", "other"), F.greatest("part", "other"))
    return dealt.select(F.when(F.col("parts").isNull(), F.col("path")).otherwise(pair).alias("path"), "id", "size", "values")


def _bucket_links(threshold: float):
    """Links each text of a bucket with the first of its cluster; rows arrive sorted by path."""

    def linked(ids: np.ndarray, sizes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        heads = clusters(rows, sizes, threshold)
        return np.column_stack([ids, ids[heads]])[heads != np.arange(len(ids))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, ids, sizes, rows = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros((0, VALUES), np.uint8)
        for batch in batches:
            path, ids, sizes = (np.concatenate([old, batch.column(k).to_numpy()]) for k, old in enumerate((path, ids, sizes)))
            new = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, VALUES)
            rows = np.concatenate([rows, new])
            borders = np.flatnonzero(np.diff(path)) + 1
            starts, stops = np.concatenate([[0], borders]), np.concatenate([borders, [len(path)]])
            found = [linked(ids[a:b], sizes[a:b], rows[a:b]) for a, b in zip(starts[:-1], stops[:-1]) if b - a > 1]
            path, ids, sizes, rows = (x[starts[-1] :] for x in (path, ids, sizes, rows))
            yield _edges(found)
        if len(ids) > 1:
            yield _edges([linked(ids, sizes, rows)])

    return run


def _edges(found: list[np.ndarray]) -> pa.RecordBatch:
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    pairs = np.unique(pairs, axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _count_links(threshold: float):
    """Counts exact links between the texts of one part of a candidate group, or of two.

    ``leader`` is the least id among the texts that these links connect.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, part, copies = (table.column(c).to_numpy() for c in ("id", "part", "copies"))
        one_part = table.column("first")[0] == table.column("second")[0]
        sets = list(shingle_sets(table.column("text").chunk(0)))
        sizes = np.array([len(s) for s in sets])
        begins = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        shingles, flat = np.unique(np.concatenate(sets), return_inverse=True)
        mark = np.zeros(len(shingles), np.int32)
        links, leader = np.zeros(len(ids), np.int64), ids.copy()
        for k in range(len(ids)):
            own = flat[begins[k] : begins[k] + sizes[k]]
            mark[own] = 1
            common = np.add.reduceat(mark[flat], begins)
            mark[own] = 0
            near = (common >= threshold * (sizes + sizes[k] - common)) & (one_part or part != part[k])
            near[k] = False
            links[k] = copies[near].sum()
            joined = np.unique(leader[near])
            if len(joined) and (joined != leader[k]).any():
                joined = np.append(joined, leader[k])
                leader[np.isin(leader, joined)] = joined.min()
        return pa.table({"id": pa.array(ids), "links": pa.array(links), "leader": pa.array(leader)})

    return run


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``id_col``, ``class_id`` and ``n_links`` for every row.

    Two texts are linked if the Jaccard similarity of their five-word shingle sets is at least
    ``threshold``. ``class_id`` is the least id among the texts connected by links, ``n_links`` the
    number of other rows linked with the row, exact copies included. Two texts at the threshold
    are found with a probability of over 0.99, more similar ones more surely; what is found is
    exact. Null texts and texts without a word are classes of their own. Ids are unique integers.
    """
    tables = StoredTables(docs.sparkSession)
    rows = tables.write(_sketched(docs, id_col, text_col, threshold), "sketches")
    first = F.min_by(F.struct("id", "sketches"), "id")
    texts = tables.write(rows.groupBy("f1", "f2").agg(first.alias("first"), F.count("*").alias("copies")).select("f1", "f2", "first.*", "copies"), "texts")

    leaves = texts.select("id", F.inline("sketches")).select(F.explode("paths").alias("path"), "id", "size", "values")
    leaves = _split(leaves, tables).repartition("path").sortWithinPartitions("path", "id")
    candidates = leaves.mapInArrow(_bucket_links(threshold), "a long, b long")
    groups = connected_components(candidates)

    sizes = groups.groupBy("component").agg(F.ceil(F.count("*") / GROUP_TEXTS).cast("int").alias("parts"))
    members = groups.join(sizes, "component").join(texts.select("id", "copies"), "id").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    members = members.join(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "id")
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    members = members.withColumns({"first": F.least("part", "other"), "second": F.greatest("part", "other")}).drop("other", "parts")
    counted = members.groupBy("component", "first", "second").applyInArrow(_count_links(threshold), "id long, links long, leader long")
    counted = tables.write(counted, "links")

    classes = connected_components(counted.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    links = counted.groupBy("id").agg(F.sum("links").alias("links"))
    found = texts.select("f1", "f2", "id", "copies").join(links, "id", "left").join(classes, "id", "left")
    found = found.select("f1", "f2", F.coalesce("component", "id").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    judged = rows.select("id", "f1", "f2").join(found, ["f1", "f2"]).select("id", "class_id", "n_links")
    all_rows = docs.select(id_col).join(judged, F.col(id_col).cast("long") == F.col("id"), "left")
    return all_rows.select(id_col, F.coalesce("class_id", F.col(id_col).cast("long")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
