"""Hashes of the words of many texts at once, from Arrow's buffers and without a string per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5
BYTES_AT_ONCE = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every other."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Runs of texts of about ``BYTES_AT_ONCE`` bytes, each with the index of its first text."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] + BYTES_AT_ONCE, "right")) - 1)
        yield start, texts.slice(start, stop - start)
        start = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of characters other than ASCII white space; ASCII capitals count
    as small letters), and where each text's words begin, with the end of the last."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    size = int(ends[-1] - ends[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    borders = ends - ends[0]
    inside = np.concatenate([[False], ~_WHITE[data], [False]])
    new_text = np.zeros(size + 1, bool)
    new_text[borders] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
    stops = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
    powers = np.full(size, _BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((_LOWER[data] + np.uint64(1)) * powers)])
    back = np.full(size, _INVERSE)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((sums[stops] - sums[starts]) * back[starts]), np.searchsorted(starts, borders)


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total, size = words, 1
    for odd in f"{length:b}"[1:]:  # two runs make one of twice the length; an odd length takes a word more
        total = total[:-size] * np.uint64(pow(int(_BASE), size, 1 << 64)) + total[size:]
        size *= 2
        if odd == "1":
            total = total[:-1] * _BASE + words[size:]
            size += 1
    return mix(total)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's set of five-word shingles, sorted; a shorter text has one shingle of all its words."""
    for _, part in slices(texts):
        words, begins = word_hashes(part)
        shingles = runs_of(words, SHINGLE)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            yield np.unique(shingles[a : b - SHINGLE + 1]) if b - a >= SHINGLE else runs_of(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
