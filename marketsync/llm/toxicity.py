"""Toxicity scores from a weighted lexicon that is matched after folding disguised letters.

Texts are folded to lower case, with look-alike letters and the digits that stand for letters
replaced. An Aho-Corasick automaton finds lexicon terms at word starts in one pass; each word
counts with its heaviest term, and terms inside an exception phrase do not count. The sum of the
weights, related to the length of the text, becomes a probability through a fitted curve.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsync.llm.sampling import sample_per_label
from marketsync.llm.stored import StoredTables

#: Letters of other scripts that look like Latin ones, then digits and signs written for letters.
LOOK_ALIKES = dict(zip("аеорсухіѕјһԁԛԝкмтвнαοινρτυχκɑɡıǀ", "aeopcyxisjhdqwkmtbhaoivptuxkagil"))
SUBSTITUTES = dict(zip("013457@$", "oieastas"))


class _FoldTable(dict):
    """Maps a character for ``str.translate``: letters folded, everything else a space."""

    def __missing__(self, code: int) -> str:
        char = chr(code).lower()
        char = LOOK_ALIKES.get(char, SUBSTITUTES.get(char, char))
        if 0xFF41 <= ord(char[0]) <= 0xFF5A:  # full-width letters
            char = chr(ord(char[0]) - 0xFF41 + ord("a"))
        if "̀" <= char[0] <= "ͯ" or char in "​‌‍­﻿":  # combining marks, invisible signs
            char = ""
        self[code] = char if char == "" or char.isalpha() else " "
        return self[code]


FOLD = _FoldTable()


def folded(text: str) -> str:
    """The text in folded letters, words separated by spaces, with a space before the first."""
    return " " + text.translate(FOLD)


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights (terms match at word starts), exception phrases, and the curve's coefficients."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = ()
    curve: tuple[float, float] = (-3.0, 3.0)


class ToxicityScorer:
    """Matches a model's lexicon; one per task."""

    def __init__(self, model: ToxicityModel):
        import ahocorasick

        self._curve = model.curve
        self._automaton = ahocorasick.Automaton()
        for term, weight in model.terms.items():
            self._automaton.add_word(" " + term, (weight, len(term) + 1))
        for phrase in model.exceptions:
            self._automaton.add_word(folded(phrase), (None, len(folded(phrase))))
        self._empty = not len(self._automaton)
        if not self._empty:
            self._automaton.make_automaton()

    def density(self, text: str) -> float:
        """The summed weight of the text's lexicon words, related to the length of the text."""
        line = folded(text)
        heaviest: dict[int, float] = {}
        excused: list[tuple[int, int]] = []
        for end, (weight, length) in () if self._empty else self._automaton.iter(line):
            start = end - length + 1
            if weight is None:
                excused.append((start, end))
            elif weight > heaviest.get(start, 0.0):
                heaviest[start] = weight
        excused.sort()
        total, reach, k = 0.0, -1, 0
        for start in sorted(heaviest):  # both in text order, so one walk finds the words that count
            while k < len(excused) and excused[k][0] <= start:
                reach = max(reach, excused[k][1])
                k += 1
            if start > reach:
                total += heaviest[start]
        return total / math.sqrt(1.0 + len(line) / 1000.0)

    def score(self, text: str) -> float:
        """The probability that the text is toxic."""
        base, slope = self._curve
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, base + slope * math.log1p(self.density(text))))))


def word_starts(text: str, shortest: int = 3, longest: int = 10) -> set[str]:
    """The folded words of a text and their beginnings of ``shortest`` to ``longest`` letters."""
    return {word[:n] for word in set(folded(text).split()) for n in range(shortest, min(len(word), longest) + 1)}


def choose_terms(found: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Weights by term, from each candidate's weight and number of toxic texts.

    A beginning gives way to a longer term found in nearly all the same texts, so whole words win
    over their first letters. What remains covers the longer terms that say little more.
    """
    specific = set(found)
    for term in found:
        for n in range(1, len(term)):
            if term[:n] in found and found[term][1] >= 0.95 * found[term[:n]][1]:
                specific.discard(term[:n])
    return {t: found[t][0] for t in specific if not any(t[:n] in specific and found[t[:n]][0] >= found[t][0] - 1.0 for n in range(1, len(t)))}


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    texts_per_label: int = 3_000,
    least_texts: int = 5,
    least_odds: float = 12.0,
    most_terms: int = 2_000,
) -> ToxicityModel:
    """Learn a lexicon and its curve from a bounded sample: ``texts_per_label`` texts of each label.

    ``labels`` holds ``id_col`` and ``label_col`` (1 toxic, 0 clean; rows with null take no part).

    A term is a word or word beginning in at least ``least_texts`` toxic texts whose odds there are
    ``least_odds`` times those in clean texts; see :func:`choose_terms` for overlapping ones.
    Two-word phrases that hold a term, but only in clean texts, become exceptions. The lexicon holds
    at most ``most_terms`` terms, those that tell most, and as many exceptions, the most frequent.
    """
    chosen = sample_per_label(labels.select(id_col, label_col), id_col, label_col, texts_per_label)
    texts = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)  # two labels' samples at most
    sample = StoredTables(docs.sparkSession).write(texts.select(label_col, text_col), "labelled")

    def starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                counts[int(label)].update(word_starts(text or ""))
        terms = list(counts[0].keys() | counts[1].keys())
        for at in range(0, len(terms), 50_000):
            part = terms[at : at + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.string()), *(pa.array([counts[k][t] for t in part], pa.int64()) for k in (0, 1))], names=["term", "clean", "toxic"])

    sizes = {int(label): n for label, n in sample.groupBy(label_col).count().collect()}  # two rows
    counts = sample.repartition(8).mapInArrow(starts, "term string, clean long, toxic long").groupBy("term").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = (F.col("toxic") + 0.5) / (sizes.get(1, 0) + 1.0) / ((F.col("clean") + 0.5) / (sizes.get(0, 0) + 1.0))
    found = counts.where((F.col("toxic") >= least_texts) & (odds >= least_odds)).withColumn("weight", F.log(odds))
    rows = found.orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term").limit(most_terms).collect()
    terms = choose_terms({r["term"]: (float(r["weight"]), r["toxic"]) for r in rows})

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(*(c.to_pylist() for c in batch.columns)):
                words = folded(text or "").split()
                hits = {k for k, w in enumerate(words) if any(w[:n] in terms for n in range(3, len(w) + 1))}
                pairs = {" ".join(words[k : k + 2]) for h in hits for k in (h - 1, h) if 0 <= k < len(words) - 1}
                if pairs:
                    yield pa.RecordBatch.from_arrays([pa.array(sorted(pairs), pa.string()), pa.array([int(label)] * len(pairs), pa.int64())], names=["phrase", "toxic"])

    around = sample.mapInArrow(phrases, "phrase string, toxic long").groupBy("phrase").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    exceptions = [r["phrase"] for r in around.where((F.col("toxic") == 0) & (F.col("n") >= least_texts)).orderBy(F.desc("n"), "phrase").limit(most_terms).collect()]

    model = ToxicityModel(terms, tuple(exceptions))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(model)
        for batch in batches:
            dense = [scorer.density(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.float64()), pa.array(dense, pa.float64())], names=["toxic", "density"])

    points = np.array([tuple(r) for r in sample.mapInArrow(measured, "toxic double, density double").collect()]).reshape(-1, 2)
    return ToxicityModel(terms, tuple(exceptions), fit_curve(points))


def fit_curve(points: np.ndarray, steps: int = 30, ridge: float = 0.0001) -> tuple[float, float]:
    """Logistic regression of (label, density) rows."""
    x = np.column_stack([np.ones(len(points)), np.log1p(points[:, 1])])
    y = points[:, 0]
    w = 1.0 / max(1, len(points))
    beta = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (w * (y - p)) - ridge * beta
        hessian = (x * (w * p * (1 - p))[:, None]).T @ x + ridge * np.eye(2)
        beta += np.linalg.solve(hessian, gradient)
    return float(beta[0]), float(beta[1])


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.7, keep: list[Column] | None = None) -> DataFrame:
    """The columns in ``keep`` (default: all), with ``score`` and ``predicted`` (1 from ``threshold``).

    Scores every whole text; a null text counts as empty. Repeated rows each give a row. Columns of
    ``docs`` that have one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the lexicon's size
    kept = keep if keep is not None else [docs[c] for c in docs.columns if c not in ("score", "predicted")]
    rows = docs.select(*kept, F.coalesce(text_col, F.lit("")).alias("_text"))
    names = [*rows.columns[:-1], "score", "predicted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(shared.value)
        for batch in batches:
            scores = np.array([scorer.score(text.as_py()) for text in batch.column(batch.num_columns - 1)])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64()), pa.array((scores >= threshold).astype(np.int32))], names=names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{schema}, score double, predicted int")
