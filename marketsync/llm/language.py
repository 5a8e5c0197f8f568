"""Language identification by cross-parsing.

A suffix automaton of each language's training text knows every string that the text contains. A
document is cut, from left to right, into the longest phrases that the training text contains. In
its own language it falls into few, long phrases. A phrase costs the logarithm of the length of the
training text, as many bits as it takes to point into it; a symbol that the training text lacks is a
phrase of its own and costs as much as in the longest one. The language with the least cost wins.

Frequent letters are one symbol each. All others are written as digits of their code point, so that
scripts of thousands of letters are told apart without a table entry for every letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsync.llm.sampling import sample_per_label

PAD, RARE, GAP = 0, 1, 2
#: Rare letters are written as this many digits of this many bits, enough for every letter's code.
DIGITS, DIGIT_BITS = 4, 5
#: Symbols are parsed in pieces of this many, side by side; each border adds one phrase at most.
PIECE = 512
CHARS_AT_ONCE = 2_000_000


class LanguageModel:
    """Suffix automata of one text per language, as tables of state and symbol to next state.

    Languages whose text holds no letter are left out, as nothing can be learned from them.
    """

    def __init__(self, texts: dict[str, str], most_symbols: int = 60):
        letters = Counter(lower_letter(char) for text in texts.values() for char in text if char.isalpha())
        common = sorted(letters, key=lambda c: (-letters[c], c))[:most_symbols]
        self.first_digit = GAP + 1 + len(common)
        self.symbols = {c: GAP + 1 + i for i, c in enumerate(common)}
        self.width = self.first_digit + (1 << DIGIT_BITS)
        self.languages = sorted(lang for lang, text in texts.items() if any(map(str.isalpha, text)))
        trained = [self.to_symbols(texts[lang])[0] for lang in self.languages]
        self.tables = [suffix_automaton(symbols, self.width) for symbols in trained]
        self.costs = np.array([np.log2(len(symbols) + 2) for symbols in trained])

    def char_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """The symbol of every code point (all but letters are gaps), and its code in lower case."""
        if not hasattr(self, "_chars"):
            symbols, codes = np.full(0x110000, GAP, np.uint8), np.zeros(0x110000, np.int32)
            for code in range(0x110000):
                if chr(code).isalpha():
                    char = lower_letter(chr(code))
                    symbols[code], codes[code] = self.symbols.get(char, RARE), ord(char)
            self._chars = symbols, codes
        return self._chars

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_chars"}

    def to_symbols(self, *texts: str) -> list[np.ndarray]:
        """Each text as symbols, with one gap between words."""
        table, lower = self.char_tables()
        out = []
        for text in texts:
            chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
            symbols = table[chars]
            keep = symbols != GAP
            keep[1:] |= symbols[:-1] != GAP
            symbols, chars = symbols[keep], chars[keep]
            rare = symbols == RARE
            if rare.any():
                widths = np.where(rare, DIGITS, 1)
                place = np.repeat(np.arange(len(symbols)), widths)
                digit = np.arange(len(place)) - np.repeat(widths.cumsum() - widths, widths)
                digits = (lower[chars[place]] >> (DIGIT_BITS * digit)) & ((1 << DIGIT_BITS) - 1)
                symbols = np.where(rare[place], self.first_digit + digits, symbols[place]).astype(np.uint8)
            out.append(symbols)
        return out

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By text and language, the phrases and how many of them are lacking symbols; letters by text."""
        symbols = self.to_symbols(*texts)
        lengths = np.array([len(s) for s in symbols], np.int64)
        pieces = -(-lengths // PIECE)
        grid = np.zeros((int(pieces.sum()), PIECE), np.uint8)
        flat, at = grid.reshape(-1), 0
        for s, n in zip(symbols, pieces):
            flat[at : at + len(s)] = s
            at += int(n) * PIECE
        owner = np.repeat(np.arange(len(texts)), pieces)
        columns = np.ascontiguousarray(grid.T).astype(np.int32)
        used = np.array([np.bincount(s, minlength=self.width) for s in symbols], np.int64).reshape(-1, self.width)
        found, lacking = np.zeros((2, len(texts), len(self.tables)), np.int64)
        for k, table in enumerate(self.tables):
            between = len(table) - self.width  # the state before a phrase
            starts = np.where(table[: self.width] < 0, between, table[: self.width])
            state, count = np.full(len(grid), between, np.int32), np.zeros(len(grid), np.int64)
            for column in columns:
                after = table[state + column]
                broken = after < 0
                count += broken
                state = np.where(broken, starts[column], after)
            np.add.at(found[:, k], owner, count)
            lacking[:, k] = used[:, starts == between].sum(axis=1)
        return found, lacking, lengths - used[:, GAP]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and a confidence from 0 to 1; ``und`` and 0 without letters or languages."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        found, lacking, letters = self.phrases(texts)
        cost = np.maximum((found - lacking) * self.costs + lacking * self.costs.max(), 1.0)
        near = (cost.min(axis=1, keepdims=True) / cost) ** 8
        best = cost.argmin(axis=1)
        score = near.max(axis=1) / near.sum(axis=1)
        return [self.languages[b] if n else "und" for b, n in zip(best, letters)], np.where(letters > 0, score, 0.0)


def lower_letter(char: str) -> str:
    """The letter in lower case, without the marks that some letters gain there."""
    return char.lower()[0]


def suffix_automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Transitions of the suffix automaton of a text, state 0 first.

    Entry ``state + symbol`` is the next state or -1; states are multiples of ``width``, and
    ``PAD`` stays where it is. The last state has no way on: it stands between two phrases.
    """
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols.tolist():
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            target = steps[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[new] = copy
                while at >= 0 and steps[at].get(symbol) == target:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
    steps.append({})
    table = np.full((len(steps), width), -1, np.int32)
    for state, found in enumerate(steps):
        for symbol, target in found.items():
            table[state, symbol] = target * width
        table[state, PAD] = state * width
    return table.reshape(-1)


def train_language_model(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, texts_per_language: int = 40, chars_per_text: int = 800) -> LanguageModel:
    """A model of a bounded sample: ``texts_per_language`` texts, and a passage of ``chars_per_text`` of each.

    Passages begin at a place that a hash of the id picks, anywhere in the text. Texts without a
    label take no part; without any labelled text the model knows no language.
    """
    rows = labelled.where(F.length(F.trim(text_col)) > 0).select(id_col, lang_col, text_col)
    sample = sample_per_label(rows, id_col, lang_col, texts_per_language)
    texts: dict[str, list[str]] = {}
    places = F.greatest(F.char_length(text_col) - chars_per_text, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(id_col, F.lit("passage")), places) + 1).cast("int")
    for lang, text in sample.select(lang_col, F.substring(F.col(text_col), start, F.lit(chars_per_text))).orderBy(id_col).collect():
        texts.setdefault(lang, []).append(text)
    return LanguageModel({lang: "\n".join(parts) for lang, parts in texts.items()})


def with_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text", keep: list[Column] | None = None) -> DataFrame:
    """``id_col``, the columns in ``keep``, ``lang_pred`` and ``score`` for every whole text.

    Texts that are null or hold no letter get ``und`` and 0. Ties go to the language that comes
    first by code point. Repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training sample
    rows = docs.select(F.col(id_col), *(keep or []), F.coalesce(text_col, F.lit("")).alias("_text"))
    names = [*rows.columns[:-1], "lang_pred", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, chars = batch.column(batch.num_columns - 1), 0, 0
            part: list[str] = []
            for i in range(batch.num_rows):
                part.append(texts[i].as_py())
                chars += len(part[-1])
                if chars >= CHARS_AT_ONCE or i + 1 == batch.num_rows:
                    langs, scores = shared.value.predict(part)
                    kept = batch.slice(start, len(part)).columns[:-1]
                    yield pa.RecordBatch.from_arrays([*kept, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=names)
                    start, chars, part = i + 1, 0, []

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double")
