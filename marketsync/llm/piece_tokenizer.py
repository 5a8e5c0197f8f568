"""Exact encoding and decoding with a byte-pair SentencePiece model, by backtracking.

Training such a model yields merges; encoding by replaying them costs a priority queue per text.
Here an Aho-Corasick automaton gives the longest piece that starts at each character. The encoder
takes longest pieces from left to right, accepts a piece only if it can stand after the piece
before (merging the text of both again gives just these two), and otherwise tries shorter ones. A
bit per position remembers where no continuation exists, so no position is tried twice. The pieces
found this way are the ones that merging gives.

No piece has a space mark after another character, so text is encoded word by word, and frequent
words are kept in a cache of bounded size.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A word with the spaces before it, spaces at the end of a line, or a line feed.
CHUNKS = re.compile(" *[^ \n]+| +|\n")


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary of a byte-pair model: each piece with its id and its merge order (0 merges first)."""

    pieces: dict[str, tuple[int, int]]
    texts: list[str | bytes]  # by id; a byte piece as bytes, a control piece as the empty text
    byte_ids: tuple[int, ...]
    end_id: int
    dummy_prefix: bool


def read_piece_model(path: str) -> PieceModel:
    """Read a SentencePiece model file.

    Raises ``ValueError`` for models that this encoder does not cover: other model types, text
    normalisation, no byte pieces, or pieces with a space mark after another character.
    """
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        proto.ParseFromString(file.read())
    norm = proto.normalizer_spec
    kinds = proto.SentencePiece
    if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
        raise ValueError(f"{path}: not a byte-pair model with byte pieces")
    if norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.escape_whitespaces:
        raise ValueError(f"{path}: the model normalises text")
    normal = [(i, p) for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL]
    if any(p.type == kinds.USER_DEFINED for p in proto.pieces) or any(re.search(f"[^{SPACE}]{SPACE}", p.piece) for _, p in normal):
        raise ValueError(f"{path}: pieces that span words")
    order = {score: k for k, score in enumerate(sorted({p.score for _, p in normal}, reverse=True))}
    texts: list[str | bytes] = [""] * len(proto.pieces)
    byte_ids = []
    for i, p in enumerate(proto.pieces):
        if p.type == kinds.BYTE:
            texts[i] = bytes([int(p.piece[3:5], 16)])
            byte_ids.append(i)
        elif p.type == kinds.NORMAL:
            texts[i] = p.piece
        elif p.type == kinds.UNKNOWN:
            texts[i] = " ⁇ "
    return PieceModel({p.piece: (i, order[p.score]) for i, p in normal}, texts, tuple(byte_ids), proto.trainer_spec.eos_id, norm.add_dummy_prefix)


class PieceEncoder:
    """Encodes and decodes texts with a :class:`PieceModel`; one per Python process."""

    def __init__(self, model: PieceModel, cached_words: int = 400_000):
        import ahocorasick

        self.model = model
        self._automaton = ahocorasick.Automaton()
        self._single = {text: piece for text, (piece, _) in model.pieces.items() if len(text) == 1}
        for text, (piece, _) in model.pieces.items():
            if len(text) > 1:
                self._automaton.add_word(text, (piece, len(text) - 1))
        self._automaton.make_automaton()
        self._lengths = [len(text) for text in model.texts]
        self._shorter = [self._longest_start(text) if isinstance(text, str) else -1 for text in model.texts]
        self._fits: dict[int, bool] = {}
        self._edges: dict[int, tuple[list, list]] = {}
        self._longest_run = max((len(t) for t in model.pieces if t.strip(SPACE) == ""), default=1)
        self._names = [str(i) for i in range(len(model.texts))]
        self._bytes = {str(i): t if isinstance(t, bytes) else t.replace(SPACE, " ").encode() for i, t in enumerate(model.texts)}
        self._words = _Cache(self._encode_chunk, cached_words)

    def encode(self, text: str) -> str:
        """The ids of ``text`` and the end id, in decimal, joined by spaces."""
        marked = text.replace(SPACE, " ")
        if text and self.model.dummy_prefix:
            marked = " " + marked
        return " ".join([*map(self._words.__getitem__, CHUNKS.findall(marked)), self._names[self.model.end_id]])

    def decode(self, ids: str) -> str:
        """The text that ids, as :meth:`encode` gives them, stand for."""
        text = b"".join(map(self._bytes.__getitem__, ids.split(" "))).decode(errors="replace")
        return text[1:] if self.model.dummy_prefix and text.startswith(" ") else text

    def _encode_chunk(self, chunk: str) -> str:
        """Ids of one word with its leading spaces.

        Pieces of spaces alone merge after all others, from the left, so the run of spaces that
        the word itself does not take falls into longest pieces.
        """
        word = chunk.lstrip(" ")
        spaces = len(chunk) - len(word)
        ids = self._encode_word(SPACE + word if spaces else word) if word else []
        if spaces and word:
            if self.model.texts[ids[0]] == SPACE:
                ids = ids[1:]
            else:
                spaces -= 1
        if spaces:
            full, rest = divmod(spaces, self._longest_run)
            runs = [SPACE * self._longest_run] * full + [text for _, text, _ in self._merges(SPACE * rest)[1]]
            ids = [self.model.pieces[run][0] for run in runs] + ids
        names = self._names
        return " ".join([names[i] for i in ids])

    def _encode_word(self, word: str) -> list[int]:
        longest = [*map(self._single.get, word), -1]
        for end, (piece, before) in self._automaton.iter(word):
            longest[end - before] = piece  # ends only grow, so the longest piece stays
        if None not in longest:
            return self._backtrack(longest, 0, len(word))
        ids: list[int] = []
        start = 0
        for at, char in enumerate(word):
            if char not in self._single:  # no piece reaches over this character
                ids += self._backtrack(longest, start, at) + [self.model.byte_ids[b] for b in char.encode()]
                start = at + 1
        return ids + self._backtrack(longest, start, len(word))

    def _backtrack(self, longest: list[int | None], start: int, stop: int) -> list[int]:
        lengths, shorter, fits, ids = self._lengths, self._shorter, self._fits, []
        n_pieces = len(lengths)
        failed = 0  # a bit for each position from which no pieces lead to the end
        at = start
        piece = longest[at]
        while at < stop:
            end = at + lengths[piece]
            if end <= stop and not (failed and failed >> (end - start) & 1):
                if ids:
                    key = ids[-1] * n_pieces + piece
                    fit = fits.get(key)
                    if fit is None:
                        fit = fits[key] = self._fit(ids[-1], piece)
                else:
                    fit = True
                if fit:
                    ids.append(piece)
                    at = end
                    piece = longest[end]
                    continue
            if shorter[piece] >= 0:
                piece = shorter[piece]
            else:
                failed |= 1 << (at - start)
                piece = ids.pop()
                at -= lengths[piece]
        return ids

    def _longest_start(self, text: str) -> int:
        """The longest shorter piece that a piece's text starts with, or -1."""
        pieces = self.model.pieces
        return next((pieces[text[:n]][0] for n in range(len(text) - 1, 0, -1) if text[:n] in pieces), -1)

    def _fit(self, left: int, right: int) -> bool:
        """Whether merging the text of both pieces again gives just these two.

        Only what touches the border can differ from merging each piece alone: it replays which
        part of the left piece ends there and which part of the right piece starts there, and
        looks for a merge across the border that comes before the next change on either side.
        """
        ends, starts = self._border_parts(left)[1], self._border_parts(right)[0]
        pieces, i, j = self.model.pieces, 0, 0
        while True:
            (end, end_until), (start, start_until) = ends[i], starts[j]
            across = pieces.get(end + start)
            if across and across[1] < end_until and across[1] <= start_until:  # equal merges run from the left
                return False
            if end_until == start_until == _NEVER:
                return True
            if end_until <= start_until:
                i += 1
            else:
                j += 1

    def _border_parts(self, piece: int) -> tuple[list, list]:
        """The parts that start and that end a piece while it is merged from its characters, each
        with the latest merge that runs before it grows."""
        if piece not in self._edges:
            text = self.model.texts[piece]
            steps, _ = self._merges(text)
            found = []
            for first in (True, False):
                part, latest, parts = text[0] if first else text[-1], -1, []
                for order, at, merged in steps:
                    latest = max(latest, order)
                    if at == 0 if first else at + len(merged) == len(text):
                        parts.append((part, latest))
                        part, latest = merged, -1
                found.append([*parts, (part, _NEVER)])
            self._edges[piece] = found[0], found[1]
        return self._edges[piece]

    def _merges(self, text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, str, int]]]:
        """Merge a piece's text from its characters, earliest merge first and from the left.

        Returns the steps (merge order, position, merged text) and the parts left at the end
        (position, text, length).
        """
        pieces, steps = self.model.pieces, []
        parts = [(i, c, 1) for i, c in enumerate(text)]
        while True:
            pairs = [(found[1], k) for k in range(len(parts) - 1) if (found := pieces.get(parts[k][1] + parts[k + 1][1]))]
            if not pairs:
                return steps, parts
            order, k = min(pairs)
            at, merged = parts[k][0], parts[k][1] + parts[k + 1][1]
            parts[k : k + 2] = [(at, merged, len(merged))]
            steps.append((order, at, merged))


#: Later than every merge.
_NEVER = 1 << 60


class _Cache(dict):
    """Computes missing values; keeps short keys only and starts anew when ``most`` are kept."""

    def __init__(self, make, most: int):
        super().__init__()
        self._make, self._most = make, most

    def __missing__(self, key: str) -> str:
        value = self._make(key)
        if len(key) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[key] = value
        return value


_ENCODERS: dict[str, PieceEncoder] = {}


def tokenized(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns ``id_col``, ``ids`` (array of int, with the end id) and ``decoded``, the text that
    the ids stand for. A null text counts as empty: its only id is the end id. Repeated rows each give a row; other columns are ignored. The model
    file is read once, where the job starts.
    """
    return _encoded(docs, model_path, id_col, text_col, True)


def token_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`tokenized`, but only ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text."""
    return _encoded(docs, model_path, id_col, text_col, False)


def _encoded(docs: DataFrame, model_path: str, id_col: str, text_col: str, whole: bool) -> DataFrame:
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_piece_model(model_path))  # bounded by the vocabulary
    name = uuid.uuid4().hex
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ENCODERS:
            _ENCODERS.clear()
            _ENCODERS[name] = PieceEncoder(model.value)
        encoder = _ENCODERS[name]
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                out: list[tuple] = []
                for text in rows.column(1):
                    ids = encoder.encode(text.as_py())
                    decoded = encoder.decode(ids)
                    if whole:
                        out.append((np.fromstring(ids, np.int32, sep=" "), decoded))
                    else:
                        out.append((ids.count(" ") + 1, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
                kinds = (pa.list_(pa.int32()), pa.string()) if whole else (pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(0), *(pa.array(c, t) for c, t in zip(zip(*out), kinds))], names=names)

    names = [id_col, "ids", "decoded"] if whole else [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
    kinds = ["array<int>", "string"] if whole else ["bigint", "string", "string"]
    schema = ", ".join(f"`{n}` {t}" for n, t in zip(names, [rows.schema["_id"].dataType.simpleString(), *kinds]))
    return rows.mapInArrow(run, schema)
