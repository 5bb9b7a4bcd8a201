"""SentencePiece BPE encoding and decoding with vectorised merge rounds.

No piece of the vocabulary crosses from a word into the space before the next
one, so each distinct word of a batch is encoded once. All words are merged at
the same time: flat arrays hold their symbols, every round finds the
best-ranked pair of each word, merges its occurrences from the left, and closes
the gaps, until no pair is left in the vocabulary.

Null and empty texts have no ids and decode to an empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
NONE = np.iinfo(np.int32).max
# Texts are taken in parts of about so many characters, and so many distinct words are remembered, to bound a worker's memory.
PART_CHARS = 1_000_000
KNOWN_WORDS = 200_000


class Pieces:
    """The vocabulary as arrays: merges by symbol pair, ids by symbol, bytes by id."""

    def __init__(self, pieces: list[tuple[str, float, int]], unknown: int):
        normal = {piece: k for k, (piece, _, kind) in enumerate(pieces) if kind == 1}
        ranks = {piece: rank for rank, piece in enumerate(sorted(normal, key=lambda p: -pieces[normal[p]][1]))}
        letters = sorted(set(chain.from_iterable(normal)) - normal.keys())
        symbols = normal | {letter: len(pieces) + k for k, letter in enumerate(letters)}
        self.letters = {piece: k for piece, k in symbols.items() if len(piece) == 1}
        self.base = len(pieces) + len(letters)  # characters beyond the vocabulary follow as base + code point
        self.n_pieces = len(pieces)
        self.by_point = self.base + np.arange(0x110000)
        self.by_point[[ord(letter) for letter in self.letters]] = list(self.letters.values())
        merges = sorted(
            (symbols[piece[:cut]] * self.base + symbols[piece[cut:]], ranks[piece], k)
            for piece, k in normal.items() for cut in range(1, len(piece))
            if piece[:cut] in symbols and piece[cut:] in symbols
        )
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*merges))
        # Merging all occurrences at once is only safe if no pair with the new symbol ranks before it.
        first = np.full(self.base, NONE, np.int64)
        for side in (self.keys // self.base, self.keys % self.base):
            np.minimum.at(first, side, self.ranks)
        self.at_once = first[self.merged] > self.ranks
        self.byte_ids = np.full(256, unknown)
        surfaces = []
        for k, (piece, _, kind) in enumerate(pieces):
            if kind == 6:
                self.byte_ids[int(piece[3:5], 16)] = k
            surfaces.append(bytes([int(piece[3:5], 16)]) if kind == 6 else " ⁇ ".encode() if kind == 2 else b"" if kind == 3
                            else piece.replace(SPACE, " ").encode())
        self.sizes = np.array([len(s) for s in surfaces])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.surface = np.frombuffer(b"".join(surfaces), np.uint8)

    @classmethod
    def load(cls, path: str) -> Pieces:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        pieces = [(p.piece, p.score, p.type) for p in model.pieces]
        if (model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
                or any(kind in (4, 5) or kind == 1 and SPACE in piece.lstrip(SPACE) for piece, _, kind in pieces)):
            raise ValueError(f"{path}: only BPE models without normalisation, own symbols and pieces across words are supported")
        return cls(pieces, model.trainer_spec.unk_id)

    def _lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Row of each pair in the merge table, -1 if it has none."""
        inside = (left < self.base) & (right < self.base)
        keys = np.where(inside, left * self.base + right, -1)
        rows = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[rows] == keys, rows, -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one flat array, and the number of ids of each."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.by_point[points]
        word = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rows = self._pairs(symbols, word)
        while len(symbols):
            ranks = np.where(rows >= 0, self.ranks[rows], NONE)
            starts = np.nonzero(np.diff(word, prepend=-1))[0]
            counts = np.diff(starts, append=len(word))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), counts)
            over = lowest == NONE
            if over.any():
                done.append((word[over], symbols[over]))
                symbols, word, rows, ranks, lowest = (x[~over] for x in (symbols, word, rows, ranks, lowest))
                if not len(symbols):
                    break
            at = np.nonzero(ranks == lowest)[0]
            # In a run of overlapping pairs every second one merges; where order matters, the first of the word only.
            fresh = np.diff(at, prepend=-2) != 1
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            first = np.diff(word[at], prepend=-1) != 0
            at = at[np.where(self.at_once[rows[at]], (np.arange(len(at)) - run) % 2 == 0, first)]
            symbols[at] = self.merged[rows[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            now = (np.cumsum(keep) - 1)[at]
            symbols, word, rows = symbols[keep], word[keep], rows[keep]
            changed = np.concatenate([now, now[now > 0] - 1])
            rows[changed] = self._pairs(symbols, word, changed)
        if not done:
            return np.empty(0, np.int32), np.zeros(len(words), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._to_ids(word[order], symbols[order], len(words))

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        rows = self._lookup(symbols[at], symbols[after])
        rows[(word[at] != word[after]) | (after == at)] = -1
        return rows

    def _to_ids(self, word: np.ndarray, symbols: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the ids of their UTF-8 bytes."""
        strange = np.nonzero(symbols >= self.n_pieces)[0]
        if len(strange):
            names = {k: letter for letter, k in self.letters.items()}
            spelled = [
                self.byte_ids[list((names.get(s) or chr(s - self.base)).encode("utf-8", "replace"))] for s in symbols[strange].tolist()
            ]
            sizes = np.ones(len(symbols), np.int64)
            sizes[strange] = [len(s) for s in spelled]
            word, symbols, odd = np.repeat(word, sizes), np.repeat(symbols, sizes), np.repeat(symbols >= self.n_pieces, sizes)
            symbols[odd] = np.concatenate(spelled)
        return symbols.astype(np.int32), np.bincount(word, minlength=n)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space put before the first word."""
        text = self.surface[ranges(self.starts[ids], self.sizes[ids])].tobytes().decode("utf-8", "replace")
        return text[1:] if text[:1] == " " and len(ids) and self.surface[self.starts[ids[0]]] == 32 else text


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after another."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


class Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts, remembering the words it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self._forget()

    def _forget(self) -> None:
        self.known = Numbered()
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one flat array, and the number of ids of each."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        words = [WORD.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        before = len(self.known)
        at = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if len(self.known) > before:
            ids, sizes = self.pieces.encode_words(list(islice(self.known, before, None)))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        sizes = self.sizes[at]
        ids = self.ids[ranges((np.cumsum(self.sizes) - self.sizes)[at], sizes)]
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(counts)]
        return ids, np.diff(ends, prepend=0)


def _parts(texts: Iterable[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= PART_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def with_ids(docs: DataFrame, model: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the piece ids of every whole text, without begin and end ids. ``model`` is read where this is called."""
    pieces = Pieces.load(model)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(pieces)
        for batch in batches:
            values, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
            for part in _parts(value.as_py() or "" for value in batch):
                for kept, new in zip((values, sizes), encoder.encode(part)):
                    kept.append(new)
            yield pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()), pa.array(np.concatenate(values)))

    return docs.withColumn(ids, encode(text))


def with_text(docs: DataFrame, model: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the text that an array of piece ids stands for. Null ids stand for an empty text."""
    pieces = Pieces.load(model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([pieces.decode(row.values.to_numpy(zero_copy_only=False)) if row.is_valid else "" for row in lists], pa.string())

    return docs.withColumn(text, decode(ids))
