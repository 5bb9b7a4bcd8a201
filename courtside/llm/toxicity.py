"""Toxicity scores from a string-kernel support vector machine.

Words are compared by the subsequences of three letters they share, with gaps
allowed at a discount, so an insult with letters put in or left out stays close
to its plain form. Words typical of toxic training documents are the landmarks
of a Nyström map; a sentence is the sum of its words in that map. The machine
learns from sentences: all of the clean documents, and of each toxic document
the sentence that looks worst so far. A document is as toxic as its worst
sentence.

Null and empty texts get the score of a text without any known insult. Words of
more than ``LONGEST`` letters are read as overlapping pieces of ``PIECE``. Rows
are judged one by one, so repeated rows get the same score; a column named
``score`` is replaced. An empty table gives no rows, and without toxic training
documents no text is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPREAD = re.compile(r"(?<!\S)(?:\w ){3,}\w(?!\S)")  # letters set apart by spaces
SENTENCE = re.compile(r"[.!?]+(?=\s|$)|\n")
INNER = re.compile(r"[\W_]+")
LONGEST, PIECE = 40, 12
ORDER, GAP = 3, 0.6
SHARPNESS = 4
REMEMBERED = 400_000


def shared_subsequences(a: np.ndarray, b: np.ndarray, order: int = ORDER, gap: float = GAP) -> np.ndarray:
    """Weight of the common subsequences of each pair of words, given as rows of character codes padded with zeros."""
    n, m = a.shape[1], b.shape[1]
    equal = ((a[:, :, None] == b[:, None, :]) & (a[:, :, None] > 0)) * gap**2
    before = np.ones((n + 1, m + 1, len(a)), np.float32)
    equal = np.ascontiguousarray(equal.transpose(1, 2, 0), np.float32)
    for _ in range(order - 1):
        now = np.zeros_like(before)
        for x in range(n):
            ending = np.zeros(len(a), np.float32)
            for y in range(m):
                ending = gap * ending + equal[x, y] * before[x, y]
                now[x + 1, y + 1] = gap * now[x, y + 1] + ending
        before = now
    return (equal * before[:n, :m]).sum(axis=(0, 1))


def _codes(words: list[str]) -> np.ndarray:
    width = max(map(len, words), default=1)
    return np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "replace"), np.uint32).reshape(len(words), width)


def _letters(codes: np.ndarray) -> np.ndarray:
    """The set of letters of each word as bits; characters may share a bit."""
    return np.bitwise_or.reduce(np.where(codes > 0, np.uint64(1) << (codes % 64).astype(np.uint64), np.uint64(0)), axis=1)


def _subsequences(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all subsequences of three letters in a word of ``length``, and their weights."""
    places = np.array(list(combinations(range(length), ORDER))).T
    return places, (GAP ** (places[-1] - places[0] + 1)).astype(np.float32)


def similarities(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Sharpened, normalised kernel of every word with every landmark; 0 where a word lacks over a third of a landmark's letters.

    The landmarks' subsequences are few, so a word's are looked up in a table of them.
    """
    result = np.zeros((len(words), len(landmarks)), np.float32)
    marks = _codes(landmarks)
    mark_letters, own = _letters(marks), shared_subsequences(marks, marks)
    alphabet = np.unique(marks[marks > 0])
    size = len(alphabet) + 1  # 0 is any letter that no landmark has

    def numbered(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(alphabet, codes), len(alphabet) - 1)
        letters = np.where(alphabet[at] == codes, at + 1, 0).astype(np.int32)
        a, b, c = (letters[:, place] for place in places)
        return np.where((a > 0) & (b > 0) & (c > 0), (a * size + b) * size + c, 0)

    found = [(numbered(marks[k : k + 1], places)[0], weight) for k, word in enumerate(landmarks) for places, weight in [_subsequences(len(word))]]
    # Entries of the table lie sorted by subsequence; ``entries`` has the place of the first one and their number.
    marks_of = np.repeat(np.arange(len(landmarks)), [len(numbers) for numbers, _ in found])
    subsequence, weights = (np.concatenate(column) for column in zip(*found))
    order = np.argsort(subsequence, kind="stable")
    marks_of, weights = marks_of[order], weights[order]
    many = np.bincount(subsequence, minlength=size**ORDER)
    first = many.cumsum() - many
    many[0] = 0

    lengths = np.array([len(word) for word in words])
    for length in range(ORDER, min(LONGEST, lengths.max(initial=0)) + 1):
        places, weight = _subsequences(length)
        same = np.flatnonzero(lengths == length)
        for start in range(0, len(same), step := max(400_000 // len(weight), 1)):
            chosen = same[start : start + step]
            codes = _codes([words[k] for k in chosen])
            near = 3 * np.bitwise_count(_letters(codes)[:, None] & mark_letters) >= 2 * np.bitwise_count(mark_letters)
            some = np.flatnonzero(near.any(axis=1))
            numbers = numbered(codes[some], places)
            word, place = np.nonzero(many[numbers])
            numbers = numbers[word, place]
            times = many[numbers]
            entry = np.repeat(first[numbers] - times.cumsum() + times, times) + np.arange(times.sum())
            cell = np.repeat(word * len(landmarks), times) + marks_of[entry]
            shared = np.bincount(cell, np.repeat(weight[place], times) * weights[entry], len(some) * len(landmarks)).reshape(len(some), len(landmarks))
            norm = np.sqrt(shared_subsequences(codes[some], codes[some])[:, None] * own)
            result[chosen[some]] = np.where(near[some], shared / np.maximum(norm, 1e-6), 0) ** SHARPNESS
    return result


def plain(word: str) -> str:
    return INNER.sub("", word)


def pieces(word: str) -> list[str]:
    """The word itself, or overlapping pieces of a very long one."""
    if len(word) <= LONGEST:
        return [word]
    word = plain(word)
    return [word[k : k + PIECE] for k in range(0, max(len(word) - PIECE, 0) + 1, PIECE // 3)]


def sentences(text: str | None) -> list[list[str]]:
    text = SPREAD.sub(lambda m: m[0].replace(" ", ""), (text or "").lower())
    return [[p for w in words for p in pieces(w)] for part in SENTENCE.split(text) if (words := part.split())]


@dataclass
class Model:
    landmarks: list[str]
    weights: np.ndarray  # of the similarities, with the Nyström map folded in
    slope: float
    offset: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        return similarities([plain(w) for w in words], self.landmarks) @ self.weights if self.landmarks else np.zeros(len(words))

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _typical_words(documents: list[list[list[str]]], toxic: np.ndarray, most: int, fewest: int = 5) -> list[str]:
    """Words whose odds of being in a toxic document are surely above those of a clean one, the surest first.

    The odds count less the fewer documents they rest on: 1.64 standard errors are taken off their logarithm.
    """
    counts: dict[str, list[int]] = {}
    for doc, label in zip(documents, toxic):
        for word in {plain(w) for sentence in doc for w in sentence}:
            counts.setdefault(word, [0, 0])[int(label)] += 1
    share = np.log((toxic.sum() + 1) / ((~toxic).sum() + 1))
    worth = {
        word: np.log((bad + 0.5) / (good + 0.5)) - share - 1.64 * np.sqrt(1 / (bad + 0.5) + 1 / (good + 0.5))
        for word, (good, bad) in counts.items() if len(word) >= ORDER and bad >= fewest
    }
    return sorted((w for w in worth if worth[w] > 0), key=lambda w: (-worth[w], w))[:most]


def _svm(rows: np.ndarray, labels: np.ndarray, cost: float = 10.0) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, both classes weighing the same.

    Each step solves the machine for the rows that lie inside the margin, until these stay the same.
    """
    rows = np.hstack([rows, np.ones((len(rows), 1), rows.dtype)])
    sign = np.where(labels, 1.0, -1.0).astype(rows.dtype)
    share = 2 * cost * np.where(labels, 0.5 / max(labels.sum(), 1), 0.5 / max((~labels).sum(), 1)).astype(rows.dtype)
    free = np.append(np.ones(rows.shape[1] - 1), 1e-6)  # the bias costs next to nothing
    weights, inside = np.zeros(rows.shape[1]), np.ones(len(rows), bool)
    for _ in range(50):
        weighted = rows[inside] * share[inside, None]
        weights = np.linalg.solve(np.diag(free) + weighted.T @ rows[inside], weighted.T @ sign[inside])
        before, inside = inside, sign * (rows @ weights) < 1
        if np.array_equal(before, inside) or not inside.any():
            break
    return weights


def _boundary(highest: np.ndarray, toxic: np.ndarray) -> float:
    """The decision value that separates the documents best; between two documents, nearer to the lower one."""
    values = np.unique(np.append(np.maximum(highest, 1e-3), 1e-3))
    at_most = lambda rows: np.searchsorted(np.sort(rows), values, side="right") / max(len(rows), 1)
    best = int((at_most(highest[~toxic]) - at_most(highest[toxic])).argmax())
    return float(np.sqrt(values[best] * values[min(best + 1, len(values) - 1)]))


def fit(texts: list[str | None], toxic: np.ndarray, max_landmarks: int = 96) -> Model:
    documents = [sentences(text) for text in texts]
    landmarks = _typical_words(documents, toxic, max_landmarks)
    if not landmarks:
        return Model([], np.zeros(0), 1.0, -3.0)
    values, vectors = np.linalg.eigh(similarities(landmarks, landmarks).astype(float))
    keep = values > 1e-3
    nystroem = (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32)
    distinct = list({w for doc in documents for s in doc for w in s})
    number = {word: k for k, word in enumerate(distinct)}
    near = similarities([plain(w) for w in distinct], landmarks)
    rows = np.array([near[[number[w] for w in s]].sum(axis=0) for doc in documents for s in doc])
    owner = np.repeat(np.arange(len(documents)), [len(doc) for doc in documents])
    scores, mapped = rows.sum(axis=1), rows @ nystroem
    for _ in range(3):
        order = np.lexsort((-scores, owner))
        worst = order[np.diff(owner[order], prepend=-1) != 0]  # of each document
        chosen = np.concatenate([np.nonzero(~toxic[owner])[0], worst[toxic[owner[worst]]]])
        weights = _svm(mapped[chosen], toxic[owner[chosen]])
        scores = mapped @ weights[:-1]
    highest = np.zeros(len(documents))
    np.maximum.at(highest, owner, scores)
    cut = _boundary(highest, toxic)
    return Model(landmarks, nystroem @ weights[:-1], 3 / cut, -3.0)


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 1_500) -> Model:
    """Fit on at most ``max_documents`` toxic and as many clean documents, chosen by a hash of their id."""
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", (F.col("toxic") == 1).alias("__toxic"))
    order = (F.xxhash64("doc_id"), "doc_id")
    chosen = known.where("__toxic").orderBy(*order).limit(max_documents).union(known.where("not __toxic").orderBy(*order).limit(max_documents))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "__toxic").collect()
    rows.sort(key=lambda row: (row["text"] or "", row["__toxic"]))
    return fit([row["text"] for row in rows], np.array([row["__toxic"] for row in rows], bool))


def with_toxicity(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, over the whole text of every document."""
    class Scores(dict):
        """Numbers words in the order in which they are first asked for."""

        def __missing__(self, word: str) -> int:
            self[word] = number = len(self)
            return number

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, values = Scores(), np.zeros(0)
        for batch in batches:
            worst = np.zeros(len(batch))
            for start in range(0, len(batch), 256):
                if len(known) > REMEMBERED:
                    known, values = Scores(), np.zeros(0)
                docs = [sentences(value.as_py()) for value in batch[start : start + 256]]
                numbers = [[[known[w] for w in s] for s in doc] for doc in docs]
                if len(known) > len(values):
                    values = np.concatenate([values, model.word_scores(list(known)[len(values):])])
                for k, doc in enumerate(numbers, start):
                    if doc:
                        sizes = np.array([len(s) for s in doc])
                        flat = values[np.concatenate(doc)]
                        worst[k] = max(0.0, np.add.reduceat(flat, np.cumsum(sizes) - sizes).max())
            yield pa.array(model.probability(worst))

    return docs.withColumn("score", score(text))
