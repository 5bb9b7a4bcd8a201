"""Removes passages that an earlier document already holds.

A passage repeats if a window of consecutive words also starts in a document
with a smaller id. Comparing every window would shuffle as many rows as the
corpus has words. Instead each window is filed under its rarest-looking short
phrase, chosen by hash and therefore the same wherever the window occurs;
neighbouring windows mostly share it and travel as one row. Equal stretches are
folded inside each batch before the shuffle, so a passage that a third of all
documents share sends one row per batch.

A short line that many documents hold in different surroundings would gather all
its windows in one place. Such common phrases are looked up beforehand, and their
windows are filed one by one under a hash of the whole window. A sample of the
documents is enough for that: it decides where windows meet, not which repeat.

Windows are equal if a 56-bit hash of all their words and a 64-bit one of what they
are filed under, from a second family of hashes, both are. Few windows share a phrase
that is not common, so a chance match is not to be expected in any corpus.
Null text has no words. A document without an id is kept whole and
does not count as earlier. Rows with equal ids are one document: what repeats
at a place in one of them is removed at that place in all.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PHRASE = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)
KEY_BYTES = 7  # of a window's hash that are compared, beside the whole hash of what it is filed under
PART_BYTES = 16_000_000  # of texts in which equal stretches are folded before the shuffle
STEP_BYTES = 1_000_000  # of texts whose words are hashed at once, which takes some twenty times their size
SENT_ROWS = 50_000
SAMPLED = 16  # one document in so many is searched for common phrases
COMMON = 64  # stretches of a phrase in the sample that make it common
MOST_COMMON = 100_000


def _rolling(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` words, joined from runs of powers of two."""
    done, size, power, run = None, 0, hashes, 1
    while length:
        if length & 1:
            if done is None:
                done = power
            else:
                n = len(hashes) - size - run + 1
                done = done[:n] * np.uint64(pow(int(BASE), run, 2**64)) + power[size : size + n]
            size += run
        length >>= 1
        if length:
            power = power[:-run] * np.uint64(pow(int(BASE), run, 2**64)) + power[run:]
            run *= 2
    return done


def _stretches(ids: np.ndarray, texts: pa.Array, window: int, common: np.ndarray) -> dict[str, np.ndarray] | None:
    """Runs of windows with the same phrase: document, first word, number of windows, phrase, and a check value over all words.

    Also the hash of each window. Windows under a ``common`` phrase are runs of their own, with a hash of the window as phrase.
    """
    words = [(text or b"").split() for text in texts.to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    if sizes.sum() < window:
        return None
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for doc in words for w in doc), np.uint64, sizes.sum())
    row = np.repeat(np.arange(len(words)), sizes)
    del words
    first = np.cumsum(sizes) - sizes
    windows = _rolling(hashes, window)
    hashes = (hashes ^ hashes >> np.uint64(29)) * MIX
    hashes ^= hashes >> np.uint64(32)
    phrases, second = _rolling(hashes, PHRASE), _rolling(hashes, window)
    del hashes
    order = phrases * MIX
    order ^= order >> np.uint64(32)
    at = np.nonzero(row[: len(windows)] == row[window - 1 :])[0]
    if not len(at):
        return None
    lowest, chosen = order[at], at.copy()
    for k in range(1, window - PHRASE + 1):
        other = order[at + k]
        lower = other < lowest
        lowest[lower], chosen[lower] = other[lower], at[lower] + k
    starts = np.nonzero((np.diff(chosen, prepend=-1) != 0) | (np.diff(at, prepend=-2) != 1))[0]
    alone = np.isin(phrases[chosen[starts]], common)
    if alone.any():
        each = np.repeat(alone, np.diff(starts, append=len(at)))
        single = each.copy()
        each[starts] = True
        starts = np.nonzero(each)[0]
        alone = single[starts]
    count = np.diff(starts, append=len(at))
    return {
        "doc": ids[row[at[starts]]], "start": at[starts] - first[row[at[starts]]], "count": count,
        "phrase": np.where(alone, second[at[starts]], phrases[chosen[starts]]),
        "check": second[at[starts]] * BASE + second[at[starts + count - 1]], "windows": windows[at],
    }


def _all_stretches(ids: np.ndarray, texts: pa.Array, window: int, common: np.ndarray, columns: list[str]) -> dict[str, np.ndarray]:
    """These columns of the stretches of many texts, found a few texts at a time. Empty if there are none."""
    found = {name: [] for name in columns}
    for some in _parts([pa.RecordBatch.from_arrays([ids, texts], ["doc_id", "text"])], STEP_BYTES):
        stretches = _stretches(*some, window, common)
        if stretches is not None:
            for name in columns:
                found[name].append(stretches[name])
    return {name: np.concatenate(found.pop(name)) for name in columns} if found[columns[0]] else {}


def common_phrases(docs: DataFrame, window: int) -> np.ndarray:
    """Hashes of the phrases under which the most windows would meet, from a sample of the documents (doc_id, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _parts(batches, PART_BYTES):
            found = _all_stretches(ids, texts, window, np.empty(0, np.uint64), ["phrase"])
            if found:
                phrases, counts = np.unique(found["phrase"], return_counts=True)
                yield pa.RecordBatch.from_arrays([phrases.view(np.int64), counts], ["phrase", "n"])

    counted = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLED)) == 0).mapInArrow(count, "phrase long, n long")
    often = counted.groupBy("phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON)
    return np.array([row.phrase for row in often.orderBy(F.desc("n"), "phrase").limit(MOST_COMMON).collect()], np.int64).view(np.uint64)


def _parts(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Ids and texts of neighbouring documents, about ``size`` bytes at a time."""
    for batch in batches:
        ids, texts = batch.column(0).to_numpy(), batch.column(1)
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64)
        cuts = np.nonzero(np.diff((np.cumsum(sizes) - sizes) // size, prepend=-1))[0]
        for start, end in zip(cuts, [*cuts[1:], len(ids)]):
            yield ids[start:end], texts[start:end]


def _file(batches: Iterator[pa.RecordBatch], window: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows for the shuffle. A stretch that a smaller document of the same part holds is settled here: all its windows repeat."""
    for ids, texts in _parts(batches, PART_BYTES):
        found = _all_stretches(ids, texts, window, common, ["doc", "start", "count", "phrase", "check", "windows"])
        if not found:
            continue
        doc, count, phrase = found["doc"], found["count"], found["phrase"]
        begin = np.cumsum(count) - count
        whole = (found["windows"][begin] * BASE + found["windows"][begin + count - 1]) * MIX + count.astype(np.uint64)
        _, one, same = np.unique(whole, return_index=True, return_inverse=True)
        lowest = np.full(len(one), np.iinfo(np.int64).max)
        np.minimum.at(lowest, same, doc)
        lowest[same[found["check"] != found["check"][one[same]]]] = np.iinfo(np.int64).max  # different words after all
        settled = doc > lowest[same]
        for k in range(0, len(doc), SENT_ROWS):
            part = slice(k, k + SENT_ROWS)
            over, n, whose = settled[part], count[part], doc[part]
            windows = found["windows"][begin[k] : begin[k] + n.sum()][np.repeat(~over, n)]
            keys = np.ascontiguousarray(windows.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES])
            ends = np.concatenate([[0], np.cumsum(np.where(over, 0, n * KEY_BYTES))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                np.where(over, whose.astype(np.uint64) * MIX, phrase[part]).view(np.int64), whose, found["start"][part].astype(np.int32),
                np.where(over, (1 << n) - 1, 0).astype(np.int32),
                pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(ends), pa.py_buffer(keys)]),
            ], ["phrase", "doc_id", "start", "repeated", "windows"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark windows seen in a smaller document. Rows come by phrase and document; what the last phrase has seen is carried on."""
    last, seen, owner = None, np.empty(0, np.uint64), np.empty(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        phrase, doc, start, repeated = (batch.column(k).to_numpy() for k in range(4))
        packed = batch.column(4)
        sizes = pc.binary_length(packed).to_numpy() // KEY_BYTES
        row = np.repeat(np.arange(len(doc)), sizes)
        keys = np.zeros((len(row), 8), np.uint8)
        keys[:, :KEY_BYTES] = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, KEY_BYTES)
        keys = keys.view("<u8").ravel() ^ (phrase.view(np.uint64)[row] * MIX)
        if phrase[0] != last:
            seen, owner = seen[:0], owner[:0]
        distinct, first, back = np.unique(np.concatenate([seen, keys]), return_index=True, return_inverse=True)
        owners = np.concatenate([owner, doc[row]])[first]
        again = doc[row] > owners[back[len(seen):]]
        within = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        marks = repeated.astype(np.int64)
        np.add.at(marks, row[again], 1 << within[again])
        last = phrase[-1]
        of_last = np.unique(back[len(seen):][phrase[row] == last])
        if phrase[0] == last:
            of_last = np.union1d(of_last, back[: len(seen)])
        seen, owner = distinct[of_last], owners[of_last]
        hit = marks > 0
        yield pa.RecordBatch.from_arrays([doc[hit], start[hit], marks[hit].astype(np.int32)], ["doc_id", "start", "repeated"])


def filed_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Stretches of windows by the phrase under which they are compared."""
    known = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    common = common_phrases(known, window)
    return known.mapInArrow(
        lambda batches: _file(batches, window, common), "phrase long, doc_id long, start int, repeated int, windows binary")


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """(doc_id, places): each place is a word position and a bit mask of the windows from there on that repeat."""
    marked = filed_windows(docs, window).repartition("phrase").sortWithinPartitions("phrase", "doc_id").mapInArrow(_compare, "doc_id long, start int, repeated int")
    return marked.groupBy("doc_id").agg(F.collect_list(F.struct("start", "repeated")).alias("places"))


def without_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words, joined by spaces) to every document.

    Texts meet their repeats in a join, for which they are compressed.
    """
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        return pa.array([compressor.compress(text.as_py()) if text.is_valid else None for text in texts], pa.binary())

    @F.arrow_udf("string")
    def unpacked(texts: pa.Array) -> pa.Array:
        opener = zstandard.ZstdDecompressor()
        return pa.array([opener.decompress(text.as_py()).decode() if text.is_valid else None for text in texts], pa.string())

    @F.arrow_udf("struct<n_words: long, n_removed: long, kept_text: string>")
    def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows, opener = [], zstandard.ZstdDecompressor()
        for text, where in zip(texts, places):
            words = opener.decompress(text.as_py()).split() if text.is_valid else []
            keep = np.ones(len(words), bool)
            if where.is_valid:
                for start, marks in zip(*(where.values.field(k).to_numpy() for k in range(2))):
                    for k in range(int(marks).bit_length()):
                        if marks >> k & 1:
                            keep[start + k : start + k + window] = False
                words = [word for word, kept in zip(words, keep) if kept]
            rows.append({"n_words": len(keep), "n_removed": len(keep) - len(words), "kept_text": b" ".join(words).decode("utf-8", "replace")})
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())]))

    found = repeated_windows(docs, window).select(F.col("doc_id").alias("__id"), F.col("places").alias("__places"))
    own = [c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]
    moved = docs.select(*(packed(F.col(c).cast("binary")).alias(c) if c == "text" else c for c in own))
    joined = moved.join(found, F.col("doc_id") == F.col("__id"), "left").withColumn("__cut", cut("text", "__places"))
    return joined.select(*(unpacked(c).alias(c) if c == "text" else c for c in own), "__cut.*")
