"""Token ids on disk: one compressed frame per document, found through an offset index.

A store is a folder with two Parquet datasets. ``dictionary`` holds a zstandard
dictionary trained on serialised id arrays. ``blocks`` holds rows of about a
million ids in ascending document order: the frames of the block's documents
one after another, the byte offset, id count and document id of each, and the
hash of the dictionary. One document is read by slicing its frame.

Null text counts as empty and, like every document, gets the end id. Documents
with a null id come first; equal ids are kept in any order next to each other.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.pieces import Numbered, ranges

BLOCK_IDS = 1_000_000
KNOWN_WORDS = 400_000  # remembered by a worker
WORDS_AT_ONCE = 500  # new words that the library encodes as one string
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")
BLOCKS = pa.schema([
    ("shard", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("dictionary", pa.string()),
    ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
])
DDL = ("shard int, block int, before long, n_ids long, dictionary string, doc_ids array<long>, sizes array<long>, "
       "offsets array<long>, frames binary")


def _open_ended(words: pa.Array) -> np.ndarray:
    """Which words are empty or have white space at an end."""
    trimmed = pc.utf8_trim_whitespace(words)
    return pc.or_(pc.not_equal(trimmed, words), pc.equal(pc.binary_length(words), 0)).to_numpy(zero_copy_only=False)


class _Encoder:
    """Turns texts into serialised ids (little-endian, 32 bits), each with the end id.

    A byte-level tokenizer never joins characters across a single space between
    two words, so each distinct word goes through the library once. New words are
    joined by spaces for this, and their ids are cut where a token begins with one.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_str(definition), np.array([end_id], "<u4")
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens that begin with a space
        self.opens[[number for token, number in vocabulary.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known = Numbered()
        self.ids, self.sizes = np.empty(0, "<u4"), np.empty(0, np.int64)

    def _encode(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words, each with a space before it, and remember their ids."""
        given = pa.array(words, pa.large_string())
        plain = ~_open_ended(given) & ~pc.match_substring(given, " ").to_numpy(zero_copy_only=False)
        sizes, found = np.zeros(len(words), np.int64), []
        for start in range(0, len(words), WORDS_AT_ONCE):
            part, numbers = words[start : start + WORDS_AT_ONCE], None
            if plain[start : start + WORDS_AT_ONCE].all():
                numbers = np.array(self._encode([" " + " ".join(part)])[0], "<u4")
                begins = np.flatnonzero(self.opens[numbers])
            if numbers is None or len(begins) != len(part):
                each = self._encode([" " + word for word in part])
                numbers = np.fromiter(chain.from_iterable(each), "<u4")
                begins = np.cumsum([0, *map(len, each)])[:-1]
            sizes[start : start + WORDS_AT_ONCE] = np.diff(begins, append=len(numbers))
            found.append(numbers)
        self.ids, self.sizes = np.concatenate([self.ids, *found]), np.concatenate([self.sizes, sizes])

    def _words(self, texts: list[str]) -> list[tuple[str, np.ndarray]]:
        """The first word of each text and the numbers of the others."""
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        pieces, ends = split.values.dictionary_encode(), split.offsets.to_numpy()
        at, distinct = pieces.indices.to_numpy(), pieces.dictionary
        # A blank next to other white space doesn't part words. Texts with such blanks are split by the exact rule.
        odd = _open_ended(distinct)[at]
        exact = [odd[a:b].any() for a, b in zip(ends, ends[1:])]
        used = np.zeros(len(distinct), bool)
        for a, b, other in zip(ends, ends[1:], exact):
            if not other:
                used[at[a + 1 : b]] = True
        numbers = np.zeros(len(distinct), np.int64)
        chosen = np.flatnonzero(used)
        numbers[chosen] = np.fromiter(map(self.known.__getitem__, distinct.take(pa.array(chosen)).to_pylist()), np.int64, len(chosen))
        found = []
        for text, a, b, other in zip(texts, ends, ends[1:], exact):
            if other:
                first, *rest = SINGLE_SPACE.split(text)
                found.append((first, np.fromiter(map(self.known.__getitem__, rest), np.int64, len(rest))))
            else:
                found.append((distinct[at[a]].as_py(), numbers[at[a + 1 : b]]))
        return found

    def __call__(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        before = len(self.known)
        found = self._words(texts)
        firsts = self._encode([first for first, _ in found])  # without a space before it
        if len(self.known) > before:
            self._learn(list(islice(self.known, before, None)))
        starts = np.cumsum(self.sizes) - self.sizes
        return [
            np.concatenate([np.array(first, "<u4"), self.ids[ranges(starts[words], self.sizes[words])], self.end]).tobytes()
            for first, (_, words) in zip(firsts, found)
        ]


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> _Encoder:
    """One encoder for all tasks of a worker: it is slow to set up and remembers words."""
    return _Encoder(definition, end_id)


def train_dictionary(docs: DataFrame, definition: str, end_id: int, max_documents: int = 1_000, max_bytes: int = 65_536) -> bytes:
    """A dictionary from pieces of at most ``max_documents`` documents. Documents, and where in them a piece begins, are chosen by a hash."""
    begin = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 20_000, F.lit(1)))
    chosen = docs.where("doc_id is not null").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    rows = docs.join(F.broadcast(chosen), "doc_id", "left_semi").select(F.substring("text", begin, F.lit(20_000))).collect()
    samples = _encoder(definition, end_id)([row[0] or "" for row in rows])
    try:
        return zstandard.train_dictionary(max_bytes, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        return b"".join(samples)[-max_bytes:]


def _parts(batch: pa.RecordBatch, chars: int = 2_000_000) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for doc_id, text in zip(*(batch.column(k) for k in range(2))):
        ids.append(doc_id.as_py())
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= chars:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def write(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) with the tokenizer file and write them as a store."""
    spark, definition = docs.sparkSession, Path(tokenizer).read_text("utf-8")
    dictionary = train_dictionary(docs, definition, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "hash string, content binary").coalesce(1).write.parquet(f"{folder}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, compressor = _encoder(definition, end_id), zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        block, before = 0, 0
        doc_ids, sizes, frames = [], [], []

        def closed() -> pa.RecordBatch:
            row = {
                "shard": TaskContext.get().partitionId(), "block": block, "before": before, "n_ids": sum(sizes), "dictionary": name,
                "doc_ids": doc_ids, "sizes": sizes, "offsets": np.cumsum([0, *map(len, frames)]).tolist(), "frames": b"".join(frames),
            }
            return pa.RecordBatch.from_pylist([row], BLOCKS)

        for batch in batches:
            for ids, texts in _parts(batch):
                for doc_id, data in zip(ids, encode(texts)):
                    doc_ids.append(doc_id)
                    sizes.append(len(data) // 4)
                    frames.append(compressor.compress(data))
                if sum(sizes) >= BLOCK_IDS:
                    yield closed()
                    block, before = block + 1, before + sum(sizes)
                    doc_ids, sizes, frames = [], [], []
        if doc_ids:
            yield closed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(pack, DDL).write.option("compression", "none").parquet(f"{folder}/blocks")


def read(spark: SparkSession, folder: str, only: list[int] | None = None) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it) and its ids as little-endian 32-bit integers.

    With ``only``, the documents of these ids: their frames are found through the offset index, and no other is opened.
    """
    blocks = spark.read.schema(DDL).parquet(f"{folder}/blocks")
    stored = {row["hash"]: bytes(row["content"]) for row in spark.read.parquet(f"{folder}/dictionary").collect()}
    # One row per written partition.
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        openers = {name: zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content)) for name, content in stored.items()}
        for batch in batches:
            for row in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                starts = row["start"] + np.cumsum([0, *row["sizes"]])[:-1]
                data = memoryview(row["frames"])
                opener, cuts = openers[row["dictionary"]], row["offsets"]
                at = [k for k, doc_id in enumerate(row["doc_ids"]) if only is None or doc_id in only]
                ids = [opener.decompress(data[cuts[k] : cuts[k + 1]]) for k in at]
                yield pa.RecordBatch.from_arrays([pa.array([row["doc_ids"][k] for k in at], pa.int64()), pa.array(starts[at], pa.int64()), pa.array(ids, pa.binary())],
                                                 ["doc_id", "start", "ids"])

    if only is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*map(F.lit, only)).cast("array<long>")))
    placed = blocks.join(F.broadcast(shards), "shard").select((F.col("base") + F.col("before")).alias("start"), "dictionary", "doc_ids", "sizes", "offsets", "frames")
    return placed.mapInArrow(unpack, "doc_id long, start long, ids binary")
