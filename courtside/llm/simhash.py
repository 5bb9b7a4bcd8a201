"""Near-duplicate documents by SimHash fingerprints and a covering code.

Two fingerprints within ``distance`` bits agree up to one bit in at least one
of a few equal blocks. In each block the words of a Hamming code, whose balls
of radius one cover every value, serve as anchors: a fingerprint is copied to
every anchor within two bits (covering radius plus one), so any two that belong
together meet at an anchor. At an anchor, fingerprints are joined to a star per
connected group instead of to all pairs, and the stars are merged across
anchors by repeated joins.

Only distinct fingerprints take part, so any number of exact copies is one
value. Null and empty texts have fingerprint zero, which links like any other.
Rows with equal ids are linked through their fingerprints like other rows; a
null id is never a component's id unless the whole component has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.session import output_dir

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64-bit SimHash of lower-cased word shingles (the whole sequence if it is shorter), as a signed integer."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(gram, SEED) for gram in grams), "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65_536):  # a byte for each bit
        bits = np.unpackbits(hashes[part : part + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """Add the column ``fingerprint`` (long)."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(value.as_py(), shingle) for value in texts], pa.int64())

    return docs.withColumn("fingerprint", fingerprints(F.col(text).cast("binary")))


def _anchors(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints and the anchors they are copied to.

    Code words are the values whose set bit positions (counted from 1) xor to
    zero. A value's own xor names the bit to flip to reach the nearest one, and
    each pair of positions with that xor leads to one at distance two.
    """
    blocks = distance // 2 + 1
    width = 64 // blocks
    order = (width + 1).bit_length() - 1
    length = 2**order - 1
    flips = np.zeros((length + 1, length // 2 + 1), np.uint64)
    for s in range(1, length + 1):
        pairs = [(i, i ^ s) for i in range(length + 1) if i < i ^ s]
        flips[s] = [sum(1 << (p - 1) for p in pair if p) for pair in pairs]
    at, anchors = [], []
    for block in range(blocks):
        values = (prints >> np.uint64(block * width)) & np.uint64(2**length - 1)
        syndrome = np.zeros(len(values), np.int64)
        for bit in range(order):
            mask = np.uint64(sum(1 << (p - 1) for p in range(1, length + 1) if p >> bit & 1))
            syndrome |= (np.bitwise_count(values & mask) & 1).astype(np.int64) << bit
        near = values[:, None] ^ flips[syndrome]
        used = np.ones(near.shape, bool)
        used[syndrome == 0, 1:] = False  # a code word has no other within two bits
        at.append(np.nonzero(used)[0])
        anchors.append((near[used] * np.uint64(blocks) + np.uint64(block)) if blocks > 1 else near[used])
    return np.concatenate(at), np.concatenate(anchors)


def _stars(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, int]]:
    """Connected groups of two or more, each with its smallest member as centre."""
    rest = np.sort(prints)
    while len(rest) > 1:
        centre, queue, members = rest[0], [rest[0]], []
        rest = rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= distance
            if near.any():
                queue.extend(rest[near])
                members.append(rest[near])
                rest = rest[~near]
        if members:
            yield np.concatenate(members), centre


def _links_at_anchors(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Stars of each anchor, from rows sorted by anchor. An anchor may go on in the next batch."""
    def links(anchors: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        same = anchors[1:] == anchors[:-1]
        starts = np.nonzero(same & ~np.concatenate([[False], same[:-1]]))[0] if len(same) else []
        ends = np.nonzero(same & ~np.concatenate([same[1:], [False]]))[0] + 2 if len(same) else []
        members, centres = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for start, end in zip(starts, ends):
            if end - start == 2 and int(prints[start] ^ prints[start + 1]).bit_count() > distance:
                continue
            for group, centre in _stars(prints[start:end], distance):
                members.append(group)
                centres.append(np.full(len(group), centre))
        return pa.RecordBatch.from_arrays([np.concatenate(x).view(np.int64) for x in (members, centres)], ["a", "b"])

    kept: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        anchors, prints = (batch.column(k).to_numpy().view(np.uint64) for k in range(2))
        if not len(anchors):
            continue
        kept.append((anchors, prints))
        if anchors[0] == anchors[-1] == kept[0][0][-1]:
            continue
        anchors, prints = (np.concatenate(x) for x in zip(*kept))
        done = np.searchsorted(anchors.view(np.int64), anchors.view(np.int64)[-1])
        yield links(anchors[:done], prints[:done])
        kept = [(anchors[done:], prints[done:])]
    if kept:
        yield links(*(np.concatenate(x) for x in zip(*kept)))


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints linked by steps of ``distance`` or fewer bits."""
    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            at, anchors = _anchors(values, distance)
            yield pa.RecordBatch.from_arrays([anchors.view(np.int64), values[at].view(np.int64)], ["anchor", "fingerprint"])

    copied = prints.select("fingerprint").mapInArrow(copy, "anchor long, fingerprint long")
    spread = copied.repartition("anchor").sortWithinPartitions("anchor")
    return spread.mapInArrow(lambda batches: _links_at_anchors(batches, distance), "a long, b long").distinct()


def components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """(node, root) for every node of ``links``, root being the smallest node of its connected component.

    Each pass points every larger neighbour of a node to the node's smallest
    neighbour, then every smaller one, until no link changes. Passes are
    written under ``folder``, so a lost executor costs at most one pass.
    """
    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = save(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    before, turn = state(links), 0
    while before[0]:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(low, "a")
        links = links.select(F.col("b").alias("a"), F.col("m").alias("b")).union(links.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        turn += 1
        links = save(links, f"links-{turn}")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _grouped(docs: DataFrame, keys: list[str], shingle: int, distance: int) -> DataFrame:
    """The ``keys`` of every row, its fingerprint, the root of its group and component_id, the smallest document id in the group."""
    spark = docs.sparkSession
    folder = output_dir(spark, "simhash")
    with_fingerprint(docs.select(*keys, "text"), shingle).select(*keys, "fingerprint").write.parquet(f"{folder}/fingerprints")
    types = "".join(f"{key} {docs.schema[key].dataType.simpleString()}, " for key in keys)
    printed = spark.read.schema(f"{types}fingerprint long").parquet(f"{folder}/fingerprints")
    firsts = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = components(spark, fingerprint_links(firsts, distance), f"{folder}/components")
    rooted = firsts.join(roots, firsts.fingerprint == roots.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return printed.join(rooted.join(lowest, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest document id in its group."""
    return _grouped(docs, ["doc_id"], shingle, distance).select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """One row of each group of ``docs``: the one with the lowest document id, or any if none has an id.

    Rows are written with a number first, so that those with equal ids or without one can be told apart.
    """
    spark = docs.sparkSession
    folder = output_dir(spark, "numbered")
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    numbered = spark.read.schema(numbered.schema).parquet(folder)
    groups = _grouped(numbered, ["doc_id", "__row"], shingle, distance)
    first = groups.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "__row")).alias("first"))
    extra = groups.select("__row").join(first.select("first.__row"), "__row", "left_anti")
    return numbered.join(extra, "__row", "left_anti").select(docs.columns)
