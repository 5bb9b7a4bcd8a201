"""Prefix trie of conversations: how much text conversations share from their first turn on.

A conversation is its sequence of turns (role and text); a node of the trie is a
distinct sequence that begins at least one of them. Sorted by their turns,
conversations are cut into shards, and each shard's part of the trie is written
as balanced parentheses. The closing parenthesis of a node, found through a tree
of excess minima, ends its subtree, so sums over subtrees are differences of
running totals. Nodes that reach over a shard's edge (the spines) hold partial
sums, which are added up across shards.

Null roles and texts are empty ones. Turns are ordered by ``turn``, null first,
and equal turns by a digest; repeated rows are repeated turns. Rows without a
conv_id are left out. A conversation's digests, 16 bytes a turn, must fit in a
task; its texts need not. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import output_dir

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 16
SHARD_NODES = 200_000
NO_ENDS = hashlib.sha256(b"").hexdigest()
SHARD = "shard long, path binary, words array<int>, conv_id long, convs long, ends string"
NODES = ("shard long, name binary, parent binary, depth long, conv_id long, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string")


def closing(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Position of the parenthesis that closes each opening one: the first later one with a lower excess.

    The search climbs a tree of block minima until a block holds a lower excess, then descends into it.
    """
    blocks, minima = excess, []
    while True:
        # One block beyond the end, and an even number of them.
        minima.append(np.append(blocks, np.full(1 + (len(blocks) + 1) % 2, np.iinfo(excess.dtype).max)))
        if len(blocks) == 1:
            break
        blocks = minima[-1].reshape(-1, 2).min(axis=1)[: (len(blocks) + 1) // 2]
    target, at = excess[opens], opens + 1
    level = np.zeros(len(opens), np.int64)
    looking = np.arange(len(opens))
    for height, low in enumerate(minima):
        looking = looking[low[at[looking]] >= target[looking]]
        if not len(looking):
            break
        at[looking] = (at[looking] + 1) // 2
        level[looking] = height + 1
    for height in range(level.max(initial=0), 0, -1):
        inside = np.flatnonzero(level >= height)
        left = 2 * at[inside]
        at[inside] = left + (minima[height - 1][left] >= target[inside])
    return at


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of turns that two sequences have in common from the first on."""
    least = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(v, np.uint64, 2 * least).reshape(-1, 2) for v in (a, b))
    other = np.flatnonzero((x != y).any(axis=1))
    return int(other[0]) if len(other) else least


def _prefix_names(path: bytes, depth: int) -> list[bytes]:
    """Names of the sequences of the first 0, 1, ... ``depth`` turns."""
    running, names = hashlib.md5(), []
    for d in range(depth + 1):
        names.append(running.copy().digest())
        running.update(path[DIGEST * d : DIGEST * (d + 1)])
    return names


def encode_shard(table: pa.Table) -> pa.Table:
    """Nodes of one shard, from its distinct sequences and, with ``convs`` 0, the nearest ones of its neighbours."""
    rows = table.to_pylist()
    rows.sort(key=lambda row: row["path"])
    before = rows.pop(0)["path"] if not rows[0]["convs"] else None
    after = rows.pop()["path"] if not rows[-1]["convs"] else None
    paths = [row["path"] for row in rows]
    count = len(paths)
    # The root takes part as a turn that all sequences share.
    lengths = np.array([len(path) // DIGEST + 1 for path in paths])
    kept = np.array([0] + [shared_turns(a, b) + 1 for a, b in zip(paths, paths[1:])])
    opened = lengths - kept
    closed = np.append(0, lengths[:-1]) - kept
    bits = np.repeat(np.tile([-1, 1], count), np.stack([closed, opened], axis=1).ravel())
    bits = np.append(bits, np.full(lengths[-1], -1))
    excess = bits.cumsum()
    opens = np.flatnonzero(bits > 0)
    size = len(opens)
    last = (bits > 0).cumsum()[closing(excess, opens)]  # the first node after each subtree

    row = np.repeat(np.arange(count), opened)
    depth = excess[opens] - 1
    ends = opened.cumsum() - 1
    words = np.concatenate([np.append(0, r["words"])[k:] for r, k in zip(rows, kept)]).astype(np.int64)
    within = lambda values: (total := np.append(0, values.cumsum()))[last] - total[:size]

    continued = (row == 0) & (depth <= (shared_turns(before, paths[0]) if before is not None else -1))
    reaching = (last == size) & (depth <= (below := shared_turns(paths[-1], after) if after is not None else -1))
    leaf = bits[opens + 1] < 0
    leaf[-1] &= below < lengths[-1] - 1  # else the next shard goes on below it
    own = np.zeros(size, np.int64)
    own[ends] = [r["convs"] for r in rows]
    members = within(own)
    edges = np.stack([row, np.append(row, count)[last - 1] + 1], axis=1).ravel()
    lowest = np.minimum.reduceat(np.append([r["conv_id"] for r in rows], np.iinfo(np.int64).max), edges)[::2]

    by_depth = np.lexsort((np.arange(size), depth))
    place = depth[by_depth] * size + by_depth
    parent = by_depth[np.searchsorted(place, (depth - 1) * size + np.arange(size)) - 1]
    parent[0] = 0
    children = np.bincount(parent[1:][~continued[1:]], minlength=size)

    spine = continued | reaching | (depth == 0)
    names = np.full(size, None, object)
    for side in (0, -1):
        on_path = np.flatnonzero(spine & (row == 0 if side == 0 else last == size))
        known = _prefix_names(paths[side], int(depth[on_path].max(initial=0)))
        for node in on_path:
            names[node] = known[depth[node]]
    digests = np.full(size, None, object)
    digests[ends] = [r["ends"] for r in rows]
    above = names[parent]
    above[0] = None
    known_parent = np.where(spine[parent], None, lowest[parent])
    columns = [np.full(size, rows[0]["shard"]), names, above, depth, lowest, known_parent, members, children, within(leaf), 
               within((members - ~continued) * words), digests]
    kinds = [pa.int64(), pa.binary(), pa.binary()] + [pa.int64()] * 7 + [pa.string()]
    fields = [field.split()[0] for field in NODES.split(", ")]
    return pa.Table.from_arrays([pa.array(c, kind, from_pandas=True) for c, kind in zip(columns, kinds)], fields)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path, words): digests of a conversation's turns one after another, and the words in each."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.words").alias("words"))


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct sequence, from rows sorted by sequence and ids. Numbers shards of bounded size."""
    fields = [field.split()[0] for field in SHARD.split(", ")]
    kinds = [pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
    done: list[list] = [[] for _ in fields]
    shard, nodes, current, running = TaskContext.get().partitionId() << 32, 0, None, None

    def close() -> None:
        for column, value in zip(done, [shard, *current, running.hexdigest()]):
            column.append(value)

    for batch in batches:
        for path, words, first, convs, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if current and path == current[0]:
                running.update(b"," + ids.encode())
                current[2:] = min(current[2], first), current[3] + convs
                continue
            if current:
                close()
                nodes += len(words) + 1
                if nodes > SHARD_NODES:
                    shard, nodes = shard + 1, 0
            current, running = [path, words, first, convs], hashlib.sha256(ids.encode())
        if len(done[0]) > 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(done, kinds)], fields)
            done = [[] for _ in fields]
    if current:
        close()
    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(done, kinds)], fields)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``conversations`` may name further conversations (conv_id) that have no turns.
    conv_id is the lowest of the node's conversations, parent_conv_id that of its
    parent. saved_tokens counts the words that need not be stored or computed
    again in the node's subtree; ends_sha256 digests the sorted ids of the
    conversations that end at the node.
    """
    spark, folder = turns.sparkSession, output_dir(turns.sparkSession, "prefix_trie")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    # Blocks of 65,536 ids keep the ids of a much repeated conversation out of any single row.
    block = F.shiftright("conv_id", 16).alias("block")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    copies = conversation_paths(turns, conversations).groupBy("path", block).agg(
        F.first("words").alias("words"), F.min("conv_id").alias("conv_id"), F.count("*").alias("convs"), ids)
    ordered = copies.repartitionByRange("path").sortWithinPartitions("path", "block")
    paths = store(ordered.select("path", "words", "conv_id", "convs", "ids").mapInArrow(_merge_copies, SHARD), "paths")

    # One row per shard: the last sequence before it and the first one after it.
    edges = paths.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    around = F.array(F.expr("lag(last) over (order by shard)"), F.expr("lead(first) over (order by shard)"))
    neighbours = edges.select("shard", around.alias("around")).select("shard", F.explode("around").alias("path")).where("path is not null").withColumn("convs", F.lit(0).cast("long"))
    encoded = paths.unionByName(neighbours, allowMissingColumns=True).groupBy("shard").applyInArrow(encode_shard, NODES)
    nodes = store(encoded, "nodes")

    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = store(nodes.where("name is not null").groupBy("name").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends")), "spines")
    lowest = spines.select(F.col("name").alias("parent"), F.col("conv_id").alias("__lowest"))
    # A node of a spine has a row in each shard that holds some of its children, so no shard waits for another's.
    local = nodes.where("name is not null").select("shard", F.col("name").alias("parent")).join(lowest, "parent")
    inner = nodes.where("name is null")
    columns = ["conv_id", "depth", F.col("__lowest").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends"]
    result = (
        inner.where("parent is null").withColumn("__lowest", F.col("parent_conv_id")).select(columns)
        .union(inner.where("parent is not null").join(local, ["shard", "parent"]).select(columns))
        .union(spines.join(lowest, "parent", "left").select(columns))
    )
    return result.withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS))).drop("ends")
