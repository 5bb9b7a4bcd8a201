"""Cosine top-k search for similar players.

Query players and candidate players are dealt into blocks by a hash of their
id, and every query block meets every candidate block in one task. The task
holds its queries and their best candidates so far, and reads the candidates
as a stream: numpy multiplies them batch by batch in single precision, and only
pairs that can still be among a query's best are computed exactly. There are
few blocks of either kind, so few copies of a vector and few partial results are
shuffled, and vectors travel in the precision they are stored in; query blocks
are added only when one would outgrow a task. Requests
are first reduced to distinct query players (a player asked about by a tenth of
all requests is computed once).

The approximate search works the same way, but gathers players around pivots
and compares a query only with the clusters closest to it.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# The pandas functions below run in Python workers; pickling this module's
# functions by value lets workers run them even where the package is not
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 65_536  # queries that one task holds at most, on average
QUERY_BLOCKS, CANDIDATE_BLOCKS = 6, 2  # query blocks are added by as many again
PIVOTS = 128  # at most
PRODUCT = 2_000_000  # pairs multiplied at once
WAITING, HELD = 500_000, 2_000_000  # pairs kept until the best are chosen again, and best pairs kept


def usable_vectors(df: DataFrame, vec: str, dim: int | None = None) -> DataFrame:
    """``(player_id, v)`` for non-NULL vectors of the right length that are not all zero."""
    v = F.col(vec)
    ok = v.isNotNull() & F.exists(v, lambda x: x != 0)
    if dim is not None:
        ok = ok & (F.size(v) == dim)
    return df.where(ok).select("player_id", v.alias("v"))


def _block_of(col: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(col), F.lit(blocks)).cast("int")


def _matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The vectors as rows in double precision, and their lengths."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    return rows, np.sqrt((rows * rows).sum(axis=1))


class Closest:
    """The best ``k`` candidates of each query among those met so far, the query itself excluded.

    ``visits`` says which clusters of candidates a query is compared with; without it, all are.
    """

    def __init__(self, queries: pa.Table, visits: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None):
        queries = queries.sort_by("k").combine_chunks()  # queries with equal k are multiplied together
        self.ids, self.k = queries["id"].combine_chunks(), queries["k"].to_numpy()
        self.v, self.length = _matrix(queries["v"].combine_chunks())
        self.unit = (self.v / self.length[:, None]).astype(np.float32)
        self.slack = np.float32((self.v.shape[1] + 4) * np.finfo(np.float32).eps)  # error of a product in single precision
        self.least = np.full(len(self.k), -np.inf, np.float32)  # what a candidate must reach
        self.visits = visits and np.vstack([visits(self.v[i : i + 4096], self.k[i : i + 4096]) for i in range(0, len(self.k), 4096)])
        self.best, self.found, self.waiting = None, [], 0

    def meet(self, ids: pa.Array, vectors: pa.ListArray, cluster: int = 0) -> Iterator[pa.RecordBatch]:
        """Compare a batch of candidates of one cluster. Yields pairs early where queries ask for more than a task can hold."""
        v, length = _matrix(vectors)
        unit = np.ascontiguousarray((v / length[:, None]).astype(np.float32).T)
        among = np.arange(len(self.k)) if self.visits is None else np.flatnonzero(self.visits[:, cluster])
        step = max(1, PRODUCT // len(v))
        for at in (among[i : i + step] for i in range(0, len(among), step)):
            near = self.unit[at] @ unit
            self._first_bounds(at, near)
            q, c = np.divmod(np.flatnonzero(near >= self.least[at][:, None]), len(v))
            q = at[q]
            similarity = np.einsum("ij,ij->i", self.v[q], v[c]) / (self.length[q] * length[c])
            pairs = pa.table({"q": q, "similarity": similarity, "player_id": ids.take(pa.array(c))})
            self.found.append(pairs.filter(pc.and_(pc.not_equal(self.ids.take(pa.array(q)), pairs["player_id"]), pc.is_finite(pairs["similarity"]))))
            self.waiting += len(q)
            if self.waiting > WAITING:
                self._choose()
                if len(self.best) > HELD:
                    yield from self.result()

    def _first_bounds(self, at: np.ndarray, near: np.ndarray) -> None:
        """Queries without a bound take one from some of the first candidates that they meet."""
        new = np.flatnonzero(np.isneginf(self.least[at]))
        k = int(self.k[at[new]].max(initial=0)) + 1  # one may be the query itself
        some = near[new, : max(1_000, 4 * k)]
        if len(new) and k <= some.shape[1]:
            bound = -np.partition(-some, k - 1, axis=1)[:, k - 1]  # NaN comes last
            self.least[at[new]] = np.where(np.isnan(bound), -np.inf, bound - 2 * self.slack)

    def _choose(self) -> None:
        """Keep the best pairs of each query; ties are cut by player_id, as in the final ranking."""
        pairs = pa.concat_tables([*([] if self.best is None else [self.best]), *self.found])
        pairs = pairs.sort_by([("q", "ascending"), ("similarity", "descending"), ("player_id", "ascending")])
        q = pairs["q"].to_numpy()
        place = np.arange(len(q)) - np.searchsorted(q, q) + 1
        last = place == self.k[q]
        self.least[q[last]] = np.maximum(self.least[q[last]], pairs["similarity"].to_numpy()[last].astype(np.float32) - self.slack)
        self.best, self.found, self.waiting = pairs.filter(pa.array(place <= self.k[q])).combine_chunks(), [], 0

    def result(self) -> Iterator[pa.RecordBatch]:
        """The best pairs, which are then forgotten; later ones must still beat them."""
        if self.best is not None or self.found:
            self._choose()
            for pairs in self.best.to_batches(10_000):
                yield pa.RecordBatch.from_arrays([self.ids.take(pairs["q"]), pairs["player_id"], pairs["similarity"]], ["query_id", "player_id", "similarity"])
        self.best = None


def _compare(requests: DataFrame, vectors: DataFrame, block_rows: int, visits=None) -> DataFrame:
    """Best pairs of each query block with each candidate block.

    ``vectors`` has ``player_id``, ``v`` and ``cluster``. Each player asked about
    is a query for the most results that any request wants.
    """
    wanted = requests.groupBy("player_id").agg(F.max("k").cast("long").alias("k"))
    blocks = QUERY_BLOCKS * max(1, math.ceil(wanted.count() / (QUERY_BLOCKS * block_rows)))
    qb, cb = _block_of("player_id", blocks), _block_of("player_id", CANDIDATE_BLOCKS)
    place = lambda q, c, cluster: F.struct((q * CANDIDATE_BLOCKS + c).cast("int").alias("cell"), cluster.cast("int").alias("cluster"))
    as_candidate = F.array(*(place(F.lit(q), cb, F.col("cluster")) for q in range(blocks)))
    as_query = F.array(*(place(qb, F.lit(c), F.lit(-1)) for c in range(CANDIDATE_BLOCKS)))
    places = F.when(F.col("k").isNull(), as_candidate).otherwise(F.concat(as_candidate, as_query))
    dealt = vectors.join(wanted, "player_id", "left").select(F.inline(places), F.col("player_id").alias("id"), "v", "k").repartitionById(
        blocks * CANDIDATE_BLOCKS, "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, asked, closest = None, [], None
        for batch in batches:
            cells, clusters = batch["cell"].to_numpy(), batch["cluster"].to_numpy()
            cuts = np.flatnonzero((np.diff(cells) != 0) | (np.diff(clusters) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(cells)]):
                part = batch.slice(start, end - start)
                if len(part) and cells[start] != current:
                    if closest:
                        yield from closest.result()
                    current, asked, closest = cells[start], [], None
                if len(part) and clusters[start] < 0:
                    asked.append(part.select(["id", "v", "k"]))
                elif len(part) and (asked or closest):
                    if closest is None:
                        closest, asked = Closest(pa.Table.from_batches(asked), visits), []
                    yield from closest.meet(part["id"], part["v"], clusters[start])
        if closest:
            yield from closest.result()

    return dealt.sortWithinPartitions("cell", "cluster").mapInArrow(run, "query_id string, player_id string, similarity double")


def _rank_pairs(pairs: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the first ``min(k, candidates)`` of the distinct pairs by similarity desc, then player_id."""
    kmax = requests.groupBy(F.col("player_id").alias("query_id")).agg(F.max("k").alias("kmax"))
    w = Window.partitionBy("query_id").orderBy(F.desc("similarity"), F.asc("player_id"))
    ranked = (
        pairs.join(kmax, "query_id")
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.col("kmax"))
        .drop("kmax")
    )
    req = requests.select("request_id", F.col("player_id").alias("query_id"), "k")
    return (
        req.join(ranked, "query_id")
        .where(F.col("rank") <= F.col("k"))
        .select("request_id", F.col("rank").cast("int").alias("rank"), "player_id", "similarity")
    )


def exact_similar(requests: DataFrame, vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact cosine top-k per request over all other players with a vector.

    ``requests`` has ``request_id``, ``player_id`` and ``k`` (>= 1);
    ``vectors`` has ``player_id`` and ``v``. A request whose player has no
    vector gives no rows.
    """
    return _rank_pairs(_compare(requests, vectors.withColumn("cluster", F.lit(0)), block_rows), requests)


def similarity_requests(app_requests: DataFrame) -> DataFrame:
    """Similarity requests with ``k >= 1``; each re-sent request is answered on its own."""
    return app_requests.where((F.col("kind") == "similar") & (F.col("k") >= 1)).select("request_id", "player_id", "k")


def bio_vectors(embeddings: DataFrame, model: str = "bio-encoder-v2", dim: int = 32) -> DataFrame:
    """One usable bio vector per player of the given encoder model."""
    rows = embeddings.where(F.col("model") == model).dropDuplicates(["player_id"])
    return usable_vectors(rows, "embedding", dim)


def stat_vectors(z_wide: DataFrame, metrics: list[str]) -> DataFrame:
    """Era-adjusted stat profiles: the z-scores in metric order, NULL taken as 0."""
    v = F.array(*[F.coalesce(F.col(f"z_{m}"), F.lit(0.0)) for m in metrics])
    return usable_vectors(z_wide.select("player_id", v.alias("vec")), "vec")


def probed_clusters(closeness: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Mask (query, cluster) of each query's closest clusters, as many as it takes to hold ``wanted`` players."""
    order = np.argsort(-closeness, axis=1, kind="stable")
    held = np.cumsum(sizes[order], axis=1)
    mask = np.zeros(closeness.shape, bool)
    np.put_along_axis(mask, order, held - sizes[order] < wanted[:, None], axis=1)
    return mask & (sizes > 0)


def approximate_similar(
    requests: DataFrame, vectors: DataFrame, share: float = 0.2, per_result: int = 3, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Approximate cosine top-k: a query is compared only with the players of the clusters closest to it.

    The square root of the number of players, but no more than ``PIVOTS``, picked
    by a hash of their id, are the pivots; every player belongs to the closest
    one. A query visits its closest clusters until they hold ``share`` of all
    players and ``per_result`` more for each result asked for. Every returned
    similarity is exact; only the candidate set is approximate.
    """
    n = vectors.count()
    chosen = vectors.orderBy(F.xxhash64("player_id"), "player_id").limit(min(PIVOTS, max(1, math.ceil(math.sqrt(n))))).collect()
    pivots = np.array([row["v"] for row in chosen])

    def closeness(v: np.ndarray) -> np.ndarray:
        return v @ (pivots / np.linalg.norm(pivots, axis=1, keepdims=True)).T

    def assign(batches):
        for pdf in batches:
            if len(pdf):
                yield pdf.assign(cluster=closeness(np.vstack(pdf["v"].to_numpy())).argmax(axis=1).astype(np.int32))

    placed = vectors.select("player_id", "v").mapInPandas(assign, T.StructType(vectors.select("player_id", "v").schema.fields + [T.StructField("cluster", T.IntegerType())]))
    # One row per pivot.
    sizes = np.zeros(len(chosen), np.int64)
    for row in placed.groupBy("cluster").count().collect():
        sizes[row["cluster"]] = row["count"]

    def visits(v: np.ndarray, k: np.ndarray) -> np.ndarray:
        return probed_clusters(closeness(v), sizes, share * n + per_result * k)

    return _rank_pairs(_compare(requests, placed, block_rows, visits), requests)
