"""Product quantisation of vectors in exact integer arithmetic.

Vectors become integers and are cut into equal parts; each part is replaced by
the number of the nearest entry of its codebook. Distances are taken after an
integer Walsh-Hadamard transform of parts and entries, which multiplies every
squared distance by the transform's size and changes nothing else. Squared
differences add up coefficient by coefficient, from low to high sequency, and an
entry is left out as soon as its sum exceeds the distance of a known entry.

Vectors that are null, or that hold a null, infinite or undefined component, are
dropped, as are those whose length is not that of the first vector. Rows with
equal ids count like any others. An empty table has empty codebooks and gives no
rows. Components may reach ``LARGEST``; beyond it a distance might not fit a long,
and the job stops with an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 1024
LARGEST = 4_096
BLOCK = 1_024


def usable(vector: str) -> Column:
    """True for vectors of finite numbers only, one at least. A null component makes the comparison, and so the condition, null."""
    odd = [F.array_contains(F.col(vector).cast("array<double>"), float(value)) for value in ("nan", "inf", "-inf")]
    return (F.size(vector) > 0) & ~(odd[0] | odd[1] | odd[2])


def integers(column: pa.Array, parts: int, width: int) -> np.ndarray:
    """floor(1024 * component) of each vector, as an array (vector, part, position)."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) and np.abs(flat).max() > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST} cannot be coded")
    return np.floor(SCALE * flat).astype(np.int64).reshape(-1, parts, width)


@cache
def _by_sequency(size: int) -> np.ndarray:
    """Rows of the Hadamard matrix in order of their number of sign changes."""
    row = np.arange(size)
    signs = np.bitwise_count(row[:, None] & row) & 1
    return (signs[:, 1:] != signs[:, :-1]).sum(axis=1).argsort()


def transform(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of every row, padded with zeros to a power of two, in sequency order."""
    size = 1 << max(rows.shape[1] - 1, 0).bit_length()
    out = np.zeros((len(rows), size), rows.dtype)
    out[:, : rows.shape[1]] = rows
    half = 1
    while half < size:
        pairs = out.reshape(len(rows), -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        out = np.stack([a + b, a - b], axis=2).reshape(len(rows), size)
        half *= 2
    return out[:, _by_sequency(size)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each part's nearest entry (the lowest of equally near ones) and the squared distance to it."""
    x, e = transform(parts), transform(entries)
    size = x.shape[1]
    reach = int(np.abs(x).max(initial=0)) + int(np.abs(e).max(initial=0))
    width = np.int32 if size * reach**2 < 2**31 else np.int64
    x, e = x.astype(width), e.astype(width)
    found, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    dense = max(3 * size // 4, 1)
    for start in range(0, len(x), BLOCK):
        rows = x[start : start + BLOCK]
        columns = np.ascontiguousarray(rows.T)[:, :, None]
        sums = np.zeros((len(rows), len(e)), width)
        difference = np.empty_like(sums)
        for c in range(dense):
            np.subtract(columns[c], e[:, c], out=difference)
            sums += np.multiply(difference, difference, out=difference)
        bound = ((rows - e[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        row, entry = np.divmod(np.flatnonzero(sums <= bound[:, None]), len(e))
        left = sums[row, entry]
        for c in range(dense, size):  # only entries that may still be the nearest
            left = left + (columns[c, row, 0] - e[entry, c]) ** 2
            keep = left <= bound[row]
            row, entry, left = row[keep], entry[keep], left[keep]
        lowest = np.minimum.reduceat(left, np.searchsorted(row, np.arange(len(rows))))
        best = np.flatnonzero(left == lowest[row])
        first = best[np.searchsorted(row[best], np.arange(len(rows)))]
        found[start : start + BLOCK], distance[start : start + BLOCK] = entry[first], lowest // size
    return found, distance


def train(vectors: DataFrame, key: str, vector: str, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks as an array (part, entry, position), from all vectors.

    The vectors with the lowest keys are the first entries. Each round assigns
    every part and moves each entry to the rounded-down mean of its parts. Sums
    are added up by Spark; the driver holds the codebooks only.
    """
    kept = vectors.where(usable(vector)).select(key, vector)
    order = [F.col(key).asc_nulls_last(), F.col(vector)]
    first = kept.orderBy(*order).limit(entries).collect()
    length = len(first[0][vector]) if first else 0
    if not length:
        return np.zeros((parts, 0, 1), np.int64)
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    start = [row[vector] for row in first if len(row[vector]) == length]
    books = integers(pa.array(start, pa.list_(pa.float64())), parts, width).transpose(1, 0, 2)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            rows = integers(batch.column(0), parts, width)
            for part, book in enumerate(books):
                entry, _ = nearest(rows[:, part], book)
                np.add.at(total[part], entry, rows[:, part])
                count[part] += np.bincount(entry, minlength=len(book))
        part, entry = np.nonzero(count)
        flat = np.ravel_multi_index((part, entry), count.shape)
        place = flat[:, None] * width + np.arange(width)
        columns = place.ravel(), total[part, entry].ravel(), np.repeat(count[part, entry], width)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "total", "count"])

    same = kept.where(F.size(vector) == length).select(vector)
    for _ in range(rounds):
        summed = same.mapInArrow(sums, "place long, total long, count long").groupBy("place").agg(F.sum("total"), F.sum("count")).collect()
        moved = books.copy().ravel()
        for place, total, count in summed:
            moved[place] = total // count
        books = moved.reshape(books.shape)
    return books


def with_codes(vectors: DataFrame, books: np.ndarray, vector: str) -> DataFrame:
    """The usable rows of ``vectors`` with ``code`` (a byte for each part) and ``error``, the squared distance to the coded vector."""
    parts, entries, width = books.shape
    if entries > 256:
        raise ValueError("a code holds one byte a part, so a codebook has 256 entries at most")

    @F.arrow_udf("struct<code: binary, error: long>")
    def encode(column: pa.Array) -> pa.Array:
        rows = integers(column, parts, width)
        found = [nearest(rows[:, part], book) for part, book in enumerate(books)]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(sum(d for _, d in found), pa.int64())], ["code", "error"])

    same = vectors.where(usable(vector) & (F.size(vector) == (parts * width if entries else 0)))
    return same.withColumn("__coded", encode(vector)).withColumns({"code": F.col("__coded.code"), "error": F.col("__coded.error")}).drop("__coded")


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows of the same ``group`` (nulls form one).

    Groups that hold a thousandth of all rows are at most a thousand and are
    broadcast, so that none of them meets in one task. ``rows`` is read several
    times and should be a stored table.
    """
    totals = rows.groupBy(F.col(group).alias("__group")).agg(F.sum(value).alias(name), F.count("*").alias("__rows"))
    heavy = F.col("__rows") * 1_000 >= rows.count()
    large, small = F.broadcast(totals.where(heavy)), totals.where(~heavy)
    same = F.col(group).eqNullSafe(F.col("__group"))
    joined = rows.join(large, same).union(rows.join(large, same, "left_anti").join(small, same))
    return joined.drop("__group", "__rows")
