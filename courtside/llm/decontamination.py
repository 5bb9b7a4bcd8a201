"""Finds documents that hold passages of a benchmark, and removes them.

Benchmark items are cut into windows of consecutive normalised words. The
hashes of all windows, and of their first words, are sent to every executor as
sets; each document position is tested against the short set, survivors against
the full one, and what is left counts only if its words equal the window's
words. A document never leaves its row for this, so only hits are shuffled.

Null text has no words. Items without words are ignored; items without an id
count as hits but are not listed. Rows equal in document id and text are one
document and appear once. Ids may be null.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
PREFIX = 3
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A set of so many hashes takes about 20 MB on an executor. Larger benchmarks are taken in blocks of this size.
BLOCK = 200_000


def words(text: Column) -> Column:
    """Runs of digits, ASCII letters and characters beyond ASCII."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), NOT_WORD), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def loose_lower(text: Column) -> Column:
    """Faster than ``ascii_lower``. Texts equal under that one are equal under this one too, so it serves to find candidates.

    Capital sigma is lower-cased first because Java otherwise looks at its neighbours.
    """
    return F.lower(F.replace(text, F.lit("Σ"), F.lit("σ")))


def passage_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (passage, length, hash, prefix) with the ids of the items that hold them."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(ascii_lower(F.col("text"))).alias("words"))
    items = items.where(F.size("words") > 0).withColumn("length", F.least(F.size("words"), F.lit(window)))
    cut = items.select("item", "length", F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
        lambda i: F.array_join(F.slice("words", i, F.col("length")), " "),
    )).alias("passage"))
    found = cut.groupBy("passage", "length").agg(F.collect_set("item").alias("items"))
    loose = F.split(loose_lower(F.col("passage")), " ")
    return found.withColumns({"hash": F.xxhash64(loose), "prefix": F.xxhash64(*(F.get(loose, F.lit(k)) for k in range(PREFIX)))})


def _one_of(value: str, hashes: set[int]) -> str:
    return f"{value} in ({', '.join(map(str, sorted(hashes)))})"


def _spans(block: list) -> Column:
    """Candidate positions (start, length) of the windows in ``block``, from the column ``__words``."""
    by_length: dict[int, list] = {}
    for row in block:
        by_length.setdefault(row["length"], []).append(row)
    short = [n for n in by_length if n < PREFIX]
    groups = [[n] for n in short] + [[n for n in by_length if n >= PREFIX]]
    spans = []
    for lengths in filter(None, groups):
        k = min(lengths[0], PREFIX)
        first = {row["prefix"] for n in lengths for row in by_length[n]}
        head = ", ".join(f"get(__words, i + {j - 1})" for j in range(k))
        starts = f"filter(sequence(1, size(__words) - {k - 1}), i -> {_one_of(f'xxhash64({head})', first)})"
        starts = f"case when size(__words) >= {k} then {starts} else array() end"
        for n in lengths:
            whole = _one_of(f"xxhash64(slice(__words, i, {n}))", {row["hash"] for row in by_length[n]})
            spans.append((starts, f"transform(filter(__starts{k}, i -> {whole}), i -> struct(i as start, {n} as length))", k))
    return spans


def find_hits(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, text_hash, n_words, n_hit (words inside any occurrence) and the ids of the items found."""
    windows = passage_windows(benchmark, window).persist()
    n_blocks = windows.count() // BLOCK + 1
    blocks = (windows.where(F.pmod("hash", F.lit(n_blocks)) == k) for k in range(n_blocks))
    found = reduce(DataFrame.unionByName, (_candidates(docs, block) for block in blocks))
    found = found.join(F.broadcast(windows) if n_blocks == 1 else windows, ["passage", "length"], "left").where(
        F.col("start").isNull() | F.col("hash").isNotNull())
    span = F.when(F.col("start").isNotNull(), F.struct("start", (F.col("start") + F.col("length")).alias("end")))
    merged = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("hit")),
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["hit"] + F.greatest(s["end"] - F.greatest(done["end"], s["start"]), F.lit(0))).alias("hit"),
        ),
    )
    return (
        found.groupBy("doc_id", "text_hash")
        .agg(F.max("n_words").cast("long").alias("n_words"), F.collect_set(span).alias("spans"), F.collect_set("items").alias("items"))
        .select("doc_id", "text_hash", "n_words", merged["hit"].cast("long").alias("n_hit"),
                F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )


def _candidates(docs: DataFrame, block: DataFrame) -> DataFrame:
    """A row per document (start null) and one per place that may hold a window of ``block``, with its words."""
    rows = block.select("length", "hash", "prefix").collect()  # at most about BLOCK rows of three numbers
    steps = _spans(rows)
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", words(loose_lower(F.col("text"))).alias("__words"))
    docs = docs.withColumns({f"__starts{k}": F.expr(starts) for starts, _, k in steps})
    spans = F.concat(*(F.expr(span) for _, span, _ in steps)) if steps else F.expr("cast(array() as array<struct<start: int, length: int>>)")
    docs = docs.select("doc_id", "text_hash", "text", F.size("__words").alias("n_words"), spans.alias("spans"))
    docs = docs.withColumn("own", F.when(F.size("spans") > 0, words(ascii_lower(F.col("text")))))
    places = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["length"].alias("length"), F.array_join(F.slice("own", s["start"], s["length"]), " ").alias("passage")))
    itself = F.array(F.struct(*(F.lit(None).cast(kind).alias(name) for name, kind in (("start", "int"), ("length", "int"), ("passage", "string")))))
    return docs.select("doc_id", "text_hash", "n_words", F.inline(F.concat(itself, places)))


def contaminated(min_share: int = 20) -> Column:
    """At least one word in ``min_share`` lies inside a benchmark passage."""
    return (F.col("n_hit") > 0) & (min_share * F.col("n_hit") >= F.col("n_words"))


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated documents; the others are unchanged."""
    bad = find_hits(docs, benchmark).where(contaminated()).select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"))
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left_anti")
