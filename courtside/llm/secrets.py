"""Secrets in text: fixed patterns, and hard-to-guess values where a credential is named.

Beside assignments, access ids and long hexadecimal runs, every value that
follows a word for a credential is judged by how many guesses an attacker who
knows people's habits would need. The cheapest split of the value into common
words, dates, repeats, keyboard walks and brute-force characters is found by
dynamic programming; ``changeme2024`` is cheap and stays, a random key is not.
Common words are those of a short list and those that the most documents hold, so
"the password is required" names no secret. Values given to a credential do not
count as words, however often they are copied.

Null and empty text have no spans.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import output_dir

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?:(?<![A-Za-z\u00c0-\u024f])|(?<=[a-z])(?=[A-Z]))(?i:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|client)[_-]?key)["']?\s*+(?:[:=]|is\s)\s*+["']?([^\s"']{6,})""",
    re.ASCII)
CONTEXT_HINTS = ("pass", "pwd", "secret", "token", "credential", "key")

# Words people build passwords from, most common first.
COMMON_WORDS = """password admin welcome login letmein qwerty dragon monkey master hello freedom whatever shadow sunshine
princess football baseball superman batman michael jordan jennifer ashley hunter killer soccer hockey ranger buster thomas
robert george charlie andrew daniel matthew joshua jessica secret summer winter spring autumn flower orange banana cookie
cheese coffee pepper ginger purple silver golden yellow computer internet server system default example change changeme
test testing guest user root public private demo sample temp temporary none null true false token value string your
insert enter here placeholder redacted my key api access love baby angel star money lucky happy forever family""".split()

KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
LEET = str.maketrans("4@310$5!7", "aaeiossit")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0?[1-9]|1[0-2])(?:[-/.]?(?:0?[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")

_RANKS = {word: rank for rank, word in enumerate(COMMON_WORDS, 1)}
WORD = re.compile(r"[^\W\d_]+(?:[-'’][^\W\d_]+)*")
LONGEST = 24
LONGEST_GROUP = 8  # characters that are written over and over
MOST_WORDS = 100_000
LEAST_DOCUMENTS = 3
HELD_WORDS = 300_000
_PLACE = {key: (column, row) for row, keys in enumerate(KEY_ROWS) for column, key in enumerate(keys)}


def _adjacent(a: str, b: str) -> bool:
    p, q = _PLACE.get(a), _PLACE.get(b)
    return p is not None and q is not None and a != b and abs(p[0] - q[0]) <= 1 and abs(p[1] - q[1]) <= 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, documents that hold it) of each part of the texts, without values that are given to credentials."""
    counts: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        known = [(word, n) for word, n in counts.items() if 3 <= len(word) <= LONGEST and WORD.fullmatch(word)]
        counts.clear()
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in known], pa.string()), pa.array([n for _, n in known], pa.int64())], ["word", "n"])

    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            low = text.lower()
            if any(hint in low for hint in CONTEXT_HINTS):
                low = CONTEXT.sub(" ", ASSIGN.sub(" ", text)).lower()
            counts.update({word.strip(".,;:!?()[]\"'") for word in set(low.split())})
            if len(counts) > HELD_WORDS:
                yield counted()
    yield counted()


def word_ranks(docs: DataFrame, text: str = "text", most: int = MOST_WORDS) -> dict[str, int]:
    """Rank of the words that the most documents hold, and of ``COMMON_WORDS``.

    How many words are held by how many documents tells above which number at
    most ``most`` words lie; only those leave the executors.
    """
    spark, folder = docs.sparkSession, output_dir(docs.sparkSession, "words")
    counted = docs.select(text).mapInArrow(_count_words, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counted.where(F.col("n") >= LEAST_DOCUMENTS).write.parquet(folder)
    words = spark.read.schema("word string, n long").parquet(folder)
    # Steps of a 64th, so that there are few of them however large the numbers are.
    step = F.floor(F.log2("n") * 64)
    cut, held = None, 0
    for row in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        held += row["count"]
        if held > most:
            break
        cut = row["step"]
    rows = words.where(step >= cut).select("word", "n").collect() if cut is not None else []
    rows.sort(key=lambda row: (-row["n"], row["word"]))
    ranks = {row["word"]: rank for rank, row in enumerate(rows, 1)}
    return ranks | {word: min(rank, ranks.get(word, rank)) for word, rank in _RANKS.items()}


def guess_cost(value: str, ranks: dict[str, int] = _RANKS) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` needs."""
    low = value.lower()
    if len(low) != len(value):  # some capitals have longer lower-case forms
        low = value
    plain = low.translate(LEET)
    best = [0.0] + [math.inf] * len(value)
    walk = 0  # start of the keyboard walk that ends here
    same = [0] * (LONGEST_GROUP + 1)  # starts of the repeats that end here, by length of the repeated group
    for end in range(1, len(value) + 1):
        last = end - 1
        if last and not _adjacent(low[last - 1], low[last]):
            walk = last
        options = [best[last] + 1.0]  # one more character by brute force
        for size in range(1, min(LONGEST_GROUP, last) + 1):
            if low[last] != low[last - size]:
                same[size] = end - size
            elif end - same[size] >= max(2 * size, 3):
                options.append(best[same[size]] + size + math.log10((end - same[size]) / size))
        if end - walk >= 4:
            options.append(best[walk] + 2.0 + 0.3 * (end - walk))
        for start in range(max(0, end - LONGEST), end - 1):
            part = low[start:end]
            rank = ranks.get(part) or 2 * ranks.get(plain[start:end], 0)
            if rank:
                shouted = value[start:end] != part
                options.append(best[start] + math.log10(2 * rank) + 0.3 * shouted)
            elif end - start <= 10 and part[0].isdigit() and part[-1].isdigit() and DATE.fullmatch(part):
                options.append(best[start] + 4.0)
        best[end] = min(options)
    return best[-1]


def spans(text: str | None, min_cost: float = 8.0, ranks: dict[str, int] = _RANKS) -> list[tuple[int, int, int]]:
    """(start, end, position in ``KINDS``) of every secret, sorted. Offsets count code points, ends are exclusive."""
    text = text or ""
    found = [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    low = text.lower()
    if any(hint in low for hint in CONTEXT_HINTS):
        found += [(m.start(1), m.end(1), 3) for m in CONTEXT.finditer(text) if guess_cost(m[1], ranks) >= min_cost]
    return sorted(found)


def with_secrets(docs: DataFrame, text: str = "text", min_cost: float = 8.0, name: str = "secrets") -> DataFrame:
    """Add the column ``name``: an array of (kind, start, end) over the whole text, by start and kind."""
    ranks = word_ranks(docs, text)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = (spans(value.as_py(), min_cost, ranks) for value in texts)
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, b, k in row] for row in rows], kind)

    return docs.withColumn(name, scan(text))


def redacted(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every stretch covered by spans replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("done"))
    merged = F.aggregate(secrets, start, lambda s, x: F.struct(
        F.greatest(s["end"], x["end"]).alias("end"),
        F.when(x["start"] < s["end"], s["done"])
        .otherwise(F.concat(s["done"], F.substring(text, s["end"] + 1, x["start"] - s["end"]), F.lit(mask))).alias("done"),
    ), lambda s: F.concat(s["done"], F.substring(text, s["end"] + 1, F.length(text))))
    return F.when(F.size(secrets) > 0, merged).otherwise(text)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text``. Documents without any are unchanged."""
    return with_secrets(docs, name="__secrets").withColumn("text", redacted(F.col("text"), F.col("__secrets"))).drop("__secrets")
