"""Language identification by sparse multinomial logistic regression on character n-grams.

A text's features are its runs of one to three characters, lower-cased and with
white space folded, hashed to ``BUCKETS`` numbers and weighted by TF-IDF (share
of the text's n-grams times inverse document frequency). Weights are learned
with follow-the-regularised-leader and elastic-net penalties, which leaves most
of them zero. A temperature, fitted on documents kept out of the learning, turns
scores into probabilities.

Null texts and texts without a letter are ``und`` with score 1. Without any
labelled document every text is ``und`` with score 0. Equal texts get equal
results, whatever their order or number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKETS = 1 << 18
LONGEST = 3
MULTIPLIER = np.uint32(0x9E3779B1)


def folded(text: Column) -> Column:
    """Lower-cased text with each run of white space or digits as one blank, and one blank around it."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[\s\p{Nd}]+", " ")), F.lit(" "))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and how many each text has. No n-gram reaches over a text's end."""
    texts = [value.as_py() or "" for value in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)
    sizes = np.array([len(text) for text in texts], np.int64)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))  # characters up to the text's end
    grams = np.zeros((len(codes), LONGEST), np.uint32)
    kept = np.zeros(grams.shape, bool)
    value = np.zeros(len(codes), np.uint32)
    for n in range(LONGEST):
        value[: len(codes) - n] = (value[: len(codes) - n] + codes[n:]) * MULTIPLIER
        grams[:, n] = (value ^ value >> np.uint32(15)) % np.uint32(BUCKETS)
        kept[:, n] = left > n
    return grams[kept], sum(np.maximum(sizes - n, 0) for n in range(LONGEST))


@dataclass
class Model:
    languages: list[str]
    weights: np.ndarray  # (bucket, language), inverse document frequencies folded in
    bias: np.ndarray
    temperature: float = 1.0

    def scores(self, grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Score of each text in each language; texts lie one after another in ``grams``."""
        sums = np.zeros((len(sizes), len(self.languages)))
        some = np.flatnonzero(sizes)
        if len(some):
            starts = np.cumsum(sizes)[some] - sizes[some]
            sums[some] = np.add.reduceat(self.weights[grams], starts, axis=0) / sizes[some, None]
        return sums + self.bias

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        odds = np.exp((scores - scores.max(axis=1, keepdims=True)) / self.temperature)
        return odds / odds.sum(axis=1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, passes: int = 2,
                      rate: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights (bucket, class) and bias of a softmax regression over sparse ``rows`` of (buckets, values)."""
    z, n = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1e-3 + np.sqrt(n[at])) / rate + l2)

    order = np.random.default_rng(1)
    for _ in range(passes):
        for k in order.permutation(len(rows)):
            at, x = np.append(rows[k][0], BUCKETS), np.append(rows[k][1], 1.0)  # the last bucket is the bias
            w = weights(at)
            odds = np.exp((s := x @ w) - s.max())
            wrong = odds / odds.sum()
            wrong[labels[k]] -= 1
            slope = x[:, None] * wrong
            step = (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / rate
            z[at] += slope - step * w
            n[at] += slope**2
    final = weights(slice(None))
    return final[:-1], final[-1]


def fit(counts: list[tuple[np.ndarray, np.ndarray]], labels: list[str]) -> Model:
    """Learn from the hashed n-grams of documents and how often each occurs; every fifth document sets the temperature."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0))
    target = np.searchsorted(languages, labels)
    found = np.zeros(BUCKETS)
    for at, _ in counts:
        found[at] += 1
    rarity = np.log((1 + len(counts)) / (1 + found)) + 1
    rows = [(at, n / max(n.sum(), 1) * rarity[at]) for at, n in counts]
    apart = np.arange(len(rows)) % 5 == 4
    learned = np.flatnonzero(~apart)
    weights, bias = follow_the_leader([rows[k] for k in learned], target[learned], len(languages))
    model = Model(languages, (weights * rarity[:, None]).astype(np.float32), bias)
    if apart.any():
        scores = np.array([rows[k][1] @ weights[rows[k][0]] + bias for k in np.flatnonzero(apart)])
        model.temperature = _temperature(scores, target[apart])
    return model


def _temperature(scores: np.ndarray, target: np.ndarray) -> float:
    """The divisor of the scores under which the true languages are likeliest, expecting one more error than was seen."""
    def surprise(temperature: float) -> float:
        s = scores / temperature
        s = s - s.max(axis=1, keepdims=True)
        unlikely = np.log(np.exp(s).sum(axis=1, keepdims=True)) - s
        true = unlikely[np.arange(len(s)), target]
        return float(true.sum() + unlikely.mean(axis=1).mean())

    return float(min(np.geomspace(0.05, 20, 121), key=surprise))


def train(docs: DataFrame, language: str = "lang", max_documents: int = 2_000) -> Model:
    """Fit on at most ``max_documents`` rows with a language, the same number of each language where there are enough.

    Rows are chosen by a hash of their text. Only counts of hashed n-grams reach Spark's driver, at most ``BUCKETS`` a document.
    """
    known = docs.where(F.col(language).isNotNull() & has_letter(F.col("text"))).select(
        F.col(language).cast("string").alias("label"), "text", F.xxhash64("text").alias("draw"))
    turn = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    drawn = known.select("label", "draw").distinct().withColumn("turn", turn).where(F.col("turn") <= max_documents)
    chosen = drawn.orderBy("turn", "draw", "label").limit(max_documents)

    @F.arrow_udf("struct<buckets: array<int>, counts: array<int>>")
    def counted(texts: pa.Array) -> pa.Array:
        grams, sizes = ngrams(texts)
        parts = [np.unique(part, return_counts=True) for part in np.split(grams, np.cumsum(sizes)[:-1])] if len(sizes) else []
        columns = [pa.array([part[k] for part in parts], pa.list_(pa.int32())) for k in range(2)]
        return pa.StructArray.from_arrays(columns, ["buckets", "counts"])

    rows = known.join(F.broadcast(chosen), ["label", "draw"]).dropDuplicates(["label", "draw"])
    found = rows.select("label", "turn", "draw", counted(folded(F.col("text"))).alias("grams")).collect()
    found.sort(key=lambda row: (row["turn"], row["draw"], row["label"]))
    return fit([(np.array(row["grams"]["buckets"], np.int64), np.array(row["grams"]["counts"], float)) for row in found], [row["label"] for row in found])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Add ``language`` and ``score``, the probability of that language, judged over the whole text of every document."""
    @F.arrow_udf("struct<language: string, score: double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            best, likely = [np.zeros(0, np.int64)], [np.zeros(0)]
            for start in range(0, len(batch), 64):
                p = model.probabilities(model.scores(*ngrams(batch[start : start + 64])))
                best.append(p.argmax(axis=1))
                likely.append(p.max(axis=1))
            names = np.array(model.languages, object)[np.concatenate(best)]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(likely))], ["language", "score"])

    letters = has_letter(F.col(text))
    if not model.languages:
        return docs.withColumns({"language": F.lit(UNKNOWN), "score": F.when(letters, 0.0).otherwise(1.0)})
    judged = docs.withColumn("__judged", judge(folded(F.col(text))))
    return judged.withColumns({
        "language": F.when(letters, F.col("__judged.language")).otherwise(UNKNOWN),
        "score": F.when(letters, F.col("__judged.score")).otherwise(1.0),
    }).drop("__judged")
