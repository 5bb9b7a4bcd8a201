"""Quality rules learned from labelled documents as an ordered decision list.

``with_statistics`` measures every document with built-in functions.
``learn_rules`` reads the statistics of labelled documents and grows, prunes
and orders conjunctions of thresholds that single out bad text. ``rejected_by``
turns the list into one conditional Spark expression, so applying it is a
projection without a shuffle.

Null text counts as empty. A document without words has all counts 0 and fails
the base check. Repeated rows are measured each on its own. Columns of the
input named like a statistic are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER_GAPS = "\t\n\v\f\r"
SYMBOLS = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]

FEATURES = {
    "words": lambda: F.col("n_words"),
    "word_length": lambda: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbol_share": lambda: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "capital_share": lambda: F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
    "repeated_line_share": lambda: F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
    "repeated_word_share": lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = FEATURES[self.feature]()
        return value > self.threshold if self.above else value <= self.threshold

    def mask(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.feature] > self.threshold if self.above else table[self.feature] <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space. Splitting at one fixed character avoids a regular expression."""
    for gap in OTHER_GAPS:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS`` to every document, over its whole text.

    Repeated three-word windows are found inside the row: hashes of all windows,
    and only where some are equal, a sort that brings equal ones together.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumns({
        "__words": words(body),
        "__lines": F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_capitals": F.regexp_count(body, F.lit("[A-Z]")).cast("long"),
    })
    docs = docs.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": F.transform(
            F.slice("__words", 1, F.greatest(F.size("__words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("__words", i + 1), F.get("__words", i + 2)),
        ),
    }).drop("__words", "__lines")
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    docs = docs.withColumn(
        "__sorted",
        F.when(repeats, F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    ).drop("__windows")
    same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
    docs = docs.withColumn(
        "__starts",
        F.sort_array(F.transform(
            F.filter("__sorted", lambda w, k: same(w, F.get("__sorted", k - 1)) | same(w, F.get("__sorted", k + 1))),
            lambda w: w["i"],
        )),
    ).drop("__sorted")
    covered = F.aggregate(
        F.transform("__starts", lambda s, k: F.least(F.lit(3), F.coalesce(F.get("__starts", k + 1) - s, F.lit(3)))),
        F.lit(0), lambda total, n: total + n,
    )
    docs = docs.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__starts")
    # Filters on the counts stay above a generator. Pushed below, they would evaluate these expressions inside each other.
    return docs.select(*(c for c in docs.columns if c not in COUNTS), F.inline(F.array(F.struct(*COUNTS))))


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them inside repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def learn_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, **options) -> list[Rule]:
    """Learn the decision list from ``labels`` (doc_id, quality: 1 good, 0 bad).

    At most ``max_labelled`` labelled documents are used, chosen by a hash of
    their id so that the choice is the same on every run. Labels that are null
    or have no document are ignored; without labels the list is empty.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .select("doc_id", F.col("quality").alias("__quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "__quality").limit(max_labelled)
    )
    measured = with_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    # Documents that the base check rejects anyway teach nothing about the others.
    rows = (
        measured.where(~base_failed())
        .select((F.col("__quality") == 0).alias("bad"), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(3)).alias("part"),
                *(f().cast("double").alias(name) for name, f in FEATURES.items()))
        .collect()
    )
    if not rows:
        return []
    rows.sort()
    values = np.array([tuple(map(float, row)) for row in rows])
    table = {name: values[:, k + 2] for k, name in enumerate(FEATURES)}
    return decision_list(table, values[:, 0] > 0, values[:, 1] < 2, **options)


def decision_list(
    table: dict[str, np.ndarray], bad: np.ndarray, grow: np.ndarray,
    min_precision: float = 0.95, min_covered: int = 5, max_rules: int = 12, max_conditions: int = 3,
) -> list[Rule]:
    """Sequential covering: grow a rule on one part of the rows, prune it on the other, drop what it covers, repeat.

    A rule enters the list only if at least ``min_precision`` of the remaining
    rows it covers are bad, on the growing rows and on the pruning rows.
    """
    def cuts(values: np.ndarray) -> np.ndarray:
        """Halfway between neighbouring values, so that a rule keeps its distance from both classes."""
        seen = np.unique(np.quantile(values, np.linspace(0, 1, 201), method="nearest"))
        return (seen[1:] + seen[:-1]) / 2

    candidates = [
        Condition(name, above, float(cut)) for name, values in table.items() for cut in cuts(values) for above in (True, False)
    ]
    if not candidates:
        return []
    masks = np.array([c.mask(table) for c in candidates])
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < max_rules:
        rule = _grow(masks, bad, left & grow, max_conditions)
        rule = _prune(rule, masks, bad, left & ~grow)
        if not rule:
            break
        covered = left & np.logical_and.reduce(masks[rule])
        parts = [covered & grow, covered & ~grow]
        if covered.sum() < min_covered or any(bad[p].sum() < min_precision * p.sum() for p in parts):
            break
        rules.append(tuple(candidates[k] for k in rule))
        left &= ~covered
    return rules


def _grow(masks: np.ndarray, bad: np.ndarray, rows: np.ndarray, max_conditions: int) -> list[int]:
    """Add the condition with the highest information gain until only bad rows are left."""
    rule, covered = [], rows.copy()
    while len(rule) < max_conditions and (covered & ~bad).any() and (covered & bad).any():
        p0, n0 = (covered & bad).sum(), (covered & ~bad).sum()
        p, n = masks[:, covered & bad].sum(axis=1), masks[:, covered & ~bad].sum(axis=1)
        gain = p * (np.log2(np.maximum(p, 1e-9) / np.maximum(p + n, 1)) - np.log2(p0 / (p0 + n0)))
        best = int(gain.argmax())
        if gain[best] <= 0:
            break
        rule.append(best)
        covered &= masks[best]
    return rule


def _prune(rule: list[int], masks: np.ndarray, bad: np.ndarray, rows: np.ndarray) -> list[int]:
    """Cut trailing conditions while that does not lower the rule's worth on rows it was not grown on."""
    def worth(part: list[int]) -> float:
        covered = rows & np.logical_and.reduce(masks[part])
        return (2 * (covered & bad).sum() - covered.sum()) / max(covered.sum(), 1)

    return max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda part: (worth(part), -len(part)), default=[])


def rejected_by(rules: list[Rule]) -> Column:
    """The first rule that holds, as text; null where none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        verdict = F.when(holds, F.lit(" and ".join(map(str, rule)))).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add the statistics, ``base_failed``, ``rejected_by`` (null if no rule holds) and ``kept`` to every document."""
    return (
        with_statistics(docs)
        .withColumns({"base_failed": base_failed(), "rejected_by": rejected_by(rules)})
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )
