"""Vector codes, the prefix trie and language identification against plain statements of their rules."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import language, prefix_trie, queries, vector_codes

RNG = np.random.default_rng(11)


def _plain_codes(rows, parts=4, entries=256, rounds=4):
    x = np.array([[int(np.floor(1024 * np.float64(np.float32(v)))) for v in vector] for _, vector in rows])
    x = x.reshape(len(rows), parts, -1)
    books = [[list(v[p]) for v in x[:entries]] for p in range(parts)]
    near = lambda part, book: min((sum((int(a) - int(b)) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for v in x[:, p]:
                members[near(v, book)[1]].append(v)
            for k, vs in members.items():
                book[k] = [int(sum(c)) // len(vs) for c in zip(*vs)]
    found = [[near(v[p], books[p]) for p in range(parts)] for v in x]
    return books, {rows[k][0]: (bytes(c for _, c in f), sum(d for d, _ in f)) for k, f in enumerate(found)}


@pytest.mark.parametrize("size", [12, 32])
def test_codes_equal_exact_search(spark, size):
    vectors = RNG.normal(size=(40, size)).astype(np.float32)
    vectors[7], vectors[9] = vectors[8], 0  # ties and a zero vector
    odd = [(50, None), (51, [float("nan")] * size), (52, [1.0] * (size - 1) + [None]), (53, [float("inf")] * size), (54, [1.0])]
    rows = [(k, [float(c) for c in v]) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([(k, v, "x") for k, v in rows + odd], "vec_id long, v array<float>, place string").repartition(3)
    books, want = _plain_codes(rows, entries=6)
    got_books = vector_codes.train(table, "vec_id", "v", entries=6)
    assert got_books.tolist() == books
    coded = vector_codes.with_codes(table, got_books, "v")
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == want and "place" in coded.columns
    empty = table.limit(0)
    assert vector_codes.with_codes(empty, vector_codes.train(empty, "vec_id", "v"), "v").count() == 0


def test_group_totals_include_nulls(spark):
    rows = [(k, None if k % 5 == 0 else k % 3, k) for k in range(60)]
    table = spark.createDataFrame(rows, "id long, label int, error long")
    sums = defaultdict(int)
    for _, label, error in rows:
        sums[label] += error
    got = vector_codes.with_group_total(table, "label", "error", "total").collect()
    assert sorted((r.id, r.total) for r in got) == [(k, sums[label]) for k, label, _ in rows]


def _plain_trie(turns, others):
    talks = defaultdict(list, {c: [] for c in others})
    for c, turn, role, text in turns:
        if c is not None:
            talks[c].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(v)) for c, v in talks.items()}
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, talk in talks.items():
        ends[talk].append(c)
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
            if d:
                children[talk[: d - 1]].add(talk[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0) + sum(saved[c] for c in children[node])
    digest = lambda node: hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children[n]), leaves[n], saved[n], digest(n))
                  for n, m in members.items())


@pytest.mark.parametrize("shard", [1, 6, 100_000])
def test_trie_equals_plain_count(spark, shard, monkeypatch):
    """Made-up chats of few different turns, so that many share a beginning."""
    monkeypatch.setattr(prefix_trie, "SHARD_NODES", shard)
    turns = [(70_000 * (c % 3) + c, t, "user", f"word {'again ' * int(RNG.integers(0, 3))}") for c in range(60) for t in range(c % 7)]
    turns += [(900, None, None, None), (900, 3, "user", ""), (901, 1, "a", "b" * 9_000), (None, 1, "a", "b"), (-5, 0, "user", "word ")]
    others = [5_000, 5_001, 900]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("path", F.lit(1)).repartition(4)
    got = prefix_trie.prefix_trie(table, spark.createDataFrame([(c,) for c in others], "conv_id long"))
    assert sorted(tuple(-1 if v is None else v for v in row) for row in got.collect()) == _plain_trie(turns, others)


def test_trie_of_nothing_is_empty(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_closing_parentheses():
    bits = np.array([1, 1, -1, 1, 1, -1, -1, -1])
    assert prefix_trie.closing(bits.cumsum(), np.flatnonzero(bits > 0)).tolist() == [7, 2, 6, 5]


def test_languages_of_held_out_texts(spark):
    """Made-up texts whose languages differ in their syllables."""
    syllables = {"aa": ["ba", "lo", "mi", "tu"], "bb": ["sch", "ei", "ung", "zu"], "cc": ["ño", "qui", "ella", "es"]}
    text = lambda lang, n: " ".join("".join(RNG.choice(syllables[lang], 3)) for _ in range(n))
    rows = [(k, text(lang, int(RNG.integers(3, 60))), lang) for k, lang in enumerate(list(syllables) * 40)]
    rows += [(200, None, "aa"), (201, "", "aa"), (202, "12 34 !", "bb"), (203, rows[0][1], "aa"), (204, text("bb", 20_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("language", F.lit("clash")).repartition(3)
    model = language.train(docs.where("doc_id < 90 or doc_id > 199"))
    assert model.languages == ["aa", "bb", "cc"] and (model.weights == 0).mean() > 0.5
    got = {r.doc_id: (r.language, r.score) for r in language.with_language(docs, model).collect()}
    assert all(got[k][0] == lang for k, _, lang in rows[:120]) and got[204][0] == "bb"
    assert [got[k] for k in (200, 201, 202)] == [("und", 1.0)] * 3 and got[203] == got[0]
    assert all(1 / 3 < score <= 1 for _, score in got.values())
    unknown = language.with_language(docs, language.train(docs.limit(0))).collect()
    assert {(r.language, r.score) for r in unknown} == {("und", 0.0), ("und", 1.0)}
    assert language.with_language(docs.limit(0), model).count() == 0


def test_queries_report_codes_and_languages(spark, tmp_path):
    """Whole results of both queries over small tables that the test writes."""
    vectors = [(k, [float(c) for c in v], k % 2) for k, v in enumerate(RNG.normal(size=(30, 8)).astype(np.float32))]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    books, want = _plain_codes([row[:2] for row in vectors])
    digest = hashlib.sha256(",".join(str(c) for book in books for entry in book for c in entry).encode()).hexdigest()
    by_label = [sum(error for k, (_, error) in want.items() if k % 2 == label) for label in (0, 1)]
    got = queries.vector_code_errors(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in got) == [(k, code.hex(), error, by_label[k % 2], digest) for k, (code, error) in sorted(want.items())]

    rows = [(k, "la mi so " * 5 if k % 2 else "zu ung sch " * 5, "aa" if k % 2 else "bb") for k in range(60)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_languages(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.lang_pred) for r in got} == {(k, lang) for k, _, lang in rows} and 0 < sum(r.held_out for r in got) < 30
