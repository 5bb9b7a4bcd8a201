"""Operators on training data against plain statements of their rules. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import xxhash
from pyspark.sql import functions as F

from courtside.llm import archives, decontamination, passages, pieces, quality_rules, secrets, simhash, token_store, toxicity, wrappers

RNG = random.Random(5)
VOCABULARY = ["".join(RNG.choices("abcdeéñ", k=RNG.randint(1, 5))) for _ in range(60)]


def _text(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


SHARED, LONG = _text(60), _text(9_000)
TEXTS = [None, "", " \n\t ", "a", "a b c a b c", SHARED, SHARED, f"{_text(30)} {SHARED}\n{SHARED}", f"{SHARED.upper()} {_text(9)}",
         LONG, LONG + " end", "x" * 50_000, "\n".join(["same line here"] * 30)] + [_text(RNG.randint(5, 80)) for _ in range(40)]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with odd texts and a column whose name clashes with results."""
    return spark.createDataFrame([(k, text, "kept") for k, text in enumerate(TEXTS)], "doc_id long, text string, fingerprint string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_statistics_match_a_plain_count(docs, empty):
    got = {row.doc_id: row for row in quality_rules.with_statistics(docs).collect()}
    for k, text in enumerate(TEXTS):
        words = (text or "").encode().split()
        grams = list(zip(words, words[1:], words[2:]))
        covered = {k + j for k, gram in enumerate(grams) if grams.count(gram) > 1 for j in range(3)} if len(grams) < 500 else None
        lines = [line for line in (text or "").split("\n") if line.strip()]
        assert (got[k].n_words, got[k].n_dup_lines) == (len(words), len(lines) - len(set(lines)))
        assert covered is None or got[k].n_repeat_words == len(covered)
    assert quality_rules.judge(empty, []).count() == 0


def test_decision_list_finds_the_bad_rows():
    values = np.random.default_rng(1).random((2, 900))
    bad = (values[0] > 0.8) | (values[1] < 0.1)
    table = {"symbol_share": values[0], "word_length": values[1]}
    rules = quality_rules.decision_list(table, bad, np.arange(900) % 3 > 0)
    caught = np.logical_or.reduce([np.logical_and.reduce([c.mask(table) for c in rule]) for rule in rules])
    assert (caught & bad).sum() > 0.9 * bad.sum() and (caught & ~bad).sum() < 10
    assert quality_rules.decision_list(table, np.zeros(900, bool), np.arange(900) % 3 > 0) == []


def test_benchmark_windows_are_found_wherever_they_occur(spark, docs, empty):
    items = [(1, SHARED), (2, "a"), (3, None), (None, "a b"), (2, "a")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {row.doc_id: row for row in decontamination.find_hits(docs, benchmark).collect()}
    assert got[5].n_hit == got[5].n_words == 60 and "1" in got[5]["items"]
    assert got[8].n_hit >= sum(w.isascii() for w in SHARED.split()) - 60 and got[0].n_words == got[1].n_hit == 0
    assert got[3]["items"] == ["2"] and got[4].n_hit == 4
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and not {5, 6, 7} & {row.doc_id for row in clean.collect()}
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(TEXTS)
    assert decontamination.find_hits(empty, benchmark).count() == 0


def test_simhash_groups_equal_brute_force(docs, empty):
    got = {row.doc_id: (row.fingerprint, row.component_id) for row in simhash.near_duplicates(docs).collect()}
    prints = []
    for text in TEXTS:
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in grams]
        prints.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    group = list(range(len(TEXTS)))
    for _ in group:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert {k: (p % 2**64, c) for k, (p, c) in got.items()} == {k: (prints[k], group[k]) for k in range(len(TEXTS))}
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))
    assert simhash.near_duplicates(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(None, SHARED), (None, SHARED), (7, SHARED), (4, SHARED), (4, SHARED), (None, LONG), (None, LONG), (9, "a"), (9, "b c d")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted(kept, key=lambda row: row.text) == sorted([(4, SHARED), (None, LONG), (9, "a"), (9, "b c d")], key=lambda row: row[1])


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_close_fingerprints_meet_at_an_anchor(distance):
    a = np.random.default_rng(3).integers(0, 2**63, 300).astype(np.uint64)
    b = a.copy()
    for bit in range(distance):
        b ^= np.uint64(1) << np.uint64(7 * bit + 2)
    anchors = [{(k, x) for k, x in zip(*simhash._anchors(v, distance))} for v in (a, b)]
    assert {k for k, _ in anchors[0] & anchors[1]} == set(range(300))


def test_secrets_are_found_and_masked(spark):
    rows = [(1, 'password: "x7!Kq9#zzP" ok'), (2, "token=abcdef and api_key = changeme"), (3, None), (4, "id AKIA" + "Z9" * 8), (5, "pwd: hello")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {row.doc_id: [s.kind for s in row.secrets] for row in secrets.with_secrets(docs).collect()}
    assert got == {1: ["guess"], 2: ["assign", "assign"], 3: [], 4: ["access"], 5: []}
    text = {row.doc_id: row.text for row in secrets.redact_secrets(docs).collect()}
    assert text == {1: 'password: "[secret]" ok', 2: "[secret] and [secret]", 3: None, 4: "id [secret]", 5: "pwd: hello"}


def test_ordinary_words_are_no_secrets(spark):
    # Made-up sentences and credentials.
    clean = ["The password is required.", "Your compass is pointing north", "a password is case-sensitive", "compass is Xq7vRpLw2"]
    leaks = ["the password is Xq7!vR2#pL", "dbPassword is Xq7!vR2#pL", "my passphrase is qxvkzjwpgh"]
    other = ["It is required, pointing to case-sensitive names"] * 3
    docs = spark.createDataFrame(list(enumerate(clean + leaks * 4 + other)), "doc_id long, text string")
    got = {row.doc_id: row.text for row in secrets.redact_secrets(docs).collect()}
    assert [got[k] for k in range(len(clean))] == clean
    assert all("[secret]" in got[len(clean) + k] for k in range(12))


def test_guess_costs_rank_values():
    costs = [secrets.guess_cost(v) for v in ("password", "qwertyuiop", "summer2019", "Xq7!vR2#pL", "")]
    assert costs[4] == 0 and costs[0] < costs[2] < costs[3] and costs[1] < costs[3] == 10
    assert secrets.guess_cost("zkvzkvzkvzkv") < 4 and secrets.guess_cost("zkvbxqpmj") > 8 and secrets.guess_cost("zzzzzzzz") < 2


def test_secrets_stand_behind_any_number_of_blanks(spark):
    """Made-up credentials; the input has a column of the result's name."""
    rows = [(1, "password is" + " " * 40 + "x7!Kq9#zzP"), (2, "secret" + " " * 200_000), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("secrets", F.lit("kept"))
    got = {row.doc_id: (row.text, row.secrets) for row in secrets.redact_secrets(docs).collect()}
    assert got == {1: ("password is" + " " * 40 + "[secret]", "kept"), 2: (rows[1][1], "kept"), 3: (None, "kept")}


def test_common_words_are_those_of_the_most_documents(spark):
    texts = [" ".join(f"w{'abcdefgh'[j]}x" for j in range(8) if k % (j + 1) == 0) for k in range(600)]
    ranks = secrets.word_ranks(spark.createDataFrame([(text,) for text in texts], "text string").repartition(5), most=5)
    assert {word: rank for word, rank in ranks.items() if word.startswith("w") and word.endswith("x")} == {f"w{c}x": k for k, c in enumerate("abcde", 1)}


def test_pieces_equal_the_library(docs, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = pieces.with_text(pieces.with_ids(docs, path), path)
    for row in encoded.collect():
        assert row.ids == library.encode(row.text or "")
        assert row.decoded == library.decode(row.ids) == (row.text or "")
    assert pieces.with_ids(empty, path).count() == 0


def test_tasks_of_a_worker_share_an_encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    assert token_store._encoder(definition, 2) is token_store._encoder(definition, 2)


def test_token_store_round_trip(spark, docs, empty, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    token_store.write(docs, f"{scratch}/store", path)
    for row in token_store.read(spark, f"{scratch}/store").orderBy("doc_id").collect():
        ids = [*tokenizer.encode(TEXTS[row.doc_id] or "").ids, 2]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    some = {row.doc_id: (row.start, row.ids) for row in token_store.read(spark, f"{scratch}/store", [5, 9, 777]).collect()}
    assert some == {row.doc_id: (row.start, row.ids) for row in token_store.read(spark, f"{scratch}/store").where("doc_id in (5, 9)").collect()}
    token_store.write(empty, f"{scratch}/none", path)
    assert token_store.read(spark, f"{scratch}/none").count() == 0


def test_passages_of_earlier_documents_go(docs, empty):
    words = [(text or "").encode().split() for text in TEXTS]
    first = {}
    for k, doc in enumerate(words):
        for at in range(len(doc) - 12):
            first.setdefault(tuple(doc[at : at + 13]), k)
    for row in passages.without_repeats(docs).collect():
        doc, gone = words[row.doc_id], set()
        for at in range(len(doc) - 12):
            if first[tuple(doc[at : at + 13])] < row.doc_id:
                gone.update(range(at, at + 13))
        assert row.kept_text.encode() == b" ".join(w for k, w in enumerate(doc) if k not in gone)
        assert (row.n_words, row.n_removed, row.fingerprint) == (len(doc), len(gone), "kept")
    assert passages.without_repeats(empty).count() == 0


def test_windows_of_a_common_phrase_are_compared_in_many_places(spark):
    rng = random.Random(4)
    rows = [(k, " ".join([*rng.choices(VOCABULARY, k=20), "all rights are reserved here", *rng.choices(VOCABULARY, k=20)])) for k in range(3_000)]
    filed = passages.filed_windows(spark.createDataFrame(rows, "doc_id long, text string"))
    assert filed.where("repeated = 0").groupBy("phrase").count().agg(F.max("count")).first()[0] < 300


def test_filing_windows_takes_little_memory():
    texts = [_text(2_000).encode() for _ in range(800)]
    texts[-1] = texts[0]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts, pa.binary())], ["doc_id", "text"])
    tracemalloc.start()
    try:
        settled = {doc for rows in passages._file(iter([batch]), 13, np.empty(0, np.uint64)) for doc in rows.filter(pc.field("repeated") > 0)["doc_id"].to_pylist()}
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert settled == {len(texts) - 1}
    assert peak < 12 * sum(map(len, texts))


def test_windows_with_similar_hashes_differ(spark):
    one, other = "w109741", "w536098"
    assert (xxhash.xxh64_intdigest(one) ^ xxhash.xxh64_intdigest(other)) % 2**40 == 0
    rows = [(2 * k + j, f"{' '.join(f'{k}-{n}' for n in range(12))} {last}") for k in range(20) for j, last in enumerate((one, other))]
    got = passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert got.agg(F.sum("n_removed")).first()[0] == 0


@pytest.mark.parametrize("version", ["1", "2"])
def test_archives_are_converted_and_read_back(spark, scratch, version):
    fields = " 200 - - 0 name" if version == "2" else ""
    payloads = [b"<p>one</p>", b"", b"<p>one</p>", "\r\n\r\nWARC/1.1 é".encode()]
    block = f"{version} 0 maker\nURL\n".encode()
    archive = f"filedesc://a 0.0.0.0 20200102030405 text/plain {len(block)}\n".encode() + block
    for key, payload in enumerate(payloads):
        body = f"HTTP/1.1 200 OK\r\nX-Key: {key + 9}\r\n\r\n".encode() + payload
        archive += f"\nhttp://h/a b 0.0.0.0 20200102030405 text/html{fields} {len(body)}\n".encode() + body
    given = spark.createDataFrame([("a", bytearray(archive)), ("b", None)], "path string, content binary")
    archives.write_warc(archives.convert(given, "X-Key"), f"{scratch}/{version}")
    got = {row.record_id: row for row in archives.read_warc(spark, f"{scratch}/{version}").where("type <> 'warcinfo'").collect()}
    assert {k: (r.type, r.refers_to) for k, r in got.items()} == {
        "9": ("response", None), "10": ("response", None), "11": ("revisit", "9"), "12": ("response", None)}
    for key, payload in enumerate(payloads):
        row = got[str(key + 9)]
        assert (row.payload_bytes, row.payload_digest, row.url, row.date) == (len(payload), archives.digest(payload), "http://h/a b", "2020-01-02T03:04:05Z")


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li>m</li><li>n</li></ul></nav><div class='ad'>buy</div>"
            "<article><h1>T &amp;  t</h1><p>a <b>b</b><br>c<p>d\n e</p>{}<div class='comments'><p>so true</p></div></article><footer>f</footer>")
    rows = [(1, "http://h/1", page.format("")), (2, "http://h/2", page.format("<p>more</p>")), (3, "http://h/3", None), (4, None, "<p>alone"), (5, "http://h/5", "")]
    got = {r.page_id: r.main_text for r in wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T & t\na b c\nd e", 2: "T & t\na b c\nd e\nmore", 3: "", 4: "alone", 5: ""}


@pytest.mark.parametrize("site", ["http://h/", None])
def test_pages_with_and_without_an_article_share_a_host(spark, site):
    rows = [(1, site, "<div>top</div><article><p>in it</article>"), (2, site, "<nav>menu</nav><div><p>plain</p>blocks</div>"), (3, site, "<main>m</main>")]
    got = {r.page_id: r.main_text for r in wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "in it", 2: "plain\nblocks", 3: "m"}


def _main_texts(spark, pages):
    rows = [(key, "http://h/", page) for key, page in enumerate(pages)]
    got = wrappers.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.main_text for r in got.orderBy("page_id").collect()]


def test_text_that_all_pages_of_a_host_share_is_left_out_at_the_edges(spark):
    page = "<div class='x1'><ul><li>Home<li>News</ul></div><div class='x2'><h2>Story {0}</h2><h3>Steps</h3><p>text {0}</p></div><div class='x3'>(c) us</div>"
    pages = [page.format(k) for k in range(150)] + [page.format(0)] * 300 + ["<article>own</article>", ""]
    assert _main_texts(spark, pages) == [f"Story {k}\nSteps\ntext {k}" for k in [*range(150), *[0] * 300]] + ["own", ""]


def test_copies_of_one_page_keep_their_text(spark):
    assert _main_texts(spark, ["<p>a</p><p>b</p>"] * 5) == ["a\nb"] * 5


def test_labels_that_do_not_mark_other_text(spark):
    assert _main_texts(spark, [
        "<article><header class='entry-header'><h1>Title</h1></header><p>a</p></article>",
        "<div data-id='menu'><p>b</p></div>",
        "<article><h2 id='social-history'>History</h2><p>c</p></article>",
        "<div><p>A long text that is the page's own</p></div><article>teaser</article>",
    ]) == ["Title\na", "b", "History\nc", "A long text that is the page's own"]


def test_no_pages_have_no_texts(spark):
    assert _main_texts(spark, []) == []


def test_labels_of_the_whole_page_do_not_hide_it():
    assert [path for path, _ in wrappers.slots("<html class='cookies'><body class='no-sidebar'><p>a</p><div class='sidebar'>b")] == [
        "html/body/p", "html/body/div!"]


def test_repeats_fold_into_groups():
    item = lambda *paths: [((path,), "") for path in paths]
    assert wrappers.written(wrappers.fold(item(*"aaab"))) == "(a)+ (b)"
    assert wrappers.written(wrappers.fold(item(*"xabababy"))) == "(x) (a,b)+ (y)"
    assert wrappers.written(wrappers.align(wrappers.fold(item(*"aab")), item(*"acb"))) == "(a)+ (c)? (b)"


def test_toxicity_holds_on_unseen_documents(spark):
    rng = random.Random(2)
    benign = ["".join(rng.choices("aeinrstlo", k=rng.randint(2, 9))) for _ in range(400)]
    def document(bad: bool) -> str:
        words = rng.choices(benign, k=60)
        if bad:
            words[rng.randrange(60)] = rng.choice(["blockhead", "dimwit"])  # made-up list of insults
        return " ".join(words) + "."
    labels = np.arange(400) % 4 == 0
    model = toxicity.fit([document(bad) for bad in labels], labels)
    rows = [(0, "a fine day."), (1, "you d.i.m.w.i.t!"), (2, "what a blockheaad"), (3, None), (4, "d i m w i t"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score >= 0.5 for r in toxicity.with_toxicity(docs, model).collect()}
    assert got == {0: False, 1: True, 2: True, 3: False, 4: True, 5: False}


def test_rare_insults_and_very_long_words_count(spark):
    """A made-up tail of rare insults, and one written over and over without a blank."""
    rng = random.Random(4)
    benign = ["".join(rng.choices("aeinrstlo", k=rng.randint(2, 9))) for _ in range(400)]
    insults = ["blockhead", "dimwit"] * 20 + ["muppet", "twerp"]
    def document(bad: bool) -> str:
        return " ".join(rng.choices(benign, k=40) + ([rng.choice(insults)] if bad else [])) + "."
    labels = np.arange(1_600) % 4 == 0
    model = toxicity.fit([document(bad) for bad in labels], labels)
    assert {"muppet", "twerp"} <= set(model.landmarks)
    rows = [("you muppet!", 1), ("you muppet!", 1), ("dimwit" * 20, 1), ("x" * 50_000, 0), (None, 0)]
    docs = spark.createDataFrame(rows, "text string, toxic int").withColumn("score", F.lit("clash"))
    got = toxicity.with_toxicity(docs, model).collect()
    assert [int(r.score >= 0.5) for r in got] == [toxic for _, toxic in rows]
    assert toxicity.with_toxicity(docs.limit(0), model).count() == 0
    assert toxicity.fit([], np.zeros(0, bool)).landmarks == []
