"""Similarity, ranking, peaks, diffs and round trips against brute-force Python versions."""

from __future__ import annotations

import math
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.operators import analytics, extract, ingest, marts, similarity
from courtside.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return Tables(spark, f"{data_dir}/sf0.01")


def _brute_similar(requests, vectors):
    out = defaultdict(list)
    for rid, pid, k in requests:
        if pid not in vectors:
            continue
        a = np.asarray(vectors[pid], dtype=np.float64)
        sims = []
        for other, b in vectors.items():
            if other == pid:
                continue
            b = np.asarray(b, dtype=np.float64)
            sims.append((-(a @ b) / (np.linalg.norm(a) * np.linalg.norm(b)), other))
        sims.sort()
        out[rid] = [(i + 1, o, -s) for i, (s, o) in enumerate(sims[:k])]
    return out


def _check_similar(got_rows, want):
    got = defaultdict(list)
    for r in got_rows:
        got[r["request_id"]].append((r["rank"], r["player_id"], r["similarity"]))
    assert set(got) == set(want)
    for rid, rows in want.items():
        g = sorted(got[rid])
        assert [(a, b) for a, b, _ in g] == [(a, b) for a, b, _ in rows], rid
        assert all(math.isclose(x[2], y[2], abs_tol=1e-9) for x, y in zip(g, rows))


def test_similar_players_is_exact(spark, tables):
    req = similarity.similarity_requests(tables.app_requests)
    vec = similarity.bio_vectors(tables.player_embeddings)
    want = _brute_similar([(r[0], r[1], r[2]) for r in req.collect()],
                          {r["player_id"]: r["v"] for r in vec.collect()})
    _check_similar(similarity.exact_similar(req, vec).collect(), want)
    # Small blocks force many query and candidate blocks; the answer must not change.
    _check_similar(similarity.exact_similar(req, vec, block_rows=37).collect(), want)


def test_search_vectors_keep_their_stored_precision(tables):
    assert similarity.bio_vectors(tables.player_embeddings).schema["v"].dataType.elementType.typeName() == "float"


def test_similar_by_stats_is_exact(spark, tables):
    silver = marts.silver_players(tables.stored_players)
    vec = similarity.stat_vectors(analytics.era_z_wide(silver), analytics.METRICS)
    req = similarity.similarity_requests(tables.app_requests)
    want = _brute_similar([(r[0], r[1], r[2]) for r in req.collect()],
                          {r["player_id"]: r["v"] for r in vec.collect()})
    _check_similar(similarity.exact_similar(req, vec).collect(), want)


def test_approximate_search_recall_and_exact_similarities(spark, tables):
    req = similarity.similarity_requests(tables.app_requests)
    vec = similarity.bio_vectors(tables.player_embeddings)
    exact = defaultdict(set)
    for r in similarity.exact_similar(req, vec).collect():
        exact[r["request_id"]].add(r["player_id"])
    approx = defaultdict(list)
    for r in similarity.approximate_similar(req, vec).collect():
        approx[r["request_id"]].append(r)
    vectors = {r["player_id"]: np.asarray(r["v"]) for r in vec.collect()}
    reqs = {r["request_id"]: (r["player_id"], r["k"]) for r in req.collect()}
    recalls = []
    for rid, want in exact.items():
        rows = approx.get(rid, [])
        pid, k = reqs[rid]
        assert len(rows) <= k and all(r["player_id"] != pid for r in rows)
        for r in rows:
            a, b = vectors[pid], vectors[r["player_id"]]
            assert math.isclose(r["similarity"], float(a @ b / (np.linalg.norm(a) * np.linalg.norm(b))),
                                abs_tol=1e-9)
        recalls.append(len(want & {r["player_id"] for r in rows}) / len(want))
    assert sum(recalls) / len(recalls) >= 0.9


@pytest.mark.parametrize("k", [1, 20, 200])
def test_approximate_search_holds_its_recall_for_any_k(spark, tables, k):
    vec = similarity.bio_vectors(tables.player_embeddings)
    req = vec.select(F.xxhash64("player_id").alias("request_id"), "player_id", F.lit(k).alias("k"))
    key = ("request_id", "player_id")
    exact = similarity.exact_similar(req, vec).select(*key)
    approx = similarity.approximate_similar(req, vec).select(*key)
    assert exact.intersect(approx).count() >= 0.9 * exact.count()


def test_probed_clusters_stop_once_enough_players_are_held():
    rng = np.random.default_rng(1)
    sizes, closeness = rng.integers(0, 50, 40), rng.random((30, 40))
    mask = similarity.probed_clusters(closeness, sizes, np.full(30, 200))
    held = (mask * sizes).sum(axis=1)
    assert ((held >= 200) & (held < 250)).all()
    for row, near in zip(mask, closeness):
        assert near[row].min() > near[~row & (sizes > 0)].max()


def test_approximate_search_with_equal_vectors_and_without_any(spark):
    vec = spark.createDataFrame([(f"p{i}", [1.0, 2.0]) for i in range(20)], "player_id string, v array<double>")
    req = spark.createDataFrame([(1, "p3", 4), (2, "nobody", 4)], "request_id long, player_id string, k int")
    rows = similarity.approximate_similar(req, vec, block_rows=6).orderBy("rank").collect()
    assert [(r["request_id"], r["player_id"]) for r in rows] == [(1, "p0"), (1, "p1"), (1, "p10"), (1, "p11")]
    assert similarity.approximate_similar(req, vec.limit(0)).count() == 0


def test_search_reads_candidates_as_a_stream():
    rng = np.random.default_rng(5)
    queries, candidates = rng.normal(size=(300, 8)), rng.normal(size=(100_000, 8))
    ids = lambda start, n: pa.array([f"p{i}" for i in range(start, start + n)])
    closest = similarity.Closest(pa.table({"id": ids(0, 300), "v": pa.array(list(queries)), "k": [5] * 300}))
    tracemalloc.start()
    for start in range(0, len(candidates), 5_000):
        assert not list(closest.meet(ids(start, 5_000), pa.array(list(candidates[start : start + 5_000]))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000  # all pairs at once take 240 MB
    unit = lambda v: v / np.linalg.norm(v, axis=1, keepdims=True)
    sims = unit(queries) @ unit(candidates).T
    sims[np.arange(300), np.arange(300)] = -2
    want = {(f"p{q}", f"p{c}") for q, row in enumerate(sims) for c in np.argsort(-row)[:5]}
    assert {(p["query_id"], p["player_id"]) for batch in closest.result() for p in batch.to_pylist()} == want


def test_copies_of_a_vector_do_not_grow_with_the_number_of_players(spark, monkeypatch):
    dealt, frame = [], type(spark.range(1))
    deal = frame.repartitionById
    monkeypatch.setattr(frame, "repartitionById", lambda df, *how: dealt.append(df.count()) or deal(df, *how))
    for n in (5_000, 20_000):
        vec = spark.range(n).select(F.col("id").cast("string").alias("player_id"), F.array(F.rand(1), F.rand(2)).alias("v"))
        similarity.exact_similar(vec.select(F.lit(1).alias("request_id"), "player_id", F.lit(3).alias("k")), vec)
    assert dealt[1] == 4 * dealt[0]


def test_peak_longevity_brute_force(spark, tables):
    totals = marts.season_totals(extract.season_rows(tables.player_pages))
    got = {r["player_id"]: r for r in analytics.peak_longevity(totals).collect()}
    seasons = defaultdict(list)
    for r in totals.collect():
        seasons[r["player_id"]].append(r)
    assert set(got) == set(seasons)
    for pid, rows in seasons.items():
        pts = {r["season_year"]: r["points_per_game"] for r in rows if r["points_per_game"] is not None}
        best = None
        for s in sorted(pts):
            vals = [pts[y] for y in pts if s - 2 <= y <= s]
            m = sum(vals) / len(vals)
            if best is None or m > best[0] + 1e-12:
                best = (m, s)
        g = got[pid]
        if best is None:
            assert g["peak"] is None and g["peak_end_year"] is None
        else:
            assert math.isclose(g["peak"], best[0], abs_tol=1e-9) and g["peak_end_year"] == best[1]
        assert g["seasons_played"] == len({r["season_year"] for r in rows})
        assert g["total_games"] == sum(r["games_played"] or 0 for r in rows)


def test_latest_pages_and_page_records(spark, tables):
    pages = tables.player_pages
    latest = {r["url"]: r for r in ingest.latest_pages(pages).collect()}
    by_url = defaultdict(dict)
    for r in pages.select("url", "page_id", "fetched_at").collect():
        by_url[r["url"]][r["page_id"]] = r["fetched_at"]
    for url, versions in by_url.items():
        best = max(versions.items(), key=lambda kv: (kv[1], kv[0]))[0]
        assert latest[url]["page_id"] == best and latest[url]["versions"] == len(versions)
    recs = ingest.page_records(tables.roster, pages)
    assert recs.count() == recs.select("player_id").distinct().count()


def test_bio_embeddings_are_unit_vectors_per_entry(spark, tables):
    from courtside.operators import embeddings

    emb = embeddings.bio_embeddings(tables.roster, tables.player_pages)
    rows = emb.collect()
    ids = [r["player_id"] for r in rows]
    assert len(ids) == len(set(ids)) == ingest.page_records(tables.roster, tables.player_pages).count()
    for r in rows:
        v = np.asarray(r["embedding"], dtype=np.float64)
        assert len(v) == embeddings.DIM and math.isclose(float(v @ v), 1.0, abs_tol=1e-5)
    again = {r["player_id"]: r["embedding"] for r in embeddings.bio_embeddings(tables.roster, tables.player_pages)
             .collect()}
    assert all(again[r["player_id"]] == r["embedding"] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_failure_store_and_peak_leaderboard_match_their_sources(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    stored = {r["test_name"]: r["count"] for r in jobs.failure_store(spark, root).groupBy("test_name").count().collect()}
    violations = jobs.rule_violations(spark, root).count()
    orphans = jobs.orphan_keys(spark, root).count()
    mismatches = jobs.accolade_reconciliation(spark, root).where("status <> 'match'").count()
    assert sum(stored.values()) == violations + orphans + mismatches
    peaks = [(r["peak"], r["player_id"]) for r in jobs.peak_longevity(spark, root).collect() if r["peak"] is not None]
    want = {(1 + sum(other > peak for other, _ in peaks), player, peak) for peak, player in sorted(peaks, key=lambda p: (-p[0], p[1]))[:10]}
    assert {tuple(r) for r in jobs.peak_leaderboard(spark, root).collect()} == want


def test_era_metric_quantiles_within_rank_tolerance(spark, tables):
    silver = marts.silver_players(tables.stored_players)
    got = {(r["era"], r["metric"]): r for r in analytics.era_metric_quantiles(silver).collect()}
    values = defaultdict(list)
    eras = set()
    for r in silver.where("era IS NOT NULL").collect():
        eras.add(r["era"])
        for m in analytics.METRICS:
            if r[m] is not None:
                values[(r["era"], m)].append(float(r[m]))
    assert set(got) == {(e, m) for e in eras for m in analytics.METRICS}
    for key, row in got.items():
        vals = sorted(values.get(key, []))
        n = len(vals)
        assert row["n"] == n
        if n == 0:
            assert row["p25"] is None and row["p50"] is None and row["p75"] is None
            continue
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_metric_rollup_takes_named_aggregates(spark, tables):
    silver = marts.silver_players(tables.stored_players)
    out = marts.metric_rollup(silver, {"players": F.count("*"), "titles": F.sum("championships")}, dims=("era",))
    rows = {(r["level"], r["era"]): r for r in out.collect()}
    total = silver.count()
    assert rows[(1, None)]["players"] == total
    by_era = defaultdict(int)
    for r in silver.select("era").collect():
        by_era[r["era"]] += 1
    assert {e: rows[(0, e)]["players"] for e in by_era} == dict(by_era)
    assert out.columns == ["level", "era", "players", "titles"]


def test_rule_violations_report_each_broken_rule(spark):
    from courtside.operators import quality

    # Made-up rows for the test: one in bounds, two out of bounds, one NULL that must pass.
    df = spark.createDataFrame(
        [("a", 0.5, 0.0), ("b", 0.2, 20.0), ("c", None, -11.0), ("d", 0.70, 15.0)],
        "player_id string, true_shooting_pct double, box_plus_minus double")
    got = sorted((r["rule"], r["row_key"], r["value"])
                 for r in quality.rule_violations(df, quality.RECORD_RULES, "stored_players").collect())
    assert got == [("box_plus_minus_range", "b", 20.0), ("box_plus_minus_range", "c", -11.0),
                   ("true_shooting_pct_range", "b", 0.2)]
    keys = spark.createDataFrame([("x", 0), ("y", 3), ("x", 0)], "player_id string, player_key bigint")
    assert quality.rule_violations(keys, quality.ROSTER_RULES, "roster").count() == 2


def test_text_of_losing_fetches_of_a_busy_page_stays_where_it_is(spark):
    """Made-up log of one page fetched a hundred times in a run, and one fetched once."""
    from courtside.operators import ingest

    rows = [(k, 1, "busy" if k else "calm", 1, 200, None, f"page {k}") for k in range(100)]
    log = spark.createDataFrame(rows, "fetch_id long, run_id int, url string, attempt int, status int, requested_at timestamp, html string")
    outcomes = ingest.outcomes_of(ingest.fold_attempts(log))
    assert {(r.url, r.fetch_id, r.html) for r in ingest.with_page_text(outcomes, log).collect()} == {("busy", 1, "page 1"), ("calm", 0, "page 0")}
    plan = ingest.fetch_outcomes(log)._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and "winner" in plan
